"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), one per language.

Spark counts the n-grams and estimates, for every order,

    P(c | context) = mass(context + c) + backoff(context) * P(c | context[1:])

A model consists of four arrays: sorted n-gram hashes and their probability masses, and sorted
context hashes and their backoff weights. Input is normalized to lowercase letters and marks, with
each run of other characters collapsed to a single space.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksieve.llm.batches import (
    SLICE_SIZE,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    sizes_of,
)
from stocksieve.session import materialize

Model = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Unigrams back off to a uniform distribution over Unicode letters.
UNIFORM_PROBABILITY = 2.0**-17
# Texts are scored in *passages* of this many symbols, about half a sentence.
PASSAGE_LENGTH = 48

_SPACE = ord(" ")
_GRAMS_PER_STEP = 1 << 21
_N_BUCKETS = 64


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points. Trailing zeros do not affect the hash."""
    factors = np.cumprod(np.full(grams.shape[1], 0x9E3779B97F4A7C15, np.uint64))
    hashes = np.zeros(len(grams), np.uint64)
    for column, factor in zip(grams.T, factors, strict=True):
        hashes += column * factor
    return hashes


def _iter_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-gram ending at each symbol, in chunks of bounded size.

    Each chunk is a tuple of the distinct n-grams, each symbol's index into them, each passage's
    text index, and each passage's length.
    """
    padded = [f"{' ' * (order - 1)}{text} " for text in texts.to_pylist()]
    text_starts = sizes_to_offsets([len(text) for text in padded])[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points).astype(np.uint32)
    lookup[lookup > 0] = [
        _normalize_code_point(cp) for cp in np.flatnonzero(lookup).tolist()
    ]
    symbols = lookup[code_points]
    score_mask = symbols != _SPACE
    score_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask = score_mask.copy()
    keep_mask[text_starts[:, None] + np.arange(order - 1)] = True
    n_scored = np.add.reduceat(score_mask, text_starts, dtype=np.int64)
    n_passages = -(-n_scored // PASSAGE_LENGTH)
    text_indices = np.repeat(np.arange(len(padded)), n_passages)
    offsets_in_text = (
        concat_ranges(np.zeros_like(n_passages), n_passages) * PASSAGE_LENGTH
    )
    lengths = np.minimum(n_scored[text_indices] - offsets_in_text, PASSAGE_LENGTH)
    passage_offsets = sizes_to_offsets(lengths)
    symbols = symbols[keep_mask]
    gram_starts = np.flatnonzero(score_mask[keep_mask]) - (order - 1)
    for chunk in bounded_slices(lengths, _GRAMS_PER_STEP):
        starts = gram_starts[passage_offsets[chunk.start] : passage_offsets[chunk.stop]]
        windows = sliding_window_view(symbols[starts[0] : starts[-1] + order], order)
        starts = starts - starts[0]
        encoded = pa.array(_hash_ngrams(windows)[starts]).dictionary_encode()
        gram_indices = encoded.indices.to_numpy()
        unique_starts = np.empty(len(encoded.dictionary), np.int64)
        unique_starts[gram_indices] = starts
        yield windows[unique_starts], gram_indices, text_indices[chunk], lengths[chunk]


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in bounded_slices(sizes_of(texts), SLICE_SIZE):
                for grams, gram_indices, *_ in _iter_ngrams(texts[row_slice], order):
                    gram_strings = pa.array(
                        grams.ravel().view(f"<U{order}").tolist(), pa.string()
                    )
                    columns = [
                        pa.repeat(language, len(grams)),
                        gram_strings,
                        np.bincount(gram_indices),
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])


def _flag_most_frequent(grams: DataFrame, max_grams: int) -> DataFrame:
    """Flag as ``kept`` all unigrams and up to ``max_grams`` n-grams per language and higher order.

    The most frequent n-grams are kept, with ties broken by hash bucket.
    """
    tier = F.pmod(F.xxhash64("gram"), _N_BUCKETS) - F.col("frequency") * _N_BUCKETS
    tiers = grams.groupBy("lang", "n", tier.alias("tier")).agg(
        F.count("*").alias("size")
    )
    running_total = F.sum("size").over(Window.partitionBy("lang", "n").orderBy("tier"))
    top_tiers = tiers.withColumn("so_far", running_total).filter(
        F.col("so_far") <= max_grams
    )
    cutoffs = top_tiers.groupBy("lang", "n").agg(F.max("tier").alias("last"))
    is_kept = (F.col("n") == 1) | F.coalesce(tier <= F.col("last"), F.lit(False))
    return grams.join(F.broadcast(cutoffs), ["lang", "n"], "left").withColumn(
        "kept", is_kept
    )


def estimate_ngram_model(
    labelled_docs: DataFrame, order: int, max_grams: int
) -> DataFrame:
    """Estimate (lang, gram, mass, backoff) rows for all n-gram orders.

    Expects non-null ``lang`` and ``text`` columns and a small number of languages.

    ``backoff`` is the weight of the n-gram's context. Estimates use all n-grams. Each language's
    model is then pruned to its unigrams and the ``max_grams`` most frequent n-grams of each higher
    order. Pruned mass is added to the context's backoff weight, so probabilities still sum to 1.
    """
    partial_counts = labelled_docs.select("lang", "text").mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram string, count bigint"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    n = F.col("n")
    count = F.col("count")
    discount = F.col("discount")
    # Lower orders use continuation counts: the number of distinct preceding characters.
    continuation_count = F.count_distinct(F.right("longest", n + 1))
    adjusted_counts = materialize(
        counts.withColumnRenamed("gram", "longest")
        .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(order))))
        .groupBy("lang", "n", F.right("longest", n).alias("gram"))
        .agg(
            F.sum("count").alias("frequency"),
            F.when(n == order, F.sum("count"))
            .otherwise(continuation_count)
            .alias("count"),
        )
    )
    n1 = F.count_if(count == 1) + 1
    n2 = F.count_if(count == 2) + 1
    discounts = adjusted_counts.groupBy("lang", "n").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    context_window = Window.partitionBy("lang", F.left("gram", n - 1))
    total = F.sum("count").over(context_window)
    pruned_count = F.sum(F.when(F.col("kept"), 0).otherwise(count)).over(context_window)
    backoff_count = discount * F.count_if("kept").over(context_window) + pruned_count
    return (
        _flag_most_frequent(adjusted_counts, max_grams)
        .join(F.broadcast(discounts), ["lang", "n"])
        .withColumns(
            {"mass": (count - discount) / total, "backoff": backoff_count / total}
        )
        .filter("kept")
        .select("lang", "gram", "mass", "backoff")
    )


def to_model_arrays(estimates: pa.Table, order: int) -> Model:
    """Convert one language's rows from :func:`estimate_ngram_model` to arrays sorted by hash."""
    grams = (
        np.array(estimates["gram"].to_pylist(), f"<U{order}")
        .view(np.uint32)
        .reshape(-1, order)
    )
    contexts = np.where(grams[:, 1:] > 0, grams[:, :-1], 0)
    gram_hashes, gram_indices = np.unique(_hash_ngrams(grams), return_index=True)
    context_hashes, context_indices = np.unique(
        _hash_ngrams(contexts), return_index=True
    )
    masses, backoffs = (estimates[name].to_numpy() for name in ("mass", "backoff"))
    return gram_hashes, masses[gram_indices], context_hashes, backoffs[context_indices]


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, absent: float
) -> np.ndarray:
    indices = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], absent)


def ngram_probabilities(grams: np.ndarray, models: Sequence[Model]) -> np.ndarray:
    """Return P(last symbol | preceding symbols) for each model and row of code points."""
    probs = np.full((len(models), len(grams)), UNIFORM_PROBABILITY)
    for n in range(1, grams.shape[1] + 1):
        suffixes, suffix_indices = np.unique(
            _hash_ngrams(grams[:, -n:]), return_inverse=True
        )
        contexts, context_indices = np.unique(
            _hash_ngrams(grams[:, -n:-1]), return_inverse=True
        )
        for row, (gram_keys, masses, context_keys, backoffs) in zip(
            probs, models, strict=True
        ):
            row *= _look_up(context_keys, backoffs, contexts, 1.0)[context_indices]
            row += _look_up(gram_keys, masses, suffixes, 0.0)[suffix_indices]
    return probs


def score_passages(
    texts: pa.Array, models: Sequence[Model], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each passage's text index, length and bits per model (columns), in bounded chunks."""
    for grams, gram_indices, text_indices, lengths in _iter_ngrams(texts, order):
        gram_indices, passage_starts = (
            gram_indices.astype(np.intp),
            sizes_to_offsets(lengths)[:-1],
        )
        gram_bits = -np.log2(ngram_probabilities(grams, models))
        passage_bits = [
            np.add.reduceat(row.take(gram_indices), passage_starts) for row in gram_bits
        ]
        yield text_indices, lengths, np.column_stack(passage_bits)


def cross_entropies(
    texts: pa.Array, models: Sequence[Model], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per symbol of each text (rows) under each model, and the text lengths."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    for text_indices, n_symbols, passage_bits in score_passages(texts, models, order):
        np.add.at(lengths, text_indices, n_symbols)
        np.add.at(bits, text_indices, passage_bits)
    return bits / np.maximum(lengths, 1)[:, None], lengths
