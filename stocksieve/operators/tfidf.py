"""TF-IDF weights and vectors.

Terms are a text's unigrams and, optionally, its bigrams. A term that occurs ``count`` times has
weight ``count * (ln((1 + N) / (1 + df)) + 1)``, where ``df`` is its document frequency among the
corpus's ``N`` rows. Each text's weights are then L2-normalized.

Identical texts are deduplicated, with their row count kept in ``copies``. Vectors are built per
block of texts, and only a block's *distinct* terms are shuffled to count frequencies. This avoids
skew: even a word that occurs in every row contributes only about one row per block.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stocksieve.functions.descriptions import description
from stocksieve.functions.text import digest, words
from stocksieve.operators.joins import join_skewed_lookup, apply_bloom_filter
from stocksieve.operators.kernels import build_vectors, list_weights, sum_by_term
from stocksieve.operators.ordering import position_in_partition
from stocksieve.session import materialize, spread

_VECTOR_SCHEMA = (
    "terms array<bigint>, weights array<double>, rests array<float>, "
    "masks array<bigint>, slopes array<float>, excess double"
)
SIGNATURE_COLUMNS = ("masks", "slopes", "excess")

# A block holds at most 2 ** 21 term occurrences from texts of similar length.
BLOCK_BITS = 21
_SHORT_TEXT_TERMS = 128
# Block ID offset between partitions. A prime distributes blocks evenly for any task count.
_BLOCK_STRIDE = 1021
# Sentinel term. It is not a word, so it cannot collide with a real token.
_CORPUS_MARKER = "?"


def select_descriptions(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    """Select (row_id, text) and ``extra_cols`` from catalogue rows that have a description."""
    rows = catalog.select("row_id", description().alias("text"), *extra_cols)
    return rows.filter(F.isnotnull("text"))


def deduplicate_texts(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate on ``text`` and ``group_cols``.

    ``text_id`` is each group's lowest row_id, and ``copies`` is its row count.
    """
    return rows.groupBy("text", *group_cols).agg(
        F.min("row_id").alias("text_id"), F.count("*").alias("copies")
    )


def _unigrams_and_bigrams(start: int) -> Column:
    """Return ``terms`` followed by their hashed bigrams from 1-based position ``start`` onward."""
    n_bigrams = F.greatest(F.size("terms") - start, F.lit(0))
    left = F.slice("terms", start, n_bigrams)
    right = F.slice("terms", start + 1, n_bigrams)
    return F.concat("terms", F.zip_with(left, right, lambda a, b: F.xxhash64(a, b)))


def _add_bigrams(texts: DataFrame) -> DataFrame:
    """Add bigrams to the ``terms`` of ``paired`` texts. Only unigrams are stored and shuffled."""
    if "paired" not in texts.columns:
        return texts
    terms = F.when(F.col("paired"), _unigrams_and_bigrams(start=2)).otherwise(
        F.col("terms")
    )
    return texts.withColumn("terms", terms).drop("paired")


def with_terms(
    texts: DataFrame, word_pairs: bool, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the ``terms`` of ``text`` as 64-bit hashes, keeping duplicates.

    The ``scope`` columns are hashed into each term, so each scope is a separate corpus.
    """
    hashed = texts.withColumn(
        "terms", F.transform(words("text"), lambda w: F.xxhash64(*scope, w))
    )
    return (
        hashed.withColumn("terms", _unigrams_and_bigrams(start=1))
        if word_pairs
        else hashed
    )


def _partition_into_blocks(
    texts: DataFrame, marker: Column, spelt: bool = False
) -> DataFrame:
    """Prepend ``marker`` to each text's ``terms``, assign a ``block`` ID and checkpoint.

    All texts in a corpus share the marker. It is counted like any other term, so its document
    frequency equals the corpus size. With ``spelt``, terms are unhashed words stored as a single
    string, from which tasks generate the bigrams.
    """
    marked = texts.withColumn("terms", F.concat(F.array(marker), "terms"))
    n_terms = F.size("terms") * (
        2 if spelt else F.when(F.col("paired"), 2).otherwise(1)
    )
    # Group adjacent rows into blocks, with fewer rows per block for longer texts.
    length_bits = F.ceil(F.log2(F.greatest(n_terms, F.lit(_SHORT_TEXT_TERMS))))
    row_bits = F.greatest(BLOCK_BITS - length_bits, F.lit(0)).cast("int")
    block_offset = F.call_function(
        "shiftright", position_in_partition(F.monotonically_increasing_id()), row_bits
    )
    blocks = marked.withColumn(
        "block", (F.spark_partition_id() * _BLOCK_STRIDE + block_offset).cast("int")
    )
    return materialize(
        blocks.withColumn("terms", F.array_join("terms", " ")) if spelt else blocks
    )


def _corpus_marker(scope: Sequence[str]) -> Column:
    return F.xxhash64(*scope, F.lit(_CORPUS_MARKER))


def _text_key(scope: Sequence[str]) -> Column:
    return digest(F.concat(F.hex(_corpus_marker(scope)), F.lit(" "), "text"))


def tokenize(
    texts: DataFrame, word_pairs: bool, scope: Sequence[str] = ()
) -> DataFrame:
    """Tokenize deduplicated ``texts`` and assign blocks, replacing ``text`` with ``text_key``."""
    if scope:
        # Cluster by scope: scopes share no terms, so mixed blocks would pre-aggregate poorly.
        partitioned = texts.repartitionByRange(*scope, "text_id").sortWithinPartitions(
            *scope
        )
    else:
        partitioned = spread(texts, "text_id")
    hashed = with_terms(partitioned, word_pairs=False, scope=scope)
    keyed = hashed.withColumn("text_key", _text_key(scope)).drop("text")
    return _partition_into_blocks(
        keyed.withColumn("paired", F.lit(word_pairs)), _corpus_marker(scope)
    )


def tokenize_descriptions(catalog: DataFrame) -> DataFrame:
    """Tokenize descriptions with bigrams, for reuse by clustering and suspicious code detection."""
    return tokenize(deduplicate_texts(select_descriptions(catalog)), word_pairs=True)


def join_on_text_key(
    rows: DataFrame, results: DataFrame, how: str = "left", scope: Sequence[str] = ()
) -> DataFrame:
    """Join per-text ``results`` to ``rows`` on the ``text_key`` derived from ``text``."""
    keyed = rows.withColumn("text_key", _text_key(scope))
    return join_skewed_lookup(keyed, results, "text_key", how, nulls_match=True).drop(
        "text_key"
    )


def join_sparse_findings(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join like :func:`join_on_text_key`, for when few rows have a match.

    A Bloom filter drops most unmatched rows before the shuffle.
    """
    keyed = rows.withColumn("text_key", _text_key(()))
    results = materialize(results)
    candidates = apply_bloom_filter(keyed, results, "text_key", results.count())
    return join_skewed_lookup(
        candidates, results, "text_key", "inner", nulls_match=True
    ).drop("text_key")


def has_terms() -> Column:
    """Return whether a tokenized text has any term besides the corpus marker."""
    return F.size("terms") > 1


def _partial_term_sums(texts: DataFrame, **metrics: Column) -> DataFrame:
    """Compute map-side partial sums of ``metrics`` per (block, term) over texts with the term."""
    columns = [metric.cast("bigint").alias(name) for name, metric in metrics.items()]
    term = (
        F.col("terms")
        if dict(texts.dtypes)["terms"] == "string"
        else F.explode("terms")
    )
    schema = texts.select("block", term.alias("term"), *columns).schema.toNullable()
    return (
        _add_bigrams(texts)
        .select("block", "terms", *columns)
        .mapInArrow(sum_by_term, schema)
    )


def _corpus_term_sums(texts: DataFrame, **metrics: Column) -> DataFrame:
    """Return (block, term) rows with each term's ``metrics`` summed across all blocks."""
    # Each window has only about one row per block, however many texts contain the term.
    sums = {name: F.sum(name).over(Window.partitionBy("term")) for name in metrics}
    return _partial_term_sums(texts, **metrics).withColumns(sums)


def compute_term_statistics(
    texts: DataFrame, matchable: Column, **counted: Column
) -> DataFrame:
    """Compute term statistics for :func:`vectorize`, using the tokenized ``texts`` as the corpus.

    ``matchable`` is true for terms that can contribute to a requested similarity. It may reference
    the term's ``df``, its ``n_texts`` and how many of those meet each condition in ``counted``.
    Unmatchable terms found in only one row are flagged as ``lone`` and need not be shuffled back
    to their block.
    """
    metrics = {"df": F.col("copies"), "n_texts": F.lit(1), **counted}
    sums = (
        _corpus_term_sums(texts, **metrics)
        .withColumn("matchable", matchable)
        .drop(*counted)
    )
    return sums.withColumn("lone", F.expr("df = 1 AND NOT matchable"))


def build_vocabulary(texts: DataFrame, in_corpus: bool = True) -> DataFrame:
    """Build a reusable vocabulary from tokenized ``texts``. ``df`` is 0 unless ``in_corpus``."""
    metrics = {"df": F.col("copies") if in_corpus else F.lit(0), "n_texts": F.lit(1)}
    sums = [F.sum(name).alias(name) for name in metrics]
    return _partial_term_sums(texts, **metrics).groupBy("term").agg(*sums)


def lookup_term_statistics(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Look up term statistics for :func:`vectorize` in stored :func:`build_vocabulary` output."""
    block_terms = _partial_term_sums(texts)
    return block_terms.join(vocabulary.hint("merge"), "term").withColumn(
        "matchable", F.lit(True)
    )


def _apply_per_block(
    texts: DataFrame, statistics: DataFrame, kernel: Callable, schema: str
) -> DataFrame:
    """Cogroup each block with its statistics and run ``kernel`` in full waves of balanced tasks."""
    cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(texts.rdd.getNumPartitions() // cores, 1) * cores

    def group_by_block(rows: DataFrame, block_col: str) -> GroupedData:
        partitioned = rows.withColumnRenamed("block", block_col).repartitionById(
            n_tasks, block_col
        )
        return _add_bigrams(partitioned).groupBy(block_col)

    return (
        group_by_block(texts, "block")
        .cogroup(group_by_block(statistics, "of_block"))
        .applyInArrow(kernel, schema)
    )


def vectorize(texts: DataFrame, statistics: DataFrame, *extra_cols: str) -> DataFrame:
    """Build an L2-normalized vector per tokenized text, keeping ``text_id`` and ``extra_cols``.

    ``terms`` and ``weights`` are sorted by ascending document frequency, in the same order in all
    vectors, and ``rests`` holds the suffix norm at each position. Unmatchable terms are included
    in normalization and then dropped; out-of-vocabulary terms are ignored.

    The other columns form a fixed-size signature. ``masks`` holds one bitmask per frequency band,
    with each term hashed to a bit. For any subset of bits, the terms' squared weights sum to at
    most ``excess`` plus, for each bit, its band's entry in ``slopes``.
    """
    schema = f"{texts.select('text_id', *extra_cols).schema.toNullable().toDDL()}, {_VECTOR_SCHEMA}"
    blocks = texts.select("block", "text_id", *extra_cols, "terms", "paired")
    if "lone" not in statistics.columns:
        return _apply_per_block(blocks, statistics, build_vectors, schema)
    pruned_stats = statistics.filter("NOT lone").drop("lone")
    return _apply_per_block(
        blocks, pruned_stats, partial(build_vectors, others_lone=True), schema
    )


def term_weights(rows: DataFrame) -> DataFrame:
    """Return (row_id, term, term_count, df, weight) for unhashed unigrams and bigrams."""
    tokenized = rows.select(
        F.col("row_id").alias("text_id"), words("text").alias("terms")
    )
    texts = _partition_into_blocks(tokenized, F.lit(_CORPUS_MARKER), spelt=True)
    frequencies = _corpus_term_sums(texts, df=F.lit(1))
    schema = "text_id bigint, term string, term_count bigint, df bigint, weight double"
    weights = _apply_per_block(texts, frequencies, list_weights, schema)
    return weights.withColumnRenamed("text_id", "row_id")
