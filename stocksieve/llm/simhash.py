"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

The 64 bits are split into segments, each with a small radius, such that two fingerprints within
the maximum distance are within the radius on at least one segment (Norouzi, Punjani and Fleet,
2012). Each segment value probes the buckets in its Hamming ball for candidates. Candidates are
then verified on their full Hamming distance, so there are no false positives or false negatives.

Fingerprints are deduplicated before the search. Skewed buckets are salted into chunks that go to
different tasks, and each task reduces its edges to a spanning forest, so the full set of pairs in
a group is never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations, islice, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksieve.llm.batches import (
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    sizes_of,
    make_sliced_udf,
)
from stocksieve.llm.frames import PassthroughColumns, text_or_empty
from stocksieve.operators.components import connected_components
from stocksieve.operators.joins import (
    join_skewed_lookup,
    constant_rows,
    apply_join_hint,
)
from stocksieve.operators.kernels import local_roots
from stocksieve.operators.ordering import first_per_key
from stocksieve.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CHUNK_SIZE = 1024

_BITS = 64
_SEED = 42
_SHINGLES_PER_STEP = (1 << 16) - 1
_COMPARISONS_PER_STEP = 1 << 19
# Shuffling a probe costs about as much as verifying this many false-positive candidates.
_PROBE_COST = 10


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text: the bits set in more than half of its XXH64 shingle hashes.

    Only A-Z are lower-cased, and every occurrence of a word shingle counts. A text shorter than
    one shingle is hashed as a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, np.uint16)
        )
        n_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full text in ``text_col`` as a signed 64-bit integer; 0 for null."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            "int64",
        )

    return make_sliced_udf(fingerprint_batch, "bigint")(
        text_or_empty(text_col).cast("binary")
    )


class Segment(NamedTuple):
    """A range of ``width`` bits starting at ``start``, searched within a Hamming ``radius``."""

    start: int
    width: int
    radius: int

    def mask(self) -> int:
        """Return the bitmask that selects this segment."""
        return _to_signed_int64(((1 << self.width) - 1) << self.start)

    def ball(self) -> list[int]:
        """Return the Hamming ball as XOR masks that flip at most ``radius`` bits of the segment."""
        bits = [
            1 << position for position in range(self.start, self.start + self.width)
        ]
        bit_subsets = (
            subset for n in range(self.radius + 1) for subset in combinations(bits, n)
        )
        return [_to_signed_int64(sum(subset)) for subset in bit_subsets]


def _to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def plan_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation with the lowest estimated cost. The choice does not affect results.

    Larger inputs favour fewer, wider segments: more probes, but fewer false-positive candidates.
    """

    def ball_size(width: int, radius: int) -> int:
        return sum(comb(width, n) for n in range(radius + 1))

    def build_segments(n_segments: int) -> list[Segment]:
        radii = [(max_distance - i) // n_segments for i in range(n_segments)]
        widths = [0] * n_segments
        for _ in range(_BITS):
            collision_probs = [
                ball_size(w, r) / 2**w for w, r in zip(widths, radii, strict=True)
            ]
            widths[collision_probs.index(max(collision_probs))] += 1
        return list(map(Segment, accumulate(widths, initial=0), widths, radii))

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            ball_size(w, r) * (_PROBE_COST + n_fingerprints / 2**w)
            for _, w, r in segments
        )

    return min(map(build_segments, range(1, max_distance // 2 + 2)), key=estimate_cost)


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two fingerprint lists pairwise and yield spanning forests of the matches."""
    for batch in tiles:
        queries, candidates = (column.flatten().to_numpy() for column in batch.columns)
        n_queries, n_candidates = map(sizes_of, batch.columns)
        starts = np.repeat(sizes_to_offsets(n_candidates)[:-1], n_queries)
        lengths = np.repeat(n_candidates, n_queries)
        for query_slice in bounded_slices(lengths, _COMPARISONS_PER_STEP):
            left = np.repeat(queries[query_slice], lengths[query_slice])
            right = candidates[concat_ranges(starts[query_slice], lengths[query_slice])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            is_match &= left != right
            if is_match.any():
                yield from local_roots(
                    [pa.record_batch([left[is_match], right[is_match]], ["a", "b"])], 0
                )


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    segments: list[Segment],
    max_distance: int,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return edges with the same connectivity as all ``fingerprint`` pairs within ``max_distance``."""
    bucket_cols = ["segment", "value"]
    segment_values = F.array(
        *[F.col("fingerprint").bitwiseAND(segment.mask()) for segment in segments]
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", F.posexplode(segment_values).alias(*bucket_cols)
    )
    chunk_counts = bucketed.groupBy(*bucket_cols).agg(
        F.ceil(F.count("*") / chunk_size).alias("n_chunks")
    )
    skewed_buckets = materialize(chunk_counts.filter(F.col("n_chunks") > 1))
    skewed_buckets = apply_join_hint(skewed_buckets, skewed_buckets.count())
    n_chunks = F.coalesce("n_chunks", F.lit(1))
    hash_index = (
        join_skewed_lookup(bucketed, skewed_buckets, bucket_cols)
        .groupBy(
            *bucket_cols, F.pmod(F.xxhash64("fingerprint"), n_chunks).alias("chunk")
        )
        .agg(
            F.collect_list("fingerprint").alias("held"), F.sum(n_chunks).alias("crowd")
        )
    )

    flip_masks = [
        (i, mask) for i, segment in enumerate(segments) for mask in segment.ball()
    ]
    masks_df = apply_join_hint(
        constant_rows(distinct_fingerprints.sparkSession, "segment, flip", flip_masks),
        len(flip_masks),
    )
    probe_value = F.col("value").bitwiseXOR(F.col("flip"))
    # Probe each pair of buckets once, from the smaller value. Singleton buckets skip the self-probe.
    should_probe = (probe_value > F.col("value")) | (
        (F.col("flip") == 0) & (F.col("crowd") > 1)
    )
    probes = hash_index.join(masks_df, "segment").filter(should_probe)
    probes = probes.select(
        "segment", probe_value.alias("value"), F.col("held").alias("asking")
    )
    chunk_ids = F.explode(F.sequence(F.lit(0), n_chunks - 1))
    probes = join_skewed_lookup(probes, skewed_buckets, bucket_cols).select(
        *bucket_cols, chunk_ids.alias("chunk"), "asking"
    )
    tiles = probes.join(
        hash_index.hint("shuffle_hash"), [*bucket_cols, "chunk"]
    ).select("asking", "held")
    forest = tiles.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "node long, root long"
    )
    return forest.filter(F.col("node") != F.col("root"))


def _with_components(
    fingerprinted: DataFrame, max_distance: int, chunk_size: int
) -> DataFrame:
    """Add ``first``, the minimum sort key (``standing``) in each row's connected component."""
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("standing").alias("first"))
    )
    segments = plan_segments(distinct_fingerprints.count(), max_distance)
    edges = link_fingerprints(distinct_fingerprints, segments, max_distance, chunk_size)
    components = connected_components(edges).toDF("fingerprint", "component")
    connected = materialize(distinct_fingerprints.join(components, "fingerprint"))
    min_sort_keys = connected.groupBy("component").agg(F.min("first").alias("reached"))
    labelled = join_skewed_lookup(connected, min_sort_keys, "component").select(
        "fingerprint", "reached"
    )
    isolated = distinct_fingerprints.join(connected, "fingerprint", "anti")
    return join_skewed_lookup(fingerprinted, isolated.union(labelled), "fingerprint")


def _fingerprint_documents(
    docs: DataFrame, sort_key: Column, shingle_words: int
) -> DataFrame:
    fingerprinted = docs.select(sort_key, fingerprint("text", shingle_words))
    return materialize(fingerprinted.toDF("standing", "fingerprint"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row; other columns are ignored.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Null, empty and blank
    texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Null ids
    are ignored when choosing ``component_id``, and empty input returns an empty result.
    """
    fingerprinted = _fingerprint_documents(docs, F.col("doc_id"), shingle_words)
    return _with_components(fingerprinted, max_distance, chunk_size).select(
        F.col("standing").alias("doc_id"),
        "fingerprint",
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per :func:`group_near_duplicates` group, with all its columns unchanged.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties keep exactly one row.
    """
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("hash"),
    )
    is_canonical = F.col("standing") == F.col("first")
    duplicate_keys = materialize(
        _with_components(
            _fingerprint_documents(docs, sort_key, shingle_words),
            max_distance,
            CHUNK_SIZE,
        )
        .groupBy("standing")
        .agg(F.bool_or(is_canonical).alias("stays"), F.count("*").alias("n_rows"))
        .filter(~F.col("stays") | (F.col("n_rows") > 1))
    )
    n_duplicate_keys, n_tied_keys = duplicate_keys.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    passthrough = PassthroughColumns(docs, standing=sort_key)
    deduplicated = join_skewed_lookup(
        passthrough.rows,
        apply_join_hint(duplicate_keys, n_duplicate_keys),
        "standing",
        "anti",
    )
    if n_tied_keys:
        tied_rows = join_skewed_lookup(
            passthrough.rows,
            apply_join_hint(duplicate_keys.filter("stays"), n_tied_keys),
            "standing",
            "semi",
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(tied_rows, ["standing"], "standing")
        )
    return passthrough.restore(deduplicated)
