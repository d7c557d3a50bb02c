"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocksieve.llm import jobs, simhash
from tests.llm import corpus
from tests.support import collect_sorted_tuples

ALL_BITS = (1 << 64) - 1


def reference_groups(
    fingerprints: set[int], distance: int = 4
) -> dict[int, frozenset[int]]:
    pairs = combinations(fingerprints, 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= distance)
    return corpus.connected_components(fingerprints, edges)


@settings(deadline=None)
@given(st.text("abAÉé \t\n\x0b\x1c\xa0", max_size=60), st.integers(1, 5))
def test_fingerprint_matches_reference(text, n):
    assert simhash.compute_fingerprint(
        text.encode(), n
    ) & ALL_BITS == corpus.reference_fingerprint(text, n)


def test_fingerprint_does_not_truncate_long_text():
    text = "a b " * 40_000 + "c " * 90_000
    assert simhash.compute_fingerprint(text.encode()) == simhash.compute_fingerprint(
        b"c c c c"
    )


@pytest.mark.parametrize("distance", range(8))
@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**11])
def test_segments_cover_all_bits_and_hamming_distance(n_fingerprints, distance):
    segments = simhash.plan_segments(n_fingerprints, distance)
    assert sum(segment.mask() & ALL_BITS for segment in segments) == ALL_BITS
    assert sum(segment.radius + 1 for segment in segments) > distance


@pytest.mark.parametrize(
    ("planned_for", "distance", "chunk_size"),
    [(1, 4, 1024), (1, 4, 3), (10**10, 4, 8), (1, 6, 8)],
)
def test_components_match_reference_for_each_segment_plan(
    spark, planned_for, distance, chunk_size
):
    rng = random.Random(planned_for + chunk_size)

    def flip_bits(centre: int, n_bits: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(200)]
    unsigned = {
        *centres,
        *(flip_bits(c, distance + n % 2) for n, c in enumerate(centres)),
    }
    unsigned |= {flip_bits(centres[0], rng.randint(1, 9)) for _ in range(200)} | {
        0,
        ALL_BITS,
        1 << 63,
    }
    values = {value - (value >> 63 << 64) for value in unsigned}
    df = spark.createDataFrame(pa.table({"fingerprint": list(values)}))
    segments = simhash.plan_segments(planned_for, distance)
    edges = collect_sorted_tuples(
        simhash.link_fingerprints(df, segments, distance, chunk_size)
    )
    assert corpus.connected_components(values, edges) == reference_groups(
        values, distance
    )


def test_dense_group_does_not_emit_all_pairs(spark):
    values = [1 << a | 1 << b for a, b in combinations(range(63), 2)]
    df = spark.createDataFrame(pa.table({"fingerprint": values}))
    edges = simhash.link_fingerprints(df, simhash.plan_segments(len(values), 4), 4, 256)
    assert edges.count() < len(values) ** 2 / 50


@pytest.mark.parametrize("folder", ["odd_dir", "tiny_dir", "no_docs_dir"])
def test_groups_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    fingerprints = [
        (doc["doc_id"], corpus.reference_fingerprint(doc["text"])) for doc in docs
    ]
    groups = reference_groups({value for _, value in fingerprints})

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (n for n, v in fingerprints if v in groups[value] and n is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    ]
    assert Counter(
        collect_sorted_tuples(jobs.near_copy_groups(spark, data_dir))
    ) == Counter(expected)


def test_deduplication_keeps_one_intact_row_per_group(spark):
    text, other, third = (corpus.prose(seed, 3000) for seed in range(3))
    rows = [
        (4, f"{text} ka"),
        (2, text),
        (2, text),
        (None, text),
        (4, other),
        (None, third),
    ]
    rows += [(None, third.upper()), (8, None), (9, " ")]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "standing", "fingerprint", "stays"
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(
        deduped_df, "standing", "fingerprint", "stays"
    )
    expected = [(None, third), (2, text), (4, other), (8, None)]
    assert (
        collect_sorted_tuples(deduped_df.selectExpr("doc_id", "lower(text)"))
        == expected
    )
