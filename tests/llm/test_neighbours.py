"""Test LSH nearest-neighbour search against brute force for recall, exact scores and ranking."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stocksieve.llm import jobs, neighbours
from stocksieve.llm.neighbours import NeighbourSearch, SearchSettings
from stocksieve.llm.stable_hashing import fit_tables
from tests.llm import corpus
from tests.support import collect_sorted_tuples


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def measured_recall(result_df: DataFrame, vectors: np.ndarray, k: int) -> float:
    """Check scores and ranking for queries 0, 20, ..., and return recall@k against brute force."""
    vectors = vectors.astype(np.float32).astype(float)
    rows = collect_sorted_tuples(result_df)
    n_hits = 0
    queries = range(0, len(vectors), 20)
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in queries for rank in range(k)
    ]
    for i, query in enumerate(queries):
        scores, top_k = vectors @ vectors[query], rows[i * k : (i + 1) * k]
        scores[query] = -math.inf
        assert [row[3] for row in top_k] == pytest.approx(
            [scores[row[2]] for row in top_k], rel=1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (-row[3], row[2]))
        n_hits += len(
            {row[2] for row in top_k}
            & {*np.argsort(-scores.round(9), kind="stable")[:k]}
        )
    return n_hits / len(rows)


def test_job_meets_recall_target(spark, samples):
    table = pq.read_table(samples / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    result_df = jobs.nearest_embeddings(spark, str(samples / "sf0.1"))
    assert (
        measured_recall(result_df, np.array(table["embedding"].to_pylist()), 20) >= 0.9
    )


def test_tiled_search_handles_varying_norms_and_bucket_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16)).repeat(100, 0) + rng.normal(size=(3000, 16)) / 2
    vectors *= rng.lognormal(sigma=0.5, size=(3000, 1))
    vectors[::3] = vectors[0] * 2
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    search_settings = SearchSettings(
        sample_queries=60, tile_components=16 * 400, tile_queries=40
    )
    search = NeighbourSearch(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), search_settings
    )
    approx_df = search.nearest(10)
    exact_df = search.exact(10)
    assert measured_recall(exact_df, vectors, 10) == 1
    assert measured_recall(approx_df, vectors, 10) == pytest.approx(
        neighbours.recall(approx_df, exact_df)
    )
    assert neighbours.recall(approx_df, exact_df) >= 0.9


def test_probes_are_ordered_by_hit_rate_and_skip_most_clusters():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(2000, 32))
    queries, targets = (centres + rng.normal(size=centres.shape) / 4 for _ in range(2))
    tables = fit_tables(
        queries, targets, np.linalg.norm(targets, axis=1).max(), (4, 8), 0.9, seed=0
    )
    probes = tables.probes(queries)
    target_buckets = tables.buckets(targets)
    extended_probes = replace(tables, n_probes=3**8).probes(queries[:5])
    assert (extended_probes[..., : tables.n_probes] == probes[:5]).all()
    hit_counts = (probes == target_buckets[..., None]).sum(axis=(0, 1))
    assert hit_counts[0] == hit_counts.max() > 2 * hit_counts[-1]
    assert np.isin(target_buckets, probes[0]).any(axis=1).mean() < 0.05


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (2, [2, -5]),
        (2, [1, 1]),
        (3, [-9, 0]),
    ]
    rows += [
        (4, None),
        (5, [0, 0]),
        (6, [None, 1]),
        (7, [math.nan, 1]),
        (8, [math.inf, 1]),
    ]
    rows += [(9, []), (10, [1, 1, 1]), (None, [7, 7]), (20, [0, 0])]
    embeddings_df = corpus.with_conflicting_columns(
        embeddings(spark, rows), "id", "vector", "score", "rank"
    )
    result_df = NeighbourSearch(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    ).nearest(20)
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -9.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    embeddings_df = embeddings(spark, rows)
    result_df = NeighbourSearch(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    ).nearest(3)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )
