"""Approximate maximum inner product search using multiprobe p-stable LSH.

Each vector is assigned to one bucket per hash table, and buckets are grouped into *cells*. A query
is routed to the cells of the buckets it probes. The vectors in those buckets are scored exactly,
and the top results are merged across tables. A cell with too many vectors or queries is split
into tiles of bounded size, so a skewed bucket is spread across tasks without dropping candidates.

Inputs have the columns ``vec_id`` and ``embedding``; others are ignored. A row is skipped if its
id or vector is null, or if the vector is zero, has a null or non-finite component, or does not
have the most common dimension. A query never matches its own id. Rows that share an id count as
one item with their highest score. Results are (query_id, rank, vec_id, score), with ties going to
the smaller id, and are empty if either input is empty.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksieve.llm.batches import concat_ranges, sizes_of, make_sliced_udf
from stocksieve.llm.stable_hashing import HashTables, fit_tables
from stocksieve.operators.joins import join_skewed_lookup, apply_join_hint
from stocksieve.session import materialize

_COMPONENTS_PER_STEP = 1 << 14
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for an index of ``n_tables`` tables with ``n_projections`` hash functions each.

    The probe count is the smallest that reaches ``recall`` against brute force on a sample of at
    most ``sample_queries`` queries. A task holds about ``tile_components`` components of indexed
    vectors and ``tile_queries`` queries.
    """

    n_tables: int = 8
    n_projections: int = 12
    recall: float = 0.95
    sample_queries: int = 256
    tile_components: int = 1 << 22
    tile_queries: int = 4096
    seed: int = 0


DEFAULT_SETTINGS = SearchSettings()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    if dict(df.dtypes)["embedding"] != "array<float>":
        vector = vector.cast("array<double>")
    vectors = df.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    # Spark orders NaN above infinity, and a null component makes the sum null.
    with_norm = vectors.withColumn("length", F.sqrt(squared_norm)).filter(
        F.isnotnull("id")
    )
    return with_norm.filter((F.col("length") > 0) & (F.col("length") < math.inf))


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest-scoring distinct ids."""
    indices = np.arange(len(ids))
    if len(ids) > k:
        top_indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        indices = top_indices if len(np.unique(ids[top_indices])) >= k else indices
    indices = indices[np.lexsort((ids[indices], -scores[indices]))]
    return indices[np.sort(np.unique(ids[indices], return_index=True)[1])[:k]]


def _rerank(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` among the tile's vectors in the buckets it probes."""
    queries = tile.filter(tile["asks"])
    candidates = tile.filter(pc.invert(tile["asks"]))
    if not (len(queries) and len(candidates)):
        return _RESULT_SCHEMA.empty_table()
    bucket_keys = pc.list_flatten(candidates["buckets"]).to_numpy()
    order = bucket_keys.argsort()
    candidates = candidates.take(order)
    bucket_keys = bucket_keys[order]
    ids = candidates["id"].to_numpy()
    vectors = _to_matrix(candidates["vector"])
    probe_keys = pc.list_flatten(queries["buckets"]).to_numpy()
    probes = np.split(probe_keys, np.cumsum(sizes_of(queries["buckets"]))[:-1])
    query_rows = zip(
        queries["id"].to_numpy(), _to_matrix(queries["vector"]), probes, strict=True
    )
    results = []
    for query_id, query, buckets in query_rows:
        starts = bucket_keys.searchsorted(buckets)
        indices = concat_ranges(
            starts, bucket_keys.searchsorted(buckets, "right") - starts
        )
        indices = indices[ids[indices] != query_id]
        # Unlike a matrix product, vecdot gives a pair a bit-identical score in every tile.
        scores = np.vecdot(vectors[indices], query)
        top_k = _top_k_indices(ids[indices], scores, k)
        results.append(
            (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))), schema=_RESULT_SCHEMA
    )


def _group_buckets_by_cell(keys: np.ndarray, cells_per_table: int) -> pa.Array:
    """Group bucket keys indexed by (row, table, probe) into a list of (cell, buckets) per row."""
    cell_offsets = np.arange(keys.shape[1])[:, None] * cells_per_table
    cells = (cell_offsets + (keys >> 16) % cells_per_table).reshape(len(keys), -1)
    order = cells.argsort(kind="stable")
    cells = np.take_along_axis(cells, order, 1)
    keys = np.take_along_axis(keys.reshape(cells.shape), order, 1)
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    buckets = pa.ListArray.from_arrays(np.append(starts, keys.size), keys.ravel())
    cell_buckets = pa.StructArray.from_arrays(
        [cells.ravel()[starts], buckets], ["cell", "buckets"]
    )
    row_offsets = np.arange(len(keys) + 1) * keys.shape[1]
    return pa.ListArray.from_arrays(starts.searchsorted(row_offsets), cell_buckets)


def _assign_cells(
    hash_fn: Callable[[np.ndarray], np.ndarray], cells_per_table: int
) -> Column:
    return make_sliced_udf(
        lambda vectors: _group_buckets_by_cell(
            hash_fn(_to_matrix(vectors)), cells_per_table
        ),
        "array<struct<cell: bigint, buckets: array<bigint>>>",
        _COMPONENTS_PER_STEP,
    )("vector")


class NeighbourSearch:
    """Nearest-neighbour search over the valid rows of ``vectors`` and ``queries``."""

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        settings: SearchSettings = DEFAULT_SETTINGS,
    ):
        if not 0 < settings.recall <= 1:
            raise ValueError("The recall must be above 0 and at most 1")
        valid_vectors = materialize(_filter_valid_vectors(vectors))
        dimension_stats = valid_vectors.groupBy(F.size("vector").alias("dimension"))
        dimension_stats = dimension_stats.agg(
            F.count("*").alias("n_rows"), F.max("length")
        )
        most_common = dimension_stats.orderBy(F.desc("n_rows"), "dimension").first()
        dimension, self._n_rows, self._longest = most_common or (1, 0, 1.0)
        matches_dimension = F.size("vector") == dimension
        self._vectors = valid_vectors.filter(matches_dimension).drop("length")
        self._queries = materialize(
            _filter_valid_vectors(queries).filter(matches_dimension).drop("length")
        )
        self._settings = settings
        self._tile_rows = max(1, settings.tile_components // dimension)

    def nearest(self, k: int) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query using the hash tables.

        Queries whose buckets hold too few vectors fall back to a brute-force scan.
        """
        tables = self.fit(k)
        if tables is None:
            return self.exact(k)
        cells_per_table = math.ceil(self._n_rows / self._tile_rows)
        index_cells = _assign_cells(
            lambda vectors: tables.buckets(vectors)[..., None], cells_per_table
        )
        probe_cells = _assign_cells(tables.probes, cells_per_table)
        candidates = materialize(self._vectors.withColumn("visits", index_cells))
        queries = materialize(self._queries.withColumn("visits", probe_cells))
        n_cells = self._settings.n_tables * cells_per_table
        results = materialize(self._meet(candidates, queries, n_cells, k))
        complete_ids = results.filter(F.col("rank") == k).select("query_id")
        fallback_queries = materialize(
            self._queries.join(complete_ids.toDF("id"), "id", "anti")
        )
        if fallback_queries.isEmpty():
            return results
        return results.join(complete_ids, "query_id", "semi").union(
            self._scan(fallback_queries, k)
        )

    def exact(self, k: int) -> DataFrame:
        """Return the exact ``k`` nearest neighbours by comparing query blocks with all vectors."""
        return self._scan(self._queries, k)

    def fit(self, k: int) -> HashTables | None:
        """Return hash tables tuned on a query sample, or None if no query has a candidate."""
        settings = self._settings
        shuffled = self._queries.orderBy(
            F.xxhash64(F.lit(settings.seed), "id", "vector")
        )
        sample = materialize(shuffled.limit(settings.sample_queries))
        ground_truth = F.broadcast(
            self._scan(sample, k).select("query_id", F.col("vec_id").alias("id"))
        )
        queries = F.broadcast(sample.toDF("query_id", "query"))
        pairs = (
            self._vectors.join(ground_truth, "id")
            .join(queries, "query_id")
            .groupBy("query_id", "id")
        )
        pairs = pairs.agg(
            F.min("query").alias("query"), F.min("vector").alias("vector")
        ).toArrow()
        if not len(pairs):
            return None
        pairs = pairs.sort_by([("query_id", "ascending"), ("id", "ascending")])
        shape = (settings.n_tables, settings.n_projections)
        matrices = _to_matrix(pairs["query"]), _to_matrix(pairs["vector"])
        return fit_tables(
            *matrices, self._longest, shape, settings.recall, settings.seed
        )

    def _scan(self, df: DataFrame, k: int) -> DataFrame:
        single_bucket = F.expr("array(named_struct('cell', 0L, 'buckets', array(0L)))")
        candidates, queries = (
            side.withColumn("visits", single_bucket) for side in (self._vectors, df)
        )
        return self._meet(candidates, queries, 1, k)

    def _meet(
        self, candidates: DataFrame, queries: DataFrame, n_cells: int, k: int
    ) -> DataFrame:
        """Score each cell's vector partitions against its query blocks; keep the top ``k`` per query."""
        is_query = F.col("asks")
        n_parts = F.col("n_parts")
        n_blocks = F.col("n_blocks")
        df = (
            candidates.withColumn("asks", F.lit(False))
            .union(queries.withColumn("asks", F.lit(True)))
            .select("id", "vector", "asks", F.inline("visits"))
        )
        tile_grid = df.groupBy("cell").agg(
            F.ceil(F.count_if(~is_query) / self._tile_rows).alias("n_parts"),
            F.ceil(F.count_if(is_query) / self._settings.tile_queries).alias(
                "n_blocks"
            ),
        )
        salt = F.pmod(
            F.xxhash64("id", "vector"), F.when(is_query, n_blocks).otherwise(n_parts)
        )
        replica_salts = F.sequence(
            F.lit(0), F.when(is_query, n_parts).otherwise(n_blocks) - 1
        )
        tiles = (
            join_skewed_lookup(
                df,
                apply_join_hint(tile_grid.filter(n_parts * n_blocks > 0), n_cells),
                "cell",
                "inner",
            )
            .select("*", salt.alias("own"), F.explode(replica_salts).alias("other"))
            .select(
                *df.columns,
                F.when(is_query, F.col("other")).otherwise(F.col("own")).alias("part"),
                F.when(is_query, F.col("own")).otherwise(F.col("other")).alias("block"),
            )
        )
        tile_results = tiles.groupBy("cell", "part", "block").applyInArrow(
            lambda tile: _rerank(tile, k),
            "query_id bigint, vec_id bigint, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            tile_results.groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` pairs found in ``results``, or 1 if it has no pairs."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(
        results.select(*join_keys, "rank"), join_keys, "left"
    )
    n_found, n_expected = joined.agg(F.count("rank"), F.count("*")).first()
    return n_found / n_expected if n_expected else 1.0
