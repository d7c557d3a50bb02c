"""Order-dependent operations that avoid processing a whole table or hot key in a single task."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksieve.operators.joins import (
    join_skewed_lookup,
    constant_rows,
    apply_join_hint,
)
from stocksieve.session import materialize, run_concurrently

# monotonically_increasing_id() stores the row's position within its partition in the low 33 bits.
_POSITION_BITS = 33

WINDOW_ROWS = 10_000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls first), using map-side aggregation."""
    return _select_row_per_key(rows, keys, F.min_by, order)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls first)."""
    return _select_row_per_key(rows, keys, F.max_by, order)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func, order
) -> DataFrame:
    value_struct = F.struct(*[name for name in rows.columns if name not in keys])
    selected = rows.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order)).alias("_row")
    )
    return selected.select(*keys, "_row.*")


def position_in_partition(monotonic_id: Column) -> Column:
    """Extract a row's position within its partition from its ``monotonically_increasing_id``."""
    return monotonic_id.bitwiseAND((1 << _POSITION_BITS) - 1)


def number_rows(
    rows: DataFrame, name: str, start: int, order: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive row numbers from ``start``, sorted by ``order`` if given.

    Rows are numbered within each partition, and only the partition sizes are collected to compute
    offsets. The positions are checkpointed, so retries cannot change the numbers.
    """
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(rows.withColumn("_place", F.monotonically_increasing_id()))
    indexed = indexed.withColumn("_partition", F.shiftright("_place", _POSITION_BITS))
    sizes = dict(sorted(indexed.groupBy("_partition").count().collect()))
    if len(sizes) > 1:
        offset_rows = list(
            zip(sizes, accumulate(sizes.values(), initial=start), strict=False)
        )
        offsets = constant_rows(rows.sparkSession, "_partition, _first", offset_rows)
        indexed = join_skewed_lookup(
            indexed, apply_join_hint(offsets, len(offset_rows)), "_partition"
        )
    else:
        indexed = indexed.withColumn("_first", F.lit(start))
    row_number = F.col("_first") + position_in_partition(F.col("_place"))
    return indexed.withColumn(name, row_number).drop("_place", "_partition", "_first")


def assign_ids(
    rows: DataFrame, *existing_ids: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Add a sequential ``id`` starting after the maximum in the single-column ``existing_ids``."""
    jobs = {
        "greatest": reduce(DataFrame.union, existing_ids)
        .toDF("id")
        .agg(F.max("id"))
        .first,
        "numbered": partial(number_rows, rows, "id", 1, order),
    }
    (max_id,), numbered = run_concurrently(rows.sparkSession, jobs).values()
    return numbered.withColumn("id", F.col("id") + (max_id or 0))


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null if none.

    ``order`` must be unique within a key. Keys with more than ``window_rows`` rows are evenly
    range-partitioned, and each partition gets a copy of the preceding row to compute its first lag.
    """

    def add_lag(df: DataFrame, *extra_partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*keys, *extra_partition_cols).orderBy(*order)
        return df.withColumn("previous", F.lag(F.struct(*columns)).over(window))

    hot_keys = materialize(
        rows.groupBy(*keys).count().filter(F.col("count") > window_rows)
    )
    if hot_keys.isEmpty():
        return add_lag(rows)

    hot_rows = join_skewed_lookup(
        rows, hot_keys, keys, "semi", nulls_match=True
    ).repartitionByRange(*keys, *order)
    partitioned = materialize(hot_rows.withColumn("_slice", F.spark_partition_id()))
    boundary_rows = (
        last_per_key(partitioned, [*keys, "_slice"], *order)
        .withColumn(
            "_next", F.lead("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
        )
        .filter(F.isnotnull("_next"))
        .withColumn("_slice", F.col("_next"))
    )
    combined = partitioned.unionByName(boundary_rows, allowMissingColumns=True)
    return (
        add_lag(
            combined.repartitionById(partitioned.rdd.getNumPartitions(), "_slice"),
            "_slice",
        )
        .filter(F.isnull("_next"))
        .drop("_slice", "_next")
        .unionByName(
            add_lag(join_skewed_lookup(rows, hot_keys, keys, "anti", nulls_match=True))
        )
    )
