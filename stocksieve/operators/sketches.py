"""Approximate profiles from fixed-size sketches, in one scan and without shuffling raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksieve.functions.measures import explode_records, total

# HyperLogLog with 2 ** 13 registers has a standard error of about 1.1 %.
_REGISTER_BITS = 13
# Partition sketches are first merged in this many groups, so no task has to merge them all.
_MERGE_GROUPS = 256


def approx_distinct_counts(
    rows: DataFrame, group_by: str, fields: Sequence[str]
) -> DataFrame:
    """Return each field's non-null count and approximate distinct count per ``group_by`` value.

    Overall totals are included as rows with a null ``group_by``.
    """

    def build_sketch(field: str) -> Column:
        # Values are hashed first because the sketch would skip empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(field), F.xxhash64(field)), _REGISTER_BITS
        )

    per_group = rows.groupBy(group_by).agg(
        *[F.count(field).alias(f"n_{field}") for field in fields],
        *[build_sketch(field).alias(field) for field in fields],
    )
    overall = per_group.agg(
        *[total(f"n_{field}").alias(f"n_{field}") for field in fields],
        *[F.hll_union_agg(field).alias(field) for field in fields],
    )
    estimates = explode_records(
        {
            "field": f,
            "n_present": F.col(f"n_{f}"),
            "est_distinct": F.hll_sketch_estimate(f),
        }
        for f in fields
    )
    return per_group.unionByName(overall, allowMissingColumns=True).select(
        group_by, estimates
    )


def frequent_values(rows: DataFrame, fields: Sequence[str], one_in: int) -> DataFrame:
    """Return (field, value, est_rows) for values with a frequency of at least ``1 / one_in``.

    A frequent-items sketch never undercounts a value that it retains. Tracking ten times
    ``one_in`` values keeps its overcount below a third of the threshold.
    """
    max_tracked = F.lit(10 * one_in)
    top_k = F.lit(2 * one_in)
    values = rows.unpivot([], list(fields), "field", "value")
    partial_sketches = (
        values.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "group")
        .agg(
            F.call_function("approx_top_k_accumulate", "value", max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n_rows"),
        )
    )
    merged = partial_sketches.groupBy("field").agg(
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("n_rows").alias("n_rows"),
    )
    top = F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k))
    return (
        merged.select("field", "n_rows", top.alias("value", "est_rows"))
        .filter(F.isnotnull("value") & (F.col("est_rows") * one_in >= F.col("n_rows")))
        .drop("n_rows")
    )
