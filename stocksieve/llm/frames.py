"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_or_empty(text_col: str = "text") -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def to_valid_utf8(text_col: str = "text") -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(text_col))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Keep input splits stable across scans of the same files, even if the executor count changes.

    By default, Spark sizes each scan's splits by the number of cores available at the time.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    was_unset = spark.conf.get(conf_key, None) is None
    if was_unset:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(conf_key)


class PassthroughColumns:
    """Pass input columns through an operator under temporary aliases to avoid name collisions.

    ``rows`` contains the aliased input columns and the operator's ``working_cols``.
    """

    def __init__(self, table: DataFrame, **working_cols: Column):
        self._names = {
            f"_carried_{index}": name for index, name in enumerate(table.columns)
        }
        self.rows = table.select("*", *working_cols.values()).toDF(
            *self._names, *working_cols
        )

    def restore(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Select the input columns under their original names, followed by ``output_cols``.

        An output column replaces an input column of the same name.
        """
        new_cols = {name.lower(): name for name in output_cols}
        restored_cols = [
            new_cols.pop(name.lower(), F.col(alias).alias(name))
            for alias, name in self._names.items()
        ]
        return df.select(*restored_cols, *new_cols.values())


def add_group_row_number(
    df: DataFrame,
    group_col: str,
    order: Sequence[str],
    output_col: str,
    max_group_fraction: float = 1.0,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number per group, for groups of any size.

    ``group_col`` must be non-null, and the first column in ``order`` must be a 64-bit hash. Its
    leading bits partition each group into ranges, which are numbered independently and offset by
    the count of preceding rows. There are enough ranges to keep all tasks busy when one group holds
    ``max_group_fraction`` of the rows. If given, ``keys_df`` is used to count the rows per range;
    it should be a cheaper DataFrame with the same groups and hashes.
    """
    n_ranges = max(
        2, math.ceil(4 * max_group_fraction * get_shuffle_partitions(df.sparkSession))
    )
    leading_bits = F.shiftright(order[0], 64 - (n_ranges - 1).bit_length())
    grouped = (df if keys_df is None else keys_df).groupBy(
        group_col, leading_bits.alias("_range")
    )
    offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - F.col("count")
    offsets_df = grouped.count().select(group_col, "_range", offset.alias("_before"))
    local_index = (
        F.row_number().over(Window.partitionBy(group_col, "_range").orderBy(*order)) - 1
    )
    return (
        df.withColumn("_range", leading_bits)
        .join(offsets_df.hint("shuffle_hash"), [group_col, "_range"])
        .withColumn(output_col, F.col("_before") + local_index)
        .drop("_range", "_before")
    )
