"""Readers for Parquet input tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stocksieve import session
from stocksieve.sources import files
from stocksieve.sources.schemas import TABLES, to_ddl

# Cap the micro-batch size so that a failure during a backlog loses minutes of work, not days.
_BATCH_BYTES_PER_CORE = 1 << 30


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnsError` listing any required columns that are missing."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the input version, the default run ID that distinguishes restarts from new input."""
    return files.get_input_version(spark, table_path(data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] | None = None
) -> DataFrame:
    """Read a table and check that it has the ``required`` columns (default: all declared ones)."""
    path = table_path(data_dir, name)
    files.require_exists(spark, path)
    df = spark.read.parquet(files.escape_glob(path))
    require_columns(df.columns, TABLES[name] if required is None else required, path)
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, running file listing and column validation concurrently."""
    readers = {name: partial(read_table, spark, data_dir, name) for name in names}
    return list(session.run_concurrently(spark, readers).values())


def read_catalog(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read ``catalog_rows``; ``spread`` repartitions it across all cores for text-heavy jobs."""
    df = read_table(spark, data_dir, "catalog_rows")
    return session.spread(df, "row_id") if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    path = table_path(data_dir, name)
    files.require_exists(spark, path)
    # By default the source ignores files that are a week older than the newest it has seen.
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    # The file source accepts a single file only when its path is a glob pattern.
    return reader.parquet(table_path(files.escape_glob(str(data_dir)), f"{{{name}}}"))
