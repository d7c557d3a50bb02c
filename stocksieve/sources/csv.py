"""Read and write UTF-8 CSV with a header row, preserving codes and free text.

Quoting follows RFC 4180 for spreadsheet compatibility. Nulls are written as unquoted empty
fields and empty strings as ``""``.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.sources import files
from stocksieve.sources.schemas import to_ddl
from stocksieve.sources.tables import require_columns

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# Multiline CSV files are not splittable across tasks, so limit the rows per file.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write ``df`` as CSV files, optionally gzipped, to a directory that must not already exist."""
    df.write.options(
        **_DIALECT, timestampFormat=_TIMESTAMP_FORMAT, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path, compression="gzip" if gzip else None)


def read_raw_csv(spark: SparkSession, path: str) -> tuple[list[str | None], DataFrame]:
    """Return a CSV file's raw headers and a DataFrame with each row as a ``cells`` array."""
    files.require_exists(spark, path)
    reader = spark.read.options(**_DIALECT, multiLine=True)
    headers = list(reader.csv(files.escape_glob(path), header=False).first() or [None])
    col_names = [f"cell_{i}" for i in range(len(headers))]
    df = reader.csv(
        files.escape_glob(path), to_ddl(dict.fromkeys(col_names, "string")), header=True
    )
    return headers, df.select(F.array(col_names).alias("cells"))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: dict[str, str],
    required: Iterable[str] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with an explicit ``schema``; types are never inferred.

    Columns are matched by header name, in any order. The ``required`` columns (all by default)
    must be present; missing optional columns are filled with nulls. A malformed record fails the
    job. With ``keep_empty``, quoted empty fields are read as empty strings instead of nulls.
    """
    files.require_exists(spark, path)
    header = spark.read.options(**_DIALECT).csv(files.escape_glob(path)).columns
    require_columns(header, schema if required is None else required, path)
    options = {**_DIALECT, "multiLine": True}
    if keep_empty:
        # Use a null sentinel that never occurs in the data, so only unquoted empty fields are null.
        options["nullValue"] = uuid.uuid4().hex
    df = (
        spark.read.options(**options, mode="FAILFAST", enforceSchema=False)
        .schema(to_ddl({name: schema.get(name, "string") for name in header}))
        .csv(files.escape_glob(path))
    )
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in schema.items()
        if name not in header
    }
    return df.withColumns(missing_cols).select(*schema)
