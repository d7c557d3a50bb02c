"""Helpers for building small test tables and comparing results."""

import io
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stocksieve.sources import files
from stocksieve.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the schema of table ``name``; omitted columns are null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def add_file(data_dir: Path | str, name: str, rows: Sequence[dict] | pa.Table) -> Path:
    """Append one Parquet file to a table in ``data_dir`` and return the file's path."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    file_path = table_dir / f"part-{uuid.uuid4().hex}.parquet"
    pq.write_table(table, file_path)
    return file_path


def make_data_dir(folder: Path, **tables: Sequence[dict]) -> str:
    """Create a data directory with the given rows per table; all other tables are empty."""
    for name in TABLES:
        add_file(folder, name, tables.get(name, ()))
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(pattern)).to_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, converting timestamps to epoch seconds."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = [
        tuple(v.timestamp() if isinstance(v, datetime) else v for v in row)
        for row in zip(*[column.to_pylist() for column in table.columns], strict=True)
    ]

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=0, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = collect_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(number: int) -> Iterator[None]:
    """Inject and expect a crash at commit ``number``, after writing but before publishing."""
    original_publish = files.publish_text
    commit_counter = count(1)

    def publish_or_crash(*args) -> None:
        if next(commit_counter) >= number:
            raise SimulatedCrash("stopped before a commit")
        original_publish(*args)

    with (
        mock.patch.object(files, "publish_text", publish_or_crash),
        pytest.raises(Exception, match="stopped before a commit"),
    ):
        yield


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]
