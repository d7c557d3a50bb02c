"""A file-based table store with atomic multi-table commits.

Spark writes each output to a new folder. After all writes succeed, a small manifest is published
that lists the folders making up each table::

    <folder>/_commits/000007.json        the latest manifest is the current state
    <folder>/<table>/000007-1f3a9c2e/    plain Parquet or CSV files

An interrupted job therefore leaves the previous snapshot intact, and nothing is ever overwritten
or deleted. A store supports one writer at a time and any number of readers.
"""

import threading
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.session import new_temp_path, releasing_scratch, run_concurrently
from stocksieve.sources import files
from stocksieve.sources.csv import read_csv, write_csv
from stocksieve.sources.schemas import to_ddl
from stocksieve.sources.tables import read_tables, table_path


@dataclass(frozen=True)
class Output:
    """A DataFrame with write options: CSV format, or partitioning by the ``section`` column.

    Set ``gzip`` to compress CSV intended for a downstream job rather than a spreadsheet.
    """

    rows: DataFrame
    csv: bool = False
    section: str | None = None
    gzip: bool = False


Outputs = dict[str, DataFrame | Output]


class Store:
    """A snapshot of an output folder's tables, as of this instance's creation or last commit."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            files.qualify_path(spark, str(folder)) if folder else new_temp_path(spark)
        )
        self._lock = threading.Lock()
        self._manifests = files.VersionedDocument(spark, f"{self.folder}/_commits")
        self._version = self._manifests.latest() if folder else 0
        self._state = {"tables": {}, "steps": {}}
        if self._version:
            self._state = self._manifests.read(self._version)

    def tables(self) -> list[str]:
        """Return the sorted names of the stored tables."""
        return sorted(self._state["tables"])

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._state["tables"]

    def done(self, step: str, number: int = 0) -> bool:
        """Return whether ``step`` has been committed with this ``number`` or a higher one."""
        return self._state["steps"].get(step, -1) >= number

    def folders(self, name: str) -> list[str]:
        """Return the table's current data paths."""
        return self._paths(self._entry(name))

    def read(self, name: str, partition: str | None = None) -> DataFrame:
        """Read the table's current rows, optionally from a single partition."""
        return self._load(self._entry(name), partition)

    def working_copies(self, data_dir: str, *names: str) -> list[DataFrame]:
        """Return this store's shallow clones of input tables, creating them on first use.

        A clone references the source files, which must stay in place. Appends and overwrites
        are written to this store, so the source is never modified.
        """
        missing = [name for name in names if not self.has(name)]
        if missing:
            entries = {
                name: {
                    "columns": dict(df.dtypes),
                    "origin": files.qualify_path(
                        self.spark, table_path(data_dir, name)
                    ),
                    "parts": [],
                }
                for name, df in zip(
                    missing, read_tables(self.spark, data_dir, *missing), strict=True
                )
            }
            self._publish(entries, appended=(), steps={})
        return [self.read(name) for name in names]

    def commit(
        self,
        replace: Mapping[str, DataFrame | Output] | None = None,
        append: Mapping[str, DataFrame | Output] | None = None,
        step: str | None = None,
        number: int = 0,
    ) -> None:
        """Write all outputs, then atomically publish them and record ``step``."""
        append = append or {}
        writers = {
            name: partial(self._write, name, output, name in append)
            for name, output in {**(replace or {}), **append}.items()
        }
        with releasing_scratch(self.spark):
            entries = run_concurrently(self.spark, writers)
        self._publish(entries, append, {step: number} if step else {})

    def save(self, name: str, output: DataFrame | Output) -> DataFrame:
        """Replace one table and read it back."""
        self.commit(replace={name: output})
        return self.read(name)

    def last_written(self, name: str) -> DataFrame:
        """Return the rows written by the table's latest commit."""
        entry = self._entry(name)
        return self._load({**entry, "origin": None, "parts": entry["parts"][-1:]})

    def rewrite_last(
        self, name: str, n_parts: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact a plain Parquet table's last ``n_parts`` parts into one, applying ``combine``."""
        entry = self._entry(name)
        df = combine(
            self._load({**entry, "origin": None, "parts": entry["parts"][-n_parts:]})
        )
        parts = (
            entry["parts"][:-n_parts] + self._write(name, df, appending=True)["parts"]
        )
        self._publish({name: {**entry, "parts": parts}}, appended=(), steps={})

    def _entry(self, name: str) -> dict:
        if not self.has(name):
            raise FileNotFoundError(f"{self.folder} holds no table {name}")
        return self._state["tables"][name]

    def _paths(self, entry: dict) -> list[str]:
        origin = [entry["origin"]] if entry.get("origin") else []
        return origin + [f"{self.folder}/{part}" for part in entry["parts"]]

    def _load(self, entry: dict, partition: str | None = None) -> DataFrame:
        paths = self._paths(entry)
        if entry.get("csv"):
            return read_csv(self.spark, paths[0], entry["columns"], keep_empty=True)
        reader = self.spark.read.schema(to_ddl(entry["columns"]))
        if entry.get("section"):
            reader = reader.option("recursiveFileLookup", True)
        if partition is not None:
            paths = [f"{path}/{entry['section']}={partition}" for path in paths]
            paths = [path for path in paths if files.exists(self.spark, path)]
        patterns = [files.escape_glob(path) for path in paths]
        if entry.get("origin") and entry["parts"]:
            # The source table may be partitioned, so scan it separately.
            return reader.parquet(patterns[0]).unionByName(
                reader.parquet(*patterns[1:])
            )
        return reader.parquet(*patterns)

    def _write(self, name: str, output: DataFrame | Output, appending: bool) -> dict:
        if isinstance(output, DataFrame):
            output = Output(output)
        if appending and output.csv:
            raise ValueError(f"The CSV export {name} can only be replaced")
        df = output.rows
        partition_cols = [output.section] if output.section else []
        if appending and self.has(name):
            schema = self._entry(name)["columns"]
            df = df.select(
                *[F.col(c).cast(dtype) for c, dtype in schema.items()], *partition_cols
            )
        part = f"{name}/{self._version + 1:06d}-{uuid.uuid4().hex[:8]}"
        if output.csv:
            write_csv(df, f"{self.folder}/{part}", output.gzip)
        else:
            df.write.partitionBy(*partition_cols).parquet(f"{self.folder}/{part}")
        columns = {
            column: dtype for column, dtype in df.dtypes if column not in partition_cols
        }
        return {
            "columns": columns,
            "csv": output.csv,
            "section": output.section,
            "parts": [part],
        }

    def _publish(
        self, entries: dict[str, dict], appended, steps: dict[str, int]
    ) -> None:
        with self._lock:
            tables = dict(self._state["tables"])
            for name, entry in entries.items():
                if name in appended and name in tables:
                    tables[name] = {
                        **tables[name],
                        "parts": tables[name]["parts"] + entry["parts"],
                    }
                else:
                    tables[name] = entry
            state = {"tables": tables, "steps": {**self._state["steps"], **steps}}
            self._manifests.publish(self._version + 1, state)
            self._version += 1
            self._state = state
