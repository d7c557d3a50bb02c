"""Deduplicate lines shared by many documents, using an LSM-style store of line hashes.

Documents arrive in batches. Each batch sort-merge anti-joins its line hashes against the existing
sorted runs to drop those that cannot change the result, and writes the rest as a new level-0 run.
When level 0 is full it is compacted into the deeper levels, which hold one run each. Runs are
Parquet tables bucketed and sorted by hash, so a batch never shuffles historical data.

A line's key is the line with surrounding ASCII whitespace trimmed and A-Z lowercased. Keys are
identified by a 128-bit hash. For each hash, a run stores the number of documents containing the
key and the largest of their ids (``keeper``), which is the document that retains the line.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.llm.frames import (
    PassthroughColumns,
    get_shuffle_partitions,
    text_or_empty,
)
from stocksieve.operators.joins import join_skewed_lookup, apply_join_hint
from stocksieve.session import materialize, new_temp_path
from stocksieve.sources import files

_HASH_COLUMNS = ["high", "low"]
_DOCUMENT_KEY = ["owner", "text_hash"]
_RUN_SCHEMA = "high bigint, low bigint, n_docs bigint, keeper bigint"


@dataclass(frozen=True)
class CommonLineRule:
    """Thresholds for a common line: at least ``min_chars`` code points and ``min_docs`` documents."""

    min_chars: int = 40
    min_docs: int = 5


DEFAULT_RULE = CommonLineRule()


def _document_key_columns() -> dict[str, Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    return {"owner": doc_id, "text_hash": F.xxhash64(text_or_empty())}


def hash_lines(docs: DataFrame, rule: CommonLineRule) -> DataFrame:
    """Return (owner, text_hash, line_no, high, low) for each line long enough to be removed."""
    lines = docs.select(text_or_empty(), *_document_key_columns().values()).toDF(
        "text", *_DOCUMENT_KEY
    )
    lines = lines.select(
        *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(whitespace)))
    with_length = trimmed.withColumn("n_chars", F.length("line"))
    is_ascii = F.col("n_chars") == F.octet_length("line")
    non_ascii_key = F.translate("line", ascii_uppercase, ascii_lowercase)
    with_key = with_length.withColumn(
        "key", F.when(is_ascii, F.lower("line")).otherwise(non_ascii_key)
    )
    return with_key.filter(F.col("n_chars") >= rule.min_chars).select(
        *_DOCUMENT_KEY,
        "line_no",
        F.xxhash64("key").alias("high"),
        F.xxhash64(F.lit(1), "key").alias("low"),
    )


def _merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    older = older.toDF(*_HASH_COLUMNS, "older_docs", "older_keeper").hint("merge")
    return newer.join(older, _HASH_COLUMNS, "full").select(
        *_HASH_COLUMNS,
        (F.zeroifnull("n_docs") + F.zeroifnull("older_docs")).alias("n_docs"),
        F.greatest("keeper", "older_keeper").alias("keeper"),
    )


class LineRunStore:
    """Line hashes of all ingested batches, stored as sorted runs in ``folder``.

    Level 0 holds fewer than ``fanout`` runs, and level n holds one run covering fewer than
    ``fanout ** (n + 1)`` batches. A versioned manifest lists the active runs, so an interrupted
    batch is never visible. Compacted runs stay on disk for readers that still use them. The rule
    and bucket count (the session's shuffle partitions) are fixed when the store is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: CommonLineRule = DEFAULT_RULE,
        fanout: int = 4,
    ):
        if fanout < 2:
            raise ValueError("The fanout must be at least 2")
        self._spark = spark
        self._rule = rule
        self._fanout = fanout
        self._folder = files.qualify_path(spark, folder)
        self._manifests = files.VersionedDocument(spark, f"{self._folder}/_manifests")
        self.n_batches = self._manifests.latest()
        self._state = {
            "rule": asdict(rule),
            "n_buckets": get_shuffle_partitions(spark),
            "runs": [],
        }
        if self.n_batches:
            self._state = self._manifests.read(self.n_batches)
        if self._state["rule"] != asdict(rule):
            raise ValueError(f"{folder} was built with the rule {self._state['rule']}")

    def levels(self) -> list[int]:
        """Return the level of each active run, from oldest to newest."""
        return [run["level"] for run in self._state["runs"]]

    def ingest(self, docs: DataFrame, number: int) -> DataFrame:
        """Add batch ``number`` (zero-based) and remove its lines that are common so far.

        Each ``doc_id`` must belong to a single batch. A replayed batch is not counted twice, so
        this is safe in ``foreachBatch``. Output columns match :func:`remove_common_lines`.
        """
        if number > self.n_batches:
            raise ValueError(f"Batch {self.n_batches} must come before batch {number}")
        line_hashes = materialize(hash_lines(docs, self._rule))
        if number == self.n_batches:
            self.add(line_hashes)
        return self.clean(docs, line_hashes)

    def add(self, line_hashes: DataFrame) -> None:
        """Add one batch of :func:`hash_lines` output and compact the runs if level 0 fills up."""
        runs = self._state["runs"]
        new_entries = line_hashes.groupBy(*_HASH_COLUMNS).agg(
            F.count_distinct("owner").alias("n_docs"), F.max("owner").alias("keeper")
        )
        for run in runs:
            common = self._read(run).filter(F.col("n_docs") >= self._rule.min_docs)
            common = common.select(*_HASH_COLUMNS, "keeper").toDF(
                "run_high", "run_low", "run_keeper"
            )
            same_key = [F.col(name) == F.col(f"run_{name}") for name in _HASH_COLUMNS]
            keeper_unchanged = F.col("keeper") <= F.col("run_keeper")
            new_entries = new_entries.join(
                common.hint("merge"), [*same_key, keeper_unchanged], "anti"
            )
        runs = self._compacted([*runs, self._write(new_entries, level=0, n_batches=1)])
        state = {**self._state, "runs": runs}
        self._manifests.publish(self.n_batches + 1, state)
        self._state, self.n_batches = state, self.n_batches + 1

    def common(self) -> DataFrame:
        """Return (high, low, keeper) for the keys that are common so far."""
        merged = self._merged(self._state["runs"])
        return merged.filter(F.col("n_docs") >= self._rule.min_docs).drop("n_docs")

    def clean(self, docs: DataFrame, line_hashes: DataFrame) -> DataFrame:
        """Remove from ``docs`` the common lines that another document retains.

        The ``line_hashes`` of ``docs`` must already have been added to the store.
        """
        common = materialize(self.common())
        dropped_lines = materialize(
            join_skewed_lookup(
                line_hashes,
                apply_join_hint(common, common.count()),
                _HASH_COLUMNS,
                "inner",
            )
            .filter(F.col("owner") < F.col("keeper"))
            .groupBy(*_DOCUMENT_KEY)
            .agg(F.collect_set("line_no").alias("lost"))
        )
        (n_dropped,) = dropped_lines.agg(F.sum(F.size("lost"))).first()

        passthrough = PassthroughColumns(
            docs, text=text_or_empty(), **_document_key_columns()
        )
        df = join_skewed_lookup(
            passthrough.rows,
            apply_join_hint(dropped_lines, n_dropped or 0),
            _DOCUMENT_KEY,
        )
        df = df.withColumn("lines", F.split("text", "\n"))
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "lost"
        )
        cleaned_text = F.array_join(
            F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
        )
        output_columns = {
            "text": F.when(F.isnull("lost"), F.col("text")).otherwise(cleaned_text),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.coalesce(F.array_size("lost"), F.lit(0)).cast("long"),
        }
        return passthrough.restore(df.withColumns(output_columns), *output_columns)

    def _compacted(self, runs: list[dict]) -> list[dict]:
        """Compact the upper levels into the first level with capacity and return the active runs."""

        def count_batches_through(level: int) -> int:
            return sum(run["n_batches"] for run in runs if run["level"] <= level)

        level = 0
        while count_batches_through(level) >= self._fanout ** (level + 1):
            level += 1
        if level == 0:
            return runs
        merged = self._merged([run for run in runs if run["level"] <= level])
        deeper_runs = [run for run in runs if run["level"] > level]
        return [*deeper_runs, self._write(merged, level, count_batches_through(level))]

    def _merged(self, runs: Sequence[dict]) -> DataFrame:
        """Merge runs into one row per key. Only the smaller, newer runs may be shuffled.

        A union followed by a groupBy would give wrong results: Spark 4.1 assumes that a union of
        bucketed Parquet scans preserves their partitioning, but executes it as a concatenation.
        """
        return reduce(_merge_runs, map(self._read, reversed(runs)))

    def _read(self, run: dict) -> DataFrame:
        """Read a run through a short-lived table, as Spark only gets bucketing from the catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        columns = ", ".join(_HASH_COLUMNS)
        location = f"{self._folder}/{run['name']}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({columns}) "
            f"SORTED BY ({columns}) INTO {self._state['n_buckets']} BUCKETS LOCATION '{location}'"
        )
        entries = self._spark.table(table).select("*")
        self._spark.sql(f"DROP TABLE {table}")
        return entries

    def _write(self, entries: DataFrame, level: int, n_batches: int) -> dict:
        name = f"line_run_{uuid.uuid4().hex}"
        n_buckets = self._state["n_buckets"]
        # When the counts match, the shuffle partitions already align with the buckets.
        if n_buckets != get_shuffle_partitions(self._spark):
            entries = entries.repartition(n_buckets, *_HASH_COLUMNS)
        writer = entries.write.bucketBy(n_buckets, *_HASH_COLUMNS).sortBy(
            *_HASH_COLUMNS
        )
        writer.saveAsTable(name, format="parquet", path=f"{self._folder}/{name}")
        # The table is external, so dropping it does not delete its files.
        self._spark.sql(f"DROP TABLE {name}")
        return {"name": name, "level": level, "n_batches": n_batches}


def remove_common_lines(
    docs: DataFrame,
    rule: CommonLineRule = DEFAULT_RULE,
    n_batches: int = 4,
    fanout: int = 3,
) -> DataFrame:
    """Remove each common line from all documents containing it, except the largest ``doc_id``.

    Replaces ``text`` with the remaining lines, and adds or replaces ``n_lines`` (before removal)
    and ``n_dropped``. A later batch can make a line common, so all batches are added before any
    lines are removed, and the result does not depend on ``n_batches``.

    Null or empty text counts as one empty line. Rows sharing a ``doc_id`` count as one document,
    and a null id is treated as the smallest. Every row is returned; empty input gives empty output.
    """
    spark = docs.sparkSession
    folder = new_temp_path(spark)
    batch = F.pmod(F.xxhash64("owner"), n_batches).cast("int")
    hashed = hash_lines(docs, rule).withColumn("batch", batch)
    hashed.write.partitionBy("batch").parquet(f"{folder}/lines")
    line_hashes = spark.read.schema(hashed.schema).parquet(
        files.escape_glob(f"{folder}/lines")
    )
    store = LineRunStore(spark, folder, rule, fanout)
    for batch_id in range(n_batches):
        store.add(line_hashes.filter(F.col("batch") == batch_id))
    return store.clean(docs, line_hashes)
