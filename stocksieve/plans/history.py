"""Log diagnosis runs and report on the run history."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.operators import history
from stocksieve.session import materialize
from stocksieve.sources.schemas import HISTORY
from stocksieve.sources.store import Store
from stocksieve.sources.tables import read_catalog, read_table, table_version


def run_history_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Log one entry per catalogue with its counts of rows, duplicates and uncoded rows.

    Appends to the working copy of ``diagnostic_history``. Idempotent per ``run_id``, which
    defaults to the input table version. Returns the run's entries.
    """
    start_time = time.monotonic()
    catalog = read_catalog(spark, data_dir)
    notes = f"counts of run {run_id or table_version(spark, data_dir, 'catalog_rows')}"
    store = Store(spark, out_dir)
    if not store.done(notes):
        [previous_runs] = store.working_copies(data_dir, HISTORY)
        counts = materialize(history.run_counts(catalog))
        entries = history.log_entries(
            counts, previous_runs, time.monotonic() - start_time, notes
        )
        store.commit(append={HISTORY: entries}, step=notes)
    run_entries = store.read(HISTORY).filter(F.col("notes") == notes)
    return run_entries.select("id", "catalog_name", *history.COUNTS, "status")


def run_history_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past runs by UTC month, catalogue and status."""
    return history.monthly(read_table(spark, data_dir, HISTORY))


def run_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue's latest successful run with current and previous duplicate rates."""
    return history.trend(read_table(spark, data_dir, HISTORY))
