"""Streaming ingestion of uploaded worksheets, whose rows may arrive before their header."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.operators import sheets
from stocksieve.operators.joins import join_skewed_lookup
from stocksieve.session import materialize, get_shared_dir
from stocksieve.sources import files
from stocksieve.sources.keyed import MAX_PARTS, compact_parts
from stocksieve.sources.store import Store
from stocksieve.sources.tables import stream_table
from stocksieve.streaming.runner import AVAILABLE_NOW, Commit, Pace, run_stream


def _load_batch(store: Store, batch: DataFrame, commit: Commit) -> None:
    """Load a copy of the micro-batch in the job's own Spark session.

    A stateful stream's session cannot apply skew join optimization.
    """
    with files.scratch_below(store.spark, get_shared_dir(store.spark)) as temp_dir:
        _load_rows(store, Store(store.spark, temp_dir).save("batch", batch), commit)


def _load_rows(store: Store, batch: DataFrame, commit: Commit) -> None:
    """Load rows with a known header, including buffered rows whose header is in this batch."""

    def union_with_stored(name: str, df: DataFrame) -> DataFrame:
        return store.read(name).unionByName(df) if store.has(name) else df

    new_layouts_df = materialize(sheets.catalog_layouts(batch))
    layouts_df = union_with_stored("sheet_layouts", new_layouts_df)
    incoming_df = ready_df = sheets.data_rows(batch)
    if store.has("early_rows"):
        matched_df = join_skewed_lookup(
            store.read("early_rows"), new_layouts_df, "sheet_id", "semi"
        )
        ready_df = incoming_df.unionByName(matched_df)
    file_names_df = batch.groupBy("sheet_id").agg(F.min("file_name").alias("file_name"))
    missing_header_df = union_with_stored("sheets_without_header", file_names_df).join(
        layouts_df, "sheet_id", "anti"
    )
    commit(
        append={
            "catalog": sheets.extract_fields(ready_df, layouts_df, sheets.SHEET_FIELDS),
            "sheet_layouts": new_layouts_df,
            "early_rows": join_skewed_lookup(
                incoming_df, layouts_df, "sheet_id", "anti"
            ),
            "rejected_sheets": sheets.rejected(
                new_layouts_df.join(file_names_df, "sheet_id")
            ),
        },
        replace={
            "sheets_without_header": missing_header_df.dropDuplicates(["sheet_id"])
        },
    )
    if len(store.folders("early_rows")) > MAX_PARTS:
        _compact(store)


def _compact(store: Store) -> None:
    """Drop buffered rows that have already been processed, and compact small parts."""
    pending_df = join_skewed_lookup(
        store.read("early_rows"), store.read("sheet_layouts"), "sheet_id", "anti"
    )
    store.commit(replace={"early_rows": pending_df})
    for name in ("catalog", "sheet_layouts", "rejected_sheets"):
        compact_parts(store, name, max_parts=MAX_PARTS)


def stream_sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append worksheet rows to the standardized ``catalog`` table once their header is available.

    Redelivered rows are deduplicated. ``rejected_sheets`` lists sheets missing a required field,
    and ``sheets_without_header`` lists those whose rows are still buffered.
    """
    store = Store(spark, out_dir)
    sheet_rows_df = stream_table(spark, data_dir, "sheet_rows", pace.files_per_batch)
    deduplicated_df = sheet_rows_df.dropDuplicates(list(sheets.ROW_KEY))
    run_stream(
        deduplicated_df, store, "sheet_ingest", partial(_load_batch, store), pace
    )
    return store.read("catalog")
