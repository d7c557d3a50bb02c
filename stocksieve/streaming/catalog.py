"""Streaming jobs over exported catalog rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.functions.measures import utc_day
from stocksieve.functions.text import is_missing, order_free_key
from stocksieve.operators import matching
from stocksieve.operators.ordering import last_per_key
from stocksieve.operators.profiles import SHORT_TEXT_LENGTH
from stocksieve.operators.versions import MATERIAL_KEY, VERSION_ORDER
from stocksieve.sources.keyed import KeyedTable, compact_parts
from stocksieve.sources.schemas import MATERIALS
from stocksieve.sources.store import Store
from stocksieve.sources.tables import read_table, stream_table
from stocksieve.streaming.runner import (
    AVAILABLE_NOW,
    Commit,
    Pace,
    merge_stream,
    run_stream,
)


def _latest_with_count(versions: DataFrame) -> DataFrame:
    payload = F.struct("row_id", "exported_at", "desc_larga", "desc_corta", "codigo")
    latest_df = versions.groupBy(*MATERIAL_KEY).agg(
        F.max_by(payload, F.struct(*VERSION_ORDER)).alias("latest"),
        F.sum("n_versions").alias("n_versions"),
    )
    return latest_df.select(*MATERIAL_KEY, "latest.*", "n_versions")


def _running_totals_table(name: str, *keys: str) -> KeyedTable:
    """Define a table of streaming aggregates. Counts only increase, so the highest is the latest."""
    return KeyedTable(name, lambda updates_df: last_per_key(updates_df, keys, "n_rows"))


MATERIAL_VERSIONS = KeyedTable("material_versions", _latest_with_count)
DUPLICATE_GROUPS = _running_totals_table("duplicate_groups", "description_key")
DAILY_COMPLETENESS = _running_totals_table(
    "daily_completeness", "catalog_name", "export_day"
)


def stream_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each material's latest version and version count into ``MATERIAL_VERSIONS``."""
    catalog_df = stream_table(spark, data_dir, "catalog_rows", pace.files_per_batch)
    versions_df = catalog_df.filter(F.isnotnull("material_id")).withColumn(
        "n_versions", F.lit(1)
    )
    return merge_stream(versions_df, Store(spark, out_dir), MATERIAL_VERSIONS, pace)


def stream_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track duplicate long descriptions across the full stream history in ``DUPLICATE_GROUPS``."""
    groups_df = (
        stream_table(spark, data_dir, "catalog_rows", pace.files_per_batch)
        .filter(F.isnotnull("desc_larga"))
        .groupBy(order_free_key("desc_larga").alias("description_key"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.min("exported_at").alias("first_seen"),
            F.max("exported_at").alias("last_seen"),
        )
        .filter(F.col("n_rows") > 1)
    )
    return merge_stream(
        groups_df, Store(spark, out_dir), DUPLICATE_GROUPS, pace, "update"
    )


def stream_daily_completeness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count missing codes and descriptions per catalog and UTC day in ``DAILY_COMPLETENESS``."""
    daily_counts_df = (
        stream_table(spark, data_dir, "catalog_rows", pace.files_per_batch)
        .groupBy("catalog_name", utc_day("exported_at").alias("export_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_missing("codigo")).alias("n_without_code"),
            F.count_if(is_missing("desc_larga")).alias("n_without_long"),
            F.count_if(is_missing("desc_corta")).alias("n_without_short"),
            F.count_if(F.length("desc_corta").between(1, SHORT_TEXT_LENGTH)).alias(
                "n_brief_short"
            ),
        )
    )
    return merge_stream(
        daily_counts_df, Store(spark, out_dir), DAILY_COMPLETENESS, pace, "update"
    )


def stream_code_suggestion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Suggest a code for each incoming uncoded row, appending to ``streamed_suggestions``.

    The master index is built and persisted on the first run, so restarts use the same index.
    """
    store = Store(spark, out_dir)
    if not store.has("master_vectors"):
        terms_df, vectors_df = matching.index_master(
            read_table(spark, data_dir, MATERIALS)
        )
        store.commit(replace={"master_terms": terms_df, "master_vectors": vectors_df})
    index = store.read("master_terms"), store.read("master_vectors")

    def suggest_codes(batch_df: DataFrame, commit: Commit) -> None:
        commit(
            append={
                "streamed_suggestions": matching.suggest_from_index(batch_df, *index)
            }
        )
        compact_parts(store, "streamed_suggestions")

    catalog_df = stream_table(spark, data_dir, "catalog_rows", pace.files_per_batch)
    run_stream(
        matching.uncoded_rows(catalog_df), store, "code_suggestion", suggest_codes, pace
    )
    return store.read("streamed_suggestions")
