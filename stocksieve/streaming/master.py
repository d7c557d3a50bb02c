"""Streaming jobs over material attribute rows staged for the master tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.operators import dictionary, loading
from stocksieve.operators.joins import join_skewed_lookup
from stocksieve.operators.ordering import first_per_key
from stocksieve.session import materialize
from stocksieve.sources import files
from stocksieve.sources.keyed import KeyedTable, compact_parts, find_new_rows
from stocksieve.sources.schemas import (
    ATTRIBUTE_FIELDS,
    CODE_TABLES,
    MATERIAL_FIELDS,
    MATERIALS,
    TABLES,
    to_ddl,
)
from stocksieve.sources.store import Store
from stocksieve.sources.tables import read_tables, stream_table, table_path
from stocksieve.streaming.runner import AVAILABLE_NOW, Commit, Pace, run_stream


def _earliest_version(rows: DataFrame) -> DataFrame:
    sort_cols = ["first_staged_at", *MATERIAL_FIELDS]
    nulls_last = [F.struct(F.isnull(name), name) for name in sort_cols]
    versions_df = rows.select("description_hash", *MATERIAL_FIELDS, "first_staged_at")
    return first_per_key(versions_df, ["description_hash"], *nulls_last)


NEW_MATERIALS = KeyedTable("new_materials", _earliest_version)
NEW_ATTRIBUTES = KeyedTable(
    "new_attributes",
    lambda rows: rows.select("description_hash", *ATTRIBUTE_FIELDS).distinct(),
)


def _read_code_tables(store: Store, data_dir: str) -> list[DataFrame]:
    """Read the master code and mapping tables, treating a missing table as empty."""
    return [
        (
            store.working_copies(data_dir, name)[0]
            if store.has(name) or files.exists(store.spark, table_path(data_dir, name))
            else store.spark.createDataFrame([], to_ddl(TABLES[name]))
        )
        for name in CODE_TABLES
    ]


def _publish(store: Store, data_dir: str) -> None:
    """Idempotently publish accumulated materials and attributes to the master's working copy."""
    master_df = store.read(MATERIALS)
    candidates_df = NEW_MATERIALS.read(store).select(
        "description_hash", *MATERIAL_FIELDS
    )
    unmatched_df = loading.unknown_rows(candidates_df, master_df)
    new_df = materialize(
        loading.with_code_ids(unmatched_df, *_read_code_tables(store, data_dir))
    )
    pending_df = loading.pending(new_df)
    attributes_df = NEW_ATTRIBUTES.read(store)
    outputs = {
        "validated_characteristics": join_skewed_lookup(
            attributes_df, pending_df, "description_hash", "anti"
        ),
        "pending_characteristics": join_skewed_lookup(
            attributes_df, pending_df, "description_hash", "semi"
        ),
        "pending_materials": pending_df,
    }
    inserts = {name: find_new_rows(store, name, df) for name, df in outputs.items()}
    inserts[MATERIALS] = loading.admissible(new_df, master_df.select("id"))
    store.commit(append=inserts)
    for name in inserts:
        compact_parts(store, name)


def stream_master_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally load materials that were not in the master when the stream first started.

    Each material takes its fields from its earliest row and is upserted into ``NEW_MATERIALS``
    and ``NEW_ATTRIBUTES``; rows with a null hash are appended to ``rows_without_hash``. Whenever
    the stream catches up, the accumulated materials are inserted into the store's master or marked
    pending, using the same tables as ``master_update``. Later rows never update a master row.
    """
    store = Store(spark, out_dir)
    [master_df] = store.working_copies(data_dir, MATERIALS)
    if not store.has("known_hashes"):
        store.commit(replace={"known_hashes": master_df.select("description_hash")})
    known_hashes_df = store.read("known_hashes")

    def upsert_batch(batch_df: DataFrame, commit: Commit) -> None:
        unmatched_df = materialize(loading.unknown_rows(batch_df, known_hashes_df))
        with_hash_df = unmatched_df.filter(F.isnotnull("description_hash"))
        commit(
            append={
                **NEW_MATERIALS.load(
                    with_hash_df.withColumnRenamed("staged_at", "first_staged_at")
                ),
                **NEW_ATTRIBUTES.load(with_hash_df.filter(F.isnotnull("name"))),
                "rows_without_hash": unmatched_df.filter(F.isnull("description_hash")),
            }
        )
        NEW_MATERIALS.compact(store)
        NEW_ATTRIBUTES.compact(store)
        compact_parts(store, "rows_without_hash")
        if pace.interval:
            _publish(store, data_dir)

    staged_df = stream_table(spark, data_dir, "staged_materials", pace.files_per_batch)
    run_stream(staged_df, store, "master_update", upsert_batch, pace)
    _publish(store, data_dir)
    attributes_by_hash = NEW_ATTRIBUTES.read(store).groupBy("description_hash")
    return (
        NEW_MATERIALS.read(store)
        .join(
            attributes_by_hash.agg(F.count("*").alias("n_attributes")),
            "description_hash",
            "left",
        )
        .fillna({"n_attributes": 0})
    )


def stream_attribute_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Route incoming rows to ``valid_attributes`` or ``invalid_attributes`` by dictionary lookup.

    Returns the valid and invalid row counts per code.
    """
    store = Store(spark, out_dir)
    entries = dictionary.build(
        *read_tables(spark, data_dir, "unspsc_codes", "characteristics")
    )
    is_valid = F.col("valid")

    def route_batch(batch_df: DataFrame, commit: Commit) -> None:
        df = materialize(dictionary.flag_valid(batch_df, entries))
        outputs = {
            "valid_attributes": df.filter(is_valid),
            "invalid_attributes": df.filter(~is_valid),
        }
        commit(append=outputs)
        for name in outputs:
            compact_parts(store, name)

    staged_df = stream_table(spark, data_dir, "staged_materials", pace.files_per_batch)
    run_stream(staged_df, store, "attribute_validation", route_batch, pace)
    routed_df = store.read("valid_attributes").union(store.read("invalid_attributes"))
    return routed_df.groupBy("codigo").agg(
        F.count_if(is_valid).alias("n_valid"),
        F.count_if(~is_valid).alias("n_invalid"),
        F.max(F.when(~is_valid, F.col("staged_at"))).alias("last_invalid_at"),
    )
