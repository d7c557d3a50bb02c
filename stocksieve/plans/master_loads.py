"""Jobs that modify the master material tables.

The jobs operate on working copies in the output directory and never modify the input, so jobs that
share an ``out_dir`` see each other's changes. Each job writes all its tables in a single commit and
inserts only missing rows, so it is idempotent and safe to rerun or restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.operators import dictionary, loading, materials
from stocksieve.operators.joins import join_skewed_lookup
from stocksieve.operators.ordering import assign_ids
from stocksieve.session import materialize
from stocksieve.sources.csv import read_csv
from stocksieve.sources.keyed import find_new_rows
from stocksieve.sources.schemas import (
    ATTRIBUTE_FIELDS,
    CODE_TABLES,
    LINKS,
    MATERIAL_FIELDS,
    MATERIALS,
    PAIRS,
    TABLES,
    VALUES,
)
from stocksieve.sources.store import Store
from stocksieve.sources.tables import read_table


def master_update(
    spark: SparkSession, data_dir: str, staged_csv: str, out_dir: str | None = None
) -> DataFrame:
    """Append new materials from a processed catalogue file to the master.

    ``staged_csv`` has the ``staged_materials`` schema. Attributes are appended to
    ``validated_characteristics``. Materials whose code does not resolve to a current code go to
    ``pending_materials`` and ``pending_characteristics``. Rows with a missing hash, or a hash
    shared by different materials, go to ``quarantined_rows``. Returns the rows written by this
    run, one per attribute; ``unspsc_code_id`` is null for pending materials.
    """
    material_cols = ["description_hash", *MATERIAL_FIELDS]
    attribute_cols = ["description_hash", *ATTRIBUTE_FIELDS]
    required_cols = [*material_cols, *ATTRIBUTE_FIELDS]
    staged = read_csv(
        spark, staged_csv, TABLES["staged_materials"], required_cols, keep_empty=True
    )
    store = Store(spark, out_dir)
    existing, *code_tables = store.working_copies(data_dir, MATERIALS, *CODE_TABLES)

    validated = materialize(
        loading.with_code_ids(loading.screen_new_rows(staged, existing), *code_tables)
    )
    valid_rows = loading.accepted(validated)
    new_materials = valid_rows.select(*material_cols, "unspsc_code_id").distinct()
    pending_tables = {
        "pending_materials": loading.pending(valid_rows).select(material_cols),
        "pending_characteristics": loading.pending(valid_rows).select(attribute_cols),
    }
    store.commit(
        append={
            MATERIALS: loading.admissible(new_materials, existing.select("id")),
            "validated_characteristics": valid_rows.dropna(
                subset="unspsc_code_id"
            ).select(attribute_cols),
            **{
                name: find_new_rows(store, name, df)
                for name, df in pending_tables.items()
            },
        },
        replace={"quarantined_rows": loading.refused(validated).drop("unspsc_code_id")},
    )
    read_appended = store.last_written
    pending_materials = store.read("pending_materials").intersect(
        pending_tables["pending_materials"]
    )
    batch_materials = read_appended(MATERIALS).unionByName(
        pending_materials, allowMissingColumns=True
    )
    attributes = read_appended("validated_characteristics").union(
        read_appended("pending_characteristics")
    )
    return join_skewed_lookup(attributes, batch_materials, "description_hash").select(
        *required_cols, "unspsc_code_id"
    )


def value_pairs_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert missing values and pairs for staged materials, and return new and existing ids."""
    store = Store(spark, out_dir)
    codes, characteristics, values, pairs = store.working_copies(
        data_dir, "unspsc_codes", "characteristics", VALUES, PAIRS
    )
    staged = read_table(spark, data_dir, "staged_materials")
    valid_attributes = loading.storable_attributes(
        staged, dictionary.build(codes, characteristics)
    )
    resolved = loading.resolve_pairs(valid_attributes, values, pairs)
    store.commit(append={VALUES: resolved.new_values, PAIRS: resolved.new_pairs})
    return resolved.ids.select(
        "characteristic_id",
        "value",
        "value_id",
        "cvm_id",
        "value_is_new",
        "pair_is_new",
    )


def master_star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new staged materials into the normalised material, value, pair and link tables.

    Rejected rows are written to ``refused_materials`` and ``refused_attributes``. Returns the
    loaded materials with their attributes, read back from the output tables.
    """
    store = Store(spark, out_dir)
    existing, codes, characteristics, values, pairs, links = store.working_copies(
        data_dir, MATERIALS, "unspsc_codes", "characteristics", VALUES, PAIRS, LINKS
    )
    staged = read_table(spark, data_dir, "staged_materials")
    new_rows = loading.unknown_rows(staged, existing)
    candidates = materialize(loading.screen_materials(new_rows, codes))
    new_materials = assign_ids(
        loading.accepted(candidates), existing.select("id"), links.select("material_id")
    )
    attributes = materialize(
        loading.screen_attributes(new_rows, new_materials, characteristics)
    )
    attribute_inserts = loading.attribute_additions(
        loading.accepted(attributes), values, pairs, links
    )
    store.commit(
        append={MATERIALS: new_materials, **attribute_inserts},
        replace={
            "refused_materials": loading.rows_of_refused(staged, candidates),
            "refused_attributes": loading.refused(attributes),
        },
    )
    appended = store.last_written(MATERIALS), store.last_written(LINKS)
    return loading.linked_values(*appended, store.read(PAIRS), store.read(VALUES))


def master_change_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update existing materials from their latest staged version, and return the changed values.

    Appends the changes to ``update_history`` and writes the number of updated materials to
    ``update_summary``.
    """
    store = Store(spark, out_dir)
    [existing] = store.working_copies(data_dir, MATERIALS)
    staged = read_table(spark, data_dir, "staged_materials")
    updates = materialize(loading.pending_updates(existing, staged))
    store.commit(
        replace={
            MATERIALS: loading.apply_updates(existing, updates),
            "update_summary": updates.agg(F.count("*").alias("updated_materials")),
        },
        append={"update_history": loading.audit_entries(updates, MATERIALS)},
    )
    changes = store.last_written("update_history").drop("updated_at")
    return changes.withColumnRenamed("record_id", "material_id")


def master_retire_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate materials by code and attribute pairs, deleting duplicates and their links.

    The deletions are appended to ``retired_materials`` and returned.
    """
    store = Store(spark, out_dir)
    existing, links = store.working_copies(data_dir, MATERIALS, LINKS)
    duplicates = materialize(materials.entered_twice(existing, links))
    duplicate_ids = duplicates.select("material_id")
    store.commit(
        replace={
            MATERIALS: existing.join(duplicate_ids.toDF("id"), "id", "anti"),
            LINKS: join_skewed_lookup(links, duplicate_ids, "material_id", "anti"),
        },
        append={"retired_materials": duplicates},
    )
    return store.last_written("retired_materials")
