"""Validate the template list and load it into the master code and attribute tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.functions.codes import clean_code
from stocksieve.functions.measures import first_matching_name
from stocksieve.operators import loading, sheets, templates
from stocksieve.operators.joins import join_skewed_lookup
from stocksieve.operators.ordering import assign_ids, number_rows
from stocksieve.session import materialize, run_concurrently
from stocksieve.sources.schemas import MAX_NAME_LENGTH, TABLES
from stocksieve.sources.store import Output, Outputs, Store
from stocksieve.sources.tables import read_table, table_version


def _read_resolved_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return templates.resolve_templates(read_table(spark, data_dir, "template_rows"))


def _add_mapping_provenance(mappings: DataFrame) -> DataFrame:
    provenance = {"created_at": F.current_timestamp(), "source": F.lit("template list")}
    return mappings.withColumns(provenance).select(*TABLES["code_mappings"])


def template_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct codes remaining after cleaning the template list."""
    return templates.cleaning_summary(
        read_table(spark, data_dir, "template_rows"), clean_code
    )


def template_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing codes and names, attributes per code and duplicate attributes in templates."""
    return templates.quality_report(read_table(spark, data_dir, "template_rows"))


def template_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List template rows with duplicate codes and flag the row that deduplication keeps."""
    return templates.find_duplicate_code_rows(_read_resolved_templates(spark, data_dir))


def collation_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attribute names that collide under a case- and accent-insensitive collation."""
    return templates.find_spelling_collisions(_read_resolved_templates(spark, data_dir))


def _build_initial_master(
    codes: DataFrame, mappings: DataFrame, attributes: DataFrame
) -> Outputs:
    """Assign IDs and return the three master tables and their CSV exports, keyed by table name."""
    id_tasks = {
        "codes": partial(number_rows, codes, "id", 1, ["row_id"]),
        "attributes": partial(number_rows, attributes, "id", 1),
    }
    codes, attributes = run_concurrently(codes.sparkSession, id_tasks).values()
    attributes = join_skewed_lookup(
        attributes, loading.code_ids(codes), "code_v26", "inner"
    )
    mappings = join_skewed_lookup(
        mappings, loading.code_ids(codes), "code_v26", "inner"
    )
    exports = {
        "unspsc_codes_csv": codes.select("code_v26", "code_v14", "product_name"),
        "code_mappings_csv": mappings.select("code_v14", "code_v26"),
        "characteristics_csv": attributes.select("code_v26", "name", "hierarchy_level"),
    }
    return {
        **{name: Output(df, csv=True) for name, df in exports.items()},
        "unspsc_codes": codes.select(*TABLES["unspsc_codes"]),
        "code_mappings": _add_mapping_provenance(mappings),
        "characteristics": attributes.select(*TABLES["characteristics"]),
    }


def _build_from_template_list(template_rows: DataFrame) -> Outputs:
    resolved = templates.resolve_templates(template_rows)
    table_builders = templates.codes, templates.mappings, templates.characteristics
    return {
        "validation_counts": templates.quality_report(template_rows),
        "repeated_codes": templates.find_duplicate_code_rows(resolved),
        **_build_initial_master(
            *[build_table(resolved) for build_table in table_builders]
        ),
    }


def _build_from_template_sheets(store: Store, sheet_rows: DataFrame) -> Outputs:
    raw_templates, sheet_validation = sheets.as_templates(sheet_rows)
    sheet_validation = materialize(sheet_validation)
    store.commit(replace={"rejected_sheets": sheets.rejected(sheet_validation)})
    sheets.require_accepted_sheet(sheet_validation)
    raw_templates = number_rows(raw_templates, "row_id", 1, sheets.ROW_KEY)
    row_validation = loading.screen_templates(
        templates.resolve_uploaded_templates(raw_templates)
    )
    valid_templates = loading.accepted(row_validation)
    codes = materialize(loading.screen_old_codes(templates.codes(valid_templates)))
    mappings = loading.screen_mappings(templates.mappings(valid_templates))
    rejection_reason = first_matching_name(
        {"name_too_long": F.length("name") > MAX_NAME_LENGTH}
    )
    attributes = templates.characteristics(valid_templates).withColumn(
        "reason", rejection_reason
    )
    unique_codes = codes.withColumn(
        "code_v14", F.when(F.isnull("reason"), F.col("code_v14"))
    )
    return {
        "validation_counts": templates.quality_report(raw_templates, clean_code),
        "repeated_codes": templates.find_duplicate_code_rows(valid_templates).join(
            valid_templates.select("row_id", *sheets.ROW_KEY), "row_id"
        ),
        "quarantined_templates": loading.refused(row_validation),
        "old_codes_held_back": loading.refused(codes).select(
            "code_v26", "code_v14", "reason"
        ),
        "mappings_held_back": loading.refused(mappings),
        "characteristics_held_back": loading.refused(attributes),
        **_build_initial_master(
            unique_codes, loading.accepted(mappings), loading.accepted(attributes)
        ),
    }


def _bootstrap_master(
    store: Store,
    data_dir: str,
    source_table: str,
    build_outputs: Callable[[DataFrame], Outputs],
) -> DataFrame:
    """Idempotently load an empty master and return its rows with their current codes."""
    source_df = read_table(store.spark, data_dir, source_table)
    step = f"first load {table_version(store.spark, data_dir, source_table)}"
    if not store.done(step):
        if store.has("unspsc_codes"):
            raise ValueError(
                f"{store.folder} already holds a master; merge further lists into it"
            )
        store.commit(replace=build_outputs(source_df), step=step)
    codes = store.read("unspsc_codes")
    combined = codes.withColumnsRenamed(
        {"product_name": "name", "id": "unspsc_code_id"}
    )
    combined = combined.withColumn("table_name", F.lit("unspsc_codes"))
    for name in ("code_mappings", "characteristics"):
        df = join_skewed_lookup(
            store.read(name), loading.code_ids(codes), "unspsc_code_id", "inner"
        )
        df = df.withColumn("table_name", F.lit(name))
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.select(
        "table_name",
        "unspsc_code_id",
        "code_v26",
        "code_v14",
        "name",
        "hierarchy_level",
    )


def reference_tables_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the master codes, legacy code mappings and attributes from the template list.

    Writes ``unspsc_codes``, ``code_mappings`` and ``characteristics``, a CSV export of each,
    ``validation_counts`` and ``repeated_codes``. Returns the loaded rows. Reruns skip the load.
    """
    master_df = _bootstrap_master(
        Store(spark, out_dir), data_dir, "template_rows", _build_from_template_list
    )
    return master_df.drop("unspsc_code_id")


def template_sheets_to_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the master tables from uploaded template worksheets, enforcing all constraints.

    Writes the same outputs as :func:`reference_tables_build`. Rejected records are written with
    their reasons to ``rejected_sheets``, ``quarantined_templates``, ``old_codes_held_back``,
    ``mappings_held_back`` and ``characteristics_held_back``. Fails if no worksheet is accepted.
    """
    store = Store(spark, out_dir)
    return _bootstrap_master(
        store, data_dir, "sheet_rows", partial(_build_from_template_sheets, store)
    )


def code_master_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a template list into the code table and return the merged table.

    Existing codes keep their IDs and have their names updated; new codes get new IDs. Updates
    the working copy of ``unspsc_codes``, logs name changes in ``update_history`` and writes
    invalid rows to ``quarantined_products``.
    """
    store = Store(spark, out_dir)
    [codes] = store.working_copies(data_dir, "unspsc_codes")
    products = loading.screen_products(
        templates.product_rows(_read_resolved_templates(spark, data_dir))
    )
    merged = materialize(loading.merge_codes(codes, loading.accepted(products)))
    name_changes = merged.filter(F.col("outcome") == "updated").select(
        "id",
        F.struct(F.col("old_name").alias("product_name")).alias("old"),
        F.struct("product_name").alias("new"),
    )
    store.commit(
        replace={
            "unspsc_codes": merged.select(codes.columns),
            "quarantined_products": loading.refused(products),
        },
        append={"update_history": loading.audit_entries(name_changes, "unspsc_codes")},
    )
    return merged.select("id", "code_v26", "product_name", "outcome")


def code_mappings_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the template list's code mappings, allowing one current code per legacy code.

    Appends to the working copy of ``code_mappings`` and writes ``mappings_held_back``.
    """
    store = Store(spark, out_dir)
    master_tables = store.working_copies(data_dir, "unspsc_codes", "code_mappings")
    incoming = templates.mappings(_read_resolved_templates(spark, data_dir))
    classified = materialize(loading.judge_mappings(incoming, *master_tables))
    store.commit(
        append={"code_mappings": _add_mapping_provenance(loading.inserted(classified))},
        replace={"mappings_held_back": loading.held_back(classified)},
    )
    return classified


def characteristics_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the template list's attributes for codes that already exist in the master.

    Appends to the working copy of ``characteristics`` and writes ``characteristics_held_back``.
    """
    store = Store(spark, out_dir)
    codes, existing = store.working_copies(data_dir, "unspsc_codes", "characteristics")
    incoming = templates.characteristics(_read_resolved_templates(spark, data_dir))
    classified = materialize(loading.judge_characteristics(incoming, codes, existing))
    store.commit(
        append={
            "characteristics": assign_ids(
                loading.inserted(classified), existing.select("id")
            )
        },
        replace={"characteristics_held_back": loading.held_back(classified)},
    )
    return classified
