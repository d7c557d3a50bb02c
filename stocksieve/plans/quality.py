"""Score catalogue rows and standardise them against the master codes and templates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.operators import (
    conformance,
    corrections,
    loading,
    matching,
    quality,
    staging,
)
from stocksieve.session import materialize, run_concurrently
from stocksieve.sources.schemas import CODE_TABLES, MATERIALS
from stocksieve.sources.store import Output, Store
from stocksieve.sources.tables import read_catalog, read_tables, table_version


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row from 0 to 100 on code, descriptions, language, uniqueness and attributes."""
    scored = quality.score(read_catalog(spark, data_dir, spread=True))
    return scored.select("row_id", "puntaje_calidad", "calidad")


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quality scores by catalogue and by product group within each catalogue."""
    return quality.scorecard(quality.score(read_catalog(spark, data_dir, spread=True)))


def template_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each row's present, missing and unexpected attributes against its code's template."""
    master_tables = read_tables(spark, data_dir, "unspsc_codes", "characteristics")
    return conformance.template_gaps(
        read_catalog(spark, data_dir, spread=True), *master_tables
    )


def standard_description_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite descriptions in the master format: product name, then attributes in rank order."""
    master_tables = read_tables(spark, data_dir, "unspsc_codes", "characteristics")
    return conformance.standard_descriptions(
        read_catalog(spark, data_dir, spread=True), *master_tables
    )


def catalog_code_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate catalogue rows from legacy to current product codes using the master mappings.

    Writes ``migrated_catalog``, where ``codigo`` is the current code if one was found and
    ``codigo_original`` is the input code, and ``unknown_codes``, with row counts per unmapped code.
    """
    tables = read_tables(
        spark, data_dir, "catalog_rows", "unspsc_codes", "code_mappings"
    )
    migrated = conformance.migrate_codes(*tables)
    code_cols = {
        "codigo": F.coalesce("code_v26", "codigo"),
        "codigo_original": F.col("codigo"),
    }
    unknown_by_code = migrated.filter(F.col("outcome") == "unknown").groupBy("code")
    store = Store(spark, out_dir)
    store.commit(
        replace={
            "migrated_catalog": migrated.withColumns(code_cols).drop("code"),
            "unknown_codes": unknown_by_code.agg(F.count("*").alias("n_rows")),
        }
    )
    return store.read("migrated_catalog").select(
        "row_id", "outcome", "unspsc_code_id", "code_v26", "product_name"
    )


def catalog_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage catalogue rows as materials for loading into the master, one row per attribute.

    Legacy codes are migrated and attributes are mapped to the master's names and ranks; unexpected
    attributes keep their label and have no rank. Existing materials include their ``master_id``.
    Writes ``staged_materials`` and exports new materials to the gzipped ``staged_materials_csv``
    for ``master_update``. Every catalogue row goes to either ``staged_rows``, with its material
    hash and non-attribute text, or ``refused_rows``, with its rejection reason.
    """
    catalog = read_catalog(spark, data_dir, spread=True)
    store = Store(spark, out_dir)
    tables = store.working_copies(data_dir, *staging.MASTER_TABLES)
    master_tables = dict(zip(staging.MASTER_TABLES, tables, strict=True))
    processed_rows = materialize(staging.stage(catalog, master_tables))
    staged = materialize(
        staging.attribute_rows(staging.distinct_materials(processed_rows))
    )
    new_materials = staged.filter(F.isnull("master_id")).drop("master_id")
    store.commit(
        replace={
            "staged_materials": staged,
            "staged_materials_csv": Output(new_materials, csv=True, gzip=True),
            "staged_rows": loading.accepted(processed_rows).select(
                "row_id", "description_hash", "remarks"
            ),
            "refused_rows": loading.refused(processed_rows).select("row_id", "reason"),
        }
    )
    return store.read("staged_materials")


def catalog_correction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Correct missing, suspect and legacy product codes, and return the outcome for each row.

    Writes ``corrected_catalog``, ``correction_outcomes`` and ``rows_for_review`` (with any
    suggested code), and appends every changed value to ``update_history``. The job is idempotent
    per ``run_id``, which defaults to the input table version.
    """
    store = Store(spark, out_dir)
    step = f"correction {run_id or table_version(spark, data_dir, 'catalog_rows')}"
    if not store.done(step):
        table_names = "catalog_rows", MATERIALS, *CODE_TABLES
        catalog, materials, *code_tables = read_tables(spark, data_dir, *table_names)
        tasks = {
            "suggestions": partial(matching.suggest_codes, catalog, materials),
            "suspects": partial(matching.find_suspects, catalog, materials),
        }
        proposals = corrections.proposals(**run_concurrently(spark, tasks))
        decisions = materialize(
            corrections.resolve_corrections(catalog, proposals, *code_tables)
        )
        scores = quality.score(catalog).select(
            "row_id", F.col("puntaje_calidad").alias("before")
        )
        score_delta = quality.code_points("new.codigo") - quality.code_points(
            "old.codigo"
        )
        outcomes = decisions.join(scores, "row_id").select(
            "row_id",
            "action",
            F.col("old.codigo").alias("previous_codigo"),
            "new.*",
            F.col("before").alias("score_before"),
            (F.col("before") + score_delta).alias("score_after"),
        )
        changes = decisions.withColumnRenamed("row_id", "id")
        store.commit(
            replace={
                "corrected_catalog": corrections.apply(catalog, decisions),
                "correction_outcomes": outcomes,
                "rows_for_review": corrections.left_for_review(catalog, decisions),
            },
            append={"update_history": loading.audit_entries(changes, "catalog_rows")},
            step=step,
        )
    return store.read("correction_outcomes")
