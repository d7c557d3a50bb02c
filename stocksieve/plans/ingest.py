"""Ingest uploads and exports into standard catalogue and template tables."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.functions.codes import clean_code
from stocksieve.operators import (
    cleaning,
    language,
    profiles,
    sheets,
    templates,
    versions,
)
from stocksieve.operators.ordering import number_rows
from stocksieve.session import materialize, run_concurrently
from stocksieve.sources.csv import read_csv, read_raw_csv
from stocksieve.sources.keyed import KeyedTable
from stocksieve.sources.schemas import CATALOG_FIELDS, TABLES
from stocksieve.sources.store import Output, Store
from stocksieve.sources.tables import (
    read_catalog,
    read_table,
    table_path,
    table_version,
)
from stocksieve.sources.workbooks import read_workbooks

CURRENT_MATERIALS = KeyedTable("current_materials", versions.current_versions)
UNIDENTIFIED_ROWS = KeyedTable("rows_without_material_id", lambda df: df.distinct())

_LOAD_CUTOFFS = (datetime(2024, 9, 1, tzinfo=UTC), datetime(2025, 5, 1, tzinfo=UTC))


def workbook_import(spark: SparkSession, data_dir: str, source_path: str) -> DataFrame:
    """Append the .xlsx files at or under ``source_path`` to ``sheet_rows`` and return the table.

    Re-importing a file is safe: it appends duplicate rows, which all jobs deduplicate.
    """
    imported = read_workbooks(spark, source_path)
    imported.write.mode("append").parquet(table_path(data_dir, "sheet_rows"))
    return read_table(spark, data_dir, "sheet_rows")


def csv_import(spark: SparkSession, data_dir: str, source_path: str) -> DataFrame:
    """Create and return the ``catalog_rows`` table from a CSV export with free-form headers.

    ``source_path`` is a file or a directory of files with the same headers. Headers are mapped as
    for worksheets, and the code is extracted from the product label. Nothing is overwritten.
    """
    fields = sheets.map_cells_to_fields(
        *read_raw_csv(spark, source_path), source=source_path
    )
    rows = number_rows(fields, "row_id", 1).withColumns(
        {
            "catalog_name": F.lit(PurePosixPath(source_path).name),
            "exported_at": F.current_timestamp(),
            "idioma": F.lit(None).cast("string"),
        }
    )
    rows.select(*TABLES["catalog_rows"]).write.parquet(
        table_path(data_dir, "catalog_rows")
    )
    return read_catalog(spark, data_dir)


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue field that each worksheet header maps to."""
    return sheets.map_headers(read_table(spark, data_dir, "sheet_rows"))


def sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload is a valid catalogue and how many empty rows are dropped."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    layouts = sheets.catalog_layouts(sheet_rows)
    return sheets.validate_sheets(sheet_rows, layouts, sheets.REQUIRED_FIELDS).select(
        "sheet_id",
        "accepted",
        F.col("missing").alias("missing_fields"),
        F.coalesce("n_columns", F.lit(0)).alias("n_columns"),
        "rows_before",
        "rows_after",
        "pct_removed",
    )


def _load_or_train_language_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    if model_dir:
        return Store(spark, model_dir).read("language_model")
    labelled = language.labelled_rows(read_catalog(spark, data_dir, spread=True))
    return materialize(language.learn(labelled))


def load_uploads(
    sheet_rows: DataFrame, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Combine the accepted worksheets into one cleaned catalogue with codes and language labels."""
    spark = sheet_rows.sparkSession
    steps = {
        "rows": lambda: materialize(sheets.as_catalog(sheet_rows)),
        "model": partial(_load_or_train_language_model, spark, data_dir, model_dir),
    }
    return materialize(
        language.label(keys=["row_id"], **run_concurrently(spark, steps))
    )


def catalog_sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Load catalogue worksheets with free-form headers into one cleaned, language-labelled table.

    The language model is trained on the labelled rows of ``catalog_rows``, unless ``model_dir``
    points to an output directory of ``language_detection``. Writes ``catalog``,
    ``rejected_sheets``, ``sheet_row_counts`` and ``field_completeness``.
    """
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    layouts = materialize(sheets.catalog_layouts(sheet_rows))
    raw = sheets.extract_fields(
        sheets.data_rows(sheet_rows), layouts, sheets.SHEET_FIELDS
    )
    cleaned, model = run_concurrently(
        spark,
        {
            "cleaned": lambda: materialize(
                cleaning.normalize_fields(raw.distinct(), sheets.SHEET_FIELDS)
            ),
            "model": partial(_load_or_train_language_model, spark, data_dir, model_dir),
        },
    ).values()
    validation_results = sheets.validate_sheets(
        sheet_rows, layouts, sheets.REQUIRED_FIELDS
    )

    store = Store(spark, out_dir)
    store.commit(
        replace={
            "catalog": language.label(cleaned, sheets.ROW_KEY, model),
            "rejected_sheets": sheets.rejected(validation_results),
            "sheet_row_counts": sheets.row_counts(validation_results),
            "field_completeness": profiles.completeness(cleaned, sheets.SHEET_FIELDS),
        }
    )
    return store.read("catalog")


def template_sheet_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the template worksheets and resolve each row's final code and name.

    Writes ``templates``, ``rejected_sheets`` and ``cleaning_report``.
    """
    raw, validation_results = sheets.as_templates(
        read_table(spark, data_dir, "sheet_rows")
    )
    store = Store(spark, out_dir)
    store.commit(
        replace={
            "templates": templates.resolve_uploaded_templates(raw),
            "rejected_sheets": sheets.rejected(validation_results),
            "cleaning_report": templates.cleaning_summary(raw, clean_code),
        }
    )
    return store.read("templates")


def catalog_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalogue as ``catalog_csv`` and read it back.

    All values are preserved, except that empty strings are read back as null.
    """
    columns = TABLES["catalog_rows"]
    store = Store(spark, out_dir)
    catalog = read_catalog(spark, data_dir, spread=True).select(*columns)
    store.commit(replace={"catalog_csv": Output(catalog, csv=True)})
    return read_csv(spark, store.folders("catalog_csv")[0], columns)


def catalog_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty rows and normalize all text to lowercase ASCII with consistent separators."""
    rows = read_catalog(spark, data_dir, spread=True).filter(cleaning.has_content())
    return cleaning.normalize_fields(
        rows.select("row_id", *CATALOG_FIELDS), CATALOG_FIELDS
    )


def description_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the long descriptions into one row per 'label: value' attribute."""
    return cleaning.explode_attributes(read_catalog(spark, data_dir, spread=True))


def merge_catalog_load(store: Store, batch: DataFrame, batch_id: str) -> None:
    """Upsert a batch of catalogue rows into ``CURRENT_MATERIALS``, unless already committed.

    Rows without a material ID are written to ``UNIDENTIFIED_ROWS`` in the same commit.
    """
    step = f"catalog load {batch_id}"
    if store.done(step):
        return
    has_id = F.isnotnull("material_id")
    upserts = CURRENT_MATERIALS.load(batch.filter(has_id))
    store.commit(
        append=upserts | UNIDENTIFIED_ROWS.load(batch.filter(~has_id)), step=step
    )
    CURRENT_MATERIALS.compact(store)
    UNIDENTIFIED_ROWS.compact(store)


def catalog_current_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = _LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert one batch per export period, keeping the latest version of each material.

    Versions are ordered by export time, then row_id, so late-arriving rows never overwrite newer
    ones.
    """
    catalog = read_catalog(spark, data_dir)
    version = table_version(spark, data_dir, "catalog_rows")
    store = Store(spark, out_dir)
    batches = cleaning.split_by_period(catalog, cutoffs)
    for start, end, batch in zip(
        [None, *cutoffs], [*cutoffs, None], batches, strict=True
    ):
        merge_catalog_load(store, batch, f"{version} from {start} to {end}")
    return CURRENT_MATERIALS.read(store)


def material_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field that changed between consecutive exports of a material."""
    return versions.version_changes(read_catalog(spark, data_dir))
