"""Parse worksheets stored as (sheet_id, row_no, cells), where row 1 is the header.

A sheet's *layout* is one row with the 1-based cell position of each field. Layouts are joined
to the data rows, so any number of sheets with different column orders load in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksieve.functions.codes import product_code
from stocksieve.functions.measures import (
    first_matching_name,
    all_matching_names,
    percent,
)
from stocksieve.functions.text import header_form
from stocksieve.operators.cleaning import normalize_fields
from stocksieve.operators.joins import join_skewed_lookup
from stocksieve.operators.ordering import number_rows
from stocksieve.sources.tables import MissingColumnsError, require_columns

ROW_KEY = ("sheet_id", "row_no")

# Normalized header synonyms for each catalogue field, in order of preference.
CATALOG_SYNONYMS = {
    "material_id": ("codigo del material", "codigo", "codigo material"),
    "desc_larga": ("descripcion de articulo larga", "desc larga", "descripcion larga"),
    "desc_corta": ("descripcion de articulo corta", "desc corta", "descripcion corta"),
    "unidad": ("unidad de medida principal", "unidad de medida"),
    "grupo": ("grupo norma unspsc", "grupo", "grupo unspsc"),
    "producto": ("producto unspsc", "producto"),
    "categoria": ("codigo de categoria", "cod tipo material"),
    "tipo": ("tipo de articulo", "articulo tipo de articulo de usuario", "tipo"),
}
SHEET_FIELDS = tuple(CATALOG_SYNONYMS)
REQUIRED_FIELDS = ("desc_larga", "producto", "desc_corta")

# The exact header of each column of a template list.
TEMPLATE_HEADERS = {
    "codigo_v14": "Cod. Prod. V14",
    "nombre_v14": "Nombre Producto V4",
    "codigo_v26": "Cod. Prod. V26 ES",
    "nombre_v26": "Nombre Producto V26 ES",
    "plantilla": "plantilla_final",
}


def has_cells() -> Column:
    """Check whether a row has at least one non-null cell."""
    return F.coalesce(F.exists("cells", F.isnotnull), F.lit(False))


def is_accepted() -> Column:
    """Check whether a layout has all required columns."""
    return F.size("missing") == 0


def _header_rows(sheet_rows: DataFrame) -> DataFrame:
    return (
        sheet_rows.filter(F.col("row_no") == 1).select("sheet_id", "cells").distinct()
    )


def data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the non-empty rows below the header."""
    return sheet_rows.filter((F.col("row_no") > 1) & has_cells())


def _locate_header_fields(sheet_rows: DataFrame) -> DataFrame:
    """Return header rows with each field's position: the last match of its preferred synonym."""

    def find_position(synonyms: Sequence[str]) -> Column:
        best_match = F.get(F.array_intersect(F.lit(list(synonyms)), "forms"), 0)
        return (
            F.size("forms") + 1 - F.array_position(F.reverse("forms"), best_match)
        ).cast("int")

    return (
        _header_rows(sheet_rows)
        .withColumn("forms", F.transform("cells", header_form))
        .withColumns(
            {field: find_position(names) for field, names in CATALOG_SYNONYMS.items()}
        )
    )


def map_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per header cell, with its normalized form and mapped field, if any."""
    headers = _locate_header_fields(sheet_rows)
    cells = headers.select("*", F.posexplode("cells").alias("index", "header"))
    pos = F.col("index") + 1
    field = first_matching_name({name: F.col(name) == pos for name in SHEET_FIELDS})
    normal_form = F.get("forms", "index").alias("normal_form")
    return cells.select(
        "sheet_id", pos.alias("pos"), "header", normal_form, field.alias("field")
    )


def catalog_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Return the catalogue layout and ``missing`` required fields of each sheet with a header."""
    missing = all_matching_names(
        {field: F.isnull(field) for field in REQUIRED_FIELDS}
    ).alias("missing")
    n_columns = F.array_size("cells").alias("n_columns")
    return _locate_header_fields(sheet_rows).select(
        "sheet_id", *SHEET_FIELDS, n_columns, missing
    )


def template_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Return the template-list layout and ``missing`` headers of each sheet with a header row."""
    positions = [
        F.nullifzero(F.array_position("cells", header)).cast("int").alias(field)
        for field, header in TEMPLATE_HEADERS.items()
    ]
    missing = all_matching_names(
        {header: F.isnull(field) for field, header in TEMPLATE_HEADERS.items()}
    )
    return (
        _header_rows(sheet_rows)
        .select("sheet_id", *positions)
        .withColumn("missing", missing)
    )


def extract_fields(
    rows: DataFrame, layouts: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Extract (sheet_id, row_no) and the given ``fields`` from the ``rows`` of accepted sheets."""
    cells = [F.try_element_at("cells", field).alias(field) for field in fields]
    with_layout = join_skewed_lookup(
        rows, layouts.filter(is_accepted()), "sheet_id", "inner"
    )
    return with_layout.select(*ROW_KEY, *cells)


def as_catalog(sheet_rows: DataFrame) -> DataFrame:
    """Return the cleaned rows of accepted sheets, with a ``row_id`` and the product ``codigo``."""
    rows = extract_fields(
        data_rows(sheet_rows), catalog_layouts(sheet_rows), SHEET_FIELDS
    )
    numbered = number_rows(rows.distinct(), "row_id", 1, ROW_KEY)
    return normalize_fields(numbered, SHEET_FIELDS).withColumn(
        "codigo", product_code("producto")
    )


def map_cells_to_fields(
    headers: Sequence[str | None], rows: DataFrame, source: str
) -> DataFrame:
    """Map cell arrays to catalogue fields, for ``rows`` that share the same raw ``headers``."""
    header_row = rows.sparkSession.range(1).select(
        F.col("id").alias("sheet_id"),
        F.lit(1).alias("row_no"),
        F.lit(list(headers)).cast("array<string>").alias("cells"),
    )
    layout = catalog_layouts(header_row).first()
    require_columns(
        [field for field in SHEET_FIELDS if layout[field]], REQUIRED_FIELDS, source
    )
    positions = {field: F.lit(layout[field]).cast("int") for field in SHEET_FIELDS}
    mapped = rows.select(
        *[F.try_element_at("cells", pos).alias(f) for f, pos in positions.items()]
    )
    return mapped.withColumn("codigo", product_code("producto"))


def validate_sheets(
    sheet_rows: DataFrame, layouts: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Return each sheet's layout, ``accepted`` flag, and row counts before and after cleaning."""
    is_data = F.col("row_no") > 1
    sheet_counts = (
        sheet_rows.select(
            "sheet_id", "row_no", "file_name", has_cells().alias("filled")
        )
        .distinct()
        .groupBy("sheet_id")
        .agg(
            F.min("file_name").alias("file_name"),
            F.count_if(is_data).alias("rows_before"),
            F.count_if(is_data & F.col("filled")).alias("rows_after"),
        )
    )
    pct_removed = percent(F.col("rows_before") - F.col("rows_after"), "rows_before")
    return (
        sheet_counts.join(layouts, "sheet_id", "left")
        .withColumn("missing", F.coalesce("missing", F.lit(list(required))))
        .withColumns({"accepted": is_accepted(), "pct_removed": pct_removed})
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return (sheet_id, file_name, missing) for the sheets that failed validation."""
    return validated.filter(~is_accepted()).select("sheet_id", "file_name", "missing")


def require_accepted_sheet(validated: DataFrame) -> None:
    """Raise an error listing the missing columns if there are sheets but none is accepted."""
    if validated.filter(is_accepted()).isEmpty():
        missing = [
            name
            for (name,) in validated.select(F.explode("missing")).distinct().collect()
        ]
        if missing:
            raise MissingColumnsError(
                f"No worksheet loads; they lack {', '.join(sorted(missing))}"
            )


def row_counts(validated: DataFrame) -> DataFrame:
    """Return each accepted sheet's row counts before and after dropping empty rows."""
    count_columns = "rows_before", "rows_after", "pct_removed"
    return validated.filter(is_accepted()).select(
        "sheet_id", "file_name", *count_columns
    )


def as_templates(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the raw rows of template-list sheets and the validation results for all sheets."""
    layouts = template_layouts(sheet_rows)
    rows = extract_fields(
        data_rows(sheet_rows), layouts, list(TEMPLATE_HEADERS)
    ).distinct()
    return rows, validate_sheets(sheet_rows, layouts, list(TEMPLATE_HEADERS.values()))
