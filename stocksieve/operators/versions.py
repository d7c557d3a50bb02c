"""Record versioning: select the latest version and track field-level changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksieve.functions.measures import explode_records
from stocksieve.operators.ordering import last_per_key, with_previous_row
from stocksieve.sources.schemas import CATALOG_FIELDS

MATERIAL_KEY = ("catalog_name", "material_id")
# Null timestamps sort first, so an undated row never supersedes a dated one.
VERSION_ORDER = ("exported_at", "row_id")


def changed_fields(
    df: DataFrame,
    old: Column,
    new: Column,
    fields: Sequence[str],
    *extra_cols: Column | str
) -> DataFrame:
    """Return (column_name, old_value, new_value) where the structs ``old`` and ``new`` differ."""
    values = explode_records(
        {"column_name": f, "old_value": old[f], "new_value": new[f]} for f in fields
    )
    return df.select(*extra_cols, values).filter(
        ~F.equal_null("old_value", "new_value")
    )


def current_versions(catalog: DataFrame) -> DataFrame:
    """Return the latest row for each material. This operation is idempotent."""
    return last_per_key(catalog, MATERIAL_KEY, *VERSION_ORDER)


def version_changes(catalog: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive versions of a material."""
    fields = [name for name in CATALOG_FIELDS if name not in MATERIAL_KEY]
    rows_with_id = catalog.filter(F.isnotnull("material_id"))
    with_previous = with_previous_row(rows_with_id, MATERIAL_KEY, VERSION_ORDER, fields)
    with_previous = with_previous.filter(F.isnotnull("previous"))
    changes = changed_fields(
        with_previous,
        F.col("previous"),
        F.struct(*fields),
        fields,
        *MATERIAL_KEY,
        *VERSION_ORDER
    )
    updated_at = F.col("exported_at").alias("updated_at")
    return changes.select(
        "row_id", "column_name", *MATERIAL_KEY, "old_value", "new_value", updated_at
    )
