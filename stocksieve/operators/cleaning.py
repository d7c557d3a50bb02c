"""Row-level cleaning and parsing of catalogue data."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksieve.functions import descriptions
from stocksieve.functions.text import normalize, unify_separators
from stocksieve.sources.schemas import CATALOG_FIELDS, DESCRIPTION_FIELDS

# Default batch boundaries for jobs that replay a table as incremental loads.
DEFAULT_CUTOFFS = (datetime(2025, 1, 1, tzinfo=UTC),)


def has_content() -> Column:
    """Return a predicate that is true when any catalogue field is non-null."""
    return F.isnotnull(F.coalesce(*CATALOG_FIELDS))


def tidy(catalog: DataFrame) -> DataFrame:
    """Drop rows whose catalogue fields are all null and trim spaces from each field."""
    return catalog.filter(has_content()).withColumns(
        {name: F.trim(name) for name in CATALOG_FIELDS}
    )


def normalize_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Normalise ``fields`` to lower-case ASCII and standardise separators in description fields."""
    normalized_cols = {name: normalize(name) for name in fields}
    for name in set(fields) & set(DESCRIPTION_FIELDS):
        normalized_cols[name] = unify_separators(normalized_cols[name])
    return df.withColumns(normalized_cols)


def split_by_period(catalog: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split rows by ``exported_at`` at the ascending ``cutoffs``; nulls go in the last batch."""
    exported_at = F.col("exported_at")
    batches = []
    for start, end in pairwise([None, *cutoffs, None]):
        at_or_after_start = F.lit(True) if start is None else exported_at >= start
        in_period = (
            at_or_after_start | exported_at.isNull()
            if end is None
            else at_or_after_start & (exported_at < end)
        )
        batches.append(catalog.filter(in_period))
    return batches


def explode_attributes(catalog: DataFrame) -> DataFrame:
    """Return (row_id, pos, name, value) for each 'label: value' attribute in the long descriptions."""
    attributes = F.posexplode(descriptions.attribute_pieces("desc_larga")).alias(
        "index", "piece"
    )
    return catalog.select("row_id", attributes).select(
        "row_id",
        (F.col("index") + 1).alias("pos"),
        descriptions.extract_attribute_label("piece").alias("name"),
        descriptions.piece_value("piece").alias("value"),
    )


def flag_verified_products(catalog: DataFrame) -> DataFrame:
    """Add ``product_text``, ``description_start`` and ``verified`` (their case-insensitive match)."""
    return catalog.withColumns(
        {
            "product_text": descriptions.product_text("producto"),
            "description_start": descriptions.description_start("desc_larga"),
        }
    ).withColumn("verified", F.lower("product_text") == F.lower("description_start"))
