"""Apply product code corrections to the catalogue they were generated from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksieve.operators.conformance import migrate_codes
from stocksieve.operators.joins import flag_bloom_matches, apply_bloom_filter
from stocksieve.operators.matching import VERY_SIMILAR

CORRECTED_FIELDS = ("codigo", "producto")


def proposals(suggestions: DataFrame, suspects: DataFrame) -> DataFrame:
    """Combine suggestions and suspect codes into (row_id, codigo_sugerido, trusted) proposals.

    The inputs are disjoint: a row without a code is never a suspect.
    """
    is_trusted = (F.col("similarity") >= VERY_SIMILAR).alias("trusted")
    replacements = suspects.select("row_id", "codigo_sugerido", F.lit(True))
    return (
        suggestions.select("row_id", "codigo_sugerido", is_trusted)
        .union(replacements)
        .dropna()
    )


def resolve_corrections(
    catalog: DataFrame, proposed: DataFrame, codes: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return each row's ``action``, optional ``codigo_sugerido``, and ``old`` and ``new`` fields.

    A trusted proposal that resolves to a current code fills or replaces the row's code. Otherwise
    the existing code is migrated, and rows without a usable code are marked for review.
    """
    trusted = proposed.withColumn(
        "codigo", F.when(F.col("trusted"), F.col("codigo_sugerido"))
    )
    migrated_proposals = migrate_codes(trusted, codes, mappings).selectExpr(
        "row_id",
        "codigo_sugerido",
        "code_v26 AS offered",
        "product_name AS offered_name",
    )
    migrated_catalog = migrate_codes(
        catalog.select("row_id", *CORRECTED_FIELDS), codes, mappings
    )
    action = (
        F.when(
            F.isnull("code_v26"), F.nvl2("offered", F.lit("filled"), F.lit("review"))
        )
        .when(F.col("offered") != F.col("code_v26"), "replaced")
        .otherwise(F.col("outcome"))
    )
    code = F.coalesce("offered", "code_v26", "codigo")
    label = F.concat(code, F.lit(" - "), F.coalesce("offered_name", "product_name"))
    product = F.when(action.isin("current", "review"), F.col("producto")).otherwise(
        label
    )
    return migrated_catalog.join(migrated_proposals, "row_id", "left").select(
        "row_id",
        action.alias("action"),
        "codigo_sugerido",
        F.struct(*CORRECTED_FIELDS).alias("old"),
        F.struct(code.alias("codigo"), product.alias("producto")).alias("new"),
    )


def apply(catalog: DataFrame, decisions: DataFrame) -> DataFrame:
    """Update the catalogue with the ``new`` fields from :func:`resolve_corrections`.

    Most rows are unchanged, so a Bloom filter is used to avoid shuffling them.
    """
    changes = decisions.filter(~F.equal_null("old", "new")).selectExpr(
        "row_id", "new AS _new"
    )
    resolved = F.coalesce("_new", F.struct(*CORRECTED_FIELDS))
    flagged = flag_bloom_matches(catalog, changes, "row_id", changes.count(), "_likely")
    updated = flagged.filter("_likely").join(changes, "row_id", "left")
    updated = updated.withColumns(
        {name: resolved[name] for name in CORRECTED_FIELDS}
    ).drop("_new")
    return updated.unionByName(flagged.filter("NOT _likely")).drop("_likely")


def left_for_review(catalog: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return rows marked for review by :func:`resolve_corrections`, with any suggested code."""
    to_review = decisions.filter(F.col("action") == "review").select(
        "row_id", "codigo_sugerido"
    )
    candidates = apply_bloom_filter(
        catalog.drop("codigo_sugerido"), to_review, "row_id", to_review.count()
    )
    return candidates.join(to_review, "row_id")
