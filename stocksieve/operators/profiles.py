"""Aggregate profiles of a catalogue. Each scans only the columns it needs and returns a few rows.

With a ``scope``, a profile is grouped by those columns in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksieve.functions.descriptions import attribute_pieces, extract_attribute_label
from stocksieve.functions.measures import explode_records, percent, total
from stocksieve.functions.text import is_missing
from stocksieve.operators.cleaning import has_content, flag_verified_products
from stocksieve.operators.joins import join_skewed_lookup
from stocksieve.sources.schemas import CATALOG_FIELDS

# Short descriptions of at most this many characters are considered uninformative.
SHORT_TEXT_LENGTH = 20
TOP_VALUES = 10
LABEL_COUNT_THRESHOLD = 7
REMAINDER_LABEL = "Otros"


def completeness(
    rows: DataFrame, fields: Sequence[str] = CATALOG_FIELDS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the count and percentage of null and non-null values for each field."""
    n_rows = F.count("*")
    return rows.groupBy(*scope).agg(
        explode_records(
            {
                "field": field,
                "n_present": F.count(field),
                "n_null": n_rows - F.count(field),
                "pct_present": percent(F.count(field), n_rows),
                "pct_null": percent(n_rows - F.count(field), n_rows),
            }
            for field in fields
        )
    )


def stage_metrics(catalog: DataFrame) -> DataFrame:
    """Return (stage, metric, value) rows for empty-row removal and the resulting null rates."""
    n_before = F.count("*")
    n_after = F.count_if(has_content())
    stages = {
        "cleaning": {
            "rows_before": n_before,
            "rows_after": n_after,
            "rows_removed": n_before - n_after,
            "pct_removed": percent(n_before - n_after, n_before),
            **{
                f"null_pct_{f}": percent(n_after - F.count(f), n_after)
                for f in CATALOG_FIELDS
            },
        },
        "general": {"total_rows": n_after, "total_columns": F.lit(len(CATALOG_FIELDS))},
    }
    return catalog.agg(
        explode_records(
            {"stage": stage, "metric": metric, "value": value.cast("double")}
            for stage, metrics in stages.items()
            for metric, value in metrics.items()
        )
    )


def short_lengths(catalog: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count rows by short-description length: missing, too short or informative."""
    length = F.length("desc_corta")
    buckets = {
        "Nulos/vacíos": F.count_if(is_missing("desc_corta")),
        f"{SHORT_TEXT_LENGTH} o menos": F.count_if(
            length.between(1, SHORT_TEXT_LENGTH)
        ),
        f"Más de {SHORT_TEXT_LENGTH}": F.count_if(length > SHORT_TEXT_LENGTH),
    }
    return catalog.groupBy(*scope).agg(
        explode_records(
            {"bucket": bucket, "n_rows": n_rows, "pct": percent(n_rows, F.count("*"))}
            for bucket, n_rows in buckets.items()
        )
    )


def distribution(
    rows: DataFrame, field: str, null_bucket: bool, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the row count and percentage for each value of ``field``.

    With ``null_bucket``, nulls get a row even if their count is zero. Otherwise they are excluded.
    """
    weighted = rows.select(*scope, field, F.lit(1).alias("one"))
    if null_bucket:
        scopes = (
            rows.select(*scope).distinct()
            if scope
            else rows.sparkSession.sql("SELECT 1")
        )
        weighted = weighted.union(scopes.select(*scope, F.lit(None), F.lit(0)))
    else:
        weighted = weighted.filter(F.isnotnull(field))
    counts = weighted.groupBy(*scope, field).agg(F.sum("one").alias("n_rows"))
    totals = counts.groupBy(*scope).agg(F.sum("n_rows").alias("n_all"))
    if not scope:
        return counts.withColumn("pct", percent("n_rows", totals.scalar()))
    with_totals = join_skewed_lookup(counts, totals, scope, nulls_match=True)
    return with_totals.withColumn("pct", percent("n_rows", "n_all")).drop("n_all")


def _top_values_with_remainder(
    values: DataFrame, limit: int, scope: Sequence[str]
) -> DataFrame:
    """Aggregate (field, value) rows into each field's most frequent values and a remainder row."""
    group_keys = [*scope, "field"]
    counts = values.groupBy(*group_keys, "value").agg(F.count("*").alias("n_rows"))
    # Spark applies the rank limit in every partition before it shuffles by field.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("n_rows"), "value")
    )
    entry = F.struct("value", F.lit(False).alias("is_other"), "n_rows")
    top = (
        counts.withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .groupBy(*group_keys)
        .agg(F.collect_list(entry).alias("top"), F.sum("n_rows").alias("n_top"))
    )
    totals = counts.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_total"), F.count("value").alias("n_distinct")
    )
    remainder = F.struct(
        F.lit(REMAINDER_LABEL).alias("value"),
        F.lit(True).alias("is_other"),
        (F.col("n_total") - F.col("n_top")).alias("n_rows"),
    )
    return (
        top.join(totals, group_keys)
        .select(
            *group_keys,
            F.inline(F.array_append("top", remainder)),
            "n_total",
            "n_distinct",
        )
        .filter(F.col("n_rows") > 0)
    )


def top_values(
    rows: DataFrame,
    fields: Sequence[str],
    limit: int = TOP_VALUES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each field's most frequent values, including null, plus a remainder row."""
    top = _top_values_with_remainder(
        rows.unpivot(list(scope), list(fields), "field", "value"), limit, scope
    )
    pct = percent("n_rows", "n_total").alias("pct")
    return top.select(*scope, "field", "value", "is_other", "n_rows", pct, "n_distinct")


def verification_summary(
    catalog: DataFrame, limit: int = TOP_VALUES, scope: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that match their product, then list the products with the most mismatches."""
    outcomes = flag_verified_products(catalog).selectExpr(
        *scope, "verified AS field", "if(verified, null, producto) AS value"
    )
    is_verified = F.col("field")
    kind = F.when(F.col("is_other"), "other").otherwise("wrong").alias("kind")
    mismatch = F.when(
        ~is_verified, F.struct(kind, F.col("value").alias("label"), "n_rows")
    )
    matches = F.struct(
        F.lit("correct").alias("kind"),
        F.lit("Correcto").alias("label"),
        total("n_rows", is_verified).alias("n_rows"),
    )
    summary_rows = F.array_prepend(F.collect_list(mismatch), matches)
    return (
        _top_values_with_remainder(outcomes, limit, scope)
        .groupBy(*scope)
        .agg(F.inline(summary_rows), total("n_rows").alias("n_all"))
        .select(
            *scope, "kind", "label", "n_rows", percent("n_rows", "n_all").alias("pct")
        )
    )


def _product_label_pairs(catalog: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct (producto, label) pairs; a row without labels yields a null label."""
    return (
        catalog.filter(F.isnotnull("producto"))
        .select(
            *scope,
            "producto",
            F.explode_outer(attribute_pieces("desc_larga")).alias("piece"),
        )
        .select(*scope, "producto", extract_attribute_label("piece").alias("label"))
        .distinct()
    )


def product_labels(catalog: DataFrame) -> DataFrame:
    """Return the sorted distinct attribute labels in each product's descriptions."""
    labels = F.sort_array(F.collect_list("label")).alias("labels")
    per_product = _product_label_pairs(catalog).groupBy("producto")
    return per_product.agg(labels, F.count("label").alias("n_labels"))


def label_histogram(catalog: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count products by their number of distinct labels, including empty buckets."""
    per_product = _product_label_pairs(catalog, scope).groupBy(*scope, "producto")
    counts = per_product.agg(F.count("label").alias("n_labels"))
    bucket = F.least("n_labels", F.lit(LABEL_COUNT_THRESHOLD))
    names = [*map(str, range(LABEL_COUNT_THRESHOLD)), f"{LABEL_COUNT_THRESHOLD}+"]
    histogram_rows = explode_records(
        {"bucket": name, "n_products": F.count_if(bucket == n)}
        for n, name in enumerate(names)
    )
    return counts.groupBy(*scope).agg(histogram_rows)
