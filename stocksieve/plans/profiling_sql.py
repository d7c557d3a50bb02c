"""DuckDB reference queries for :mod:`stocksieve.plans.profiling`."""

from stocksieve.plans import shared_sql as sql
from stocksieve.sources.schemas import CATALOG_FIELDS, DESCRIPTION_FIELDS

_TOTAL_ROW_COUNT = "(SELECT count(*) FROM catalog_rows)"

COLUMN_COMPLETENESS = sql.union_all(f"""
    SELECT '{field}' AS field, count({field}) AS n_present, count(*) - n_present AS n_null,
           {sql.percent("n_present", "count(*)")} AS pct_present,
           {sql.percent("n_null", "count(*)")} AS pct_null
    FROM catalog_rows""" for field in CATALOG_FIELDS)

DUPLICATE_SUMMARY = sql.union_all(
    f"""
    SELECT '{field}' AS field, '{separator}' AS separator,
           coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS duplicate_rows,
           count(*) FILTER (n = 1) AS single_keys, count(*) AS exact_unique,
           single_keys + duplicate_rows / 2 AS estimated_unique,
           duplicate_rows // 2 AS duplicate_pairs,
           {sql.percent("estimated_unique", _TOTAL_ROW_COUNT)} AS pct_unique,
           {sql.percent("duplicate_pairs", _TOTAL_ROW_COUNT)} AS pct_pairs
    FROM (SELECT count(*) AS n FROM catalog_rows WHERE {field} IS NOT NULL
          GROUP BY {sql.order_insensitive_key(field, separator)})"""
    for field in DESCRIPTION_FIELDS
    for separator in ",;"
)

SHORT_DESCRIPTION_LENGTHS = sql.union_all(
    f"""
    SELECT '{bucket}' AS bucket, count(*) FILTER ({condition}) AS n_rows,
           {sql.percent("n_rows", "count(*)")} AS pct
    FROM catalog_rows"""
    for bucket, condition in {
        "Nulos/vacíos": "coalesce(desc_corta, '') = ''",
        "20 o menos": "length(desc_corta) BETWEEN 1 AND 20",
        "Más de 20": "length(desc_corta) > 20",
    }.items()
)

LANGUAGE_DISTRIBUTION = """
SELECT idioma, count(*) AS n_rows, 100e0 * count(*) / sum(count(*)) OVER () AS pct
FROM catalog_rows WHERE idioma IS NOT NULL GROUP BY idioma
"""

UNIT_DISTRIBUTION = f"""
SELECT *, {sql.percent("n_rows", _TOTAL_ROW_COUNT)} AS pct
FROM (SELECT unidad, count(*) AS n_rows FROM catalog_rows WHERE unidad IS NOT NULL GROUP BY 1
      UNION ALL SELECT NULL, count(*) FROM catalog_rows WHERE unidad IS NULL)
"""


def _top_ten(field: str, relation: str) -> str:
    return f"""(
    SELECT if(place > 10, 'Otros', value) AS value, place > 10 AS is_other,
           sum(n)::BIGINT AS n_rows
    FROM (SELECT {field} AS value, count(*) AS n,
                 row_number() OVER (ORDER BY count(*) DESC, {field} NULLS FIRST) AS place
          FROM {relation} GROUP BY 1)
    GROUP BY 1, 2)"""


TOP_VALUES_WITH_OTHERS = sql.union_all(
    f"""
    SELECT '{field}' AS field, *, {sql.percent("n_rows", _TOTAL_ROW_COUNT)} AS pct,
           (SELECT count(DISTINCT {field}) FROM catalog_rows) AS n_distinct
    FROM {_top_ten(field, "catalog_rows")}"""
    for field in ("grupo", "producto", "categoria", "tipo")
)

_LABEL = rf"'^[^{sql.SPACE}]+(?:[{sql.SPACE}]*-[{sql.SPACE}]*|[{sql.SPACE}]+)([^\n]*)'"
_NAME = f"if(regexp_matches(producto, {_LABEL}), regexp_extract(producto, {_LABEL}, 1), producto)"
_VERIFIED = f"""(
    SELECT row_id, producto, coalesce({sql.strip(_NAME)}, '') AS product_text,
           coalesce({sql.strip("split_part(desc_larga, ',', 1)")}, '') AS description_start,
           lower(product_text) = lower(description_start) AS verified
    FROM catalog_rows)"""

PRODUCT_VERIFICATION = f"SELECT * EXCLUDE (producto) FROM {_VERIFIED}"

PRODUCT_VERIFICATION_SUMMARY = f"""
SELECT *, {sql.percent("n_rows", _TOTAL_ROW_COUNT)} AS pct
FROM (SELECT 'correct' AS kind, 'Correcto' AS label, count(*) AS n_rows
      FROM {_VERIFIED} WHERE verified
      UNION ALL
      SELECT if(is_other, 'other', 'wrong'), value, n_rows
      FROM {_top_ten("producto", f"{_VERIFIED} WHERE NOT verified")})
"""

LABELS_PER_PRODUCT = f"""
SELECT producto, list_sort(list_distinct(list(name))) AS labels, count(DISTINCT name) AS n_labels
FROM catalog_rows LEFT JOIN {sql.ATTRIBUTES} USING (row_id)
WHERE producto IS NOT NULL GROUP BY producto
"""

LABEL_COUNT_HISTOGRAM = f"""
SELECT if(n = 7, '7+', n::VARCHAR) AS bucket, count(producto) AS n_products
FROM range(8) buckets(n) LEFT JOIN ({LABELS_PER_PRODUCT}) ON least(n_labels, 7) = n GROUP BY n
"""

CATALOG_PROFILE_RUN = sql.union_all(
    f"SELECT {profile_id} AS profile, {label_col} AS label, {amount_col}::DOUBLE AS amount FROM {relation}"
    for profile_id, (relation, label_col, amount_col) in enumerate(
        [
            (f"({COLUMN_COMPLETENESS})", "field", "pct_present"),
            (
                f"({DUPLICATE_SUMMARY}) WHERE separator = ','",
                "field",
                "estimated_unique",
            ),
            (
                f"({DUPLICATE_SUMMARY}) WHERE separator = ','",
                "field",
                "duplicate_pairs",
            ),
            (f"({SHORT_DESCRIPTION_LENGTHS})", "bucket", "n_rows"),
            (f"({LANGUAGE_DISTRIBUTION})", "idioma", "n_rows"),
            (f"({UNIT_DISTRIBUTION})", "unidad", "n_rows"),
            (_top_ten("grupo", "catalog_rows"), "value", "n_rows"),
            (_top_ten("producto", "catalog_rows"), "value", "n_rows"),
            (f"({PRODUCT_VERIFICATION_SUMMARY})", "label", "n_rows"),
            (f"({LABEL_COUNT_HISTOGRAM})", "bucket", "n_products"),
            (_top_ten("categoria", "catalog_rows"), "value", "n_rows"),
            (_top_ten("tipo", "catalog_rows"), "value", "n_rows"),
        ],
        start=1,
    )
)

DIAGNOSIS_REPORT = sql.union_all(
    f"""
    SELECT '{stage}' AS stage, '{metric}' AS metric, ({expr})::DOUBLE AS value
    FROM (SELECT *, {sql.HAS_CONTENT} AS kept FROM catalog_rows) GROUP BY ()"""
    for stage, metric, expr in [
        ("cleaning", "rows_before", "count(*)"),
        ("cleaning", "rows_after", "count(*) FILTER (kept)"),
        ("cleaning", "rows_removed", "count(*) FILTER (NOT kept)"),
        (
            "cleaning",
            "pct_removed",
            sql.percent("count(*) FILTER (NOT kept)", "count(*)"),
        ),
        *[
            (
                "cleaning",
                f"null_pct_{field}",
                f"coalesce(avg(if({field} IS NULL, 100, 0)) FILTER (kept), 0)",
            )
            for field in CATALOG_FIELDS
        ],
        ("general", "total_rows", "count(*) FILTER (kept)"),
        ("general", "total_columns", "10"),
    ]
)
