"""DuckDB reference queries for :mod:`stocksieve.plans.quality`."""

from stocksieve.plans import coding_sql
from stocksieve.plans import shared_sql as sql

QUALITY_SCORE = f"SELECT row_id, puntaje_calidad, calidad FROM {sql.scored()}"

QUALITY_SCORECARD = sql.union_all(
    f"""
    SELECT '{scope}' AS scope, {catalog_expr}::VARCHAR AS catalog_name, {group_expr}::VARCHAR AS grupo,
           count(*) AS n_rows, count(*) FILTER (calidad = 'Alta') AS n_alta,
           count(*) FILTER (calidad = 'Media') AS n_media,
           count(*) FILTER (calidad = 'Baja') AS n_baja, avg(puntaje_calidad) AS mean_score
    FROM {sql.scored()} GROUP BY 1, 2, 3"""
    for scope, catalog_expr, group_expr in [
        ("group", "catalog_name", "grupo"),
        ("catalog", "catalog_name", "NULL"),
        ("all", "NULL", "NULL"),
    ]
)


def _attribute_slot_ctes(catalog: str = "catalog_rows") -> str:
    """Build the ``given`` and ``slots`` CTEs for the (row_id, codigo) rows of ``catalog``."""
    normalized_label = sql.fold_case_and_accents("c.name")
    return f"""
    WITH given AS (SELECT row_id, pos, {sql.fold_case_and_accents("name")} AS label, value FROM {sql.ATTRIBUTES}),
    slots AS (
        SELECT r.row_id, r.codigo, u.product_name, c.id, c.name, c.hierarchy_level,
               {normalized_label} AS label, arg_min(g.value, g.pos) AS value
        FROM {catalog} r JOIN unspsc_codes u ON u.code_v26 = r.codigo
        LEFT JOIN characteristics c ON c.unspsc_code_id = u.id
        LEFT JOIN given g ON g.row_id = r.row_id AND g.label = {normalized_label} AND g.value <> ''
        GROUP BY 1, 2, 3, 4, 5, 6)"""


_STANDARD_FORM = """concat(
    product_name, string_agg('; ' || name || ':' || value, '' ORDER BY hierarchy_level, id))"""

TEMPLATE_COVERAGE = f"""{_attribute_slot_ctes()},
extra AS (
    SELECT row_id, count(DISTINCT label) AS n FROM given ANTI JOIN slots USING (row_id, label)
    GROUP BY row_id)
SELECT row_id, count(*) AS n_expected, count(value) AS n_present,
       coalesce(list(name ORDER BY hierarchy_level, id) FILTER (value IS NULL), [])
           AS missing_names,
       coalesce(max(n), 0) AS n_unexpected
FROM slots LEFT JOIN extra USING (row_id) WHERE id IS NOT NULL GROUP BY row_id
"""

STANDARD_DESCRIPTION_REWRITE = f"""{_attribute_slot_ctes()}
SELECT row_id, {_STANDARD_FORM} AS standard_description, count(value) AS n_attributes
FROM slots GROUP BY row_id, product_name
"""

CATALOG_CODE_MIGRATION = f"""
SELECT row_id, outcome, unspsc_code_id, code_v26, product_name FROM {sql.migrated("catalog_rows")}
"""

CATALOG_CORRECTION = f"""
WITH proposals AS (
    SELECT row_id, codigo_sugerido AS codigo FROM ({coding_sql.SUSPICIOUS_CODES})
    UNION ALL
    SELECT row_id, codigo_sugerido FROM ({coding_sql.CODE_SUGGESTION}) WHERE similarity >= 0.8),
decided AS (
    SELECT row_id,
           CASE WHEN own.code_v26 IS NULL AND offer.code_v26 IS NOT NULL THEN 'filled'
                WHEN own.code_v26 <> offer.code_v26 THEN 'replaced'
                WHEN own.code_v26 IS NOT NULL THEN own.outcome ELSE 'review' END AS action,
           own.codigo AS previous_codigo,
           if(action IN ('filled', 'replaced'), offer.code_v26, own.code_v26) AS code_v26
    FROM {sql.migrated("catalog_rows")} own
    LEFT JOIN {sql.migrated("proposals")} offer USING (row_id)),
corrected AS (
    SELECT c.* REPLACE (
               if(action = 'review', codigo, code_v26) AS codigo,
               if(action IN ('review', 'current'), producto, code_v26 || ' - ' || product_name)
                   AS producto)
    FROM catalog_rows c JOIN decided USING (row_id) LEFT JOIN unspsc_codes USING (code_v26))
SELECT row_id, action, previous_codigo, corrected.codigo, corrected.producto,
       given.puntaje_calidad AS score_before, changed.puntaje_calidad AS score_after
FROM decided JOIN corrected USING (row_id)
JOIN {sql.scored()} given USING (row_id) JOIN {sql.scored("corrected")} changed USING (row_id)
"""
