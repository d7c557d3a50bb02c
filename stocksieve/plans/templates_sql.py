"""DuckDB reference queries for :mod:`stocksieve.plans.templates`."""

from stocksieve.plans import ingest_sql
from stocksieve.plans import shared_sql as sql

_DERIVED_CTES = f"""
named AS (SELECT * FROM settled WHERE code_v26 IS NOT NULL AND product_name IS NOT NULL),
entries AS (
    SELECT row_id, code_v26, unnest(names) AS name,
           generate_subscripts(names, 1)::INTEGER AS hierarchy_level
    FROM (SELECT *, list_filter(
                        list_transform(string_split(plantilla, ';'), lambda e: {sql.strip("e")}),
                        lambda e: e <> '') AS names
          FROM settled WHERE code_v26 IS NOT NULL)),
first_entries AS (
    SELECT code_v26, name, first(hierarchy_level ORDER BY row_id, hierarchy_level)
               AS hierarchy_level
    FROM entries GROUP BY code_v26, name),
code_pairs AS (
    SELECT DISTINCT code_v14, code_v26 FROM settled
    WHERE code_v14 IS NOT NULL AND current_code IS NOT NULL)
"""

_TEMPLATE_LIST_CTES = f"""
WITH settled AS (
    SELECT row_id, plantilla, replace({sql.strip("codigo_v14")}, '.0', '') AS code_v14,
           replace({sql.strip("codigo_v26")}, '.0', '') AS current_code,
           coalesce(current_code, code_v14) AS code_v26,
           coalesce(nombre_v26, nombre_v14) AS product_name
    FROM template_rows WHERE plantilla IS NOT NULL),
{_DERIVED_CTES}"""

TEMPLATE_CLEANING_SUMMARY = f"""
SELECT (SELECT count(*) FROM template_rows) AS n_rows, count(*) AS n_with_template,
       count(DISTINCT v14) AS n_codes_v14, count(DISTINCT v26) AS n_codes_v26,
       count(DISTINCT coalesce(v26, v14)) AS n_codes_final
FROM (SELECT {sql.clean_code("codigo_v14")} AS v14, {sql.clean_code("codigo_v26")} AS v26
      FROM template_rows WHERE plantilla IS NOT NULL)
"""

TEMPLATE_QUALITY_REPORT = f"""{_TEMPLATE_LIST_CTES}
SELECT (SELECT count(*) FROM template_rows) AS n_rows, count(*) AS n_with_template,
       (SELECT count(DISTINCT code_v26) FROM named) AS n_codes,
       (SELECT count(*) / nullif(count(DISTINCT code_v26), 0) FROM first_entries)
           AS mean_attributes,
       count(*) - count(code_v26) AS n_missing_code,
       count(*) - count(product_name) AS n_missing_name,
       (SELECT count(*) FROM entries) - (SELECT count(*) FROM first_entries) AS n_repeated_entries
FROM settled
"""

TEMPLATE_DUPLICATE_CODES = f"""{_TEMPLATE_LIST_CTES}
SELECT row_id, code_v26, code_v14, product_name, count(*) OVER code AS n_rows,
       row_id = min(row_id) OVER code AS kept
FROM named WINDOW code AS (PARTITION BY code_v26) QUALIFY n_rows > 1
"""

COLLATION_COLLISIONS = f"""{_TEMPLATE_LIST_CTES}
SELECT code_v26, {sql.fold_case_and_accents("name")} AS folded_name, list(name ORDER BY name) AS spellings,
       count(*) AS n_spellings
FROM first_entries GROUP BY 1, 2 HAVING n_spellings > 1
"""

REFERENCE_TABLES_BUILD = f"""{_TEMPLATE_LIST_CTES}
SELECT 'unspsc_codes' AS table_name, code_v26, code_v14, product_name AS name,
       NULL::INTEGER AS hierarchy_level
FROM named QUALIFY row_id = min(row_id) OVER (PARTITION BY code_v26)
UNION ALL
SELECT 'code_mappings', code_v26, code_v14, NULL, NULL
FROM code_pairs SEMI JOIN named USING (code_v26)
UNION ALL
SELECT 'characteristics', code_v26, NULL, name, hierarchy_level
FROM first_entries SEMI JOIN named USING (code_v26)
"""

TEMPLATE_SHEETS_TO_MASTER = f"""
WITH settled AS (
    SELECT row_number() OVER (ORDER BY sheet_id, row_no) AS row_id, plantilla,
           codigo_v14 AS code_v14, codigo_v26 AS current_code, codigo_final AS code_v26,
           nombre_final AS product_name
    FROM ({ingest_sql.TEMPLATE_SHEET_LOAD})
    WHERE length(codigo_final) <= 16 AND coalesce(length(codigo_v14), 0) <= 16
      AND length(nombre_final) <= 255),
{_DERIVED_CTES},
codes AS (
    SELECT row_number() OVER (ORDER BY row_id) AS unspsc_code_id, code_v26, product_name,
           if(row_id = min(row_id) OVER (PARTITION BY code_v14), code_v14, NULL) AS old_code
    FROM (FROM named QUALIFY row_id = min(row_id) OVER (PARTITION BY code_v26)))
SELECT 'unspsc_codes' AS table_name, unspsc_code_id, code_v26, old_code AS code_v14,
       product_name AS name, NULL::INTEGER AS hierarchy_level
FROM codes
UNION ALL (
    SELECT 'code_mappings', unspsc_code_id, code_v26, code_v14, NULL, NULL
    FROM code_pairs JOIN codes USING (code_v26) QUALIFY count(*) OVER (PARTITION BY code_v14) = 1)
UNION ALL
SELECT 'characteristics', unspsc_code_id, code_v26, NULL, name, hierarchy_level
FROM first_entries JOIN codes USING (code_v26) WHERE length(name) <= 100
"""

CODE_MASTER_UPSERT = f"""{_TEMPLATE_LIST_CTES},
incoming AS (
    SELECT * FROM named WHERE length(code_v26) <= 16 AND length(product_name) <= 255
    QUALIFY row_id = min(row_id) OVER (PARTITION BY code_v26))
SELECT coalesce(u.id, (SELECT coalesce(max(id), 0) FROM unspsc_codes)
                      + row_number() OVER (PARTITION BY u.id ORDER BY i.row_id)) AS id,
       code_v26, coalesce(i.product_name, u.product_name) AS product_name,
       CASE WHEN u.id IS NULL THEN 'inserted'
            WHEN i.product_name <> u.product_name THEN 'updated' ELSE 'unchanged' END AS outcome
FROM unspsc_codes u FULL JOIN incoming i USING (code_v26)
"""

CODE_MAPPINGS_LOAD = f"""{_TEMPLATE_LIST_CTES}
SELECT p.code_v14, p.code_v26, u.id AS unspsc_code_id,
       CASE WHEN u.id IS NULL THEN 'unknown_code' WHEN m.unspsc_code_id = u.id THEN 'present'
            WHEN m.unspsc_code_id <> u.id OR count(u.id) OVER (PARTITION BY p.code_v14) > 1
                THEN 'conflict' ELSE 'inserted' END AS outcome
FROM code_pairs p LEFT JOIN unspsc_codes u ON u.code_v26 = p.code_v26
LEFT JOIN code_mappings m ON m.code_v14 = p.code_v14
"""

CHARACTERISTICS_LOAD = f"""{_TEMPLATE_LIST_CTES}
SELECT e.*, u.id AS unspsc_code_id,
       CASE WHEN u.id IS NULL THEN 'unknown_code'
            WHEN EXISTS (FROM characteristics c WHERE c.unspsc_code_id = u.id AND c.name = e.name)
                THEN 'present'
            WHEN length(e.name) > 100 THEN 'too_long' ELSE 'inserted' END AS outcome
FROM first_entries e LEFT JOIN unspsc_codes u ON u.code_v26 = e.code_v26
"""
