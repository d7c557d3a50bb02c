"""DuckDB reference queries for :mod:`stocksieve.plans.uploads`."""

from stocksieve.plans import ingest_sql
from stocksieve.plans import shared_sql as sql


def _duplicate_flag(field: str) -> str:
    key = sql.order_insensitive_key(field, ",")
    return f"(count({field}) OVER (PARTITION BY sheet_id, {key}) > 1)::INTEGER"


UPLOAD_PROFILE_RUNS = rf"""
WITH names AS (SELECT sheet_id, min(file_name) AS catalog_name FROM sheet_rows GROUP BY 1),
mapped AS (SELECT sheet_id, list(field) AS fields FROM ({ingest_sql.HEADER_MAPPING}) GROUP BY 1),
loaded AS (
    SELECT *, [desc_larga, desc_corta, unidad, grupo, producto, categoria, tipo] AS content
    FROM ({ingest_sql.CLEANED_SHEET_ROWS}) JOIN names USING (sheet_id)),
judged AS (
    SELECT *, {_duplicate_flag("desc_larga")} + {_duplicate_flag("desc_corta")} AS n_repeated,
           lag(content) OVER (PARTITION BY catalog_name, material_id ORDER BY sheet_id, row_no)
               AS before
    FROM loaded),
counts AS (
    SELECT sheet_id, count(*) AS n_rows, sum(n_repeated)::BIGINT AS n_repeated,
           count(*) FILTER (regexp_matches(producto, '^\d+\b') IS NOT TRUE) AS n_new,
           count(DISTINCT nullif(material_id, ''))
               FILTER (before IS NOT NULL AND before IS DISTINCT FROM content) AS n_updated
    FROM judged GROUP BY 1),
runs AS (
    SELECT *, [[6, 7, 11, 12][i] FOR f, i IN ['unidad', 'grupo', 'categoria', 'tipo']
               IF accepted AND list_contains(fields, f) IS NOT TRUE] AS skipped_profiles
    FROM ({ingest_sql.SHEET_VALIDATION}) JOIN names USING (sheet_id)
    LEFT JOIN mapped USING (sheet_id) LEFT JOIN counts USING (sheet_id))
SELECT sheet_id,
       (SELECT coalesce(max(id), 0) FROM diagnostic_history)
           + row_number() OVER (ORDER BY sheet_id) AS id,
       catalog_name,
       CASE WHEN NOT accepted THEN 'ERROR' WHEN len(skipped_profiles) > 0 THEN 'PARCIAL'
            ELSE 'OK' END AS status,
       skipped_profiles, coalesce(n_rows, 0) AS total_rows,
       coalesce(n_repeated, 0) AS total_duplicates, coalesce(n_new, 0) AS new_materials,
       coalesce(n_updated, 0) AS updated_materials
FROM runs
"""
