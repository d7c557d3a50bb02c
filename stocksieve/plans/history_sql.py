"""DuckDB reference queries for :mod:`stocksieve.plans.history`."""

from stocksieve.plans import shared_sql as sql

RUN_HISTORY_APPEND = f"""
SELECT (SELECT coalesce(max(id), 0) FROM diagnostic_history)
           + row_number() OVER (ORDER BY catalog_name) AS id,
       catalog_name, count(*) FILTER ({sql.HAS_CONTENT}) AS total_rows,
       count(*) FILTER (duplicado_larga) + count(*) FILTER (duplicado_corta) AS total_duplicates,
       count(*) FILTER ({sql.HAS_CONTENT} AND codigo IS NULL) AS new_materials,
       0::BIGINT AS updated_materials, 'OK' AS status
FROM {sql.scored(scope="catalog_name")} GROUP BY catalog_name
"""

RUN_HISTORY_MONTHLY = """
SELECT date_trunc('month', make_timestamp(epoch_us(analysis_date)))::DATE AS run_month,
       catalog_name, status, count(*) AS n_runs,
       count(*) FILTER (new_materials > 0) AS n_runs_with_new,
       sum(total_rows)::BIGINT AS total_rows, sum(total_duplicates)::BIGINT AS total_duplicates,
       sum(new_materials)::BIGINT AS new_materials,
       sum(updated_materials)::BIGINT AS updated_materials, avg(total_time) AS mean_seconds
FROM diagnostic_history GROUP BY 1, 2, 3
"""

RUN_HISTORY_TREND = """
SELECT catalog_name, count(*) OVER (PARTITION BY catalog_name) AS n_good_runs, id AS run_id,
       analysis_date, new_materials, duplicate_pct,
       lead(duplicate_pct) OVER newest_first AS previous_duplicate_pct
FROM (SELECT *, 100e0 * total_duplicates / total_rows AS duplicate_pct
      FROM diagnostic_history WHERE upper(status) = 'OK' AND total_rows > 0
      QUALIFY id = max(id) OVER (PARTITION BY catalog_name, analysis_date))
WINDOW newest_first AS (PARTITION BY catalog_name ORDER BY analysis_date DESC)
QUALIFY row_number() OVER newest_first = 1
"""
