"""DuckDB reference queries for the final results of :mod:`stocksieve.streaming.master`."""

from stocksieve.plans.attributes_sql import CLASSIFIED_ROWS
from stocksieve.plans.master_loads_sql import NEW_STAGED_ROWS

NEW_MATERIALS = f"""
SELECT description_hash, description_final, grupo, producto, codigo, staged_at AS first_staged_at,
       count(DISTINCT (name, value, hierarchy_level)) FILTER (name IS NOT NULL) OVER material
           AS n_attributes
FROM {NEW_STAGED_ROWS} WINDOW material AS (PARTITION BY description_hash)
QUALIFY row_number() OVER (
    material ORDER BY staged_at NULLS LAST, description_final NULLS LAST, grupo NULLS LAST,
                      producto NULLS LAST, codigo NULLS LAST) = 1
"""

VALID_ROWS_PER_CODE = f"""{CLASSIFIED_ROWS}
SELECT codigo, count(*) FILTER (valid) AS n_valid, count(*) FILTER (NOT valid) AS n_invalid,
       max(staged_at) FILTER (NOT valid) AS last_invalid_at
FROM judged GROUP BY codigo
"""
