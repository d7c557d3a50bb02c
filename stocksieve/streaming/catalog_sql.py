"""DuckDB reference queries for the final results of :mod:`stocksieve.streaming.catalog`."""

from stocksieve.plans import shared_sql as sql
from stocksieve.plans.coding_sql import (
    CODED_MATERIALS,
    ROW_TO_MASTER_CONDITION,
    UNCODED,
    best_matches,
)

LATEST_MATERIAL_VERSIONS = """
SELECT catalog_name, material_id, row_id, exported_at, desc_larga, desc_corta, codigo,
       count(*) OVER material AS n_versions
FROM catalog_rows WHERE material_id IS NOT NULL
WINDOW material AS (PARTITION BY catalog_name, material_id)
QUALIFY row_number() OVER (material ORDER BY exported_at DESC NULLS LAST, row_id DESC) = 1
"""

DUPLICATE_GROUPS = f"""
SELECT {sql.order_insensitive_key("desc_larga")} AS description_key, count(*) AS n_rows,
       min(row_id) AS first_row_id, min(exported_at) AS first_seen, max(exported_at) AS last_seen
FROM catalog_rows WHERE desc_larga IS NOT NULL GROUP BY 1 HAVING n_rows > 1
"""

DAILY_COMPLETENESS = """
SELECT catalog_name, make_timestamp(epoch_us(exported_at))::DATE AS export_day, count(*) AS n_rows,
       count(*) FILTER (coalesce(codigo, '') = '') AS n_without_code,
       count(*) FILTER (coalesce(desc_larga, '') = '') AS n_without_long,
       count(*) FILTER (coalesce(desc_corta, '') = '') AS n_without_short,
       count(*) FILTER (length(desc_corta) BETWEEN 1 AND 20) AS n_brief_short
FROM catalog_rows GROUP BY 1, 2
"""

_CORPUS = f"""
    SELECT 0, 'row', row_id, {sql.DESCRIPTION}, false FROM catalog_rows WHERE {UNCODED}
    UNION ALL SELECT 0, 'master', id, description_final, true FROM {CODED_MATERIALS}"""

SUGGESTIONS_FROM_FIXED_MASTER = f"""
WITH {sql.weights(_CORPUS, word_pairs=False)},
known AS (
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY side, id)) AS weight
    FROM raw_weights WHERE df > 0)
SELECT row_id, master_id, codigo_sugerido, similarity
FROM catalog_rows LEFT JOIN {best_matches(sql.cosine_similarities(ROW_TO_MASTER_CONDITION, "known"))} USING (row_id)
WHERE {UNCODED}
"""
