"""DuckDB reference queries for :mod:`stocksieve.plans.duplicates`."""

from stocksieve.plans import shared_sql as sql
from stocksieve.sources.schemas import DESCRIPTION_FIELDS

DUPLICATE_EXPORT = sql.union_all(
    f"""
    SELECT '{field}' AS field, row_id, dense_rank() OVER (ORDER BY key) AS duplicate_code,
           {field} AS description
    FROM (SELECT *, {sql.order_insensitive_key(field)} AS key FROM catalog_rows
          QUALIFY count(key) OVER (PARTITION BY key) > 1)"""
    for field in DESCRIPTION_FIELDS
)

_SAME_KEY = sql.union_all(
    f"""
    WITH keyed AS (SELECT row_id, catalog_name, {sql.order_insensitive_key(field)} AS key
                   FROM catalog_rows WHERE {sql.filled(field)})
    SELECT x.row_id AS a, y.row_id AS b FROM keyed x JOIN keyed y USING (catalog_name, key)"""
    for field in DESCRIPTION_FIELDS
)

DUPLICATE_FAMILIES = f"""
SELECT row_id, group_id AS family_id, group_size AS family_size
FROM {sql.connected_components(f"({_SAME_KEY})")} WHERE group_size > 1
"""

CATALOG_DEDUPLICATE = f"""
SELECT row_id, first(row_id) OVER (alike ORDER BY puntaje_calidad DESC, row_id) AS survivor_id,
       count(*) OVER alike AS group_size
FROM (SELECT *, {sql.canonical_key("desc_larga")} AS key FROM {sql.scored()})
WINDOW alike AS (PARTITION BY catalog_name, key, if(key IS NULL, row_id, NULL))
"""

DUPLICATE_CODE_CONFLICTS = f"""
SELECT description_key, count(*) AS n_rows, count(DISTINCT code) AS n_codes,
       count(DISTINCT catalog_name) AS n_catalogs,
       first(code ORDER BY votes DESC, code) AS majority_code, max(votes) AS n_majority
FROM (SELECT *, count(*) OVER (PARTITION BY description_key, code) AS votes
      FROM (SELECT catalog_name, {sql.canonical_key("desc_larga")} AS description_key,
                   {sql.clean_code("codigo")} AS code
            FROM catalog_rows)
      WHERE description_key IS NOT NULL AND code <> '')
GROUP BY description_key HAVING n_codes > 1
"""

CATALOG_MASTER_COVERAGE = f"""
WITH stocked AS (
    SELECT DISTINCT catalog_name, {sql.canonical_key("desc_larga")} AS key FROM catalog_rows),
validated AS (SELECT {sql.canonical_key("description_final")} AS key FROM validated_materials)
SELECT catalog_name, count(key) AS n_keys, count(key) FILTER (in_master) AS n_in_master,
       count(key) FILTER (elsewhere) AS n_in_other_catalogs,
       count(key) FILTER (NOT in_master AND NOT elsewhere) AS n_only_here
FROM (SELECT *, EXISTS (FROM validated v WHERE v.key = s.key) AS in_master,
             EXISTS (FROM stocked o WHERE o.key = s.key AND o.catalog_name <> s.catalog_name)
                 AS elsewhere
      FROM stocked s)
GROUP BY catalog_name
"""
