"""DuckDB reference queries for :mod:`stocksieve.plans.master_loads`."""

from stocksieve.plans import shared_sql as sql
from stocksieve.sources.schemas import MATERIAL_FIELDS

NEW_STAGED_ROWS = """(
    SELECT * FROM staged_materials ANTI JOIN validated_materials USING (description_hash)
    WHERE description_hash IS NOT NULL)"""

MASTER_UPDATE = f"""
SELECT DISTINCT * EXCLUDE (staged_at, outcome, code_v26, product_name)
FROM {sql.migrated(NEW_STAGED_ROWS)}
QUALIFY count(DISTINCT [description_final, grupo, producto, codigo])
    OVER (PARTITION BY description_hash) = 1
"""

# New ids are null here because their assignment order is unspecified.
KNOWN_VALUE_PAIRS = f"""
SELECT DISTINCT d.characteristic_id, s.value, v.id AS value_id, p.id AS cvm_id,
       v.id IS NULL AS value_is_new, p.id IS NULL AS pair_is_new
FROM staged_materials s JOIN {sql.DICTIONARY} d ON d.code_v26 = s.codigo AND d.name = s.name
LEFT JOIN characteristic_values v ON v.characteristic_id = d.characteristic_id AND v.value = s.value
LEFT JOIN characteristic_value_mappings p
    ON p.characteristic_id = d.characteristic_id AND p.value_id = v.id
WHERE length(s.value) <= 255
"""

MASTER_STAR_LOAD = f"""
WITH loaded AS (
    SELECT description_hash, id AS unspsc_code_id
    FROM (SELECT description_hash, min(codigo) AS code FROM {NEW_STAGED_ROWS} GROUP BY 1
          HAVING count(DISTINCT codigo) = 1 AND count(codigo) = count(*))
    JOIN unspsc_codes ON code_v26 = code),
attributes AS (
    SELECT description_hash, c.id AS characteristic_id, value,
           min(s.hierarchy_level) AS display_order
    FROM loaded JOIN staged_materials s USING (description_hash)
    JOIN characteristics c USING (unspsc_code_id, name)
    WHERE length(value) <= 255 GROUP BY ALL)
SELECT * FROM loaded LEFT JOIN attributes USING (description_hash)
"""

_NEWEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("staged_at", *MATERIAL_FIELDS)
)

MASTER_CHANGE_AUDIT = f"""
WITH latest AS (
    SELECT * FROM staged_materials
    QUALIFY row_number() OVER (PARTITION BY description_hash ORDER BY {_NEWEST_FIRST}) = 1)
""" + sql.union_all(
    f"""
    SELECT 'validated_materials' AS table_name, id AS material_id, '{field}' AS column_name,
           m.{field} AS old_value, latest.{field} AS new_value
    FROM validated_materials m JOIN latest USING (description_hash)
    WHERE old_value IS DISTINCT FROM new_value""" for field in MATERIAL_FIELDS
)

MASTER_RETIRE_DUPLICATES = """
SELECT material_id, min(material_id) OVER (PARTITION BY unspsc_code_id, pairs) AS kept_id,
       n_links_deleted
FROM (SELECT material_id, list_sort(list(DISTINCT cvm_id)) AS pairs, count(*) AS n_links_deleted
      FROM material_characteristics GROUP BY material_id)
JOIN validated_materials ON id = material_id
QUALIFY material_id <> kept_id
"""
