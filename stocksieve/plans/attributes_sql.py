"""DuckDB reference queries for :mod:`stocksieve.plans.attributes`."""

from stocksieve.plans import shared_sql as sql

CLASSIFIED_ROWS = f"""
WITH entries AS {sql.DICTIONARY},
usual AS (
    SELECT name, first(hierarchy_level ORDER BY n DESC, hierarchy_level) AS usual_level
    FROM (SELECT name, hierarchy_level, count(*) AS n FROM entries GROUP BY ALL) GROUP BY name),
judged AS (
    SELECT s.* EXCLUDE (hierarchy_level), d.hierarchy_level AS level, usual_level,
           d.name IS NOT NULL AS valid,
           EXISTS (FROM entries e WHERE e.code_v26 = s.codigo) AS code_known
    FROM staged_materials s LEFT JOIN entries d ON d.code_v26 = s.codigo AND d.name = s.name
    LEFT JOIN usual ON usual.name = s.name)
"""

HIERARCHY_LEVEL_SUGGESTION = f"""{CLASSIFIED_ROWS}
SELECT DISTINCT codigo, name, usual_level AS jerarquia_sugerida
FROM judged WHERE codigo IS NOT NULL AND NOT code_known
"""

INVALID_ATTRIBUTE_PAIRS = f"""{CLASSIFIED_ROWS}
SELECT codigo, name, count(*) AS n_rows, count(DISTINCT description_hash) AS n_materials, code_known
FROM judged WHERE NOT valid GROUP BY ALL
"""

ATTRIBUTE_REASSIGNMENT = f"""{CLASSIFIED_ROWS}
SELECT codigo, s.name AS clave_detectada, value AS valor, d.name AS clave_sugerida,
       hierarchy_level AS jerarquia_sugerida, n_rows, count(*) AS n_dictionary_rows
FROM (SELECT codigo, name, value, count(*) AS n_rows
      FROM judged WHERE NOT valid AND {sql.filled("value")} GROUP BY ALL) s
JOIN entries d ON contains(lower(d.name), lower(value))
GROUP BY ALL
"""

SEMANTIC_NORMALIZATION = f"""{CLASSIFIED_ROWS}
SELECT codigo, name, value, n_rows, status,
       if(status = 'new_code', usual_level, level) AS hierarchy_level,
       (SELECT count(DISTINCT d.name) FROM entries d
        WHERE s.status <> 'valid' AND {sql.filled("s.value")}
          AND contains(lower(d.name), lower(s.value))) AS n_reassignments
FROM (SELECT codigo, name, value, level, usual_level, count(*) AS n_rows,
             CASE WHEN valid THEN 'valid'
                  WHEN codigo IS NOT NULL AND NOT code_known THEN 'new_code'
                  ELSE 'invalid' END AS status
      FROM judged GROUP BY ALL) s
"""
