"""DuckDB reference queries for :mod:`stocksieve.plans.diagnosis`."""

from stocksieve.plans import coding_sql
from stocksieve.plans import shared_sql as sql

CATALOG_DIAGNOSIS = f"""
WITH tidy AS {sql.TRIMMED_CATALOG}
SELECT row_id, duplicado_larga, duplicado_corta, codigo_sugerido,
       row_id IN (SELECT row_id FROM ({coding_sql.suspects("tidy")})) AS codigo_sospechoso,
       grupo_similar, puntaje_calidad, calidad
FROM {sql.scored("tidy")}
LEFT JOIN ({coding_sql.suggestions("tidy")}) USING (row_id)
LEFT JOIN {sql.similar_groups("tidy")} USING (row_id)
"""

DIAGNOSIS_PER_CATALOG = f"""
WITH tidy AS {sql.TRIMMED_CATALOG}
SELECT row_id, catalog_name, duplicado_larga, duplicado_corta, grupo_similar, puntaje_calidad,
       calidad
FROM {sql.scored("tidy", "catalog_name")}
LEFT JOIN {sql.similar_groups("tidy", "catalog_name")} USING (row_id)
"""
