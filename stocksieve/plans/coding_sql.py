"""DuckDB reference queries for :mod:`stocksieve.plans.coding`, using all-pairs comparison."""

from stocksieve.plans import shared_sql as sql

CODED_MATERIALS = """(
    SELECT * FROM validated_materials WHERE description_final IS NOT NULL AND codigo IS NOT NULL)"""
ROW_TO_MASTER_CONDITION = "x.side = 'row' AND y.side = 'master'"
UNCODED = "coalesce(codigo, '') = ''"


def best_matches(similarities: str) -> str:
    """Build a subquery for the most similar material ``b`` per ``a``, with its code and text."""
    return f"""(
        SELECT a AS row_id, b AS master_id, codigo AS codigo_sugerido, similarity,
               description_final AS master_text
        FROM {similarities} JOIN validated_materials ON id = b
        QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) = 1)"""


def uncoded_similarities(catalog: str) -> str:
    corpus = f"""
        SELECT 0, 'row', row_id, {sql.DESCRIPTION}, true FROM {catalog} WHERE {UNCODED}
        UNION ALL
        SELECT 0, 'master', min(id), description_final, true
        FROM {CODED_MATERIALS} GROUP BY description_final, codigo, description_hash"""
    return f"(WITH {sql.weights(corpus, word_pairs=False)} FROM {sql.cosine_similarities(ROW_TO_MASTER_CONDITION)})"


def suggestions(catalog: str) -> str:
    """Build a query for the best-matching material of each uncoded row in ``catalog``."""
    return f"""
    SELECT row_id, master_id, codigo_sugerido, similarity
    FROM {catalog} LEFT JOIN {best_matches(uncoded_similarities(catalog))} USING (row_id)
    WHERE {UNCODED}"""


def suspects(catalog: str) -> str:
    """Build a query for ``catalog`` rows whose best match is very similar but coded differently."""
    corpus = f"""
        SELECT 0, 'row', row_id, {sql.DESCRIPTION}, true FROM {catalog}
        UNION ALL SELECT 0, 'master', id, description_final, true FROM validated_materials"""
    return f"""
    WITH {sql.weights(corpus, word_pairs=True)}
    SELECT row_id, {sql.DESCRIPTION} AS description_final, codigo AS codigo_asignado,
           codigo_sugerido, master_text AS descripcion_similar, round(similarity, 4) AS similitud
    FROM {catalog} JOIN {best_matches(sql.cosine_similarities(ROW_TO_MASTER_CONDITION))} USING (row_id)
    WHERE similarity >= 0.8 AND {sql.filled("codigo")}
      AND codigo IS DISTINCT FROM codigo_sugerido"""


def _load(period: int) -> str:
    return f"(SELECT * FROM catalog_rows WHERE {sql.PERIOD} = {period})"


CODE_SUGGESTION = suggestions("catalog_rows")

SUSPICIOUS_CODES = suspects("catalog_rows")

CODE_SUGGESTION_TOP3 = f"""
SELECT a AS row_id,
       (row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b))::INTEGER AS choice,
       codigo AS codigo_sugerido, similarity
FROM (SELECT * FROM {uncoded_similarities("catalog_rows")} JOIN validated_materials ON id = b
      QUALIFY row_number() OVER (PARTITION BY a, codigo ORDER BY similarity DESC, b) = 1)
QUALIFY choice <= 3
"""

SUGGESTIONS_ACCUMULATE = f"""
SELECT DISTINCT {sql.DESCRIPTION} AS description_final, codigo_sugerido
FROM ({sql.union_all(suggestions(_load(period)) for period in (1, 2))})
JOIN catalog_rows USING (row_id) WHERE codigo_sugerido IS NOT NULL
"""

SUSPECTS_ACCUMULATE = f"""
WITH listed AS (
    SELECT 1 AS since, description_final FROM ({suspects(_load(1))})
    UNION SELECT 2, description_final FROM ({suspects(_load(2))}))
SELECT row_id, {sql.PERIOD} AS run_no,
       EXISTS (FROM listed WHERE description_final = {sql.DESCRIPTION} AND since <= {sql.PERIOD})
           AS codigo_sospechoso
FROM catalog_rows
"""

_MASTER_CORPUS = (
    f"SELECT 0, 'master', id, description_final, true FROM {CODED_MATERIALS}"
)

SUGGESTION_THRESHOLD_SWEEP = f"""
WITH {sql.weights(_MASTER_CORPUS, word_pairs=False)},
matched AS (
    SELECT similarity, codigo = codigo_sugerido AS correct
    FROM {best_matches(sql.cosine_similarities("x.id <> y.id"))} JOIN validated_materials ON id = row_id)
SELECT pct::INTEGER AS threshold_pct, (SELECT count(*) FROM corpus) AS n_materials,
       count(similarity) AS n_matched, count(*) FILTER (correct) AS n_correct,
       n_correct / nullif(n_matched, 0) AS accuracy
FROM range(10, 100, 10) thresholds(pct) LEFT JOIN matched ON similarity >= pct / 100
GROUP BY pct
"""
