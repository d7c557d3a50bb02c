"""DuckDB reference queries for :mod:`stocksieve.plans.grouping`, using all-pairs comparison."""

from stocksieve.plans import shared_sql as sql

_CORPUS = f"SELECT 0, 'row', row_id, {sql.DESCRIPTION}, true FROM catalog_rows"

TFIDF_WEIGHTS = f"""
WITH {sql.weights(_CORPUS, word_pairs=True)}
SELECT id AS row_id, term, term_count, df, weight FROM weights
"""

SIMILAR_DESCRIPTION_PAIRS = f"""
WITH {sql.weights(_CORPUS, word_pairs=True)},
firsts AS (SELECT * FROM weights WHERE id IN (SELECT min(id) FROM corpus GROUP BY text))
SELECT a AS left_id, b AS right_id, similarity
FROM {sql.cosine_similarities("x.id < y.id", "firsts")} WHERE similarity >= 0.7
"""

SIMILAR_CLUSTERS = f"SELECT * FROM {sql.similar_groups()}"

DENSE_CLUSTERS = f"""
WITH neighbours AS MATERIALIZED {sql.similarity_edges()},
core AS (SELECT a FROM neighbours GROUP BY a HAVING count(*) >= 5),
core_links AS (SELECT * FROM neighbours WHERE a IN (FROM core) AND b IN (FROM core)),
numbered AS (
    SELECT row_id AS b, dense_rank() OVER (ORDER BY group_id) - 1 AS number
    FROM {sql.connected_components("core_links")})
SELECT a AS row_id, min(number) AS grupo_similar, bool_or(a = b) AS is_core
FROM neighbours JOIN numbered USING (b) GROUP BY a
"""

CLUSTER_CODE_CONSENSUS = f"""
WITH coded AS (
    SELECT row_id, grupo_similar, nullif({sql.clean_code("codigo")}, '') AS code
    FROM {sql.similar_groups()} JOIN catalog_rows USING (row_id)),
winners AS (
    SELECT grupo_similar, code AS consensus_code, count(*) AS votes
    FROM coded WHERE code IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY grupo_similar ORDER BY votes DESC, code) = 1)
SELECT row_id, grupo_similar, consensus_code, coalesce(votes, 0) AS n_votes,
       CASE WHEN consensus_code IS NULL THEN 'no_code' WHEN code IS NULL THEN 'fill'
            WHEN code = consensus_code THEN 'agrees' ELSE 'differs' END AS outcome
FROM coded LEFT JOIN winners USING (grupo_similar)
"""

SIMILAR_CLUSTERS_EXTEND = f"""
WITH all_links AS MATERIALIZED {sql.similarity_edges(counted=f"{sql.PERIOD} = 1")},
early AS (SELECT row_id FROM catalog_rows WHERE {sql.PERIOD} = 1),
early_links AS (SELECT * FROM all_links WHERE a <> b AND a IN (FROM early) AND b IN (FROM early))
SELECT row_id, final.group_id, earlier.group_id AS previous_group_id
FROM {sql.connected_components("all_links")} final
LEFT JOIN {sql.connected_components("early_links")} earlier USING (row_id)
WHERE final.group_size > 1
"""
