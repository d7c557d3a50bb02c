"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries favor simplicity over performance and use brute force where needed. They
independently verify the Spark jobs on small tables, so they share no logic with those jobs.
"""

from collections.abc import Iterable

from stocksieve.sources.schemas import CATALOG_FIELDS

SPACE = r"\t-\r\x{85}\pZ"
DESCRIPTION = "coalesce(desc_larga, desc_corta)"
HAS_CONTENT = f"coalesce({', '.join(CATALOG_FIELDS)}) IS NOT NULL"
PERIOD = (
    "CASE WHEN exported_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1 ELSE 2 END"
)

TRIMMED_CATALOG = f"""(
    SELECT row_id, catalog_name, {", ".join(f"trim({f}, ' ') AS {f}" for f in CATALOG_FIELDS)}
    FROM catalog_rows WHERE {HAS_CONTENT})"""

DICTIONARY = """(
    SELECT c.id AS characteristic_id, u.code_v26, c.name, c.hierarchy_level
    FROM characteristics c JOIN unspsc_codes u ON u.id = c.unspsc_code_id)"""

# DuckDB has no NFKD normalization, so map the compatibility characters common in catalogs to ASCII.
_ASCII_REPLACEMENTS = {
    "\xa0": " ",
    "ª": "a",
    "²": "2",
    "³": "3",
    "º": "o",
    "¼": "14",
    "½": "12",
    "¾": "34",
    "™": "TM",
    "ﬁ": "fi",
    "ﬂ": "fl",
}


def union_all(queries: Iterable[str]) -> str:
    """Combine ``queries`` with UNION ALL."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage, defaulting to 0 when the denominator is zero or an input is null."""
    return f"coalesce(100e0 * ({numerator}) / nullif({denominator}, 0), 0)"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def filled(text: str) -> str:
    """Check that ``text`` is neither null nor blank."""
    return f"coalesce({strip(text)} <> '', false)"


def clean_code(code: str) -> str:
    """Remove every '.0' from ``code``, then trim whitespace."""
    return strip(f"replace({code}, '.0', '')")


def migrated(relation: str) -> str:
    """Look up the current master code for each ``codigo`` in ``relation`` and add the outcome."""
    return f"""(
    SELECT r.* EXCLUDE (code),
           CASE WHEN code IS NULL THEN 'missing' WHEN direct.id IS NOT NULL THEN 'current'
                WHEN u.id IS NOT NULL THEN 'migrated' ELSE 'unknown' END AS outcome,
           u.id AS unspsc_code_id, u.code_v26, u.product_name
    FROM (SELECT *, nullif({clean_code("codigo")}, '') AS code FROM {relation}) r
    LEFT JOIN unspsc_codes direct ON direct.code_v26 = code
    LEFT JOIN code_mappings m ON m.code_v14 = code
    LEFT JOIN unspsc_codes u ON u.id = coalesce(direct.id, m.unspsc_code_id))"""


def to_ascii(text: str) -> str:
    """Approximate NFKD decomposition of ``text`` and drop non-ASCII characters."""
    for character, replacement in _ASCII_REPLACEMENTS.items():
        text = f"replace({text}, '{character}', '{replacement}')"
    return rf"regexp_replace(strip_accents({text}), '[^\x00-\x7f]', '', 'g')"


def fold_case_and_accents(text: str) -> str:
    """Lowercase ``text`` and strip its accents."""
    return f"lower(strip_accents({text}))"


def normalize(text: str, separators: bool) -> str:
    """Normalize to single-spaced lowercase ASCII, optionally replacing separators with commas."""
    text = strip(f"""replace({to_ascii(text)}, '"', '')""")
    text = f"regexp_replace(lower({text}), '[{SPACE}]+', ' ', 'g')"
    if separators:
        text = rf"regexp_replace({text}, '[;,/\\-]+', ',', 'g')"
        text = f"trim(regexp_replace({text}, ' *, *', ',', 'g'), ',')"
    return text


def order_insensitive_key(text: str, separator: str = ";") -> str:
    """Split ``text`` on ``separator``, sort the tokens and join them with commas."""
    return f"list_aggregate(list_sort(string_split({text}, '{separator}')), 'string_agg', ',')"


def canonical_key(text: str) -> str:
    """Build an order-insensitive key from normalized ``text``, or null if it is empty."""
    return f"nullif({order_insensitive_key(normalize(text, separators=True), ',')}, '')"


ATTRIBUTES = f"""(
    SELECT row_id, pos::INTEGER AS pos,
           {strip("split_part(piece, ':', 1)")} AS name,
           {strip("substr(piece, strpos(piece, ':') + 1)")} AS value
    FROM (SELECT row_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos
          FROM (SELECT row_id,
                       list_filter(string_split(desc_larga, ','), lambda p: ':' IN p) AS pieces
                FROM catalog_rows)))"""


def scored(catalog: str = "catalog_rows", scope: str = "0") -> str:
    """Add per-``scope`` duplicate flags, a quality score and a quality class to ``catalog``."""

    def is_duplicate(field: str) -> str:
        return f"count({field}) OVER (PARTITION BY {scope}, {order_insensitive_key(field)}) > 1"

    has_label = f"lambda p: ':' IN p AND {filled('''split_part(p, ':', 1)''')}"
    return f"""(
    SELECT *, CASE WHEN puntaje_calidad >= 80 THEN 'Alta'
                   WHEN puntaje_calidad >= 50 THEN 'Media' ELSE 'Baja' END AS calidad
    FROM (SELECT *, if({filled("codigo")}, 25, 0)
                  + if({filled("desc_larga")}, 10, 0) + if({filled("desc_corta")}, 10, 0)
                  + if(lower(idioma) IN ('es', 'en', 'español', 'ingles', 'inglés'), 15, 0)
                  + if(duplicado_larga, 0, 10) + if(duplicado_corta, 0, 10)
                  + if(len(list_filter(string_split(desc_larga, ','), {has_label})) >= 3, 20, 0)
                    AS puntaje_calidad
          FROM (SELECT *, {is_duplicate("desc_larga")} AS duplicado_larga,
                       {is_duplicate("desc_corta")} AS duplicado_corta
                FROM {catalog})))"""


def weights(corpus: str, word_pairs: bool) -> str:
    """Build the ``corpus`` and TF-IDF ``weights`` CTEs from (scope, side, id, text, counted).

    Each scope is a separate corpus. Only ``counted`` rows contribute to its document count and
    document frequencies.
    """
    bigrams = "list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])"
    return rf"""
    corpus(scope, side, id, text, counted) AS ({corpus}),
    counts AS (
        SELECT scope, side, id, counted, term, count(*) AS term_count
        FROM (SELECT *, unnest({f"words || {bigrams}" if word_pairs else "words"}) AS term
              FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pN_]{{2,}}') AS words
                    FROM corpus))
        GROUP BY ALL),
    sizes AS (SELECT scope, count(text) FILTER (counted) AS n FROM corpus GROUP BY scope),
    raw_weights AS (
        SELECT *, term_count * (ln((1 + n) / (1 + df)) + 1) AS raw
        FROM (SELECT *, count(*) FILTER (counted) OVER (PARTITION BY scope, term) AS df
              FROM counts JOIN sizes USING (scope))),
    weights AS (
        SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY scope, side, id)) AS weight
        FROM raw_weights)"""


def cosine_similarities(condition: str, table: str = "weights") -> str:
    """Select (a, b, similarity) for pairs ``x``, ``y`` that share a term and meet ``condition``."""
    return f"""(
        SELECT x.id AS a, y.id AS b, round(sum(x.weight * y.weight), 10) AS similarity
        FROM {table} x JOIN {table} y USING (scope, term)
        WHERE {condition} GROUP BY ALL)"""


def similarity_edges(
    catalog: str = "catalog_rows", scope: str = "0", counted: str = "true"
) -> str:
    """Select bidirectional (a, b) edges between similar rows, including self-loops."""
    corpus = f"SELECT {scope}, 'row', row_id, {DESCRIPTION}, {counted} FROM {catalog}"
    return f"""(
        WITH {weights(corpus, word_pairs=True)},
        half AS (SELECT a, b FROM {cosine_similarities("x.id <= y.id")} WHERE similarity >= 0.7)
        SELECT a, b FROM half UNION SELECT b, a FROM half)"""


def connected_components(edges: str) -> str:
    """Select (row_id, group_id, group_size) from bidirectional (a, b) ``edges``.

    Each component uses its minimum row ID as its ``group_id``.
    """
    return f"""(
        WITH RECURSIVE edges AS MATERIALIZED (SELECT a, b FROM {edges}),
        reach(node, origin) AS (
            SELECT a, a FROM edges
            UNION SELECT b, origin FROM reach JOIN edges ON a = node WHERE origin < b)
        SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
        FROM (SELECT node AS row_id, min(origin) AS group_id FROM reach GROUP BY node))"""


def similar_groups(catalog: str = "catalog_rows", scope: str = "0") -> str:
    """Select (row_id, grupo_similar, group_size) for rows with a near-duplicate in their scope."""
    return f"""(
        SELECT row_id, dense_rank() OVER (PARTITION BY {scope} ORDER BY group_id) - 1
                   AS grupo_similar, group_size
        FROM {connected_components(similarity_edges(catalog, scope))} JOIN {catalog} USING (row_id)
        WHERE group_size > 1)"""
