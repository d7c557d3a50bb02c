"""DuckDB reference queries for :mod:`stocksieve.plans.ingest`."""

from stocksieve.plans import shared_sql as sql
from stocksieve.sources.schemas import CATALOG_FIELDS, DESCRIPTION_FIELDS

_SHEET_ROWS = "(SELECT DISTINCT * FROM sheet_rows)"
_HAS_CELLS = "list_count(cells) > 0"

HEADER_MAPPING = f"""
WITH headers AS (
    SELECT sheet_id, pos::INTEGER AS pos, header,
           coalesce(trim(regexp_replace({sql.to_ascii("lower(header)")}, '[^a-z0-9]+', ' ', 'g')),
                    '') AS normal_form
    FROM (SELECT sheet_id, unnest(cells) AS header, generate_subscripts(cells, 1) AS pos
          FROM {_SHEET_ROWS} WHERE row_no = 1)),
synonyms(field, forms) AS (VALUES
    ('material_id', ['codigo del material', 'codigo', 'codigo material']),
    ('desc_larga', ['descripcion de articulo larga', 'desc larga', 'descripcion larga']),
    ('desc_corta', ['descripcion de articulo corta', 'desc corta', 'descripcion corta']),
    ('unidad', ['unidad de medida principal', 'unidad de medida']),
    ('grupo', ['grupo norma unspsc', 'grupo', 'grupo unspsc']),
    ('producto', ['producto unspsc', 'producto']),
    ('categoria', ['codigo de categoria', 'cod tipo material']),
    ('tipo', ['tipo de articulo', 'articulo tipo de articulo de usuario', 'tipo'])),
chosen AS (
    SELECT sheet_id, pos, field FROM headers JOIN synonyms ON list_contains(forms, normal_form)
    QUALIFY row_number() OVER (
        PARTITION BY sheet_id, field ORDER BY list_position(forms, normal_form), pos DESC) = 1)
SELECT * FROM headers LEFT JOIN chosen USING (sheet_id, pos)
"""

SHEET_VALIDATION = f"""
WITH mapped AS (
    SELECT sheet_id, list(field) AS fields, count(*) AS n FROM ({HEADER_MAPPING}) GROUP BY 1),
sizes AS (
    SELECT sheet_id, count(*) FILTER (row_no > 1) AS rows_before,
           count(*) FILTER (row_no > 1 AND {_HAS_CELLS}) AS rows_after
    FROM {_SHEET_ROWS} GROUP BY 1)
SELECT sheet_id, len(missing_fields) = 0 AS accepted, missing_fields,
       coalesce(n, 0)::INTEGER AS n_columns, rows_before, rows_after,
       {sql.percent("rows_before - rows_after", "rows_before")} AS pct_removed
FROM (SELECT *, list_filter(['desc_larga', 'producto', 'desc_corta'],
                            lambda f: list_contains(fields, f) IS NOT TRUE) AS missing_fields
      FROM sizes LEFT JOIN mapped USING (sheet_id))
"""

_SHEET_FIELDS = CATALOG_FIELDS[:8]

RAW_SHEET_ROWS = f"""
SELECT sheet_id, row_no,
       {", ".join(f"max(cells[pos]) FILTER (field = '{f}') AS {f}" for f in _SHEET_FIELDS)}
FROM {_SHEET_ROWS} JOIN ({HEADER_MAPPING}) USING (sheet_id)
WHERE row_no > 1 AND {_HAS_CELLS}
GROUP BY sheet_id, row_no
HAVING count(*) FILTER (field IN ('desc_larga', 'desc_corta', 'producto')) = 3
"""


def _normalized(fields: tuple[str, ...]) -> str:
    return ", ".join(
        f"{sql.normalize(f, f in DESCRIPTION_FIELDS)} AS {f}" for f in fields
    )


CLEANED_SHEET_ROWS = f"""
SELECT sheet_id, row_no, {_normalized(_SHEET_FIELDS)} FROM ({RAW_SHEET_ROWS})
"""

TEMPLATE_SHEET_LOAD = f"""
WITH sheets AS (
    SELECT sheet_id, list_transform(
        ['Cod. Prod. V14', 'Nombre Producto V4', 'Cod. Prod. V26 ES', 'Nombre Producto V26 ES',
         'plantilla_final'], lambda header: list_position(cells, header)) AS place
    FROM {_SHEET_ROWS} WHERE row_no = 1),
cleaned AS (
    SELECT sheet_id, row_no,
           {sql.clean_code("cells[place[1]]")} AS codigo_v14,
           trim(cells[place[2]], ' ') AS nombre_v14,
           {sql.clean_code("cells[place[3]]")} AS codigo_v26,
           trim(cells[place[4]], ' ') AS nombre_v26, trim(cells[place[5]], ' ') AS plantilla
    FROM {_SHEET_ROWS} JOIN sheets USING (sheet_id) WHERE row_no > 1 AND list_count(place) = 5)
SELECT *, coalesce(codigo_v26, codigo_v14) AS codigo_final,
       coalesce(nombre_v26, nombre_v14) AS nombre_final
FROM cleaned WHERE plantilla IS NOT NULL
"""

CATALOG_CSV_ROUND_TRIP = f"""
SELECT row_id, nullif(catalog_name, '') AS catalog_name, exported_at,
       {", ".join(f"nullif({field}, '') AS {field}" for field in CATALOG_FIELDS)}
FROM catalog_rows
"""

CATALOG_TEXT_NORMALIZE = f"""
SELECT row_id, {_normalized(CATALOG_FIELDS)} FROM catalog_rows WHERE {sql.HAS_CONTENT}
"""

DESCRIPTION_ATTRIBUTES = f"SELECT * FROM {sql.ATTRIBUTES}"

CATALOG_CURRENT_UPSERT = """
SELECT catalog_name, material_id, * EXCLUDE (catalog_name, material_id)
FROM catalog_rows WHERE material_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY catalog_name, material_id ORDER BY exported_at DESC NULLS LAST, row_id DESC) = 1
"""

MATERIAL_CHANGE_HISTORY = sql.union_all(
    f"""
    SELECT row_id, '{field}' AS column_name, catalog_name, material_id,
           lag({field}) OVER versions AS old_value, {field} AS new_value, exported_at AS updated_at
    FROM catalog_rows WHERE material_id IS NOT NULL
    WINDOW versions AS (
        PARTITION BY catalog_name, material_id ORDER BY exported_at NULLS FIRST, row_id)
    QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value"""
    for field in CATALOG_FIELDS[1:]
)
