"""DuckDB reference queries for :mod:`stocksieve.plans.master_reports`."""

from stocksieve.plans import shared_sql as sql

LONG_DESCRIPTION_VIEW = """
SELECT material_id, product_name || attributes AS long_description
FROM (SELECT material_id, string_agg('; ' || name || ':' || value, ''
                                     ORDER BY display_order NULLS FIRST, cvm_id) AS attributes
      FROM material_characteristics JOIN characteristic_value_mappings p ON p.id = cvm_id
      JOIN characteristics c ON c.id = p.characteristic_id
      JOIN characteristic_values v ON v.id = p.value_id
      GROUP BY material_id)
JOIN validated_materials m ON m.id = material_id JOIN unspsc_codes u ON u.id = m.unspsc_code_id
"""

MATERIAL_FINGERPRINTS = """
SELECT *, count(fingerprint) OVER (PARTITION BY fingerprint) AS n_sharing
FROM (SELECT id AS material_id, sha256(string_agg(cvm_id, ',' ORDER BY cvm_id)) AS fingerprint
      FROM validated_materials
      LEFT JOIN (SELECT DISTINCT material_id AS id, cvm_id FROM material_characteristics) USING (id)
      GROUP BY id)
"""

VALUE_PAIR_USAGE = """
SELECT p.id AS cvm_id, c.name, v.value, count(DISTINCT l.material_id) AS n_materials,
       n_materials = 0 AS deletable
FROM characteristic_value_mappings p LEFT JOIN characteristics c ON c.id = p.characteristic_id
LEFT JOIN characteristic_values v ON v.id = p.value_id
LEFT JOIN material_characteristics l ON l.cvm_id = p.id
GROUP BY 1, 2, 3
"""

ATTRIBUTE_FILL_RATES = """
SELECT c.id AS characteristic_id, c.unspsc_code_id, c.name, count(DISTINCT m.id) AS n_materials,
       count(DISTINCT used.material_id) AS n_filled, count(DISTINCT used.value_id) AS n_values,
       100e0 * n_filled / nullif(n_materials, 0) AS pct_filled
FROM characteristics c LEFT JOIN validated_materials m ON m.unspsc_code_id = c.unspsc_code_id
LEFT JOIN (SELECT material_id, characteristic_id, value_id
           FROM material_characteristics JOIN characteristic_value_mappings p ON p.id = cvm_id) used
    ON used.material_id = m.id AND used.characteristic_id = c.id
GROUP BY 1, 2, 3
"""

_PAIRS_OF_MATERIAL = """
    JOIN material_characteristics l ON l.material_id = m.id
    JOIN characteristic_value_mappings p ON p.id = l.cvm_id"""

MASTER_CONSISTENCY_AUDIT = sql.union_all(
    f"SELECT DISTINCT m.id AS material_id, '{finding}' AS finding FROM validated_materials m {clauses}"
    for finding, clauses in {
        "no_attributes": "ANTI JOIN material_characteristics l ON l.material_id = m.id",
        "code_mismatch": "JOIN unspsc_codes u ON u.id = unspsc_code_id WHERE codigo <> code_v26",
        "foreign_characteristic": f"""{_PAIRS_OF_MATERIAL}
            JOIN characteristics c ON c.id = p.characteristic_id
            WHERE c.unspsc_code_id <> m.unspsc_code_id""",
        "misfiled_value": f"""{_PAIRS_OF_MATERIAL}
            JOIN characteristic_values v ON v.id = p.value_id
            WHERE v.characteristic_id <> p.characteristic_id""",
        "several_values": f"""{_PAIRS_OF_MATERIAL}
            GROUP BY m.id, p.characteristic_id HAVING count(DISTINCT p.id) > 1""",
        "unclear_order": """
            JOIN material_characteristics x ON x.material_id = m.id
            JOIN material_characteristics y ON y.material_id = m.id AND x.id <> y.id
            WHERE x.display_order IS NULL OR x.display_order = y.display_order""",
        "text_under_two_codes": """
            JOIN validated_materials o USING (description_final)
            WHERE o.unspsc_code_id <> m.unspsc_code_id""",
    }.items()
)


def _count_violations(rule: str, subject: str, condition: str) -> str:
    table = subject.split(".")[0]
    return f"""
    SELECT '{rule}' AS rule, '{subject}' AS subject, count(*) AS n_violations
    FROM (SELECT * FROM {table} {condition})"""


def _count_unique_violations(subject: str) -> str:
    columns = subject.split(".")[1].split("+")
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    condition = f"WHERE {not_null} QUALIFY count(*) OVER (PARTITION BY {', '.join(columns)}) > 1"
    return _count_violations("unique", subject, condition)


_UNIQUE_KEYS = (
    "unspsc_codes.code_v26",
    "unspsc_codes.code_v14",
    "code_mappings.code_v14",
    "characteristics.unspsc_code_id+name",
    "characteristic_values.characteristic_id+value",
    "characteristic_value_mappings.characteristic_id+value_id",
    "validated_materials.description_hash",
    "material_characteristics.material_id+cvm_id",
)
_FOREIGN_KEYS = {
    "code_mappings.unspsc_code_id": "unspsc_codes",
    "characteristics.unspsc_code_id": "unspsc_codes",
    "characteristic_values.characteristic_id": "characteristics",
    "characteristic_value_mappings.characteristic_id": "characteristics",
    "characteristic_value_mappings.value_id": "characteristic_values",
    "validated_materials.unspsc_code_id": "unspsc_codes",
    "material_characteristics.material_id": "validated_materials",
    "material_characteristics.cvm_id": "characteristic_value_mappings",
}
_MAX_LENGTHS = {
    "unspsc_codes.code_v26": 16,
    "unspsc_codes.code_v14": 16,
    "unspsc_codes.product_name": 255,
    "code_mappings.source": 100,
    "characteristics.name": 100,
    "characteristic_values.value": 255,
    "validated_materials.description_hash": 64,
}
_NOT_NULL = (
    "unspsc_codes.code_v26",
    "unspsc_codes.product_name",
    "characteristics.name",
    "characteristics.hierarchy_level",
    "characteristic_values.value",
)

MASTER_CONSTRAINT_CHECK = sql.union_all(
    [
        *map(_count_unique_violations, _UNIQUE_KEYS),
        *[
            _count_violations("reference", col, f"ANTI JOIN {parent} p ON p.id = {col}")
            for col, parent in _FOREIGN_KEYS.items()
        ],
        *[
            _count_violations("length", col, f"WHERE length({col}) > {max_len}")
            for col, max_len in _MAX_LENGTHS.items()
        ],
        *[
            _count_violations("not_null", col, f"WHERE {col} IS NULL")
            for col in _NOT_NULL
        ],
    ]
)

STAGED_CONSTRAINT_CHECK = sql.union_all(
    f"""
    SELECT '{rule}' AS rule, count(*) AS n_rows, count(DISTINCT description_hash) AS n_hashes,
           min(description_hash) AS example_hash
    FROM staged_materials WHERE {condition}"""
    for rule, condition in {
        "hash_format": "length(description_hash) IS DISTINCT FROM 64",
        "hash_exists": "description_hash IN (SELECT description_hash FROM validated_materials)",
        "hash_conflict": """description_hash IN (
            SELECT description_hash FROM staged_materials GROUP BY 1
            HAVING count(DISTINCT [description_final, grupo, producto, codigo]) > 1)""",
        "code_reference": "codigo IS NULL OR codigo NOT IN (SELECT code_v26 FROM unspsc_codes)",
        "name_null": "name IS NULL",
        "value_null": "value IS NULL",
        "name_length": "length(name) > 100",
        "value_length": "length(value) > 255",
    }.items()
)
