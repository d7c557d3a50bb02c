"""Schemas of the input and master tables."""

MATERIALS = "validated_materials"
LINKS = "material_characteristics"
PAIRS = "characteristic_value_mappings"
VALUES = "characteristic_values"
HISTORY = "diagnostic_history"
CODE_TABLES = ("unspsc_codes", "code_mappings")

CATALOG_FIELDS = (
    "material_id",
    "desc_larga",
    "desc_corta",
    "unidad",
    "grupo",
    "producto",
    "categoria",
    "tipo",
    "codigo",
    "idioma",
)
DESCRIPTION_FIELDS = ("desc_larga", "desc_corta")
MATERIAL_FIELDS = ("description_final", "grupo", "producto", "codigo")
ATTRIBUTE_FIELDS = ("name", "value", "hierarchy_level")

# Maximum lengths of the master tables' string columns, in code points.
MAX_CODE_LENGTH = 16
MAX_HASH_LENGTH = 64
MAX_NAME_LENGTH = 100
MAX_SOURCE_LENGTH = 100
MAX_PRODUCT_NAME_LENGTH = 255
MAX_VALUE_LENGTH = 255


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


TABLES = {
    "catalog_rows": {
        "row_id": "bigint",
        "catalog_name": "string",
        "exported_at": "timestamp",
        **_string_columns(*CATALOG_FIELDS),
    },
    "sheet_rows": {
        "sheet_id": "bigint",
        "row_no": "int",
        "file_name": "string",
        "cells": "array<string>",
    },
    "template_rows": {
        "row_id": "bigint",
        **_string_columns(
            "codigo_v14", "nombre_v14", "codigo_v26", "nombre_v26", "plantilla"
        ),
    },
    "staged_materials": {
        **_string_columns("description_hash", *MATERIAL_FIELDS, "name", "value"),
        "hierarchy_level": "int",
        "staged_at": "timestamp",
    },
    "unspsc_codes": {
        "id": "bigint",
        **_string_columns("code_v26", "code_v14", "product_name"),
    },
    "code_mappings": {
        "code_v14": "string",
        "unspsc_code_id": "bigint",
        "created_at": "timestamp",
        "source": "string",
    },
    "characteristics": {
        "id": "bigint",
        "unspsc_code_id": "bigint",
        "name": "string",
        "hierarchy_level": "int",
    },
    "characteristic_values": {
        "id": "bigint",
        "characteristic_id": "bigint",
        "value": "string",
    },
    "characteristic_value_mappings": {
        "id": "bigint",
        "characteristic_id": "bigint",
        "value_id": "bigint",
    },
    "validated_materials": {
        "id": "bigint",
        "unspsc_code_id": "bigint",
        **_string_columns("description_hash", *MATERIAL_FIELDS),
    },
    "material_characteristics": {
        "id": "bigint",
        "material_id": "bigint",
        "cvm_id": "bigint",
        "display_order": "int",
    },
    "diagnostic_history": {
        "id": "bigint",
        "catalog_name": "string",
        "analysis_date": "timestamp",
        "total_rows": "bigint",
        "total_duplicates": "bigint",
        "new_materials": "bigint",
        "updated_materials": "bigint",
        "total_time": "double",
        "status": "string",
        "notes": "string",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )
