"""Synthetic master tables and inputs, small enough to compute expected results by hand."""

from pathlib import Path

from pyspark.sql import SparkSession

from stocksieve.operators import constraints
from stocksieve.sources.store import Store
from tests.support import make_data_dir, collect_sorted_tuples

KNOWN_HASH = "a" * 64


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def sheet(sheet_id: int, file_name: str, *rows: list) -> list[dict]:
    numbered_rows = [
        (sheet_id, n, file_name, cells) for n, cells in enumerate(rows, start=1)
    ]
    return records("sheet_id row_no file_name cells", *numbered_rows)


MASTER = {
    "unspsc_codes": records(
        "id code_v26 product_name", (1, "100", "Tubo"), (2, "200", "Brida")
    ),
    "code_mappings": records("code_v14 unspsc_code_id", ("10", 1)),
    "characteristics": records(
        "id unspsc_code_id name hierarchy_level",
        (1, 1, "Espesor", 1),
        (2, 1, "Presión", 2),
        (3, 2, "Material", 1),
    ),
    "characteristic_values": records(
        "id characteristic_id value", (1, 1, "1 mm"), (2, 2, "2:1")
    ),
    "characteristic_value_mappings": records(
        "id characteristic_id value_id", (1, 1, 1), (2, 2, 2)
    ),
    "validated_materials": records(
        "id unspsc_code_id description_hash description_final codigo",
        (7, 1, KNOWN_HASH, "tubo liso de cobre", "10"),
    ),
    "material_characteristics": records(
        "id material_id cvm_id display_order", (1, 7, 2, 1), (2, 7, 1, 2)
    ),
}


def make_master_data_dir(base_dir: Path, **inputs: list[dict]) -> str:
    """Create a data directory containing the master tables and the given ``inputs``."""
    return make_data_dir(base_dir / "data", **{**MASTER, **inputs})


def read_output_rows(
    spark: SparkSession, out_dir: str, table: str, columns: str = "*"
) -> list[tuple]:
    return collect_sorted_tuples(
        Store(spark, out_dir).read(table).select(*columns.split())
    )


def broken_rules(spark: SparkSession, data_dir: str, out_dir: str) -> list[tuple]:
    table_names = list(constraints.MASTER_RULES)
    tables = Store(spark, out_dir).working_copies(data_dir, *table_names)
    violations_df = constraints.find_master_violations(
        dict(zip(table_names, tables, strict=True))
    )
    return [row for row in collect_sorted_tuples(violations_df) if row[-1]]
