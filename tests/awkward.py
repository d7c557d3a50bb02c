"""Generate small tables from limited pools of edge-case values to force ties and key collisions.

All data is synthetic, including the corrupted text.
"""

import random
from datetime import UTC, datetime

TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    datetime(2024, 3, 1, 2, 0, tzinfo=UTC),
    datetime(2024, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2025, 7, 9, 12, 30, 1, 7, tzinfo=UTC),
]
BLANKS = [None, "", " ", "\t", "\xa0", "\N{ZERO WIDTH SPACE}"]
CATALOGS = ["a.xlsx", "A.xlsx", "", "x/y=z [1]*.xlsx", "007"]
CODES = ["10", "11", "12", "13", "14", "010", "", "9" * 17]
DIRTY_CODES = [
    *[*CODES, *CODES, *BLANKS],
    *["10.0", " 11.0 ", "12 .0", "1.05", "1..00", ".0", "20", "21"],
]
NAMES = [
    *["Color", "color", "Diámetro", "Dia\N{COMBINING ACUTE ACCENT}metro", "DIAMETRO"],
    *["Peso", "Peso (neto)", "", "n" * 101],
]
VALUES = [
    *BLANKS,
    *[
        "rojo",
        "ROJO",
        "2,5 kg",
        "3:1",
        "*",
        "(",
        "o",
        "peso",
        "Diámetro",
        "n" * 40,
        "v" * 256,
    ],
]
PRODUCTS = [
    "Válvula de bola",
    "VALVULA DE BOLA",
    "Tubo",
    "Piñón 1½",
    "ﬁltro™",
    "泵 水泵",
]
EDGE_CASE_TEXTS = [
    *BLANKS,
    *[
        ";",
        ",",
        "-",
        "a;b",
        "b;a",
        "a,b",
        ";a",
        "a;",
        "x - / y",
        ":",
        ": ,:x, :y",
        "N/A",
        "null",
    ],
    *[
        '"',
        '""',
        'dos "pulgadas"',
        "fin\\",
        '\\"',
        "uno\ndos",
        "uno\r\ndos",
        "\r",
        "#1",
        "🔧🔧",
    ],
    *["Otros", "Nulos", " Tubo ", "x" * 20, "🔧" * 21],
]
HEADERS = [
    *[
        None,
        "",
        "Descripción Larga",
        "DESC. LARGA",
        "desc_corta",
        "Descripcion  Corta",
        "Notas",
    ],
    *[
        "Producto",
        "Producto - UNSPSC",
        "Código",
        "Codigo del material",
        "Grupo",
        "TIPO",
        "tipo™",
    ],
]
TEMPLATE_HEADERS = [
    "Cod. Prod. V14",
    "Nombre Producto V4",
    "Cod. Prod. V26 ES",
    "Nombre Producto V26 ES",
    "plantilla_final",
]


class EdgeCaseGenerator(random.Random):
    """Random generator for all input tables. Only their declared unique keys are enforced."""

    def ids(self, count: int) -> list[int]:
        """Return unique, unordered IDs, mixing small, negative and 64-bit values."""
        return [
            n * self.choice([1, 1, -1, 2**33])
            for n in self.sample(range(1, 5000), count)
        ]

    def rows(
        self, count: int, key: str | None = None, unique: tuple = (), **pools
    ) -> list[dict]:
        """Generate rows from per-column lists or callables, deduplicated on ``unique``."""
        rows = [
            {
                name: pool() if callable(pool) else self.choice(pool)
                for name, pool in pools.items()
            }
            | ({key: row_id} if key else {})
            for row_id in self.ids(count)
        ]
        return (
            list({tuple(r[c] for c in unique): r for r in rows}.values())
            if unique
            else rows
        )

    def description(self) -> str:
        parts = [
            f"{self.choice(NAMES[:-1])}:{self.choice(VALUES[1:-2])}" for _ in range(4)
        ]
        parts = [*parts[: self.randrange(5)], f"ref: k{self.randrange(40)}"]
        return self.choice([",", ",", ", ", ";", " / "]).join(
            [self.choice(PRODUCTS), *parts]
        )

    def template(self) -> str | None:
        entries = self.choices([*NAMES, " ", "\xa0Peso\t"], k=self.randrange(5))
        return ";".join(entries) if self.random() < 0.9 else None

    def sheet(self, sheet_id: int) -> list[dict]:
        header = self.choice(
            [
                self.choices(HEADERS, k=12),
                self.sample(HEADERS, len(HEADERS)),
                self.sample(TEMPLATE_HEADERS * 2, 8),
                self.choice([None, [], [None]]),
            ]
        )
        cells = {1: header} if self.random() < 0.9 else {}
        for row_no in range(2, self.randrange(2, 9)):
            values = self.choices(
                EDGE_CASE_TEXTS + DIRTY_CODES + PRODUCTS, k=self.randrange(4, 17)
            )
            cells[row_no] = (
                values if self.random() < 0.8 else self.choice([None, [], [None]])
            )
        rows = [
            {
                "sheet_id": sheet_id,
                "row_no": row_no,
                "file_name": "hoja.xlsx",
                "cells": row,
            }
            for row_no, row in cells.items()
        ]
        return rows + self.sample(rows, len(rows) // 3)

    def tables(self) -> dict[str, list[dict]]:
        def get_foreign_keys(rows: list[dict]) -> list[int]:
            """Return the row IDs plus one unused ID to serve as an orphaned foreign key."""
            ids = [row["id"] for row in rows]
            return [*ids, max(ids) + 1]

        texts = [*EDGE_CASE_TEXTS, *PRODUCTS, *[self.description() for _ in range(120)]]
        labels = [*BLANKS, "Otros", "A-B-C", "12 -", "1\xa0Tubo\nx", *PRODUCTS]
        labels += [f"{code} - {name}" for code in CODES[:2] for name in PRODUCTS]
        hashes = [None, "", "abc", *[f"{n:064x}" for n in range(60)]]
        material_pools = {
            "description_hash": hashes,
            "description_final": texts,
            "grupo": [None, "", "Fluidos"],
            "producto": labels,
            "codigo": [*CODES, None, "99"],
        }
        levels = [1, 2, 3]

        codes = self.rows(
            30,
            "id",
            ("code_v26",),
            code_v26=CODES[1:],
            code_v14=DIRTY_CODES,
            product_name=PRODUCTS,
        )
        code_ids = get_foreign_keys(codes)
        characteristics = self.rows(
            50,
            "id",
            ("unspsc_code_id", "name"),
            unspsc_code_id=code_ids[1:],
            name=NAMES,
            hierarchy_level=levels,
        )
        fk_pools = {"characteristic_id": get_foreign_keys(characteristics)}
        values = self.rows(
            150, "id", (*fk_pools, "value"), value=VALUES[1:], **fk_pools
        )
        mappings = self.rows(
            80, "id", ("value_id",), value_id=get_foreign_keys(values), **fk_pools
        )
        parent_ids = {value["id"]: value["characteristic_id"] for value in values}
        for row in mappings[3:]:
            row["characteristic_id"] = parent_ids.get(
                row["value_id"], row["characteristic_id"]
            )
        mappings[0]["characteristic_id"] = mappings[1]["characteristic_id"]
        validated_pools = material_pools | {
            "description_hash": hashes[:30],
            "description_final": texts[:70],
        }
        materials = self.rows(90, "id", unspsc_code_id=code_ids[-4:], **validated_pools)
        incoming_materials = self.rows(70, **material_pools)
        incoming_materials += self.rows(
            3, **material_pools | {"description_hash": [None]}
        )
        attributes = self.rows(
            400,
            name=[*NAMES, None],
            value=VALUES,
            hierarchy_level=[*levels, None],
            staged_at=TIMES,
        )
        staged = [
            self.choice(incoming_materials) | attribute for attribute in attributes
        ]
        names = [*PRODUCTS, None, None, "", " Tubo ", "p" * 256]
        return {
            "catalog_rows": self.rows(
                400,
                "row_id",
                catalog_name=CATALOGS,
                exported_at=TIMES,
                material_id=[None, "", *[f"{n:04}" for n in range(12)]],
                desc_larga=[None] * 20 + texts,
                desc_corta=texts,
                unidad=EDGE_CASE_TEXTS,
                grupo=EDGE_CASE_TEXTS,
                producto=labels,
                categoria=[None, "Otros"],
                tipo=EDGE_CASE_TEXTS[:10],
                codigo=[None] * 8 + DIRTY_CODES,
                idioma=[
                    None,
                    "",
                    "es",
                    "ES",
                    " es",
                    "Español",
                    "INGLÉS",
                    "ingles",
                    "pt",
                ],
            )
            + [
                {"row_id": 6000 + n, "catalog_name": name}
                for n, name in enumerate(["", "vacío"])
            ],
            "sheet_rows": [
                row for sheet_id in self.ids(40) for row in self.sheet(sheet_id)
            ],
            "template_rows": self.rows(
                120,
                "row_id",
                codigo_v14=[*DIRTY_CODES, *map(str, range(30, 60))],
                nombre_v14=names,
                codigo_v26=DIRTY_CODES,
                nombre_v26=names,
                plantilla=self.template,
            ),
            "staged_materials": staged + staged[:40],
            "unspsc_codes": codes,
            "code_mappings": self.rows(
                12,
                unique=("code_v14",),
                code_v14=["10", "11", "15", "20", "21", ""],
                unspsc_code_id=code_ids,
                created_at=TIMES[1:],
                source=[None, "s" * 101],
            ),
            "characteristics": characteristics,
            "characteristic_values": values,
            "characteristic_value_mappings": mappings,
            "validated_materials": materials,
            "material_characteristics": self.rows(
                150,
                "id",
                ("material_id", "cvm_id"),
                material_id=get_foreign_keys(materials),
                cvm_id=[
                    *get_foreign_keys(mappings)[:6],
                    get_foreign_keys(mappings)[-1],
                ],
                display_order=[*levels, None],
            ),
            "diagnostic_history": self.rows(
                60,
                "id",
                catalog_name=CATALOGS,
                analysis_date=TIMES[1:],
                total_rows=[0, 7, 2**40],
                total_duplicates=[0, 3],
                new_materials=[0, 1, 2],
                updated_materials=[0, 5],
                total_time=[0.0, 1.25],
                status=["OK", "ok", "PARCIAL", "ERROR"],
                notes=[None, "sin novedad"],
            ),
        }
