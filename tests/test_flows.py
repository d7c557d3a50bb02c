"""Test the jobs that load catalogues and uploads into the master against hand-computed results."""

from dataclasses import replace

import pytest

from stocksieve.operators.sheets import TEMPLATE_HEADERS
from stocksieve.plans import (
    ingest,
    language,
    master_loads,
    profiling,
    quality,
    templates,
    uploads,
)
from stocksieve.sources.csv import write_csv
from stocksieve.sources.schemas import HISTORY, MATERIALS
from stocksieve.sources.store import Store
from stocksieve.sources.tables import MissingColumnsError, read_table
from stocksieve.streaming.master import stream_master_update
from tests.support import add_file, make_data_dir, collect_sorted_tuples
from tests.workshop import (
    KNOWN_HASH,
    broken_rules,
    records,
    sheet,
    make_master_data_dir,
    read_output_rows,
)

CATALOG = records(
    "row_id codigo desc_larga",
    (1, "100", "Tubo, Espesor: 0,25 mm"),
    (2, "100", "Tubo, Espesor: 0,75 mm"),
    (3, "10.0", "TUBO;PRESION:5 - 8 bar;ESPESOR:1 mm;guardar seco"),
    (4, "100", "tubo / espesor: 1 mm / presión: 5 - 8 bar"),
    (5, "100", "Tubo - Espesor:1 mm - Presión:2:1"),
    (6, "200", "Brida, Tono: gris, Material: acero"),
    (7, "200", f"Brida, Material: {'x' * 256}"),
    (8, "999", "Tubo, Espesor: 1 mm"),
    (9, " ", "Tubo, Espesor: 1 mm"),
    (10, "100", "Tubo, Espesor:"),
    (11, "100", None),
)
EXPECTED_REJECTIONS = [
    (8, "unknown_code"),
    (9, "missing_code"),
    (10, "no_attributes"),
    (11, "missing_description"),
]
REQUIRED_HEADERS = ["Código", "Desc larga", "Desc corta", "Producto"]
OPTIONAL_HEADERS = ["Unidad de medida", "Grupo", "Código de categoría", "Tipo"]


def test_staging_preserves_decimals_and_accounts_for_every_row(
    spark, tmp_path, out_dir
):
    data_dir = make_master_data_dir(tmp_path, catalog_rows=CATALOG)
    staged_df = quality.catalog_staging(spark, data_dir, out_dir)
    assert collect_sorted_tuples(
        staged_df.select("description_final", "hierarchy_level", "master_id")
    ) == [
        ("Brida; Material:acero; Tono:gris", None, None),
        ("Brida; Material:acero; Tono:gris", 1, None),
        (f"Brida; Material:{'x' * 256}", 1, None),
        ("Tubo; Espesor:0,25 mm", 1, None),
        ("Tubo; Espesor:0,75 mm", 1, None),
        ("Tubo; Espesor:1 mm; Presión:2:1", 1, 7),
        ("Tubo; Espesor:1 mm; Presión:2:1", 2, 7),
        ("Tubo; Espesor:1 mm; Presión:5 - 8 bar", 1, None),
        ("Tubo; Espesor:1 mm; Presión:5 - 8 bar", 2, None),
    ]
    assert read_output_rows(spark, out_dir, "refused_rows") == EXPECTED_REJECTIONS
    rows = {
        row_id: rest
        for row_id, *rest in read_output_rows(spark, out_dir, "staged_rows")
    }
    assert list(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert (
        rows[3] == [rows[4][0], ["TUBO", "guardar seco"]] and rows[5][0] == KNOWN_HASH
    )

    [export_dir] = Store(spark, out_dir).folders("staged_materials_csv")
    master_loads.master_update(spark, data_dir, export_dir, out_dir)
    assert len(read_output_rows(spark, out_dir, MATERIALS)) == 1 + 5
    assert (
        quality.catalog_staging(spark, data_dir, out_dir)
        .filter("master_id IS NULL")
        .isEmpty()
    )


def test_batch_update_resolves_codes_and_streaming_update_extends_master(
    spark, tmp_path, out_dir
):
    columns = "description_hash codigo name"
    staged_rows = records(columns, ("h1", " 10.0", "Espesor"), ("h2", "999", "Tono"))
    data_dir = make_master_data_dir(tmp_path, staged_materials=staged_rows)
    export_dir = str(tmp_path / "staged")
    write_csv(read_table(spark, data_dir, "staged_materials"), export_dir)
    for expected in ([("h1", " 10.0", 1), ("h2", "999", None)], []):
        updated_df = master_loads.master_update(spark, data_dir, export_dir, out_dir)
        assert (
            collect_sorted_tuples(
                updated_df.select("description_hash", "codigo", "unspsc_code_id")
            )
            == expected
        )

    add_file(data_dir, "staged_materials", records(columns, ("h3", "200", "Material")))
    for _ in range(2):
        streamed_df = stream_master_update(spark, data_dir, out_dir)
        assert collect_sorted_tuples(streamed_df.select("description_hash")) == [
            ("h2",),
            ("h3",),
        ]
    master_rows = read_output_rows(
        spark, out_dir, MATERIALS, "id description_hash unspsc_code_id"
    )
    assert master_rows == [(7, KNOWN_HASH, 1), (8, "h1", 1), (9, "h3", 2)]
    names = read_output_rows(spark, out_dir, "validated_characteristics", "name")
    assert names == [("Espesor",), ("Material",)]
    for table_name in ("pending_materials", "pending_characteristics"):
        assert read_output_rows(spark, out_dir, table_name, "description_hash") == [
            ("h2",)
        ]
    assert not broken_rules(spark, data_dir, out_dir)


def test_corrections_are_applied_and_audited_once(spark, tmp_path, out_dir):
    matching_description = "Tubo liso de cobre"
    catalog = records(
        "row_id codigo desc_larga producto",
        (1, None, matching_description),
        (2, "200", matching_description, "200 - Brida"),
        (3, "100.0", "otra cosa", "x"),
        (4, "10", "algo distinto"),
        (5, "", "tubo rugoso con rosca"),
    )
    data_dir = make_master_data_dir(tmp_path, catalog_rows=catalog)
    for _ in range(2):
        assert collect_sorted_tuples(
            quality.catalog_correction(spark, data_dir, out_dir)
        ) == [
            (1, "filled", None, "100", "100 - Tubo", 20, 45),
            (2, "replaced", "200", "100", "100 - Tubo", 45, 45),
            (3, "current", "100.0", "100", "x", 55, 55),
            (4, "migrated", "10", "100", "100 - Tubo", 55, 55),
            (5, "review", "", "", None, 30, 30),
        ]
    audit_log = read_output_rows(
        spark, out_dir, "update_history", "record_id old_value new_value"
    )
    assert len(audit_log) == 7 and {
        (3, "100.0", "100"),
        (2, "200 - Brida", "100 - Tubo"),
    } < set(audit_log)
    assert read_output_rows(
        spark, out_dir, "rows_for_review", "row_id codigo_sugerido"
    ) == [(5, "10")]
    assert read_output_rows(spark, out_dir, "corrected_catalog", "codigo") == [
        ("",),
        *[("100",)] * 4,
    ]


def test_template_sheets_bootstrap_valid_master(spark, tmp_path, out_dir):
    template_rows = [
        ["1", None, "200", "Brida", f"{'n' * 101}; Peso"],
        ["1", None, "100", "Tubo", "Largo"],
        ["2.0", None, "100", "Otro", "Radio;Largo"],
        ["3" * 17, None, "300", "Codo", "Radio"],
    ]
    rows = sheet(1, "t", [*TEMPLATE_HEADERS.values()], *template_rows) + sheet(
        2, "c", REQUIRED_HEADERS
    )
    data_dir = make_data_dir(tmp_path / "data", sheet_rows=rows * 2)
    for _ in range(2):
        assert collect_sorted_tuples(
            templates.template_sheets_to_master(spark, data_dir, out_dir)
        ) == [
            ("characteristics", 1, "200", None, "Peso", 2),
            ("characteristics", 2, "100", None, "Largo", 1),
            ("characteristics", 2, "100", None, "Radio", 1),
            ("code_mappings", 2, "100", "2", None, None),
            ("unspsc_codes", 1, "200", "1", "Brida", None),
            ("unspsc_codes", 2, "100", None, "Tubo", None),
        ]
    reasons = {
        "quarantined_templates": ["code_too_long"],
        "old_codes_held_back": ["old_code_taken"],
        "mappings_held_back": ["several_current_codes"] * 2,
        "characteristics_held_back": ["name_too_long"],
    }
    assert {
        n: [r for (r,) in read_output_rows(spark, out_dir, n, "reason")]
        for n in reasons
    } == reasons
    assert read_output_rows(spark, out_dir, "rejected_sheets", "sheet_id") == [(2,)]
    assert not broken_rules(spark, data_dir, out_dir)


@pytest.mark.parametrize("job", [templates.template_sheets_to_master])
def test_job_fails_when_all_sheets_are_rejected(spark, tmp_path, out_dir, job):
    data_dir = make_master_data_dir(
        tmp_path, sheet_rows=sheet(1, "a", REQUIRED_HEADERS[:3], ["1", "Tubo", "Tubo"])
    )
    with pytest.raises(MissingColumnsError, match="(?i)producto"):
        job(spark, data_dir, out_dir)
    assert read_output_rows(spark, out_dir, "rejected_sheets", "sheet_id") == [(1,)]


@pytest.fixture
def uploads_dir(tmp_path) -> str:
    sheet1_rows = [
        ["1", "Tubo; a:1", "T", "100 - Tubo", "m"],
        ["2", "a:1, TUBO", "U", "Tubo"],
    ]
    sheet2_rows = [
        ["1", "TUBO, a:1", "t", "100 - Tubo"],
        ["2", "a:1,tubo", "u", "tubo"],
    ]
    rows = sheet(1, "a", REQUIRED_HEADERS + OPTIONAL_HEADERS, *sheet1_rows) + sheet(
        2, "a", REQUIRED_HEADERS, *sheet2_rows
    )
    rows += sheet(3, "b", REQUIRED_HEADERS[:3], ["1", "x", "y"]) + sheet(
        4, "c", REQUIRED_HEADERS + OPTIONAL_HEADERS
    )
    return make_master_data_dir(tmp_path, sheet_rows=rows)


def test_each_upload_is_profiled_independently_and_logged_once(
    spark, uploads_dir, out_dir
):
    for _ in range(2):
        assert collect_sorted_tuples(
            uploads.upload_profile_runs(spark, uploads_dir, out_dir)
        ) == [
            (1, 1, "a", "OK", [], 2, 2, 1, 0),
            (2, 2, "a", "PARCIAL", [6, 7, 11, 12], 2, 2, 1, 1),
            (3, 3, "b", "ERROR", [], 0, 0, 0, 0),
            (4, 4, "c", "OK", [], 0, 0, 0, 0),
        ]
    notes = [text for (text,) in read_output_rows(spark, out_dir, HISTORY, "notes")]
    assert len(notes) == 4 and "[6, 7, 11, 12]" in notes[1] and "producto" in notes[2]

    store = Store(spark, out_dir)
    loaded_df = ingest.load_uploads(
        read_table(spark, uploads_dir, "sheet_rows"), uploads_dir
    )
    for sheet_id in (1, 4):
        expected_df = profiling.run_profiles(
            loaded_df.filter(f"sheet_id = {sheet_id}"), Store(spark)
        )
        stored_df = uploads.read_upload_profiles(store, sheet_id)
        assert collect_sorted_tuples(
            stored_df.select(expected_df.columns)
        ) == collect_sorted_tuples(expected_df)
    profile_ids = {
        row.profile for row in uploads.read_upload_profiles(store, 2).collect()
    }
    assert profile_ids == {1, 2, 3, 4, 5, 8, 9, 10}


def test_ingest_reuses_saved_language_model_without_retraining(
    spark, tiny_dir, tmp_path, out_dir
):
    language.language_detection(spark, tiny_dir, out_dir)
    add_file(
        tmp_path, "sheet_rows", read_table(spark, tiny_dir, "sheet_rows").toArrow()
    )
    loaded_df = ingest.catalog_sheet_ingest(spark, str(tmp_path), model_dir=out_dir)
    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(
        ingest.catalog_sheet_ingest(spark, tiny_dir)
    )
