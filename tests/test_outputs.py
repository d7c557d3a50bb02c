"""Compare the jobs' secondary output tables with hand-computed expected rows."""

from stocksieve.operators.sheets import TEMPLATE_HEADERS
from stocksieve.plans import attributes, ingest, master_loads, quality, templates
from tests.workshop import (
    KNOWN_HASH,
    records,
    sheet,
    make_master_data_dir,
    read_output_rows,
)

TEMPLATE_LIST = records(
    "row_id codigo_v14 codigo_v26 nombre_v26 plantilla",
    (1, "10", "100", "Tubo", "Espesor; Largo; Largo"),
    (2, "10", "200", "Brida", f"Material;{'n' * 101}"),
    (3, "30", "300", "Codo", "Radio"),
    (4, None, "300", "Codo largo", "Radio"),
    (5, None, None, "Sin código", "Peso"),
    (6, None, "4" * 17, None, ""),
    (7, "50", "500", "Sin plantilla", None),
)


def test_semantic_normalization_writes_attribute_reports(spark, tmp_path, out_dir):
    staged = records(
        "description_hash codigo name value",
        ("h1", "100", "Espesor", "1 mm"),
        ("h1", "100", "acero", "MATERIAL"),
        ("h2", "100", "acero", "MATERIAL"),
        ("h3", "999", "Presión", "3 bar"),
        ("h3", "999", "Tono", "gris"),
    )
    attributes.semantic_normalization(
        spark, make_master_data_dir(tmp_path, staged_materials=staged), out_dir
    )
    expected_levels = [("Presión", "999", 2), ("Tono", "999", None)]
    assert (
        read_output_rows(
            spark, out_dir, "suggested_levels", "name codigo jerarquia_sugerida"
        )
        == expected_levels
    )
    assert read_output_rows(spark, out_dir, "invalid_pairs") == [
        ("100", "acero", 2, 2, True),
        ("999", "Presión", 1, 1, False),
        ("999", "Tono", 1, 1, False),
    ]
    expected_reassignments = [("100", "acero", "MATERIAL", "Material", 1, 2, 1)]
    assert read_output_rows(spark, out_dir, "reassignments") == expected_reassignments


def test_code_migration_reports_unknown_codes(spark, tmp_path, out_dir):
    catalog = records(
        "row_id codigo", *enumerate(["100", "10", "77", " 77.0", "88", "", None])
    )
    quality.catalog_code_migration(
        spark, make_master_data_dir(tmp_path, catalog_rows=catalog), out_dir
    )
    assert read_output_rows(spark, out_dir, "unknown_codes") == [("77", 2), ("88", 1)]


def test_sheet_loads_write_completeness_and_cleaning_reports(spark, tmp_path, out_dir):
    headers = ["Desc. larga", "Desc. corta", "Producto"]
    rows = sheet(
        1, "a", headers, ["x", None, "p"], ["y"], [None], ["z", "s", "p"], ["w"]
    )
    template_rows = [
        ["1.0", "n", "2", "n", "a"],
        ["1", "n", None, None, "b"],
        ["3", "n", "4", "n", None],
    ]
    rows += sheet(2, "t", [*TEMPLATE_HEADERS.values()], *template_rows)
    data_dir = make_master_data_dir(tmp_path, sheet_rows=rows)
    ingest.catalog_sheet_ingest(spark, data_dir, out_dir)
    pct_null = dict(
        read_output_rows(spark, out_dir, "field_completeness", "field pct_null")
    )
    assert [pct_null[f] for f in ("desc_larga", "producto", "desc_corta", "tipo")] == [
        0,
        50,
        75,
        100,
    ]
    ingest.template_sheet_load(spark, data_dir, out_dir)
    assert read_output_rows(spark, out_dir, "cleaning_report") == [(3, 2, 1, 1, 2)]


def test_template_loads_report_rejected_rows(spark, tmp_path, out_dir):
    data_dir = make_master_data_dir(tmp_path, template_rows=TEMPLATE_LIST)
    templates.code_mappings_load(spark, data_dir, out_dir)
    expected_mappings = [
        ("10", "200", 2, "conflict"),
        ("30", "300", None, "unknown_code"),
    ]
    assert read_output_rows(spark, out_dir, "mappings_held_back") == expected_mappings
    templates.characteristics_load(spark, data_dir, out_dir)
    expected_names = [("200", "n" * 101, "too_long"), ("300", "Radio", "unknown_code")]
    assert (
        read_output_rows(
            spark, out_dir, "characteristics_held_back", "code_v26 name outcome"
        )
        == expected_names
    )
    templates.code_master_upsert(spark, data_dir, out_dir)
    expected_products = [(5, "missing_code"), (6, "missing_name")]
    assert (
        read_output_rows(spark, out_dir, "quarantined_products", "row_id reason")
        == expected_products
    )


def test_initial_master_load_writes_validation_reports(spark, tmp_path, out_dir):
    data_dir = make_master_data_dir(tmp_path, template_rows=TEMPLATE_LIST)
    templates.reference_tables_build(spark, data_dir, out_dir)
    assert read_output_rows(spark, out_dir, "validation_counts") == [
        (7, 6, 3, 5 / 3, 1, 1, 2)
    ]
    expected_duplicates = [(3, "300", True), (4, "300", False)]
    assert (
        read_output_rows(spark, out_dir, "repeated_codes", "row_id code_v26 kept")
        == expected_duplicates
    )


def test_star_load_rejects_invalid_materials_and_attributes(spark, tmp_path, out_dir):
    staged = records(
        "description_hash codigo name value",
        (KNOWN_HASH, "999", "Tono", "gris"),
        (None, "100", "Espesor", "1 mm"),
        ("h1", None, "Espesor", "1 mm"),
        ("h2", "100", "Espesor", "1 mm"),
        ("h2", "200", "Material", "acero"),
        ("h3", "999", "Espesor", "1 mm"),
        ("h4", "100", "Tono", "gris"),
        ("h4", "100", "Espesor", None),
        ("h4", "100", "Presión", "v" * 256),
    )
    master_loads.master_star_load(
        spark, make_master_data_dir(tmp_path, staged_materials=staged), out_dir
    )
    assert read_output_rows(
        spark, out_dir, "refused_materials", "description_hash reason"
    ) == [
        (None, "missing_hash"),
        ("h1", "missing_code"),
        ("h2", "several_codes"),
        ("h2", "several_codes"),
        ("h3", "unknown_code"),
    ]
    assert read_output_rows(spark, out_dir, "refused_attributes", "name reason") == [
        ("Espesor", "missing_value"),
        ("Presión", "value_too_long"),
        ("Tono", "unknown_characteristic"),
    ]
