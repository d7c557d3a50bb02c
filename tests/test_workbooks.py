"""Tests for parsing Excel workbooks into sheet rows and importing them as a catalog."""

import zipfile

import pytest

from stocksieve.plans import ingest
from stocksieve.sources.workbooks import read_workbooks
from tests.support import collect_sorted_tuples

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
PARTS = {
    "xl/workbook.xml": f"""<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}><sheets>
        <sheet name="Datos" sheetId="2" r:id="rId2"/><sheet name="Notas" sheetId="1" r:id="rId1"/>
        </sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": """
        <Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
        <Relationship Id="rId1" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>""",
    "xl/sharedStrings.xml": f"""<sst {MAIN_XMLNS}><si><t>Descripción Larga</t></si>
        <si><r><t>Desc </t></r><r><t>corta</t></r></si><si><t>Producto</t></si></sst>""",
    "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData/></worksheet>",
    "xl/worksheets/sheet2.xml": f"""<worksheet {MAIN_XMLNS}><sheetData>
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>
                   <c r="D1" t="s"><v>2</v></c></row>
        <row><c t="inlineStr"><is><t> Tubo &amp; codo</t></is></c><c t="e"><v>#N/A</v></c><c/>
             <c><f>A9</f><v>40141600</v></c></row>
        <row r="5"><c r="AB5" t="str"><v>007</v></c></row>
        </sheetData></worksheet>""",
}


@pytest.fixture
def uploads(tmp_path):
    upload_dir = tmp_path / "uploads"
    for name in ("bodega sur.xlsx", "2025/planta.xlsx"):
        (upload_dir / name).parent.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(upload_dir / name, "w") as workbook:
            for part, content in PARTS.items():
                workbook.writestr(part, content.strip())
    (upload_dir / "~$bodega sur.xlsx").write_text("lock file")
    return upload_dir


def test_read_workbooks_parses_cells_of_first_worksheet(spark, uploads):
    df = read_workbooks(spark, str(uploads))
    assert collect_sorted_tuples(df.groupBy("file_name").count()) == [
        ("bodega sur.xlsx", 3),
        ("planta.xlsx", 3),
    ]
    assert collect_sorted_tuples(
        df.filter("file_name = 'planta.xlsx'").select("row_no", "cells")
    ) == [
        (1, ["Descripción Larga", "Desc corta", None, "Producto"]),
        (2, [" Tubo & codo", None, None, "40141600"]),
        (5, [None] * 27 + ["007"]),
    ]


def test_workbook_import_is_idempotent(spark, uploads, tmp_path):
    for _ in range(2):
        ingest.workbook_import(spark, str(tmp_path), str(uploads))
    validation_df = ingest.sheet_validation(spark, str(tmp_path))
    assert collect_sorted_tuples(validation_df.select("accepted", "rows_after")) == [
        (True, 2),
        (True, 2),
    ]


def test_corrupt_workbook_error_includes_file_name(spark, uploads):
    # Simulate a corrupt upload.
    (uploads / "roto.xlsx").write_text("not a workbook")
    with pytest.raises(Exception, match="roto.xlsx is not a readable workbook"):
        read_workbooks(spark, str(uploads)).collect()
