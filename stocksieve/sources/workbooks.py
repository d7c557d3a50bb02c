"""Read Excel workbooks (.xlsx) as ``sheet_rows``.

Spark distributes the files across tasks, and each task streams the first worksheet of its files.
The format limits a sheet to about a million rows, so the work per file is bounded.
"""

import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.sources import files
from stocksieve.sources.schemas import TABLES, to_ddl

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 4096
_BATCH_SCHEMA = pa.schema(
    {
        "sheet_id": pa.int64(),
        "row_no": pa.int32(),
        "file_name": pa.string(),
        "cells": pa.list_(pa.string()),
    }
)


def _elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements named ``tag`` from one XML part of the workbook."""
    with workbook.open(part) as content:
        for _, element in ElementTree.iterparse(content):
            if element.tag.endswith(f"}}{tag}"):
                yield element
                element.clear()


def _first_sheet_path(workbook: zipfile.ZipFile) -> str:
    sheet = next(_elements(workbook, "xl/workbook.xml", "sheet"))
    [rel_id] = [value for name, value in sheet.items() if name.endswith("}id")]
    relationships = _elements(workbook, "xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        element.get("Target")
        for element in relationships
        if element.get("Id") == rel_id
    )
    return posixpath.join("/xl", target).lstrip("/")


def _extract_text(holder: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in holder.findall("{*}t") + holder.findall("{*}r/{*}t")
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall("{*}is")))
    if not value or cell_type == "e":
        return None
    return shared_strings[int(value)] if cell_type == "s" else value


def _column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference: 0 for 'A7', 26 for 'AA7'."""
    letters = cell_ref.rstrip("0123456789")
    return (
        sum(
            (ord(c) - ord("A") + 1) * 26**power for power, c in enumerate(letters[::-1])
        )
        - 1
    )


def _iter_sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        strings_path = "xl/sharedStrings.xml"
        shared_strings = (
            list(map(_extract_text, _elements(workbook, strings_path, "si")))
            if strings_path in workbook.namelist()
            else []
        )
        row_no = 0
        for row in _elements(workbook, _first_sheet_path(workbook), "row"):
            row_no, cells = int(row.get("r", row_no + 1)), []
            for cell in row.findall("{*}c"):
                # The file omits empty cells, so pad the gaps with nulls.
                cells += [None] * (_column_index(cell.get("r", "")) - len(cells))
                cells.append(_cell_text(cell, shared_strings))
            yield row_no, cells


def _parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        try:
            for rows in batched(_iter_sheet_rows(file.pop("content")), _ROWS_PER_BATCH):
                records = [
                    {**file, "row_no": row_no, "cells": cells} for row_no, cells in rows
                ]
                yield pa.RecordBatch.from_pylist(records, _BATCH_SCHEMA)
        except (zipfile.BadZipFile, KeyError, ElementTree.ParseError) as error:
            raise ValueError(
                f"{file['file_name']} is not a readable workbook"
            ) from error


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the first worksheet of every workbook at or below ``path``, with cells as raw strings.

    Numbers and dates are not formatted. ``sheet_id`` is a hash of the file's path and
    modification time, so an edited file is treated as a new upload.
    """
    files.require_exists(spark, path)
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    workbooks_df = reader.load(
        files.escape_glob(path), pathGlobFilter="[!~]*.xlsx"
    ).select(
        F.xxhash64("path", "modificationTime").alias("sheet_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "content",
    )
    return workbooks_df.mapInArrow(_parse_workbooks, to_ddl(TABLES["sheet_rows"]))
