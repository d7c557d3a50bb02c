"""Streaming jobs match batch results regardless of arrival order, interruptions and restarts."""

import os
import random

import pytest

from stocksieve.plans import ingest_sql
from stocksieve.sources.store import Store
from stocksieve.streaming import (
    catalog,
    catalog_sql,
    master,
    master_sql,
    sheets,
    sheets_sql,
)
from stocksieve.streaming.runner import Pace
from tests.support import (
    add_file,
    assert_same_rows,
    make_data_dir,
    run_sql,
    stopping_at_commit,
    collect_sorted_tuples,
)

STREAMS = {
    catalog.stream_catalog_upsert: (
        "catalog_rows",
        catalog_sql.LATEST_MATERIAL_VERSIONS,
    ),
    catalog.stream_duplicate_groups: ("catalog_rows", catalog_sql.DUPLICATE_GROUPS),
    catalog.stream_daily_completeness: ("catalog_rows", catalog_sql.DAILY_COMPLETENESS),
    catalog.stream_code_suggestion: (
        "catalog_rows",
        catalog_sql.SUGGESTIONS_FROM_FIXED_MASTER,
    ),
    master.stream_master_update: ("staged_materials", master_sql.NEW_MATERIALS),
    master.stream_attribute_validation: (
        "staged_materials",
        master_sql.VALID_ROWS_PER_CODE,
    ),
    sheets.stream_sheet_ingest: ("sheet_rows", sheets_sql.LOADED_SHEET_ROWS),
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_mid_batch_failure(
    spark, awkward_tables, tmp_path, out_dir, job
):
    source, query = STREAMS[job]
    data_dir = str(tmp_path / "data")
    for name in awkward_tables.keys() - {source}:
        add_file(data_dir, name, awkward_tables[name])
    (tmp_path / "data" / f"{source}.parquet").mkdir()
    assert job(spark, data_dir, out_dir).isEmpty()

    rows = random.Random(5).sample(awkward_tables[source], len(awkward_tables[source]))
    for part in range(2):
        add_file(data_dir, source, rows[part::3])
    with stopping_at_commit(2):
        job(spark, data_dir, out_dir, ONE_FILE_PER_BATCH)
    add_file(data_dir, source, rows[2::3])
    assert_same_rows(
        job(spark, data_dir, out_dir, ONE_FILE_PER_BATCH), run_sql(data_dir, query)
    )


@pytest.mark.parametrize(
    "job", [catalog.stream_catalog_upsert, catalog.stream_duplicate_groups]
)
def test_replaying_committed_batch_is_idempotent(
    spark, awkward_tables, tmp_path, out_dir, monkeypatch, job
):
    rows = awkward_tables["catalog_rows"]
    data_dir = make_data_dir(tmp_path / "data", catalog_rows=rows[::2])
    original_commit = Store.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped after a commit")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after a commit"
    ):
        patch.setattr(Store, "commit", commit_then_fail)
        job(spark, data_dir, out_dir)
    add_file(data_dir, "catalog_rows", rows[1::2])
    assert_same_rows(job(spark, data_dir, out_dir), run_sql(data_dir, STREAMS[job][1]))


@pytest.mark.parametrize("max_parts", [0, sheets.MAX_PARTS])
def test_sheet_rows_are_buffered_until_header_arrives(
    spark, awkward_tables, tmp_path, out_dir, monkeypatch, max_parts
):
    monkeypatch.setattr(sheets, "MAX_PARTS", max_parts)
    rows = awkward_tables["sheet_rows"]
    data_dir = make_data_dir(
        tmp_path / "data", sheet_rows=[r for r in rows if r["row_no"] > 1]
    )
    assert sheets.stream_sheet_ingest(spark, data_dir, out_dir).isEmpty()

    add_file(data_dir, "sheet_rows", rows)
    loaded_df = sheets.stream_sheet_ingest(spark, data_dir, out_dir)
    assert_same_rows(loaded_df, run_sql(data_dir, sheets_sql.LOADED_SHEET_ROWS))

    def read_sheet_ids(table):
        return [
            row[0] for row in collect_sorted_tuples(Store(spark, out_dir).read(table))
        ]

    ids_with_header = {row["sheet_id"] for row in rows if row["row_no"] == 1}
    validation_results = collect_sorted_tuples(
        run_sql(data_dir, ingest_sql.SHEET_VALIDATION)
    )
    invalid_ids = {
        sheet_id for sheet_id, accepted, *_ in validation_results if not accepted
    }
    assert read_sheet_ids("rejected_sheets") == sorted(invalid_ids & ids_with_header)
    assert read_sheet_ids("sheets_without_header") == sorted(
        invalid_ids - ids_with_header
    )


def test_rows_with_null_hash_are_quarantined(
    spark, awkward_dir, awkward_tables, out_dir
):
    master.stream_master_update(spark, awkward_dir, out_dir)
    expected = sum(
        row["description_hash"] is None for row in awkward_tables["staged_materials"]
    )
    assert Store(spark, out_dir).read("rows_without_hash").count() == expected > 0


def test_late_file_with_old_mtime_is_processed(
    spark, awkward_tables, tmp_path, out_dir
):
    rows = awkward_tables["catalog_rows"]
    data_dir = make_data_dir(tmp_path / "data", catalog_rows=rows[::2])
    catalog.stream_daily_completeness(spark, data_dir, out_dir)

    os.utime(add_file(data_dir, "catalog_rows", rows[1::2]), (10**9, 10**9))
    daily_df = catalog.stream_daily_completeness(spark, data_dir, out_dir)
    assert_same_rows(daily_df, run_sql(data_dir, catalog_sql.DAILY_COMPLETENESS))
