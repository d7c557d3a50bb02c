"""Tests for multi-step jobs: outputs and handling of interruptions, reruns and failures."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stocksieve.plans import (
    ingest,
    ingest_sql,
    profiling,
)
from stocksieve.plans import shared_sql as sql
from stocksieve.sources.store import Store
from stocksieve.sources.tables import read_catalog, read_table
from tests.support import (
    add_file,
    make_arrow_table,
    assert_same_rows,
    run_sql,
    stopping_at_commit,
    collect_sorted_tuples,
)


@pytest.fixture
def without_products(awkward_tables, tmp_path):
    catalog = make_arrow_table("catalog_rows", awkward_tables["catalog_rows"])
    add_file(tmp_path, "catalog_rows", catalog.drop(["producto"]))
    return str(tmp_path)


def test_profiles_with_missing_columns_are_skipped(spark, without_products, out_dir):
    charts_df = profiling.catalog_profile_run(spark, without_products, out_dir)
    status_rows = Store(spark, out_dir).read("profile_status").collect()
    assert {row.profile for row in status_rows if row.status == "skipped"} == {
        1,
        8,
        9,
        10,
    }
    assert {row.profile for row in charts_df.collect()} == {2, 3, 4, 5, 6, 7, 11, 12}
    assert charts_df.dtypes == [
        ("profile", "int"),
        ("label", "string"),
        ("amount", "double"),
    ]


def test_profile_failure_does_not_block_other_profiles(spark, tiny_dir, out_dir):
    failing_profile = replace(
        profiling.PROFILES[1], compute=lambda df: df.select("no_such_column")
    )
    store = Store(spark, out_dir)
    profiles = {1: failing_profile, 4: profiling.PROFILES[4]}
    charts_df = profiling.run_profiles(read_catalog(spark, tiny_dir), store, profiles)
    assert {row.profile for row in charts_df.collect()} == {4}
    status_df = store.read("profile_status").select("profile", "status")
    assert collect_sorted_tuples(status_df) == [(1, "failed"), (4, "finished")]


def test_catalog_merge_is_order_independent_and_idempotent(spark, awkward_dir, out_dir):
    catalog_df = read_catalog(spark, awkward_dir)
    store = Store(spark, out_dir)
    for load_id, part in enumerate([2, 0, 2, 1]):
        ingest.merge_catalog_load(
            store, catalog_df.filter(F.pmod("row_id", 3) == part), str(load_id)
        )
    expected = run_sql(awkward_dir, ingest_sql.CATALOG_CURRENT_UPSERT)
    assert_same_rows(ingest.CURRENT_MATERIALS.read(store), expected)
    assert_same_rows(
        ingest.UNIDENTIFIED_ROWS.read(store), catalog_df.filter("material_id is null")
    )


def test_interrupted_upsert_resumes(spark, awkward_dir, out_dir):
    with stopping_at_commit(2):
        ingest.catalog_current_upsert(spark, awkward_dir, out_dir)
    current_df = ingest.catalog_current_upsert(spark, awkward_dir, out_dir)
    assert_same_rows(
        current_df, run_sql(awkward_dir, ingest_sql.CATALOG_CURRENT_UPSERT)
    )
    assert len(Store(spark, out_dir).folders(ingest.CURRENT_MATERIALS.name)) == 3
