"""Loads into working copies of the master tables are atomic, idempotent and consistent."""

import pytest
from pyspark.sql import functions as F
from stocksieve.plans import (
    history,
    master_loads,
    master_loads_sql,
    master_reports,
    quality,
    templates,
)
from stocksieve.sources.csv import write_csv
from stocksieve.sources.schemas import HISTORY, LINKS, MATERIALS, PAIRS, VALUES
from stocksieve.sources.store import Store
from stocksieve.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    run_sql,
    stopping_at_commit,
    collect_sorted_tuples,
)

CHANGED_TABLES = {
    templates.code_master_upsert: ["unspsc_codes"],
    templates.code_mappings_load: ["code_mappings"],
    templates.characteristics_load: ["characteristics"],
    master_loads.value_pairs_load: [VALUES, PAIRS],
    master_loads.master_star_load: [MATERIALS, VALUES, PAIRS, LINKS],
    master_loads.master_change_audit: [MATERIALS],
    master_loads.master_retire_duplicates: [MATERIALS, LINKS],
    history.run_history_append: [HISTORY],
}
REWRITING_JOBS = (
    templates.code_master_upsert,
    master_loads.master_change_audit,
    master_loads.master_retire_duplicates,
)


@pytest.fixture
def staged_csv(spark, awkward_dir, tmp_path):
    csv_dir = str(tmp_path / "staged")
    write_csv(read_table(spark, awkward_dir, "staged_materials"), csv_dir)
    return csv_dir


@pytest.mark.parametrize("job", CHANGED_TABLES)
def test_load_is_atomic_and_idempotent(spark, awkward_dir, out_dir, job):
    tables = CHANGED_TABLES[job]

    def read_snapshot():
        return [
            collect_sorted_tuples(Store(spark, out_dir).read(name)) for name in tables
        ]

    original = [
        collect_sorted_tuples(read_table(spark, awkward_dir, name)) for name in tables
    ]
    with stopping_at_commit(2):
        job(spark, awkward_dir, out_dir)
    assert read_snapshot() == original

    job(spark, awkward_dir, out_dir)
    loaded = read_snapshot()
    for before, after in zip(original, loaded, strict=True):
        assert before != after
        assert len({row[0] for row in after}) == len(after)
        assert job in REWRITING_JOBS or set(before) < set(after)

    job(spark, awkward_dir, out_dir)
    assert read_snapshot() == loaded


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_value_pairs_load_reuses_existing_ids_and_persists_new_ids(
    spark, request, out_dir, data
):
    data_dir = request.getfixturevalue(data)
    first_df = master_loads.value_pairs_load(spark, data_dir, out_dir)
    existing_id_cols = {
        "value_id": F.when(~F.col("value_is_new"), F.col("value_id")),
        "cvm_id": F.when(~F.col("pair_is_new"), F.col("cvm_id")),
    }
    expected = run_sql(data_dir, master_loads_sql.KNOWN_VALUE_PAIRS)
    assert_same_rows(first_df.withColumns(existing_id_cols), expected)
    second_df = master_loads.value_pairs_load(spark, data_dir, out_dir)
    assert collect_sorted_tuples(second_df) == [
        (*row[:4], False, False) for row in collect_sorted_tuples(first_df)
    ]


def test_master_update_appends_once_and_quarantines(
    spark, awkward_dir, staged_csv, out_dir
):
    with stopping_at_commit(2):
        master_loads.master_update(spark, awkward_dir, staged_csv, out_dir)
    assert Store(spark, out_dir).tables() == [
        "code_mappings",
        "unspsc_codes",
        MATERIALS,
    ]

    appended_df = master_loads.master_update(spark, awkward_dir, staged_csv, out_dir)
    assert_same_rows(appended_df, run_sql(awkward_dir, master_loads_sql.MASTER_UPDATE))
    assert master_loads.master_update(spark, awkward_dir, staged_csv, out_dir).isEmpty()

    store = Store(spark, out_dir)
    n_pending = appended_df.filter("unspsc_code_id IS NULL").count()
    assert store.read("pending_characteristics").count() == n_pending > 0
    assert (
        store.read("validated_characteristics").count()
        == appended_df.count() - n_pending
        > 0
    )
    assert store.read(MATERIALS).groupBy("id").count().filter("count > 1").isEmpty()
    reasons_df = store.read("quarantined_rows").select("reason").distinct()
    assert collect_sorted_tuples(reasons_df) == [("hash_conflict",), ("missing_hash",)]


def test_update_fails_on_missing_csv_or_corrupt_master(
    spark, awkward_dir, staged_csv, tmp_path
):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        master_loads.master_update(spark, awkward_dir, str(tmp_path / "absent.csv"))
    # Simulate a corrupt Parquet file.
    (tmp_path / "validated_materials.parquet").write_text("not a table")
    with pytest.raises(Exception, match="FOOTER"):
        master_loads.master_update(spark, str(tmp_path), staged_csv)


def test_changes_are_audited_once(spark, awkward_dir, out_dir):
    updated_df = templates.code_master_upsert(spark, awkward_dir, out_dir).filter(
        "outcome = 'updated'"
    )
    changes_df = master_loads.master_change_audit(spark, awkward_dir, out_dir)
    summary_df = Store(spark, out_dir).read("update_summary")
    assert collect_sorted_tuples(summary_df) == [
        (changes_df.select("material_id").distinct().count(),)
    ]

    templates.code_master_upsert(spark, awkward_dir, out_dir)
    assert master_loads.master_change_audit(spark, awkward_dir, out_dir).isEmpty()
    assert (
        Store(spark, out_dir).read("update_history").count()
        == updated_df.count() + changes_df.count()
    )


def test_initial_master_is_loaded_once_and_exported(
    spark, tiny_dir, awkward_dir, out_dir
):
    with stopping_at_commit(1):
        templates.reference_tables_build(spark, awkward_dir, out_dir)
    loaded = collect_sorted_tuples(
        templates.reference_tables_build(spark, awkward_dir, out_dir)
    )
    assert (
        collect_sorted_tuples(
            templates.reference_tables_build(spark, awkward_dir, out_dir)
        )
        == loaded
    )

    exported = collect_sorted_tuples(Store(spark, out_dir).read("unspsc_codes_csv"))
    assert exported == [row[1:4] for row in loaded if row[0] == "unspsc_codes"]
    with pytest.raises(ValueError, match="already holds a master"):
        templates.reference_tables_build(spark, tiny_dir, out_dir)


def test_constraint_check_accounts_for_every_staged_row(spark, awkward_dir, out_dir):
    master_reports.staged_constraint_check(spark, awkward_dir, out_dir)
    store = Store(spark, out_dir)
    union_df = store.read("passing_rows").union(
        store.read("offending_rows").drop("broken_rules")
    )
    assert_same_rows(union_df, read_table(spark, awkward_dir, "staged_materials"))


def test_long_description_view_is_registered(spark, tiny_dir):
    descriptions_df = master_reports.long_description_view(spark, tiny_dir)
    assert_same_rows(spark.sql("SELECT * FROM v_long_description"), descriptions_df)


def test_master_update_appends_all_new_staged_catalog_rows(spark, awkward_dir, out_dir):
    staged_df = quality.catalog_staging(spark, awkward_dir, out_dir)
    [export_dir] = Store(spark, out_dir).folders("staged_materials_csv")
    appended_df = master_loads.master_update(spark, awkward_dir, export_dir, out_dir)
    new_df = staged_df.filter("master_id IS NULL").drop("staged_at", "master_id")
    assert_same_rows(appended_df.drop("unspsc_code_id"), new_df)
    assert Store(spark, out_dir).read("quarantined_rows").isEmpty()
