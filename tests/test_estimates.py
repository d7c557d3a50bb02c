"""Accuracy tests for model predictions and sketch-based estimates."""

from collections import Counter

import pytest

from stocksieve.operators import sketches
from stocksieve.plans import ingest, ingest_sql, language, profiling
from stocksieve.sources.schemas import CATALOG_FIELDS
from stocksieve.sources.store import Store
from stocksieve.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_data_dir,
    run_sql,
    collect_sorted_tuples,
)


def catalog_by_id(data_dir):
    return {
        row["row_id"]: row for row in run_sql(data_dir, "FROM catalog_rows").to_pylist()
    }


def test_language_model_is_accurate_on_held_out_rows(spark, small_dir, out_dir):
    predictions = collect_sorted_tuples(
        language.language_cross_validation(spark, small_dir, out_dir)
    )
    assert all(fold == row_id % 5 for row_id, fold, _, _ in predictions)
    confusion = Counter((actual, predicted) for _, _, actual, predicted in predictions)
    class_sizes = Counter(actual for _, _, actual, _ in predictions)
    assert sum(confusion[label, label] for label in class_sizes) >= 0.94 * len(
        predictions
    )
    assert all(
        confusion[label, label] >= 0.75 * size for label, size in class_sizes.items()
    )
    stored = collect_sorted_tuples(Store(spark, out_dir).read("language_confusion"))
    assert {(actual, predicted): n for actual, predicted, n in stored} == confusion


def test_cross_validation_does_not_train_on_held_out_fold(spark, tmp_path):
    rows = [
        {"row_id": n, "catalog_name": "a", "desc_larga": "steel bolt", "idioma": "en"}
        for n in (-3, 2, 7)
    ]
    predictions = language.language_cross_validation(
        spark, make_data_dir(tmp_path, catalog_rows=rows)
    )
    assert collect_sorted_tuples(predictions) == [
        (n, 2, "Inglés", "Mezcla") for n in (-3, 2, 7)
    ]


@pytest.mark.parametrize(("label", "expected"), [(None, "Mezcla"), ("EN", "Inglés")])
def test_predicts_only_languages_seen_in_training(spark, tmp_path, label, expected):
    rows = [
        {"row_id": 1, "catalog_name": "a", "desc_larga": "steel bolt", "idioma": label}
    ]
    predictions = language.language_detection(
        spark, make_data_dir(tmp_path, catalog_rows=rows)
    )
    assert collect_sorted_tuples(predictions) == [(1, expected)]


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_sheets_are_loaded_cleaned_and_labelled(spark, request, out_dir, data):
    data_dir = request.getfixturevalue(data)
    loaded_df = ingest.catalog_sheet_ingest(spark, data_dir, out_dir)
    assert_same_rows(
        loaded_df.drop("idioma"), run_sql(data_dir, ingest_sql.CLEANED_SHEET_ROWS)
    )
    for text, label in collect_sorted_tuples(loaded_df.select("desc_larga", "idioma")):
        assert label in (("Español", "Inglés", "Mezcla") if text else ("Nulo/Vacío",))

    validations = run_sql(data_dir, ingest_sql.SHEET_VALIDATION).to_pylist()
    store = Store(spark, out_dir)
    assert collect_sorted_tuples(
        store.read("rejected_sheets").drop("file_name")
    ) == sorted(
        (sheet["sheet_id"], sheet["missing_fields"])
        for sheet in validations
        if not sheet["accepted"]
    )
    assert (
        sum(row.rows_after for row in store.read("sheet_row_counts").collect())
        == loaded_df.count()
    )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = catalog_by_id(data_dir).values()
    estimates = collect_sorted_tuples(
        profiling.approx_distinct_profile(spark, data_dir)
    )
    assert len(estimates) == len(CATALOG_FIELDS) * (
        1 + len({row["catalog_name"] for row in rows})
    )
    for catalog, field, n_non_null, estimate in estimates:
        values = [row[field] for row in rows if catalog in (None, row["catalog_name"])]
        values = [value for value in values if value is not None]
        assert n_non_null == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.04)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 400_000
    value_sql = "case when id % 3 = 0 then '' when id % 1000 < 3 then string(id % 1000 div 2) end"
    columns = f"coalesce({value_sql}, 'raro ' || id) as a", "string(null) as b"
    df = spark.range(n_rows).selectExpr(*columns)
    exact_counts = dict(df.groupBy("a").count().filter("count > 1").collect())
    estimates = {
        value: n
        for _, value, n in collect_sorted_tuples(
            sketches.frequent_values(df, ["a", "b"], 1000)
        )
    }
    assert (
        {value for value, n in exact_counts.items() if n >= n_rows / 1000}
        <= set(estimates)
        <= set(exact_counts)
    )
    assert all(
        abs(n - exact_counts[value]) <= n_rows / 2000 for value, n in estimates.items()
    )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_frequent_values_are_exact_on_small_tables(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = catalog_by_id(data_dir).values()
    fields = ("desc_larga", "desc_corta", "producto", "codigo")
    counts = Counter((f, row[f]) for row in rows for f in fields if row[f] is not None)
    expected = sorted((*key, n) for key, n in counts.items() if 1000 * n >= len(rows))
    assert (
        collect_sorted_tuples(profiling.approx_frequent_values(spark, data_dir))
        == expected
    )
