"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from stocksieve import cli
from stocksieve.plans import profiling
from stocksieve.sources.csv import read_csv
from stocksieve.sources.store import Store
from tests.support import assert_same_rows


def test_save_writes_result_as_parquet(spark, tiny_dir, out_dir):
    cli.main(["unit_distribution", tiny_dir, "--save", out_dir])
    assert_same_rows(
        spark.read.parquet(out_dir), profiling.unit_distribution(spark, tiny_dir)
    )


def test_save_csv_serializes_arrays_as_json(spark, tiny_dir, out_dir):
    cli.main(["labels_per_product", tiny_dir, "--save-csv", out_dir])
    saved_rows = read_csv(
        spark, out_dir, {"labels": "string", "n_labels": "bigint"}
    ).collect()
    assert len(saved_rows) == profiling.labels_per_product(spark, tiny_dir).count()
    assert all(len(json.loads(labels)) == n_labels for labels, n_labels in saved_rows)


def test_options_are_passed_to_job_and_show_lists_outputs(
    spark, tiny_dir, out_dir, capsys
):
    cli.main(
        [
            "catalog_current_upsert",
            tiny_dir,
            "--out-dir",
            out_dir,
            "--cutoffs",
            "2025-02-01",
        ]
    )
    cli.main(
        [
            "stream_daily_completeness",
            tiny_dir,
            "--out-dir",
            out_dir,
            "--files-per-batch=1",
        ]
    )
    assert len(Store(spark, out_dir).folders("current_materials")) == 2
    capsys.readouterr()
    cli.main(["show", out_dir])
    assert "daily_completeness" in capsys.readouterr().out
