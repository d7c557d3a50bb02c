"""Deterministic jobs match their DuckDB reference queries on sample, edge-case and empty data."""

import pytest

from stocksieve.plans import (
    ingest,
    profiling,
    profiling_sql,
)
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "flaw",
    [
        "SELECT * FROM result LIMIT 9",
        "SELECT * REPLACE (pct_null + 1e-6 AS pct_null) FROM result",
        "SELECT * REPLACE (n_null::DOUBLE AS n_null) FROM result",
        "SELECT * RENAME (field AS name) FROM result",
    ],
)
def test_assert_same_rows_detects_mismatches(spark, tiny_dir, flaw):
    mutated = run_sql(
        tiny_dir, f"WITH result AS ({profiling_sql.COLUMN_COMPLETENESS}) {flaw}"
    )
    with pytest.raises(AssertionError):
        assert_same_rows(profiling.column_completeness(spark, tiny_dir), mutated)
