"""Test common-line removal across batches, run compaction and shuffle-free merging."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stocksieve.llm import jobs, jobs_sql
from stocksieve.llm.line_dedup import (
    LineRunStore,
    CommonLineRule,
    hash_lines,
    remove_common_lines,
)
from tests.llm import corpus
from tests.support import (
    assert_same_rows,
    final_plan,
    settings,
    stopping_at_commit,
    collect_sorted_tuples,
)

MIN_TWO_DOCS_RULE = CommonLineRule(min_chars=1, min_docs=2)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir", "no_docs_dir"])
def test_common_line_removal_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    expected = corpus.run_sql(docs, jobs_sql.COMMON_LINE_REMOVAL)
    assert_same_rows(jobs.common_line_removal(spark, data_dir), expected)


def test_thresholds_count_code_points_and_distinct_documents(spark):
    common = "é" * 39 + "x"
    short = "\N{GRINNING FACE}" * 39
    rare = "r" * 40
    rows = [(n, f"{short}\n{common}\n{rare}\n{rare}") for n in range(1, 5)]
    rows += [
        (9, f"\t{common[:-1]}X\r\n{common}\n{short}"),
        (0, common),
        (7, common.upper()),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "lines", "lost", "owner", "n_lines"
    )
    cleaned_df = remove_common_lines(docs_df, n_batches=2)
    assert collect_sorted_tuples(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        (0, "", 1, 1),
        *[(n, f"{short}\n{rare}\n{rare}", 4, 1) for n in range(1, 5)],
        (7, common.upper(), 1, 0),
        (9, rows[4][1], 3, 0),
    ]
    corpus.assert_conflicting_columns_preserved(cleaned_df, "lines", "lost", "owner")


def test_runs_are_compacted_into_levels_and_merged_without_a_shuffle(spark, out_dir):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        store = LineRunStore(spark, out_dir, MIN_TWO_DOCS_RULE, fanout=2)
        levels = []
        for n in range(5):
            store.add(
                hash_lines(
                    corpus.documents(spark, [(9 - n, f"all\nown {n}")]),
                    MIN_TWO_DOCS_RULE,
                )
            )
            levels.append(store.levels())
        assert levels == [[0], [1], [1, 0], [2], [2, 0]]
        assert [row.keeper for row in store.common().collect()] == [9]
        assert "Exchange" not in final_plan(store.common())
    parts = sorted(
        Path(out_dir).glob("line_run_*/*.parquet"), key=lambda p: p.stat().st_mtime_ns
    )
    assert all(run == run.sort_by("high") for run in map(pq.read_table, parts))
    assert (
        len(pq.read_table(parts[-1].parent)) == 1
    ), "a settled line is not written again"
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_batch_ingestion_is_resumable_and_idempotent(spark, tmp_path):
    store_dir = str(tmp_path / "it's a folder")

    def ingest(batch_id: int, *rows: tuple) -> list[tuple]:
        cleaned_df = LineRunStore(spark, store_dir, MIN_TWO_DOCS_RULE).ingest(
            corpus.documents(spark, rows), batch_id
        )
        return collect_sorted_tuples(cleaned_df.select("doc_id", "text"))

    assert ingest(0, (9, "a\nb")) == ingest(0, (9, "a\nb")) == [(9, "a\nb")]
    with stopping_at_commit(1):
        ingest(1, (8, "c"))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert ingest(1, (5, "b\nc")) == [(5, "c")]
    with pytest.raises(ValueError, match="must come before"):
        ingest(3, (1, "d"))
    with pytest.raises(ValueError, match="rule"):
        LineRunStore(spark, store_dir)
