"""Tests for each stage of the corpus pipeline, including edge-case and empty input."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support import settings, collect_sorted_tuples
from tests.test_cluster import losing_executors


def test_pipeline_applies_every_stage(spark, tmp_path, out_dir):
    clean_rows = [
        (n, corpus.prose(n, 60), "ka", "hot" if n < 200 else f"s{n % 5}")
        for n in range(240)
    ]
    long_text = corpus.prose(-1, 5000)
    injected_rows = [
        (300, corpus.prose(1, 60, "ую"), None, "s0"),
        (301, None, "ka", "s0"),
        (302, clean_rows[0][1].replace(" ", "\n"), "ka", "s0"),
        (303, long_text, "ka", None),
        (304, f"{long_text} mu", "ka", "s0"),
    ]
    data_dir = corpus.make_data_dir(
        tmp_path, documents=corpus.table(clean_rows + injected_rows)
    )
    result = corpus_pipeline.run(spark, data_dir, out_dir).collect()

    *filtered, mixed, _ = (
        pq.read_table(f"{out_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        table.column_names == corpus.SCHEMA.names for table in [*filtered, mixed]
    )
    remaining_ids = [sorted(table["doc_id"].to_pylist()) for table in filtered]
    assert remaining_ids == [
        [*range(240), *rest] for rest in ([302, 303, 304], [303, 304], [303])
    ]
    source_counts = Counter(mixed["source"].to_pylist())
    # The seven sources average 241 / 7 documents, so "hot" is weighted as 83, or eleven blocks.
    assert source_counts == {"hot": 11 * 8, None: 1, **{f"s{n}": 8 for n in range(5)}}
    texts = dict(
        zip(mixed["doc_id"].to_pylist(), mixed["text"].to_pylist(), strict=True)
    )
    assert {
        row.doc_id: corpus.plain_encoding().decode(row.ids) for row in result
    } == texts


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_is_deterministic_on_edge_cases_under_executor_loss(
    spark, odd_docs, name, stage
):
    docs = corpus.with_conflicting_columns(
        odd_docs, "hash", "draw", "rejected", "first", "slot", "coded"
    )
    expected = collect_sorted_tuples(result := stage(spark, docs, ""))
    corpus.assert_conflicting_columns_preserved(
        result, "hash", "draw", "rejected", "first", "slot", "coded"
    )
    assert len(expected) > len(corpus.edge_case_rows()) / 2
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), losing_executors(spark):
        assert collect_sorted_tuples(stage(spark, docs, "")) == expected, name


def test_pipeline_handles_empty_input(spark, no_docs_dir):
    result = corpus_pipeline.run(spark, no_docs_dir)
    assert result.isEmpty() and "ids" in result.columns
