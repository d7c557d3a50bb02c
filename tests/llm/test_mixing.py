"""Test that every prefix of a source mix stays within one block of the target weights."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from stocksieve.llm import jobs, mixing
from tests import support
from tests.llm import corpus


def make_source_documents(
    spark: SparkSession, sizes: dict[str | None, int]
) -> DataFrame:
    names = [name for name, size in sizes.items() for _ in range(size)]
    return corpus.documents(
        spark, [(n, "text", "ka", name) for n, name in enumerate(names)]
    )


def assert_proportional_order(order: list, weights: dict) -> None:
    counts = Counter()
    for prefix_len, source in enumerate(order, start=1):
        counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(counts[name] - Fraction(weight * prefix_len, sum(weights.values())))
                < 1
            )


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), max_size=8))
def test_period_schedule_deviates_by_less_than_one_block(weights):
    source_by_slot = {
        slot: n
        for n, slots in enumerate(mixing.schedule_period(weights))
        for slot in slots
    }
    assert sorted(source_by_slot) == list(range(sum(weights)))
    assert_proportional_order(
        [source_by_slot[slot] for slot in sorted(source_by_slot)],
        dict(enumerate(weights)),
    )


def test_schedules_blocks_within_windows_until_a_source_is_exhausted(spark):
    weights = {"web": 5, "books": 2, None: 1}
    docs_df = make_source_documents(
        spark, {"web": 900, "books": 59, "blog": 30, None: 30, "spam": 9}
    )
    rows = mixing.schedule(
        docs_df, {**weights, "spam": 0, "absent": 3}, 3, epochs=2
    ).collect()
    assert Counter(row.doc_id for row in rows) == dict.fromkeys(range(1028), 2)
    scheduled = sorted(
        (row for row in rows if row.slot is not None), key=lambda row: row.position
    )
    assert len({row.position for row in scheduled}) == len(scheduled)
    assert all(
        row.release <= row.slot == row.position // 3 < row.deadline for row in scheduled
    )
    slot_sources = sorted(
        {(row.slot, row.source if row.source in weights else None) for row in scheduled}
    )
    assert [slot for slot, _ in slot_sources] == list(range(len(slot_sources)))
    assert_proportional_order([source for _, source in slot_sources], weights)
    counts = Counter(row.source for row in scheduled)
    assert (
        counts["books"] == 2 * 59 and 295 < counts["web"] < 310 and not counts["spam"]
    )


def test_order_depends_only_on_seed(spark):
    docs_df = make_source_documents(spark, {"a": 200, "b": 100})
    weights = {"a": 1, "b": 1}

    def collect_mixed_ids(df: DataFrame, seed: int) -> list[int]:
        return [row.doc_id for row in mixing.mix(df, weights, 2, seed=seed).collect()]

    scheduled_df = (
        mixing.schedule(docs_df, weights, 2)
        .filter("slot IS NOT NULL")
        .orderBy("position")
    )
    with support.settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_mixed_ids(docs_df.repartition(5), 0) == [
            row.doc_id for row in scheduled_df.collect()
        ]
    assert collect_mixed_ids(docs_df, 0) != collect_mixed_ids(docs_df, 1)


def test_tempering_downweights_large_sources_and_pools_small_sources(spark):
    docs_df = make_source_documents(
        spark, {"hot": 1600, "a": 200, "b": 100, "c": 96, "x": 1, "y": 2, None: 1}
    )
    weights = mixing.tempered_weights(docs_df, least_share=0.01, block_size=4)
    # The mean source size is 2000 / 7, so "hot" has an effective size of 676.1 documents.
    assert weights == {"hot": 170, "a": 50, "b": 25, "c": 24, None: 1}
    counts = Counter(row.source for row in mixing.mix(docs_df, weights, 4).collect())
    assert counts == {"hot": 680, "a": 200, "b": 100, "c": 96, "x": 1, "y": 2, None: 1}


def test_skewed_mix_includes_all_documents_from_small_sources(spark):
    docs_df = make_source_documents(
        spark, {"hot": 3000, **{f"s{n}": 3 for n in range(2000)}}
    )
    mixed = mixing.mix(docs_df, mixing.tempered_weights(docs_df)).collect()
    # The mean size is 9000 / 2001, so "hot" has an effective size of 116.2 documents (15 blocks).
    assert Counter(row.source == "hot" for row in mixed) == {True: 120, False: 6000}
    assert len({row.doc_id for row in mixed}) == len(mixed)


@pytest.mark.parametrize("epochs", [1, 2])
def test_pooled_sources_meet_quotas_and_interleave_evenly(spark, epochs):
    single_doc_sources = {f"s{n}": 1 for n in range(97)}
    docs_df = make_source_documents(
        spark, {"hot": 640, None: 160, "": 103, **single_doc_sources}
    )
    weights = mixing.tempered_weights(docs_df, least_share=0.5, block_size=4)
    rows = mixing.schedule(docs_df, weights, 4, epochs).collect()
    assert Counter(row.doc_id for row in rows) == dict.fromkeys(range(1000), epochs)
    scheduled = sorted(
        (row for row in rows if row.slot is not None), key=lambda row: row.position
    )
    quotas = {"hot": 80, None: 40, "": 36, **single_doc_sources}
    assert Counter(row.source for row in scheduled) == {
        source: n * epochs for source, n in quotas.items()
    }
    assert len({row.position for row in scheduled}) == len(scheduled)
    assert all(row.release <= row.slot < row.deadline for row in scheduled)
    first_half_counts = Counter(row.source for row in scheduled[: len(scheduled) // 2])
    assert all(
        abs(first_half_counts[source] - n * epochs / 2) <= 4
        for source, n in quotas.items()
    )


def test_tempered_weights_for_large_table_fit_max_period(spark):
    docs_df = spark.range(3_000_000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source"
    )
    assert (
        mixing.MAX_PERIOD / 2
        < sum(mixing.tempered_weights(docs_df).values())
        <= mixing.MAX_PERIOD
    )


def test_rounding_drops_no_documents_in_multi_period_mix(spark):
    source_expr = "CASE WHEN id > 0 THEN string(id % 3) END AS source"
    docs_df = spark.range(140_000).selectExpr("id AS doc_id", source_expr)
    weights = mixing.tempered_weights(docs_df, exponent=1, block_size=1)
    scheduled_df = mixing.schedule(docs_df, weights, 1)
    assert (
        weights[None],
        scheduled_df.selectExpr("count(DISTINCT position)").first()[0],
    ) == (1, 140_000)


def test_handles_edge_case_rows_and_weights(spark, odd_dir, odd_docs, no_docs_dir):
    assert jobs.source_schedule(spark, odd_dir).count() == len(corpus.edge_case_rows())
    assert jobs.source_schedule(spark, no_docs_dir).isEmpty()
    docs_df = corpus.with_conflicting_columns(
        odd_docs, "slot", "rank", "stream", "weight", "position"
    )
    mixed_df = mixing.mix(docs_df, {None: 1})
    assert mixed_df.columns == docs_df.columns and support.collect_sorted_tuples(
        mixed_df
    ) == support.collect_sorted_tuples(docs_df)
    assert mixing.mix(docs_df, {}).isEmpty()
    with pytest.raises(ValueError, match="Weights"):
        mixing.mix(docs_df, {"s0": -1})
