"""Exercise the operators' code paths for large or skewed data by lowering their thresholds."""

import random

import pytest
from pyspark.sql import functions as F

from stocksieve.operators import ordering
from stocksieve.operators.components import connected_components
from stocksieve.operators.joins import join_skewed_lookup, join_on_substring
from stocksieve.plans import profiling
from tests.support import final_plan, settings, collect_sorted_tuples

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
TINY_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    return spark.range(60_000).withColumn(
        "key", F.expr("string(if(id % 2 = 0, 0, id % 999))")
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_splits_hot_key_across_tasks(spark, skewed, how):
    with settings(spark, TINY_PARTITIONS):
        assert "skew=true" in final_plan(
            join_skewed_lookup(skewed, skewed.groupBy("key").count(), "key", how)
        )


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    df = spark.createDataFrame([(None,), ("",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, n int")
    assert collect_sorted_tuples(join_skewed_lookup(df, lookup_df, "key")) == [
        (None, None),
        ("", 2),
    ]
    assert collect_sorted_tuples(
        join_skewed_lookup(df, lookup_df, "key", nulls_match=True)
    ) == [(None, 1), ("", 2)]


def test_top_values_limits_before_shuffle_and_prunes_columns(spark, tiny_dir):
    plan = final_plan(profiling.top_values_with_others(spark, tiny_dir))
    assert "row_number(), 10, Partial" in plan
    assert "desc_larga" not in plan


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(1)
    texts = {"".join(rng.choices("ab🔧*", k=rng.randrange(40))) for _ in range(80)}
    substrings = {
        text[start : start + rng.randrange(1, 30)] for text in texts for start in (0, 3)
    }
    joined_df = join_on_substring(
        spark.createDataFrame(
            [(substring,) for substring in substrings], "needle string"
        ),
        "needle",
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
    )
    assert collect_sorted_tuples(joined_df) == sorted(
        (s, t) for s in substrings for t in texts if s and s in t
    )
    assert "NestedLoop" not in final_plan(joined_df)


def test_rows_are_numbered_in_order_across_partitions(spark):
    keys = random.Random(2).sample(range(-(2**40), 2**40), 3000)
    df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    with settings(spark, MANY_PARTITIONS):
        numbered_df = ordering.number_rows(df, "n", 2**35, ["key"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(numbered_df) == [
        (key, 2**35 + n) for n, key in enumerate(sorted(keys))
    ]


def test_ids_are_consecutive_with_empty_partitions(spark):
    df = (
        spark.range(0, 100, numPartitions=20)
        .filter("id between 20 and 30 or id > 90")
        .toDF("x")
    )
    ids_df = ordering.assign_ids(df, spark.range(5), spark.range(8)).select("id")
    assert collect_sorted_tuples(ids_df) == [(n,) for n in range(8, 28)]


@pytest.mark.parametrize("window_rows", [50, 10_000])
def test_with_previous_row_handles_hot_key_split_across_partitions(spark, window_rows):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 0, 0, n % 40]), rng.choice([None, 1, 2]), n) for n in range(900)
    ]
    rows.sort(key=lambda row: (row[0], row[1] or 0, row[2]))
    expected = [
        (row[2], prev_row[2] if prev_row and prev_row[0] == row[0] else None)
        for prev_row, row in zip([None, *rows], rows, strict=False)
    ]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "key int, time int, id int")
    with settings(spark, MANY_PARTITIONS):
        result_df = ordering.with_previous_row(
            df, ["key"], ["time", "id"], ["id"], window_rows
        )
        assert collect_sorted_tuples(
            result_df.select("id", F.col("previous.id").alias("before"))
        ) == sorted(expected)


def test_connected_components_handles_long_chains_and_star_graph(spark):
    random_ids = random.Random(4).sample(range(-(2**62), -1), 1500)
    groups = [
        list(range(3000)),
        random_ids,
        list(range(2**40, 2**40 + 2000)),
        [5000, 5001],
    ]
    edges = [
        pair for chain in groups[:2] for pair in zip(chain, chain[1:], strict=False)
    ]
    edges += [(group[-1], node) for group in groups[2:] for node in group]
    with settings(spark, MANY_PARTITIONS):
        result_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
        members = (
            result_df.groupBy("component")
            .agg(F.sort_array(F.collect_list("node")))
            .collect()
        )
    assert sorted(nodes for _, nodes in members) == sorted(map(sorted, groups))
    assert all(component in nodes for component, nodes in members)
