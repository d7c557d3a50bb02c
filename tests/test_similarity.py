"""Similarity search matches brute force on code paths normally reached only with large data."""

import pytest
from pyspark.sql import functions as F

from stocksieve.operators import classifier, similarity, tfidf
from tests.support import run_sql, settings, collect_sorted_tuples


def make_near_duplicates(spark, size, n_words):
    """Return ``size`` texts that differ only by serial number, plus ``2 * size`` unrelated texts."""
    prefix = " ".join(f"palabra{n}" for n in range(n_words))
    text_expr = (
        f"if(id < {size}, '{prefix} serie' || id, 'otro' || id || ' distinto' || id)"
    )
    return spark.range(3 * size).select(
        F.col("id").alias("row_id"), F.expr(text_expr).alias("text")
    )


def test_large_cluster_candidate_pairs_are_bounded_and_spread_across_cells(spark):
    size = 2000
    texts_df = tfidf.tokenize(
        tfidf.deduplicate_texts(make_near_duplicates(spark, size, 80)), word_pairs=True
    )
    vectors_df = tfidf.vectorize(
        texts_df, tfidf.compute_term_statistics(texts_df, F.col("n_texts") > 1)
    )
    _, hot_postings = similarity.split_hot_terms(similarity.post(vectors_df, 0.7))
    pairs_df, n_pairs = similarity.partition_into_cells(
        similarity.generate_candidate_pairs(hot_postings, 0.7)
    )
    cell_sizes = dict(pairs_df.groupBy("cell").count().collect()).values()
    assert size * (size - 1) / 2 <= n_pairs == sum(cell_sizes) <= size**2
    assert max(cell_sizes) < 2 * similarity.CELL_PAIRS


def test_classifier_retains_a_feature_per_code_when_all_terms_are_common(spark):
    training_df = spark.range(40).selectExpr(
        "'tubo de acero' AS text", "string(id) AS codigo"
    )
    assert classifier.learn(training_df).select("codigo").distinct().count() == 40
