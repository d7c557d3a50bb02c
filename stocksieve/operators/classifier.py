"""A product-code classifier for a large number of classes, most with few training examples.

The model is a table of weighted features: a term (unigram or bigram), a code, and the strength of
their association. A feature is strong when the term predicts the code with both high precision
and high recall. Features are assumed to be independent, so their evidence is summed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksieve.functions.text import fold
from stocksieve.operators import tfidf
from stocksieve.operators.joins import join_skewed_lookup, apply_bloom_filter
from stocksieve.session import materialize

# For each code, keep all features of at least this strength, plus its top k regardless of strength.
MIN_FEATURE_STRENGTH = 0.1
TOP_K_FEATURES = 3
ROWS_PER_TASK = 100_000

_EVIDENCE_UNIT = 1e-6


def _explode_terms(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    # Upper-casing first also unifies letters with two lower-case forms, such as sharp s (U+00DF) and 'ss'.
    normalized = rows.select(*passthrough_cols, fold(F.upper("text")).alias("text"))
    tokenized = tfidf.with_terms(normalized, word_pairs=True)
    return tokenized.select(
        *passthrough_cols, F.explode(F.array_distinct("terms")).alias("term")
    )


def learn(examples: DataFrame) -> DataFrame:
    """Train on (text, codigo) examples and return (term, codigo, evidence) features for every code."""
    cooccurrences = _explode_terms(examples, "codigo").groupBy("term", "codigo").count()
    term_counts = cooccurrences.groupBy("term").agg(F.sum("count").alias("n_term"))
    code_counts = examples.groupBy("codigo").agg(F.count("*").alias("n_code"))
    precision = F.col("count") / F.col("n_term")
    recall = F.col("count") / (F.col("n_code") + 1)
    strength = precision * F.sqrt(recall)
    evidence = F.ceil(-F.log1p(-strength) / _EVIDENCE_UNIT).alias("evidence")
    joined_counts = join_skewed_lookup(
        join_skewed_lookup(cooccurrences, term_counts.hint("merge"), "term"),
        code_counts,
        "codigo",
    )
    features = materialize(
        joined_counts.select("term", "codigo", evidence, strength.alias("strength"))
    )
    is_strong = F.col("strength") >= MIN_FEATURE_STRENGTH
    rank = F.row_number().over(
        Window.partitionBy("codigo").orderBy(F.desc("evidence"), "term")
    )
    top_features = (
        features.withColumn("rank", rank)
        .filter(F.col("rank") <= TOP_K_FEATURES)
        .drop("rank")
    )
    return (
        features.filter(is_strong)
        .union(top_features.filter(~is_strong))
        .drop("strength")
    )


def predict(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Return (row_id, predicted_code, confidence) for (row_id, text) rows.

    The prediction is null when no feature matches. Confidence is the top-scoring code's share of
    the total evidence, smoothed by adding 1 (in unscaled evidence) to the denominator.
    """
    # Filter before the shuffle: most terms, especially the most frequent, are not model features.
    candidate_terms = apply_bloom_filter(
        _explode_terms(rows, "row_id"), features, "term", features.count()
    )
    # Evidence compresses so well that partitions sized by bytes would contain too many rows.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, rows.count() // ROWS_PER_TASK + 1)
    scores = (
        join_skewed_lookup(candidate_terms, features.hint("merge"), "term", "inner")
        .repartition(n_partitions, "row_id")
        .groupBy("row_id", "codigo")
        .agg(F.sum("evidence").alias("score"))
    )
    predictions = scores.groupBy("row_id").agg(
        F.min_by("codigo", F.struct(F.negative("score"), "codigo")).alias(
            "predicted_code"
        ),
        (F.max("score") / (F.sum("score") + 1 / _EVIDENCE_UNIT)).alias("confidence"),
    )
    return rows.select("row_id").join(predictions, "row_id", "left")
