"""Language identification using Kneser-Ney character models, with calibrated rejection.

Each text is assigned the language whose model gives the lowest cross-entropy per character. The
probability that it is in any known language is a logistic function of its length and of how far
its cross-entropy exceeds the typical value. That excess uses the best model for each passage, so
a text that quotes or mixes known languages is not misclassified as unknown.

The logistic model is fitted on held-out labelled documents. Unknown languages are simulated with
two kinds of negative examples: the same passages scored by their second-best model, and the same
documents reversed. The rejection threshold is then calibrated to a target false rejection rate on
the held-out documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.llm.batches import make_sliced_udf
from stocksieve.llm.frames import PassthroughColumns, to_valid_utf8
from stocksieve.llm.kneser_ney import (
    Model,
    cross_entropies,
    estimate_ngram_model,
    score_passages,
    to_model_arrays,
)
from stocksieve.session import materialize

UNDETERMINED = "und"
ORDER = 5
DOCS_PER_LANGUAGE = 5_000
MAX_NGRAMS = 400_000
MAX_LANGUAGES = 1_000
FALSE_REJECTION_RATE = 0.005

# Hold out one in this many sampled documents, for languages with at least twice this many.
_HOLDOUT_INTERVAL = 10
# The prior assumes that a text is in a known language.
_PRIOR_WEIGHTS = (2.0, 0.0, 0.0, 0.0)
_PRIOR_STRENGTH = 0.1
_NEWTON_STEPS = 50
_MODEL_ARRAY_DTYPES = {
    "grams": np.uint64,
    "masses": float,
    "contexts": np.uint64,
    "backoffs": float,
}
# Clip the threshold to this range to limit the effect of outliers in the holdout set.
_THRESHOLD_RANGE = (0.02, 0.5)
# Text length, in symbols, at which the brevity feature equals 1.
_SHORT_TEXT_LENGTH = 100
# Per-text allowance in bits for about one name or typo, which could dominate a short text.
_OUTLIER_WORD_BITS = 64


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and typical cross-entropies, plus the rejection parameters."""

    languages: list[str]
    order: int
    arrays: Broadcast
    typical: np.ndarray
    weights: np.ndarray
    threshold: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table with one row per language."""
        if not self.languages:
            raise ValueError("No language was learned")
        shared_params = {
            "order": self.order,
            "weights": self.weights,
            "threshold": self.threshold,
        }
        rows = [
            {"lang": language, "typical": typical, **shared_params}
            | {
                name: values.tobytes()
                for name, values in zip(_MODEL_ARRAY_DTYPES, model, strict=True)
            }
            for language, typical, model in zip(
                self.languages, self.typical, self.arrays.value, strict=True
            )
        ]
        spark.createDataFrame(pa.Table.from_pylist(rows)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModels":
        """Load models written by :meth:`save`."""
        rows = sorted(spark.read.parquet(path).collect())
        arrays = [
            tuple(
                np.frombuffer(row[name], dtype)
                for name, dtype in _MODEL_ARRAY_DTYPES.items()
            )
            for row in rows
        ]
        return cls(
            languages=[row.lang for row in rows],
            order=rows[0].order,
            arrays=spark.sparkContext.broadcast(arrays),
            typical=np.array([row.typical for row in rows]),
            weights=np.array(rows[0].weights),
            threshold=rows[0].threshold,
        )


def _count_docs_by_language(labelled_docs: DataFrame) -> dict[str, int]:
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return doc_counts


def _sample_training_texts(docs: DataFrame, docs_per_language: int) -> DataFrame:
    """Sample distinct labelled texts that contain a letter by hash, stratified by language."""
    labelled_docs = docs.select(
        F.col("lang").cast("string"), to_valid_utf8().alias("text")
    )
    labelled_docs = labelled_docs.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    labelled_docs = labelled_docs.withColumn("draw", F.xxhash64("text"))
    doc_counts = _count_docs_by_language(
        labelled_docs.select("lang", "draw").distinct()
    )
    doc_count = F.map_from_arrays(
        F.lit(list(doc_counts)).cast("array<string>"),
        F.lit(list(doc_counts.values())).cast("array<long>"),
    )[F.col("lang")]
    sample = labelled_docs.filter(
        (F.col("draw") / 2.0**64 + 0.5) * doc_count <= docs_per_language
    )
    return materialize(sample.dropDuplicates(["lang", "draw"]))


class _TextScores:
    """The ``lengths`` of a batch of texts and their ``bits`` per symbol under each model."""

    def __init__(
        self, texts: pa.Array, models: Sequence[Model], order: int, typical: np.ndarray
    ):
        self.lengths = np.zeros(len(texts))
        self.bits = np.zeros((len(texts), len(models)))
        self._spent, self._usual = np.zeros((2, len(texts), min(2, len(models))))
        for text_indices, lengths, passage_bits in score_passages(texts, models, order):
            top_models = passage_bits.argsort(kind="stable")[:, :2]
            actual_bits = np.take_along_axis(passage_bits, top_models, 1)
            expected_bits = typical[top_models] * lengths[:, None]
            np.add.at(self.lengths, text_indices, lengths)
            np.add.at(self.bits, text_indices, passage_bits)
            np.add.at(self._spent, text_indices, actual_bits)
            # If a language has no typical cross-entropy, its passages contribute no excess bits.
            np.add.at(
                self._usual,
                text_indices,
                np.where(np.isnan(expected_bits), actual_bits, expected_bits),
            )
        self.lengths = np.maximum(self.lengths, 1)
        self.bits /= self.lengths[:, None]

    def evidence(self, rank: int = 0, forgiven: float = 0) -> np.ndarray:
        """Return per-text features using each passage's best (0) or second-best (1) model.

        Up to ``forgiven`` bits above the expected total are ignored.
        """
        actual_bits, expected_bits = np.maximum(
            [self._spent[:, rank], self._usual[:, rank]], 1e-9
        )
        excess = np.log(
            (actual_bits - np.clip(actual_bits - expected_bits, 0, forgiven))
            / expected_bits
        )
        brevity = np.sqrt(_SHORT_TEXT_LENGTH / self.lengths)
        return np.column_stack(
            [np.ones(len(excess)), excess, brevity, excess * brevity]
        )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Fit a class-balanced, L2-regularized logistic regression using damped Newton steps."""
    features = np.vstack([positives, negatives])
    counts = [len(positives), len(negatives)]
    labels = np.repeat([1, 0], counts)
    sample_weights = np.repeat([1, len(positives) / len(negatives)], counts)
    ridge = _PRIOR_STRENGTH * np.eye(features.shape[1])
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ weights)
        gradient = features.T @ (sample_weights * (labels - probs)) + ridge @ (
            _PRIOR_WEIGHTS - weights
        )
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features + ridge
        weights += np.linalg.solve(hessian, gradient) / 2
    return weights


def _calibrate_rejection(
    holdout_docs: DataFrame,
    languages: list[str],
    arrays: Broadcast,
    order: int,
    false_rejection_rate: float,
) -> LanguageModels:
    """Fit the rejection weights and threshold on held-out documents and return the full models."""

    def compute_min_cross_entropy(texts: pa.Array) -> pa.Array:
        return pa.array(cross_entropies(texts, arrays.value, order)[0].min(1))

    def extract_features(texts: pa.Array) -> pa.Array:
        scores, reversed_scores = (
            _TextScores(batch, arrays.value, order, typical)
            for batch in (texts, pc.utf8_reverse(texts))
        )
        feature_sets = [
            scores.evidence(forgiven=_OUTLIER_WORD_BITS),
            scores.evidence(),
            reversed_scores.evidence(),
        ]
        if len(languages) > 1:
            feature_sets.append(scores.evidence(rank=1))
        return pa.array(np.stack(feature_sets, 1).tolist())

    scored = holdout_docs.select(
        "lang",
        make_sliced_udf(compute_min_cross_entropy, "double")("text").alias("bits"),
    )
    medians = dict(scored.groupBy("lang").agg(F.median("bits")).collect())
    typical = np.array([medians.get(language, np.nan) for language in languages])
    if not medians:
        return LanguageModels(
            languages, order, arrays, typical, np.array(_PRIOR_WEIGHTS), 0.0
        )
    rows = holdout_docs.select(
        make_sliced_udf(extract_features, "array<array<double>>")("text")
    ).collect()
    inference_features, positives, *negatives = np.array(
        sorted(row[0] for row in rows)
    ).swapaxes(0, 1)
    weights = _fit_logistic(positives, np.vstack(negatives))
    threshold = np.quantile(
        _logistic(inference_features @ weights), false_rejection_rate, method="lower"
    )
    return LanguageModels(
        languages, order, arrays, typical, weights, threshold.clip(*_THRESHOLD_RANGE)
    )


def train(
    docs: DataFrame,
    order: int = ORDER,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    max_grams: int = MAX_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModels:
    """Train language models on rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples about ``docs_per_language`` distinct, untruncated texts per language and estimates from
    all their n-grams. The models keep all unigrams and split a budget of ``max_grams`` n-grams per
    higher order evenly across languages. This bounds the size of the broadcast arrays, at 32 bytes
    per entry. A text is rejected only if an unknown language is more likely than a known one. The
    threshold is lowered further if the fraction of labelled texts rejected would exceed
    ``false_rejection_rate``.
    """
    sample = _sample_training_texts(docs, docs_per_language)
    doc_counts = _count_docs_by_language(sample)
    holdout_languages = [
        language
        for language, count in doc_counts.items()
        if count >= 2 * _HOLDOUT_INTERVAL
    ]
    is_holdout = F.col("lang").isin(holdout_languages) & (
        F.pmod("draw", _HOLDOUT_INTERVAL) == 0
    )
    grams_per_language = max_grams // max(len(doc_counts), 1)
    estimates = estimate_ngram_model(
        sample.filter(~is_holdout), order, grams_per_language
    ).toArrow()
    languages = sorted(estimates["lang"].unique().to_pylist())
    arrays = docs.sparkSession.sparkContext.broadcast(
        [
            to_model_arrays(estimates.filter(pc.field("lang") == name), order)
            for name in languages
        ]
    )
    holdout_docs = sample.filter(is_holdout & F.col("lang").isin(languages))
    return _calibrate_rejection(
        holdout_docs, languages, arrays, order, false_rejection_rate
    )


def _classify_batch(texts: pa.Array, models: LanguageModels) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    is_scorable = has_letter & bool(models.languages)
    lang_indices = np.full(len(texts), len(models.languages))
    known_prob = has_letter.astype(float)
    score = np.zeros(len(texts))
    min_bits = np.zeros(len(texts))
    if is_scorable.any():
        text_scores = _TextScores(
            texts.filter(is_scorable), models.arrays.value, models.order, models.typical
        )
        bits = text_scores.bits
        lengths = text_scores.lengths
        lang_indices[is_scorable], min_bits[is_scorable] = bits.argmin(1), bits.min(1)
        known_prob[is_scorable] = _logistic(
            text_scores.evidence(forgiven=_OUTLIER_WORD_BITS) @ models.weights
        )
        score[is_scorable] = known_prob[is_scorable] / np.exp2(
            (min_bits[is_scorable] - bits.T) * lengths
        ).sum(0)
    columns = {
        "lang_pred": pa.array([*models.languages, UNDETERMINED]).take(lang_indices),
        "score": score.round(9),
        "cross_entropy": pa.array(min_bits.round(9), mask=~is_scorable),
        "rejected": ~has_letter | (known_prob < models.threshold),
    }
    return pa.record_batch(columns).to_struct_array()


def verdict(models: LanguageModels) -> Column:
    """Classify the full ``text`` and return a (lang_pred, score, cross_entropy, rejected) struct.

    ``score`` is the probability that the text is in ``lang_pred``. A text is ``rejected`` if the
    probability that it is in any known language is below the threshold. Ties are broken by
    language name. Null texts and texts without letters are labelled ``und``, scored 0 and
    rejected. If no languages were trained, all other texts are also ``und`` but are not rejected.
    """
    return_type = "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
    return make_sliced_udf(lambda texts: _classify_batch(texts, models), return_type)(
        to_valid_utf8()
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace the four prediction columns from :func:`verdict`, without a shuffle."""
    passthrough = PassthroughColumns(docs, verdict=verdict(models))
    predictions = passthrough.rows.select("*", "verdict.*")
    return passthrough.restore(
        predictions, "lang_pred", "score", "cross_entropy", "rejected"
    )


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Filter out rows rejected by :func:`verdict`, leaving all columns unchanged."""
    return docs.filter(~verdict(models)["rejected"])
