"""Classify long descriptions as Spanish, English or other, and evaluate the classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.operators import language
from stocksieve.session import materialize
from stocksieve.sources.store import Store
from stocksieve.sources.tables import read_catalog


def language_detection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the hand-labelled rows and detect the language of every long description.

    Writes ``language_model``, ``detected_languages`` and ``language_counts``. The saved model can
    be applied to later batches with ``language.detect``.
    """
    catalog = read_catalog(spark, data_dir, spread=True)
    store = Store(spark, out_dir)
    model = store.save(
        "language_model", language.learn(language.labelled_rows(catalog))
    )
    detected = materialize(language.detect(catalog, ["row_id"], model))
    counts = detected.groupBy("detected").agg(F.count("*").alias("n_rows"))
    store.commit(replace={"detected_languages": detected, "language_counts": counts})
    return store.read("detected_languages")


def language_cross_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation on the labelled rows and return out-of-fold predictions.

    Writes ``language_predictions`` and the confusion matrix ``language_confusion``.
    """
    labelled = language.labelled_rows(read_catalog(spark, data_dir, spread=True))
    predictions = materialize(language.cross_validate(labelled, folds=5))
    confusion = predictions.groupBy("actual", "predicted").agg(
        F.count("*").alias("n_rows")
    )
    store = Store(spark, out_dir)
    store.commit(
        replace={"language_predictions": predictions, "language_confusion": confusion}
    )
    return store.read("language_predictions")
