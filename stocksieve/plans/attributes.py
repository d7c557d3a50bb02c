"""Validate the attributes of staged materials against the master dictionary."""

from pyspark.sql import DataFrame, SparkSession

from stocksieve.operators import dictionary
from stocksieve.session import materialize
from stocksieve.sources.store import Store
from stocksieve.sources.tables import read_tables


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the staged rows and the dictionary entries."""
    staged, *master_tables = read_tables(
        spark, data_dir, "staged_materials", "unspsc_codes", "characteristics"
    )
    return staged, dictionary.build(*master_tables)


def hierarchy_level_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a hierarchy level for each attribute whose code is not yet in the dictionary."""
    return dictionary.suggest_levels(*_read_inputs(spark, data_dir))


def invalid_attribute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged (code, attribute name) pairs that are missing from the dictionary."""
    return dictionary.invalid_pairs(*_read_inputs(spark, data_dir))


def attribute_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each invalid attribute, suggest dictionary names that contain its value."""
    staged, entries = _read_inputs(spark, data_dir)
    attributes = dictionary.distinct_attributes(staged, entries)
    matches = dictionary.names_containing_values(attributes, entries)
    return dictionary.reassignments(attributes, matches, entries)


def semantic_normalization(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify staged attributes as ``valid``, ``invalid`` or ``new_code`` and suggest corrections.

    Writes ``attribute_status``, ``suggested_levels``, ``invalid_pairs`` and ``reassignments``, and
    returns ``attribute_status``. The staged rows are not modified.
    """
    staged, entries = _read_inputs(spark, data_dir)
    entries = materialize(entries)
    attributes = materialize(dictionary.distinct_attributes(staged, entries))
    matches = materialize(dictionary.names_containing_values(attributes, entries))
    store = Store(spark, out_dir)
    store.commit(
        replace={
            "attribute_status": dictionary.classify(attributes, matches, entries),
            "suggested_levels": dictionary.suggest_levels(attributes, entries),
            "invalid_pairs": dictionary.invalid_pairs(staged, entries),
            "reassignments": dictionary.reassignments(attributes, matches, entries),
        }
    )
    return store.read("attribute_status")
