"""Incrementally cluster similar rows without re-comparing previously indexed pairs.

The initial load defines the corpus and fixes the TF-IDF weights. Terms first seen in later loads
get a document frequency of 0, so stored vectors and edges never need recomputing.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksieve.operators import clustering, tfidf
from stocksieve.operators.components import connected_components
from stocksieve.operators.joins import join_skewed_lookup
from stocksieve.session import materialize


class GroupIndex(NamedTuple):
    """State persisted between loads.

    Each load appends to ``terms``, ``vectors`` and ``members`` and overwrites ``groups``.
    """

    terms: DataFrame
    vectors: DataFrame
    members: DataFrame
    groups: DataFrame

    def grouped_rows(self) -> DataFrame:
        """Return (row_id, group_id, previous_group_id).

        ``previous_group_id`` is the group assigned before the latest load.
        """
        return join_skewed_lookup(self.members, self.groups, "text_id", "inner").drop(
            "text_id"
        )


def _vectors(texts: DataFrame, terms: DataFrame) -> DataFrame:
    vectors = tfidf.vectorize(
        texts, tfidf.lookup_term_statistics(texts, terms), "copies"
    )
    return materialize(vectors.filter(F.size("terms") > 0))


def _map_rows_to_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    return tfidf.join_on_text_key(rows, texts.select("text_key", "text_id")).select(
        "row_id", "text_id"
    )


def _assign_groups(vectors: DataFrame, components: DataFrame) -> DataFrame:
    linked = clustering.linked_texts(vectors.select("text_id", "copies"), components)
    assignments = join_skewed_lookup(
        linked, clustering.describe_groups(linked), "component", "inner"
    )
    return assignments.select("text_id", "group_id")


def build_initial_index(rows: DataFrame) -> GroupIndex:
    """Index and group the (row_id, text) ``rows`` that form the corpus."""
    texts = tfidf.tokenize(tfidf.deduplicate_texts(rows), word_pairs=True)
    terms = materialize(tfidf.build_vocabulary(texts))
    vectors = _vectors(texts, terms)
    _, components = clustering.connect(vectors, clustering.SIMILAR)
    groups = _assign_groups(vectors, components).withColumn(
        "previous_group_id", F.lit(None).cast("long")
    )
    return GroupIndex(terms, vectors, _map_rows_to_texts(rows, texts), groups)


def build_index_increment(index: GroupIndex, rows: DataFrame) -> GroupIndex | None:
    """Return new index entries and the merged groups, or None if all rows are already indexed."""
    rows = rows.join(index.members, "row_id", "anti")
    texts = tfidf.tokenize(tfidf.deduplicate_texts(rows), word_pairs=True)
    if texts.isEmpty():
        return None
    unseen_terms = tfidf.build_vocabulary(texts, in_corpus=False).join(
        index.terms, "term", "anti"
    )
    terms = materialize(unseen_terms)
    vectors = _vectors(texts, index.terms.unionByName(terms))

    all_vectors = index.vectors.withColumn("old", F.lit(True))
    all_vectors = all_vectors.unionByName(vectors.withColumn("old", F.lit(False)))
    previous_groups = index.groups.select(
        "text_id", F.col("group_id").alias("previous_group_id")
    )
    _, components = clustering.connect(
        all_vectors,
        clustering.SIMILAR,
        lambda edges: connected_components(edges.union(previous_groups)),
        old="old",
    )
    groups = _assign_groups(all_vectors, components).join(
        previous_groups, "text_id", "left"
    )
    return GroupIndex(terms, vectors, _map_rows_to_texts(rows, texts), groups)
