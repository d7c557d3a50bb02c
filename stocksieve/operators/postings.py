"""Inverted-index postings, (term, text_id) rows, and their partitioning for similarity joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksieve.functions.measures import total
from stocksieve.operators.joins import (
    fits_broadcast,
    apply_bloom_filter,
    apply_join_hint,
)
from stocksieve.session import materialize


def explode_prefixes(vectors: DataFrame, min_similarity: Column | float) -> DataFrame:
    """Explode each vector into one row per ``term`` in its prefix for ``min_similarity``.

    If two vectors have suffix norms ``rest`` and ``rest'`` at their first shared term, their
    cosine is at most ``rest * rest'`` (Bayardo et al. 2007; Anastasiu and Karypis 2014).
    Rare terms come first, so a high threshold excludes common terms from the search.
    """
    prefix = F.filter("rests", lambda suffix_norm: suffix_norm >= min_similarity)
    exploded = vectors.select("*", F.posexplode(prefix).alias("place", "rest"))
    previous_term = F.get("terms", F.col("place") - 1)
    return exploded.withColumns(
        {"term": F.get("terms", "place"), "previous": previous_term}
    )


def is_redundant() -> Column:
    """Return an aggregate that checks whether a term's postings all share one ``previous`` term.

    Such a term is redundant because its texts are already paired on the previous term.
    """
    return F.every(F.isnotnull("previous")) & (F.min("previous") == F.max("previous"))


def top_postings(
    postings: DataFrame,
    score: Column,
    limit: int,
    partition_by: Sequence[str] = ("term",),
) -> DataFrame:
    """Return the top ``limit`` postings per group. Spark applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(score.desc(), "text_id")
    )
    return (
        postings.withColumn("_rank", rank).filter(F.col("_rank") <= limit).drop("_rank")
    )


def top_postings_with_vectors(
    postings: DataFrame, score: Column, limit: int
) -> DataFrame:
    """Compute :func:`top_postings` for postings that include vectors.

    The vectors are not shuffled as long as the per-term cutoffs can be broadcast.
    """
    sort_key = F.struct(F.negative(score).alias("weakness"), "text_id")
    scores = postings.select("term", "text_id", F.negative(score).alias("weakness"))
    rank = F.row_number().over(
        Window.partitionBy("term").orderBy("weakness", "text_id")
    )
    cutoffs = scores.withColumn("rank", rank).filter(F.col("rank") == limit)
    cutoffs = materialize(
        cutoffs.select("term", F.struct("weakness", "text_id").alias("_last"))
    )
    if not fits_broadcast(cutoffs.count()):
        return top_postings(postings, score, limit)
    joined = postings.join(F.broadcast(cutoffs), "term", "left")
    return joined.filter(F.isnull("_last") | (sort_key <= F.col("_last"))).select(
        postings.columns
    )


class TileGrid:
    """Partitions the join of two sets of postings into tiles of bounded size to limit skew.

    A term with few postings is one tile. A hot term's postings are split into blocks of about
    ``size`` on each side, and every pair of blocks is a tile. This bounds the work per task,
    while any two postings of the term are still compared exactly once.

    A pair is a candidate only if the product of its two ``rest`` values reaches the ``floor`` of
    its left posting. Postings with no possible match are pruned before the shuffle: always for
    hot terms, and in most cases for the others.
    ``n_postings`` and ``n_pairs`` give the join size before pruning, and ``n_marked`` counts
    those postings that satisfy ``is_marked``. Each posting adds ``load`` to its block's size.
    ``skip_term`` is an aggregate over both sides, true for terms that need not be joined.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        size: int,
        is_marked: Column | bool = False,
        load: Column | float = 1.0,
        skip_term: Column | bool = False,
    ):
        helper_columns = {"_marked": F.lit(is_marked), "_load": F.lit(load)}
        left = left.withColumns(helper_columns)
        right = right.withColumns(helper_columns)
        sides = left.selectExpr("*", "floor / rest AS need")
        sides = sides.unionByName(
            right.selectExpr("*", "rest AS offer"), allowMissingColumns=True
        )
        term_stats = sides.groupBy("term").agg(
            F.count_if("_marked").alias("_n_marked"),
            F.count("need").alias("_n_left"),
            F.count("offer").alias("_n_right"),
            F.expr("sum(nvl2(need, _load, 0))").alias("_left_load"),
            F.expr("sum(nvl2(offer, _load, 0))").alias("_right_load"),
            F.when(~F.lit(skip_term), F.min("need")).alias("_least_need"),
            F.when(~F.lit(skip_term), F.max("offer")).alias("_best_offer"),
        )
        is_hot = F.greatest("_n_left", "_n_right") > size
        terms = materialize(
            term_stats.filter(is_hot | F.expr("_least_need <= _best_offer"))
        )
        n_terms, n_hot, self.n_postings, self.n_pairs, self.n_marked = terms.agg(
            F.count("*"),
            F.count_if(is_hot),
            total(F.expr("_n_left + _n_right")),
            total(F.expr("double(_n_left) * _n_right")),
            total("_n_marked"),
        ).first()
        self._terms, self._n_terms = terms, n_terms
        self._long_terms = apply_join_hint(terms.filter(is_hot), n_hot)
        self._size = size

    def thin(self, postings: DataFrame) -> DataFrame:
        """Prune most postings of skippable terms with a Bloom filter, avoiding a shuffle."""
        matchable_terms = self._terms.filter("_least_need <= _best_offer")
        return apply_bloom_filter(postings, matchable_terms, "term", self._n_terms)

    def tile(
        self, left: DataFrame, right: DataFrame, split_right: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate each posting to its tiles. Pass ``split_right=False`` if that side is small."""
        n_left = self._strips("_left_load")
        n_right = self._strips("_right_load") if split_right else F.lit(1)

        def hash_block(n_blocks: Column) -> Column:
            return F.pmod(F.xxhash64("text_id"), n_blocks)

        def all_blocks(n_blocks: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), n_blocks.cast("bigint") - 1))

        return (
            self._place(
                left,
                "floor / rest <= _best_offer",
                hash_block(n_left),
                all_blocks(n_right),
            ),
            self._place(
                right, "rest >= _least_need", all_blocks(n_left), hash_block(n_right)
            ),
        )

    def tile_once(self, left: DataFrame, on_right: Column) -> DataFrame:
        """Like :meth:`tile`, for a self-join whose right side is ``left`` filtered by ``on_right``.

        A posting appears at most once per tile; ``on_left`` and ``on_right`` flag its join sides.
        """
        n_left = self._strips("_left_load")
        n_right = self._strips("_right_load")
        can_match = F.expr("_n_left IS NULL OR floor / rest <= _best_offer")
        can_match |= on_right & F.expr("rest >= _least_need")
        # Enumerate the tiles in the posting's grid row, then the remaining tiles in its column.
        n_steps = n_right + F.when(on_right, n_left - 1).otherwise(0)
        step = F.col("_step")
        id_hash = F.xxhash64("text_id")
        row = (
            F.pmod(id_hash, n_left) + F.greatest(step - n_right + 1, F.lit(0))
        ) % n_left
        column = F.when(step < n_right, step).otherwise(F.pmod(id_hash, n_right))
        return (
            self._with_counts(left)
            .filter(can_match)
            .withColumn("_step", F.explode(F.sequence(F.lit(0), n_steps - 1)))
            .select(
                *left.columns,
                F.xxhash64("term", row, column).alias("tile"),
                (step < n_right).alias("on_left"),
                (on_right & (column == F.pmod(id_hash, n_right))).alias("on_right"),
            )
        )

    def _with_counts(self, postings: DataFrame) -> DataFrame:
        if fits_broadcast(self._n_terms):
            return postings.join(F.broadcast(self._terms), "term")
        prefiltered = apply_bloom_filter(postings, self._terms, "term", self._n_terms)
        return prefiltered.join(self._long_terms, "term", "left")

    def _strips(self, load: str) -> Column:
        return F.ceil(F.coalesce(load, F.lit(1)) / self._size)

    def _place(
        self, postings: DataFrame, predicate: str, row: Column, column: Column
    ) -> DataFrame:
        return (
            self._with_counts(postings)
            .filter(f"_n_left IS NULL OR {predicate}")
            .select(*postings.columns, row.alias("_row"), column.alias("_column"))
            .select(
                *postings.columns, F.xxhash64("term", "_row", "_column").alias("tile")
            )
        )
