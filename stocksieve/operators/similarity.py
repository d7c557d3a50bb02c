"""Find all pairs of TF-IDF vectors whose cosine reaches a threshold, without a cross join.

Each text is indexed under a few rare terms, with a fixed-size signature in place of its vector.
Postings are joined on the term, and two exact upper bounds in the join condition prune nearly
every pair before it is emitted. Full vectors are joined only to the remaining candidates.

The approximate search indexes each text under a fixed number of sampled keys instead of terms.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksieve.functions.measures import total
from stocksieve.operators.joins import (
    join_skewed_lookup,
    fits_broadcast,
    apply_bloom_filter,
    apply_join_hint,
)
from stocksieve.operators.kernels import BANDS, pair_cosines, sample_keys
from stocksieve.operators.postings import TileGrid, explode_prefixes, is_redundant
from stocksieve.session import materialize

HOT_TERM_POSTINGS = 512
TILE_POSTINGS = 2048
# Postings without vectors are small, so a tile can hold several times as many.
_POSTING_LOAD = 1 / 8
CELL_PAIRS = 4000
# Vectors with more than LONG_TERMS terms are hashed into strips (buckets of about STRIP_TERMS
# terms in total) and shuffled to cells that hold more pairs.
LONG_TERMS = 96
STRIP_TERMS = 1 << 18
_STRIP_CELL_FACTOR = 32
# Texts whose draws collide with probability p share a key with probability
# 1 - (1 - p ** DRAWS_PER_KEY) ** SAMPLED_KEYS. When their shared terms have similar weights,
# recall is at least 95 % at a cosine of 0.7 and 99.9 % at 0.8.
SAMPLED_KEYS = 24
DRAWS_PER_KEY = 3

_PAIR_ID_COLUMNS = ["left_id", "right_id"]
_DISTINCT_TEXTS_CONDITION = "l.text_id != r.text_id"
# To reduce shuffle size, signature bounds are quantized to one byte each, rounding up.
_SLOPE_BYTE_EXPRS = [
    f"shiftleft(ceil(sqrt(least(slopes[{band}], 1)) * 255), {8 * band})"
    for band in range(BANDS)
]
_SIGNATURE_EXPRS = [
    "ceil(excess * 255) AS excess",
    f"{' | '.join(_SLOPE_BYTE_EXPRS)} AS slopes",
    *[f"masks[{band}] AS mask{band}" for band in range(BANDS)],
]
_BOUND_EXPRS = [
    "excess / 255D AS excess",
    *[
        f"pow((shiftright(slopes, {8 * n}) & 255) / 255D, 2) AS slope{n}"
        for n in range(BANDS)
    ],
    *[f"mask{band}" for band in range(BANDS)],
]
# Bit flags for a posting's ``role`` in its tile.
_LEFT, _RIGHT, _STRONG, _PASSIVE = 1, 2, 4, 8


def post(vectors: DataFrame, threshold: float, *carried: str) -> DataFrame:
    """Build compact postings from ``vectors`` for an exact search at ``threshold``."""
    signatures = vectors.selectExpr(
        "text_id", "terms", "rests", *_SIGNATURE_EXPRS, *carried
    )
    return explode_prefixes(signatures, threshold).drop("terms", "rests", "place")


def _shared_keys(vectors: DataFrame) -> DataFrame:
    """Return (text_id, keys) with the sampled keys each text shares with another, if any."""
    keyed = vectors.select("text_id", "terms", "weights").mapInArrow(
        partial(sample_keys, n_keys=SAMPLED_KEYS, draws_per_key=DRAWS_PER_KEY),
        "text_id bigint, keys array<bigint>, holders array<int>",
    )
    exploded = keyed.select("text_id", F.inline(F.arrays_zip("keys", "holders")))
    # One text holds the key's count for its whole batch, so hot keys do not skew the window.
    key_window = Window.partitionBy(
        "keys", F.when(F.col("holders") == 0, F.col("text_id"))
    )
    shared = exploded.withColumn(
        "alone", F.sum("holders").over(key_window) == 1
    ).filter("NOT alone")
    return shared.groupBy("text_id").agg(
        F.sort_array(F.collect_list("keys")).alias("keys")
    )


def post_samples(vectors: DataFrame, threshold: float, *carried: str) -> DataFrame:
    """Build postings for an approximate search, where ``term`` is a key of several sampled terms.

    Unrelated texts collide on such a key far less often than on a single term, however common.
    Most keys are unique to one text and produce no posting.
    """
    eligible = vectors.withColumn("rest", F.get("rests", 0)).filter(
        F.col("rest") >= threshold
    )
    signatures = eligible.selectExpr("text_id", "rest", *_SIGNATURE_EXPRS, *carried)
    keyed = materialize(
        signatures.join(_shared_keys(eligible).hint("merge"), "text_id")
    )
    exploded = keyed.select("*", F.posexplode("keys").alias("place", "term"))
    return exploded.selectExpr(
        "term", "get(keys, place - 1) AS previous", *signatures.columns
    )


def _shared_weight_bound_sql(side: str) -> str:
    """Build SQL for an upper bound on the squared weight of the shared terms on one ``side``.

    A shared term sets the same bit in both signatures: a weighted form of the bitmap filter
    (Sandes et al. 2020). The squared cosine is at most the product of the two sides' bounds.
    """
    overlap_weight = " + ".join(
        f"bit_count(l.mask{band} & r.mask{band}) * {side}.slope{band}"
        for band in range(BANDS)
    )
    return f"least({side}.rest * {side}.rest, {side}.excess + {overlap_weight})"


def _join_postings(
    left: DataFrame, right: DataFrame, threshold: float, predicate: str, how: str
) -> DataFrame:
    """Join postings in the same tile that satisfy ``predicate`` and may reach ``threshold``.

    The sides are aliased ``l`` and ``r``. Texts that also share the ``previous`` term are
    skipped because they are already paired on that term.
    """
    columns = "tile", "text_id", "role", "rest", "previous", *_BOUND_EXPRS
    condition = F.expr(
        f"l.tile = r.tile AND l.rest * r.rest >= {threshold}D AND ({predicate})"
        " AND (l.previous = r.previous) IS NOT TRUE"
        f" AND {_shared_weight_bound_sql('l')} * {_shared_weight_bound_sql('r')} >= {threshold**2}D"
    )
    left = left.selectExpr(*columns)
    right = right.selectExpr(*columns)
    return left.alias("l").join(right.alias("r"), condition, how)


def _meet(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    predicate: str = _DISTINCT_TEXTS_CONDITION,
) -> DataFrame:
    """Return (left_id, right_id, tile) for the postings matched by :func:`_join_postings`."""
    return _join_postings(left, right, threshold, predicate, "inner").selectExpr(
        "least(l.text_id, r.text_id) AS left_id",
        "greatest(l.text_id, r.text_id) AS right_id",
        "l.tile",
    )


def _filter_by_role(dealt: DataFrame, present: int, absent: int = 0) -> DataFrame:
    """Keep the shuffled postings whose ``role`` has all ``present`` bits and no ``absent`` bits."""
    # Referencing the partition ID blocks predicate pushdown, so Spark can reuse the shuffle.
    has_role = F.col("role").bitwiseAND(present | absent) == present
    return dealt.filter(has_role | (F.spark_partition_id() < 0)).hint("merge")


def posting_key() -> Column:
    """Return a hash key that identifies a (term, text_id) posting."""
    return F.xxhash64("term", "text_id")


def find_matchable_postings(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``posting`` keys at which a vector may first match one from the other side.

    Semi joins need only one candidate per posting, so near-duplicates are not expanded into pairs.
    """
    sides = [
        post(side, threshold).withColumn("floor", F.lit(threshold))
        for side in (left, right)
    ]
    left, right = TileGrid(*sides, TILE_POSTINGS, load=_POSTING_LOAD).tile(*sides)
    combined = left.withColumn("role", F.lit(_LEFT)).union(
        right.withColumn("role", F.lit(_RIGHT))
    )
    shuffled = combined.withColumn("text_id", posting_key()).repartition("tile")
    left, right = _filter_by_role(shuffled, _LEFT), _filter_by_role(shuffled, _RIGHT)
    # Always true, but makes every side read the same columns so that they all reuse one shuffle.
    predicate = f"l.role != r.role OR {_DISTINCT_TEXTS_CONDITION}"
    matches = [
        _join_postings(*inputs, threshold, predicate, "semi")
        for inputs in [(left, right), (right, left)]
    ]
    return matches[0].union(matches[1]).select(F.col("text_id").alias("posting"))


def generate_candidate_pairs(
    postings: DataFrame,
    threshold: float,
    passive: Column | None = None,
    tiled: bool = True,
) -> DataFrame:
    """Return the text pairs that may reach ``threshold``, lower ID first, without deduplicating.

    Two ``passive`` postings are never paired. Disable ``tiled`` only if the postings are known
    to have no hot terms. Both sides of the join reuse a single shuffle of the postings.
    """
    # If the product of two suffix norms reaches the threshold, one must reach its square root.
    strong = F.col("rest") >= threshold**0.5
    on_right = strong if passive is None else ~passive
    if tiled:
        postings = postings.withColumn("floor", F.lit(threshold))
        grid = TileGrid(
            postings, postings.filter(on_right), TILE_POSTINGS, load=_POSTING_LOAD
        )
        with_tiles = grid.tile_once(postings, on_right)
    else:
        sides = {"on_left": F.lit(True), "on_right": on_right}
        with_tiles = postings.withColumns({"tile": F.col("term"), **sides})
    flags = {
        _LEFT: F.col("on_left"),
        _RIGHT: F.col("on_right"),
        _STRONG: strong,
        _PASSIVE: passive,
    }
    role = sum(
        F.when(cond, bit).otherwise(0)
        for bit, cond in flags.items()
        if cond is not None
    )
    select_role = partial(
        _filter_by_role, with_tiles.withColumn("role", role).repartition("tile")
    )

    # Avoid mirrored pairs when both postings can appear on either side of the join.
    two_sided = f"l.role & {_STRONG | _PASSIVE} = {_STRONG}"
    dedup_predicate = f"if({two_sided}, l.text_id < r.text_id, l.text_id != r.text_id)"
    pairs = _meet(
        select_role(_LEFT), select_role(_RIGHT | _STRONG), threshold, dedup_predicate
    )
    if passive is None:
        return pairs
    weak_postings = select_role(_RIGHT, absent=_STRONG)
    return pairs.union(
        _meet(select_role(_LEFT | _STRONG | _PASSIVE), weak_postings, threshold)
    )


def generate_broadcast_candidate_pairs(
    postings: DataFrame, queries: DataFrame, threshold: float
) -> DataFrame:
    """Like :func:`generate_candidate_pairs`, restricted to pairs with a text in ``queries``.

    The ``queries`` postings are broadcast if they are small enough.
    """

    def tile_by_term(side: DataFrame) -> DataFrame:
        return side.withColumns({"tile": F.col("term"), "role": F.lit(0)})

    queries = materialize(tile_by_term(queries))
    # A posting is about as wide as four narrow rows.
    return _meet(
        tile_by_term(postings), apply_join_hint(queries, 4 * queries.count()), threshold
    )


def partition_into_cells(
    pairs: DataFrame, of_strips: bool = False
) -> tuple[DataFrame, int]:
    """Replace ``tile`` with a ``cell`` of about ``CELL_PAIRS`` pairs, and count the pairs.

    Small tiles share a cell. A large tile is split into a square grid by hashing both pair IDs.
    With ``of_strips``, each tile has a bounded number of long vectors, so cells are larger and
    are not shared between tiles.
    """
    cell_pairs = CELL_PAIRS * (_STRIP_CELL_FACTOR if of_strips else 1)
    sizes = pairs.groupBy("tile").count()
    is_large = F.col("count") > cell_pairs
    n_pairs, n_large = sizes.agg(total("count"), F.count_if(is_large)).first()
    cell = F.col("tile") if of_strips else F.pmod("tile", n_pairs // cell_pairs + 1)
    if n_large:
        pairs = join_skewed_lookup(
            pairs, apply_join_hint(sizes.filter(is_large), n_large), "tile"
        )
        grid_size = F.ceil(F.sqrt(F.col("count") / cell_pairs))
        grid_cell = F.xxhash64(
            "tile",
            *[F.pmod(F.xxhash64(id_col), grid_size) for id_col in _PAIR_ID_COLUMNS],
        )
        cell = F.when(is_large, grid_cell).otherwise(cell)
    return pairs.withColumn("cell", cell).drop("tile", "count"), n_pairs


def _place(pairs: DataFrame, vectors: DataFrame) -> tuple[DataFrame, int]:
    """Apply :func:`partition_into_cells`, grouping long-vector pairs by strip instead of tile.

    Long texts match on many terms, so grouping by tile would replicate most of them to every cell.
    """
    long_vectors = vectors.filter(F.size("terms") > LONG_TERMS)
    n_long, n_terms = long_vectors.agg(F.count("*"), total(F.size("terms"))).first()
    if n_terms <= STRIP_TERMS // 8:
        return partition_into_cells(pairs)
    strip = F.pmod(F.xxhash64("text_id", F.lit("strip")), n_terms // STRIP_TERMS + 1)
    strips = materialize(long_vectors.select("text_id", strip))
    joined = pairs
    for id_col in _PAIR_ID_COLUMNS:
        joined = join_skewed_lookup(
            joined,
            apply_join_hint(strips.toDF(id_col, f"{id_col}_strip"), n_long),
            id_col,
        )
    strip_ids = F.sort_array(
        F.array_compact(F.array(*[f"{id_col}_strip" for id_col in _PAIR_ID_COLUMNS]))
    )
    by_strips = joined.filter(F.size(strip_ids) > 0).withColumn(
        "tile", F.xxhash64(strip_ids)
    )
    long_pairs, n_long_pairs = partition_into_cells(
        by_strips.select(pairs.columns), of_strips=True
    )
    short_pairs, n_short_pairs = partition_into_cells(
        joined.filter(F.size(strip_ids) == 0).select(pairs.columns)
    )
    return short_pairs.unionByName(long_pairs), n_short_pairs + n_long_pairs


def compute_similarities(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Deduplicate ``pairs``, drop ``tile`` and add the cosine ``similarity``.

    A vector is shuffled once per cell that needs it, rather than once per pair.
    """
    pairs = materialize(
        pairs.groupBy(pairs.drop("tile").columns).agg(F.min("tile").alias("tile"))
    )
    with_cells, n_pairs = _place(pairs, vectors)
    if not n_pairs:
        return with_cells.limit(0).drop("cell").withColumn("similarity", F.lit(0.0))
    cell_texts = with_cells.select("cell", F.explode(F.array(*_PAIR_ID_COLUMNS))).toDF(
        "to_cell", "text_id"
    )
    cell_lookup = apply_join_hint(cell_texts.distinct(), 2 * n_pairs)
    if not fits_broadcast(2 * n_pairs):
        vectors = apply_bloom_filter(vectors, cell_texts, "text_id", 2 * n_pairs)
    cell_vectors = vectors.select("text_id", "terms", "weights").join(
        cell_lookup, "text_id"
    )
    return (
        with_cells.groupBy("cell")
        .cogroup(cell_vectors.groupBy("to_cell"))
        .applyInArrow(
            pair_cosines, f"{with_cells.schema.toNullable().toDDL()}, similarity double"
        )
        .drop("cell")
    )


def verify_candidate_pairs(
    pairs: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct candidate ``pairs`` that reach ``threshold``, with ``similarity``."""
    return compute_similarities(pairs, vectors).filter(F.col("similarity") >= threshold)


def split_hot_terms(postings: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split postings into those of cold terms, which are cheap to join, and hot terms, if any.

    Hot terms count as cold if together they produce no more pairs than a single tile. A term is
    uninformative if it has one posting, or if its texts all have the same previous term, as in a
    cluster of near-duplicates. Such terms are pruned: always when hot, and usually otherwise.
    """
    is_informative = ((F.count("*") > 1) & ~is_redundant()).alias("telling")
    is_hot = F.col("count") > HOT_TERM_POSTINGS
    terms = postings.groupBy("term").agg(F.count("*").alias("count"), is_informative)
    terms = materialize(terms.filter(is_hot | F.col("telling")))
    n_informative, n_hot, n_pairs = terms.agg(
        F.count_if("telling"), F.count_if(is_hot), total(F.pow("count", 2), is_hot)
    ).first()
    prefiltered = apply_bloom_filter(
        postings, terms.filter("telling"), "term", n_informative
    )
    if n_pairs <= TILE_POSTINGS**2:
        return prefiltered, None
    terms = materialize(terms.filter(is_hot))
    hot_postings = join_skewed_lookup(
        postings, apply_join_hint(terms.filter("telling"), n_hot), "term", "semi"
    )
    return (
        join_skewed_lookup(prefiltered, apply_join_hint(terms, n_hot), "term", "anti"),
        hot_postings,
    )


def find_similar_pairs(
    vectors: DataFrame, threshold: float, sampled: bool = False
) -> DataFrame:
    """Return (left_id, right_id, similarity) for all pairs of ``vectors`` that reach ``threshold``.

    If ``sampled``, only pairs that share a key from :func:`post_samples` are found.
    """
    cold_postings, hot_postings = split_hot_terms(
        (post_samples if sampled else post)(vectors, threshold)
    )
    candidates = generate_candidate_pairs(cold_postings, threshold, tiled=False)
    if hot_postings is not None:
        candidates = candidates.union(generate_candidate_pairs(hot_postings, threshold))
    return verify_candidate_pairs(candidates, vectors, threshold)
