"""Exact deduplication behind a two-pass Bloom filter, in built-in functions alone.

The first pass enters every text's hash into a blocked, counting Bloom filter and keeps the bits
that were set more than once. In the second pass, a row with a bit that only it has set is
certainly unique and passes straight through. Only the others are shuffled and compared by
SHA-256, so a false positive costs time but never changes the result.

Texts are equal when they are identical after each run of ASCII white space has become one space.
A null text counts as empty. Of equal texts the row with the smallest ``doc_id`` stays; a null id
ranks last, and of rows that tie exactly one stays. An empty table gives an empty result.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksieve.llm.frames import PassthroughColumns, text_or_empty
from stocksieve.operators.joins import join_skewed_lookup
from stocksieve.operators.ordering import first_per_key
from stocksieve.session import materialize

# The most 64-bit words that the broadcast filter may have. It is selective up to about four
# repeated texts per word, and lets ever more rows through to the exact comparison beyond that.
MAX_FILTER_WORDS = 1 << 21

_ROWS_PER_WORD = 4
# A hash sets one bit in each of the four 16-bit lanes of one word.
_LANE_OFFSETS = range(0, 64, 16)
# Every fourth bit of the masks is summed on its own, which gives each bit a counter up to 15.
_COUNTER_BITS = 4
_COUNTER_LSB_MASK = 0x1111_1111_1111_1111
# Runs of white space other than a lone space, which needs no replacing.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _normalize_text() -> Column:
    return F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ")


def _filter_mask() -> Column:
    """The bits that the column ``hash`` sets, chosen by its highest bits."""
    bits = [
        f"shiftleft(1L, {lane} + int((hash >> {48 + lane // 4}) & 15))"
        for lane in _LANE_OFFSETS
    ]
    return F.expr(" | ".join(bits))


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)


def _agg_repeated_bits(phase: int) -> Column:
    """Aggregate: those of the bits ``phase``, ``phase`` + 4, ... that several masks set.

    Counters that may have run over answer with every bit, which errs on the safe side.
    """
    counters = F.try_sum(F.shiftright("mask", phase).bitwiseAND(_COUNTER_LSB_MASK))
    carries = [F.shiftright(counters, bit) for bit in range(1, _COUNTER_BITS)]
    twice = F.when(F.count("*") < 1 << _COUNTER_BITS, reduce(_bitwise_or, carries))
    return F.shiftleft(
        F.coalesce(twice, F.lit(-1)).bitwiseAND(_COUNTER_LSB_MASK), phase
    )


def split_by_counting_filter(
    hashed: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """The rows whose 64-bit ``hash`` certainly occurs once, and those whose hash may repeat.

    The counting filter grows with the rows and stays distributed. Only the words in which a
    repeat is possible are folded into at most ``max_words`` and broadcast.
    """
    n_words = 1 << (hashed.count() // _ROWS_PER_WORD).bit_length()
    n_folded = min(n_words, 1 << (max_words.bit_length() - 1))
    twice = reduce(
        _bitwise_or, map(_agg_repeated_bits, range(_COUNTER_BITS))
    ).bitwiseAND(F.bit_or("mask"))
    counted = (
        hashed.select(
            F.pmod("hash", n_words).alias("word"), _filter_mask().alias("mask")
        )
        .groupBy("word")
        .agg(twice.alias("twice"))
    )
    in_every_lane = [
        F.shiftright("twice", lane).bitwiseAND(0xFFFF) != 0 for lane in _LANE_OFFSETS
    ]
    repeats = materialize(
        counted.filter(reduce(and_, in_every_lane))
        .groupBy(F.pmod("word", n_folded).alias("word"))
        .agg(F.bit_or("twice").alias("twice"))
    )
    asking = hashed.withColumn("word", F.col("hash").bitwiseAND(n_folded - 1))
    probed = asking.join(F.broadcast(repeats), "word", "left")
    suspect = F.coalesce("twice", F.lit(0)).bitwiseAND(_filter_mask()) == _filter_mask()
    return probed.filter(~suspect).drop("word", "twice"), probed.filter(suspect).drop(
        "word", "twice"
    )


def flag_exact_duplicates(
    docs: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row. Texts are read once."""
    digests = materialize(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(_normalize_text(), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    unique, suspects = split_by_counting_filter(
        digests.withColumn("hash", F.xxhash64("digest")), max_words
    )
    standing = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    groups = suspects.groupBy("digest").agg(
        F.min(standing).alias("keeper"), F.count("*").alias("group_size")
    )
    alone = unique.withColumns(
        {"keeper": standing, "group_size": F.lit(1).cast("long")}
    )
    return alone.unionByName(join_skewed_lookup(suspects, groups, "digest")).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """The rows that stay, with all their columns unchanged, whatever those are named."""
    carried = PassthroughColumns(docs, doc_id=F.col("doc_id"), normal=_normalize_text())
    hashed = carried.rows.withColumn("hash", F.xxhash64("normal"))
    unique, suspects = split_by_counting_filter(hashed, max_words)
    compared = suspects.withColumn("digest", F.unhex(F.sha2("normal", 256))).drop(
        "normal"
    )
    keepers = first_per_key(compared, ["digest"], F.isnull("doc_id"), "doc_id")
    return carried.restore(unique).union(carried.restore(keepers))
