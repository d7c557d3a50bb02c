"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.session import materialize

# Tables with a few fixed-width columns stay below about 100 MB at this row count.
BROADCAST_ROWS = 2_000_000

_ANCHOR_LENGTHS = (1, 2, 4, 8, 16)
_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4


def join_skewed_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have skewed join keys, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come
    directly from a shuffle. A lookup just grouped by the join key would reuse that shuffle and
    prevent the split. Joining with ``<=>`` forces a new shuffle on both sides.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    if not nulls_match:
        lookup = lookup.filter(reduce(and_, map(F.isnotnull, key_aliases)))
    condition = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def flag_members(
    rows: DataFrame, members: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the row's key is in ``members``."""
    member_keys = members.select(on).distinct().withColumn(flag_col, F.lit(True))
    return join_skewed_lookup(rows, member_keys, on).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def constant_rows(
    spark: SparkSession, columns: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame of literals, such as report rows required even at a zero count."""
    column_values = zip(*rows, strict=True)
    return spark.createDataFrame(
        pa.table(list(map(list, column_values)), names=columns.split(", "))
    )


def fits_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= BROADCAST_ROWS


def apply_join_hint(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if the narrow ``lookup`` is small enough, else a sort-merge join."""
    return F.broadcast(lookup) if fits_broadcast(n_rows) else lookup.hint("merge")


def flag_bloom_matches(
    rows: DataFrame, members: DataFrame, on: str, n_keys: int, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, marking rows that match a Bloom filter of the ``n_keys`` member keys.

    Does not shuffle ``rows``. False positives are possible, but false negatives are not. The
    filter size is capped, so it becomes ineffective at about 100 million keys.
    """
    key_hash = F.xxhash64(on)
    word_index = F.pmod(
        F.shiftright(key_hash, 12), min(n_keys // _KEYS_PER_WORD + 1, _FILTER_WORDS)
    )
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), hash_bits.bitwiseAND(63).cast("int")
        )
        for hash_bits in (key_hash, F.shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = materialize(
        members.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return (
        rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(flag_col, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def apply_bloom_filter(
    rows: DataFrame, members: DataFrame, on: str, n_keys: int
) -> DataFrame:
    """Keep only the rows flagged by :func:`flag_bloom_matches` to reduce shuffle volume."""
    return (
        flag_bloom_matches(rows, members, on, n_keys, "_likely")
        .filter("_likely")
        .drop("_likely")
    )


def join_on_substring(
    patterns: DataFrame, pattern: str, texts: DataFrame, text: str
) -> DataFrame:
    """Return all pairs where column ``text`` contains the non-empty ``pattern`` as a substring.

    Runs as an equi-join. Each text is indexed by its character n-grams of length 1, 2, 4, 8 and
    16. Each pattern joins on its longest prefix of one of those lengths, and the resulting
    candidates are checked for a full literal match.
    """
    lengths = F.lit(list(_ANCHOR_LENGTHS))
    prefix_length = F.array_max(
        F.filter(lengths, lambda length: length <= F.length(pattern))
    )
    keyed_patterns = patterns.withColumn("_anchor", F.left(pattern, prefix_length))

    starts = F.sequence(F.lit(1), F.length(text) - F.col("_length") + 1)
    substrings = F.transform(starts, lambda start: F.substr(text, start, "_length"))
    ngram_index = (
        texts.withColumn("_length", F.explode(lengths))
        .filter(F.col("_length") <= F.length(text))
        .withColumn("_anchor", F.explode(F.array_distinct(substrings)))
    )
    return (
        keyed_patterns.join(ngram_index.hint("merge"), "_anchor")
        .filter(F.contains(text, pattern))
        .drop("_anchor", "_length")
    )
