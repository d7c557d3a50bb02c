"""Interleave sources by target weight using proportionate-fair (Pfair) scheduling.

Each source is shuffled by a seeded hash and split into blocks of documents. For a source with
share w, block j is released at slot floor(j / w) and has the deadline ceil((j + 1) / w). Each slot
is assigned to the released block with the earliest deadline (Baruah et al., 1996), so after any t
slots a source deviates from w * t by less than one block.

With integer weights, the schedule repeats every sum(weights) slots. One period is precomputed as
a small lookup table, and a document's slot is derived from that table and its rank in its source.
"""

import heapq
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksieve.llm.frames import (
    PassthroughColumns,
    add_group_row_number,
    get_shuffle_partitions,
    text_or_empty,
)
from stocksieve.operators.joins import join_skewed_lookup, constant_rows

# Integer weight per source. The None key covers null and all unlisted sources.
Weights = Mapping[str | None, int]

BLOCK_SIZE = 8
# Maximum sum of the weights, which bounds the size of the broadcast table.
MAX_PERIOD = 1 << 16


class TemperedWeights(dict[str | None, int]):
    """Weights that control only the mix order; per-source quotas control document selection."""

    def __init__(self, parts: Weights, exponent: float):
        super().__init__(parts)
        self.exponent = exponent


def tempered_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    least_share: float = 0.001,
    block_size: int = BLOCK_SIZE,
) -> TemperedWeights:
    """Compute weights that downsample sources above the mean size and use the others in full.

    A source of r times the mean size has a quota of r ** ``exponent`` times the mean, rounded up
    to whole blocks. Null and sources with less than ``least_share`` of the rows are pooled under
    the None key, weighted by the sum of their quotas, so pooling never changes the selection.

    Above ``MAX_PERIOD`` blocks, weights are scaled to fit one period and rounded up. This also
    affects only the order: a source may reach its quota early and leave its later slots empty.
    """
    weight_key = F.when(F.col("size") >= least_share * F.col("total"), F.col("source"))
    quotas = (
        _compute_quotas(docs, exponent, block_size)
        .groupBy(weight_key)
        .sum("quota")
        .collect()
    )
    block_counts = {source: math.ceil(quota / block_size) for source, quota in quotas}
    n_periods = math.ceil(sum(block_counts.values()) / MAX_PERIOD)
    if n_periods > 1:
        # Leave headroom in the period for rounding up, which adds less than 1 to each weight.
        n_periods = math.ceil(
            sum(block_counts.values()) / max(MAX_PERIOD - len(block_counts), 1)
        )
    weights = {
        source: math.ceil(n_blocks / n_periods)
        for source, n_blocks in block_counts.items()
    }
    return TemperedWeights(weights, exponent)


def schedule_period(weights: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each weight within one period. Ties go to the lower index."""
    period = sum(weights)
    slots = [[] for _ in weights]
    pending = [(0, stream) for stream, weight in enumerate(weights) if weight]
    released = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, stream = heapq.heappop(pending)
            deadline = -(-(len(slots[stream]) + 1) * period // weights[stream])
            heapq.heappush(released, (deadline, stream))
        _, stream = heapq.heappop(released)
        slots[stream].append(slot)
        heapq.heappush(
            pending, (len(slots[stream]) * period // weights[stream], stream)
        )
    return slots


def schedule(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in the mix, once per epoch.

    Adds or replaces ``target_share``, ``epoch``, ``block`` (within the source), the block's
    ``release``, ``deadline`` and assigned ``slot``, and the document's ``position``. The mix ends
    at the first slot whose source has been read ``epochs`` times. Remaining documents and sources
    with no weight are returned with a null slot and position. A source's last block may be
    partial, which leaves a gap in the positions.

    With :func:`tempered_weights`, each source contributes ``epochs`` times its quota instead.
    Pooled sources use their pool's share and blocks, and their over-quota rows have a null block.

    Weights with no documents are ignored. Duplicate rows and rows with duplicate or null ids are
    separate documents, with text (if present) as the only tiebreaker. Empty input gives empty
    output.
    """
    passthrough, df = _build_schedule(docs, weights, block_size, epochs, seed)
    output_columns = (
        "target_share",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
    )
    return passthrough.restore(df, *output_columns)


def mix(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the scheduled documents in :func:`schedule` order, with their columns unchanged."""
    passthrough, df = _build_schedule(docs, weights, block_size, epochs, seed)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    # Few slots are empty, so range partition bounds are known without a sampling pass over the text.
    partition_id = _integer_divide(F.col("slot") * n_partitions, F.col("n_slots")).cast(
        "int"
    )
    scheduled = df.filter(F.isnotnull("slot")).repartitionById(
        n_partitions, partition_id
    )
    return passthrough.restore(scheduled.sortWithinPartitions("position"))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _get_block_slot(block: int, phases: Sequence[int], period: int) -> int:
    period_index, phase_index = divmod(block, len(phases))
    return period_index * period + phases[phase_index]


def _compute_quotas(docs: DataFrame, exponent: float, block_size: int) -> DataFrame:
    """Return each source's ``size`` and ``quota`` in documents, and the ``total`` of all sizes."""
    source = F.col("source").cast("string")
    size = F.col("size")
    mean = F.col("mean")
    sizes = docs.groupBy(source.alias("source")).agg(F.count("*").alias("size"))
    global_stats = sizes.agg(F.sum(size).alias("total"), F.avg(size).alias("mean"))
    quota = F.least(
        size, F.ceil(mean * (size / mean) ** exponent / block_size) * block_size
    )
    return (
        sizes.crossJoin(F.broadcast(global_stats))
        .withColumn("quota", quota)
        .drop("mean")
    )


def _read(df: DataFrame, group_column: str, epochs: int) -> DataFrame:
    """Add each row's ``rank`` within its shuffled group and repeat the row once per ``epoch``."""
    df = add_group_row_number(df, group_column, ["draw", "tie"], "rank")
    return df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))


def _rank_pooled_documents(
    df: DataFrame, quotas: DataFrame, epochs: int, seed: int
) -> DataFrame:
    """Like :func:`_read`, but ``rank`` continues across epochs and is null past a source's quota.

    Each source's documents are spaced evenly across the pool. A seeded fractional offset staggers
    the sources; otherwise all single-document sources would get the same ``due`` value.
    """
    df = df.withColumn("member", F.to_json(F.struct("source")))
    df = join_skewed_lookup(
        _read(df, "member", epochs), quotas, "source", nulls_match=True
    )
    source_rank = F.col("epoch") * F.col("size") + F.col("rank")
    total_quota = F.col("quota") * epochs
    jitter = F.xxhash64(F.lit(seed), "member") / 2.0**64 + 0.5
    due = F.when(
        source_rank < total_quota,
        (((source_rank + jitter) / total_quota - 0.5) * 2.0**64).cast("long"),
    )
    df = df.withColumn("due", due).drop("rank")
    selected = add_group_row_number(
        df.filter(F.isnotnull("due")), "stream", ["due", "member"], "rank"
    )
    return selected.unionByName(df.filter(F.isnull("due")), allowMissingColumns=True)


def _build_schedule(
    docs: DataFrame, weights: Weights, block_size: int, epochs: int, seed: int
) -> tuple[PassthroughColumns, DataFrame]:
    if min(weights.values(), default=0) < 0 or sum(weights.values()) > MAX_PERIOD:
        raise ValueError(
            f"Weights must be whole numbers from 0 whose sum is at most {MAX_PERIOD}"
        )

    def join_lookup(
        df: DataFrame, join_keys: list[str], columns: str, entries: list[tuple]
    ) -> DataFrame:
        lookup = constant_rows(df.sparkSession, columns, entries)
        return df.join(F.broadcast(lookup), join_keys, "left")

    sources = [None, *sorted(name for name in weights if name is not None)]
    passthrough = PassthroughColumns(
        docs,
        source=F.col("source").cast("string"),
        draw=F.xxhash64(F.lit(seed), "doc_id"),
        tie=F.xxhash64(text_or_empty()) if "text" in docs.columns else F.col("doc_id"),
    )

    def add_stream_id(df: DataFrame) -> DataFrame:
        df = join_lookup(df, ["source"], "stream, source", list(enumerate(sources)))
        return df.withColumn("stream", F.coalesce("stream", F.lit(0)))

    df = add_stream_id(passthrough.rows)
    sizes = dict(df.groupBy("stream").count().collect())

    streams = range(len(sources))
    stream_weights = [
        weights.get(sources[stream], 0) if stream in sizes else 0 for stream in streams
    ]
    n_blocks = [math.ceil(sizes.get(stream, 0) / block_size) for stream in streams]
    period = sum(stream_weights)
    phases = schedule_period(stream_weights)
    is_tempered = isinstance(weights, TemperedWeights)
    if is_tempered:
        quotas = _compute_quotas(docs, weights.exponent, block_size)
        stream_quotas = dict(
            add_stream_id(quotas).groupBy("stream").sum("quota").collect()
        )
        limits = [
            math.ceil(stream_quotas.get(stream, 0) / block_size) * epochs
            for stream in streams
        ]
        last_slots = [
            _get_block_slot(limits[i] - 1, phases[i], period)
            for i in streams
            if stream_weights[i]
        ]
        n_slots = max(last_slots, default=-1) + 1
    else:
        limits = [n * epochs for n in n_blocks]
        end_slots = [
            _get_block_slot(limits[i], phases[i], period)
            for i in streams
            if stream_weights[i]
        ]
        n_slots = min(end_slots, default=0)

    block_offset = F.col("epoch") * F.col("n_blocks")
    if is_tempered and 0 in sizes:
        is_pooled = F.col("stream") == 0
        pooled_docs = _rank_pooled_documents(df.filter(is_pooled), quotas, epochs, seed)
        df = _read(df.filter(~is_pooled), "stream", epochs)
        df = df.unionByName(pooled_docs.select(df.columns))
        block_offset = F.when(is_pooled, 0).otherwise(block_offset)
    else:
        df = _read(df, "stream", epochs)

    weight = F.nullifzero("weight")
    block = block_offset + _integer_divide(F.col("rank"), block_size)
    stream_rows = list(zip(streams, stream_weights, n_blocks, limits, strict=True))
    df = join_lookup(df, ["stream"], "stream, weight, n_blocks, limit", stream_rows)
    df = df.withColumns({"block": block, "turn": block % weight})
    phase_rows = [
        (stream, *entry)
        for stream in streams
        for entry in enumerate(phases[stream] or [0])
    ]
    df = join_lookup(df, ["stream", "turn"], "stream, turn, phase", phase_rows)

    slot = _integer_divide(F.col("block"), weight) * period + F.col("phase")
    is_scheduled = (F.col("block") < F.col("limit")) & (slot < n_slots)
    schedule_columns = {
        "target_share": F.col("weight") / max(period, 1),
        "release": _integer_divide(F.col("block") * period, weight),
        "deadline": _integer_divide((F.col("block") + 1) * period + weight - 1, weight),
        "slot": F.when(is_scheduled, slot),
        "position": F.when(
            is_scheduled, slot * block_size + F.col("rank") % block_size
        ),
        "n_slots": F.lit(max(n_slots, 1)),
    }
    return passthrough, df.withColumns(schedule_columns)
