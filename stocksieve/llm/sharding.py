"""Build evenly sized shards from fixed virtual slots, using only built-in Spark functions.

Each document is hashed into one of thousands of virtual slots. Spark sums the bytes per slot, and
a small versioned map assigns slots to shards. Rebalancing updates that map, so it moves few slots
and leaves all other documents in place.

Documents are hashed by text, so duplicates share a shard. Only a text whose copies together exceed
the mean shard size is salted (``scattered``): its rows are hashed by ``doc_id`` as well.
"""

import heapq
import json
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.llm.frames import (
    PassthroughColumns,
    add_group_row_number,
    text_or_empty,
)
from stocksieve.session import materialize
from stocksieve.sources import files

N_SLOTS = 8192
# Bytes per record in addition to its text.
RECORD_OVERHEAD = 16
# Skip rebalancing while no shard deviates from the mean size by more than this fraction.
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """``shards`` maps each virtual slot to its shard; ``scattered`` lists the salted text hashes."""

    version: int
    n_shards: int
    shards: list[int]
    scattered: list[int]


def _slot_map_versions(spark: SparkSession, folder: str) -> files.VersionedDocument:
    return files.VersionedDocument(spark, f"{folder}/_slot_maps")


def read_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version (the latest by default), or return None if the folder has no map."""
    versions = _slot_map_versions(spark, folder)
    version = version or versions.latest()
    return SlotMap(**versions.read(version)) if version else None


def rebalance_slots(
    shards: Sequence[int],
    loads: Sequence[int],
    n_shards: int,
    tolerance: float = TOLERANCE,
) -> list[int]:
    """Rebalance slots across shards with few moves, given the bytes per slot in ``loads``.

    Nothing moves while every shard is within ``tolerance`` of the mean size. Otherwise each shard
    keeps the slots that fit within the mean, largest first. The remaining slots, and those with
    no valid shard, are greedily assigned to the least-loaded shard. Empty slots are assigned
    round-robin so that future documents are also spread evenly.
    """
    mean = sum(loads) / n_shards
    shard_sizes = Counter()
    for shard, load in zip(shards, loads, strict=True):
        shard_sizes[shard] += load
    shard_ids_match = sorted(shard_sizes) == list(range(n_shards))
    if shard_ids_match and all(
        abs(size - mean) <= tolerance * mean for size in shard_sizes.values()
    ):
        return list(shards)

    assignments = [slot % n_shards for slot in range(len(loads))]
    totals = [0] * n_shards
    unassigned = []
    for slot in sorted(
        filter(loads.__getitem__, range(len(loads))), key=lambda i: -loads[i]
    ):
        shard, load = shards[slot], loads[slot]
        if 0 <= shard < n_shards and (
            not totals[shard] or totals[shard] + load <= mean
        ):
            assignments[slot], totals[shard] = shard, totals[shard] + load
        else:
            unassigned.append(slot)
    shard_heap = sorted((total, shard) for shard, total in enumerate(totals))
    for slot in unassigned:
        total, assignments[slot] = shard_heap[0]
        heapq.heapreplace(shard_heap, (total + loads[slot], assignments[slot]))
    return assignments


def _size_and_hash_columns() -> dict[str, Column]:
    text_hash = F.xxhash64(text_or_empty())
    return {
        "size": F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD,
        "text_hash": text_hash,
        "row_hash": F.xxhash64(text_hash, "doc_id"),
    }


def _virtual_slot(n_slots: int, salted_keys: Sequence[int]) -> Column:
    salted_hash = F.when(F.col("text_hash").isin(salted_keys), F.col("row_hash"))
    return F.pmod(F.coalesce(salted_hash, "text_hash"), n_slots).cast("int")


def _join_slot_map(df: DataFrame, slot_map: SlotMap) -> DataFrame:
    # Encode the map as JSON so it is a single literal in the query plan, regardless of slot count.
    shards = F.from_json(F.lit(json.dumps(slot_map.shards)), "array<int>")
    single_row = df.sparkSession.range(0, 1, numPartitions=1)
    lookup = single_row.select(F.posexplode(shards).alias("virtual_slot", "shard"))
    slot = _virtual_slot(len(slot_map.shards), slot_map.scattered)
    return df.withColumn("virtual_slot", slot).join(F.broadcast(lookup), "virtual_slot")


def _update_slot_map(
    doc_stats: DataFrame, folder: str, n_shards: int, n_slots: int
) -> SlotMap:
    spark = doc_stats.sparkSession
    previous = read_slot_map(spark, folder) or SlotMap(0, 0, [-1] * n_slots, [])
    n_slots = len(previous.shards)
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"The number of shards must be between 1 and {n_slots}")
    (n_bytes,) = doc_stats.agg(F.sum("size")).first()
    # Safe to collect: fewer than n_shards texts can each exceed the mean shard size.
    hot_keys = doc_stats.groupBy("text_hash").agg(F.sum("size").alias("size"))
    hot_keys = hot_keys.filter(F.col("size") > (n_bytes or 0) / n_shards).collect()
    salted_keys = sorted({*previous.scattered, *(row.text_hash for row in hot_keys)})
    loads = dict(
        doc_stats.groupBy(_virtual_slot(n_slots, salted_keys)).sum("size").collect()
    )
    shards = rebalance_slots(
        previous.shards, [loads.get(slot, 0) for slot in range(n_slots)], n_shards
    )
    updated = SlotMap(previous.version, n_shards, shards, salted_keys)
    if updated != previous:
        updated = replace(updated, version=previous.version + 1)
        _slot_map_versions(spark, folder).publish(updated.version, asdict(updated))
    return updated


def _compute_sizes_and_hashes(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select(
            *[column.alias(name) for name, column in _size_and_hash_columns().items()]
        )
    )


def rebalance(
    docs: DataFrame, folder: str, n_shards: int, n_slots: int = N_SLOTS
) -> SlotMap:
    """Rebalance the map in ``folder`` for ``docs`` and ``n_shards``, saving changes as a new version.

    ``n_slots`` only applies when the folder's first map is created.
    """
    return _update_slot_map(_compute_sizes_and_hashes(docs), folder, n_shards, n_slots)


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace ``virtual_slot`` and ``shard`` without a shuffle."""
    passthrough = PassthroughColumns(docs, **_size_and_hash_columns())
    return passthrough.restore(
        _join_slot_map(passthrough.rows, slot_map), "virtual_slot", "shard"
    )


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, n_slots: int = N_SLOTS
) -> DataFrame:
    """Rebalance, write Parquet partitioned by shard under ``folder``, and read it back.

    Adds or replaces ``size``, ``virtual_slot``, ``map_version``, ``position`` (contiguous from 0 in
    each shard) and ``shard``. Null text counts as zero bytes and stays null. Every row is written,
    including those with duplicate or null ids. Documents are never split, so one larger than the
    mean shard size produces an oversized shard. Empty input produces a slot map but no shards.
    """
    doc_stats = _compute_sizes_and_hashes(docs)
    slot_map = _update_slot_map(doc_stats, folder, n_shards, n_slots)
    passthrough = PassthroughColumns(
        docs, **_size_and_hash_columns(), map_version=F.lit(slot_map.version)
    )
    sharded_docs = _join_slot_map(passthrough.rows, slot_map)
    sharded_stats = _join_slot_map(doc_stats, slot_map)
    numbered = add_group_row_number(
        sharded_docs, "shard", ["row_hash"], "position", 1 / n_shards, sharded_stats
    )
    df = passthrough.restore(
        numbered, "size", "virtual_slot", "map_version", "position", "shard"
    )
    path = f"{folder}/shards-{slot_map.version:06d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))
