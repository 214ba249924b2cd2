"""Shard documents using a fixed number of virtual slots.

Each record is hashed to one of a few thousand slots, and a small map assigns each slot to a shard.
Rebalancing updates the map, so only records in reassigned slots change shard.
"""

import heapq
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    when,
    xxhash64,
)

from reelfactor.llm.corpus import materialise, text_or_empty
from reelfactor.sources.versions import VersionedDirectory, publish_table

N_SLOTS = 4096


@dataclass(frozen=True)
class ShardMap:
    """Slot-to-shard mapping. Records in skewed slots (``spread``) are salted by ``doc_id``."""

    n_shards: int
    shards: list[int]
    spread: list[int]

    def slot(self, text_hash: Column) -> Column:
        """Return a record's slot. Identical texts share a slot unless it is salted for skew."""
        n_slots = lit(len(self.shards))
        base_slot = pmod(text_hash, n_slots)
        salted_slot = pmod(xxhash64(text_hash, "doc_id"), n_slots)
        return (
            when(base_slot.isin(self.spread), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def shard(self, slot: Column) -> Column:
        """Look up the shard assigned to a slot."""
        lookup = split(lit(",".join(map(str, self.shards))), ",")
        return get(lookup.cast("array<int>"), slot)


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    map_dir: str,
    n_slots: int = N_SLOTS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Assign each document to a shard, balancing the shards by size in bytes.

    Creates or rebalances the map in ``map_dir`` and writes a new version if it changed. ``n_slots``
    applies only to a new map. Slots move only while a shard's relative deviation from the target
    size exceeds ``tolerance``.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus a newline),
    ``text_crc32``, ``virtual_slot``, ``shard``, and ``position`` (consecutive from 0 within each
    shard). Null text is treated as empty. Null ids and duplicate rows get no special handling,
    other columns are ignored, and empty input returns no rows.
    """
    records = materialise(_measure_documents(docs))
    shard_map = _update_shard_map(records, n_shards, map_dir, n_slots, tolerance)
    sharded = records.withColumn("virtual_slot", shard_map.slot(col("text_hash")))
    sharded = sharded.withColumn("shard", shard_map.shard(col("virtual_slot")))
    positioned = _with_shard_position(
        sharded, max(1, len(shard_map.shards) // n_shards)
    )
    return positioned.select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", "position"
    )


def write_shards(docs: DataFrame, shard_map: ShardMap, output_dir: str) -> DataFrame:
    """Publish the documents partitioned by ``shard``, overwriting any column of that name."""
    shard = shard_map.shard(shard_map.slot(xxhash64(text_or_empty())))
    sharded = docs.withColumn("shard", shard).hint("rebalance", "shard")
    return publish_table(sharded, output_dir, ["shard"], n_shards=shard_map.n_shards)


def read_shard_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> ShardMap | None:
    """Read the given shard map version (default: latest). Return None if it doesn't exist."""
    versions = VersionedDirectory(spark, map_dir)
    entry = versions.latest() if version is None else versions.get(version)
    return ShardMap(**entry.details) if entry else None


def rebalance_slots(
    shards: list[int], sizes: list[int], n_shards: int, tolerance: float
) -> list[int]:
    """Greedily rebalance shards by size in bytes and return the new shard of each slot.

    Slots without a valid shard are assigned to the least loaded shard, largest first. Slots then
    move from the most to the least loaded shard until both are within tolerance or no move helps.
    """
    shard_slots = [set() for _ in range(n_shards)]
    unassigned = []
    for slot, shard in enumerate(shards):
        if 0 <= shard < n_shards:
            shard_slots[shard].add(slot)
        else:
            unassigned.append(slot)
    loads = [sum(sizes[slot] for slot in slots) for slots in shard_slots]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
        if sizes[slot]:
            shard = load_heap[0][1]
            loads[shard] += sizes[slot]
            heapq.heapreplace(load_heap, (loads[shard], shard))
        else:
            shard = slot % n_shards
        shard_slots[shard].add(slot)

    target_size = sum(sizes) / n_shards
    while (
        max(max(loads) - target_size, target_size - min(loads))
        > tolerance * target_size
    ):
        src, dst = loads.index(max(loads)), loads.index(min(loads))
        candidates = [
            slot
            for slot in shard_slots[src]
            if 0 < sizes[slot] < loads[src] - loads[dst]
        ]
        if not candidates:
            break
        bytes_to_move = min(loads[src] - target_size, target_size - loads[dst])
        _, slot = min((abs(sizes[slot] - bytes_to_move), slot) for slot in candidates)
        shard_slots[src].remove(slot)
        shard_slots[dst].add(slot)
        loads[src] -= sizes[slot]
        loads[dst] += sizes[slot]

    slot_to_shard = {
        slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
    }
    return [slot_to_shard[slot] for slot in range(len(shards))]


def _measure_documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _update_shard_map(
    records: DataFrame, n_shards: int, map_dir: str, n_slots: int, tolerance: float
) -> ShardMap:
    current = read_shard_map(records.sparkSession, map_dir)
    draft = current or ShardMap(n_shards, [-1] * n_slots, [])
    if not 0 < n_shards <= len(draft.shards):
        raise ValueError(
            f"n_shards must be between 1 and the {len(draft.shards)} slots"
        )

    sizes = _slot_sizes(records, draft)
    target_size = sum(sizes) / n_shards
    skewed_slots = {slot for slot, size in enumerate(sizes) if size > target_size}
    if not skewed_slots <= set(draft.spread):
        draft = replace(draft, spread=sorted(skewed_slots.union(draft.spread)))
        sizes = _slot_sizes(records, draft)

    updated = ShardMap(
        n_shards,
        rebalance_slots(draft.shards, sizes, n_shards, tolerance),
        draft.spread,
    )
    if updated != current:
        VersionedDirectory(records.sparkSession, map_dir).record(**asdict(updated))
    return updated


def _slot_sizes(records: DataFrame, shard_map: ShardMap) -> list[int]:
    totals = dict(
        records.groupBy(shard_map.slot(col("text_hash"))).sum("size").collect()
    )
    return [totals.get(slot, 0) for slot in range(len(shard_map.shards))]


def _with_shard_position(sharded: DataFrame, n_buckets: int) -> DataFrame:
    """Number each shard's rows by hash bucket (``lane``), so that no task sorts a whole shard.

    The total bucket count never exceeds the slot count, which bounds the broadcast size.
    """
    bucketed = sharded.withColumn(
        "lane", pmod(xxhash64("doc_id", "text_hash"), lit(n_buckets))
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    offsets = (
        bucketed.groupBy("shard", "lane")
        .count()
        .withColumn("start", running_total - col("count"))
    )
    bucket_window = Window.partitionBy("shard", "lane").orderBy("doc_id", "text_hash")
    position = col("start") + row_number().over(bucket_window) - 1
    return bucketed.join(broadcast(offsets), ["shard", "lane"]).withColumn(
        "position", position
    )
