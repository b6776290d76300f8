"""Hash-based sharding with a fixed number of virtual slots.

Each record hashes permanently to one of a few thousand slots, and a small versioned map assigns slots to
shards. When the corpus or shard count changes, the map is rebalanced by byte size with minimal changes,
so only records in reassigned slots move. Records are processed entirely with built-in Spark functions;
only per-slot totals are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from saldoverk.llm.corpus import null_to_empty
from saldoverk.sinks.versions import VersionedFolder, replace_table

_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard mapping. `owners[slot]` is the shard the slot is assigned to."""

    version: int
    owners: tuple[int, ...]


def _look_up_by_slot(values: Sequence[int], slot_col: str) -> Column:
    return expr(f"array({', '.join(map(str, values))})")[col(slot_col)]


def read_slot_map(spark: SparkSession, folder: str) -> SlotMap | None:
    """Return the latest slot map in `folder`, or None if there is none."""
    versions = VersionedFolder(spark, folder).current()
    if not versions:
        return None
    rows = (
        spark.read.parquet(f"{versions[-1].path}/rows")
        .select("virtual_slot", "shard")
        .collect()
    )
    return SlotMap(versions[-1].number, tuple(shard for _, shard in sorted(rows)))


def _publish_slot_map(
    spark: SparkSession, folder: str, owners: tuple[int, ...]
) -> SlotMap:
    slots = spark.range(0, len(owners), numPartitions=1).select(
        col("id").cast("int").alias("virtual_slot")
    )
    replace_table(
        slots.withColumn("shard", _look_up_by_slot(owners, "virtual_slot")),
        folder,
        "slot-map",
    )
    return SlotMap(VersionedFolder(spark, folder).latest().number, owners)


def rebalance(
    owners: Sequence[int], slot_loads: Sequence[int], n_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Reassign slots until shard loads differ by at most `tolerance` times the mean, or no move reduces skew.

    Slots without a valid shard are assigned, largest first, to the least loaded shard. Those that are empty
    are assigned round-robin instead, since future records will fill them.
    """
    owners = list(owners)
    slots_by_shard: list[set[int]] = [set() for _ in range(n_shards)]
    shard_loads = [0] * n_shards

    def assign_slot(slot: int, shard: int) -> None:
        owners[slot] = shard
        slots_by_shard[shard].add(slot)
        shard_loads[shard] += slot_loads[slot]

    for slot in sorted(
        range(len(owners)),
        key=lambda slot: (not 0 <= owners[slot] < n_shards, -slot_loads[slot]),
    ):
        if 0 <= owners[slot] < n_shards:
            assign_slot(slot, owners[slot])
        else:
            assign_slot(
                slot,
                (
                    shard_loads.index(min(shard_loads))
                    if slot_loads[slot]
                    else slot % n_shards
                ),
            )

    def find_slot_to_move() -> int | None:
        for shard in sorted(range(n_shards), key=shard_loads.__getitem__, reverse=True):
            gap = shard_loads[shard] - min(shard_loads)
            candidates = [
                slot for slot in slots_by_shard[shard] if 0 < slot_loads[slot] < gap
            ]
            if candidates and gap > tolerance * sum(shard_loads) / n_shards:
                # Rank slots larger than half the gap last: they overshoot and force other slots to move back.
                return min(
                    candidates,
                    key=lambda slot: (
                        2 * slot_loads[slot] > gap,
                        abs(gap - 2 * slot_loads[slot]),
                        slot,
                    ),
                )
        return None

    while (slot := find_slot_to_move()) is not None:
        least_loaded_shard = shard_loads.index(min(shard_loads))
        slots_by_shard[owners[slot]].remove(slot)
        shard_loads[owners[slot]] -= slot_loads[slot]
        assign_slot(slot, least_loaded_shard)
    return tuple(owners)


def assign_shards(
    docs: DataFrame,
    map_folder: str,
    n_shards: int,
    n_slots: int = 4096,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `size`, `virtual_slot`, `shard`, `position` (contiguous from 0 within each shard) and `map_version`.

    The slot map in `map_folder` is rebalanced for `docs`, and a new version is published if it changed.
    `n_slots` is fixed by the first version; allow a few hundred per shard at the maximum expected shard count.

    A record's size is its UTF-8 byte length plus one for a separator, so null or empty text has size 1. Long
    texts are never split. The hash covers both ID and text, so duplicate texts and duplicate or null IDs are
    spread across slots. Exact duplicate rows share a slot and get consecutive positions. Empty input gives
    empty output. Other columns, including nulls, are preserved unless an output overwrites them.
    """
    if not 1 <= n_shards <= n_slots:
        raise ValueError("n_shards must be from 1 to n_slots")
    spark = docs.sparkSession
    slot_map = read_slot_map(spark, map_folder) or SlotMap(0, (_UNASSIGNED,) * n_slots)
    if len(slot_map.owners) != n_slots:
        raise ValueError(
            f"The map in {map_folder} has {len(slot_map.owners)} slots, not {n_slots}"
        )

    slot_expr = pmod(xxhash64("doc_id", "text"), lit(n_slots)).cast("int")
    with_slots = docs.withColumns(
        {
            "size": octet_length(null_to_empty()).cast("long") + 1,
            "virtual_slot": slot_expr,
        }
    )
    slot_loads = [0] * n_slots
    row_counts = [0] * n_slots
    for slot, load, count in (
        with_slots.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    ):
        slot_loads[slot], row_counts[slot] = load, count

    owners = rebalance(slot_map.owners, slot_loads, n_shards, tolerance)
    if owners != slot_map.owners:
        slot_map = _publish_slot_map(spark, map_folder, owners)

    # Slots are ordered within a shard, so rows can be numbered per slot without one task reading a whole shard.
    shard_row_counts = [0] * n_shards
    slot_offsets = []
    for shard, count in zip(owners, row_counts):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += count
    position_in_slot = (
        row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", xxhash64("text"))
        )
        - 1
    )
    return with_slots.withColumns(
        {
            "shard": _look_up_by_slot(owners, "virtual_slot"),
            "position": _look_up_by_slot(slot_offsets, "virtual_slot").cast("long")
            + position_in_slot,
            "map_version": lit(slot_map.version),
        }
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> DataFrame:
    """Publish the output of `assign_shards` as Parquet files, partitioned by shard and sorted by position."""
    sorted_docs = sharded_docs.repartitionByRange(
        "shard", "position"
    ).sortWithinPartitions("shard", "position")
    return replace_table(sorted_docs, folder, "shards", partition_by=["shard"])
