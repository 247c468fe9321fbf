"""Balanced shards through a fixed number of virtual slots.

Records are hashed into slots once and for all.  A small table maps slots to
shards; it is stored by version, and rebalancing edits as few of its rows as
it can, so most records stay where they are.  Only the slots' sizes (one row
per slot, SLOTS at most) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 8192
#: Shards that differ from an equal share by no more than this part of it are even.
EVEN = 0.005


def slot_of(*columns: str) -> Column:
    """The virtual slot of a record; hashing id and content spreads a repeated or missing id."""
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot that has any."""
    rows = records.groupBy(slot).agg(F.sum(size).alias("bytes"), F.count("*").alias("n")).collect()
    return {r[slot]: (r["bytes"], r["n"]) for r in rows}


def first_map(shards: int) -> dict[int, int]:
    """Version 0: slots dealt out in turn, before any size is known."""
    return {slot: slot % shards for slot in range(SLOTS)}


def rebalance(slots: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map whose shards hold nearly equal bytes.

    A map that is even already stays as it is.  Otherwise each slot stays where it
    is if its shard then has an equal share at most, or nothing else; the others go
    to the emptiest shards, the largest first.  Shards may be added this way: new
    ones start empty.
    """
    # Slots above an equal share of the rest fill shards of their own.
    rest, free = sum(sizes.values()), shards
    alone: set[int] = set()
    for slot in sorted(sizes, key=lambda x: (-sizes[x], x)):
        if free == 1 or sizes[slot] * free <= rest:
            break
        rest, free = rest - sizes[slot], free - 1
        alone.add(slot)
    share = -(-rest // free)

    def is_even(map_of_slots: dict[int, int]) -> bool:
        load, full = [0] * shards, {map_of_slots[slot]: sizes[slot] for slot in alone if slot in map_of_slots}
        for slot, shard in map_of_slots.items():
            load[shard] += sizes.get(slot, 0)
        return len(full) == len(alone) and all(abs(x - full.get(k, share)) <= EVEN * share for k, x in enumerate(load))

    if max(slots.values(), default=0) < shards and is_even(slots):
        return dict(slots)
    edited, load, moved = dict(slots), [0] * shards, []
    for slot in sorted(slots, key=lambda x: (x not in alone, x)):
        size, shard = sizes.get(slot, 0), slots[slot]
        if shard >= shards or (load[shard] and load[shard] + size > share):
            moved.append(slot)
        else:
            load[shard] += size
    for slot in sorted(moved, key=lambda x: (-sizes.get(x, 0), x)):
        edited[slot] = min(range(shards), key=load.__getitem__)
        load[edited[slot]] += sizes.get(slot, 0)
    if is_even(edited):
        return edited
    # Few, uneven slots: more of them move, as all are placed from the largest down.
    edited, load = dict(slots), [0] * shards
    for slot, shard in sorted(slots.items(), key=lambda x: (-sizes.get(x[0], 0), x[0])):
        size = sizes.get(slot, 0)
        if shard >= shards or (load[shard] and load[shard] + size > share):
            shard = edited[slot] = min(range(shards), key=load.__getitem__)
        load[shard] += size
    return edited


def save_map(spark: SparkSession, folder: str, version: int, slots: dict[int, int]) -> None:
    """Store a version of the map; a version that exists is never overwritten."""
    rows = spark.createDataFrame(sorted(slots.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("error").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """A stored version of the map: virtual_slot, shard."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def place(records: DataFrame, slots: DataFrame, counts: dict[int, int], order: list[str]) -> DataFrame:
    """Add each record's shard and its gapless position there, from 0.

    ``counts`` has the rows of each slot.  Rows are numbered within their slot,
    and a slot's first position follows from the slots before it, so no task
    ever holds a whole shard.
    """
    spark = records.sparkSession
    first: dict[int, int] = {}
    taken: dict[int, int] = {}
    for row in sorted(slots.collect()):
        first[row["virtual_slot"]] = taken.get(row["shard"], 0)
        taken[row["shard"]] = first[row["virtual_slot"]] + counts.get(row["virtual_slot"], 0)
    starts = spark.createDataFrame(list(first.items()), "virtual_slot int, first_position long")
    numbered = records.withColumn("in_slot", F.expr(
        f"row_number() over (partition by virtual_slot order by {', '.join(order)})"
    ))
    return (
        numbered.join(F.broadcast(slots), "virtual_slot").join(F.broadcast(starts), "virtual_slot")
        .withColumn("position", F.col("first_position") + F.col("in_slot") - 1)
        .drop("in_slot", "first_position")
    )
