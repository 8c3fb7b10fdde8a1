"""Packing documents into few shards of a fixed capacity, equal texts together.

Groups of equal texts are sorted by size, largest first, and each enters the shard
with the least room that still takes it; a balanced tree of the shards' rooms finds
it.  Only groups that are large against a shard are packed one by one.  Small ones are
first bundled by hash, so the number of things to pack depends on the number of
shards alone and the packing is a short step between two distributed ones.

A null text has no bytes and equals the empty text.  A group larger than the capacity
gets a shard of its own.  Repeated rows stay together and get slots of their own; an
empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from cobbler.operators.sizing import broadcast_if_within
from cobbler.tables import read_table

GRAIN = 512               # a group above this part of a shard is packed by itself
SLOT_ROWS = 20_000        # rows that are numbered together


class Rooms:
    """The shards' remaining rooms in a balanced tree: sorted leaves that split when full, under one root."""

    LEAF = 256

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = [[]]

    def add(self, room: int, shard: int) -> None:
        k = min(bisect_left(self.leaves, (room, shard), key=lambda leaf: leaf[-1] if leaf else (room, shard)), len(self.leaves) - 1)
        insort(leaf := self.leaves[k], (room, shard))
        if len(leaf) > self.LEAF:
            self.leaves[k:k + 1] = [leaf[:self.LEAF // 2], leaf[self.LEAF // 2:]]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least room of at least `size`, the lowest shard if several."""
        k = bisect_left(self.leaves, (size, -1), key=lambda leaf: leaf[-1] if leaf else (size - 1, 0))
        if k == len(self.leaves):
            return None
        leaf = self.leaves[k]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if not leaf and len(self.leaves) > 1:
            del self.leaves[k]
        return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Shard of each item, numbered from 0 as they open."""
    rooms, shards, opened = Rooms(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = rooms.take(sizes[i])
        room, shards[i] = found or (max(capacity, sizes[i]), opened)
        opened += found is None
        rooms.add(room - sizes[i], shards[i])
    return shards


def least_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity at which best fit needs at most so many shards."""
    low, high = -(-sum(sizes) // shards), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if max(best_fit_decreasing(sizes, middle), default=0) < shards else (middle + 1, high)
    return low


def assign(docs: DataFrame, shards: int | None = None, capacity: int | None = None, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """`(key, size, text_crc32, shard, slot)` for every row.

    Give the shards' `capacity` in bytes, or their number: then the least capacity that
    so many shards need makes their sizes near equal.  Slots number a shard's rows from 0.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), (F.octet_length(value) + 1).cast("long").alias("size"), F.crc32(value).alias("text_crc32"),
                       F.xxhash64(value).alias("text_hash"))
    same_text = ["text_hash", "text_crc32"]
    total = rows.agg(F.sum("size")).first()[0] or 0
    units = GRAIN * (shards or max(1, -(-total // capacity)))

    def bundle(of: Column) -> Column:
        return F.pmod(of, F.lit(units))

    groups = rows.groupBy(*same_text).agg(F.sum("size").alias("size"))
    large = F.col("size") * units > total
    # At most `units` groups can be large, and there are as many bundles: the driver gets a bounded list.
    items = (groups.groupBy(F.when(large, F.col("text_hash")).alias("text_hash"), F.when(large, F.col("text_crc32")).alias("text_crc32"),
                            F.when(~large, bundle(F.col("text_hash"))).alias("bundle"))
             .agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "bundle", *same_text).collect())
    sizes = [r["size"] for r in items]
    packed = best_fit_decreasing(sizes, capacity or least_capacity(sizes, shards))
    spark = docs.sparkSession
    alone = spark.createDataFrame([(r.text_hash, r.text_crc32, s) for r, s in zip(items, packed) if r.bundle is None],
                                  "text_hash long, text_crc32 long, own_shard int")
    bundled = spark.createDataFrame([(r.bundle, s) for r, s in zip(items, packed) if r.bundle is not None], "bundle long, bundle_shard int")
    placed = (rows.join(broadcast_if_within(alone, units), same_text, "left")
              .withColumn("bundle", bundle(F.col("text_hash"))).join(broadcast_if_within(bundled, units), "bundle", "left")
              .select(key, "size", "text_crc32", "text_hash", F.coalesce("own_shard", "bundle_shard").alias("shard")))
    return number_slots(placed, key).select(key, "size", "text_crc32", "shard", "slot")


def number_slots(placed: DataFrame, key: str) -> DataFrame:
    """Add `slot`: a gapless number from 0 within each shard.

    Rows are numbered in parts of a shard, and each part starts where the one before ends.
    """
    parts = placed.count() // SLOT_ROWS + 1
    placed = placed.withColumn("part", F.pmod(F.xxhash64(key, "text_hash"), F.lit(parts)))
    ends = Window.partitionBy("shard").orderBy("part")
    starts = (placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
              .withColumn("start", F.sum("rows").over(ends) - F.col("rows")).drop("rows"))
    within = Window.partitionBy("shard", "part").orderBy(key, "text_hash")
    return (placed.withColumn("place", F.row_number().over(within)).join(broadcast_if_within(starts), ["shard", "part"])
            .withColumn("slot", F.col("start") + F.col("place") - 1))


def write_shards(docs: DataFrame, assigned: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Write `docs` as Parquet under `folder`, one `shard=N` folder each, rows in slot order.

    Every row is written once, those with a null id and repeated rows too: they are told
    apart by counting rows equal in id and text.  Own columns called shard or slot give way.
    """
    names = ["row_id", "row_text", "row_copy"]
    name = lambda rows, crc32: (rows.withColumns({"row_id": F.col(key), "row_text": crc32})
                                .withColumn("row_copy", F.row_number().over(Window.partitionBy("row_id", "row_text").orderBy("row_text"))))
    rows = name(docs.drop("shard", "slot"), F.crc32(F.coalesce(F.col(text), F.lit("")))).alias("rows")
    places = name(assigned, F.col("text_crc32")).select(*names, "shard", "slot").alias("places")
    (rows.join(places, [F.col(f"rows.{c}").eqNullSafe(F.col(f"places.{c}")) for c in names]).select("rows.*", "shard", "slot").drop(*names)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder))


def sharding_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of near equal size, equal texts together."""
    assigned = assign(read_table(spark, tables, "documents"), shards=8)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))
