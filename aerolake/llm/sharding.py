"""Dividing a corpus into shards of near equal size through fixed virtual slots.

A record's slot depends on its id alone and never changes. Thousands of slots
are dealt to the shards by the bytes they hold, and the map from slot to shard
is a small versioned table. To rebalance, only that map is edited: records
move with their slot, and most stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

SLOTS = 8192
# A record's share of the index beside its text.
RECORD_OVERHEAD = 8
MAP_SCHEMA = "version int, slot int, shard int, bytes long"


def sized_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and virtual ``vslot`` of every row.

    ``size`` is the UTF-8 length of the text plus ``RECORD_OVERHEAD``. A null
    text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("vslot", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_crc32"))),
                                 F.lit(slots)).cast("int"))


def bytes_per_slot(records: DataFrame) -> dict[int, int]:
    """Bytes in each slot that holds any; at most one entry per virtual slot."""
    return dict(records.groupBy("vslot").agg(F.sum("size")).collect())


def assign_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first map: the largest slots first, each to the shard with the fewest bytes."""
    heap = [(0, 0, s) for s in range(shards)]
    out = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        held, n, shard = heap[0]
        out[slot] = shard
        heapq.heapreplace(heap, (held + sizes.get(slot, 0), n + 1, shard))
    return out


def rebalance(shard_of: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The map for new sizes or another number of shards, moving few bytes.

    Slots of dropped shards, and slots of shards above the mean, are taken
    out, the smallest that suffice, and go to the shards with the fewest bytes.
    """
    out = {slot: s for slot, s in shard_of.items() if s < shards}
    held = dict.fromkeys(range(shards), 0)
    for slot, shard in out.items():
        held[shard] += sizes.get(slot, 0)
    mean = sum(sizes.values()) / shards
    for slot in sorted(out, key=lambda s: (-sizes.get(s, 0), s)):
        size = sizes.get(slot, 0)
        if size and held[out[slot]] - size >= mean:
            held[out.pop(slot)] -= size
    heap = [(b, s) for s, b in held.items()]
    heapq.heapify(heap)
    for slot in sorted(shard_of.keys() - out.keys(), key=lambda s: (-sizes.get(s, 0), s)):
        b, shard = heap[0]
        out[slot] = shard
        heapq.heapreplace(heap, (b + sizes.get(slot, 0), shard))
    return out


def store_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int], sizes: dict[int, int]) -> None:
    """Write one version of the map as its own partition of the table at ``path``.

    Earlier versions stay. A version that exists is never overwritten.
    """
    rows = [(version, slot, shard, sizes.get(slot, 0)) for slot, shard in sorted(shard_of.items())]
    (spark.createDataFrame(rows, MAP_SCHEMA).drop("version").coalesce(1)
     .write.mode("error").parquet(f"{path.rstrip('/')}/version={version}"))


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int, bytes long").parquet(f"{path.rstrip('/')}/version={version}")


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Shard of every record and its place there, counted from 0 without gaps.

    Records of a shard stand in the order of their virtual slots, then of
    ``doc_id``. Only a virtual slot is ever ordered in one task; the slots'
    counts give where each begins.
    """
    slot_map = F.broadcast(slot_map.select(F.col("slot").alias("vslot"), "shard"))  # one row per virtual slot
    before = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    begins = (records.groupBy("vslot").agg(F.count("*").alias("n")).join(slot_map, "vslot")
              .select("vslot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")))
    inside = Window.partitionBy("vslot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(begins), "vslot")
            .withColumn("slot", F.col("begin") + F.col("place")).drop("begin", "place"))


def shard_documents(docs: DataFrame, map_path: str, shards: int = 24, slots: int = SLOTS) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` shards.

    Writes version 1 of the slot map to ``map_path``. The shards' bytes are
    near equal (law ``bytes``). Rows without ``doc_id`` are spread by their
    text; rows that repeat an id share its slot. Other columns are ignored.
    """
    spark = docs.sparkSession
    records = sized_records(docs, slots)
    sizes = bytes_per_slot(records)
    store_map(spark, map_path, 1, assign_slots(sizes, shards, slots), sizes)
    return place_records(records, load_map(spark, map_path, 1)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), F.col("vslot").alias("virtual_slot"))
