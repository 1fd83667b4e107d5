"""Shards of near-equal bytes through a fixed set of virtual slots.

A record's hash picks one of a fixed number of slots for good; a small stored map says which shard
holds which slot. Rebalancing or adding shards edits the map and writes its next version, so records
move only with the slots that are named in the edit, and readers can keep using an older version.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotide.llm.components import written
from macrotide.session import fresh_dir, path_exists

SLOTS = 8192
MAP_SCHEMA = "virtual_slot int, bytes long, shard int"


def slot_of(*columns: str, slots: int = SLOTS):
    """The virtual slot of a record, decided by the given columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def balanced(loads: dict[int, int], shards: int, now: dict[int, int] | None = None,
             tolerance: float = 0.001) -> dict[int, int]:
    """Slot -> shard, so that the shards' loads are near equal.

    Without a present map, the heaviest slots are placed first, each on the lightest shard. With
    one, slots leave the heaviest shard for the lightest while that narrows their gap and a shard
    is more than ``tolerance`` above the mean; all other slots stay where they are.
    """
    of, totals = dict(now or {}), [0] * shards
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in of.items():
        totals[shard] += loads.get(slot, 0)
        held[shard].add(slot)
    heap = [(total, shard) for shard, total in enumerate(totals)]
    heapq.heapify(heap)
    for slot in sorted(loads.keys() - of.keys(), key=lambda s: (-loads[s], s)):
        total, shard = heapq.heappop(heap)
        of[slot], totals[shard] = shard, total + loads[slot]
        held[shard].add(slot)
        heapq.heappush(heap, (totals[shard], shard))
    mean = sum(totals) / shards
    while now:
        high, low = totals.index(max(totals)), totals.index(min(totals))
        gap = totals[high] - totals[low]
        fits = [s for s in held[high] if 0 < loads.get(s, 0) < gap]
        if not fits or totals[high] <= mean * (1 + tolerance):
            break
        slot = min(fits, key=lambda s: (abs(2 * loads[s] - gap), s))
        held[high].remove(slot)
        held[low].add(slot)
        of[slot] = low
        totals[high] -= loads[slot]
        totals[low] += loads[slot]
    return of


class SlotMap:
    """Versions of a slot-to-shard map below one folder; a version is never changed once written."""

    def __init__(self, spark: SparkSession, path: str, slots: int = SLOTS):
        self.spark, self.path, self.slots = spark, path.rstrip("/"), slots

    def latest(self) -> int:
        """Number of the newest complete version; -1 if there is none."""
        version = -1
        while path_exists(self.spark, f"{self.path}/version={version + 1}/_SUCCESS"):
            version += 1
        return version

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        return self.spark.read.schema(MAP_SCHEMA).parquet(f"{self.path}/version={version}")

    def rebalance(self, slot_bytes: DataFrame, shards: int) -> int:
        """Write the next version for ``slot_bytes(virtual_slot, bytes)``; return its number.

        There are at most as many rows as slots, so the map is edited on the driver.
        """
        loads = dict.fromkeys(range(self.slots), 0)
        loads |= {r[0]: r[1] for r in slot_bytes.select("virtual_slot", "bytes").collect()}
        version = self.latest()
        now = {r["virtual_slot"]: r["shard"] for r in self.read(version).collect()} if version >= 0 else None
        of = balanced(loads, shards, now)
        rows = [(slot, loads[slot], of[slot]) for slot in sorted(of)]
        self.spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/version={version + 1}")
        return version + 1

    def place(self, records: DataFrame) -> DataFrame:
        """Add ``shard`` to records that have a ``virtual_slot``; no record is shuffled."""
        return records.join(F.broadcast(self.read().select("virtual_slot", "shard")), "virtual_slot")


def shard_documents(documents: DataFrame, slot_map: SlotMap, shards: int) -> DataFrame:
    """Place every document in one of ``shards`` shards of near-equal bytes.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A document's size is its
    UTF-8 bytes (none for a null text) plus 1. Returns doc_id, size, text_crc32, law, shard, slot (the record's place in its shard, gapless from 0), grown_shard (null:
    adding a shard moves slots by their bytes, not by key) and virtual_slot. Repeated rows are
    placed one by one; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    records = written(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        slot_of("doc_id", "text", slots=slot_map.slots).alias("virtual_slot")), "sized-documents")
    slots = written(records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "slots")
    slot_map.rebalance(slots, shards)
    # The rows of the slots before it in the same shard; the window has a row for each slot only.
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    ahead = slot_map.place(slots).select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    numbered = records.withColumn("place", F.row_number().over(within))
    return numbered.join(F.broadcast(ahead), "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("ahead") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, with a new slot map in the shared work root."""
    return shard_documents(spark.read.parquet(f"{root}/documents.parquet"), SlotMap(spark, fresh_dir(spark, "slot-map")), 16)
