"""Put records into shards of near-equal bytes through fixed virtual slots.

Records are hashed into thousands of slots that never change.  Bytes are summed
per slot, and a versioned map says which shard holds which slot.  Rebalancing
edits the map: it moves as few slots as it can and stores the next version.
"""

from __future__ import annotations

import heapq
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.llm.tables import others, settled
from demandlake.session import scratch_folder

SLOTS = 8192
OVERHEAD = 16
"""Bytes counted for a record besides its text."""

SLACK = 1.01
"""A shard may stay this much above the mean when a map is edited."""


def record_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("bigint")


def virtual_slot(record_hash: Column, copy: Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a record; equal records are told apart by their copy number, so that they spread."""
    return F.pmod(F.xxhash64(record_hash, copy.cast("bigint")), F.lit(slots)).cast("int")


def assign_slots(slot_bytes: dict[int, int], shards: int, previous: dict[int, int] | None = None,
                 slots: int = SLOTS) -> dict[int, int]:
    """A shard for every slot, by bytes.

    Slots keep their shard in ``previous`` while it stays within ``SLACK`` of
    the mean; the others go, largest first, to the shard with the fewest bytes.
    """
    limit = SLACK * sum(slot_bytes.values()) / shards
    order = sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s))
    load, chosen, free = [0] * shards, {}, []
    for slot in order:
        size, home = slot_bytes.get(slot, 0), (previous or {}).get(slot)
        if home is not None and home < shards and load[home] + size <= limit:
            chosen[slot] = home
            load[home] += size
        else:
            free.append(slot)
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in free:
        size, shard = heapq.heappop(heap)
        chosen[slot] = shard
        heapq.heappush(heap, (size + slot_bytes.get(slot, 0), shard))
    return chosen


def write_slot_map(spark: SparkSession, folder: str, version: int, chosen: dict[int, int]) -> None:
    """Store one version of the map as a Parquet table; earlier versions stay."""
    rows = F.from_json(F.lit(json.dumps([{"slot": s, "shard": k} for s, k in sorted(chosen.items())])),
                       "array<struct<slot:int, shard:int>>")
    spark.range(1).select(F.inline(rows)).write.parquet(os.path.join(folder, f"version={version}"))


def read_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(os.path.join(folder, f"version={version}"))


def rebalance(sizes: DataFrame, folder: str, shards: int, version: int = 1, slots: int = SLOTS) -> DataFrame:
    """Store version ``version`` of the map for records with ``virtual`` and ``size``, edited from the one before.

    The sums that Spark's driver sees are one number per slot, whatever the input.
    """
    spark = sizes.sparkSession
    totals = dict(sizes.groupBy("virtual").agg(F.sum("size")).collect())
    previous = dict(read_slot_map(spark, folder, version - 1).collect()) if version > 1 else None
    write_slot_map(spark, folder, version, assign_slots(totals, shards, previous, slots))
    return read_slot_map(spark, folder, version)


def shard_documents(documents: DataFrame, shards: int, folder: str | None = None, version: int = 1,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, their ``virtual_slot`` and their ``shard``; rows are not shuffled.

    Columns ``virtual_slot`` and ``shard`` are replaced.  The map is stored in ``folder`` (by default a new one in the shared checkpoint folder).
    """
    spark = documents.sparkSession
    virtual = virtual_slot(F.xxhash64(id_col, text_col), F.lit(1))
    rows = documents.select(F.struct("*").alias("row"), virtual.alias("virtual"), record_size(F.col(text_col)).alias("size"))
    chosen = rebalance(rows, folder or scratch_folder(spark, "slot-map"), shards, version)
    return rows.join(F.broadcast(chosen), F.col("virtual") == F.col("slot")).select(
        *others(documents, "virtual_slot", "shard"), F.col("virtual").alias("virtual_slot"), "shard")


def shard_positions(documents: DataFrame, shards: int, folder: str | None = None, version: int = 1,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``size``, ``text_crc32``, ``shard`` and its gapless place ``slot`` in the shard (from 0).

    Records are numbered within their virtual slot; a running total over the
    slots of a shard (a table of fixed length) gives the place in the shard.
    Null texts have no bytes and the checksum of the empty text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    record = documents.select(F.col(id_col).alias("doc"), record_size(F.col(text_col)).alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(id_col, text_col).alias("hash"))
    # Equal records are counted before they move, and told apart afterwards.
    counted = record.groupBy("doc", "size", "text_crc32", "hash").agg(F.count("*").cast("int").alias("n"))
    rows = settled(counted.select("doc", "size", "text_crc32", "hash", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
                   .withColumn("virtual", virtual_slot(F.col("hash"), F.col("copy"))))
    chosen = rebalance(rows, folder or scratch_folder(documents.sparkSession, "slot-map"), shards, version)
    filled = rows.groupBy("virtual").agg(F.count("*").alias("n")).join(chosen, F.col("virtual") == F.col("slot"))
    first = F.sum("n").over(Window.partitionBy("shard").orderBy("virtual")) - F.col("n")
    starts = filled.select("virtual", "shard", first.alias("first"))
    place = F.row_number().over(Window.partitionBy("virtual").orderBy("hash", "copy", "doc", "size", "text_crc32")) - 1
    return rows.withColumn("place", place).join(F.broadcast(starts), "virtual").select(
        F.col("doc").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"),
        F.col("virtual").alias("virtual_slot"))
