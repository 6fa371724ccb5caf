"""Assign records to shards of near-equal size through a fixed number of virtual slots.

A record's slot depends on its id alone. Which shard holds a slot is written in a small,
versioned table. To rebalance, or to add a shard, only entries of that table change, so
only the records of the moved slots move.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewire.sources.tables import table_exists

SLOTS = 4096


def sized_records(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot): size is the text's UTF-8 bytes plus one."""
    text: Column = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_loads(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot that has any: one entry a slot, whatever the input's size."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size"), F.count(F.lit(1)))
    return {r[0]: (int(r[1]), int(r[2])) for r in sums.collect()}


def balance(sizes: Mapping[int, int], shards: int, current: Mapping[int, int] | None = None, slots: int = SLOTS) -> dict[int, int]:
    """A shard for each slot, such that the shards' sizes are near equal.

    Without a ``current`` map, the largest slot goes first, always to the emptiest shard.
    With one, slots stay where they are, except for those of shards that no longer exist and
    those that must leave a shard above its fair share.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    largest_first = sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s))
    fair = sum(sizes.values()) / shards
    held, placed, moving = [0] * shards, {}, []
    for slot in largest_first:
        shard = current.get(slot, shards) if current else shards
        if shard < shards and held[shard] + sizes.get(slot, 0) <= fair:
            placed[slot] = shard
            held[shard] += sizes.get(slot, 0)
        else:
            moving.append(slot)
    emptiest = [(size, 0, shard) for shard, size in enumerate(held)]
    heapq.heapify(emptiest)
    for slot in moving:
        size, count, shard = heapq.heappop(emptiest)
        placed[slot] = shard
        heapq.heappush(emptiest, (size + sizes.get(slot, 0), count + 1, shard))
    return placed


def save_map(spark: SparkSession, path: str, shard_of: Mapping[int, int]) -> int:
    """Append the map to the table at ``path`` as its next version, and return the version."""
    latest = spark.read.parquet(path).agg(F.max("version")).first()[0] if table_exists(spark, path) else None
    version = 0 if latest is None else latest + 1
    rows = [(version, slot, shard) for slot, shard in sorted(shard_of.items())]
    spark.createDataFrame(rows, "version int, slot int, shard int").coalesce(1).write.mode("append").parquet(path)
    return version


def load_map(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """One version of the map at ``path``, by default the latest."""
    table = spark.read.parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return {r.slot: r.shard for r in table.where(F.col("version") == version).collect()}


def assign(records: DataFrame, shard_of: Mapping[int, int], loads: Mapping[int, tuple[int, int]]) -> DataFrame:
    """Each record's shard, and its place there, counted from 0 without gaps.

    A record's place is the number of rows in the shard's earlier slots plus its rank by
    doc_id in its own slot, so no task sorts a whole shard. Repeated rows get places of their own.
    """
    rows, entries = dict.fromkeys(shard_of.values(), 0), []
    for slot, shard in sorted(shard_of.items()):
        entries.append((slot, shard, rows[shard]))
        rows[shard] += loads.get(slot, (0, 0))[1]
    table = records.sparkSession.createDataFrame(entries, "virtual_slot int, shard int, before long")
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    ranked = records.withColumn("rank", rank)
    return ranked.join(F.broadcast(table), "virtual_slot").select(  # one short row a slot
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("rank") - 1).alias("place"), "virtual_slot"
    )


def shard_documents(
    spark: SparkSession, docs: DataFrame, map_path: str, shards: int = 8, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Shard ``docs`` by bytes: rebalance the map stored at ``map_path``, save it, and apply it.

    Returns doc_id, size, text_crc32, shard, place and virtual_slot for every row. A null
    text counts as empty; rows without an id share one slot. An empty table gives an empty result.
    """
    records = sized_records(docs, slots, id_col, text_col)
    loads = slot_loads(records)
    current = load_map(spark, map_path) if table_exists(spark, map_path) else None
    version = save_map(spark, map_path, balance({s: b for s, (b, _) in loads.items()}, shards, current, slots))
    return assign(records, load_map(spark, map_path, version), loads)
