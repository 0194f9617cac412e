"""Shards of near-equal size through fixed virtual slots.

A record's hash names one of a few thousand virtual slots for good. A small
versioned map says which shard holds each slot; rebalancing edits the map
and moves whole slots, never single records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.session import new_work_dir, read_table

VIRTUAL_SLOTS = 4096


@dataclass(frozen=True)
class SlotLoad:
    """Bytes and rows of one virtual slot."""

    slot: int
    size: int
    rows: int


def slotted(docs: DataFrame, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every document.

    A null text counts as empty; size is its UTF-8 bytes plus 1. The slot
    comes from the id and the text's checksum, so rows without an id, or a
    text that many rows share, still spread over all slots.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    slot = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")
    return rows.withColumn("virtual_slot", slot)


def slot_loads(rows: DataFrame) -> list[SlotLoad]:
    """Bytes and rows per virtual slot; at most one entry for each slot."""
    found = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return [SlotLoad(r["virtual_slot"], r["size"], r["n"]) for r in sorted(found)]


def even_map(shards: int, slots: int = VIRTUAL_SLOTS) -> dict[int, int]:
    """The first version of a map: as many slots on each shard."""
    return {slot: slot * shards // slots for slot in range(slots)}


def rebalance(slot_map: dict[int, int], loads: list[SlotLoad], shards: int, tolerance: float = 0.001) -> dict[int, int]:
    """An edited map under which shard sizes differ by ``tolerance`` of the
    mean, or as little as moving single slots allows.

    Each step moves the slot that best closes the gap between the largest
    and the smallest shard.
    """
    edited = dict(slot_map)
    held: dict[int, dict[int, int]] = {shard: {} for shard in range(shards)}
    for load in loads:
        held[edited[load.slot]][load.slot] = load.size
    totals = {shard: sum(slots.values()) for shard, slots in held.items()}
    allowed = tolerance * sum(totals.values()) / shards
    while True:
        most, least = max(totals, key=totals.get), min(totals, key=totals.get)
        gap = totals[most] - totals[least]
        movable = [(abs(gap - 2 * size), slot) for slot, size in held[most].items() if size < gap]
        if gap <= allowed or not movable:
            return edited
        slot = min(movable)[1]
        size = held[most].pop(slot)
        held[least][slot] = size
        totals[most] -= size
        totals[least] += size
        edited[slot] = least


def save_map(spark: SparkSession, path: str, version: int, slot_map: dict[int, int]) -> None:
    """Store one version of the map beside the earlier ones."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """The stored map of ``version``, or the newest."""
    rows = spark.read.parquet(path)
    if version is None:
        version = rows.agg(F.max("version")).first()[0]
    return {r["virtual_slot"]: r["shard"] for r in rows.filter(F.col("version") == version).collect()}


def place(rows: DataFrame, slot_map: dict[int, int], loads: list[SlotLoad]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless position in its shard.

    Positions are numbered within each virtual slot, after the rows of the
    shard's earlier virtual slots, so no task sorts a whole shard.
    """
    filled: dict[int, int] = {}
    starts = []
    for load in loads:
        shard = slot_map[load.slot]
        starts.append((load.slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + load.rows
    placed = rows.sparkSession.createDataFrame(starts, "virtual_slot int, shard int, first long")
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (
        # One row per virtual slot, so the broadcast stays small at any input size.
        rows.join(F.broadcast(placed), "virtual_slot")
        .withColumn("slot", F.col("first") + F.row_number().over(in_slot) - 1)
        .drop("first")
    )


def shard_documents(docs: DataFrame, shards: int = 8, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Every document's shard and position, shards of near-equal bytes.

    Columns: virtual_slot, doc_id, size, text_crc32, shard, slot. Null ids,
    null texts and repeated rows each keep their row; an empty table gives
    an empty result. One text larger than a shard's share makes that shard
    larger than the others.
    """
    spark = docs.sparkSession
    rows = stored(slotted(docs, slots), "slotted-documents")
    loads = slot_loads(rows)
    maps = new_work_dir(spark, "slot-map")
    first = even_map(shards, slots)
    save_map(spark, maps, 1, first)
    save_map(spark, maps, 2, rebalance(first, loads, shards))
    return place(rows, load_map(spark, maps), loads)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in eight shards of near-equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
