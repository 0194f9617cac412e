"""Upkeep of the tables that a never-ending click stream writes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming import counts, speed_layer
from tidemark.sources.batch_table import BatchTable
from tidemark.streaming.speed_layer import SpeedLayerPaths
from tidemark.streaming.status_table import EVENT_TIME, StatusTable


def tables(spark: SparkSession, paths: SpeedLayerPaths, event_counts: str, mode: str = EVENT_TIME) -> dict[str, BatchTable]:
    """The tables that grow with the stream, by name. ``event_counts`` is
    where the running counts are kept (see ``tidemark.streaming.counts``)."""
    return {
        "archive": speed_layer.archive_table(spark, paths),
        "quarantine": speed_layer.quarantine_table(spark, paths),
        "status": StatusTable(spark, paths.status, mode),
        "event_counts": counts.event_count_table(spark, event_counts),
        "ledger": speed_layer.ledger_table(spark, paths),
        "archive_ends": speed_layer.archive_ends(spark, paths),
    }


def compact(kept: dict[str, BatchTable]) -> None:
    """Merge the small files of the tables.

    Streams may write and readers may read meanwhile; only one upkeep should
    run at a time. One that died leaves nothing behind that counts, so it
    can simply run again.
    """
    for table in kept.values():
        table.compact()


def report(spark: SparkSession, paths: SpeedLayerPaths, event_counts: str) -> DataFrame:
    """Run one more upkeep and report, for each table, what it says and how
    many files a reader opens before and after: table_name, entries,
    files_before, files_after.

    Entries are archived and quarantined positions, users with a status,
    event types with a count, and offsets that the ledger covers.
    """
    kept = tables(spark, paths, event_counts)
    before = {name: table.count_files() for name, table in kept.items()}
    compact(kept)
    covered = speed_layer.read_ledger(spark, paths).groupBy("topic", "partition").agg(
        (F.max("until_offset") - F.min("from_offset")).alias("offsets"))
    entries = {
        "archive": speed_layer.read_stream_archive(spark, paths).agg(F.count(F.lit(1))),
        "quarantine": speed_layer.read_quarantine(spark, paths).agg(F.count(F.lit(1))),
        "status": kept["status"].read().agg(F.count(F.lit(1))),
        "event_counts": counts.read_event_counts(spark, event_counts).agg(F.count(F.lit(1))),
        "ledger": covered.agg(F.coalesce(F.sum("offsets"), F.lit(0))),
    }
    return reduce(DataFrame.union, [
        found.toDF("entries").select(
            F.lit(name).alias("table_name"), "entries",
            F.lit(before[name]).cast("long").alias("files_before"), F.lit(kept[name].count_files()).cast("long").alias("files_after"))
        for name, found in entries.items()
    ])
