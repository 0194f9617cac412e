"""Read positions: end offsets, stored positions, lag and the consumed-range
ledger.

Stored offsets arrive as decimal text; they are cast to numbers before any
comparison, so '100' beats '99'. Position tables hold one row per topic
partition, so a job may collect them before it reads any message.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kafka's marker for "start from the earliest retained offset".
EARLIEST = -2

ARCHIVE_END_SQL = """
SELECT src_topic AS topic,
       src_partition AS partition,
       max(src_offset) + 1 AS until_offset
FROM {view}
GROUP BY src_topic, src_partition
"""


def offset_number(text_col: str) -> F.Column:
    """A stored offset read as a decimal integer."""
    return F.col(text_col).cast("bigint")


def stored_positions(commits: DataFrame) -> DataFrame:
    """Greatest committed end offset per (topic, partition), compared as numbers."""
    return commits.groupBy("topic", "partition").agg(F.max(offset_number("until_offset")).alias("until_offset"))


def high_water(messages: DataFrame) -> DataFrame:
    """Least offset, exclusive end offset and distinct offsets per partition."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.countDistinct("offset").alias("messages"),
    )


def archive_end_offsets(archive: DataFrame) -> DataFrame:
    """End offset per (topic, partition) of an archive of clicks."""
    return archive.groupBy(F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition")).agg(
        (F.max("src_offset") + 1).alias("until_offset"))


def read_from(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's position, inclusive; partitions
    without a position are read from the start. Copies stay copies.

    The positions, one row per partition, are collected first. Each topic's
    least position becomes a filter of the scan, which skips older row
    groups; the exact positions are then broadcast, so no message is
    shuffled.
    """
    rows = positions.where("until_offset is not null").select("topic", "partition", "until_offset").collect()
    of_topic: dict[str, dict[int, int]] = {}
    for r in rows:
        of_topic.setdefault(r["topic"], {})[r["partition"]] = r["until_offset"]
    for topic, known in of_topic.items():
        unlisted = (F.col("topic") != topic) | ~F.col("partition").isin(*known)
        messages = messages.where(unlisted | (F.col("offset") >= min(known.values())))
    pos = messages.sparkSession.createDataFrame(rows, "topic string, partition int, __from long")
    joined = messages.join(F.broadcast(pos), ["topic", "partition"], "left")
    return joined.where(F.col("__from").isNull() | (F.col("offset") >= F.col("__from"))).select(*messages.columns)


def merge_positions(a: DataFrame, b: DataFrame) -> DataFrame:
    """The greater position per (topic, partition) of two position tables."""
    return (
        a.select("topic", "partition", "until_offset")
        .unionByName(b.select("topic", "partition", "until_offset"))
        .groupBy("topic", "partition")
        .agg(F.max("until_offset").alias("until_offset"))
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """How far the stored positions trail each partition's end."""
    ends = messages.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.min("offset").alias("__least"))
    committed = stored_positions(commits).withColumnRenamed("until_offset", "committed_offset")
    joined = ends.join(committed, ["topic", "partition"], "left")
    lag = F.col("end_offset") - F.coalesce(F.col("committed_offset"), F.col("__least"))
    return joined.select("topic", "partition", "end_offset", "committed_offset", lag.alias("lag"))


def starting_offsets(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Start offset per partition of the message table; -2 (earliest) when
    the ledger has none."""
    parts = messages.select("topic", "partition").distinct()
    joined = parts.join(stored_positions(commits), ["topic", "partition"], "left")
    return joined.select("topic", "partition",
                         F.coalesce(F.col("until_offset"), F.lit(EARLIEST).cast("bigint")).alias("start_offset"))


def starting_offsets_json(rows: list) -> str:
    """Kafka ``startingOffsets`` JSON from collected (topic, partition,
    start_offset) rows. Only per-partition positions reach the Spark driver."""
    spec: dict[str, dict[str, int]] = {}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return json.dumps(spec, sort_keys=True)


def ledger_summary(commits: DataFrame) -> DataFrame:
    """Per partition: rows, batches, reruns, covered range and whether the
    distinct ranges chain without hole or overlap.

    The ranges chain exactly when every range is non-empty, no two share a
    start, every start except the least is some range's end and every end
    except the greatest is some range's start. These are checked with
    equi-joins, so no partition's ledger has to fit in one task.
    """
    typed = commits.select(
        "topic", "partition", "batch_id", "committed_at",
        offset_number("from_offset").alias("f"), offset_number("until_offset").alias("u"),
    )
    keys = ["topic", "partition"]
    base = typed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("batch_id").alias("batches"),
        F.min("f").alias("first_offset"),
        F.max("u").alias("until_offset"),
    )
    reruns = (
        typed.groupBy(*keys, "batch_id").agg(F.countDistinct("committed_at").alias("n"))
        .groupBy(*keys).agg(F.count(F.when(F.col("n") >= 2, 1)).alias("reruns"))
    )
    ranges = typed.select(*keys, "f", "u").distinct()
    ends = ranges.select(*keys, F.col("u").alias("f"), F.lit(True).alias("__end_hit")).distinct()
    starts = ranges.select(*keys, F.col("f").alias("u"), F.lit(True).alias("__start_hit")).distinct()
    bounds = base.select(*keys, "first_offset", "until_offset")
    linked = (
        ranges.join(bounds, keys)
        .join(ends, [*keys, "f"], "left")      # some range ends where this one starts
        .join(starts, [*keys, "u"], "left")    # some range starts where this one ends
    )
    ok_row = (
        (F.col("u") > F.col("f"))
        & ((F.col("f") == F.col("first_offset")) | F.col("__end_hit").isNotNull())
        & ((F.col("u") == F.col("until_offset")) | F.col("__start_hit").isNotNull())
    )
    checks = linked.groupBy(*keys).agg(
        F.min(F.coalesce(ok_row, F.lit(False))).alias("links_ok"),
        F.count(F.lit(1)).alias("n_ranges"),
        F.countDistinct("f").alias("n_starts"),
    )
    gap_free = F.col("links_ok") & (F.col("n_ranges") == F.col("n_starts"))
    return (
        base.join(reruns, keys).join(checks, keys)
        .select(*keys, "rows", "batches", "reruns", "first_offset", "until_offset", gap_free.alias("gap_free"))
    )
