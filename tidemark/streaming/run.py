"""Command-line entry point of the speed layer.

    python -m tidemark.streaming.run --bootstrap broker:9092 \\
        --topics web-clicks,app-clicks --root /shared/speed \\
        --trigger "5 seconds" [--mode event_time|arrival] \\
        [--archive /shared/archive] [--initial-status /shared/user_status] \\
        [--partition-counts web-clicks=8,app-clicks=4]

At start-up each branch looks up its own position: the archive branch the
end offsets of the archive, the status branch those of the ledger.
Partitions with a position resume there; the rest, or everything when
nothing is stored, start at the earliest offset. Once a branch has a
checkpoint, Spark resumes from the checkpoint instead.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.operators import offsets
from tidemark.sources import archive
from tidemark.streaming import speed_layer
from tidemark.streaming.status_table import EVENT_TIME


def status_positions(spark: SparkSession, paths: speed_layer.SpeedLayerPaths) -> DataFrame:
    """End offsets of the ledger: what the status table holds."""
    return speed_layer.read_ledger(spark, paths).groupBy("topic", "partition").agg(
        F.max("until_offset").alias("until_offset"))


def archive_positions(spark: SparkSession, paths: speed_layer.SpeedLayerPaths, archive_path: str | None) -> DataFrame:
    """Where the archive branch stopped, and the end offsets of an earlier
    archive."""
    known = speed_layer.read_archive_ends(spark, paths)
    if archive_path:
        known = offsets.merge_positions(known, offsets.archive_end_offsets(archive.read_archive(spark, archive_path)))
    return known


def starting_offsets(spark: SparkSession, topics: list[str], positions: DataFrame,
                     partitions: DataFrame | None = None) -> str:
    """Kafka ``startingOffsets``: 'earliest' when nothing is stored, else
    JSON listing every known partition of ``topics`` (-2 for earliest).
    Only one row per partition is collected."""
    known = positions.where(F.col("topic").isin(*topics))
    if partitions is not None:
        parts = partitions.select("topic", "partition").distinct().where(F.col("topic").isin(*topics))
        known = parts.join(known, ["topic", "partition"], "left").select(
            "topic", "partition",
            F.coalesce("until_offset", F.lit(offsets.EARLIEST).cast("bigint")).alias("start_offset"))
    else:
        known = known.withColumnRenamed("until_offset", "start_offset")
    rows = known.collect()
    return offsets.starting_offsets_json(rows) if rows else "earliest"


def partition_table(spark: SparkSession, counts: str) -> DataFrame:
    """(topic, partition) rows from 'topic=count,...'."""
    rows = []
    for item in filter(None, counts.split(",")):
        topic, count = item.split("=")
        rows.extend((topic.strip(), p) for p in range(int(count)))
    return spark.createDataFrame(rows, "topic string, partition int")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--bootstrap", required=True)
    parser.add_argument("--topics", required=True)
    parser.add_argument("--root", required=True)
    parser.add_argument("--trigger", default=speed_layer.DEFAULT_TRIGGER)
    parser.add_argument("--mode", default=EVENT_TIME)
    parser.add_argument("--archive", default=None)
    parser.add_argument("--initial-status", default=None)
    parser.add_argument("--max-offsets-per-trigger", type=int, default=None)
    parser.add_argument("--partition-counts", default=None,
                        help="topic=count,... so partitions unknown to the archive and ledger start "
                             "at the earliest offset (Kafka needs every partition listed)")
    args = parser.parse_args(argv)

    spark = session.prepare(SparkSession.builder.appName("tidemark-speed-layer").getOrCreate())
    topics = [t for t in args.topics.split(",") if t]
    paths = speed_layer.SpeedLayerPaths(args.root)
    partitions = partition_table(spark, args.partition_counts) if args.partition_counts else None
    of_status = starting_offsets(spark, topics, status_positions(spark, paths), partitions)
    of_archive = starting_offsets(spark, topics, archive_positions(spark, paths, args.archive), partitions)
    if partitions is None and {of_status, of_archive} != {"earliest"}:
        parser.error("positions are stored, so --partition-counts must list every partition of the topics")
    status_stream, archive_stream = (
        speed_layer.kafka_stream(spark, args.bootstrap, topics, start, args.max_offsets_per_trigger)
        for start in (of_status, of_archive)
    )
    initial = spark.read.parquet(args.initial_status) if args.initial_status else None
    speed_layer.run_speed_layer(spark, status_stream, args.root, initial, args.mode, args.trigger,
                                archive_stream=archive_stream)


if __name__ == "__main__":
    main()
