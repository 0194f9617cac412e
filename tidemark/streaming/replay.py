"""Replay of a landing folder as a stream of unkeyed messages.

New files are picked up as they appear, one file per micro-batch in
modification order. Each line becomes one message: value is the line's
UTF-8 bytes exactly (carriage returns and byte-order marks kept), key is
null, topic is 'replay', partition 0, and offsets run on from the previous
file. Each batch also records the next free offset in ``_next``, one row
per batch; a replayed batch recomputes the same offsets from the batch
before it and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import small_table
from tidemark.sources.landing import REPLAY_TOPIC, file_blocks, numbered_batch
from tidemark.streaming.speed_layer import _overwrite_batch, _read_or_empty, run_id

REPLAYED = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
BASES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("base", T.LongType())])
NEXT = T.StructType([T.StructField("next_offset", T.LongType())])


def landed_files(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of the lines of landed files, oldest file first,
    ``max_files_per_trigger`` files per micro-batch (one by default). Each
    batch is numbered with ``landing.numbered_batch``."""
    return file_blocks(spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger)), folder)


def start_replay(spark: SparkSession, folder: str, out: str, checkpoint: str,
                 available_now: bool = False, trigger: str = "5 seconds",
                 max_files_per_trigger: int = 1) -> StreamingQuery:
    """Replay the landing folder into ``out`` as ordered messages."""
    out = out.rstrip("/")
    run = run_id(spark, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Every batch of a run stores one number for the next.
        earlier = _read_or_empty(spark, f"{out}/_next/run={run}/batch_id={batch_id - 1}", NEXT).first()
        base = earlier["next_offset"] if earlier else 0
        # Files of the batch in landing order, each starting after the lines
        # of the files before it; a line's offset adds its position.
        lines, landed = numbered_batch(batch)
        bases = []
        for _, name, n in landed:
            bases.append((name, base))
            base += n
        numbered = lines.join(F.broadcast(small_table(spark, bases, BASES)), "file_name").select(
            F.lit(None).cast("binary").alias("key"),
            F.col("line").cast("binary").alias("value"),
            F.lit(REPLAY_TOPIC).alias("topic"),
            F.lit(0).alias("partition"),
            (F.col("base") + F.col("pos")).alias("offset"),
        )
        _overwrite_batch(numbered, out, batch_id, run=run)
        _overwrite_batch(small_table(spark, [(base,)], NEXT).coalesce(1), f"{out}/_next", batch_id, run=run)

    w = landed_files(spark, folder, max_files_per_trigger).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def read_replay(spark: SparkSession, out: str) -> DataFrame:
    rows = _read_or_empty(spark, out.rstrip("/"), REPLAYED)
    return rows.select("key", "value", "topic", "partition", "offset")
