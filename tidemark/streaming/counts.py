"""Running counts over the click stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timefn import millis_to_utc_day
from tidemark.sources import messages as msg
from tidemark.sources.batch_table import BatchTable
from tidemark.streaming.speed_layer import run_id

EVENT_OFFSETS = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("src_topic", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("offsets", T.BinaryType()),
])
ACTIVE_USERS = T.StructType([T.StructField("dt", T.DateType()), T.StructField("user_id", T.StringType())])


def _united(seen: DataFrame) -> DataFrame:
    """One bitmap for each event and stretch of offsets."""
    return seen.groupBy("event", "src_topic", "src_partition", "bucket").agg(F.bitmap_or_agg("offsets").alias("offsets"))


def event_count_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, EVENT_OFFSETS, fold=_united)


def start_event_counts(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                       trigger: str = "5 seconds") -> StreamingQuery:
    """Count accepted clicks per exact event text after every micro-batch.

    Each batch stores, per event and partition, which offsets it saw: one
    bitmap for each stretch of 32,768 offsets. The running totals are the
    bits set in the union of all bitmaps (``read_event_counts``), so a
    record counts once however often and in however many batches it arrives.
    """

    def seen(decoded: DataFrame) -> DataFrame:
        return (
            decoded.where("accepted")
            .groupBy("event", "src_topic", "src_partition", F.bitmap_bucket_number("src_offset").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("src_offset")).alias("offsets"))
        )

    return _start(stream, event_count_table(stream.sparkSession, path), seen, checkpoint, available_now, trigger)


def read_event_counts(spark: SparkSession, path: str) -> DataFrame:
    """Running clicks per event: the distinct offsets of all batches."""
    united = _united(event_count_table(spark, path).read())
    return united.groupBy("event").agg(F.sum(F.bitmap_count("offsets")).cast("bigint").alias("clicks"))


def active_user_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, ACTIVE_USERS)


def start_daily_active_users(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                             trigger: str = "5 seconds") -> StreamingQuery:
    """Keep track of who was active on which UTC day of the click date.

    Each batch stores its distinct (day, user) pairs, so late clicks count
    on their own day however late they arrive, and runs that share a day
    share its users. Upkeep merges the pairs of several batches. Anonymous
    and empty ids become one null marker per day, so a day without a named
    user still has a row.
    """

    def pairs(decoded: DataFrame) -> DataFrame:
        named = F.when(F.col("user_id") != "", F.col("user_id"))
        return decoded.where("accepted").select(millis_to_utc_day(F.col("date")).alias("dt"), named.alias("user_id")).distinct()

    return _start(stream, active_user_table(stream.sparkSession, path), pairs, checkpoint, available_now, trigger)


def read_daily_active_users(spark: SparkSession, path: str) -> DataFrame:
    """Distinct named users per day, as far as the streams have come."""
    return active_user_table(spark, path).read().groupBy("dt").agg(F.countDistinct("user_id").alias("users"))


def _start(stream: DataFrame, table: BatchTable, rows: Callable[[DataFrame], DataFrame], checkpoint: str,
           available_now: bool, trigger: str) -> StreamingQuery:
    """Store ``rows`` of each decoded micro-batch in the table."""
    run = run_id(stream.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            table.write_batch(rows(msg.decode_messages(batch, keep=())), batch_id, run)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()
