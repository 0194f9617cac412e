"""Filled carts that users leave, reported while the click stream runs.

A cart is left at a click with a filled cart, not a purchase, after which
the user makes no click for half an hour. Time is cut into slots of half an
hour: only a user's last click of a slot can be such a click, and only the
first click of the next slot can disprove it. So each micro-batch stores one
row per user and slot, and a very active user costs no more than one row for
each half hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.text import event_name
from tidemark.functions.timefn import millis_to_instant
from tidemark.operators.status import EVENT_ORDER, named_users
from tidemark.schemas import POSITION_COLUMNS
from tidemark.sources import messages as msg
from tidemark.streaming.speed_layer import DEFAULT_TRIGGER, _overwrite_batch, _read_or_empty, run_id

AWAY_MS = 1_800_000

SLOT_CLICKS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("slot", T.LongType()),
    T.StructField("first_date", T.LongType()),
    T.StructField("last", T.StructType([
        T.StructField("date", T.LongType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("src_topic", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("cart_amount", T.DoubleType()),
        T.StructField("bought", T.BooleanType()),
    ])),
])


def slot_clicks(clicks: DataFrame) -> DataFrame:
    """Per named user and slot (its first millisecond): the date of the
    first click and the whole last click."""
    bought = F.coalesce(event_name(F.col("event")) == "purchase", F.lit(False)).alias("bought")
    return (
        named_users(clicks)
        .groupBy("user_id", (F.col("date") - F.pmod("date", F.lit(AWAY_MS))).alias("slot"))
        .agg(F.min("date").alias("first_date"),
             F.max(F.struct(*EVENT_ORDER, "session_id", "cart_amount", bought)).alias("last"))
    )


def left_carts(slots: DataFrame) -> DataFrame:
    """Carts left, from rows of ``slot_clicks``; a user's slot may have
    several rows, one for each batch that saw clicks in it."""
    united = slots.groupBy("user_id", "slot").agg(F.min("first_date").alias("first_date"), F.max("last").alias("last"))
    following = united.select("user_id", (F.col("slot") - AWAY_MS).alias("slot"), F.col("first_date").alias("next_date"))
    filled = united.where((F.col("last.cart_amount") > 0) & ~F.col("last.bought")).select("user_id", "slot", "last.*")
    away = F.col("next_date").isNull() | (F.col("next_date") - F.col("date") >= AWAY_MS)
    return filled.join(following, ["user_id", "slot"], "left").where(away).select(
        *POSITION_COLUMNS, "user_id", "session_id", "cart_amount", millis_to_instant(F.col("date")).alias("left_at"))


def start_left_carts(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                     trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep what ``read_left_carts`` needs current after every micro-batch.

    A replayed batch replaces its own rows, and copies of a record change
    nothing.
    """
    run = run_id(stream.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            accepted = msg.decode_messages(batch, keep=()).where("accepted")
            _overwrite_batch(slot_clicks(accepted), path, batch_id, run=run)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def read_left_carts(spark: SparkSession, path: str) -> DataFrame:
    """The carts left as far as the stream has come. A later read no longer
    has those that a late click disproved."""
    return left_carts(_read_or_empty(spark, path, SLOT_CLICKS))
