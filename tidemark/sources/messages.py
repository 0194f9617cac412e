"""The broker message table and the clicks decoded from it.

Every message carries a position (topic, partition, offset). Rows sharing a
position are copies of one delivery; producer retries are separate
positions with the same payload and are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.decode import payload_text, readable_text, with_decoded
from tidemark.schemas import CLICK_COLUMNS, ENVELOPE_COLUMNS, POSITION_COLUMNS
from tidemark.session import read_table

MESSAGES = "click_messages"
DECODE_PARTITIONS = "spark.tidemark.decodePartitions"
POSITION = ["topic", "partition", "offset"]


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table with the seven envelope columns."""
    return read_table(spark, data_dir, MESSAGES).select(*ENVELOPE_COLUMNS)


def spread(df: DataFrame) -> DataFrame:
    """Deal a scanned table to as many tasks as ``DECODE_PARTITIONS`` says
    before CPU-heavy work; unset, the scan's own partitions are kept.

    Worth setting where the table is stored in few, large row groups.
    """
    partitions = df.sparkSession.conf.get(DECODE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions and not df.isStreaming else df


def extract_payload(messages: DataFrame) -> DataFrame:
    """Each record's payload as UTF-8 text with its position, key dropped.

    Invalid byte sequences become U+FFFD; null stays null. Copies are kept.
    """
    return messages.select(
        readable_text(F.col("value")).alias("payload"),
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("timestamp", "value"),
                    keep_kinds: bool = False, keep_payload: bool = False) -> DataFrame:
    """Decode every record: the 17 click columns, ``accepted``, the source
    position as ``src_*`` and the envelope columns named in ``keep``."""
    staged = messages.select(
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        *[F.col(c) for c in keep],
        payload_text(F.col("value")).alias("__payload"),
    )
    decoded = with_decoded(staged, "__payload", keep_kinds=keep_kinds)
    if keep_payload:
        return decoded.withColumnRenamed("__payload", "payload")
    return decoded.drop("__payload")


def accepted_clicks(decoded: DataFrame, extra: tuple[str, ...] = (), distinct: bool = True) -> DataFrame:
    """Accepted clicks with their position, one row per position.

    Copies of a position are identical in every column, so ``distinct``
    (a hash aggregation) drops them. ``distinct=False`` keeps copies; use it
    only where the consumer is insensitive to them (maxima, distinct
    counts), or narrow the rows first with ``click_columns``.
    """
    clicks = decoded.where(F.col("accepted")).select(*CLICK_COLUMNS, *POSITION_COLUMNS, *extra)
    return clicks.distinct() if distinct else clicks


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Positions whose payload cannot be decoded, with the raw value bytes."""
    # Copies of a position are identical rows: a hash distinct drops them.
    return decoded.where(~F.col("accepted")).select(*POSITION_COLUMNS, "value").distinct()


def clicks(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = (), distinct: bool = True) -> DataFrame:
    """Accepted clicks of the message table, each position once."""
    decoded = decode_messages(spread(read_messages(spark, data_dir)), keep=tuple(extra))
    return accepted_clicks(decoded, extra=tuple(extra), distinct=distinct)


def click_columns(spark: SparkSession, data_dir: str, columns: list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted clicks narrowed to ``columns`` plus the position, each
    position once.

    Copies of a position are identical, so a plain ``distinct`` over the
    narrowed rows drops them: a hash aggregation that shuffles only the
    columns the consumer reads.
    """
    narrowed = clicks(spark, data_dir, extra=extra, distinct=False)
    keep = list(dict.fromkeys([*POSITION_COLUMNS, *columns]))
    return narrowed.select(*keep).distinct()


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical rows,
    so a hash distinct drops them."""
    return messages.distinct()


@contextmanager
def each_once(rows: DataFrame, keys: list[str], stored: DataFrame | None = None,
              once: Callable[[DataFrame], DataFrame] = DataFrame.distinct) -> Iterator[DataFrame]:
    """The rows whose ``keys`` are not among the ``stored`` ones, without copies.

    Only the keys of all rows are compared. Rows whose keys come again are
    few as a rule: just those go through ``once``, so the others are neither
    shuffled nor sorted. Use the result before the context ends.
    """
    seen = rows.select(*keys, F.lit(False).alias("__stored"))
    if stored is not None:
        # A key with a null equals no stored one.
        seen = seen.union(stored.select(*keys).dropna().withColumn("__stored", F.lit(True)))
    counted = seen.groupBy(*[F.col(key).alias(f"__{key}") for key in keys]).agg(
        F.count_if(~F.col("__stored")).alias("__times"), F.bool_or("__stored").alias("__stored"))
    again = counted.where((F.col("__times") > 1) | (F.col("__stored") & (F.col("__times") > 0))).drop("__times")
    # Counted first: Spark then knows their size and sends few of them to the rows.
    again = again.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        if again.count():
            same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"__{key}")) for key in keys])
            copies = rows.join(again.where(~F.col("__stored")), same, "left_semi")
            rows = rows.join(again, same, "left_anti").union(once(copies))
        yield rows
    finally:
        again.unpersist()
