"""Jobs over the broker message table: payload extraction and decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions.timefn import millis_to_instant, millis_to_utc_day
from tidemark.operators import status
from tidemark.schemas import CLICK_COLUMNS, POSITION_COLUMNS
from tidemark.sources import messages as msg


def extract_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload as text with its position, copies included."""
    return msg.extract_payload(msg.read_messages(spark, data_dir))


def decode_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks with the 17 click fields and their source position."""
    session.prepare(spark)
    return msg.clicks(spark, data_dir).select(*CLICK_COLUMNS, *POSITION_COLUMNS)


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions whose payload cannot be decoded, with the raw bytes."""
    session.prepare(spark)
    decoded = msg.decode_messages(msg.spread(msg.read_messages(spark, data_dir)), keep=("value",))
    return msg.rejected_records(decoded)


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table with each broker record once."""
    return msg.distinct_messages(msg.read_messages(spark, data_dir))


def identified_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks that carry a user id (the empty text included)."""
    return status.identified(decode_clicks(spark, data_dir))


def project_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identified click narrowed to the four status columns."""
    session.prepare(spark)
    clicks = msg.click_columns(spark, data_dir, ["user_id", "session_id", "cart_amount", "date"])
    return status.project_status(status.identified(clicks))


def visit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's epoch-millisecond date as an instant."""
    session.prepare(spark)
    clicks = msg.click_columns(spark, data_dir, ["date"])
    return clicks.select(*POSITION_COLUMNS, "date", millis_to_instant(F.col("date")).alias("visit_time"))


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's UTC calendar day."""
    session.prepare(spark)
    clicks = msg.click_columns(spark, data_dir, ["date"])
    return clicks.select(*POSITION_COLUMNS, "date", millis_to_utc_day(F.col("date")).alias("dt"))


# Expected results in DuckDB SQL over the input tables, used by the tests.

DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM click_messages
"""
