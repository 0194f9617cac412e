"""Data-quality jobs over the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.operators import quality
from tidemark.functions.decode import TYPED_FIELDS
from tidemark.schemas import CLICK_COLUMNS, POSITION_COLUMNS
from tidemark.sources import messages as msg


def _decoded(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    session.prepare(spark)
    return msg.decode_messages(msg.spread(msg.read_messages(spark, data_dir)), **kw)


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payloads sent at two or more offsets of one partition."""
    decoded = _decoded(spark, data_dir, keep=("value",))
    # Distinct offsets are counted, so copies of a position need no dedupe.
    accepted = decoded.where("accepted").select(*POSITION_COLUMNS, "value")
    return quality.duplicate_payloads(accepted)


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, keys and topic share per partition."""
    return quality.partition_load(msg.read_messages(spark, data_dir).select("topic", "partition", "offset", "key").distinct())


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each position once, with its broker time, payload size and whether it
    was accepted. Payloads are decoded where they are read; only these
    columns are shuffled to drop copies."""
    decoded = _decoded(spark, data_dir)
    size = F.coalesce(F.length("value"), F.lit(0)).alias("bytes")
    return decoded.select(*POSITION_COLUMNS, "timestamp", size, "accepted").distinct()


def hourly_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes and rejects per topic and broker hour."""
    return quality.hourly_message_volume(_positions(spark, data_dir))


def malformed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of undecodable records per topic and broker day."""
    return quality.malformed_rate(_positions(spark, data_dir))


def field_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click field, how often accepted payloads leave it absent or null."""
    decoded = _decoded(spark, data_dir, keep=(), keep_kinds=True)
    text = [c for c in CLICK_COLUMNS if c not in TYPED_FIELDS]
    flags = [f"missing_{c}" for c in TYPED_FIELDS]
    # Copies of a position are identical: a hash distinct over the columns
    # the report reads drops them.
    missing = [F.col(c).isNull().alias(f"missing_{c}") for c in text]
    accepted = decoded.where("accepted").select(*POSITION_COLUMNS, *missing, *flags).distinct()
    return quality.field_null_rates(accepted)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload keys outside the click schema, per topic."""
    decoded = _decoded(spark, data_dir, keep=(), keep_payload=True)
    keys = quality.unknown_keys(F.col("payload")).alias("keys")
    return quality.schema_drift(decoded.where("accepted").select(*POSITION_COLUMNS, keys).distinct())


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of click dates behind broker times, per topic and bucket."""
    session.prepare(spark)
    clicks = msg.click_columns(spark, data_dir, ["date", "timestamp"], extra=("timestamp",))
    return quality.event_lateness(clicks)


# Expected results in DuckDB SQL over the input tables, used by the tests.

PARTITION_LOAD_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM click_messages),
p AS (SELECT topic, "partition", count(*) AS messages, count(key) AS keyed, count(DISTINCT key) AS distinct_keys
      FROM d GROUP BY ALL)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic) AS share FROM p
"""
