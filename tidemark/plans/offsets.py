"""Jobs over read positions: end offsets, stored positions, lag, resume."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark import session
from tidemark.operators import offsets
from tidemark.sources import archive
from tidemark.sources import messages as msg


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return session.read_table(spark, data_dir, "offset_commits")


def offset_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest stored end offset per partition, compared as numbers."""
    return offsets.stored_positions(_commits(spark, data_dir))


def offset_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """First offset, exclusive end offset and message count per partition."""
    return offsets.high_water(msg.read_messages(spark, data_dir))


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages at or after each partition's stored position."""
    positions = offsets.stored_positions(_commits(spark, data_dir))
    return offsets.read_from(msg.read_messages(spark, data_dir), positions)


def startup_positions(spark: SparkSession, archive_path: str, commits: DataFrame) -> DataFrame:
    """Resume positions: the greater of the archive's end offsets and the
    ledger's stored positions. A missing archive contributes nothing; an
    unreadable one raises."""
    arch = archive.read_archive(spark, archive_path)
    return offsets.merge_positions(offsets.archive_end_offsets(arch), offsets.stored_positions(commits))


def startup_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages not yet covered by the archive or the ledger."""
    positions = startup_positions(spark, f"{data_dir.rstrip('/')}/click_archive.parquet", _commits(spark, data_dir))
    return offsets.read_from(msg.read_messages(spark, data_dir), positions)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far stored positions trail each partition's end."""
    return offsets.consumer_lag(msg.read_messages(spark, data_dir), _commits(spark, data_dir))


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition ledger summary with a gap check."""
    return offsets.ledger_summary(_commits(spark, data_dir))


def starting_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition start positions for a restarted consumer."""
    return offsets.starting_offsets(msg.read_messages(spark, data_dir), _commits(spark, data_dir))


def sql_over_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """End offset per topic and partition, as SQL over the archive view."""
    arch = archive.read_archive(spark, f"{data_dir.rstrip('/')}/click_archive.parquet")
    view = f"click_archive_{uuid.uuid4().hex[:8]}"
    arch.createOrReplaceTempView(view)
    return spark.sql(offsets.ARCHIVE_END_SQL.format(view=view))


# Expected results in DuckDB SQL over the input tables, used by the tests.

STORED_POSITIONS_SQL = """
SELECT topic, "partition", max(CAST(until_offset AS BIGINT)) AS pos FROM offset_commits GROUP BY ALL
"""

GREATEST_STORED_OFFSET_SQL = """
SELECT topic, "partition", max(CAST(until_offset AS BIGINT)) AS until_offset
FROM offset_commits GROUP BY topic, "partition"
"""

END_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS messages
FROM click_messages GROUP BY topic, "partition"
"""

MESSAGES_FROM_STORED_POSITIONS_SQL = f"""
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m."timestampType"
FROM click_messages m LEFT JOIN ({STORED_POSITIONS_SQL}) p USING (topic, "partition")
WHERE p.pos IS NULL OR m."offset" >= p.pos
"""

MESSAGES_AFTER_ARCHIVE_AND_LEDGER_SQL = f"""
WITH pos AS (
  SELECT topic, "partition", max(pos) AS pos FROM (
    SELECT src_topic AS topic, src_partition AS "partition", max(src_offset) + 1 AS pos
    FROM click_archive GROUP BY ALL
    UNION ALL {STORED_POSITIONS_SQL}) GROUP BY ALL)
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m."timestampType"
FROM click_messages m LEFT JOIN pos p USING (topic, "partition")
WHERE p.pos IS NULL OR m."offset" >= p.pos
"""

CONSUMER_LAG_SQL = f"""
WITH e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset, min("offset") AS least
           FROM click_messages GROUP BY ALL)
SELECT e.topic, e."partition", e.end_offset, p.pos AS committed_offset,
       e.end_offset - coalesce(p.pos, e.least) AS lag
FROM e LEFT JOIN ({STORED_POSITIONS_SQL}) p USING (topic, "partition")
"""

STARTING_OFFSETS_SQL = f"""
SELECT e.topic, e."partition", coalesce(p.pos, -2) AS start_offset
FROM (SELECT DISTINCT topic, "partition" FROM click_messages) e
LEFT JOIN ({STORED_POSITIONS_SQL}) p USING (topic, "partition")
"""

LEDGER_SUMMARY_SQL = """
WITH t AS (SELECT topic, "partition", batch_id, committed_at,
                  CAST(from_offset AS BIGINT) AS f, CAST(until_offset AS BIGINT) AS u FROM offset_commits),
base AS (SELECT topic, "partition", count(*) AS "rows", count(DISTINCT batch_id) AS batches,
                min(f) AS first_offset, max(u) AS until_offset FROM t GROUP BY ALL),
re AS (SELECT topic, "partition", count(*) FILTER (WHERE n >= 2) AS reruns
       FROM (SELECT topic, "partition", batch_id, count(DISTINCT committed_at) AS n FROM t GROUP BY ALL) GROUP BY ALL),
r AS (SELECT DISTINCT topic, "partition", f, u FROM t),
g AS (SELECT topic, "partition",
             bool_and(coalesce(f = prev_u, true)) AS chained
      FROM (SELECT *, lag(u) OVER (PARTITION BY topic, "partition" ORDER BY f, u) AS prev_u FROM r)
      GROUP BY ALL)
SELECT base.topic, base."partition", "rows", batches, reruns, first_offset, until_offset, chained AS gap_free
FROM base JOIN re USING (topic, "partition") JOIN g USING (topic, "partition")
"""

ARCHIVE_END_OFFSETS_SQL = """
SELECT src_topic AS topic, src_partition AS "partition", max(src_offset) + 1 AS until_offset
FROM click_archive GROUP BY ALL
"""
