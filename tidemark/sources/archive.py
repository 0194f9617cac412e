"""The day-partitioned Parquet click archive.

Layout: ``<path>/dt=YYYY-MM-DD/part-*.parquet`` holding the 17 click fields
and the source position (``src_topic``, ``src_partition``, ``src_offset``).
A position is stored once; appends skip positions already present, so a
retried append adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefn import millis_to_utc_day
from tidemark.schemas import ARCHIVE, ARCHIVE_COLUMNS, CLICK_COLUMNS, POSITION_COLUMNS
from tidemark.sources.versions import Versions


def with_day(clicks: DataFrame) -> DataFrame:
    """Clicks with ``dt``, the UTC calendar day of ``date``."""
    return clicks.select(*CLICK_COLUMNS, *POSITION_COLUMNS, millis_to_utc_day(F.col("date")).alias("dt"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read with its fixed schema.

    A path that does not exist is empty history: zero rows with the archive
    schema. Any other failure, such as an unreadable file, is raised.
    """
    try:
        return spark.read.schema(ARCHIVE).parquet(path).select(*ARCHIVE_COLUMNS)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], ARCHIVE)
        raise


def _path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(ARCHIVE).parquet(path)
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def append(spark: SparkSession, clicks: DataFrame, path: str) -> int:
    """Append clicks to the archive, each position once, partitioned by dt.

    Positions already archived are skipped with a left anti-join on the
    position. The existing archive is read only for the days being written,
    so the check stays proportional to the new data, and a retried append
    changes nothing. The list of days has one entry per calendar day of the
    years 1 to 9999 at most. Returns the number of rows written; an empty
    input writes nothing.
    """
    rows = with_day(clicks).distinct().persist()
    try:
        days = [r["dt"] for r in rows.select("dt").distinct().collect()]
        if not days:
            return 0
        fresh = rows
        if _path_exists(spark, path):
            existing = read_archive(spark, path).where(F.col("dt").isin(days)).select("dt", *POSITION_COLUMNS)
            fresh = rows.join(existing, ["dt", *POSITION_COLUMNS], "left_anti")
        written = Observation()
        # Rebalance by day: few, full files per day, hot days split.
        fresh = fresh.hint("rebalance", "dt").observe(written, F.count(F.lit(1)).alias("rows"))
        fresh.write.mode("append").partitionBy("dt").parquet(path)
        return written.get["rows"]
    finally:
        rows.unpersist()


def compact(spark: SparkSession, source: str, target_root: str) -> str:
    """Rewrite an archive without repeated positions and with fewer, larger
    files per day.

    Each run adds a version under ``target_root``; readers see it once it is
    complete (``Versions(spark, target_root).current``). Returns its path.
    """
    # Rows sharing a position are identical, so a hash distinct drops them.
    rows = read_archive(spark, source).distinct().hint("rebalance", "dt")
    return Versions(spark, target_root).publish(lambda folder: rows.write.partitionBy("dt").parquet(f"{folder}/clicks")) + "/clicks"


def day_range(archive: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Archived rows with ``dt`` in [first_day, last_day]; on a dt-partitioned
    archive only those partitions are listed and read."""
    return archive.where(F.col("dt").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))


def clicks_per_day_event(archive: DataFrame) -> DataFrame:
    """Clicks and distinct users per stored dt and exact event text."""
    return (
        archive.select(*POSITION_COLUMNS, "dt", "event", "user_id").distinct()
        .groupBy("dt", "event")
        .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users"))
    )
