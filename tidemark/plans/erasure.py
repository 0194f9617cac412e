"""Erasing the people who asked for it from archive and stored status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.schemas import ARCHIVE, POSITION_COLUMNS, STORED_STATUS
from tidemark.sources import archive
from tidemark.sources.batch_table import BatchTable

CLIENT = "support-desk"


def person(user_id: Column) -> Column:
    """An id without spaces around it: mistyped ids mean the same person."""
    return F.trim(user_id)


def requested_people(lookups: DataFrame, client: str = CLIENT) -> DataFrame:
    """user_id of everyone whom ``client`` asked about, once."""
    asked = lookups.where(F.col("client") == client).select(person(F.col("user_id")).alias("user_id"))
    return asked.where(F.col("user_id") != "").distinct()


def stored_ids(rows: DataFrame, column: str, people: DataFrame) -> DataFrame:
    """The people's ids as the rows spell them, spaces included."""
    ids = rows.select(F.col(column).alias("spelt")).distinct()
    return ids.join(people, person(F.col("spelt")) == F.col("user_id"), "left_semi")


def erase_people(clicks: BatchTable, status: BatchTable, people: DataFrame) -> DataFrame:
    """Erase ``people`` (user_id) from both tables; returns what was removed:
    user_id, archived_clicks, days and status_rows, zero where nothing was."""
    rows, statuses = clicks.read(), status.read()
    # Counted and collected first: afterwards the rows are gone. One row per request.
    of_clicks = rows.select("user_id", "dt", *POSITION_COLUMNS).groupBy(person(F.col("user_id")).alias("user_id")).agg(
        F.countDistinct(*POSITION_COLUMNS).alias("archived_clicks"), F.countDistinct("dt").alias("days"))
    of_status = statuses.groupBy(person(F.col("userid")).alias("user_id")).agg(F.count(F.lit(1)).alias("status_rows"))
    counted = people.join(of_clicks, "user_id", "left").join(of_status, "user_id", "left").na.fill(0)
    report = BatchTable(people.sparkSession, session.new_work_dir(people.sparkSession, "erasure"), counted.schema)
    report.write_batch(counted, 0)
    for table, column in ((clicks, "user_id"), (status, "userid")):
        table.erase(column, stored_ids(table.read(), column, people))
    return report.read()


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase everyone whom the support desk asked about from a copy of the
    archive and of the stored status, which this job makes for itself."""
    root = session.new_work_dir(spark, "erased")
    clicks = BatchTable(spark, f"{root}/clicks", ARCHIVE, fold=lambda rows: rows, partition_by=("dt",))
    clicks.write_batch(archive.read_archive(spark, f"{data_dir.rstrip('/')}/click_archive.parquet").hint("rebalance", "dt"), 0)
    status = BatchTable(spark, f"{root}/status", STORED_STATUS)
    status.write_batch(session.read_table(spark, data_dir, "user_status"), 0)
    return erase_people(clicks, status, requested_people(session.read_table(spark, data_dir, "status_lookups")))
