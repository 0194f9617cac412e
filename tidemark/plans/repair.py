"""Bringing quarantined records back as clicks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions.decode import payload_text
from tidemark.functions.repair import with_repaired
from tidemark.functions.timefn import millis_to_utc_day
from tidemark.schemas import ARCHIVE_COLUMNS, QUARANTINE
from tidemark.sources import archive
from tidemark.sources import messages as msg


@dataclass
class Repair:
    """Clicks won back, with the repairs made, and records still rejected."""

    clicks: DataFrame
    rejected: DataFrame


def repair_records(quarantined: DataFrame, archive_path: str) -> Repair:
    """Repair quarantined records (position, value) and append the clicks to
    the archive, which holds each position once however often this runs."""
    spark = quarantined.sparkSession
    tried = with_repaired(quarantined.withColumn("payload", payload_text(F.col("value"))), "payload")
    # Stored: three readers follow.
    path = session.new_work_dir(spark, "repaired")
    tried.drop("payload").write.parquet(path)
    tried = spark.read.schema(tried.drop("payload").schema).parquet(path)
    won = tried.where("accepted")
    archive.append(spark, won, archive_path)
    clicks = won.withColumn("dt", millis_to_utc_day(F.col("date"))).select(*ARCHIVE_COLUMNS, "repairs")
    return Repair(clicks, tried.where("not accepted").select(*QUARANTINE.fieldNames()))


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the rejected records of the message table; returns the clicks
    won back. The rest stays in ``quarantine``, beside the ``archive``."""
    session.prepare(spark)
    root = session.new_work_dir(spark, "repair")
    decoded = msg.decode_messages(msg.spread(msg.read_messages(spark, data_dir)), keep=("value",))
    repair = repair_records(msg.rejected_records(decoded), f"{root}/archive")
    repair.rejected.write.parquet(f"{root}/quarantine")
    return repair.clicks
