"""Everything stored about the people whom the support desk asks for."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.plans.erasure import person, requested_people
from tidemark.sources import archive
from tidemark.sources import messages as msg
from tidemark.sources.person_clicks import PersonClicks


@dataclass
class Records:
    """What is stored about some people."""

    clicks: DataFrame
    status: DataFrame


def hand_over(clicks: PersonClicks, status: DataFrame, people: DataFrame) -> Records:
    """The clicks and the stored status rows of ``people`` (user_id)."""
    of_people = status.join(people.select(F.col("user_id").alias("person")), person(F.col("userid")) == F.col("person"), "left_semi")
    return Records(clicks.of(people), of_people.distinct())


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out archived and new clicks by person, then hand over those of
    everyone whom the support desk asked about. Their stored status is
    written beside the clicks, to ``status``."""
    session.prepare(spark)
    root = session.new_work_dir(spark, "user-history")
    clicks = PersonClicks(spark, f"{root}/clicks")
    clicks.add(archive.read_archive(spark, f"{data_dir.rstrip('/')}/click_archive.parquet"), "archive", 0)
    clicks.add(msg.clicks(spark, data_dir, distinct=False), "stream", 1)
    people = requested_people(session.read_table(spark, data_dir, "status_lookups"))
    records = hand_over(clicks, session.read_table(spark, data_dir, "user_status"), people)
    records.status.write.parquet(f"{root}/status")
    return records.clicks
