"""Reports over the archive and the message table together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import session
from tidemark.operators import journeys, reports
from tidemark.schemas import POSITION_COLUMNS
from tidemark.sources import archive
from tidemark.sources import messages as msg
from tidemark.sources.versions import replace_view


def _all_clicks(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """``columns`` of all archived and new clicks, each position once."""
    session.prepare(spark)
    keep = list(dict.fromkeys([*POSITION_COLUMNS, *columns]))
    archived = archive.read_archive(spark, f"{data_dir.rstrip('/')}/click_archive.parquet")
    return archived.select(*keep).unionByName(msg.clicks(spark, data_dir, distinct=False).select(*keep)).distinct()


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from one page type to the next within sessions, and exits."""
    return journeys.page_flow(_all_clicks(spark, data_dir, ["session_id", "date", "page_type"]))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per outside site that led into the session.

    The report looks at the clicks several times, so they are decoded once
    and stored under the shared folder first.
    """
    columns = ["session_id", "date", "event", "cart_amount", "current_url", "referrer"]
    clicks = _all_clicks(spark, data_dir, columns)
    stored = f"{session.new_work_dir(spark, 'purchase-attribution')}/clicks"
    clicks.write.parquet(stored)
    return journeys.purchase_attribution(spark.read.schema(clicks.schema).parquet(stored))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in the last 1, 7 and 28 days, day by day."""
    return journeys.rolling_active_users(_all_clicks(spark, data_dir, ["user_id", "date"]))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each starting week who come back in later weeks."""
    return journeys.weekly_retention(_all_clicks(spark, data_dir, ["user_id", "date"]))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users for every combination of day, country,
    partner and event, stored for dashboards as ``views/audience_cube``."""
    clicks = _all_clicks(spark, data_dir, ["date", "country", "partner_id", "event", "user_id"])
    return replace_view(reports.audience_cube(clicks), session.view_path(spark, "audience_cube"))
