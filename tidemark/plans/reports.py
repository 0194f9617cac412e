"""Report jobs over the clicks decoded from the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import session
from tidemark.operators import reports
from tidemark.sources import archive
from tidemark.sources import messages as msg


def over_archive(spark: SparkSession, archive_path: str, report) -> DataFrame:
    """Run a report of ``tidemark.operators.reports`` over the decoded click
    archive instead of the message table.

    At scale this is the usual way to run reports: the archive holds each
    position once, already decoded and columnar, so a report reads only
    its columns (and only the days it filters on) instead of parsing every
    payload again. ``report`` is e.g. ``reports.daily_active_users``.
    """
    return report(archive.read_archive(spark, archive_path))


def _clicks(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Accepted clicks with the ``columns`` a report reads, each position
    once; without ``columns``, whole clicks with copies kept (for reports
    that copies cannot change)."""
    session.prepare(spark)
    if columns is None:
        return msg.clicks(spark, data_dir, distinct=False)
    return msg.click_columns(spark, data_dir, columns)


def clicks_per_day_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and users per UTC day and event type."""
    return reports.clicks_per_day_event(_clicks(spark, data_dir, ["date", "event", "user_id"]))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and clicks per UTC day."""
    return reports.daily_active_users(_clicks(spark, data_dir, ["date", "user_id"]))


def new_sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions started and distinct sessions seen per UTC day."""
    return reports.new_sessions_per_day(_clicks(spark, data_dir, ["date", "init_session", "session_id"]))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per session."""
    return reports.session_summary(_clicks(spark, data_dir, ["session_id", "user_id", "date", "cart_amount", "event"]))


def purchase_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per UTC day and partner."""
    return reports.purchase_revenue_by_day(_clicks(spark, data_dir, ["date", "event", "partner_id", "cart_amount"]))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, adders, buyers and full-funnel users per UTC day."""
    # Only per-(day, user) flags are computed, so copies change nothing.
    return reports.conversion_funnel(_clicks(spark, data_dir))


def top_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent normalised search queries."""
    return reports.top_search_queries(_clicks(spark, data_dir, ["search_query", "user_id"]))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most clicked pages."""
    return reports.top_pages(_clicks(spark, data_dir, ["current_url", "user_id"]))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and sessions per referring host."""
    return reports.referrer_hosts(_clicks(spark, data_dir, ["referrer", "session_id"]))


def category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and users per category tag."""
    return reports.category_clicks(_clicks(spark, data_dir, ["category", "user_id"]))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity view."""
    return reports.user_activity(_clicks(spark, data_dir, ["user_id", "session_id", "date", "event"]))


def partner_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, purchases and name variants per partner."""
    return reports.partner_clicks(_clicks(spark, data_dir, ["partner_id", "partner_name", "event"]))


def country_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and users per country and language."""
    return reports.country_language_mix(_clicks(spark, data_dir, ["country", "language", "user_id"]))


def hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with most clicks."""
    return reports.hot_users(_clicks(spark, data_dir, ["user_id"]))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct active users per day."""
    # A distinct-count sketch is insensitive to copies.
    return reports.approx_daily_active_users(_clicks(spark, data_dir))


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail session durations per topic."""
    # The two-click rule counts clicks, so positions are made distinct.
    return reports.session_duration_quantiles(_clicks(spark, data_dir, ["session_id", "date"]))


def cart_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile cart amounts per day."""
    return reports.cart_amount_quantiles(_clicks(spark, data_dir, ["date", "cart_amount"]))
