"""Jobs about user status over time and across processing modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import session
from tidemark.operators import history
from tidemark.sources import messages as msg


def _clicks_with_time(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    session.prepare(spark)
    return msg.clicks(spark, data_dir, extra=("timestamp",), distinct=distinct)


def status_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status lookup answered as of its request time."""
    requests = session.read_table(spark, data_dir, "status_lookups")
    stored = session.read_table(spark, data_dir, "user_status")
    return history.status_as_of(requests, _clicks_with_time(spark, data_dir), stored)


def status_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose arrival-order and event-time statuses differ."""
    return history.mode_diff(_clicks_with_time(spark, data_dir))


def status_backward_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often arrival-order overwrites moved a user's visit time back."""
    return history.backward_moves(_clicks_with_time(spark, data_dir))
