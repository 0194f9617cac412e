"""Jobs that build, store and query user status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import session
from tidemark.operators import status
from tidemark.schemas import STORED_STATUS_COLUMNS
from tidemark.sources import messages as msg
from tidemark.streaming.status_table import EVENT_TIME, StatusTable


def _clicks(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    session.prepare(spark)
    return msg.clicks(spark, data_dir, distinct=distinct)


def read_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return session.read_table(spark, data_dir, "user_status").select(*STORED_STATUS_COLUMNS)


def latest_click_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified user's newest click by event time, the whole click."""
    # Copies of a position never change a maximum, so no dedupe is needed.
    return status.latest_click_per_user(_clicks(spark, data_dir))


def user_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified user's session, cart amount and visit time."""
    return status.status_rows(_clicks(spark, data_dir))


def sink_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """User status under the serving table's column names."""
    return status.to_stored_names(status.status_rows(_clicks(spark, data_dir)))


def status_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the stored serving table."""
    return read_stored(spark, data_dir)


def status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's newest click into the serving table and return the
    table after the write.

    The table is created from the stored rows; the newest clicks are written
    as one batch of the table (replacing only that batch's rows, so a
    retried write changes nothing) and the table is read back resolved.
    """
    clicks = _clicks(spark, data_dir)
    table = StatusTable(spark, f"{session.new_work_dir(spark, 'serving')}/user_status", EVENT_TIME)
    table.create(read_stored(spark, data_dir))
    table.write_batch(status.winner_rows(clicks), batch_id=0)
    return table.read()


def status_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the newest clicks would change the serving table, per user."""
    incoming = status.stored_rows_from_clicks(_clicks(spark, data_dir))
    return status.change_report(read_stored(spark, data_dir), incoming)


def serving_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each status lookup from the stored serving table."""
    requests = session.read_table(spark, data_dir, "status_lookups")
    return status.lookup(requests, read_stored(spark, data_dir))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose newest click shows a non-empty cart."""
    return status.open_carts(_clicks(spark, data_dir))


def status_create_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the serving table, load the stored rows, create it again (a
    no-op on an existing table) and return its rows."""
    table = StatusTable(spark, f"{session.new_work_dir(spark, 'serving')}/user_status")
    table.create(read_stored(spark, data_dir))
    table.create()
    return table.read()


# Expected results in DuckDB SQL over the input tables, used by the tests.

STORED_STATUS_SQL = "SELECT userid, lastsessionid, cartamount, lastvisittime FROM user_status"

STATUS_LOOKUPS_SQL = """
SELECT r.request_id, r.user_id, s.userid IS NOT NULL AS found, s.lastsessionid, s.cartamount, s.lastvisittime
FROM status_lookups r LEFT JOIN user_status s ON s.userid = r.user_id
"""
