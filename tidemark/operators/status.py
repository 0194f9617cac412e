"""User status: each user's newest click, narrowed to session, cart amount
and visit time, and the serving table that stores it.

The newest click is the one with the greatest (date, src_partition,
src_offset, src_topic). The order is total over positions, so the result
does not depend on row order or on how the input is split; copies of one
position are identical and never change the winner. All output columns of a
user come from the same click.

Every per-user choice is a ``max_by`` aggregation: Spark combines it on the
map side, so even a user who sends a third of all clicks leaves one row per
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefn import instant_to_millis, millis_to_instant
from tidemark.schemas import CLICK_COLUMNS, POSITION_COLUMNS, STATUS_TO_STORED

EVENT_ORDER = ["date", "src_partition", "src_offset", "src_topic"]


def newest_by(df: DataFrame, keys: list[str], order: list[Column | str], values: list[str],
              winner: str = "w") -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest
    ``order`` tuple."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.struct(*order_cols)).alias(winner))
        .select(*keys, *[F.col(f"{winner}.{v}").alias(v) for v in values])
    )


def identified(clicks: DataFrame) -> DataFrame:
    """Clicks that carry a user id; only null counts as anonymous."""
    return clicks.where(F.col("user_id").isNotNull())


def named_users(clicks: DataFrame) -> DataFrame:
    """Clicks whose user id is neither null nor empty."""
    return clicks.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))


def latest_click_per_user(clicks: DataFrame) -> DataFrame:
    """Each identified user's newest click, all columns from that click."""
    values = [c for c in CLICK_COLUMNS + POSITION_COLUMNS if c != "user_id"]
    latest = newest_by(identified(clicks), ["user_id"], EVENT_ORDER, values)
    return latest.select(*CLICK_COLUMNS, *POSITION_COLUMNS)


def project_status(clicks: DataFrame) -> DataFrame:
    """Narrow clicks to the four status columns (plus their position)."""
    return clicks.select(
        "user_id",
        F.col("session_id").alias("last_session_id"),
        "cart_amount",
        millis_to_instant(F.col("date")).alias("last_visit_time"),
        *[c for c in POSITION_COLUMNS if c in clicks.columns],
    )


def to_stored_names(status: DataFrame) -> DataFrame:
    """Rename status columns to the names the serving table stores."""
    return status.withColumnsRenamed(STATUS_TO_STORED).select(*STATUS_TO_STORED.values())


def status_rows(clicks: DataFrame) -> DataFrame:
    """Status per identified user from the newest click, engine names."""
    latest = newest_by(identified(clicks), ["user_id"], EVENT_ORDER, ["session_id", "cart_amount", "date"])
    return project_status(latest)


def stored_rows_from_clicks(clicks: DataFrame) -> DataFrame:
    """Serving-table rows for users with a non-empty id, from the newest click."""
    return to_stored_names(status_rows(named_users(clicks)))


def winner_rows(clicks: DataFrame) -> DataFrame:
    """Serving-table rows of non-empty users with the order columns of their
    newest click, as the status table stores one batch."""
    values = ["session_id", "cart_amount", *EVENT_ORDER]
    latest = newest_by(named_users(clicks), ["user_id"], EVENT_ORDER, values)
    return latest.select(
        F.col("user_id").alias("userid"),
        F.col("session_id").alias("lastsessionid"),
        F.col("cart_amount").alias("cartamount"),
        millis_to_instant(F.col("date")).alias("lastvisittime"),
        F.lit(None).cast("bigint").alias("arrival_interval"),
        *EVENT_ORDER,
    )


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The serving table after writing ``incoming`` rows keyed by userid.

    Incoming users replace their whole row; stored users without an
    incoming row keep theirs. Implemented as an anti-join plus a union, so
    applying the same rows twice gives the same table.
    """
    kept = stored.join(incoming.select("userid"), "userid", "left_anti")
    return kept.unionByName(incoming)


def change_report(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """How ``incoming`` rows would change the stored table, user by user."""
    old = stored.select(
        "userid",
        F.col("lastsessionid").alias("o_session"),
        F.col("cartamount").alias("o_cart"),
        F.col("lastvisittime").alias("o_time"),
        F.lit(True).alias("o_present"),
    )
    new = incoming.select(
        "userid",
        F.col("lastsessionid").alias("n_session"),
        F.col("cartamount").alias("n_cart"),
        F.col("lastvisittime").alias("n_time"),
        F.lit(True).alias("n_present"),
    )
    both = old.join(new, "userid", "full_outer")
    o_ms = instant_to_millis(F.col("o_time"))
    n_ms = instant_to_millis(F.col("n_time"))
    same = (
        F.col("o_session").eqNullSafe(F.col("n_session"))
        & F.col("o_cart").eqNullSafe(F.col("n_cart"))
        & o_ms.eqNullSafe(n_ms)
    )
    has_old = F.col("o_present").isNotNull()
    has_new = F.col("n_present").isNotNull()
    change = (
        F.when(~has_old, F.lit("new"))
        .when(~has_new, F.lit("untouched"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("updated"))
    )
    moves_back = F.coalesce(has_old & has_new & (F.col("n_time") < F.col("o_time")), F.lit(False))
    return both.select(
        "userid",
        change.alias("change"),
        F.col("o_time").alias("old_visit_time"),
        F.col("n_time").alias("new_visit_time"),
        moves_back.alias("moves_back"),
    )


def lookup(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Answer status lookups from the stored table, ids matched exactly."""
    return (
        requests.select("request_id", "user_id")
        .join(stored.withColumnRenamed("userid", "user_id").withColumn("__hit", F.lit(True)),
              "user_id", "left")
        .select(
            "request_id",
            "user_id",
            F.coalesce(F.col("__hit"), F.lit(False)).alias("found"),
            "lastsessionid",
            "cartamount",
            "lastvisittime",
        )
    )


def open_carts(clicks: DataFrame) -> DataFrame:
    """Users whose newest click shows a cart amount above zero."""
    latest = newest_by(named_users(clicks), ["user_id"], EVENT_ORDER,
                       ["cart_amount", "session_id", "date", "event"])
    return latest.where(F.col("cart_amount") > 0).select(
        "user_id",
        "cart_amount",
        F.col("session_id").alias("last_session_id"),
        millis_to_instant(F.col("date")).alias("last_visit_time"),
        F.col("event").alias("last_event"),
    )
