"""How visitors move through sessions and come back over days and weeks.

Sessions are cut into hours: most of the work runs in windows over one
session's hour, and only one row per session and hour is ordered over the
whole session. A session that never ends therefore fills no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import text
from tidemark.functions.timefn import millis_to_utc_day
from tidemark.operators.status import EVENT_ORDER, named_users

MS_PER_HOUR = 3_600_000
# Smaller dates are absent ones or were sent in seconds.
FIRST_PLAUSIBLE_MS = 100_000_000_000
SESSION_HOUR = ["session_id", "hour"]


def _with_hour(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("hour", F.floor(F.col("date") / F.lit(MS_PER_HOUR)))


def page_flow(clicks: DataFrame) -> DataFrame:
    """Moves between page types inside sessions, and exits.

    A session's last click is its exit, with a null next page type.
    """
    order = Window.partitionBy(*SESSION_HOUR).orderBy(*EVENT_ORDER)
    page = F.struct("page_type")
    placed = (
        _with_hour(clicks.where(F.col("session_id").isNotNull()))
        .withColumn("next", F.lead(page).over(order))
        .withColumn("opens_hour", F.row_number().over(order) == 1)
    )
    inside = placed.where(F.col("next").isNotNull()).select("session_id", "page_type", "next")
    hours = placed.groupBy(*SESSION_HOUR).agg(
        F.max(F.when(F.col("opens_hour"), page)).alias("first"), F.max(F.when(F.col("next").isNull(), page)).alias("last")
    )
    later = F.lead("first").over(Window.partitionBy("session_id").orderBy("hour"))
    between = hours.select("session_id", F.col("last.page_type").alias("page_type"), later.alias("next"))
    return (
        inside.unionByName(between)
        .groupBy("page_type", F.col("next.page_type").alias("next_page_type"), F.col("next").isNull().alias("is_exit"))
        .agg(F.count(F.lit(1)).alias("moves"), F.countDistinct("session_id").alias("sessions"))
    )


def purchase_attribution(clicks: DataFrame) -> DataFrame:
    """Purchases and revenue per outside site that last led into the session.

    A site is outside if no click's own URL lies on it. A purchase without
    such a site before it in its session counts for '(none)'; one without a
    session looks only at its own referrer.
    """
    own = clicks.select(text.url_host(F.col("current_url")).alias("host")).where("host is not null").distinct()
    purchase = F.coalesce(text.event_name(F.col("event")) == "purchase", F.lit(False))
    seen = clicks.select("session_id", "cart_amount", *EVENT_ORDER, purchase.alias("purchase"), text.url_host(F.col("referrer")).alias("host"))
    outside = seen.select("host").where("host is not null").distinct().join(own, "host", "left_anti")
    sites = outside.select("host", F.col("host").alias("site"))
    told = _with_hour(seen.join(sites, "host", "left").where(F.col("purchase") | F.col("site").isNotNull()))

    upto = Window.partitionBy(*SESSION_HOUR).orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_session = told.where(F.col("session_id").isNotNull())
    bought = in_session.withColumn("site", F.last("site", ignorenulls=True).over(upto)).where("purchase")
    hour_site = F.max_by("site", F.when(F.col("site").isNotNull(), F.struct(*EVENT_ORDER)))
    before = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        in_session.groupBy(*SESSION_HOUR).agg(hour_site.alias("hour_site"))
        .select(*SESSION_HOUR, F.last("hour_site", ignorenulls=True).over(before).alias("earlier_site"))
    )
    credited = bought.join(earlier, SESSION_HOUR).select(F.coalesce("site", "earlier_site").alias("source"), "cart_amount")
    alone = told.where(F.col("session_id").isNull() & F.col("purchase")).select(F.col("site").alias("source"), "cart_amount")
    return (
        credited.unionByName(alone)
        .groupBy(F.coalesce("source", F.lit("(none)")).alias("source"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("cart_amount").alias("revenue"))
    )


def rolling_active_users(clicks: DataFrame) -> DataFrame:
    """Distinct users of the last 1, 7 and 28 days, for each day with users.

    A user counts from an active day until the window leaves it or the next
    active day takes over. Adding up these starts and ends over the days
    gives the counts without repeating a user for every day of a window.
    """
    number = F.unix_date(millis_to_utc_day(F.col("date"))).alias("day")
    days = named_users(clicks).select("user_id", number).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))

    def change(day: Column, one: int, week: int, month: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(n).alias(c) for n, c in ((one, "one"), (week, "week"), (month, "month"))])

    changes = days.withColumn("following", following).select(
        F.inline(
            F.array(
                change(F.col("day"), 1, 1, 1),
                change(F.least(F.col("day") + 7, "following"), 0, -1, 0),
                change(F.least(F.col("day") + 28, "following"), 0, 0, -1),
            )
        )
    )
    # One row per day from here on.
    per_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("one", "week", "month")])
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        F.date_from_unix_date("day").alias("dt"),
        F.col("one").alias("users_1"),
        F.sum("week").over(upto).alias("users_7"),
        F.sum("month").over(upto).alias("users_28"),
    ).where("users_1 > 0")


def weekly_retention(clicks: DataFrame) -> DataFrame:
    """Users of each starting week who are active in the weeks after it."""
    monday = F.trunc(millis_to_utc_day(F.col("date")), "week").alias("week")
    weeks = named_users(clicks).where(F.col("date") >= FIRST_PLAUSIBLE_MS).select("user_id", monday).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    counts = (
        weeks.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    everyone = F.max("users").over(Window.partitionBy("cohort_week"))  # all are active in their first week
    return counts.withColumn("share", F.col("users") / everyone)
