"""Dashboard reports over decoded clicks.

All reports take clicks with one row per position. Counts of distinct users
or sessions are exact ``count(DISTINCT ...)`` aggregations, which Spark
plans as two partial aggregations: the distinct pairs are combined on the
map side before each shuffle, so a user with a third of all clicks adds
one row per map task, not a third of the data, to any single reducer.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import text
from tidemark.functions.timefn import millis_to_instant, millis_to_utc_day
from tidemark.operators.status import EVENT_ORDER, named_users


def _day(df: DataFrame) -> Column:
    return millis_to_utc_day(F.col("date"))


def _is_purchase() -> Column:
    return F.coalesce(text.event_name(F.col("event")) == "purchase", F.lit(False))


def _non_empty_user() -> Column:
    return F.when(F.col("user_id") != "", F.col("user_id"))


def clicks_per_day_event(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users per UTC day and normalised event name."""
    return (
        clicks.select(_day(clicks).alias("dt"), text.event_name(F.col("event")).alias("event"), "user_id")
        .groupBy("dt", "event")
        .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users"))
    )


def audience_cube(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users for every combination of day, country,
    partner and event, and for every subset of these four.

    ``all_*`` flags mark the dimensions a row does not tell apart; a null
    without the flag is a value like any other. Clicks are first reduced to
    one row per finest combination and user. These rows are brought together
    by user, so that the sixteen-fold expansion and the search for distinct
    users stay inside a task, and only counts are shuffled after it.
    Anonymous clicks are no one's and are dealt out by their dimensions.
    """
    flags = {"all_days": "dt", "all_countries": "country", "all_partners": "partner_id", "all_events": "event"}
    names = list(flags.values())
    dealt = F.when(F.col("user_id").isNull(), F.xxhash64(*names))
    fine = (
        clicks.select(_day(clicks).alias("dt"), text.country_code(F.col("country")).alias("country"), "partner_id",
                      text.event_name(F.col("event")).alias("event"), _non_empty_user().alias("user_id"))
        .groupBy(*names, "user_id", dealt.alias("dealt"))
        .agg(F.count(F.lit(1)).alias("n"))
        .repartition("user_id", "dealt")
    )
    subsets = [
        F.struct(*[F.lit(name in left).alias(flag) for flag, name in flags.items()],
                 *[F.when(F.lit(name not in left), F.col(name)).alias(name) for name in names])
        for size in range(len(names) + 1) for left in combinations(names, size)
    ]
    return (
        fine.select("user_id", "dealt", "n", F.inline(F.array(*subsets)))
        .groupBy(*flags, *names, "user_id", "dealt").agg(F.sum("n").alias("n"))
        .groupBy(*flags, *names).agg(F.sum("n").alias("clicks"), F.count("user_id").alias("users"))
    )


def daily_active_users(clicks: DataFrame) -> DataFrame:
    """Distinct non-empty users and all clicks per UTC day."""
    return (
        clicks.select(_day(clicks).alias("dt"), _non_empty_user().alias("user_id"))
        .groupBy("dt")
        .agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("clicks"))
    )


def new_sessions_per_day(clicks: DataFrame) -> DataFrame:
    """Sessions started (init_session true) and distinct sessions per day."""
    return (
        clicks.select(_day(clicks).alias("dt"), "init_session", "session_id")
        .groupBy("dt")
        .agg(
            F.count(F.when(F.col("init_session"), F.lit(1))).alias("sessions_started"),
            F.countDistinct("session_id").alias("distinct_sessions"),
        )
    )


def session_summary(clicks: DataFrame) -> DataFrame:
    """Clicks, users, first and last visit, duration, last cart amount and
    purchase flag per session."""
    order = F.struct(*[F.col(c) for c in EVENT_ORDER])
    return (
        clicks.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.countDistinct("user_id").alias("users"),
            F.min("date").alias("first_ms"),
            F.max("date").alias("last_ms"),
            F.max_by("cart_amount", order).alias("last_cart_amount"),
            F.max(_is_purchase()).alias("purchased"),
        )
        .select(
            "session_id",
            "clicks",
            "users",
            millis_to_instant(F.col("first_ms")).alias("first_visit"),
            millis_to_instant(F.col("last_ms")).alias("last_visit"),
            (F.col("last_ms") - F.col("first_ms")).alias("duration_ms"),
            "last_cart_amount",
            "purchased",
        )
    )


def purchase_revenue_by_day(clicks: DataFrame) -> DataFrame:
    """Purchases and their summed cart amounts per day and partner."""
    return (
        clicks.where(_is_purchase())
        .select(_day(clicks).alias("dt"), "partner_id", "cart_amount")
        .groupBy("dt", "partner_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("cart_amount").alias("revenue"))
    )


def daily_metrics(clicks: DataFrame) -> DataFrame:
    """Clicks, users, sessions, purchases and revenue per UTC day."""
    bought = _is_purchase()
    return (
        clicks.select(_day(clicks).alias("dt"), _non_empty_user().alias("user_id"), "session_id", "cart_amount", bought.alias("bought"))
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.countDistinct("user_id").alias("users"),
            F.countDistinct("session_id").alias("sessions"),
            F.count_if("bought").alias("purchases"),
            F.coalesce(F.sum(F.when(F.col("bought"), F.col("cart_amount"))), F.lit(0.0)).alias("revenue"),
        )
    )


def conversion_funnel(clicks: DataFrame) -> DataFrame:
    """Per day, users who viewed, added to cart, purchased, and did all three.

    One pass: each (day, user) is reduced to three flags, then counted.
    """
    ev = text.event_name(F.col("event"))
    per_user = (
        named_users(clicks)
        .select(_day(clicks).alias("dt"), "user_id", ev.alias("ev"))
        .groupBy("dt", "user_id")
        .agg(
            F.max(F.coalesce(F.col("ev") == "view", F.lit(False))).alias("v"),
            F.max(F.coalesce(F.col("ev") == "add_to_cart", F.lit(False))).alias("a"),
            F.max(F.coalesce(F.col("ev") == "purchase", F.lit(False))).alias("p"),
        )
    )
    return per_user.groupBy("dt").agg(
        F.count(F.when(F.col("v"), 1)).alias("viewers"),
        F.count(F.when(F.col("a"), 1)).alias("adders"),
        F.count(F.when(F.col("p"), 1)).alias("buyers"),
        F.count(F.when(F.col("v") & F.col("a") & F.col("p"), 1)).alias("full"),
    )


def top_n(df: DataFrame, measure: str, label: str, n: int) -> DataFrame:
    """The ``n`` rows with the greatest ``measure``, ties by ``label`` in
    code-point order, ranked from 1. The ranking window has no partition
    key, but it sees only aggregated rows and Spark keeps just the top
    ``n`` of each partition before bringing them together."""
    w = Window.orderBy(F.col(measure).desc(), F.col(label).asc())
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def top_search_queries(clicks: DataFrame, n: int = 20) -> DataFrame:
    """The most frequent search queries after normalising their text.

    Clicks are first reduced to (query text, user) pairs with their click
    counts, and only texts with non-ASCII characters go through Unicode
    normalisation (NFC leaves ASCII unchanged), so the per-row reflective
    call sees distinct texts of a few rows, not every click.
    """
    pairs = (
        clicks.where(F.col("search_query").isNotNull())
        .groupBy("search_query", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ascii_only = F.col("search_query").rlike(r"^[\x00-\x7F]*$")
    normal = pairs.withColumn("query", F.when(
        ascii_only, text.search_normal_form(F.col("search_query"), unicode=False),
    ).otherwise(text.search_normal_form(F.col("search_query"))))
    counted = (
        normal.where(F.col("query").isNotNull() & (F.col("query") != ""))
        .groupBy("query")
        .agg(F.sum("n").cast("bigint").alias("searches"), F.countDistinct("user_id").alias("users"))
    )
    return top_n(counted, "searches", "query", n).select("rank", "query", "searches", "users")


def top_pages(clicks: DataFrame, n: int = 20) -> DataFrame:
    """The most clicked pages, query strings removed."""
    counted = (
        clicks.where(F.col("current_url").isNotNull())
        .select(text.page_of(F.col("current_url")).alias("page"), "user_id")
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users"))
    )
    return top_n(counted, "clicks", "page", n).select("rank", "page", "clicks", "users")


def referrer_hosts(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct sessions per referring host."""
    return (
        clicks.select(text.referrer_host(F.col("referrer")).alias("referrer_host"), "session_id")
        .groupBy("referrer_host")
        .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("session_id").alias("sessions"))
    )


def category_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users per category tag; a tag repeated within
    one click counts once for it."""
    tagged = clicks.select("user_id", F.explode(F.array_distinct(F.col("category"))).alias("category"))
    return tagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users"))


def user_activity(clicks: DataFrame) -> DataFrame:
    """Per non-empty user: clicks, sessions, first and last visit,
    purchases and topics."""
    return (
        named_users(clicks)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.countDistinct("session_id").alias("sessions"),
            F.min("date").alias("first_ms"),
            F.max("date").alias("last_ms"),
            F.count(F.when(_is_purchase(), 1)).alias("purchases"),
            F.countDistinct("src_topic").alias("topics"),
        )
        .select(
            "user_id", "clicks", "sessions",
            millis_to_instant(F.col("first_ms")).alias("first_visit"),
            millis_to_instant(F.col("last_ms")).alias("last_visit"),
            "purchases", "topics",
        )
    )


def partner_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks and purchases per partner, with the number of distinct names
    and the most frequent name (ties to the least in code-point order).

    One pass: counts per (partner, name), then per partner.
    """
    per_name = (
        clicks.select("partner_id", "partner_name", _is_purchase().alias("purchase"))
        .groupBy("partner_id", "partner_name")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("purchase"), 1)).alias("p"))
    )
    named = F.col("partner_name").isNotNull()
    return per_name.groupBy("partner_id").agg(
        F.sum("n").cast("bigint").alias("clicks"),
        F.sum("p").cast("bigint").alias("purchases"),
        F.count(F.when(named, 1)).alias("name_variants"),
        # Greatest count first, then the least name: the minimum of
        # (-count, name) over named rows.
        F.min(F.when(named, F.struct((-F.col("n")).alias("neg"), F.col("partner_name").alias("name"))))
        .getField("name").alias("top_name"),
    )


def country_language_mix(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users per normalised country and language."""
    return (
        clicks.select(text.country_code(F.col("country")).alias("country"), "language", "user_id")
        .groupBy("country", "language")
        .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users"))
    )


def hot_users(clicks: DataFrame, n: int = 10) -> DataFrame:
    """The users with most clicks and their share of all users' clicks."""
    per_user = named_users(clicks).groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"))
    # The total is a scalar subquery: one number, computed once.
    total = per_user.agg(F.sum("clicks")).scalar()
    top = top_n(per_user, "clicks", "user_id", n)
    return top.select("rank", "user_id", "clicks", (F.col("clicks") / total).alias("share"))


def approx_daily_active_users(clicks: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty users per day.

    A relative standard deviation of 1% keeps every estimate well inside
    5% of the exact count, with a fixed sketch size per day."""
    return (
        clicks.select(_day(clicks).alias("dt"), _non_empty_user().alias("user_id"))
        .groupBy("dt")
        .agg(F.approx_count_distinct("user_id", relative_sd).cast("double").alias("users_estimate"))
    )


def session_duration_quantiles(clicks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of session durations per topic.

    Sessions are non-null session ids with two or more clicks in a topic.
    ``percentile_approx`` keeps a bounded sketch per topic; an accuracy of
    10000 bounds the rank error to 0.01% of the sessions.
    """
    sessions = (
        clicks.where(F.col("session_id").isNotNull())
        .groupBy("src_topic", "session_id")
        .agg(F.count(F.lit(1)).alias("n"), (F.max("date") - F.min("date")).alias("duration"))
        .where(F.col("n") >= 2)
    )
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        sessions.groupBy("src_topic")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select(
            F.col("src_topic").alias("topic"), "sessions",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def cart_amount_quantiles(clicks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of positive cart amounts per day."""
    q = F.percentile_approx("cart_amount", [0.5, 0.95], accuracy)
    return (
        clicks.where(F.col("cart_amount") > 0)
        .select(_day(clicks).alias("dt"), "cart_amount")
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("clicks"), q.alias("q"))
        .select("dt", "clicks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )
