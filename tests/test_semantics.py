"""Status edge cases, day boundaries and plan properties on rows the tests
build themselves."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import rows
from tidemark.functions.timefn import millis_to_instant, millis_to_utc_day
from tidemark.operators import status as ops
from tidemark.plans import status as status_jobs
from tidemark.schemas import CLICK

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def clicks_df(spark, rows_):
    """Clicks made up for the test: (interval, offset, user, session, cart,
    date), all in partition 0 of topic 't'."""
    data = []
    for interval, offset, user, session, cart, date in rows_:
        rec = {c: None for c in CLICK.fieldNames()}
        rec.update(user_id=user, session_id=session, cart_amount=cart, date=date, init_session=False,
                   src_topic="t", src_partition=0, src_offset=offset)
        data.append((*[rec[c] for c in CLICK.fieldNames()], T0 + dt.timedelta(seconds=5 * interval)))
    schema = CLICK.add("timestamp", "timestamp")
    return spark.createDataFrame(data, schema)


EDGE = [
    (0, 0, "u1", "s1", 10.0, 1000),   # superseded
    (0, 1, "u1", "s2", 20.0, 3000),   # newest for u1
    (0, 2, "u1", "s3", 30.0, 2000),   # out of order inside a batch
    (0, 3, "u2", "s4", 1.0, 5000),    # tie, earlier offset
    (0, 4, "u2", "s5", 2.0, 5000),    # tie, later offset wins
    (0, 5, None, "s6", 9.0, 9000),    # anonymous
    (0, 6, "u3", "s7", 7.5, 1000),    # superseded
    (1, 7, "u1", "s8", 40.0, 500),    # late, in a later batch
    (1, 8, "u3", None, 0.0, 2000),    # missing values overwrite
]


def test_latest_click_keeps_one_click_per_user(spark):
    latest = ops.latest_click_per_user(clicks_df(spark, EDGE)).collect()
    got = {r.user_id: (r.session_id, r.src_offset) for r in latest}
    assert got == {"u1": ("s2", 1), "u2": ("s5", 4), "u3": (None, 8)}


def test_empty_user_is_a_user_but_never_stored(spark):
    clicks = clicks_df(spark, [(0, 0, "", "s", 1.0, 10), (0, 1, " u", "s", 2.0, 20)])
    assert sorted(r.user_id for r in ops.latest_click_per_user(clicks).collect()) == ["", " u"]
    assert [r.userid for r in ops.stored_rows_from_clicks(clicks).collect()] == [" u"]


# Day boundaries: date in milliseconds and its UTC day.
DAYS = [
    (1704067199999, dt.date(2023, 12, 31)),
    (1704067200000, dt.date(2024, 1, 1)),
    (1704124800000, dt.date(2024, 1, 1)),
    (0, dt.date(1970, 1, 1)),
    (-1, dt.date(1969, 12, 31)),
    (1704067200, dt.date(1970, 1, 20)),
]


def test_day_boundaries_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([(d,) for d, _ in DAYS], "date long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Singapore", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [(r.date, r.dt) for r in df.select("date", millis_to_utc_day(F.col("date")).alias("dt")).collect()]
            assert got == DAYS, zone
            ms = df.select(F.unix_millis(millis_to_instant(F.col("date"))).alias("ms")).collect()
            assert [r.ms for r in ms] == [d for d, _ in DAYS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_on_the_jvm_and_prune(spark, small_dir):
    latest = status_jobs.latest_click_per_user(spark, small_dir)
    plan = _plan(latest)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # One shuffle for the per-user choice; copies need no extra shuffle.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_plain_scans_push_filters(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/click_archive.parquet").where(F.col("dt") == F.lit("2026-04-25").cast("date"))
    plan = _plan(df.select("user_id"))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt," in plan
    assert "ReadSchema: struct<user_id:string,dt:date>" in plan


def test_search_ranking_needs_no_python(spark, small_dir):
    from tidemark.plans import reports

    plan = _plan(reports.top_search_queries(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "TakeOrderedAndProject" in plan
