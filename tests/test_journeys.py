"""Reports over archive and stream together, against plain Python."""

import datetime as dt
import glob
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import plain_clicks, prow, rows, utc_day
from tidemark.plans import journeys
from tidemark.schemas import CLICK


@pytest.fixture(scope="module")
def clicks(odd_dir):
    """All clicks of both tables, each position once, in event order."""
    found = {}
    for c in pq.read_table(f"{odd_dir}/click_archive.parquet").to_pylist() + plain_clicks(odd_dir).astype(object).to_dict("records"):
        found[c["src_topic"], c["src_partition"], c["src_offset"]] = {k: None if v != v else v for k, v in c.items() if k != "category"}
    return sorted(found.values(), key=lambda c: (c["date"], c["src_partition"], c["src_offset"], c["src_topic"]))


def is_purchase(c):
    return c["event"] is not None and c["event"].strip().lower() == "purchase"


def users_by_day(clicks):
    days = defaultdict(set)
    for c in clicks:
        if c["user_id"]:
            days[utc_day(c["date"])].add(c["user_id"])
    return days


def test_page_flow(spark, odd_dir, clicks):
    sessions, moves = defaultdict(list), defaultdict(list)
    for c in clicks:
        if c["session_id"] is not None:
            sessions[c["session_id"]].append(c["page_type"])
    for name, pages in sessions.items():
        for i, page in enumerate(pages):
            last = i + 1 == len(pages)
            moves[page, None if last else pages[i + 1], last].append(name)
    assert rows(journeys.page_flow(spark, odd_dir)) == prow((*k, len(v), len(set(v))) for k, v in moves.items())


def host(url):
    found = re.search(r"://([^/?#]*)", url or "")
    return found[1].lower() or None if found else None


def test_purchase_attribution(spark, odd_dir, clicks):
    own = {host(c["current_url"]) for c in clicks}
    last, sums = {}, defaultdict(lambda: [0, 0.0])
    for c in clicks:
        site = host(c["referrer"])
        site = None if site in own else site
        if c["session_id"] is not None:
            site = last[c["session_id"]] = site or last.get(c["session_id"])
        if is_purchase(c):
            sums[site or "(none)"][0] += 1
            sums[site or "(none)"][1] += c["cart_amount"]
    got = {r.source: (r.purchases, r.revenue) for r in journeys.purchase_attribution(spark, odd_dir).collect()}
    assert got.keys() == sums.keys() and len(got) > 1
    for source, (purchases, revenue) in sums.items():
        assert got[source] == (purchases, pytest.approx(revenue))


def test_rolling_active_users(spark, odd_dir, clicks):
    days = users_by_day(clicks)

    def active(day, width):
        return len(set().union(*(days.get(day - dt.timedelta(i), ()) for i in range(width) if day.toordinal() > i)))

    want = prow((day, active(day, 1), active(day, 7), active(day, 28)) for day in days)
    assert rows(journeys.rolling_active_users(spark, odd_dir)) == want


def test_weekly_retention(spark, odd_dir, clicks):
    weeks = defaultdict(set)
    for day, users in users_by_day([c for c in clicks if c["date"] >= 100_000_000_000]).items():
        for user in users:
            weeks[user].add(day - dt.timedelta(day.weekday()))
    counts = defaultdict(int)
    for active in weeks.values():
        for week in active:
            counts[min(active), (week - min(active)).days // 7] += 1
    want = prow((first, n, users, users / counts[first, 0]) for (first, n), users in counts.items())
    assert rows(journeys.weekly_retention(spark, odd_dir)) == want


def metrics_of(found):
    """Clicks, users, sessions, purchases and revenue of some clicks."""
    bought = [c["cart_amount"] for c in found if is_purchase(c)]
    users, sessions = ({c[k] for c in found} - gone for k, gone in (("user_id", {None, ""}), ("session_id", {None})))
    return len(found), len(users), len(sessions), len(bought), pytest.approx(sum(bought))


def day_clicks(spark, day, offsets, user):
    """Made-up clicks of one day of 1970."""
    rows_ = [(user, f"s{o}", "purchase", 2.0, day * 86_400_000 + o, "t", 0, o) for o in offsets]
    table = spark.createDataFrame(rows_, "user_id string, session_id string, event string, cart_amount double, date long, "
                                         "src_topic string, src_partition int, src_offset long")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in CLICK.fields if f.name not in table.columns]
    return table.select("*", *missing).select(*CLICK.fieldNames())


def test_purchase_attribution_decodes_once(spark, odd_dir):
    plan = journeys.purchase_attribution(spark, odd_dir)._jdf.queryExecution().toString()
    assert "from_json" not in plan
