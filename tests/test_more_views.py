"""More views against brute-force Python over the odd tables."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import plain_decoder
from helpers import instant, plain_clicks, prow, rows, utc_day
from tidemark.plans import ingest, quality, reports, status


@pytest.fixture(scope="module")
def messages(odd_dir):
    """Distinct positions of the message table with their decode result."""
    t = pq.read_table(f"{odd_dir}/click_messages.parquet").to_pandas()
    seen, out = set(), []
    for r in t.itertuples(index=False):
        pos = (r.topic, r.partition, r.offset)
        if pos in seen:
            continue
        seen.add(pos)
        out.append((r, plain_decoder.decode(r.value)))
    return out


@pytest.fixture(scope="module")
def clicks(odd_dir):
    return plain_clicks(odd_dir).to_dict("records")


def ts(v):
    v = v.to_pydatetime() if hasattr(v, "to_pydatetime") else v
    return v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v


def test_duplicate_payloads(spark, odd_dir, messages):
    offs = defaultdict(set)
    for r, fields in messages:
        if fields is not None:
            offs[(r.topic, r.partition, bytes(r.value))].add(r.offset)
    want = prow((t, p, v, len(o), min(o), max(o)) for (t, p, v), o in offs.items() if len(o) >= 2)
    assert rows(quality.duplicate_payloads(spark, odd_dir)) == want


def test_hourly_volume_and_malformed_rate(spark, odd_dir, messages):
    hour, day = defaultdict(lambda: [0, 0, 0]), defaultdict(lambda: [0, 0])
    for r, fields in messages:
        t = ts(r.timestamp)
        h = t.replace(minute=0, second=0, microsecond=0).replace(tzinfo=None)
        hour[(r.topic, h)][0] += 1
        hour[(r.topic, h)][1] += len(r.value) if r.value is not None else 0
        hour[(r.topic, h)][2] += fields is None
        day[(r.topic, t.date())][0] += 1
        day[(r.topic, t.date())][1] += fields is None
    assert rows(quality.hourly_message_volume(spark, odd_dir)) == prow((k[0], k[1], *v) for k, v in hour.items())
    assert rows(quality.malformed_rate(spark, odd_dir)) == prow((k[0], k[1], v[0], v[1], v[1] / v[0])
                                                                for k, v in day.items())


def test_event_lateness(spark, odd_dir, clicks):
    bounds = [(1_000, "<1s"), (60_000, "1s-1m"), (3_600_000, "1m-1h"), (86_400_000, "1h-1d"), (604_800_000, "1d-7d")]
    agg = defaultdict(list)
    for c in clicks:
        t = ts(c["timestamp"])
        lag = int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(milliseconds=1)) - c["date"]
        b = "ahead" if lag < 0 else next((label for bound, label in bounds if lag < bound), ">=7d")
        agg[(c["src_topic"], b)].append(lag)
    want = prow((k[0], k[1], len(v), max(v)) for k, v in agg.items())
    assert rows(quality.event_lateness(spark, odd_dir)) == want


def test_country_language_mix(spark, odd_dir, clicks):
    n, users = Counter(), defaultdict(set)
    for c in clicks:
        k = (c["country"].strip().upper() if c["country"] is not None else None, c["language"])
        n[k] += 1
        if c["user_id"] is not None:
            users[k].add(c["user_id"])
    assert rows(reports.country_language_mix(spark, odd_dir)) == prow((*k, n[k], len(users[k])) for k in n)


def test_session_duration_quantiles(spark, odd_dir, clicks):
    sess = defaultdict(list)
    for c in clicks:
        if c["session_id"] is not None:
            sess[(c["src_topic"], c["session_id"])].append(c["date"])
    per_topic = defaultdict(list)
    for (topic, _), dates in sess.items():
        if len(dates) >= 2:
            per_topic[topic].append(max(dates) - min(dates))
    got = {r.topic: r for r in reports.session_duration_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(per_topic)
    for topic, ds in per_topic.items():
        ds.sort()
        n = len(ds)
        assert got[topic].sessions == n
        for q, v in ((0.5, got[topic].p50), (0.9, got[topic].p90), (0.99, got[topic].p99)):
            lo, hi = sum(x < v for x in ds), sum(x <= v for x in ds)
            assert v in ds and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_projections(spark, odd_dir, clicks):
    pos = ("src_topic", "src_partition", "src_offset")
    assert rows(ingest.visit_timestamp(spark, odd_dir)) == prow(
        (*[c[k] for k in pos], c["date"], instant(c["date"])) for c in clicks)
    assert rows(ingest.event_day(spark, odd_dir)) == prow(
        (*[c[k] for k in pos], c["date"], utc_day(c["date"])) for c in clicks)
    assert rows(ingest.project_status(spark, odd_dir)) == prow(
        (c["user_id"], c["session_id"], c["cart_amount"], instant(c["date"]), *[c[k] for k in pos])
        for c in clicks if c["user_id"] is not None)
    assert ingest.identified_clicks(spark, odd_dir).count() == sum(c["user_id"] is not None for c in clicks)


def test_upsert_and_sink_mapping(spark, odd_dir, clicks):
    best = {}
    for c in clicks:
        u = c["user_id"]
        key = (c["date"], c["src_partition"], c["src_offset"], c["src_topic"])
        if u is not None and (u not in best or key > best[u][0]):
            best[u] = (key, c)
    mapped = prow((u, c["session_id"], c["cart_amount"], instant(c["date"])) for u, (_, c) in best.items())
    assert rows(status.sink_column_mapping(spark, odd_dir)) == mapped
    stored = {r["userid"]: r for r in pq.read_table(f"{odd_dir}/user_status.parquet").to_pandas().to_dict("records")}
    table = {u: (u, r["lastsessionid"], r["cartamount"], r["lastvisittime"]) for u, r in stored.items()}
    for u, (_, c) in best.items():
        if u != "":
            table[u] = (u, c["session_id"], c["cart_amount"], instant(c["date"]))
    assert rows(status.status_upsert(spark, odd_dir)) == prow(table.values())
