"""Key reports, null rates, lookups and landed-line ingest against
brute-force Python."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import plain_decoder
from helpers import instant, norm, plain_clicks, prow, rows, utc_day
from tidemark.plans import history, quality, reports, status

BOM = "\ufeff"  # byte-order mark


def first_object_pairs(text):
    """Key/value pairs of the first JSON object of a line, last value per key."""
    stripped = text.lstrip(" \t\n\r")
    try:
        value, _ = json.JSONDecoder(parse_constant=plain_decoder._no_constant,
                                    parse_float=Decimal).raw_decode(stripped)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def kind(v, raw_text):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, Decimal):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


@pytest.fixture(scope="module")
def lines(odd_dir):
    return pq.read_table(f"{odd_dir}/click_lines.parquet").to_pandas().to_dict("records")


def click_of(line):
    text = line[1:] if line.startswith(BOM) else line
    return first_object_pairs(text)


def test_field_null_rates_and_drift(spark, odd_dir):
    t = pq.read_table(f"{odd_dir}/click_messages.parquet").to_pandas()
    seen, objs = set(), []
    for r in t.itertuples(index=False):
        pos = (r.topic, r.partition, r.offset)
        if pos in seen:
            continue
        seen.add(pos)
        if plain_decoder.decode(r.value) is None:
            continue
        objs.append((r.topic, first_object_pairs(bytes(r.value).decode("utf-8"))))
    total = len(objs)
    missing = {f: sum(1 for _, o in objs if o.get(f) is None) for f in plain_decoder.NAMES}
    want = prow((f, m, m / total) for f, m in missing.items())
    assert rows(quality.field_null_rates(spark, odd_dir)) == want
    drift = Counter((topic, k) for topic, o in objs for k in o if k not in plain_decoder.NAMES)
    assert rows(quality.schema_drift(spark, odd_dir)) == prow((t_, k, n) for (t_, k), n in drift.items())


def test_status_as_of_request(spark, odd_dir):
    clicks = plain_clicks(odd_dir).to_dict("records")
    req = pq.read_table(f"{odd_dir}/status_lookups.parquet").to_pandas().to_dict("records")
    stored = {r["userid"]: r for r in pq.read_table(f"{odd_dir}/user_status.parquet").to_pandas().to_dict("records")}
    by_user = defaultdict(list)
    for c in clicks:
        if c["user_id"] is not None:
            by_user[c["user_id"]].append(c)
    want = []
    for r in req:
        u, at = r["request_id"], r["requested_at"]
        cands = [c for c in by_user.get(r["user_id"], []) if c["timestamp"] <= at] if r["user_id"] is not None else []
        if cands:
            b = max(cands, key=lambda c: (c["date"], c["src_partition"], c["src_offset"], c["src_topic"]))
            want.append((u, r["user_id"], True, "stream", b["session_id"], b["cart_amount"], instant(b["date"])))
        elif r["user_id"] is not None and r["user_id"] in stored:
            s = stored[r["user_id"]]
            want.append((u, r["user_id"], True, "stored", s["lastsessionid"], s["cartamount"], s["lastvisittime"]))
        else:
            want.append((u, r["user_id"], False, None, None, None, None))
    assert rows(history.status_as_of_request(spark, odd_dir)) == prow(want)


def test_new_sessions_and_revenue(spark, odd_dir):
    clicks = plain_clicks(odd_dir).to_dict("records")
    started, sess = Counter(), defaultdict(set)
    rev = defaultdict(lambda: [0, 0.0])
    for c in clicks:
        d = utc_day(c["date"])
        started[d] += bool(c["init_session"])
        if c["session_id"] is not None:
            sess[d].add(c["session_id"])
        else:
            sess[d]
        if c["event"] is not None and c["event"].strip().lower() == "purchase":
            rev[(d, c["partner_id"])][0] += 1
            rev[(d, c["partner_id"])][1] += c["cart_amount"]
    assert rows(reports.new_sessions_per_day(spark, odd_dir)) == prow((d, started[d], len(sess[d])) for d in started)
    got = {(r.dt, r.partner_id): (r.purchases, round(r.revenue, 6)) for r in
           reports.purchase_revenue_by_day(spark, odd_dir).collect()}
    assert got == {k: (v[0], round(v[1], 6)) for k, v in rev.items()}


def test_open_carts_and_change_report(spark, odd_dir):
    clicks = plain_clicks(odd_dir).to_dict("records")
    best = {}
    for c in clicks:
        u = c["user_id"]
        if u and (u not in best or (c["date"], c["src_partition"], c["src_offset"], c["src_topic"]) >
                  (best[u]["date"], best[u]["src_partition"], best[u]["src_offset"], best[u]["src_topic"])):
            best[u] = c
    want = [(u, b["cart_amount"], b["session_id"], instant(b["date"]), b["event"])
            for u, b in best.items() if b["cart_amount"] > 0]
    assert rows(status.open_carts(spark, odd_dir)) == prow(want)
    stored = {r["userid"]: r for r in pq.read_table(f"{odd_dir}/user_status.parquet").to_pandas().to_dict("records")}
    report = {r.userid: r for r in status.status_change_report(spark, odd_dir).collect()}
    assert set(report) == set(stored) | set(best)
    for u, r in report.items():
        if u not in stored:
            assert r.change == "new"
        elif u not in best:
            assert r.change == "untouched"
        else:
            assert r.change in ("same", "updated")
            old = norm(stored[u]["lastvisittime"])
            assert r.moves_back == (old is not None and instant(best[u]["date"]) < old)
