"""Reports and status views against brute-force Python over the same
clicks (decoded by the plain decoder)."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from helpers import instant, plain_clicks, prow, rows, utc_day
from tidemark.plans import history, reports, status


@pytest.fixture(scope="module")
def clicks(odd_dir):
    return plain_clicks(odd_dir).to_dict("records")


def order(c):
    return (c["date"], c["src_partition"], c["src_offset"], c["src_topic"])


def ev(c):
    return c["event"].strip().lower() if c["event"] is not None else None


def named(c):
    return c["user_id"] is not None and c["user_id"] != ""


def test_latest_click_per_user(spark, odd_dir, clicks):
    best = {}
    for c in clicks:
        if c["user_id"] is not None and (c["user_id"] not in best or order(c) > order(best[c["user_id"]])):
            best[c["user_id"]] = c
    cols = status.latest_click_per_user(spark, odd_dir).columns
    want = prow(tuple(b[k] for k in cols) for b in best.values())
    assert rows(status.latest_click_per_user(spark, odd_dir)) == want


def test_daily_active_users(spark, odd_dir, clicks):
    users, n = defaultdict(set), Counter()
    for c in clicks:
        d = utc_day(c["date"])
        n[d] += 1
        if named(c):
            users[d].add(c["user_id"])
    want = prow((d, len(users[d]), n[d]) for d in n)
    assert rows(reports.daily_active_users(spark, odd_dir)) == want


def test_clicks_per_day_event(spark, odd_dir, clicks):
    n, users = Counter(), defaultdict(set)
    for c in clicks:
        k = (utc_day(c["date"]), ev(c))
        n[k] += 1
        if c["user_id"] is not None:
            users[k].add(c["user_id"])
    want = prow((k[0], k[1], n[k], len(users[k])) for k in n)
    assert rows(reports.clicks_per_day_event(spark, odd_dir)) == want


def test_session_summary(spark, odd_dir, clicks):
    by = defaultdict(list)
    for c in clicks:
        if c["session_id"] is not None:
            by[c["session_id"]].append(c)
    want = []
    for s, cs in by.items():
        dates = [c["date"] for c in cs]
        last = max(cs, key=order)
        want.append((s, len(cs), len({c["user_id"] for c in cs if c["user_id"] is not None}),
                     instant(min(dates)), instant(max(dates)), max(dates) - min(dates), last["cart_amount"],
                     any(ev(c) == "purchase" for c in cs)))
    assert rows(reports.session_summary(spark, odd_dir)) == prow(want)


def test_conversion_funnel(spark, odd_dir, clicks):
    flags = defaultdict(lambda: defaultdict(set))
    for c in clicks:
        if named(c):
            flags[utc_day(c["date"])][c["user_id"]].add(ev(c))
    want = []
    for d, us in flags.items():
        v = {u for u, e in us.items() if "view" in e}
        a = {u for u, e in us.items() if "add_to_cart" in e}
        p = {u for u, e in us.items() if "purchase" in e}
        want.append((d, len(v), len(a), len(p), len(v & a & p)))
    assert rows(reports.conversion_funnel(spark, odd_dir)) == prow(want)


def _top(counter, users, n):
    ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
    return [(i + 1, k, v, len(users[k])) for i, (k, v) in enumerate(ranked)]


def test_top_pages(spark, odd_dir, clicks):
    n, users = Counter(), defaultdict(set)
    for c in clicks:
        if c["current_url"] is not None:
            p = c["current_url"].split("?", 1)[0]
            n[p] += 1
            if c["user_id"] is not None:
                users[p].add(c["user_id"])
    assert rows(reports.top_pages(spark, odd_dir)) == prow(_top(n, users, 20))


def test_top_search_queries(spark, odd_dir, clicks):
    n, users = Counter(), defaultdict(set)
    for c in clicks:
        q = c["search_query"]
        if q is None:
            continue
        q = re.sub(r"\s+", " ", unicodedata.normalize("NFC", q).lower()).strip()
        if q:
            n[q] += 1
            if c["user_id"] is not None:
                users[q].add(c["user_id"])
    assert rows(reports.top_search_queries(spark, odd_dir)) == prow(_top(n, users, 20))


def test_referrer_hosts(spark, odd_dir, clicks):
    n, sessions = Counter(), defaultdict(set)
    for c in clicks:
        r = c["referrer"]
        host = r.split("://", 1)[1] if r and "://" in r else None
        host = re.split(r"[/?#]", host, maxsplit=1)[0].lower() if host is not None else "(none)"
        n[host] += 1
        if c["session_id"] is not None:
            sessions[host].add(c["session_id"])
    want = prow((h, n[h], len(sessions[h])) for h in n)
    assert rows(reports.referrer_hosts(spark, odd_dir)) == want


def test_category_clicks(spark, odd_dir, clicks):
    n, users = Counter(), defaultdict(set)
    for c in clicks:
        for cat in set(c["category"] or []):
            n[cat] += 1
            if c["user_id"] is not None:
                users[cat].add(c["user_id"])
    want = prow((k, n[k], len(users[k])) for k in n)
    assert rows(reports.category_clicks(spark, odd_dir)) == want


def test_partner_clicks(spark, odd_dir, clicks):
    by = defaultdict(list)
    for c in clicks:
        by[c["partner_id"]].append(c)
    want = []
    for p, cs in by.items():
        names = Counter(c["partner_name"] for c in cs if c["partner_name"] is not None)
        top = sorted(names.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] if names else None
        want.append((p, len(cs), sum(ev(c) == "purchase" for c in cs), len(names), top))
    assert rows(reports.partner_clicks(spark, odd_dir)) == prow(want)


def test_hot_users(spark, odd_dir, clicks):
    n = Counter(c["user_id"] for c in clicks if named(c))
    total = sum(n.values())
    ranked = sorted(n.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    want = [(i + 1, u, k, k / total) for i, (u, k) in enumerate(ranked)]
    assert rows(reports.hot_users(spark, odd_dir)) == prow(want)


def test_user_activity(spark, odd_dir, clicks):
    by = defaultdict(list)
    for c in clicks:
        if named(c):
            by[c["user_id"]].append(c)
    want = [(u, len(cs), len({c["session_id"] for c in cs if c["session_id"] is not None}),
             instant(min(c["date"] for c in cs)), instant(max(c["date"] for c in cs)),
             sum(ev(c) == "purchase" for c in cs), len({c["src_topic"] for c in cs})) for u, cs in by.items()]
    assert rows(reports.user_activity(spark, odd_dir)) == prow(want)


def test_approx_daily_active_users_within_five_percent(spark, odd_dir, clicks):
    users = defaultdict(set)
    days = set()
    for c in clicks:
        d = utc_day(c["date"])
        days.add(d)
        if named(c):
            users[d].add(c["user_id"])
    got = {r.dt: r.users_estimate for r in reports.approx_daily_active_users(spark, odd_dir).collect()}
    assert set(got) == days
    for d in days:
        exact = len(users[d])
        assert abs(got[d] - exact) <= 0.05 * exact


def test_cart_amount_quantiles_rank_error(spark, odd_dir, clicks):
    amounts = defaultdict(list)
    for c in clicks:
        if c["cart_amount"] > 0:
            amounts[utc_day(c["date"])].append(c["cart_amount"])
    got = {r.dt: r for r in reports.cart_amount_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(amounts)
    for d, xs in amounts.items():
        xs.sort()
        n = len(xs)
        assert got[d].clicks == n
        for q, v in ((0.5, got[d].p50), (0.95, got[d].p95)):
            assert v in xs
            lo = sum(x < v for x in xs)
            hi = sum(x <= v for x in xs)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_status_mode_diff_and_backward_moves(spark, odd_dir, clicks):
    import datetime as dt

    origin = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)

    def interval(c):
        ts = c["timestamp"].to_pydatetime()
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        return int((ts - origin).total_seconds() * 1_000_000) // 5_000_000

    batches = defaultdict(dict)
    best = {}
    for c in clicks:
        if not named(c):
            continue
        u, b = c["user_id"], interval(c)
        if u not in batches[b] or order(c) > order(batches[b][u]):
            batches[b][u] = c
        if u not in best or order(c) > order(best[u]):
            best[u] = c
    arrival, prev, moves = {}, {}, defaultdict(list)
    for b in sorted(batches):
        for u, c in batches[b].items():
            if u in prev and c["date"] < prev[u]:
                moves[u].append(prev[u] - c["date"])
            prev[u] = c["date"]
            arrival[u] = c
    diff = []
    for u, a in arrival.items():
        e = best[u]
        if (a["session_id"], a["cart_amount"], a["date"]) != (e["session_id"], e["cart_amount"], e["date"]):
            diff.append((u, a["session_id"], a["cart_amount"], instant(a["date"]),
                         e["session_id"], e["cart_amount"], instant(e["date"])))
    assert rows(history.status_mode_diff(spark, odd_dir)) == prow(diff)
    want_moves = prow((u, len(m), max(m)) for u, m in moves.items())
    assert rows(history.status_backward_moves(spark, odd_dir)) == want_moves


def test_reports_over_the_archive(spark, odd_dir, tmp_path):
    from tidemark.operators import reports as ops
    from tidemark.sources import archive
    from tidemark.sources import messages as msg

    path = str(tmp_path / "archive")
    archive.append(spark, msg.clicks(spark, odd_dir, distinct=False), path)
    got = reports.over_archive(spark, path, ops.daily_active_users)
    assert rows(got) == rows(reports.daily_active_users(spark, odd_dir))
