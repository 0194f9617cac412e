"""Per-person clicks, format history, repaired records and the audience cube,
against plain Python."""

import datetime as dt
import itertools
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import plain_decoder
from helpers import norm, plain_clicks, prow, rows, utc_day
from tidemark import session
from tidemark.functions.decode import with_decoded
from tidemark.functions.repair import with_repaired
from tidemark.plans import journeys, people, repair
from tidemark.schemas import ARCHIVE_COLUMNS, CLICK_COLUMNS, POSITION_COLUMNS
from tidemark.sources import archive
from tidemark.sources.person_clicks import PersonClicks


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def clicks(odd_dir):
    """Clicks of both tables by position, with their source."""
    found = {}
    for c in plain_clicks(odd_dir).astype(object).to_dict("records"):
        c = {k: None if isinstance(v, float) and v != v else v for k, v in c.items()}
        found[tuple(c[p] for p in POSITION_COLUMNS)] = c | {"source": "stream", "dt": utc_day(c["date"])}
    for c in table(odd_dir, "click_archive"):
        found[tuple(c[p] for p in POSITION_COLUMNS)] = c | {"source": "archive", "dt": utc_day(c["date"])}
    return list(found.values())


def kind(value):
    if value is None:
        return "null"
    kinds = {bool: "boolean", str: "string", list: "array", dict: "object", int: "integer"}
    return kinds.get(type(value), "number")


def plain_history(lines):
    seen = defaultdict(list)
    for r in lines:
        found = plain_decoder.first_object(r["line"].removeprefix("\ufeff")) if r["line"] is not None else None
        for key, value in (found or {}).items():
            seen[key, kind(value)].append((r["file_modified"], r["file_name"]))
    families = defaultdict(set)
    for key, name in seen:
        families[key] |= {"number" if name == "integer" else name} - {"null"}
    return prow(
        (key, name, len(at), len({f for _, f in at}), min(at)[0], max(at)[0], min(at)[1], name != "null" and len(families[key]) > 1)
        for (key, name), at in seen.items()
    )


def test_user_history(spark, odd_dir, clicks):
    asked = {(r["user_id"] or "").strip(" ") for r in table(odd_dir, "status_lookups") if r["client"] == "support-desk"} - {""}
    want = [((c["user_id"] or "").strip(" "), c["source"], *(c[n] for n in ARCHIVE_COLUMNS)) for c in clicks]
    assert rows(people.user_history(spark, odd_dir)) == prow(row for row in want if row[0] in asked)


def test_one_person_is_found_in_one_bucket(spark, odd_dir, clicks, tmp_path):
    stored = PersonClicks(spark, f"{tmp_path}/clicks", buckets=8)
    stored.add(archive.read_archive(spark, f"{odd_dir}/click_archive.parquet"), "archive", 0)
    stored.table.compact()
    counts = defaultdict(int)
    for c in clicks:
        if c["source"] == "archive":
            counts[(c["user_id"] or "").strip(" ")] += 1
    name = max((n for n in counts if n), key=counts.get)
    asked = spark.createDataFrame([(name,), (name,)], "user_id string")
    records = people.hand_over(stored, session.read_table(spark, odd_dir, "user_status"), asked)
    assert records.clicks.count() == counts[name]
    assert rows(records.status) == prow({tuple(norm(v) for v in s.values()) for s in table(odd_dir, "user_status") if s["userid"].strip(" ") == name})
    plan = records.clicks._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(person)" in plan
    # Files are sorted by person.
    for path in stored.table.read().inputFiles():
        names = pq.ParquetFile(path.removeprefix("file://")).read(["person"])["person"].to_pylist()
        assert names == sorted(names)
    assert stored.of(asked.limit(0)).count() == 0


def plain_repair(value):
    """The repaired click's fields and the repairs made, or None."""
    try:
        text = bytes(value or b"").decode()
        first, _ = plain_decoder._decoder.raw_decode(text.lstrip(" \t\n\r"))
    except ValueError:
        return None
    made = []
    if isinstance(first, list) and len(first) == 1 and isinstance(first[0], dict):
        first, made = first[0], ["unwrap"]
    if not isinstance(first, dict):
        return None
    day = first.get("date")
    if isinstance(day, str) and day.endswith("Z") and "T" in day:
        whole, _, fraction = day[:-1].partition(".")
        try:
            at = dt.datetime.strptime(whole, "%Y-%m-%dT%H:%M:%S") - dt.datetime(1970, 1, 1)
            first["date"] = at // dt.timedelta(milliseconds=1) + int((fraction + "000")[:3])
            made.append("date")
        except ValueError:
            pass
    if isinstance(first.get("category"), str):
        first["category"] = [first["category"]]
        made.append("category")
    fields = plain_decoder.decode(json.dumps(plain_decoder._plain(first)).encode())
    return fields and (*fields, sorted(made))


def test_quarantine_repair(spark, small_dir, tmp_path):
    records = {(m["topic"], m["partition"], m["offset"]): m["value"] for m in table(small_dir, "click_messages")}
    records = {at: value for at, value in records.items() if plain_decoder.decode(value) is None}
    want = []
    for at, value in records.items():
        if found := plain_repair(value):
            want.append((*found[:-1], *at, utc_day(found[CLICK_COLUMNS.index("date")]), found[-1]))
    assert rows(repair.quarantine_repair(spark, small_dir)) == prow(want) and want
    # A second run adds nothing.
    held = spark.createDataFrame([(*at, value) for at, value in records.items()], "src_topic string, src_partition int, src_offset long, value binary")
    for _ in range(2):
        done = repair.repair_records(held, f"{tmp_path}/archive")
        assert archive.read_archive(spark, f"{tmp_path}/archive").count() == len(want)
    assert done.rejected.count() == len(records) - len(want)


def test_plain_meanings_alone_are_repaired(spark):
    # Payloads made up for this test.
    cases = {
        '[{"date":"2026-05-04T10:00:00.1239999Z","category":"a\\"b"}] rest': (["category", "date", "unwrap"], 1777888800123, ['a"b']),
        '{"date":"1969-12-31T23:59:59.9999Z"}': (["date"], -1, None),
        ' [ {"user_id":"1","user_id":"2"} ]': (["unwrap"], 0, None),
        '{"date":"2026-02-30T10:00:00Z"}': None,
        '{"date":"2026-05-04T24:00:00Z"}': None,
        '{"date":"2026-05-04T10:00:60Z"}': None,
        '{"date":"2026-05-04 10:00:00Z"}': None,
        '{"date":"2026-05-04T10:00:00Z\\n"}': None,
        '{"cart_amount":"12.5\\n"}': None,
        '["{\\"date\\":1}"]': None,
        '[{"date":1},{"date":2}]': None,
        '[{"date":1}': None,
        "[[{}]]": None,
        "[]": None,
        "": None,
        None: None,
    }
    frame = spark.createDataFrame([(text,) for text in cases], "text string")
    assert not [r["text"] for r in with_decoded(frame, "text").collect() if r["accepted"]]
    got = {r["text"]: (r["repairs"], r["date"], r["category"]) if r["accepted"] else None for r in with_repaired(frame, "text").collect()}
    assert got == cases


def test_audience_cube(spark, odd_dir, clicks):
    counts, users = defaultdict(int), defaultdict(set)
    for c in clicks:
        values = (c["dt"], c["country"] and c["country"].strip().upper(), c["partner_id"], c["event"] and c["event"].strip().lower())
        for flags in itertools.product((False, True), repeat=4):
            key = (*flags, *(None if off else v for off, v in zip(flags, values)))
            counts[key] += 1
            users[key] |= {c["user_id"]} - {None, ""}
    assert rows(journeys.audience_cube(spark, odd_dir)) == prow((*key, n, len(users[key])) for key, n in counts.items())
