"""Payload decoding: hand-made edge cases and whole tables against the
plain Python decoder."""

from pyspark.sql import functions as F

import plain_decoder
from helpers import norm, plain_clicks, prow, rows
from tidemark.functions.decode import with_decoded
from tidemark.plans import ingest
from tidemark.schemas import CLICK_COLUMNS, POSITION_COLUMNS

# Payloads made up for the test, each with (user_id, cart_amount, date,
# init_session) or None when the record must be rejected.
CASES = [
    ('{"user_id":"u1","cart_amount":12.5,"date":1000,"init_session":true,"extra":1}', ("u1", 12.5, 1000, True)),
    ('{"user_id":"u1"}', ("u1", 0.0, 0, False)),
    ('{"user_id":"u1","cart_amount":null,"date":null}', ("u1", 0.0, 0, False)),
    ('{"user_id":42,"cart_amount":"12.5","date":"1000","init_session":"true"}', ("42", 12.5, 1000, True)),
    ('{"user_id":"u1","date":1000.9,"init_session":1}', ("u1", 0.0, 1000, True)),
    ('{"user_id":"u1","date":-0.5,"init_session":0}', ("u1", 0.0, 0, False)),
    ('{"user_id":""}', ("", 0.0, 0, False)),
    ("{}", (None, 0.0, 0, False)),
    ('{"USER_ID":"u1"}', (None, 0.0, 0, False)),
    ('{"user_id":"u1","user_id":"u2"}', ("u2", 0.0, 0, False)),
    ('{"user_id":"u1"} junk', ("u1", 0.0, 0, False)),
    (' \t{"user_id":" u1"}', (" u1", 0.0, 0, False)),
    ('{"user_id":{"a":1,"b":[1,2.5]}}', ('{"a":1,"b":[1,2.5]}', 0.0, 0, False)),
    ('{"user_id":"u1","category":[]}', ("u1", 0.0, 0, False)),
    ('{"user_id":"u1","date":"2024-01-01"}', None),
    ('{"user_id":"u1","category":"c"}', None),
    ('{"user_id":"u1","category":["a",1]}', None),
    ('{"user_id":"u1","cart_amount":true}', None),
    ('{"user_id":"u1","init_session":"yes"}', None),
    ('{"user_id":"u1",', None),
    ('[{"user_id":"u1"}]', None),
    ("null", None),
    ("", None),
    (None, None),
    ("\ufeff{\"user_id\":\"u1\"}", None),  # leading byte-order mark
    ('{"user_id":"u1","date":9223372036854775807}', None),
    ('{"user_id":"u1","date":253402300800000}', None),
    ('{"user_id":"u1","date":-62135596800000}', ("u1", 0.0, -62135596800000, False)),
]


def test_edge_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "i int, p string")
    out = with_decoded(df, "p").select("i", "accepted", "user_id", "cart_amount", "date", "init_session")
    got = {r.i: (r.user_id, r.cart_amount, r.date, r.init_session) if r.accepted else None for r in out.collect()}
    for i, (payload, want) in enumerate(CASES):
        assert got[i] == want, payload


def test_edge_cases_agree_with_plain_decoder(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "i int, p string")
    out = with_decoded(df, "p").select("i", "accepted", *CLICK_COLUMNS).collect()
    for r in out:
        payload = CASES[r.i][0]
        want = plain_decoder.decode(payload.encode() if payload is not None else None)
        got = tuple(norm(r[c]) for c in CLICK_COLUMNS) if r.accepted else None
        assert got == (tuple(norm(x) for x in want) if want else None), payload


def test_invalid_utf8_is_rejected(spark):
    df = spark.createDataFrame([(bytearray(b'{"user_id":"\xff"}'),), (bytearray(b'{"user_id":"ok"}'),)], "value binary")
    out = with_decoded(df.select(F.col("value").cast("string").alias("t")), "t")
    assert sorted(r.accepted for r in out.collect()) == [False, True]


def test_whole_odd_table_matches_plain_decoder(spark, odd_dir):
    got = rows(ingest.decode_clicks(spark, odd_dir))
    want = plain_clicks(odd_dir)
    want = prow(want[CLICK_COLUMNS + POSITION_COLUMNS].itertuples(index=False))
    assert got == want


def test_accepted_and_rejected_split_the_positions(spark, odd_dir):
    acc = {tuple(r) for r in ingest.decode_clicks(spark, odd_dir).select(*POSITION_COLUMNS).collect()}
    rej = {tuple(r) for r in ingest.rejected_payloads(spark, odd_dir).select(*POSITION_COLUMNS).collect()}
    allp = {tuple(r) for r in spark.read.parquet(f"{odd_dir}/click_messages.parquet")
            .select("topic", "partition", "offset").distinct().collect()}
    assert acc.isdisjoint(rej)
    assert acc | rej == allp
    assert len(rej) > 0


def test_extract_payload_keeps_copies_and_replaces_bad_bytes(spark, odd_dir):
    out = ingest.extract_payload(spark, odd_dir)
    src = spark.read.parquet(f"{odd_dir}/click_messages.parquet")
    assert out.count() == src.count()
    want = [bytes(r.value).decode("utf-8", "replace") if r.value is not None else None
            for r in src.select("value").collect()]
    got = [r.payload for r in out.select("payload").collect()]
    assert sum(g is None for g in got) == sum(w is None for w in want)
    assert sorted(g for g in got if g is not None) == sorted(w for w in want if w is not None)


def test_decode_is_short_enough_for_the_jvm_to_compile(spark):
    """HotSpot leaves methods of more than 8,000 bytes to its interpreter."""
    clicks = with_decoded(spark.range(3).selectExpr("cast(id AS string) AS text"), "text").where("accepted")
    stages = clicks._jdf.queryExecution().debug().codegenToSeq()
    assert stages.size() and all(stages.apply(i)._3().maxMethodCodeSize() <= 8000 for i in range(stages.size()))
