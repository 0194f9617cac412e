"""Jobs over offsets, the archive, landed files and the serving table,
compared with the expected-result SQL beside them or with hand-built rows."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import norm, prow, rows
from tidemark.operators import offsets
from tidemark.plans import ingest, quality, status
from tidemark.plans import offsets as offset_jobs
from tidemark.sources import archive
from tidemark.streaming.status_table import StatusTable

TABLES = ["click_messages", "click_lines", "click_archive", "user_status", "offset_commits", "status_lookups"]

SQL = {
    "offset_cast": offset_jobs.GREATEST_STORED_OFFSET_SQL,
    "offset_high_water": offset_jobs.END_OFFSETS_SQL,
    "resume_from_offsets": offset_jobs.MESSAGES_FROM_STORED_POSITIONS_SQL,
    "startup_recovery": offset_jobs.MESSAGES_AFTER_ARCHIVE_AND_LEDGER_SQL,
    "consumer_lag": offset_jobs.CONSUMER_LAG_SQL,
    "starting_offsets": offset_jobs.STARTING_OFFSETS_SQL,
    "ledger_summary": offset_jobs.LEDGER_SUMMARY_SQL,
    "sql_over_archive": offset_jobs.ARCHIVE_END_OFFSETS_SQL,
    "dedupe_messages": ingest.DISTINCT_MESSAGES_SQL,
    "partition_load": quality.PARTITION_LOAD_SQL,
    "status_scan": status.STORED_STATUS_SQL,
    "serving_query": status.STATUS_LOOKUPS_SQL,
}

JOBS = {
    "offset_cast": offset_jobs.offset_cast,
    "offset_high_water": offset_jobs.offset_high_water,
    "resume_from_offsets": offset_jobs.resume_from_offsets,
    "startup_recovery": offset_jobs.startup_recovery,
    "consumer_lag": offset_jobs.consumer_lag,
    "starting_offsets": offset_jobs.starting_offsets,
    "ledger_summary": offset_jobs.ledger_summary,
    "sql_over_archive": offset_jobs.sql_over_archive,
    "status_scan": status.status_scan,
    "serving_query": status.serving_query,
    "dedupe_messages": ingest.dedupe_messages,
    "partition_load": quality.partition_load,
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def duck(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, duck, name):
    d, con = duck
    got = JOBS[name](spark, d)
    want = con.execute(SQL[name]).fetchall()
    assert rows(got) == prow(want)


def test_text_offsets_compare_as_numbers(spark):
    # Ledger rows made up for the test.
    commits = spark.createDataFrame(
        [("t", 0, "1", "9"), ("t", 0, "9", "10"), ("t", 0, "10", "100")],
        "topic string, partition int, from_offset string, until_offset string")
    assert rows(offsets.stored_positions(commits)) == [("t", 0, 100)]


def test_resume_is_inclusive_and_keeps_unlisted_partitions(spark):
    msgs = spark.createDataFrame([("t", 0, o) for o in range(5)] + [("t", 1, 7)], "topic string, partition int, offset long")
    pos = spark.createDataFrame([("t", 0, 3)], "topic string, partition int, until_offset long")
    assert rows(offsets.read_from(msgs, pos)) == [("t", 0, 3), ("t", 0, 4), ("t", 1, 7)]


def test_resume_filters_the_scan_and_shuffles_no_message(spark, small_dir):
    plan = offset_jobs.resume_from_offsets(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(off" in plan and "Exchange hashpartitioning" not in plan


def test_ledger_gap_check(spark):
    schema = "topic string, partition int, batch_id long, committed_at timestamp, from_offset string, until_offset string"
    ts = F.current_timestamp()
    good = [("t", 0, 0, "0", "5"), ("t", 0, 1, "5", "9"), ("t", 0, 1, "5", "9")]
    hole = [("t", 1, 0, "0", "5"), ("t", 1, 1, "6", "9")]
    overlap = [("t", 2, 0, "0", "5"), ("t", 2, 1, "3", "9")]
    same_start = [("t", 3, 0, "0", "5"), ("t", 3, 1, "0", "9"), ("t", 3, 2, "5", "9")]
    df = spark.createDataFrame([(a, b, c, None, e, f) for a, b, c, e, f in good + hole + overlap + same_start], schema)
    df = df.withColumn("committed_at", ts)
    got = {r.partition: r.gap_free for r in offsets.ledger_summary(df).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False}


def test_missing_archive_is_empty_and_corrupt_file_raises(spark, tmp_path):
    empty = archive.read_archive(spark, str(tmp_path / "nothing-here"))
    assert empty.count() == 0 and len(empty.columns) == 21
    bad = tmp_path / "bad"
    bad.mkdir()
    # A corrupt file made up for the test.
    (bad / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception):
        archive.read_archive(spark, str(bad)).count()


def test_archive_append_is_idempotent_and_prunes_days(spark, odd_dir, tmp_path):
    from tidemark.sources import messages as msg

    path = str(tmp_path / "archive")
    clicks = msg.clicks(spark, odd_dir, distinct=False)
    first = archive.append(spark, clicks, path)
    again = archive.append(spark, clicks, path)
    stored = archive.read_archive(spark, path)
    assert again == 0
    assert stored.count() == first == stored.dropDuplicates(["src_topic", "src_partition", "src_offset"]).count()
    from tidemark.plans import ingest

    assert rows(stored.drop("dt")) == rows(ingest.decode_clicks(spark, odd_dir))
    assert stored.where(F.col("dt") != F.expr("date_from_unix_date(CAST(floor(date / 86400000) AS INT))")).count() == 0
    day = stored.select("dt").first().dt
    plan = archive.day_range(stored, str(day), str(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_compaction_publishes_fewer_files(spark, odd_dir, tmp_path):
    from tidemark.sources import messages as msg

    src = str(tmp_path / "archive")
    clicks = msg.clicks(spark, odd_dir, distinct=False)
    for part in range(3):
        archive.append(spark, clicks.where(F.col("src_offset") % 3 == part), src)
    published = archive.compact(spark, src, str(tmp_path / "compacted"))
    before = len([f for _, _, fs in os.walk(src) for f in fs if f.endswith(".parquet")])
    after = len([f for _, _, fs in os.walk(published) for f in fs if f.endswith(".parquet")])
    assert after < before
    assert rows(archive.read_archive(spark, published)) == rows(archive.read_archive(spark, src))


def test_status_table_create_truncate_and_batches(spark, tmp_path):
    # Stored rows and a batch winner made up for the test.
    stored = spark.createDataFrame([("u1", "s0", 1.0, None), ("u9", "s9", 9.0, None)],
                                   "userid string, lastsessionid string, cartamount double, lastvisittime timestamp")
    table = StatusTable(spark, str(tmp_path / "status"))
    table.create(stored)
    table.create()
    assert len(table.read().collect()) == 2
    winners = spark.createDataFrame(
        [("u1", "s1", 2.0, None, 0, 3000, 0, 1, "t")],
        "userid string, lastsessionid string, cartamount double, lastvisittime timestamp, arrival_interval long, "
        "date long, src_partition int, src_offset long, src_topic string")
    table.write_batch(winners, 0)
    table.write_batch(winners, 0)
    got = {r.userid: r.lastsessionid for r in table.read().collect()}
    assert got == {"u1": "s1", "u9": "s9"}
    table.truncate()
    after = table.read()
    assert after.count() == 0 and after.columns == ["userid", "lastsessionid", "cartamount", "lastvisittime"]


def test_upsert_twice_gives_same_table(spark, odd_dir):
    from tidemark.operators import status as ops
    from tidemark.sources import messages as msg

    stored = status.read_stored(spark, odd_dir)
    incoming = ops.stored_rows_from_clicks(msg.clicks(spark, odd_dir, distinct=False))
    once = ops.upsert(stored, incoming)
    twice = ops.upsert(once, incoming)
    assert rows(once) == rows(twice)
    assert once.where("userid = ''").count() == 0
    assert once.count() == once.select("userid").distinct().count()
