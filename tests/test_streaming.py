"""Streams over the message table replayed from envelope files: results
equal the batch jobs for any batching and across restarts."""

import glob
import os
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import instant, plain_clicks, prow, rows
from tidemark.functions.timefn import utc_day
from tidemark.operators import status as ops
from tidemark.plans import ingest, status
from tidemark.sources import messages as msg
from tidemark.streaming import carts, counts, speed_layer, upkeep
from tidemark.sources.batch_table import BatchTable
from tidemark.streaming.status_table import ARRIVAL, EVENT_TIME, StatusTable


@pytest.fixture(scope="module")
def day_files(spark, small_dir, tmp_path_factory):
    """The message table as one envelope file per broker day, in order."""
    root = tmp_path_factory.mktemp("days")
    df = msg.read_messages(spark, small_dir).withColumn("__day", utc_day(F.col("timestamp")))
    days = sorted(r["__day"] for r in df.select("__day").distinct().collect())
    files = []
    for i, day in enumerate(days):
        out = root / f"w{i:03d}"
        df.where(F.col("__day") == F.lit(day)).drop("__day").coalesce(1).write.parquet(str(out))
        files.append(sorted(glob.glob(f"{out}/*.parquet"))[0])
    return files


def land(files, folder, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files, start=start):
        dst = f"{folder}/day-{i:03d}.parquet"
        shutil.copyfile(f, dst)
        os.utime(dst, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def stored(spark, small_dir):
    return status.read_stored(spark, small_dir)


def batch_event_time(spark, small_dir):
    incoming = ops.stored_rows_from_clicks(msg.clicks(spark, small_dir, distinct=False))
    return ops.upsert(stored(spark, small_dir), incoming)


@pytest.mark.parametrize("per_trigger", [1, 4])
def test_event_time_stream_equals_batch_for_any_batching(spark, small_dir, day_files, tmp_path, per_trigger):
    land(day_files, str(tmp_path / "in"))
    stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"), max_files_per_trigger=per_trigger)
    paths = speed_layer.run_speed_layer(spark, stream, str(tmp_path / "out"), stored(spark, small_dir),
                                        EVENT_TIME, available_now=True)
    assert rows(StatusTable(spark, paths.status, EVENT_TIME).read()) == rows(batch_event_time(spark, small_dir))
    # The archive holds every accepted position once; quarantine the rest.
    archived = speed_layer.read_stream_archive(spark, paths)
    assert rows(archived.drop("dt")) == rows(ingest.decode_clicks(spark, small_dir))
    assert rows(speed_layer.read_quarantine(spark, paths)) == rows(ingest.rejected_payloads(spark, small_dir))


def test_new_checkpoint_never_overwrites_an_earlier_run(spark, small_dir, day_files, tmp_path):
    half = len(day_files) // 2
    paths = speed_layer.SpeedLayerPaths(str(tmp_path / "out"))
    land(day_files[:half], str(tmp_path / "a"))
    land(day_files[half:], str(tmp_path / "b"), start=half)
    for folder, checkpoints in (("a", "cp1"), ("b", "cp2")):
        stream = speed_layer.envelope_file_stream(spark, str(tmp_path / folder))
        speed_layer.run_speed_layer(spark, stream, paths.root, stored(spark, small_dir), EVENT_TIME,
                                    available_now=True, checkpoint_root=str(tmp_path / checkpoints))
    # Batch ids of the second run start at 0 again; both runs' rows remain.
    assert rows(StatusTable(spark, paths.status, EVENT_TIME).read()) == rows(batch_event_time(spark, small_dir))
    archived = speed_layer.read_stream_archive(spark, paths).drop("dt")
    assert rows(archived) == rows(ingest.decode_clicks(spark, small_dir))


def test_compaction_keeps_the_table(spark, small_dir, day_files, tmp_path):
    land(day_files, str(tmp_path / "in"))
    stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"), max_files_per_trigger=5)
    paths = speed_layer.run_speed_layer(spark, stream, str(tmp_path / "out"), stored(spark, small_dir),
                                        EVENT_TIME, available_now=True, with_archive=False)
    table = StatusTable(spark, paths.status, EVENT_TIME)
    before, version = rows(table.read()), table.current
    table.compact()
    assert table.current != version
    assert rows(table.read()) == before
    # The older version is left in place for readers still using it.
    assert os.path.isdir(version.replace("file:", ""))


def winner(spark, session_id, date, offset):
    return spark.createDataFrame(
        [("u", session_id, 1.0, None, 0, date, 0, offset, "t")],
        "userid string, lastsessionid string, cartamount double, lastvisittime timestamp, arrival_interval long, "
        "date long, src_partition int, src_offset long, src_topic string")


@pytest.mark.parametrize("mode", [EVENT_TIME, ARRIVAL])
def test_late_click_after_compaction_changes_nothing(spark, tmp_path, mode):
    table = StatusTable(spark, str(tmp_path / mode), mode)
    table.create(None)
    table.write_batch(winner(spark, "new", 200, 2), 0)
    table.write_batch(winner(spark, "newest", 300, 3), 1)
    table.compact()
    table.write_batch(winner(spark, "late", 100, 1), 2)
    assert [r.lastsessionid for r in table.read().collect()] == ["newest"]
    table.compact()
    assert [r.lastsessionid for r in table.read().collect()] == ["newest"]


def test_batches_written_during_compaction_count(spark, tmp_path):
    table = StatusTable(spark, str(tmp_path / "t"))
    table.create(None)
    table.write_batch(winner(spark, "a", 100, 1), 0)
    table.write_batch(winner(spark, "a", 100, 1), 1)
    newest = table.fold

    def fold_slowly(rows):
        merged = newest(rows)
        assert [r.lastsessionid for r in merged.collect()] == ["a"]
        table.write_batch(winner(spark, "b", 200, 2), 2)
        return merged

    table.fold = fold_slowly
    assert table.compact()
    assert [r.lastsessionid for r in table.read().collect()] == ["b"]


def test_half_written_parts_block_nothing(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), spark.range(1).schema)
    failing = BatchTable(spark, str(tmp_path / "t"), spark.range(1).schema, fold=_fail)
    for batch_id in range(3):
        table.write_batch(spark.range(batch_id, batch_id + 1), batch_id)
    # A batch whose writer died before the end has no marker.
    spark.range(99).write.parquet(str(tmp_path / "t" / "batches" / "table_run=0" / "table_block=000000000" / "table_batch=000000000003-dead"))
    with pytest.raises(RuntimeError):
        failing.compact()
    assert rows(table.read()) == [(0,), (1,), (2,)]
    assert table.compact()
    table.write_batch(spark.range(3, 4), 3)
    assert rows(table.read()) == [(0,), (1,), (2,), (3,)]


def _fail(rows):
    raise RuntimeError("the job died here")


def test_upkeep_keeps_few_files_and_rewrites_little(spark, tmp_path):
    written = []

    def fold(rows):
        written.append(rows.count())
        return rows.coalesce(1)

    table = BatchTable(spark, str(tmp_path / "t"), spark.range(1).schema, fold=fold)
    for batch_id in range(33):
        table.write_batch(spark.range(1000 * batch_id, 1000 * batch_id + 1000).coalesce(1), batch_id)
        # A retried batch is not stored again.
        table.write_batch(spark.range(1), batch_id)
        before = table.count_files()
        table.compact()
        assert table.count_files() <= before
    assert not table.compact()
    assert table.read().distinct().count() == table.read().count() == 33_000
    assert table.count_files() <= 8 and sum(written) <= 6 * 32_000
    gone = table.unused()
    assert gone and table.read().count() == 33_000
    for folder in gone:
        shutil.rmtree(folder)
    assert table.read().count() == 33_000


def test_upkeep_while_the_stream_writes(spark, small_dir, day_files, tmp_path):
    paths = speed_layer.SpeedLayerPaths(str(tmp_path / "out"))
    events = f"{paths.root}/event_counts"
    kept = upkeep.tables(spark, paths, events)
    speed_layer.prepare_status_table(spark, paths, None)
    # The later days come first, so that clicks arrive late, after an upkeep.
    half = len(day_files) // 2
    for start, part in ((0, day_files[half:]), (half + 1, day_files[:half])):
        land(part, str(tmp_path / "in"), start=start)
        stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"), max_files_per_trigger=2)
        queries = [
            speed_layer.start_status_branch(stream, paths, available_now=True),
            speed_layer.start_archive_branch(stream, paths, available_now=True),
            counts.start_event_counts(stream, events, f"{paths.checkpoints}/events", available_now=True),
        ]
        while any(query.isActive for query in queries):
            upkeep.compact(kept)
        speed_layer.await_all(queries)
    report = {r.table_name: r for r in upkeep.report(spark, paths, events).collect()}
    clicks, rejected = ingest.decode_clicks(spark, small_dir), ingest.rejected_payloads(spark, small_dir)
    users = clicks.where("user_id <> ''").select("user_id").distinct()
    assert all(r.files_after <= r.files_before for r in report.values())
    assert [report[name].entries for name in ("archive", "quarantine", "status", "event_counts")] == [
        clicks.count(), rejected.count(), users.count(), clicks.select("event").distinct().count()]
    assert rows(speed_layer.read_stream_archive(spark, paths).drop("dt")) == rows(clicks)
    assert rows(speed_layer.read_quarantine(spark, paths)) == rows(rejected)
    assert rows(StatusTable(spark, paths.status).read()) == rows(
        ops.stored_rows_from_clicks(msg.clicks(spark, small_dir, distinct=False)))
    assert rows(counts.read_event_counts(spark, events)) == rows(clicks.groupBy("event").count())


def records(spark, *spans):
    """Made-up records of one partition, with the given offsets."""
    offsets = [offset for first, until in spans for offset in range(first, until)]
    return spark.createDataFrame([(None, b'{"user_id": "u", "date": 1}', "t", 0, o, None, 0) for o in offsets], speed_layer.ENVELOPE)


def test_late_redelivery(spark, tmp_path):
    paths = speed_layer.SpeedLayerPaths(str(tmp_path))
    speed_layer.prepare_status_table(spark, paths, None)
    status_branch = speed_layer.status_batch_writer(spark, paths, EVENT_TIME, "r1")
    archive_branch = speed_layer.archive_batch_writer(paths, "r1")
    for batch_id, spans in enumerate([[(0, 50)], [(50, 100)], [(0, 20), (100, 110)], [(90, 110)]]):
        for write in (status_branch, archive_branch):
            write(records(spark, *spans), batch_id)
    ledger = speed_layer.read_ledger(spark, paths).select("batch_id", "from_offset", "until_offset")
    assert rows(ledger) == [(0, 0, 50), (1, 50, 100), (2, 100, 110)]
    stored = speed_layer.archive_table(spark, paths).read()
    assert sorted(r.src_offset for r in stored.collect()) == list(range(110))
    # A later run that starts from the beginning archives only what is new.
    speed_layer.archive_batch_writer(paths, "r2")(records(spark, (0, 120)), 0)
    assert sorted(r.src_offset for r in stored.sparkSession.read.parquet(str(tmp_path / "archive" / "batches")).collect()) == list(range(120))
    assert [tuple(r) for r in speed_layer.read_archive_ends(spark, paths).collect()] == [("t", 0, 120)]


def test_copies_in_different_batches_count_once(spark, small_dir, tmp_path):
    messages = msg.read_messages(spark, small_dir)
    copies = messages.groupBy(*messages.columns).count().where("count > 1").select(*messages.columns)
    messages.distinct().coalesce(1).write.parquet(str(tmp_path / "in"))
    copies.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"))
    paths = speed_layer.run_speed_layer(spark, stream, str(tmp_path / "out"), None, EVENT_TIME, available_now=True)
    assert copies.count() > 0
    assert rows(speed_layer.read_stream_archive(spark, paths).drop("dt")) == rows(ingest.decode_clicks(spark, small_dir))
    ends = messages.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset") + 1)
    ranges = speed_layer.read_ledger(spark, paths).drop("batch_id")
    assert rows(ranges) == rows(ends)
    counts.start_event_counts(stream, str(tmp_path / "ev"), str(tmp_path / "cp"), available_now=True).awaitTermination()
    assert rows(counts.read_event_counts(spark, str(tmp_path / "ev"))) == rows(
        msg.clicks(spark, small_dir).groupBy("event").agg(F.count(F.lit(1))))


def test_failing_branch_stops_the_other(spark, tmp_path):
    def fail(batch, batch_id):
        raise RuntimeError("sink is gone")

    rate = spark.readStream.format("rate").load()
    good = rate.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).start()
    bad = rate.writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "b")).start()
    with pytest.raises(Exception, match="sink is gone"):
        speed_layer.await_all([good, bad])
    assert not good.isActive


def test_ledger_ranges_are_disjoint_and_cover(spark, small_dir, day_files, tmp_path):
    land(day_files, str(tmp_path / "in"))
    stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"))
    paths = speed_layer.run_speed_layer(spark, stream, str(tmp_path / "out"), None, EVENT_TIME,
                                        available_now=True, with_archive=False)
    ledger = speed_layer.read_ledger(spark, paths).collect()
    msgs = msg.read_messages(spark, small_dir).groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    for m in msgs:
        ranges = sorted((r.from_offset, r.until_offset, r.batch_id) for r in ledger
                        if (r.topic, r.partition) == (m.topic, m.partition))
        assert ranges[0][0] == m.lo and ranges[-1][1] == m.hi + 1
        for (f0, u0, b0), (f1, u1, b1) in zip(ranges, ranges[1:]):
            assert u0 == f1 and b1 > b0


def test_restart_and_replayed_batch_change_nothing(spark, small_dir, day_files, tmp_path):
    half = len(day_files) // 2
    paths = speed_layer.SpeedLayerPaths(str(tmp_path / "out"))
    land(day_files[:half], str(tmp_path / "in"))
    stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"))
    speed_layer.run_speed_layer(spark, stream, paths.root, stored(spark, small_dir), EVENT_TIME, available_now=True)
    # A batch replayed with the same id rewrites only its own partitions.
    replay = spark.read.schema(speed_layer.ENVELOPE).parquet(
        f"{tmp_path}/in/day-{half - 1:03d}.parquet")
    last_batch = max(r.batch_id for r in speed_layer.read_ledger(spark, paths).collect())
    status_run = speed_layer.run_id(spark, f"{paths.checkpoints}/status-{EVENT_TIME}")
    archive_run = speed_layer.run_id(spark, f"{paths.checkpoints}/archive")
    speed_layer.status_batch_writer(spark, paths, EVENT_TIME, status_run)(replay, last_batch)
    speed_layer.archive_batch_writer(paths, archive_run)(replay, last_batch)
    land(day_files[half:], str(tmp_path / "in"), start=half)
    stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"))
    speed_layer.run_speed_layer(spark, stream, paths.root, stored(spark, small_dir), EVENT_TIME, available_now=True)
    assert rows(StatusTable(spark, paths.status, EVENT_TIME).read()) == rows(batch_event_time(spark, small_dir))
    archived = speed_layer.read_stream_archive(spark, paths).drop("dt")
    assert rows(archived) == rows(ingest.decode_clicks(spark, small_dir))


def test_running_counts(spark, small_dir, day_files, tmp_path):
    from tidemark.operators import reports

    land(day_files, str(tmp_path / "in"))
    stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"), max_files_per_trigger=2)
    counts.start_event_counts(stream, str(tmp_path / "ev"), str(tmp_path / "cp1"), available_now=True) \
        .awaitTermination()
    clicks = msg.clicks(spark, small_dir)
    want = clicks.groupBy("event").agg(F.count(F.lit(1)).alias("clicks"))
    assert rows(counts.read_event_counts(spark, str(tmp_path / "ev"))) == rows(want)
    stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"), max_files_per_trigger=2)
    counts.start_daily_active_users(stream, str(tmp_path / "dau"), str(tmp_path / "cp2"), available_now=True) \
        .awaitTermination()
    # A second run over the same days adds no user twice.
    stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"), max_files_per_trigger=20)
    counts.start_daily_active_users(stream, str(tmp_path / "dau"), str(tmp_path / "cp3"), available_now=True) \
        .awaitTermination()
    dau = reports.daily_active_users(clicks).select("dt", "users")
    assert rows(counts.read_daily_active_users(spark, str(tmp_path / "dau"))) == rows(dau)


def plain_left_carts(data_dir):
    """Carts left, from each user's clicks in order."""
    of_user = defaultdict(list)
    for c in plain_clicks(data_dir).to_dict("records"):
        if isinstance(c["user_id"], str) and c["user_id"]:
            of_user[c["user_id"]].append(c)
    for clicks in of_user.values():
        clicks.sort(key=lambda c: (c["date"], c["src_partition"], c["src_offset"], c["src_topic"]))
        for click, after in zip(clicks, [*clicks[1:], None]):
            bought = isinstance(click["event"], str) and click["event"].strip().lower() == "purchase"
            if click["cart_amount"] > 0 and not bought and (after is None or after["date"] - click["date"] >= 1_800_000):
                yield (click["src_topic"], click["src_partition"], click["src_offset"], click["user_id"],
                       click["session_id"], click["cart_amount"], instant(click["date"]))


def test_left_carts_survive_restart_and_late_clicks(spark, small_dir, day_files, tmp_path):
    want = prow(plain_left_carts(small_dir))
    # The later days arrive first, so that late clicks disprove some reports.
    half = len(day_files) // 2
    for start, part in ((0, day_files[half:]), (half + 1, day_files[:half])):
        land(part, str(tmp_path / "in"), start=start)
        stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"), max_files_per_trigger=3)
        carts.start_left_carts(stream, str(tmp_path / "carts"), str(tmp_path / "cp"), available_now=True).awaitTermination()
    assert want and rows(carts.read_left_carts(spark, str(tmp_path / "carts"))) == want


def test_late_click_withdraws_a_left_cart(spark):
    # Clicks made up for the test: half an hour apart, then one between.
    schema = "user_id string, session_id string, event string, cart_amount double, date long, src_topic string, src_partition int, src_offset long"
    early = [("u", "s", "click", 5.0, 1_000, "t", 0, 0), ("u", "s", "click", 5.0, 1_801_000, "t", 0, 1),
             ("u", "s", " Purchase", 5.0, 1_801_001, "t", 0, 2)]
    late = [("u", "s", None, 0.0, 1_800_999, "t", 0, 3)]
    first, second = (carts.slot_clicks(spark.createDataFrame(part, schema)) for part in (early, late))
    assert [r.src_offset for r in carts.left_carts(first).collect()] == [0]
    assert carts.left_carts(first.union(second)).count() == 0


def test_stream_source_delivers_every_record(spark, small_dir, day_files, tmp_path):
    land(day_files, str(tmp_path / "in"))
    stream = speed_layer.envelope_file_stream(spark, str(tmp_path / "in"), topics=["web-clicks", "app-clicks"],
                                              max_files_per_trigger=3)
    speed_layer.start_capture(stream, str(tmp_path / "out"), str(tmp_path / "cp"), available_now=True) \
        .awaitTermination()
    got = speed_layer.read_capture(spark, str(tmp_path / "out"))
    assert rows(got) == rows(msg.read_messages(spark, small_dir))
