"""Erasing people from archive and status."""

import glob
from collections import defaultdict

import pyarrow.parquet as pq

from helpers import norm, prow, rows
from tidemark import session
from tidemark.plans import erasure
from tidemark.schemas import ARCHIVE, STORED_STATUS
from tidemark.sources.batch_table import BatchTable


def test_erased_people_leave_no_rows(spark, odd_dir, tmp_path):
    clicks, status, lookups = (pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist() for name in ("click_archive", "user_status", "status_lookups"))
    people = {(r["user_id"] or "").strip(" ") for r in lookups if r["client"] == "support-desk"} - {""}
    positions, days, stored = defaultdict(set), defaultdict(set), defaultdict(int)
    for c in clicks:
        user = (c["user_id"] or "").strip(" ")
        positions[user].add((c["src_topic"], c["src_partition"], c["src_offset"]))
        days[user].add(c["dt"])
    for s in status:
        stored[s["userid"].strip(" ")] += 1
    want = prow((p, len(positions[p]), len(days[p]), stored[p]) for p in people)

    tables = [BatchTable(spark, f"{tmp_path}/clicks", ARCHIVE, fold=lambda r: r, partition_by=("dt",)), BatchTable(spark, f"{tmp_path}/status", STORED_STATUS)]
    for table, name in zip(tables, ("click_archive", "user_status")):
        table.write_batch(session.read_table(spark, odd_dir, name), 0)
    before = set(glob.glob(f"{tmp_path}/clicks/**/*.parquet", recursive=True))
    asked = erasure.requested_people(session.read_table(spark, odd_dir, "status_lookups"))
    assert rows(erasure.erase_people(*tables, asked)) == want and any(row[1] for row in want)

    columns = ARCHIVE.fieldNames()
    assert rows(tables[0].read()) == prow([c[n] for n in columns] for c in clicks if (c["user_id"] or "").strip(" ") not in people)
    assert rows(tables[1].read()) == prow([norm(v) for v in s.values()] for s in status if s["userid"].strip(" ") not in people)
    # Days without such clicks keep their files, and no file holds an erased row.
    untouched = {c["dt"] for c in clicks} - set().union(*(days[p] for p in people))
    kept = {name for name in before if any(f"dt={day}" in name for day in untouched)}
    after = set(glob.glob(f"{tmp_path}/clicks/**/*.parquet", recursive=True))
    assert after & before == kept
    users = {u for name in after for u in pq.ParquetFile(name).read(["user_id"])["user_id"].to_pylist()}
    assert not {(u or "").strip(" ") for u in users} & people
    # Nothing is left to erase.
    assert all(tuple(r)[1:] == (0, 0, 0) for r in erasure.erase_people(*tables, asked).collect())


def test_older_folders_are_named_not_removed(spark, tmp_path):
    schema = spark.range(1).schema
    BatchTable(spark, f"{tmp_path}/t", schema).write_batch(spark.range(5), 0)
    table = BatchTable(spark, f"{tmp_path}/t", schema)
    left = table.erase("id", spark.range(2))
    assert rows(table.read()) == [(2,), (3,), (4,)]
    assert len(left) == 1 and rows(spark.read.parquet(left[0])) == [(i,) for i in range(5)]
