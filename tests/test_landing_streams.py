"""Landing-folder streams: replay and ingest, file by file, against the
batch jobs over the same lines."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import rows
from tidemark.streaming import ingest, replay


def land_files(lines_table, folder, names=None):
    """Write each landed file of the line table to ``folder`` with its
    modification time; returns the file names in landing order."""
    os.makedirs(folder, exist_ok=True)
    by_file = {}
    for r in lines_table:
        by_file.setdefault(r["file_name"], (r["file_modified"], []))[1].append((r["line_no"], r["line"]))
    order = sorted(by_file, key=lambda f: (by_file[f][0], f))
    written = []
    for name in order:
        if names is not None and name not in names:
            continue
        modified, lines = by_file[name]
        path = os.path.join(folder, name.replace("/", "_"))
        with open(path, "wb") as fh:
            fh.write(("\n".join(line for _, line in sorted(lines)) + "\n").encode("utf-8"))
        ts = modified.timestamp()
        os.utime(path, (ts, ts))
        written.append(name)
    return order


@pytest.fixture(scope="module")
def table(odd_dir):
    """A small landing: ten files plus odd ones (a file with an empty line,
    a file landed twice under two names), so each stream runs few batches."""
    t = pq.read_table(f"{odd_dir}/click_lines.parquet").to_pandas()
    files = t.groupby("file_name").agg(first=("file_modified", "min")).sort_values(["first"]).index.tolist()
    pick = set(files[:10])
    pick |= set(t[t.line == ""].file_name)
    copies = [f for f in files if f.endswith("-1.jsonl")]
    if copies:
        pick |= {copies[0], copies[0][: -len("-1.jsonl")] + "-0.jsonl"}
    return t[t.file_name.isin(pick)].to_dict("records")


def subset(spark, odd_dir, table):
    names = sorted({r["file_name"] for r in table})
    return spark.read.parquet(f"{odd_dir}/click_lines.parquet").where(F.col("file_name").isin(names))


def test_starting_offsets_json(spark):
    from tidemark.streaming.run import starting_offsets

    pos = spark.createDataFrame([("a", 0, 10), ("b", 1, 7)], "topic string, partition int, until_offset long")
    parts = spark.createDataFrame([("a", 0), ("a", 1), ("b", 1)], "topic string, partition int")
    spec = starting_offsets(spark, ["a", "b"], pos, parts)
    assert spec == '{"a": {"0": 10, "1": -2}, "b": {"1": 7}}'
    empty = spark.createDataFrame([], "topic string, partition int, until_offset long")
    assert starting_offsets(spark, ["a"], empty) == "earliest"


def _first_object(line):
    import json

    try:
        value, _ = json.JSONDecoder().raw_decode(line.lstrip("\ufeff \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_partition_counts_list_every_partition(spark):
    from tidemark.streaming.run import partition_table, starting_offsets

    pos = spark.createDataFrame([("a", 1, 5)], "topic string, partition int, until_offset long")
    spec = starting_offsets(spark, ["a"], pos, partition_table(spark, "a=3"))
    assert spec == '{"a": {"0": -2, "1": 5, "2": -2}}'
