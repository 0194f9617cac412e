"""Common lines against a plain count over all documents."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from tidemark.llm import lines

DRAW = random.Random(7)
LONG = [f"This notice number {i} is long enough to be counted, é" for i in range(12)]

# Texts are made up for the test: shared notices, in other cases and with spaces around them.
TEXTS = [None, "", "\n", "\n\n", "short\nshort", LONG[0], f"{LONG[0]}\n{LONG[0]}", "x" * 39, "é" * 40, f"  {'é' * 40}\t\r\n"]
TEXTS += ["\n".join(DRAW.choice(["", " ", "short", *LONG, LONG[1].upper(), f"\t{LONG[2]} \r"]) for _ in range(DRAW.randrange(9))) for _ in range(60)]
TEXTS += [f"{LONG[3]}\nown line {i}" for i in range(400)] + ["é" * 40] * 5 + [f"line {i % 3}\n" * 3000 + LONG[4] for i in range(3)]


def key(line):
    line = line.strip(" \t\n\x0b\x0c\r")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)


def plain(texts):
    """Lines, dropped lines and what is left of each text."""
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in enumerate(texts):
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        yield i, len(every), len(every) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("parts", [1, 8, 60])
def test_common_lines_stay_in_one_document(spark, parts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, kept int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    # The most common line then fills several partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = lines.drop_common_lines(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, rows)) == list(plain(TEXTS))


def test_odd_rows(spark):
    rows = [(None, LONG[0]), (None, f"{LONG[0]}\nx"), (1, LONG[0]), (1, LONG[0]), (2, LONG[0]), (7, LONG[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_lines, r.n_dropped, r.text) for r in lines.drop_common_lines(docs).collect()))
    assert found == [(0, 1, 1, ""), (0, 2, 1, "x"), (1, 1, 1, ""), (1, 1, 1, ""), (2, 1, 1, ""), (7, 1, 0, LONG[0])]
    assert lines.drop_common_lines(docs.filter("doc_id > 0")).agg({"n_dropped": "sum"}).first()[0] == 0
    assert lines.drop_common_lines(docs.filter("false")).count() == 0


def test_marks_do_not_depend_on_batches():
    # One partition: a line that began before it, two inner ones, and one that may go on.
    counts = {1: 9, 2: 4, 3: 7, 4: 3}
    rows = [(line, 0, doc, doc, 1, [0]) for line, n in counts.items() for doc in range(n, 0, -1)]
    for size in (1, 2, 5, 100):
        columns = list(zip(*rows))
        types = [pa.int64()] * 4 + [pa.int32(), pa.list_(pa.int32())]
        table = pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=lines.HASH_NAMES)
        found = pa.concat_tables(lines.marked(iter(table.to_batches(max_chunksize=size)), 5)).to_pylist()
        marks = {(r["high"], r["doc_id"], r["open"]) for r in found if r["documents"] is None}
        assert marks == {*((1, d, True) for d in range(1, 10)), *((3, d, False) for d in range(1, 7)), *((4, d, True) for d in range(1, 4))}
        assert {(r["high"], r["doc_id"], min(r["documents"], 5)) for r in found if r["documents"]} == {(1, 9, 5), (4, 3, 3)}
