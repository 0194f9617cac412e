"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases, using only the
few symbols around each cut; phrases get names and the names are parsed
again. Equal passages therefore get equal names inside, wherever they
stand. A fingerprint keeps the smallest names, from which the likeness of
two texts is estimated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches
from tidemark.llm.words import range_hashes, scrambled
from tidemark.session import read_table

LEVELS = 4
SHORT_NAMES = 16
LONG_NAMES = 48
EDGE = 128
SLICE_CHARACTERS = 1 << 20


def _coin() -> np.ndarray:
    """The coin tossed for a label and the one before it: twice the lowest
    bit in which they differ, plus that bit of the label."""
    label = np.arange(256)
    differ = label[:, None] ^ label[None, :]
    low = np.log2(np.maximum(differ & -differ, 1)).astype(np.int64)
    return (2 * low + (label[:, None] >> low & 1)).astype(np.uint8).ravel()


COIN = _coin()


def labels(names: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A label below 6 or so for every name, unlike its neighbours' labels
    and decided by the four names before it in its row. ``rows``: where each
    non-empty row starts. Neighbours in ``names`` differ."""
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[rows] = ~names[rows]
    differ = names ^ before
    lowest = differ & (~differ + np.uint64(1))
    low = np.bitwise_count(lowest - np.uint64(1))
    label = 2 * low + ((names & lowest) != 0).view(np.uint8)
    for _ in range(3):
        last = np.empty_like(label)
        last[1:] = label[:-1]
        last[rows] = EDGE
        label = COIN.take(label.astype(np.uint16) << np.uint16(8) | last)
    return label


def parsed(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases of all rows, and where each row starts.

    ``rows``: where each row of ``names`` starts, and the last ends; no row
    is empty. Runs of one name become a single name first.
    """
    starts = np.zeros(len(names), bool)
    starts[1:] = names[1:] != names[:-1]
    starts[rows[:-1]] = True
    at = np.flatnonzero(starts)
    run = np.diff(np.append(at, len(names))).astype(np.uint64)
    symbols = names[at]
    long = run > 1
    symbols[long] = scrambled(symbols[long] * np.uint64(0x9E3779B97F4A7C15) + run[long])
    rows = np.searchsorted(at, rows)
    label = labels(symbols, rows[:-1])
    # A phrase starts where the label is higher than both its neighbours'.
    cuts = np.zeros(len(symbols), bool)
    cuts[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:])
    # At either end of a row, neighbours outside it must not count.
    inner = rows[1:-1]
    cuts[inner - 1] = False
    cuts[rows[:-1]] = True
    first = np.flatnonzero(cuts)
    named = range_hashes(symbols, first, np.append(first[1:], len(symbols)))
    return named, np.searchsorted(first, rows)


def smallest(names: np.ndarray, rows: np.ndarray, count: int, most: int) -> list[list[int]]:
    """The smallest distinct names of each of ``count`` rows, as 32-bit
    numbers. ``rows``: the row of every name."""
    keys = np.sort(rows.astype(np.uint64) << np.uint64(32) | names >> np.uint64(32))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    first = np.searchsorted(keys, np.arange(count + 1, dtype=np.uint64) << np.uint64(32)).tolist()
    values = keys & np.uint64(0xFFFFFFFF)
    return [values[a : min(b, a + most)].tolist() for a, b in zip(first, first[1:])]


def fingerprints(texts: list[str]) -> list[tuple[list[int], list[int]]]:
    """For each text its smallest names of short phrases and of long ones.

    Equal texts have equal fingerprints, in any company. An empty text has
    no names.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(t) for t in texts], np.int64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return [([], [])] * len(texts)
    names, rows = scrambled(points.astype(np.uint64) + np.uint64(1)), np.concatenate(([0], np.cumsum(sizes[full])))
    levels = []
    for _ in range(LEVELS):
        names, rows = parsed(names, rows)
        levels.append((names, np.repeat(full, np.diff(rows))))
    short = smallest(*levels[0], len(texts), SHORT_NAMES)
    long = smallest(*map(np.concatenate, zip(*levels[1:])), len(texts), LONG_NAMES)
    return list(zip(short, long))


def _shared(a: list[int], b: list[int], most: int) -> float:
    """The share of common names among the smallest names of both."""
    of_a, of_b = set(a), set(b)
    both = sorted(of_a | of_b)[:most]
    return sum(x in of_a and x in of_b for x in both) / len(both) if both else 1.0


def likeness(a: tuple[list[int], list[int]], b: tuple[list[int], list[int]]) -> float:
    """How much of two texts agrees, from 0 to 1, by their fingerprints.

    The names of long phrases weigh the more, the more of them there are:
    half in a text without any, all from ``SHORT_NAMES`` on.
    """
    weight = (1 + min(1.0, max(len(a[1]), len(b[1])) / SHORT_NAMES)) / 2
    return weight * _shared(a[1], b[1], LONG_NAMES) + (1 - weight) * _shared(a[0], b[0], SHORT_NAMES)


def written(fingerprint: tuple[list[int], list[int]]) -> str:
    return ".".join("".join(f"{name:08x}" for name in names) for names in fingerprint)


def followed(docs: DataFrame, parts: int) -> DataFrame:
    """The rows (doc_id, text) dealt to partitions by descending doc_id,
    null last, so that each row is followed by its successor.

    A partition's last rows, marked ``ahead``, repeat the first row of the
    next partition; those of the last one repeat the very first row.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    above = F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda bound: bound >= F.col("doc_id"))
    part = F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(F.size(above))
    placed = docs.withColumn("part", part)
    # One row for each partition.
    firsts = sorted(placed.groupBy("part").agg(F.max(F.struct("doc_id", "tie"))).collect())
    ahead = [(*first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    kind = docs.schema["doc_id"].dataType.simpleString()
    ahead = docs.sparkSession.createDataFrame(ahead, f"first_id {kind}, first_tie long, to int")
    seen = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("tie") == F.col("first_tie"))
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("ahead"))
    copy = F.struct(F.col("to").alias("part"), F.lit(True).alias("ahead"))
    places = F.when(F.col("to").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return (
        placed.join(F.broadcast(ahead), seen, "left")
        .select("doc_id", "text", "tie", F.inline(places))
        .repartitionById(len(bounds) + 1, F.col("part"))
        .sortWithinPartitions("ahead", F.col("doc_id").desc_nulls_last(), F.col("tie").desc())
        .select("doc_id", "text", "ahead")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of another."""
    gone = len(text) // 3
    return text[: len(text) - gone] + following[:gone]


def compare_with_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of every document and of its edited text.

    The edit replaces the last third by the start of the next document in
    descending order of doc_id (null last, equal ids by a hash of the text).
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. Null texts are empty; two empty texts are
    alike. An empty table gives an empty result.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compared(ids: list, texts: list[str]) -> pa.RecordBatch:
        """All rows but the last, each against the next."""
        prints = fingerprints(texts)
        changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
        changed_prints = fingerprints(changed)
        columns = [
            ids[:-1],
            [len(t) for t in texts[:-1]],
            [hashlib.sha256(t.encode()).hexdigest() for t in changed],
            [written(p) for p in prints[:-1]],
            [written(p) for p in changed_prints],
            [likeness(a, b) for a, b in zip(prints, changed_prints)],
            [likeness(a, b) for a, b in zip(prints, prints[1:])],
        ]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, arrow_types)], names=names)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text, ahead in zip(*(c.to_pylist() if c.type != pa.string() else c for c in batch.columns)):
                text = text.as_py() or ""
                ids.append(doc_id)
                texts.append(text)
                held += len(text)
                if ahead:
                    yield compared(ids, texts)
                    return
                if held > SLICE_CHARACTERS and len(texts) > 1:
                    yield compared(ids, texts)
                    ids, texts, held = ids[-1:], texts[-1:], len(text)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64(), "int": pa.int32(), "long": pa.int64()}
    arrow_types = [types[field.split()[1]] for field in schema.split(", ")]
    return map_batches(followed(docs, parts), of_batches, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edit."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
