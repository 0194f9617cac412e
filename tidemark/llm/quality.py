"""Text quality by a factorisation machine.

Features are hashed words, statistics of the text's structure and its
length. Every pair of features interacts through short factor vectors; the
sum over all pairs is half the square of the sum minus the sum of the
squares, so a score takes time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.tables import map_batches
from tidemark.llm.words import LOWER, range_hashes, slices, words
from tidemark.session import read_table

WORD_BUCKETS = 1 << 15
FACTORS = 8
TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.3

# Byte classes whose shares describe a text's structure.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b" ",
    b"\n",
    b".,;:'?-",
    b"!",
    b"|",
    b"#$%&*@^~_=+/\\<>",
    b"()[]{}\"",
    bytes(range(128, 256)),
)
LENGTH_STEPS = 16
STATISTICS = len(BYTE_CLASSES) + 7 + LENGTH_STEPS
SIZE = WORD_BUCKETS + STATISTICS


def _class_weights() -> np.ndarray:
    weights = np.zeros((256, len(BYTE_CLASSES)))
    for i, members in enumerate(BYTE_CLASSES):
        weights[list(members), i] = 1
    return weights


CLASS_WEIGHTS = _class_weights()


def features(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature number and value of all features above 0, row by row.

    ``data`` and ``rows``: the bytes of the texts and where each starts.
    """
    n = len(rows) - 1
    starts, ends, firsts = words(data, rows)
    lower = LOWER[data]
    counts = np.diff(firsts)
    row = np.repeat(np.arange(n), counts)
    hashes = range_hashes(lower, starts, ends)
    buckets = (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    cells, times = np.unique(row * WORD_BUCKETS + buckets, return_counts=True)
    word_row, bucket = np.divmod(cells, WORD_BUCKETS)
    total = np.maximum(counts, 1)
    # Each text's word counts are scaled to length 1, whatever its size.
    squares = np.sqrt(np.maximum(np.bincount(word_row, times.astype(float) ** 2, n), 1))

    shares = np.zeros((n, STATISTICS))
    kinds = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(rows[:-1], rows[1:])]) if n else np.zeros((0, 256))
    size = np.maximum(np.diff(rows), 1)
    shares[:, : len(BYTE_CLASSES)] = kinds @ CLASS_WEIGHTS / size[:, None]
    repeated = np.bincount(word_row, times > 1, n)
    most = np.zeros(n)
    np.maximum.at(most, word_row, times)
    marks = ~np.isin(data[ends - 1], np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8)) & (data[ends - 1] < 128)
    more = len(BYTE_CLASSES)
    shares[:, more] = np.bincount(word_row, minlength=n) / total
    shares[:, more + 1] = most / total
    shares[:, more + 2] = repeated / total
    shares[:, more + 3] = np.minimum(np.bincount(row, ends - starts, n) / total / 20, 1)
    shares[:, more + 4] = np.bincount(row, marks, n) / total
    shares[:, more + 5] = counts == 0
    # Words that only repeat the one before them.
    again = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    shares[:, more + 6] = np.bincount(row[1:], again, n) / total
    step = np.minimum(np.log2(np.diff(rows) + 1).astype(int), LENGTH_STEPS - 1)
    shares[np.arange(n), more + 7 + step] = 1
    stat_row, stat = np.nonzero(shares)

    every = np.concatenate((word_row, stat_row))
    order = np.argsort(every, kind="stable")
    feature = np.concatenate((bucket, WORD_BUCKETS + stat))[order]
    value = np.concatenate((times / squares[word_row], shares[stat_row, stat]))[order]
    return every[order], feature, value.astype(np.float32)


@dataclass
class FactorisationMachine:
    """Bias, one weight and one factor vector for each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, rows: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Score before the logistic function, for rows that start at
        ``rows`` in ``feature``; each has at least one feature."""
        parts = self.factors[feature] * value[:, None]
        sums = np.add.reduceat(parts, rows, axis=0)
        squares = np.add.reduceat((parts * parts).sum(axis=1), rows)
        linear = np.add.reduceat(self.weights[feature] * value, rows)
        return self.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for each whole text."""
        out = np.zeros(len(texts))
        for first, data, rows in slices(texts):
            row, feature, value = features(data, rows)
            raw = self.raw(np.searchsorted(row, np.arange(len(rows) - 1)), feature, value)
            out[first : first + len(rows) - 1] = 1 / (1 + np.exp(-np.clip(raw.astype(float), -30, 30)))
        return out


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 12, rate: float = 0.05, seed: int = 1) -> FactorisationMachine:
    """Train on (features, values, label) by adaptive gradient steps.

    Without examples every text scores 0.5.
    """
    draw = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(SIZE, np.float32), draw.normal(0, 0.02, (SIZE, FACTORS)).astype(np.float32))
    if not examples:
        model.factors[:] = 0
        return model
    seen_w, seen_f = np.full(SIZE, 1e-3, np.float32), np.full((SIZE, FACTORS), 1e-3, np.float32)
    for _ in range(epochs):
        order = draw.permutation(len(examples))
        for at in range(0, len(order), 64):
            batch = [examples[i] for i in order[at : at + 64]]
            sizes = np.array([len(b[0]) for b in batch])
            feature, value = np.concatenate([b[0] for b in batch]), np.concatenate([b[1] for b in batch])
            starts = np.cumsum(sizes) - sizes
            error = 1 / (1 + np.exp(-np.clip(model.raw(starts, feature, value), -30, 30))) - np.array([b[2] for b in batch])
            model.bias -= rate * float(error.mean())
            each = np.repeat(error, sizes).astype(np.float32) * value / len(batch)
            parts = model.factors[feature] * value[:, None]
            others = np.repeat(np.add.reduceat(parts, starts, axis=0), sizes, axis=0) - parts
            used, inverse = np.unique(feature, return_inverse=True)
            grad_w = np.bincount(inverse, each, len(used)) + 1e-5 * model.weights[used]
            grad_f = np.stack([np.bincount(inverse, each * others[:, k], len(used)) for k in range(FACTORS)], axis=1) + 1e-5 * model.factors[used]
            seen_w[used] += grad_w**2
            seen_f[used] += grad_f**2
            model.weights[used] -= (rate * grad_w / np.sqrt(seen_w[used])).astype(np.float32)
            model.factors[used] -= (rate * grad_f / np.sqrt(seen_f[used])).astype(np.float32)
    return model


def fold(folds: int) -> Column:
    """The checksum of the id as text, modulo ``folds``; fold 0 is held out."""
    return F.pmod(F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)), F.lit(folds))


def training_examples(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> list:
    """Features and labels of at most ``most`` labelled documents, chosen by
    hash among those that are not held out. Of rows that repeat an id, the
    one with the least text counts."""
    marked = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = marked.filter(fold(5) != 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in slices(batch.column(0)):
                row, feature, value = features(data, rows)
                cuts = np.searchsorted(row, np.arange(len(rows))).astype(np.int32)
                yield pa.record_batch(
                    [
                        pa.ListArray.from_arrays(cuts, pa.array(feature, pa.int32())),
                        pa.ListArray.from_arrays(cuts, pa.array(value)),
                        batch.column(1).slice(first, len(rows) - 1),
                        batch.column(2).slice(first, len(rows) - 1),
                    ],
                    names=["feature", "value", "quality", "place"],
                )

    # At most ``most`` labels are broadcast.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.first("quality").alias("quality")
    )
    known = known.select("text", "quality", F.xxhash64("doc_id").alias("place"))
    found = map_batches(known, of_batches, "feature array<int>, value array<float>, quality int, place long").toArrow()
    found = found.sort_by("place")  # the same order in every run
    return [
        (np.asarray(f.values), np.asarray(v.values), q.as_py())
        for f, v, q in zip(found["feature"], found["value"], found["quality"])
    ]


def score_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """All rows of ``docs`` (doc_id, text) with ``score``, which replaces a
    column of that name.

    A score depends on the text alone. Null texts are empty and score like
    empty ones.
    """
    docs = docs.drop("score")
    columns = [*docs.columns, "score"]
    shared = docs.sparkSession.sparkContext.broadcast(fit(training_examples(docs, labels, most)))  # of fixed size

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=columns)

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return map_batches(docs, of_batches, schema)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(training_examples(docs, labels, most)))  # of fixed size
    place = docs.columns.index("text")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(place)) >= threshold))

    return map_batches(docs, of_batches, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with a model trained on labelled
    documents outside the held-out fifth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_documents(docs.select("doc_id", "text"), labels)
    return scored.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
