"""Passages that repeat themselves: periodic runs of words.

A run of period q is a stretch of words in which words q apart are equal and
that is at least four periods and six words long. Runs are found by seeds on
diagonals. Periods are taken in bands from 2^j on. Every run of a band
matches itself, moved by one period, over a guaranteed number of words;
word sequences of that length are the seeds. Where one recurs in the same
document, the distance is a lag, and the match is extended both ways along
that lag. A table of how far each lag is covered already keeps a match from
being extended twice.

A seed is never shorter than its band's periods, so inside a run it recurs
first after exactly one smallest period: looking at each occurrence and the
next one finds all runs, however often a word is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches
from tidemark.llm.words import IS_SPACE, slices, words

PERIODS = 4
LEAST_WORDS = 6
FIRST_BLOCK = 64

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each of the words of ``data``; equal for equal words only."""
    letters = data[~IS_SPACE[data]]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return np.asarray(held.dictionary_encode().indices, np.int64)


def _repeated(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs (two columns of numbers) occur more than once, and a
    number for each pair."""
    most = int(pairs[1].max(initial=0)) + 1
    _, number, count = np.unique(pairs[0] * most + pairs[1], return_inverse=True, return_counts=True)
    return count[number] > 1, number


def seeds(numbers: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Occurrences of seed sequences and the distance to the next one in the
    same document, band by band.

    ``rows``: where the words of each document start, and the last end.
    """
    counts = np.diff(rows)
    last = np.repeat(rows[1:], counts)
    longest = int(counts.max(initial=0))
    # names: a number for the ``width`` words from each position in ``at`` on, where they occur again in the document.
    at, width = np.arange(len(numbers)), 1
    alive, names = _repeated(np.stack((np.repeat(np.arange(len(counts)), counts), numbers)))
    band = 1
    while max(LEAST_WORDS, PERIODS * band) <= longest:
        overlap = max(LEAST_WORDS - band, (PERIODS - 1) * band)
        while 2 * width <= overlap:
            at, names = _joined(at[alive], names[alive], width, width, last, len(numbers))
            alive, names = _repeated(names)
            width *= 2
        at, names = at[alive], names[alive]
        place, both = _joined(at, names, overlap - width, width, last, len(numbers))
        again, name = _repeated(both)
        place, name = place[again], name[again]
        order = np.lexsort((place, name))
        place, name = place[order], name[order]
        lag = place[1:] - place[:-1]
        fits = (name[1:] == name[:-1]) & (lag >= band) & (lag < 2 * band)
        yield place[:-1][fits], lag[fits]
        alive = np.ones(len(at), bool)
        band *= 2


def _joined(at: np.ndarray, names: np.ndarray, shift: int, width: int, last: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions whose own name and the one ``shift`` words on are both
    known, inside one document, and both names."""
    named = np.full(total + 1, -1, np.int64)
    named[at] = names
    fits = at[at + shift + width <= last[at]]
    fits = fits[named[fits + shift] >= 0]
    return fits, np.stack((named[fits], named[fits + shift]))


def _agree(numbers: np.ndarray, at: int, lag: int, stop: int) -> int:
    """The first position from ``at`` on, before ``stop``, whose word differs
    from the one ``lag`` later; ``stop`` if none does."""
    block = FIRST_BLOCK
    while at < stop:
        end = min(at + block, stop)
        differ = numbers[at:end] != numbers[at + lag : end + lag]
        if differ.any():
            return at + int(differ.argmax())
        at, block = end, 2 * block
    return stop


def _agree_back(numbers: np.ndarray, at: int, lag: int, stop: int) -> int:
    """The first position of the stretch before ``at``, not before ``stop``,
    whose words all equal those ``lag`` later."""
    while at > stop and numbers[at - 1] == numbers[at - 1 + lag]:
        at -= 1
    return at


def runs(numbers: np.ndarray, rows: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each document, in order."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(rows) - 1)]
    covered: dict[tuple[int, int], int] = {}
    for place, lag in seeds(numbers, rows):
        order = np.lexsort((place, lag))
        place, lag = place[order], lag[order]
        # A seed right after another of its lag lies in the stretch that the other is extended to.
        first = np.ones(len(place), bool)
        first[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)
        document = np.searchsorted(rows, place[first], "right") - 1
        for doc, at, q in zip(document.tolist(), place[first].tolist(), lag[first].tolist()):
            if at < covered.get((doc, q), 0):
                continue
            begin, end = int(rows[doc]), int(rows[doc + 1])
            start = _agree_back(numbers, at, q, begin)
            covered[doc, q] = stop = _agree(numbers, at, q, end - q)
            length = stop + q - start
            if length >= max(LEAST_WORDS, PERIODS * q):
                found[doc].append((start - begin, length, q))
    return [sorted(f, key=lambda r: (r[0], r[2])) for f in found]


def kept_words(count: int, found: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of a document's words stay if each run keeps its first period."""
    kept = np.ones(count, bool)
    for start, length, period in found:
        kept[start + period : start + length] = False
    return kept


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> bytes:
    """The kept words, joined by single spaces."""
    text = data.tobytes()
    return b" ".join(text[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist()))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row's periodic runs and its words without the repetitions.

    ``docs``: doc_id, text. Returns doc_id, runs (start, length and period,
    in words, by start, then period) and collapsed (binary, UTF-8): the words
    that stay, joined by single spaces, where each run keeps its first
    period. Words are stretches without ASCII white space.

    Null and empty texts have no runs and collapse to nothing. A text of any
    length is read whole. Repeated rows each keep their row, rows without id
    too; other columns are ignored; an empty table gives an empty one.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in slices(batch.column(1)):
                starts, ends, firsts = words(data, rows)
                found = runs(word_numbers(data, starts, ends), firsts)
                collapsed = [
                    _collapsed(data[a:b], starts[i:j] - a, ends[i:j] - a, kept_words(j - i, of_doc))
                    for a, b, i, j, of_doc in zip(rows, rows[1:], firsts, firsts[1:], found)
                ]
                columns = [
                    batch.column(0).slice(first, len(found)),
                    pa.array([[dict(zip(("start", "length", "period"), run)) for run in f] for f in found], pa.list_(RUN)),
                    pa.array(collapsed, pa.binary()),
                ]
                yield pa.record_batch(columns, names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        docs.select("doc_id", "text"), of_batches, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """How repetitive every document is.

    Returns doc_id, n_runs, the run with most periods (start, length, period
    and exponent_milli, its thousandths of periods; the first and then
    shortest-period one of several, null without runs), runs_sha256 over
    lines ``start,length,period`` of all runs, and collapsed_sha256 over the
    words that stay. Odd rows: see ``collapse_runs``.
    """
    # Exact comparison of length / period: cross-multiplied.
    best = F.reduce(
        "runs",
        F.col("runs")[0],
        lambda held, run: F.when(run["length"] * held["period"] > held["length"] * run["period"], run).otherwise(held),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
