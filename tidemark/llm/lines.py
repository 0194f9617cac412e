"""Lines that many documents share, such as notices and menus.

Every long line leaves a 128-bit hash with its document and positions, never
its text. Spark range-partitions the hashes and sorts them by document, the
last one first. One pass over each partition lets a common line stand where
it comes first and marks it everywhere else; only the rows of a line's first
few documents are held back meanwhile. A line that begins or ends a
partition may go on in others: it is settled from counts that each partition
leaves of its outermost lines. What comes back is a compressed bitmap per
document that says which of its lines stay.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches, stored
from tidemark.llm.words import IS_SPACE, LOWER, slices
from tidemark.llm.xxh import xxh64
from tidemark.session import read_table

LEAST_CHARACTERS = 40
LEAST_DOCUMENTS = 5
NEWLINE = 10

HASHES = "high long, low long, doc_id long, text_key long, n_lines int, positions array<int>"
HASH_NAMES = ["high", "low", "doc_id", "text_key", "n_lines", "positions"]


def lines(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and where the lines of each text start
    (and the last end). ``rows``: where each text starts, and the last ends.
    An empty text is one empty line."""
    breaks = np.flatnonzero(data == NEWLINE)
    starts = np.sort(np.concatenate((rows[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, rows[1:])))
    return starts, ends, np.searchsorted(breaks, rows) + np.arange(len(rows))


def stripped(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges without white space at either end."""
    text = np.flatnonzero(~IS_SPACE[data])
    first, after = np.searchsorted(text, starts), np.searchsorted(text, ends)
    some = after > first
    begin, stop = ends.copy(), ends.copy()
    begin[some], stop[some] = text[first[some]], text[after[some] - 1] + 1
    return begin, stop


def long_line_hashes(docs: DataFrame, least_characters: int) -> DataFrame:
    """One row for each document and long line in it: the line's hash (high
    and low half), the document, its number of lines and the positions of
    the line. Lines differ only if they do without white space at either end
    and with A to Z lower-cased."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in slices(batch.column(2)):
                starts, ends, firsts = lines(data, rows)
                begin, stop = stripped(data, starts, ends)
                # Code points: bytes that do not continue one.
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                long = np.flatnonzero(points[stop] - points[begin] >= least_characters)
                lowered = LOWER[data]
                high, low = (xxh64(lowered, begin[long], stop[long], seed).view(np.int64) for seed in (0, 1))
                document = np.searchsorted(firsts, long, "right") - 1
                order = np.lexsort((long, low, high, document))
                document, high, low, long = (x[order] for x in (document, high, low, long))
                at = np.flatnonzero(_changes(document, high, low))
                source = document[at]
                offsets = pa.array(np.append(at, len(long)), pa.int32())
                columns = [
                    pa.array(high[at]),
                    pa.array(low[at]),
                    batch.column(0).take(pa.array(first + source)),
                    batch.column(1).take(pa.array(first + source)),
                    pa.array(np.diff(firsts)[source], pa.int32()),
                    pa.ListArray.from_arrays(offsets, pa.array(long - firsts[document], pa.int32())),
                ]
                yield pa.record_batch(columns, names=HASH_NAMES)

    return map_batches(docs, of_batches, HASHES)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any column differs from the row before; the first row counts."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return changed


def marked(batches: Iterator[pa.RecordBatch], least_documents: int) -> Iterator[pa.Table]:
    """The occurrences to drop of one partition of ordered hashes.

    Rows whose line may have begun or may go on in another partition come
    back as ``open``. Of such lines a row without text_key counts the
    documents seen here (``documents``, exact below ``least_documents``);
    it bears the document that comes first.
    """
    held = None  # the first rows of the latest line, and whether they are given out already
    leading = True  # still at the partition's first line
    for batch in batches:
        rows = pa.Table.from_batches([batch]).append_column("given", pa.array(np.zeros(len(batch), bool)))
        rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
        if not len(rows):
            continue
        high, low, key, given = (rows.column(name).to_numpy() for name in ("high", "low", "text_key", "given"))
        number = rows.column("doc_id").fill_null(0).to_numpy()
        # A repeated row is the same document.
        once = _changes(high, low, number, key)
        rows, high, low, given = rows.filter(pa.array(once)), high[once], low[once], given[once]
        at = np.flatnonzero(_changes(high, low))
        sizes = np.diff(np.append(at, len(rows)))
        place = np.arange(len(rows)) - np.repeat(at, sizes)
        settled = np.repeat(sizes >= least_documents, sizes)
        first_line = leading & (np.arange(len(rows)) < sizes[0])
        opened = first_line & ~given
        dropped = settled & (place > 0) & ~first_line & ~given
        yield _given(rows, opened, True)
        yield _given(rows, dropped, False)
        if leading and len(at) > 1:
            yield _counted(rows.slice(0, 1), int(sizes[0]))
            leading = False
        kept = slice(int(at[-1]), int(at[-1]) + min(int(sizes[-1]), least_documents))
        held = rows.slice(kept.start, kept.stop - kept.start)
        held = held.set_column(held.schema.get_field_index("given"), "given", pa.array((given | opened | dropped)[kept]))
    if held is not None and len(held):
        if len(held) < least_documents:
            yield _given(held, ~held.column("given").to_numpy(), True)
        yield _counted(held.slice(0, 1), len(held))


def _given(rows: pa.Table, chosen: np.ndarray, is_open: bool) -> pa.Table:
    rows = rows.filter(pa.array(chosen)).drop_columns("given")
    return rows.append_column("open", pa.array(np.full(len(rows), is_open))).append_column("documents", pa.nulls(len(rows), pa.int64()))


def _counted(first: pa.Table, documents: int) -> pa.Table:
    return _given(first, np.ones(1, bool), True).set_column(7, "documents", pa.array([documents], pa.int64()))


def common_occurrences(hashes: DataFrame, least_documents: int) -> DataFrame:
    """doc_id, text_key, n_lines and positions of every occurrence to drop."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in marked(batches, least_documents):
            yield from table.to_batches()

    order = ["high", "low", F.col("doc_id").desc_nulls_last(), F.col("text_key").desc()]
    ordered = hashes.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(map_batches(ordered, of_batches, f"{HASHES}, open boolean, documents long"), "common-lines")
    # At most two rows for each partition.
    outer = found.filter("documents is not null").groupBy("high", "low").agg(
        F.sum("documents").alias("in_all"), F.max(F.struct("doc_id", "text_key")).alias("first")
    )
    rows = found.filter("documents is null")
    own = F.struct("doc_id", "text_key")
    late = rows.filter("open").join(F.broadcast(outer), ["high", "low"]).filter((F.col("in_all") >= least_documents) & ~own.eqNullSafe(F.col("first")))
    columns = ["doc_id", "text_key", "n_lines", "positions"]
    return rows.filter("not open").select(*columns).union(late.select(*columns))


def packed(count: int, dropped: np.ndarray) -> bytes:
    """A compressed bitmap of the lines that stay."""
    kept = np.ones(count, bool)
    kept[dropped] = False
    return zlib.compress(np.packbits(kept).tobytes())


def unpacked(bitmap: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=count).astype(bool)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def keep_bitmaps(docs: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """doc_id, text_key (a hash of the text) and ``kept``, a compressed
    bitmap of the lines that stay, for each document that loses any.

    A line of at least ``least_characters`` that ``least_documents``
    documents hold stays only in the one with the largest doc_id.
    """
    found = common_occurrences(long_line_hashes(_keyed(docs), least_characters), least_documents)
    of_document = found.groupBy("doc_id", "text_key").agg(F.first("n_lines").alias("n_lines"), F.flatten(F.collect_list("positions")).alias("dropped"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = [packed(count.as_py(), np.asarray(dropped.values)) for count, dropped in zip(batch.column(2), batch.column(3))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(bitmaps, pa.binary())], names=["doc_id", "text_key", "kept"])

    return map_batches(of_document, of_batches, "doc_id long, text_key long, kept binary")


def drop_common_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """doc_id, n_lines (before), n_dropped and text of every document
    without the lines that many documents share (see ``keep_bitmaps``).

    Null and empty texts are one empty line. Long texts are read whole.
    A line repeated within a document counts once and is kept or dropped
    everywhere in it. Rows that repeat both id and text are one document and
    each keep their row; rows that repeat only the id, and rows without id,
    are documents of their own, the latter after all others. Other columns
    are ignored; an empty table gives an empty one.
    """
    bitmaps = keep_bitmaps(docs, least_characters, least_documents).withColumnsRenamed({"doc_id": "of", "text_key": "of_key"})
    rows = _keyed(docs)
    joined = rows.join(bitmaps, rows["doc_id"].eqNullSafe(bitmaps["of"]) & (rows["text_key"] == bitmaps["of_key"]), "left")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, dropped, texts = [], [], []
            for text, bitmap in zip(batch.column(1), batch.column(2)):
                parts = (text.as_py() or "").split("\n")
                kept = unpacked(bitmap.as_py(), len(parts)) if bitmap.is_valid else np.ones(len(parts), bool)
                counts.append(len(parts))
                dropped.append(len(parts) - int(kept.sum()))
                texts.append("\n".join(part for part, stays in zip(parts, kept.tolist()) if stays))
            columns = [batch.column(0), pa.array(counts), pa.array(dropped), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "n_lines", "n_dropped", "text"])

    return map_batches(joined.select(rows["doc_id"], "text", "kept"), of_batches, "doc_id long, n_lines long, n_dropped long, text string")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses if common lines stay in one document only."""
    docs = drop_common_lines(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
