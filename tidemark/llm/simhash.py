"""Near-duplicates by SimHash fingerprints, compared exactly.

Two fingerprints within two bits agree in at least two of their four
16-bit quarters. Fingerprints that share two quarters are dealt into tiles
in order of their population count; tiles are compared with exclusive-or
and bit counts, and tile pairs whose population counts differ by more than
the radius are skipped. Links join documents into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import map_batches, stored
from tidemark.llm.words import IS_SPACE, LOWER, slices, words
from tidemark.llm.xxh import xxh64
from tidemark.session import read_table

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE = 1024
QUARTERS = 4


def shingle_hashes(data: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the space-joined shingles of every row, and the first
    shingle of each row (and the end of the last). ``data`` and ``rows``:
    bytes and where each row starts. Letters A to Z are lower-cased."""
    starts, ends, firsts = words(data, rows)
    # Words joined by single spaces: keep the white-space byte that follows a word, drop all others.
    keep = ~IS_SPACE[data]
    keep[ends[ends < len(data)]] = True
    joined = LOWER[data[keep]]
    joined[IS_SPACE[joined]] = 32
    place = np.concatenate(([0], np.cumsum(keep)))
    # The shingle at each word ends width - 1 words later, or with the row if that is shorter.
    counts = np.diff(firsts)
    row = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(starts)) - firsts[row]
    first = np.flatnonzero(within <= np.maximum(counts[row] - width, 0))
    last = np.minimum(first + width, firsts[row[first] + 1]) - 1
    hashes = xxh64(joined, place[starts[first]], place[ends[last] - 1] + 1, SEED)
    return hashes, np.concatenate(([0], np.cumsum(np.where(counts > 0, np.maximum(counts - width + 1, 1), 0))))


def majority_bits(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each row a number whose bits are set in over half its hashes."""
    counts = np.diff(firsts)
    out = np.zeros((len(counts), 64), bool)
    # Byte lanes hold counts up to 255, so sum runs of at most 255 hashes first.
    runs = -(-counts // 255)
    run_row = np.repeat(np.arange(len(counts)), runs)
    run_at = np.arange(len(run_row)) - (np.cumsum(runs) - runs)[run_row]
    run_first = firsts[run_row] + 255 * run_at
    full = np.flatnonzero(counts)
    if len(full):
        row_runs = (np.cumsum(runs) - runs)[full]
        for bit in range(8):
            lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
            sums = np.add.reduceat(lanes, run_first).view(np.uint8).reshape(-1, 8)
            ones = np.add.reduceat(sums, row_runs, axis=0, dtype=np.int64)
            out[full, bit::8] = 2 * ones > counts[full, None]
    return np.packbits(out, axis=1, bitorder="little").view("<u8").ravel()


def text_fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The unsigned 64-bit SimHash of each whole text; 0 without words."""
    found = np.zeros(len(texts), np.uint64)
    for first, data, rows in slices(texts):
        hashes, firsts = shingle_hashes(data, rows, shingle_words)
        found[first : first + len(rows) - 1] = majority_bits(hashes, firsts)
    return found


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long)."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_fingerprints(batch.column(1), shingle_words)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), of_batches, "doc_id long, fingerprint long")


def linked(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints of the two tiles within ``radius`` bits, as few links as
    keep each connected set together."""
    near = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
    if not near.any():
        return
    # Spread the smallest position over each connected set, then link every member to it.
    a, b = np.nonzero(near)
    b = b + len(left)
    label = np.arange(len(left) + len(right))
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == label).all():
            break
        label = after
    both = np.concatenate((left, right))
    member = np.flatnonzero(both != both[label])
    yield both[member], both[label[member]]


def compared(tiles: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) found in rows of two tiles ``left`` and ``right``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                pair = [np.asarray(x.values, np.int64).view(np.uint64) for x in (left, right)]
                for a, b in linked(*pair, radius):
                    yield pa.record_batch([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    return map_batches(tiles.select("left", "right"), of_batches, "a long, b long")


def links(distinct: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links that connect all distinct fingerprints within ``radius`` bits.

    With up to ``QUARTERS - radius`` equal quarters as the key, every pair
    within the radius meets under at least one key.
    """
    width = 64 // QUARTERS
    keys = []
    for table, chosen in enumerate(combinations(range(QUARTERS), QUARTERS - radius)):
        mask = sum(((1 << width) - 1) << (width * q) for q in chosen)
        mask -= (1 << 64) if mask >> 63 else 0
        keys.append(F.struct(F.lit(table).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key")))
    keyed = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.inline(F.array(*keys)))
    group = Window.partitionBy("table", "key")
    dealt = (
        keyed.withColumn("members", F.count("*").over(group))
        .filter("members > 1")
        .withColumn("tile", F.floor((F.row_number().over(group.orderBy("ones", "fingerprint")) - 1) / tile))
    )
    tiles = stored(
        dealt.groupBy("table", "key", "tile").agg(
            F.collect_list("fingerprint").alias("prints"), F.min("ones").alias("low"), F.max("ones").alias("high"),
            F.first("members").alias("members"),
        ),
        "fingerprint-tiles",
    )
    within = tiles.select(F.col("prints").alias("left"), F.col("prints").alias("right"))
    large = tiles.filter(F.col("members") > tile)
    across = (
        large.select("table", "key", "tile", "high", F.col("prints").alias("left"))
        .join(
            large.select("table", "key", F.col("tile").alias("later"), F.col("low").alias("later_low"), F.col("prints").alias("right")),
            ["table", "key"],
        )
        .filter((F.col("later") > F.col("tile")) & (F.col("later_low") - F.col("high") <= radius))
        .select("left", "right")
    )
    return compared(within, radius).union(compared(across, radius)).distinct()


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """doc_id, fingerprint, component_id and root, a fingerprint that stands
    for the component."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = components(links(distinct, radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = rooted.join(least, "root").select(F.col("fingerprint").alias("print"), "component_id", "root")
    return prints.join(of_print, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id", "root")


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every document.

    component_id is the smallest doc_id that can be reached over links; null
    if no document of the component has an id. Texts without words, null
    ones included, have fingerprint 0 and are linked like any other.
    Repeated rows each keep their row. An empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, radius).drop("root")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest
    doc_id of each component stays, with its columns unchanged.

    Rows without doc_id stay only where no document of their component has
    one: then one of them does. Of rows that repeat both id and text, one
    stays.
    """
    groups = stored(_grouped(docs, shingle_words, radius), "near-duplicates")
    kept = groups.filter("component_id is not null").select(F.col("component_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"))
    once = rows.join(kept, rows["id"] == kept["kept_id"], "left_semi").dropDuplicates(["id", "text_hash"])
    # Texts without an id are known by their hash.
    nameless = rows.filter("id is null")
    prints = fingerprints(docs.filter("doc_id is null").select(F.xxhash64("text").alias("doc_id"), "text"), shingle_words)
    roots = groups.filter("component_id is null").select(F.col("fingerprint").alias("print"), "root").distinct()
    chosen = prints.join(roots, prints["fingerprint"] == roots["print"]).groupBy("root").agg(F.min("doc_id").alias("kept_hash"))
    alone = nameless.join(chosen, nameless["text_hash"] == chosen["kept_hash"], "left_semi").dropDuplicates(["text_hash"])
    return once.select("row.*").union(alone.select("row.*"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    groups = duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
