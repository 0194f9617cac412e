"""Byte-level BPE encoding and decoding with given ranks.

Each text is cut into pieces by the split pattern that belongs to the
ranks. The distinct pieces of a slice of texts fill padded matrices, one
for each range of lengths. In each round every piece merges its leftmost
pair of lowest rank, found in a hash table of pairs; pieces without a pair
to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches
from tidemark.llm.words import string_hashes, slices
from tidemark.session import read_table

# The pattern that pieces follow:
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
OTHER, LETTER, NUMBER, SPACE = range(4)

NONE = np.uint32(0xFFFFFF)
LENGTH_STEPS = (2, 4, 6, 8, 10, 12, 16, 20, 26, 34, 48, 72, 128)
ROWS = 1 << 15


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        kinds[np.frombuffer("".join(regex.findall(pattern, every)).encode("utf-32-le"), np.uint32)] = kind
    return kinds


def piece_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The byte at which each piece starts, for texts that start at ``rows``."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    at_byte = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = character_kinds()[points]
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(at_byte, rows)] = True
    first[n] = True
    starts = first[:-1].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    # The last of several white-space characters stands apart where a visible one follows,
    # and if it is a plain space it leads that next piece.
    space = kinds == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:-1])
    starts[last] = True
    plain = last[points[last] == 32]
    starts[plain + 1] = False
    # An apostrophe that starts a piece takes one of a few endings with it.
    for quote in np.flatnonzero(starts & (points == 39)).tolist():
        for ending in CONTRACTIONS:
            end = quote + 1 + len(ending)
            if end <= n and not first[quote + 1 : end].any() and points[quote + 1 : end].tolist() == list(ending):
                starts[quote + 1 : end] = False
                starts[end : end + 1] = True
                break
    return at_byte[starts]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The English byte-level ranks in ``tokenizer_dir``, or in the folder
    that the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


class PairTable:
    """The rank of the token that two neighbouring tokens make, if any."""

    BITS = 20

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks_of = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.ranks_of[left << 24 | right] = rank
        keys = np.array([*self.ranks_of, (1 << 64) - 1], np.uint64)
        slot = self._slot(keys)
        order = np.argsort(slot, kind="stable")
        counts = np.bincount(slot, minlength=1 << self.BITS)
        self.first = (np.cumsum(counts) - counts).astype(np.int32)
        self.deepest = int(counts.max())
        # Padding lets a search run past the last slot without a check.
        self.keys = np.concatenate((keys[order], np.full(self.deepest, ~np.uint64(0))))
        self.merged = np.concatenate((np.array([*self.ranks_of.values(), NONE], np.uint32)[order], np.full(self.deepest, NONE)))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << np.uint64(24)) | right
        at = self.first[self._slot(keys)]
        found = np.full(keys.shape, NONE)
        for step in range(self.deepest):
            np.copyto(found, self.merged[at + step], where=self.keys[at + step] == keys)
        return found


class Encoder:
    """Encodes texts to ids, and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.uint32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.spelled = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def merge_columns(self, ids: np.ndarray) -> np.ndarray:
        """Merge pieces that stand in the columns of ``ids``, filled up with
        NONE; returns their final ids the same way."""
        final = np.full(ids.shape, NONE)
        column = np.arange(ids.shape[1])
        found = np.full(ids.shape, NONE)
        found[:-1] = self.pairs.find(ids[:-1], ids[1:])
        while len(column):
            place = np.arange(len(ids), dtype=np.uint32)[:, None]
            least = (found << np.uint32(8) | place).min(axis=0)  # the leftmost of equal ranks
            rank, at = least >> np.uint32(8), (least & np.uint32(255)).astype(np.int64)
            live = rank != NONE
            if not live.all():
                final[: len(ids), column[~live]] = ids[:, ~live]
                column, ids, found, rank, at = column[live], ids[:, live], found[:, live], rank[live], at[live]
                if not len(column):
                    break
            # Close the gap that the merged pair leaves.
            moved = place[:-1] > at
            ids = np.where(moved, ids[1:], ids[:-1])
            found = np.where(moved, found[1:], found[:-1])
            every = np.arange(len(column))
            ids[at, every] = rank
            # Only the merged token's two pairs are new.
            found[at, every] = NONE
            for left in (at - 1, at):
                some = np.flatnonzero((left >= 0) & (left + 1 < len(ids)))
                found[left[some], some] = self.pairs.find(ids[left[some], some], ids[left[some] + 1, some])
        return final

    def merge_long(self, piece: bytes) -> list[int]:
        """The ids of one long piece: the same merges from a heap, since
        searching a long row in every round takes quadratic time."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        heap = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(ids):
                rank = self.pairs.ranks_of.get(ids[at] << 24 | ids[after[at]])
                if rank is not None:
                    heapq.heappush(heap, (rank, at, ids[at], ids[after[at]]))

        for at in range(len(ids) - 1):
            offer(at)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            gone = after[at]
            if ids[at] != left or gone >= len(ids) or ids[gone] != right:
                continue
            ids[at], ids[gone] = rank, -1
            after[at] = after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [x for x in ids if x >= 0]

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces, one after the other, and their counts."""
        lengths = ends - starts
        counts = np.zeros(len(starts), np.int64)
        parts, owners = [], []
        low = 0
        for high in LENGTH_STEPS:
            chosen = np.flatnonzero((lengths > low) & (lengths <= high))
            for some in np.split(chosen, range(ROWS, len(chosen), ROWS)):
                if not len(some):
                    continue
                place = np.arange(high)[:, None]
                held = place < lengths[some]
                ids = np.where(held, self.byte_ids[data[np.minimum(starts[some] + place, len(data) - 1)]], NONE)
                merged = self.merge_columns(ids).T
                real = merged != NONE
                counts[some] = real.sum(axis=1)
                parts.append(merged[real])
                owners.append(some)
            low = high
        for one in np.flatnonzero(lengths > low):
            parts.append(np.array(self.merge_long(data[starts[one] : ends[one]].tobytes()), np.uint32))
            counts[one] = len(parts[-1])
            owners.append(np.array([one]))
        if not parts:
            return np.zeros(0, np.uint32), counts
        # Put the ids back in the order of the pieces.
        owner = np.concatenate(owners)
        found_at = np.empty(len(starts), np.int64)
        found_at[owner] = np.cumsum(counts[owner]) - counts[owner]
        return np.concatenate(parts)[spread(found_at, counts)], counts

    def encode(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts that start at ``rows`` in ``data``, and where
        the ids of each start (and the last end)."""
        starts = piece_starts(data, rows)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        # Equal pieces have equal 64-bit hashes; each distinct one is merged once.
        _, shown, piece = np.unique(string_hashes(data, starts, ends), return_index=True, return_inverse=True)
        ids, counts = self.encode_pieces(data, starts[shown], ends[shown])
        first = np.cumsum(counts) - counts
        sizes = counts[piece]
        row_pieces = np.searchsorted(starts, rows)
        return ids[spread(first[piece], sizes)], np.concatenate(([0], np.cumsum(sizes)))[row_pieces]

    def encode_text(self, text: str) -> list[int]:
        data = np.frombuffer(text.encode(), np.uint8)
        return self.encode(data, np.array([0, len(data)]))[0].tolist()

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids spell."""
        return self.spelled[spread(self.starts[ids], self.lengths[ids])]


def spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions first, first + 1, ... of each range, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(firsts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=1)
def shared_encoder(ranks: Broadcast) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(ranks.value)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, ids (binary, little-endian unsigned 32-bit) and decoded (the
    bytes of the ids) of every document. Null texts are empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary: its size is fixed

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared)
        for batch in batches:
            for first, data, rows in slices(batch.column(1)):
                ids, cuts = encoder.encode(data, rows)
                decoded = encoder.decode(ids)
                letters = np.concatenate(([0], np.cumsum(encoder.lengths[ids])))[cuts]
                columns = [
                    batch.column(0).slice(first, len(rows) - 1),
                    pa.Array.from_buffers(pa.large_binary(), len(rows) - 1, [None, pa.py_buffer(4 * cuts), pa.py_buffer(ids.astype("<u4"))]),
                    pa.Array.from_buffers(pa.large_binary(), len(rows) - 1, [None, pa.py_buffer(letters), pa.py_buffer(decoded)]),
                ]
                columns[1:] = [c.cast(pa.binary()) for c in columns[1:]]
                yield pa.record_batch(columns, names=["doc_id", "ids", "decoded"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), of_batches, f"doc_id {doc_id}, ids binary, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the round trip of all
    documents."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), default_ranks())
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
