"""Words of many texts at once, as numpy arrays over one byte buffer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.xxh import xxh64

SLICE_BYTES = 1 << 20
LONG_STRING = 512

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Powers of an odd number and of its inverse modulo 2^64, grown on demand.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base^0 to base^(count-1), modulo 2^64."""
    held = _powers.get(int(base))
    if held is None or len(held) < count:
        held = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        held[0] = 1
        held = _powers[int(base)] = np.cumprod(held, dtype=np.uint64)
    return held[:count]


def scrambled(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each range, in linear time."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=sums[1:])
    return scrambled((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


def string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte string data[start:end].

    From 1,024 bytes on, ``range_hashes`` gives some unequal strings of a
    simple pattern one hash; long strings therefore get their XXH64.
    """
    found = range_hashes(data, starts, ends)
    long = np.flatnonzero(ends - starts >= LONG_STRING)
    found[long] = xxh64(data, starts[long], ends[long])
    return found


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows with about ``size`` bytes of text: first row, the
    bytes, and where each row starts (and the last ends). Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and where the words of each row start
    (and the last end)."""
    text = ~IS_SPACE[data]
    inner = np.unique(rows[(rows > 0) & (rows < len(data))])
    begins, closes = text.copy(), text.copy()
    begins[1:] &= ~text[:-1]
    closes[:-1] &= ~text[1:]
    begins[inner] = text[inner]
    closes[inner - 1] = text[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, rows)
