"""XXH64 of many byte ranges of one buffer at once."""

from __future__ import annotations

import numpy as np

# The five primes of the XXH64 definition.
P1, P2, P3, P4, P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(state: np.ndarray | np.uint64, lane: np.ndarray) -> np.ndarray:
    return _turned(state + lane * P2, 31) * P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """The unsigned XXH64 of data[start:end] (uint8) for each range."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    # Eight and four bytes from every position on, without copying.
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    four = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    at, seed = starts.copy(), np.uint64(seed)
    lengths = (ends - starts).astype(np.uint64)
    with np.errstate(over="ignore"):
        out = np.full(len(at), seed + P5)
        long = np.flatnonzero(lengths >= 32)
        if len(long):
            states = [np.full(len(long), x) for x in (seed + P1 + P2, seed + P2, seed, seed - P1)]
            live = np.arange(len(long))
            while len(live):
                rows = long[live]
                for i, state in enumerate(states):
                    state[live] = _round(state[live], eight[at[rows] + 8 * i])
                at[rows] += 32
                live = live[ends[rows] - at[rows] >= 32]
            merged = sum((_turned(s, bits) for s, bits in zip(states, (1, 7, 12, 18))), np.uint64(0))
            for state in states:
                merged = (merged ^ _round(np.uint64(0), state)) * P1 + P4
            out[long] = merged
        out += lengths
        rows = np.flatnonzero(ends - at >= 8)
        while len(rows):
            out[rows] = _turned(out[rows] ^ _round(np.uint64(0), eight[at[rows]]), 27) * P1 + P4
            at[rows] += 8
            rows = rows[ends[rows] - at[rows] >= 8]
        rows = np.flatnonzero(ends - at >= 4)
        out[rows] = _turned(out[rows] ^ (four[at[rows]].astype(np.uint64) * P1), 23) * P2 + P3
        at[rows] += 4
        rows = np.flatnonzero(ends > at)
        while len(rows):
            out[rows] = _turned(out[rows] ^ (data[at[rows]].astype(np.uint64) * P5), 11) * P1
            at[rows] += 1
            rows = rows[ends[rows] > at[rows]]
        out = (out ^ (out >> np.uint64(33))) * P2
        out = (out ^ (out >> np.uint64(29))) * P3
        return out ^ (out >> np.uint64(32))
