"""Hashes of the words and shingles of whole Arrow columns, computed with numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; a longer document is a piece of its own.
PIECE = 1 << 20
_random = np.random.default_rng(20240229)
_BYTES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, PIECE), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows [from, to) with about PIECE bytes each."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE, side="right")) - 1)
        yield at, to
        at = to


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of the first word of each row (one more at the end).

    ``between`` marks the byte values that divide words.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    word = ~between[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    before = np.concatenate(([False], word[:-1]))
    after = np.concatenate((word[1:], [False]))
    first = np.flatnonzero(word & (~before | breaks[:-1]))
    end = np.flatnonzero(word & (~after | breaks[1:])) + 1
    return first, end, np.searchsorted(first, offsets)


def span_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal ranges have equal hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _power(_STEP, len(data)), out=sums[1:])
    return mixed((sums[end] - sums[first]) * _power(_BACK, len(data) + 1)[first])


def shingles(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row.

    Words are divided by ASCII white space and lower-cased in A-Z. A row with fewer than ``length``
    words has its whole word sequence as one shingle; a row without words has none.
    """
    lowered = _LOWER[data]
    first, end, starts = word_bounds(lowered, offsets)
    words = span_hashes(lowered, first, end) if len(first) else np.zeros(0, np.uint64)
    factor = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(length)], dtype=np.uint64)
    n = max(0, len(words) - length + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        runs += words[k:k + n] * factor[k]
    runs = mixed(runs)
    for at, to in zip(starts[:-1], starts[1:], strict=True):
        if to - at >= length:
            found = np.sort(runs[at:to - length + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif to > at:
            yield mixed((words[at:to] * factor[:to - at]).sum(keepdims=True, dtype=np.uint64) + np.uint64(to - at))
        else:
            yield np.zeros(0, np.uint64)
