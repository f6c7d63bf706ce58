"""Words of many texts at once: numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a maximal run of bytes other than the space and 0x09-0x0D; A-Z count as a-z.
Words are told apart by 64-bit hashes.  A null text is an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in runs of about this many bytes, so temporary arrays stay small whatever the batch holds.
RUN_BYTES = 4 << 20
PIECE_BYTES = 1 << 18

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# One more than the byte, so that a zero byte still changes the hash.
LOWER = (np.arange(256) + 1 + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))).astype(np.uint64)

BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of consecutive texts; texts are whole, and every row belongs to one run."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        yield data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of each word, and for each text (and the end) the number of words before it.

    ``gaps`` tells for each of the 256 bytes whether it separates words.
    """
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def powers(kind: str, n: int) -> np.ndarray:
    """The first n powers of the base modulo 2**64 ("up"), or of its inverse ("down")."""
    if len(_powers[kind]) < n:
        factor = np.full(2 * n, BASE if kind == "up" else pow(BASE, -1, 1 << 64), np.uint64)
        factor[0] = 1
        _powers[kind] = np.cumprod(factor)
    return _powers[kind][:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; starts and stops rise."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(stops, starts[i] + PIECE_BYTES, "right")))
        first, last = int(starts[i]), int(stops[j - 1])
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(LOWER[data[first:last]] * powers("up", last - first), out=sums[1:])
        low, high = starts[i:j] - first, stops[i:j] - first
        out[i:j] = (sums[high] - sums[low]) * powers("down", last - first)[low]
        i = j
    return mix(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word; equal stays equal, different stays different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
