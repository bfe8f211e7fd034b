"""Words and word hashes of text columns, computed on Arrow buffers with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return.  No Python string is made per word: hashes come from prefix sums of
weighted bytes, so a slice of text costs a fixed number of array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_WEIGHTS = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one long row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = buffers(batch.column(column))[1][1:]
        first = 0
        while first < batch.num_rows:
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.slice(first, last - first)
            first = last


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    base, inverse = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of several rows: byte range of each word, and each row's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        n = 1 << max(16, (len(self.data) - 1).bit_length())
        powers, inverse = _powers(n)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_WEIGHTS[self.data] * powers[: len(self.data)], out=sums[1:])
        return mixed((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def joined(self, keep: np.ndarray) -> pa.Array:
        """The kept words of each row, joined by one blank."""
        starts, lengths = self.starts[keep], (self.ends - self.starts)[keep] + 1
        ends = np.cumsum(lengths)
        take = np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        take[ends - 1] = 0
        out = self.data[take] if len(take) else np.zeros(0, np.uint8)
        out[ends - 1] = 0x20
        words = np.concatenate([[0], np.cumsum(keep)])[self.rows]
        first = np.concatenate([[0], ends])[words]
        filled = np.diff(words) > 0
        last = np.ones(len(out), bool)
        last[first[1:][filled] - 1] = False  # no blank after a row's last word
        offsets = first - np.concatenate([[0], np.cumsum(filled)])
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[last])).cast(pa.string())


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the words of each row."""
    inside = ~SEPARATOR[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    last[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, n: int, step: int = 0xC2B2AE3D27D4EB4F) -> np.ndarray:
    """Hash of the ``n`` hashes from each place on; the last ``n - 1`` places have none."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(step) + hashes[k : k + count]
    return mixed(total)
