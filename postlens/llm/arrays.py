"""Texts as byte arrays: words, lines and their hashes for a whole Arrow batch.

A batch's texts are hashed with a few NumPy passes over their bytes instead of
one Python object per word. Hashes depend only on the bytes, so they agree
between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 5
_WORD_BASE = 0xC2B2AE3D27D4EB4F | 5
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def _sequence_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """A hash of values[start:end] for every pair, from one running sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.multiply(values, powers(base, len(values)), out=sums[1:])
    np.cumsum(sums, out=sums)
    shift = powers(pow(base, -1, 1 << 64), len(values) + 1)
    spans = (sums[ends] - sums[starts]) * shift[starts]
    return mix(spans + (ends - starts).astype(np.uint64) * np.uint64(_BASE))


class Texts:
    """The UTF-8 bytes of a text column, one after the other; null is empty."""

    def __init__(self, column: pa.Array) -> None:
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        size = int(bounds[-1] - bounds[0]) if len(column) else 0
        self.column = column
        self.bounds = bounds - bounds[0] if len(column) else np.zeros(1, dtype=np.int64)
        self.data = (
            np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[0] + size]
            if size
            else np.zeros(0, dtype=np.uint8)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """The row that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of each run of bytes other than ASCII white space."""
        blank = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~blank
        begins = inside[1:] & ~inside[:-1]
        stops = ~inside[1:] & inside[:-1]
        # a word that runs up to the next text's first byte is cut between them
        edges = self.bounds[1:-1]
        cut = edges[inside[edges] & inside[edges + 1]] if len(edges) else edges
        begins[cut] = True
        stops[cut] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        return starts, ends, self.rows_at(starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of each line, split at line feeds; a text has at least one."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.bounds[:-1], breaks + 1])
        ends = np.concatenate([self.bounds[1:], breaks])
        rows = np.concatenate([np.arange(len(self)), self.rows_at(breaks)])
        return np.sort(starts), np.sort(ends), np.sort(rows)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        return _sequence_hashes(_BYTE_VALUES[self.data], starts, ends, _BASE)


def window_hashes(items: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` consecutive items of one row, and where it begins."""
    first = np.arange(max(0, len(items) - size + 1))
    first = first[rows[first] == rows[first + size - 1]]
    return _sequence_hashes(items, first, first + size, _WORD_BASE), first


def group_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each sequence items[start:end]."""
    return _sequence_hashes(items, starts, ends, _WORD_BASE)


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(lengths)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def lists(values: np.ndarray, rows: np.ndarray, n: int, kind: pa.DataType) -> pa.ListArray:
    """Values that are ordered by row as one list for each of n rows."""
    offsets = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
