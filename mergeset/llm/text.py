"""Word and line arithmetic on whole Arrow batches of texts.

A text column already holds its rows' UTF-8 bytes side by side. The functions
here find words, lines and their hashes in those bytes with numpy, for many
rows at once, so that a task spends no Python step on a single word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; a longer text is handled alone.
RUN_BYTES = 2 << 20
#: Rows handled at once; leaves 52 bits of a 64-bit sort key for a hash.
RUN_ROWS = 4096

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\x0b\x0c\r")] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls for runs of usual size."""
    known = _powers[base]
    if len(known) < n:
        known = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= RUN_BYTES + 1:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Texts:
    """Bytes of several rows side by side; row i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """A-Z become a-z; other characters stay."""
        return Texts(LOWER[self.data], self.bounds)

    def pieces(self, inside: np.ndarray) -> Spans:
        """Longest stretches of bytes for which ``inside`` is true, cut at row bounds."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = self.bounds[:-1] < self.bounds[1:]
        heads, tails = self.bounds[:-1][full], self.bounds[1:][full] - 1
        first[heads] = inside[heads]
        last[tails] = inside[tails]
        starts = np.flatnonzero(first)
        return Spans(self, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Stretches without ASCII white space."""
        return self.pieces(~SPACE[self.data])

    def lines(self) -> Spans:
        """Parts between line feeds; a row of n line feeds has n + 1 lines."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.bounds[:-1], feeds + 1])
        ends = np.concatenate([feeds, self.bounds[1:]])
        rows = np.concatenate([np.arange(len(self)), np.searchsorted(self.bounds, feeds, side="right") - 1])
        order = np.lexsort((starts, rows))
        return Spans(self, starts[order], np.sort(ends), np.searchsorted(rows[order], np.arange(len(self) + 1)))

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """For each row, the number of bytes for which ``wanted`` is true."""
        return row_sums(wanted, self.bounds)


@dataclass
class Spans:
    """Byte ranges in page order; those of row i are numbers first[i] to first[i + 1]."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), self.per_row)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each range's bytes, the same wherever the bytes stand."""
        n = len(self.texts.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.texts.data] * _power(_BASE, n), out=total[1:])
        value = (total[self.ends] - total[self.starts]) * _power(_BASE_INVERSE, n + 1)[self.starts]
        return mix(value + (self.ends - self.starts).astype(np.uint64))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of values[first[i]:first[i + 1]]."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size`` neighbours in a row, and which of them lie in one row.

    Window i starts at element i. Windows that would run over the end of
    their row are marked false.
    """
    n = len(hashes)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        out[: n - k] = out[: n - k] * np.uint64(_BASE) + hashes[k:]
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return mix(out), left >= size


def sorted_sets(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Distinct (row, 52-bit hash) pairs as sorted 64-bit keys, row in the top 12 bits."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def key_bounds(keys: np.ndarray, n_rows: int) -> np.ndarray:
    """Where each row's keys begin in the result of :func:`sorted_sets`."""
    return np.searchsorted(keys >> np.uint64(52), np.arange(n_rows + 1, dtype=np.uint64))


def read(column: pa.Array) -> Texts:
    """The bytes of a string column; null reads as the empty text."""
    column = pc.fill_null(column, "") if column.null_count else column
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return Texts(data, bounds - bounds[0])


def runs(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into runs of at most RUN_BYTES of text or a single row."""
    for batch in batches:
        at, n = 0, batch.num_rows
        if not n:
            continue
        bounds = read(batch.column(column)).bounds
        while at < n:
            to = int(np.searchsorted(bounds, bounds[at] + RUN_BYTES, side="right")) - 1
            to = min(max(to, at + 1), at + RUN_ROWS, n)
            part = batch.slice(at, to - at)
            yield part, read(part.column(column))
            at = to
