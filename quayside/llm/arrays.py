"""Whole-batch byte arithmetic: word boundaries and substring fingerprints.

Texts of an Arrow batch are handled as one byte array with offsets, so that
words, shingles and windows of thousands of documents are found and hashed
by a few numpy operations.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
#: Powers kept for later; a longer text has its own, which go with it.
_KEPT_POWERS = 1 << 21

#: Space and the control characters tab to carriage return part words.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        base = _BASE if which == "up" else _INVERSE
        grown = np.full(max(n, 1 << 16), base, np.uint64)
        grown[0] = 1
        grown = np.multiply.accumulate(grown)
        if n > _KEPT_POWERS:
            return grown
        _powers[which] = grown
    return _powers[which][:n]


def return_memory() -> None:
    """Give memory that is no longer used back to the system, as idle Python workers live on."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def tidy(batches_to_batches: Callable) -> Callable:
    """A function for ``mapInArrow`` that returns its memory at the end of a partition."""

    @wraps(batches_to_batches)
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from batches_to_batches(batches)
        finally:
            return_memory()

    return tidied


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Fingerprints:
    """Constant-time 64-bit fingerprints of any substring of one byte array."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        n = len(data)
        values = data.astype(np.uint64)
        values += np.uint64(1 + seed)
        if seed:
            values *= values
        values *= _power("up", n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of ``data[start:end]``; equal bytes give equal values."""
        down = _power("down", len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * down[start] + (end - start).astype(np.uint64))


def text_slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of rows of about ``max_bytes``.

    Yields ``(first row, row past the last, bytes, offsets)``; NULL is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first word of each row)``; the last array has one entry more than rows."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separator[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    stops = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges]
    stops[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; all other bytes stay."""
    return data + ((data - np.uint8(65) < 26).view(np.uint8) << 5)


def shingles(
    data: np.ndarray, offsets: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``size``-word shingles.

    Words are compared with A-Z lower-cased.  A row of fewer words has its
    whole word sequence as its only shingle; a row without words has none.
    """
    starts, ends, first = words(data, offsets)
    hashed = Fingerprints(lower_ascii(data)).of(starts, ends)
    factors = [np.uint64((2 * k + 1) * 0xC2B2AE3D27D4EB4F % (1 << 64)) for k in range(size)]
    n = max(0, len(hashed) - size + 1)
    joined = np.zeros(n, np.uint64)
    for k, factor in enumerate(factors):
        joined = mix(joined + hashed[k : k + n] * factor)
    for row in range(len(offsets) - 1):
        a, b = first[row], first[row + 1]
        if b - a >= size:
            yield np.unique(joined[a : b - size + 1])
        elif b > a:
            h = np.zeros(1, np.uint64)
            for k in range(a, b):
                h = mix(h + hashed[k : k + 1] * factors[k - a])
            yield mix(h + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
