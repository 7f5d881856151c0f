"""Whole texts of an Arrow batch as flat numpy arrays of bytes, words and hashes.

A word is a run of bytes other than blanks and ``\\t \\n \\v \\f \\r``. Hashes are 64-bit
polynomial hashes over a random table, mixed at the end, so the hash of any byte range
comes from two prefix sums. Slices hold about ``SLICE_BYTES`` of text, or one document
where that is longer: memory grows with the longest document, never with a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C13)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
TABLE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``, modulo 2 ** 64."""
    known = _powers.get(str(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[str(base)] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def unit(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as floats above 0 and at most 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * (2.0**-53)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each of the runs that ``bounds`` delimits; empty runs give 0."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class Texts:
    """Some documents: ``data[at[i]:at[i + 1]]`` are the bytes of the i-th; ``first`` is its row in the batch."""

    data: np.ndarray
    at: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.at) - 1

    def words(self, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and per document the bounds of its words; ``gaps`` marks the bytes between words."""
        solid = ~gaps[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.at] = True
        before = np.empty_like(solid)
        before[:1] = False
        before[1:] = solid[:-1]
        start = np.flatnonzero(solid & (~before | edge[:-1]))
        after = np.empty_like(solid)
        after[-1:] = False
        after[:-1] = solid[1:]
        end = np.flatnonzero(solid & (~after | edge[1:])) + 1
        return start, end, np.searchsorted(start, self.at)

    def hasher(self, fold: np.ndarray | None = None) -> Hasher:
        return Hasher(self.data if fold is None else fold[self.data])


class Hasher:
    """Hashes of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(TABLE[data] * powers(len(data)), out=self.sums[1:])
        self.back = powers(len(data) + 1, INVERSE)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given byte ranges of ``data`` as a string column."""
    at = np.zeros(len(start) + 1, dtype=np.int64)
    np.cumsum(end - start, out=at[1:])
    taken = data[np.repeat(start - at[:-1], end - start) + np.arange(at[-1])]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(at), pa.py_buffer(taken)).cast(pa.string())


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column (NULL as empty) in slices of about ``most`` bytes."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if pa.types.is_large_string(column.type) else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + most, side="right")) - 1)
        yield Texts(flat[at[row] : at[stop]], at[row : stop + 1] - at[row], row)
        row = stop
