"""Words and bytes of many texts at once, as numpy arrays over one shared buffer.

A word is a maximal run of bytes other than space and the control characters 9 to 13. All of
these are ASCII, so words of UTF-8 texts never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SHIFT = np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ x >> _SHIFT) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> _SHIFT) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> _SHIFT


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


@dataclass
class Texts:
    """Some texts in one buffer; text ``i`` has the bytes from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last-plus-one byte of each word, and each text's first word's number."""
        inside = ~_SPACE[self.data]
        before = np.concatenate([[False], inside[:-1]])
        before[self.offsets[self.offsets < len(inside)]] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate([inside[1:], [False]])
        after[self.offsets[1:][self.offsets[1:] > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` reads A-Z as a-z."""
        if not len(starts):
            return np.empty(0, np.uint64)
        sizes = ends - starts
        firsts = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(firsts, sizes)
        values = _BYTE_VALUES
        if lower:
            values = values.copy()
            values[65:91] = values[97:123]
        letters = values[self.data[~_SPACE[self.data]]]
        return mixed(np.add.reduceat(letters * powers(_BASE, int(sizes.max()))[place], firsts) ^ sizes.astype(np.uint64))

    def byte_hashes(self) -> np.ndarray:
        return _BYTE_VALUES[self.data]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, Texts]]:
    """Consecutive rows of a text or binary column, about ``SLICE_BYTES`` at a time; null is empty.

    Yields the first row, the last plus one, and their texts. A longer text comes alone.
    """
    column = column.fill_null(pa.scalar("", column.type))
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, end, Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Sums:
    """Hashes of any stretch of units, from running sums of their hashes."""

    def __init__(self, hashes: np.ndarray):
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers(_BASE, len(hashes)), out=self.sums[1:])

    def stretch(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """A hash of the ``size`` units from each start; equal units give equal hashes."""
        back = powers(_INVERSE, len(self.sums))[starts]
        return mixed((self.sums[starts + size] - self.sums[starts]) * back + np.asarray(size, np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by doubling."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :]) if have < width else values
