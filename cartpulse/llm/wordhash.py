"""Hashes of words and word sequences, for a whole Arrow column of texts at once.

Works on the column's UTF-8 bytes with numpy, so no text becomes a Python string. A word is a
run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2**64; kept, and grown when a longer text comes."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


class RangeHash:
    """Hash of any range of a value sequence, from prefix sums: equal ranges hash alike wherever they stand."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.multiply(values, powers(_BASE, n), out=self.sums[1:])
        np.cumsum(self.sums, out=self.sums)
        self.shift = powers(pow(_BASE, -1, 2**64), n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])

    def every(self, size: int) -> np.ndarray:
        """The hashes of all ranges of ``size`` values, in order of their start."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.shift[: max(0, len(self.sums) - size)])


@dataclass
class Words:
    """Word hashes of consecutive parts (texts or lines); part i has words first[i] to first[i + 1]."""

    codes: np.ndarray
    first: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def runs(self) -> RangeHash:
        """Hashes of word runs."""
        return RangeHash(self.codes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts (one more entry at the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The column in runs of whole texts of about ``size`` bytes: first and last row, bytes, starts."""
    data, starts = text_bytes(texts)
    row, n = 0, len(texts)
    while row < n:
        end = min(n, max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1))
        yield row, end, data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


def line_starts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the newline-split lines of all texts (one more entry at the end), and each text's first line."""
    breaks = np.flatnonzero(data == 0x0A) + 1
    lines = np.sort(np.concatenate([starts[:-1], breaks]), kind="stable")
    # A line break that ends a text opens an empty last line, which holds no word: a text
    # starting at the same byte takes the later entry.
    before = np.searchsorted(breaks, starts, "right")
    return np.append(lines, starts[-1]), before + np.arange(len(starts))


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word doesn't run on from one part into the next."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 4)  # unsigned, so bytes below a tab wrap around
    joined = solid[:-1] & solid[1:]  # entry i: bytes i - 1 and i are in one word
    joined[starts] = False
    return np.flatnonzero(solid[1:-1] & ~joined[:-1]), np.flatnonzero(solid[1:-1] & ~joined[1:]) + 1


def words_of(data: np.ndarray, starts: np.ndarray, fold_case: bool = False) -> Words:
    """Hash every word of the parts that begin at ``starts``; ``fold_case`` takes A-Z as a-z."""
    start, end = word_bounds(data, starts)
    codes = RangeHash((_FOLDED_CODES if fold_case else _BYTE_CODES).take(data)).of(start, end)
    return Words(codes, np.searchsorted(start, starts))
