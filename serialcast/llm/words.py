"""Words of whole Arrow text columns, found and hashed with NumPy.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
These bytes never occur inside a longer UTF-8 character, so texts are scanned
as bytes. NULL texts count as empty. Texts are handled in slices of about
``SLICE_BYTES``, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_WORD = ~_SPACE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Odd multipliers for polynomial hashes modulo 2**64.
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a few consecutive texts.

    ``first`` is the number of the first text in its batch; word ``i`` spans
    bytes ``begin[i]:end[i]`` of ``data``, and text ``d`` (from 0 here) has the
    words ``bounds[d]:bounds[d + 1]`` and the bytes ``offsets[d]:offsets[d + 1]``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def lowered(self) -> Words:
        """The same words with A-Z as a-z in those of ASCII bytes alone.

        In others, a letter may form one character with an accent after it.
        """
        data = _LOWER[self.data]
        wide = self.data >= 0x80
        if wide.any():
            upto = np.concatenate([[0], np.cumsum(wide)])
            kept = np.flatnonzero(upto[self.end] > upto[self.begin])
            step = np.zeros(len(data) + 1, dtype=np.int8)
            step[self.begin[kept]] += 1
            step[self.end[kept]] -= 1
            data = np.where(np.cumsum(step[:-1], dtype=np.int8) > 0, self.data, data)
        return replace(self, data=data)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.span_hashes(self.begin, self.end)

    def span_hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span: a polynomial over its bytes, then mixed."""
        return mix((self._sums[end] - self._sums[begin]) * self._inverses[begin])

    @cached_property
    def _inverses(self) -> np.ndarray:
        return _powers(_BYTE_INVERSE, len(self.data) + 1)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        values = self.data.astype(np.uint64) + np.uint64(1)
        np.cumsum(values * _powers(_BYTE_BASE, len(self.data)), out=sums[1:])
        return sums

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words of one text, and the number of each run's first word."""
        h = self.hashes() if hashes is None else hashes
        n = len(h) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        last = np.repeat(self.bounds[1:], self.counts)[:n]
        inside = np.flatnonzero(np.arange(n) + size <= last)
        rolled = h[:n].copy()
        for k in range(1, size):
            rolled *= _WORD_BASE
            rolled += h[k : n + k]
        return mix(rolled[inside]), inside


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of ``base`` modulo 2**64."""
    table = np.full(n, base, dtype=np.uint64)
    table[:1] = 1
    return np.cumprod(table, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its texts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data, offsets


def split_words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a text column, some consecutive texts at a time; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(column)
    n, first = len(offsets) - 1, 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        part = data[offsets[first] : offsets[last]]
        yield _scan(first, _LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def _scan(first: int, data: np.ndarray, offsets: np.ndarray) -> Words:
    word = _IS_WORD[data]
    begins, ends = word.copy(), word.copy()
    if len(data):
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        # Texts lie end to end: a word never runs from one into the next.
        filled = np.flatnonzero(np.diff(offsets))
        heads, tails = offsets[filled], offsets[filled + 1] - 1
        begins[heads] = word[heads]
        ends[tails] = word[tails]
    begin = np.flatnonzero(begins)
    return Words(first, data, offsets, begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets))
