"""Lines of whole texts and the numbers that describe them.

A line is a part of a text between newlines that holds at least one word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from serialcast.llm.words import Words

SYMBOLS = b"#*$%&|<>"
FEATURES = (
    "symbols_per_word",
    "bars_per_word",
    "digit_share",
    "capital_share",
    "stop_share",
    "repeated_word_share",
    "log_words",
    "word_length",
    "repeats_earlier_line",
)


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


IS_SYMBOL = _table(SYMBOLS)
_CLASSES = (IS_SYMBOL, _table(b"|"), _table(b"0123456789"), _table(bytes(range(65, 91))), _table(b".,;:!?"))


@dataclass
class Lines:
    """Lines of the texts of one ``Words``: text ``d`` has the lines ``bounds[d]:bounds[d + 1]``."""

    begin: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    first_word: np.ndarray
    last_word: np.ndarray
    repeated: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.end - self.begin


def running(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each position, and the total at the end."""
    out = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=out[1:])
    return out


def split_lines(words: Words) -> Lines:
    """Cut texts at newlines and keep the lines with a word; flag those equal to an earlier line of their text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    begin = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, words.offsets[1:]]))
    doc = np.repeat(np.arange(len(words.offsets) - 1), np.diff(np.searchsorted(breaks, words.offsets)) + 1)
    first, last = np.searchsorted(words.begin, begin), np.searchsorted(words.begin, end)
    filled = last > first
    begin, end, doc, first, last = (x[filled] for x in (begin, end, doc, first, last))
    hashes = words.span_hashes(begin, end)
    order = np.lexsort((np.arange(len(doc)), hashes, doc))
    repeated = np.zeros(len(doc), dtype=bool)
    repeated[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
    return Lines(begin, end, np.searchsorted(doc, np.arange(len(words.offsets))), first, last, repeated)


def line_features(words: Words, lines: Lines) -> np.ndarray:
    """One row of ``FEATURES`` for each line."""
    n_words = (lines.last_word - lines.first_word).astype(np.float32)
    n_bytes = np.maximum(lines.lengths, 1).astype(np.float32)
    counts = []
    for table in _CLASSES:
        sums = running(table[words.data])
        counts.append((sums[lines.end] - sums[lines.begin]).astype(np.float32))
    symbols, bars, digits, capitals, stops = counts
    hashes = words.hashes()
    same = running(np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)])
    repeats = (same[lines.last_word] - same[np.minimum(lines.first_word + 1, len(hashes))]).astype(np.float32)
    return np.stack(
        [
            np.minimum(symbols / n_words, 2),
            np.minimum(bars / n_words, 2),
            digits / n_bytes,
            capitals / n_bytes,
            stops / n_bytes,
            repeats / n_words,
            np.log1p(n_words) / 5,
            np.minimum(n_bytes / n_words / 10, 3),
            lines.repeated.astype(np.float32),
        ],
        axis=1,
    ).astype(np.float32)
