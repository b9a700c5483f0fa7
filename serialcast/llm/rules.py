"""Keep or drop documents by counted rules and by the share of content lines.

The counted rules find very short and very repetitive texts. Of the rest, a
linear-chain conditional random field labels every line content or boilerplate
(Viterbi); the share of text in content lines decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from serialcast.llm import crf
from serialcast.llm.frames import map_texts
from serialcast.llm.lines import IS_SYMBOL, line_features, running, split_lines
from serialcast.llm.words import Words, split_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_CONTENT_SHARE = 0.5

_COLUMNS = (
    StructType()
    .add("n_words", "long")
    .add("word_chars", "long")
    .add("n_symbols", "long")
    .add("n_dup_lines", "long")
    .add("n_repeat_words", "long")
    .add("base_failed", "boolean")
    .add("kept", "boolean")
    .add("content_share", "double")
)


def repeated_word_counts(words: Words) -> np.ndarray:
    """For each text, the words inside a run of ``REPEAT_WINDOW`` words that occurs twice or more in it."""
    hashes, starts = words.windows(REPEAT_WINDOW)
    docs = words.doc_of_word[starts]
    order = np.lexsort((hashes, docs))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (docs[order[1:]] == docs[order[:-1]])
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    edges = np.zeros(len(words.begin) + 1, dtype=np.int64)
    np.add.at(edges, starts[again], 1)
    np.add.at(edges, starts[again] + REPEAT_WINDOW, -1)
    inside = running(np.cumsum(edges)[:-1] > 0)
    return inside[words.bounds[1:]] - inside[words.bounds[:-1]]


def _judge(column: pa.Array, model: crf.LineModel) -> list[pa.Array]:
    found: list[list[np.ndarray]] = []
    for words in split_words(column):
        lines = split_lines(words)
        n = len(words.counts)
        doc = np.repeat(np.arange(n), np.diff(lines.bounds))
        # White space is ASCII, and bytes 80-BF only continue a character.
        chars = running((words.data & 0xC0) != 0x80)
        in_words = np.bincount(words.doc_of_word, chars[words.end] - chars[words.begin], n)
        symbols = running(IS_SYMBOL[words.data])
        repeats = repeated_word_counts(words)
        content = model.best_labels(line_features(words, lines), lines.bounds)
        weight = np.bincount(doc, lines.lengths, n)
        share = np.bincount(doc, content * lines.lengths, n) / np.maximum(weight, 1)
        failed = (words.counts < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words.counts)
        found.append(
            [
                words.counts,
                in_words.astype(np.int64),
                symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
                np.bincount(doc, lines.repeated, n).astype(np.int64),
                repeats,
                failed,
                ~failed & (share >= MIN_CONTENT_SHARE),
                share,
            ]
        )
    types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
    return [pa.array(np.concatenate([x[k] for x in found]) if found else [], t) for k, t in enumerate(types)]


def judge_documents(documents: DataFrame, model: crf.LineModel) -> DataFrame:
    """For each row of ``documents``: doc_id, the counts, base_failed, kept and content_share.

    ``word_chars`` counts characters in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line,
    ``n_repeat_words`` the words inside a run of five that occurs twice or more.
    A NULL, empty or blank text has counts of 0 and fails.
    """
    return map_texts(documents, lambda texts: _judge(texts, model), _COLUMNS, ["doc_id"])
