"""Count the tokens of documents under a unigram model of word pieces.

The best cut of a word into pieces is found from left to right: the score at each
character needs only those before it. Different words are taken in sorted order,
as in a walk through their trie, so words with a common beginning share the
scores of that beginning. Each word's count is then added up over the texts.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from serialcast.llm.frames import map_texts
from serialcast.llm.words import split_words


def piece_costs(ranks: str) -> dict[bytes, float]:
    """Costs of the pieces in a rank file (base64 and rank on each line).

    Ranks stand in for frequencies by Zipf's law: a piece costs the logarithm of its rank.
    """
    rows = (line.split() for line in ranks.splitlines() if line.strip())
    return {base64.b64decode(piece): math.log(int(rank) + 2) for piece, rank in rows}


def count_pieces(words: Iterable[bytes], costs: dict[bytes, float]) -> list[int]:
    """Pieces in the cheapest cut of each word; ``words`` must be sorted.

    Ties go to the fewest pieces. A byte that is no piece counts as one at a high cost.
    """
    sizes = sorted(set(map(len, costs)))
    best, last = [(0.0, 0)], b""
    out = []
    for word in words:
        shared = 0
        for a, b in zip(word, last, strict=False):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            ways = [(best[end - 1][0] + 100.0, best[end - 1][1] + 1)]
            for size in sizes:
                if size > end:
                    break
                begin = end - size
                cost = costs.get(word[begin:end])
                if cost is not None:
                    ways.append((best[begin][0] + cost, best[begin][1] + 1))
            best.append(min(ways))
        out.append(best[len(word)][1])
        last = word
    return out


def count_tokens(documents: DataFrame, ranks: str) -> DataFrame:
    """One row per document: doc_id, n_words and n_tokens.

    A word is a run without ASCII white space, and is cut with one space before it.
    NULL, empty and blank texts have no words and no tokens.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        costs = piece_costs(ranks)
        known = np.zeros(0, dtype=np.uint64)
        sizes = np.zeros(0, dtype=np.int64)
        n_words, n_tokens = [], []
        for words in split_words(texts):
            hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            new = ~np.isin(hashes, known, assume_unique=True)
            raw = words.data.tobytes()
            spans = zip(words.begin[first[new]].tolist(), words.end[first[new]].tolist(), strict=True)
            spelled = [b" " + raw[a:b] for a, b in spans]
            order = sorted(range(len(spelled)), key=spelled.__getitem__)
            counts = np.zeros(len(spelled), dtype=np.int64)
            counts[order] = count_pieces([spelled[k] for k in order], costs)
            at = np.searchsorted(known, hashes[new])
            known, sizes = np.insert(known, at, hashes[new]), np.insert(sizes, at, counts)
            each = sizes[np.searchsorted(known, hashes)][which] if len(hashes) else np.zeros(0, np.int64)
            upto = np.concatenate([[0], np.cumsum(each)])
            n_words.append(words.counts)
            n_tokens.append(np.diff(upto[words.bounds]))
        return [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (n_words, n_tokens)]

    return map_texts(documents, work, StructType().add("n_words", "long").add("n_tokens", "long"), ["doc_id"])
