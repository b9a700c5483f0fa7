"""Find benchmark items inside documents, small edits included.

An item may occur with up to one edit in ``CHARS_PER_EDIT`` characters. Items of
fewer than ``MIN_CHARS`` characters must occur unchanged and as whole words. Cut into
one piece more than it may have edits, at least one piece of it must occur
unchanged. All pieces are searched for at once, and around each hit Myers'
bit-parallel algorithm measures the edit distance of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from serialcast.llm.frames import free_name, map_texts

CHARS_PER_EDIT = 20
MIN_CHARS = 40
BLOCK_CHARS = 20_000_000


def plain(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def fewest_edits(item: str, text: str) -> int:
    """The least edit distance between ``item`` and any part of ``text`` (Myers' bit vectors)."""
    where: dict[str, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = edits
    for c in text:
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        edits += bool(rise & last) - bool(fall & last)
        best = min(best, edits)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
    return best


def _whole_words(text: str, begin: int, end: int) -> bool:
    """Whether no word runs on over either end of ``text[begin:end]``."""
    cut = lambda k: 0 < k < len(text) and text[k - 1].isalnum() and text[k].isalnum()
    return not cut(begin) and not cut(end)


class Finder:
    """Searches texts for items given as (id, text)."""

    def __init__(self, items: Iterable[tuple[int, str]]) -> None:
        self.items = [(i, t, len(t) // CHARS_PER_EDIT if len(t) >= MIN_CHARS else 0) for i, t in items if t]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * p // (edits + 1) for p in range(edits + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                places.setdefault(text[a:b], []).append((k, b))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The number in ``items`` of each item that occurs, with its fewest edits."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        if not len(self.pieces):
            return found
        for stop, where in self.pieces.iter(text):
            for k, piece_end in where:
                start = stop + 1 - piece_end
                _, item, edits = self.items[k]
                if len(item) < MIN_CHARS:
                    if _whole_words(text, start, stop + 1):
                        found[k] = 0
                    continue
                # Hits on nearby diagonals share one window, widened by as much.
                lane = start // (edits + 1)
                if found.get(k) == 0 or (k, lane) in tried:
                    continue
                tried.add((k, lane))
                begin = max(0, lane * (edits + 1) - edits)
                least = fewest_edits(item, text[begin : (lane + 1) * (edits + 1) + len(item) + edits])
                if least <= edits:
                    found[k] = min(least, found.get(k, least))
        return found


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    name: str = "leaks",
    keep: list[str] | None = None,
    short_items: bool = True,
) -> DataFrame:
    """``documents`` with an array of the benchmark items in each text: item_id and edits.

    ``keep`` names the columns wanted besides (all of them by default).

    Case and the kind of white space make no difference. Without ``short_items``,
    items of fewer than ``MIN_CHARS`` characters do not count: a very short one may
    occur by chance. Items are sent to the
    tasks in blocks of about ``BLOCK_CHARS`` characters, each with a pass of its own
    over the documents, so any number of them can be looked for.
    """
    shortest = 1 if short_items else MIN_CHARS
    items = benchmark.where(F.length("text") >= shortest).select(F.col("item_id").cast("long"), "text")
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    leaks = StructType().add("item_id", "long").add("edits", "integer")
    out, parts = documents, []
    for k in range(blocks):
        block = [(r[0], plain(r[1])) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()]
        parts.append(free_name(out, f"_leaks{k}"))
        wanted = out.columns if k < blocks - 1 else [*(keep or documents.columns), *parts[:-1]]
        out = _search(out, [x for x in block if len(x[1]) >= shortest], parts[-1], leaks, wanted)
    return out.withColumn(name, F.flatten(F.array(*parts))).drop(*parts)


def _search(
    documents: DataFrame, items: list[tuple[int, str]], name: str, leaks: StructType, keep: list[str]
) -> DataFrame:
    finders: list[Finder] = []

    def work(texts: pa.Array) -> list[pa.Array]:
        if not finders:
            finders.append(Finder(items))
        finder = finders[0]
        rows = [
            [{"item_id": finder.items[k][0], "edits": e} for k, e in sorted(finder.find(plain(t.as_py())).items())]
            for t in texts
        ]
        return [pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))]

    return map_texts(documents, work, StructType().add(name, ArrayType(leaks)), keep)


def find_leaks(documents: DataFrame, benchmark: DataFrame, short_items: bool = True) -> DataFrame:
    """One row for each document and benchmark item in it: doc_id, item_id and edits."""
    found = with_leaks(documents, benchmark, keep=["doc_id"], short_items=short_items)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame, short_items: bool = True) -> DataFrame:
    """The rows of ``documents``, columns unchanged, whose text holds no benchmark item."""
    name = free_name(documents, "leaks")
    return with_leaks(documents, benchmark, name, short_items=short_items).where(F.size(name) == 0).drop(name)
