"""Remove passages that an earlier document already holds.

Every run of ``WINDOW`` words gets a rolling hash. The hashes of all documents
are brought together by value, and a run that also starts in a document with a
smaller doc_id marks its words. Marked runs that touch or overlap merge into
maximal intervals, which are cut from the text.

A hash travels once for each block of documents, not for each document: inside a
block the first document with a hash answers for the others. So a passage that a
third of all documents share brings no task more than a row for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialcast.llm.words import split_words

WINDOW = 13
BLOCK_WORDS = 2_000_000

_KEY_BYTES = 7


def pack_gaps(values: np.ndarray) -> bytes:
    """Whole numbers from 0 as bytes: 255 adds up and goes on, anything less ends a number."""
    more = values // 255
    out = np.full(int(more.sum()) + len(values), 255, dtype=np.uint8)
    out[np.cumsum(more + 1) - 1] = values % 255
    return out.tobytes()


def unpack_gaps(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, dtype=np.uint8)
    ends = np.flatnonzero(raw != 255)
    return np.diff(np.cumsum(raw, dtype=np.int64)[ends], prepend=0)


def _runs(starts: np.ndarray) -> np.ndarray:
    """Rising numbers as pairs: the first number of each unbroken run, and the run's length."""
    heads = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    return np.stack([starts[heads], np.diff(heads, append=len(starts))], axis=1)


def _pack_places(docs: np.ndarray, places: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Pairs of a document and a place in it, in ascending order: ids, places of each, gaps between places."""
    heads = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
    gaps = np.diff(places, prepend=0)
    gaps[heads] = places[heads]
    return docs[heads].astype("<i8").tobytes(), pack_gaps(np.diff(heads, append=len(docs))), pack_gaps(gaps)


def _unpack_places(docs: bytes, counts: bytes, gaps: bytes) -> tuple[np.ndarray, np.ndarray]:
    sizes, upto = unpack_gaps(counts), np.cumsum(unpack_gaps(gaps))
    heads = np.cumsum(sizes) - sizes
    # Gaps start anew in each document.
    before = np.where(heads > 0, upto[heads - 1], 0)
    return np.repeat(np.frombuffer(docs, "<i8"), sizes), upto - np.repeat(before, sizes)


def _block_rows(ids: np.ndarray, parts: int, held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One block's hashes by part of the hash range, and the marks that it can settle by itself."""
    hashes, docs, starts = (np.concatenate([h[k] for h in held]) for k in range(3))
    owners = ids[docs]
    if (np.diff(owners) < 0).any():
        order = np.argsort(owners, kind="stable")
        hashes, owners, starts = hashes[order], owners[order], starts[order]
    order = np.argsort(hashes, kind="stable")
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    first = np.empty(len(order), dtype=np.int64)
    first[order] = owners[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    settled = owners > first
    rows: list[tuple] = []
    if settled.any():
        # Settled marks travel along with any part and need no comparison there.
        rows.append((int(ids[0]) % parts, None, *_pack_places(owners[settled], starts[settled])))
    hashes, owners, starts = hashes[~settled], owners[~settled], starts[~settled]
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(bounds)).tolist():
        at = order[bounds[p] : bounds[p + 1]]
        keys = hashes[at].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
        rows.append((p, keys.tobytes(), *_pack_places(owners[at], starts[at])))
    kinds = [pa.int32(), *[pa.binary()] * 4]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["part", "hashes", "docs", "counts", "gaps"]
    )


def _hash_windows(window: int, parts: int, block_words: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            held, size = [], 0
            for words in split_words(batch.column(1)):
                hashes, starts = words.windows(window)
                docs = words.doc_of_word[starts]
                held.append((hashes, docs + words.first, starts - words.bounds[docs]))
                size += len(hashes)
                if size >= block_words:
                    yield _block_rows(ids, parts, held)
                    held, size = [], 0
            if size:
                yield _block_rows(ids, parts, held)

    return work


def _find_repeats(parts: int):
    """Among all hashes of one part, the places of those that a document with a smaller id has too."""

    def work(table: pa.Table) -> pa.Table:
        keys, docs, starts = [], [], []
        marked, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row in table.to_pylist():
            own, at = _unpack_places(row["docs"], row["counts"], row["gaps"])
            if row["hashes"] is None:
                marked.append(own)
                places.append(at)
                continue
            raw = np.frombuffer(row["hashes"], dtype=np.uint8).reshape(-1, _KEY_BYTES)
            wide = np.zeros((len(raw), 8), dtype=np.uint8)
            wide[:, :_KEY_BYTES] = raw
            keys.append(wide.view("<u8").ravel())
            docs.append(own)
            starts.append(at)
        if keys:
            key, doc, start = (np.concatenate(x) for x in (keys, docs, starts))
            order = np.argsort(key)
            new = np.diff(key[order], prepend=~key[order[:1]]) != 0
            least = np.minimum.reduceat(doc[order], np.flatnonzero(new))
            again = order[doc[order] > least[np.cumsum(new) - 1]]
            marked.append(doc[again])
            places.append(start[again])
        doc, place = np.concatenate(marked), np.concatenate(places)
        group = doc % parts
        order = np.lexsort((place, doc, group))
        bounds = np.searchsorted(group[order], np.arange(parts + 1))
        rows = []
        for g in np.flatnonzero(np.diff(bounds)).tolist():
            at = order[bounds[g] : bounds[g + 1]]
            rows.append((g, *_pack_places(doc[at], place[at])))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
        return pa.table(arrays, names=["doc_group", "docs", "counts", "gaps"])

    return work


def _gather_marks(table: pa.Table) -> pa.Table:
    """One row for each document of a group, with the runs of its marked windows."""
    found = [_unpack_places(r["docs"], r["counts"], r["gaps"]) for r in table.to_pylist()]
    docs, places = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    heads = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
    bounds = np.append(heads, len(docs)).tolist()
    runs = [_runs(places[a:b]).astype("<i8").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.table({"doc_id": pa.array(docs[heads], pa.int64()), "runs": pa.array(runs, pa.binary())})


def repeated_windows(documents: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The windows of words that a document with a smaller doc_id holds too: doc_id and ``runs``.

    ``runs`` holds pairs of little-endian 64-bit
    numbers: the first word of a window, and how many windows in a row start there.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        documents.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(
            _hash_windows(window, parts, block_words),
            "part int, hashes binary, docs binary, counts binary, gaps binary",
        )
        .groupBy("part")
        .applyInArrow(_find_repeats(parts), "doc_group int, docs binary, counts binary, gaps binary")
        .groupBy("doc_group")
        .applyInArrow(_gather_marks, "doc_id long, runs binary")
    )


def _cut(words: list[bytes], runs: bytes, window: int) -> tuple[bytes, int, list[int]]:
    """The words left, joined by one space, how many went, and the intervals they filled."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    first, length = np.frombuffer(runs, "<i8").reshape(-1, 2).T
    np.add.at(edges, first, 1)
    np.add.at(edges, first + length - 1 + window, -1)
    gone = np.cumsum(edges[:-1]) > 0
    intervals = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
    return b" ".join(kept), len(words) - len(kept), intervals.tolist()


def remove_repeats(documents: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, ``removed`` and the ``text`` that is left.

    Each word inside a run of ``window`` words that also starts in a document with a
    smaller doc_id goes; all documents are judged as they came. ``removed`` lists
    the maximal intervals of removed words (first, and one after the last, in
    turn). Remaining words are joined by one space. NULL texts have no words. Rows
    that share a doc_id must be equal. A NULL doc_id neither loses nor claims words.
    """
    runs = repeated_windows(documents, window, block_words)
    joined = (
        documents.select("doc_id", "text", F.col("doc_id").cast("long").alias("_id"))
        .join(runs.withColumnRenamed("doc_id", "_id"), "_id", "left")
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "runs")
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                words = text.as_buffer().to_pybytes().split()
                marks = runs.as_py()
                kept, gone, intervals = _cut(words, marks, window) if marks else (b" ".join(words), 0, [])
                rows.append((len(words), gone, intervals, kept))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 4, kinds, strict=True)]
            columns[3] = columns[3].cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "removed", "text"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(work, f"doc_id {kind}, n_words long, n_removed long, removed array<long>, text string")
