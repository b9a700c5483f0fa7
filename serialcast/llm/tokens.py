"""Store the token ids of documents in a compact binary dataset and read them back.

The dataset has two parts under one folder. ``blocks`` holds the ids of all
documents in ascending doc_id order, about ``BLOCK_TOKENS`` to a row, coded as
``rans`` describes; a block ends with the document that fills it. ``table`` holds
how often each id occurs, which is all that is needed to decode any block.
"""

from __future__ import annotations

import json
import os
import sys
from array import array
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from serialcast.llm import rans
from serialcast.llm.frames import map_texts
from serialcast.llm.words import Words, split_words
from serialcast.session import scratch_path

BLOCK_TOKENS = 1 << 20
END_ID = 1


class WordCache:
    """Token ids of the words met so far, found by word hash.

    The tokenizer drops white space and never joins what stands on both sides of
    it, so a text's ids are those of its words in turn. Each word is encoded once
    per Python worker. At ``limit`` words the cache starts afresh.
    """

    def __init__(self, tokenizer_json: str, limit: int = 3_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.limit = limit
        self.marks = {c: self._ids([chr(c)])[0] for c in b".,"}
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.begin = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _ids(self, words: list[str]) -> list[array]:
        return [array("I", e.ids) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found: list[array] = []
        for k in range(0, len(words), 20_000):
            found += self._ids(words[k : k + 20_000])
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        begin = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), dtype=np.uint32)])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begin = np.insert(self.begin, at, begin)
        self.size = np.insert(self.size, at, sizes)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many of them each text has."""
        if not len(words.begin):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(words.counts), dtype=np.int64)
        # A full stop or comma after a letter is a token of its own at the end of a word.
        data, end = words.data, words.end.copy()
        last, before = data[end - 1], data[np.maximum(end - 2, 0)]
        marked = ((last == 0x2E) | (last == 0x2C)) & (end - words.begin > 1) & (before >= 97) & (before <= 122)
        end -= marked
        hashes, first, which = np.unique(words.span_hashes(words.begin, end), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > self.limit:
            self._clear()
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), dtype=bool)
        if not known.all():
            raw, new = data.tobytes(), first[~known]
            spans = zip(words.begin[new].tolist(), end[new].tolist(), strict=True)
            self._learn(hashes[~known], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.hashes, hashes)
        begin, size = self.begin[at][which], self.size[at][which]
        total = size + marked
        stop = np.cumsum(total)
        out = np.empty(int(stop[-1]), dtype=np.uint32)
        # Copy each word's run of ids: positions count up from the run's place in the cache.
        inside = np.ones(len(out), dtype=bool)
        inside[stop[marked] - 1] = False
        out[inside] = self.ids[np.arange(int(size.sum())) + np.repeat(begin - (np.cumsum(size) - size), size)]
        for mark, ids in self.marks.items():
            out[stop[marked & (last == mark)] - 1] = ids[0]
        upto = np.concatenate([[0], stop])
        return out, np.diff(upto[words.bounds])


def _worker_cache(tokenizer_json: str) -> WordCache:
    """The cache of this Python worker, which Spark reuses for later tasks."""
    home = sys.modules.setdefault("_serialcast_worker", ModuleType("_serialcast_worker"))
    held = getattr(home, "tokens", None)
    if held is None or held[0] != tokenizer_json:
        held = home.tokens = (tokenizer_json, WordCache(tokenizer_json))
    return held[1]


def tokenize(documents: DataFrame, tokenizer_json: str, end_id: int = END_ID, id_type: str = "<u4") -> DataFrame:
    """doc_id and ``ids`` of every document: little-endian token ids of ``id_type``, ``end_id`` last.

    ``tokenizer_json`` is the text of a tokenizers file that drops white space and
    writes lower case. NULL, empty and blank texts have the end id alone.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        cache, found = _worker_cache(tokenizer_json), []
        end = np.array([end_id], dtype=id_type)
        for words in split_words(texts):
            # Lower case leaves fewer different words, but could turn text into a special token.
            ids, sizes = cache.encode(words if b"<|" in words.data.tobytes() else words.lowered())
            upto = (np.concatenate([[0], np.cumsum(sizes)]) * end.itemsize).tolist()
            raw = ids.astype(id_type).tobytes()
            found += [raw[a:b] + end.tobytes() for a, b in zip(upto[:-1], upto[1:], strict=True)]
        return [pa.array(found, pa.binary())]

    return map_texts(documents, work, StructType().add("ids", "binary"), ["doc_id"])


def _count_ids(id_type: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), dtype=id_type))
                if len(found) > len(total):
                    total, found = found, total
                total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    return count


def _pack(id_type: str, frequencies: np.ndarray, block_tokens: int, id_column: pa.DataType):
    """Code sorted documents into blocks; the task's number orders the blocks of different tasks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        names = ["shard", "block", "shard_start", "doc_ids", "sizes", "data"]

        def block(docs: list, texts: list[np.ndarray]) -> pa.RecordBatch:
            data = rans.encode(np.concatenate(texts), frequencies)
            sizes = [len(t) for t in texts]
            values = [shard, number, before, docs, sizes, data]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(id_column), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        docs, texts, held = [], [], 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                docs.append(doc)
                texts.append(np.frombuffer(ids.as_buffer(), dtype=id_type).copy())
                held += len(texts[-1])
                if held >= block_tokens:
                    yield block(docs, texts)
                    number, before = number + 1, before + held
                    docs, texts, held = [], [], 0
        if docs:
            yield block(docs, texts)

    return pack


def write_tokens(
    documents: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Write the token ids of all documents to a new dataset at ``path``, in ascending doc_id order.

    Rows with equal doc_id are ordered by their ids; a NULL doc_id comes first.
    """
    spark = documents.sparkSession
    id_type = "<u2" if max(_largest_id(tokenizer_json), end_id) < 1 << 16 else "<u4"
    staged_at = scratch_path(spark, "token-ids")
    tokenize(documents, tokenizer_json, end_id, id_type).write.option("compression", "zstd").parquet(staged_at)
    staged = spark.read.parquet(staged_at)
    counts = staged.select("ids").mapInArrow(_count_ids(id_type), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per id of the vocabulary at most.
    counts.coalesce(1).write.parquet(f"{path}/table")
    frequencies = _frequencies(spark, path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = documents.schema["doc_id"].dataType
    (
        staged.repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(
            _pack(id_type, frequencies, block_tokens, to_arrow_type(kind)),
            f"shard int, block int, shard_start long, doc_ids array<{kind.simpleString()}>, sizes array<long>, data binary",
        )
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )


def _largest_id(tokenizer_json: str) -> int:
    found = json.loads(tokenizer_json)
    return max([*found["model"]["vocab"].values(), *(t["id"] for t in found["added_tokens"])])


def _frequencies(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/table").toArrow()
    ids = rows["id"].to_numpy()
    counts = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.int64)
    counts[ids] = rows["n"].to_numpy()
    return rans.scaled_frequencies(counts)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a dataset: doc_id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    Blocks decode independently; one whose checksum is wrong fails the read.
    """
    frequencies = _frequencies(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per written file from here on.
    shards = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)")).alias("_n"))
    starts = shards.select("shard", (F.sum("_n").over(Window.orderBy("shard")) - F.col("_n")).alias("_before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = rans.decoding_tables(frequencies)
        for batch in batches:
            for k in range(batch.num_rows):
                start, docs, sizes, data = (c[k] for c in batch.columns)
                sizes = np.array(sizes.as_py(), dtype=np.int64)
                raw = rans.decode(data.as_py(), tables).astype("<u4").tobytes()
                upto = np.concatenate([[0], np.cumsum(sizes)])
                # Offsets into the decoded bytes make the column without copying each document.
                ids = pa.Array.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer((4 * upto).astype(np.int64)), pa.py_buffer(raw)]
                )
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(start.as_py() + upto[:-1]), pa.array(sizes), ids.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return (
        blocks.join(F.broadcast(starts), "shard")
        .select(F.expr("shard_start + _before").alias("start"), "doc_ids", "sizes", "data")
        .mapInArrow(unpack, f"doc_id {kind}, start long, n_tokens long, ids binary")
    )
