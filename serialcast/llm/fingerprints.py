"""Group documents whose SimHash fingerprints differ in few bits, with BK-trees.

A fingerprint has a bit for each of 64 places: 1 where more than half of the hashes
of a text's word shingles have a 1. Two documents link when their fingerprints
differ in ``RADIUS`` bits or fewer.

Equal fingerprints are one from the start. The others are cut into blocks of bits,
``RADIUS`` more than are compared: linked ones agree on all bits of some choice of
blocks, so each choice and its value name a shard, and links need looking for only
within shards. Every shard becomes BK-trees of up to about ``TREE_SIZE`` entries, in
which each child hangs by its distance to the parent. A search follows only the edges
that may lead to entries within the radius. The trees of all documents have no bound
in size, so a join takes them to the entries that search them; Spark broadcasts them
where they are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from serialcast.llm.frames import map_texts, stored
from serialcast.llm.similar import connected_groups
from serialcast.llm.words import Words, split_words

SHINGLE_WORDS = 3
RADIUS = 3
TREE_SIZE = 4096
SEED = 42
_BITS = 64
_PAIRS_AT_ONCE = 1 << 20


# ---------------------------------------------------------------- fingerprints


def _joined(words: Words) -> tuple[memoryview, np.ndarray, np.ndarray]:
    """The words with one space after each, and where each begins and ends."""
    keep = np.zeros(len(words.data) + 1, dtype=np.int8)
    keep[words.begin] += 1
    keep[words.end] -= 1
    keep = np.cumsum(keep, dtype=np.int8).astype(bool)
    # A word that ends a text may touch the next one; no shingle spans the two.
    gap = words.end[~keep[words.end]]
    keep[gap] = True
    data = np.append(words.data, np.uint8(0x20))
    data[gap] = 0x20
    place = np.cumsum(keep) - keep
    return memoryview(data[keep].tobytes()), place[words.begin], place[words.end]


def shingle_hashes(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``size`` words joined by single spaces, and the bounds of each text's runs.

    A text with fewer words has one run, of all its words; one without words has none.
    """
    data, begin, end = _joined(words)
    runs = np.where(words.counts == 0, 0, np.maximum(words.counts - size + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    last = np.minimum(first + size, np.repeat(words.bounds[1:], runs)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(begin[first].tolist(), end[last].tolist(), strict=True)
    return np.fromiter((digest(data[b:e], SEED) for b, e in spans), np.uint64, len(first)), bounds


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each run of ``hashes`` between ``bounds``, the bits set in more than half of them."""
    found = np.zeros(len(bounds) - 1, dtype=np.uint64)
    weights = np.uint64(1) << np.arange(_BITS, dtype=np.uint64)
    for number in np.flatnonzero(np.diff(bounds)).tolist():
        part = hashes[bounds[number] : bounds[number + 1]]
        ones = np.zeros(_BITS, dtype=np.int64)
        for start in range(0, len(part), 1 << 16):
            bits = np.unpackbits(part[start : start + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, _BITS)
            ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
        found[number] = weights[2 * ones > len(part)].sum(dtype=np.uint64)
    return found


def fingerprint_documents(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every document with a doc_id.

    Words are runs without ASCII white space, with A-Z as a-z. A text without words, or
    NULL, has fingerprint 0.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        found = [majority_bits(*shingle_hashes(words, shingle)) for words in split_words(texts, lower=True)]
        return [pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))]

    rows = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_texts(rows, work, StructType([StructField("fingerprint", LongType())]), ["doc_id"])


# ---------------------------------------------------------------- BK-trees


class BKForest:
    """BK-trees over 64-bit values, one for each run of equal ``trees`` (ascending numbers).

    The first value of a tree is its root. Every level is built and searched for
    all trees at once.
    """

    def __init__(self, trees: np.ndarray, values: np.ndarray):
        self.values = values
        root = np.flatnonzero(np.diff(trees, prepend=-1))
        self.roots = np.repeat(root, np.diff(root, append=len(trees)))
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        waiting = np.flatnonzero(self.roots != np.arange(len(trees)))
        parent = self.roots[waiting]
        while len(waiting):
            # The first value that comes to an edge becomes the child there; later ones go down to it.
            edge = parent * (_BITS + 1) + np.bitwise_count(values[waiting] ^ values[parent])
            taken, first, which = np.unique(edge, return_index=True, return_inverse=True)
            child = waiting[first]
            edges.append(taken)
            children.append(child)
            later = np.ones(len(waiting), dtype=bool)
            later[first] = False
            waiting, parent = waiting[later], child[which][later]
        edge, child = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edge)
        self.edges, self.children = edge[order], child[order]

    def within(self, roots: np.ndarray, wanted: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (number in ``wanted``, place in the forest) that differ in ``radius`` bits or fewer.

        ``roots`` has the tree in which each wanted value is looked for.
        """
        query, node = np.arange(len(wanted)), roots
        while len(query):
            apart = np.bitwise_count(wanted[query] ^ self.values[node]).astype(np.int64)
            near = apart <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * (_BITS + 1) + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edges, node * (_BITS + 1) + np.minimum(apart + radius, _BITS), side="right")
            count = high - low
            query = np.repeat(query, count)
            node = self.children[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]


class Groups:
    """Numbers joined into groups, each named after its smallest number."""

    def __init__(self, n: int):
        self.name = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.name[a], self.name[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.name, np.maximum(a, b), np.minimum(a, b))
            while (self.name[self.name] != self.name).any():
                self.name = self.name[self.name]


def _links_in_shards(radius: int):
    """Links that join whatever the trees of each row join: those in ``tree``, and with the ones in ``others``."""

    def column(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = lists.flatten()
        sizes = np.diff(lists.offsets.to_numpy()) if lists.null_count == 0 else lists.value_lengths().fill_null(0).to_numpy()
        ids = flat.field("doc_id").to_numpy(zero_copy_only=False)
        return np.repeat(np.arange(len(lists)), sizes), ids, flat.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees, ids, values = column(batch.column(0))
            rows, other_ids, others = column(batch.column(1))
            forest = BKForest(trees, values)
            sizes = np.bincount(trees, minlength=batch.num_rows)
            root = np.cumsum(sizes) - sizes
            groups = Groups(len(ids) + len(other_ids))
            # Without others, the entries of a tree look for each other.
            alone = np.bincount(rows, minlength=batch.num_rows) == 0
            own = np.flatnonzero(alone[trees])
            number = np.concatenate([own, len(ids) + np.arange(len(other_ids))])
            wanted, at = np.concatenate([values[own], others]), np.concatenate([trees[own], rows])
            part = np.cumsum(sizes[at]) // _PAIRS_AT_ONCE
            for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
                for query, node in forest.within(root[at[some]], wanted[some], radius):
                    groups.join(number[some[query]], node)
            every = np.concatenate([ids, other_ids])
            later = np.flatnonzero(groups.name != np.arange(len(every)))
            yield pa.RecordBatch.from_arrays([pa.array(every[later]), pa.array(every[groups.name[later]])], ["a", "b"])

    return work


# ---------------------------------------------------------------- shards and groups


def shard_masks(radius: int, count: int) -> list[int]:
    """Bit masks such that values within ``radius`` bits agree on all bits of at least one.

    The masks have more bits the more values there are, so that shards stay small.
    """
    blocks = radius + 1
    while count >> (_BITS * (blocks - radius) // blocks) > TREE_SIZE // 4:
        blocks += 1
    edges = [_BITS * k // blocks for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def _signed(value: int) -> Column:
    return F.lit(value - (1 << _BITS) if value >> (_BITS - 1) else value).cast("long")


def near_fingerprints(nodes: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all of ``nodes`` (doc_id, fingerprint) within ``radius`` bits of each other.

    Fingerprints must differ. Not every pair is returned: within a shard, each one is
    linked with one of its group.
    """
    masks = F.array(*[_signed(mask) for mask in shard_masks(radius, nodes.count())])
    keyed = nodes.select("doc_id", "fingerprint", F.posexplode(masks).alias("choice", "_mask"))
    keyed = keyed.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("_mask"))).drop("_mask")
    shard = ["choice", "value"]
    large = keyed.groupBy(*shard).count().where(F.col("count") > tree_size)
    split = large.select(*shard, F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    dealt = keyed.join(split, shard, "left").withColumn("trees", F.coalesce("trees", F.lit(1)))
    dealt = dealt.withColumn("number", F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int"))
    entries = F.collect_list(F.struct("doc_id", "fingerprint")).alias("tree")
    trees = dealt.groupBy(*shard, "number").agg(entries, F.first("trees").alias("trees"))
    trees = stored(trees.where((F.size("tree") > 1) | (F.col("trees") > 1)), "fingerprint-trees")
    none = F.lit(None).cast(trees.schema["tree"].dataType)
    # The trees of a large shard are searched for the entries of its later ones, too.
    visits = trees.where("trees > 1 and number > 0").select(
        *shard, F.col("tree").alias("others"), F.explode(F.sequence(F.lit(0), F.col("number") - 1)).alias("number")
    )
    among = trees.where("trees > 1").select(*shard, "number", "tree").join(visits, [*shard, "number"]).select("tree", "others")
    found = trees.select("tree", none.alias("others")).union(among).mapInArrow(_links_in_shards(radius), "a long, b long")
    return found.distinct()


def fingerprint_groups(documents: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached by links, the document's
    own included. Texts without words have fingerprint zero and link like any other.
    Rows with a NULL doc_id are left out. Rows that share a doc_id count as one
    document with several fingerprints: whatever links with one of them joins the group.
    """
    prints = stored(fingerprint_documents(documents, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "different-fingerprints")
    shared = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("_low"), F.max("fingerprint").alias("_high"))
    shared = shared.where("_low <> _high").select("doc_id")
    same = prints.join(shared, "doc_id").join(nodes.withColumnRenamed("doc_id", "b"), "fingerprint")
    links = near_fingerprints(nodes, radius).union(same.select(F.col("doc_id").alias("a"), "b"))
    groups = connected_groups(stored(links.where("a <> b"), "fingerprint-links"))
    named = nodes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
