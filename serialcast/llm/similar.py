"""Link documents whose word shingles overlap, and group linked documents.

Two sets of shingles link when their Jaccard similarity is ``PERCENT`` % or more.
Such sets differ in few elements for their size. Sets of one size band cut the
domain of shingles into more parts than may differ, so a linked pair agrees on
whole parts (PartEnum). What a set holds of a part, or of a choice of parts for
small sets, is one signature.

Sets that share a signature are first compared with one of them only, then with
the most typical one that has a rare shingle of theirs. This joins large groups of
copies without meeting pair by pair. Links that it misses are found by the rarest
shingles of all sets that share a signature; only pairs in different groups are
compared there, so no link among sets that share a signature with any other is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serialcast.llm.frames import stored
from serialcast.llm.passages import pack_gaps, unpack_gaps
from serialcast.llm.words import Words, mix, split_words

SHINGLE_WORDS = 4
PERCENT = 85
BLOCK_SHINGLES = 2_000_000

# Up to _SMALL differences, choices of parts sign; from _LARGE on, parts with at least _FULL_PART shingles.
_SMALL = 4
_LARGE = 12
_FULL_PART = 3
_ID_BITS = 24


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text: the text's number and the hash, in ascending order.

    A text with fewer words than a shingle has them all as its only one.
    """
    each = words.hashes()
    hashes, starts = words.windows(size, each)
    docs = words.doc_of_word[starts]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = np.array([words.counts[d] for d in short], dtype=np.uint64)
        for k in range(size - 1):
            at = words.bounds[short] + k
            inside = at < words.bounds[short + 1]
            whole[inside] = mix(whole[inside] + each[at[inside]])
        hashes, docs = np.concatenate([hashes, whole]), np.concatenate([docs, short])
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(docs), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    return docs[new], hashes[new]


def size_bands(largest: int, percent: int = PERCENT) -> np.ndarray:
    """First sizes of bands such that sets of linked size are in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges, dtype=np.int64)


def signatures(
    docs: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int = PERCENT
) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of sets given as (text number, shingle hash): text numbers and values.

    A set signs for its own band with the next one, and for the band before with
    its own. Sets of those bands differ in ``most`` elements at most if they link.
    Above ``_SMALL``, parts are two more than that, so that two agree and one may be
    empty; below, each choice of parts that leaves out ``most`` of them signs.

    Linked sets with room for ``_LARGE`` differences agree on about a third of their
    parts, of about five shingles each. There, parts of one or two shingles do not
    sign: a line that many texts share fills such parts, and a linked pair that has
    no other part in common should be rare, by estimate under one in 10,000 at the very limit.
    """
    edges = size_bands(int(sizes.max(initial=0)), percent)
    band = np.searchsorted(edges, sizes, side="right") - 1
    values = mix(hashes ^ np.uint64(0xA0761D6478BD642F))
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))]
    for shift in (0, 1):
        own = band - shift
        most = np.where(own >= 0, (edges[np.clip(own + 1, 0, len(edges) - 1)] - 1) * (100 - percent) // percent, 0)
        parts = np.where(most == 0, 1, most + 2)
        first = np.cumsum(parts) - parts
        cell = first[docs] + ((hashes >> np.uint64(32)) * parts[docs].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(int(parts.sum()), dtype=np.uint64)
        order = np.argsort(cell, kind="stable")
        heads = np.flatnonzero(np.diff(cell[order], prepend=-1))
        if len(heads):
            at = cell[order][heads]
            sums[at] = np.add.reduceat(values[order], heads)
        held = np.bincount(cell, minlength=len(sums))
        doc = np.repeat(np.arange(len(sizes)), parts)
        label = mix(own[doc].astype(np.uint64) << np.uint64(32) | (np.arange(len(sums)) - first[doc]).astype(np.uint64))
        plain = (held >= np.where(most < _LARGE, 1, _FULL_PART)[doc]) & (own >= 0)[doc] & ((most == 0) | (most > _SMALL))[doc]
        found.append((doc[plain], mix(sums[plain] + label[plain])))
        for k in range(1, _SMALL + 1):
            few = np.flatnonzero((most == k) & (own >= 0) & (sizes > 0))
            for number, kept in enumerate(combinations(range(k + 2), 2) if len(few) else ()):
                value = mix(sums[first[few] + kept[0]] * np.uint64(3) + sums[first[few] + kept[1]])
                found.append((few, mix(value + (own[few].astype(np.uint64) << np.uint64(16)) + np.uint64(number))))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _with_first(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each owner is the smallest with its value, and (owner, smallest) of the others, each once."""
    order = np.argsort(values, kind="stable")
    heads = np.flatnonzero(np.diff(values[order], prepend=~values[order[:1]]) != 0)
    least = np.minimum.reduceat(owners[order], heads) if len(heads) else owners[:0]
    smallest = np.empty_like(owners)
    smallest[order] = np.repeat(least, np.diff(heads, append=len(order)))
    later = owners > smallest
    return ~later, np.unique(np.stack([owners[later], smallest[later]], axis=1), axis=0)


def _sign(parts: int, percent: int, shingle: int, block: int):
    names = ["part", "facts", "pairs", "values", "owners", "counts"]
    types = [pa.int32(), *[pa.binary()] * 5]

    def rows(ids: np.ndarray, held: list[tuple]) -> pa.RecordBatch:
        facts, owners, values = (np.concatenate([h[k] for h in held]) for k in range(3))
        owners = ids[owners]
        facts[:, 0] = ids[facts[:, 0]]
        first, pairs = _with_first(owners, values)
        owners, values = owners[first], values[first]
        part = ((values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((owners, part))
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        out = [(int(facts[0, 0]) % parts, facts.tobytes(), pairs.tobytes(), None, None, None)]
        for p in np.flatnonzero(np.diff(bounds)).tolist():
            at = order[bounds[p] : bounds[p + 1]]
            own = owners[at]
            heads = np.flatnonzero(np.diff(own, prepend=own[0] - 1))
            counts = pack_gaps(np.diff(heads, append=len(own)))
            out.append((p, None, None, values[at].tobytes(), own[heads].tobytes(), counts))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            held, size = [], 0
            for words in split_words(batch.column(1), lower=True):
                docs, hashes = shingle_sets(words, shingle)
                n = len(words.counts)
                sizes = np.bincount(docs, minlength=n)
                facts = np.zeros((n, 4), dtype=np.int64)
                facts[:, 0], facts[:, 1] = np.arange(n) + words.first, sizes
                some = np.flatnonzero(sizes)
                if len(some):
                    heads = (np.cumsum(sizes) - sizes)[some]
                    facts[some, 2] = np.add.reduceat(mix(hashes), heads).view(np.int64)
                    facts[some, 3] = np.add.reduceat(mix(~hashes), heads).view(np.int64)
                owners, values = signatures(docs, hashes, sizes, percent)
                held.append((facts, owners + words.first, values))
                size += len(hashes)
                if size >= block:
                    yield rows(ids, held)
                    held, size = [], 0
            if held:
                yield rows(ids, held)

    return work


def _meet(table: pa.Table) -> pa.Table:
    """Facts as they came, and pairs of a document and the first one with a signature of its own."""
    facts, pairs, owners, values = [np.zeros((0, 4), np.int64)], [np.zeros((0, 2), np.int64)], [], []
    for row in table.drop_columns(["part"]).to_pylist():
        if row["facts"] is not None:
            facts.append(np.frombuffer(row["facts"], np.int64).reshape(-1, 4))
            pairs.append(np.frombuffer(row["pairs"], np.int64).reshape(-1, 2))
        else:
            owners.append(np.repeat(np.frombuffer(row["owners"], np.int64), unpack_gaps(row["counts"])))
            values.append(np.frombuffer(row["values"], np.uint64))
    if owners:
        pairs.append(_with_first(np.concatenate(owners), np.concatenate(values))[1])
    fact, pair = np.concatenate(facts), np.unique(np.concatenate(pairs), axis=0)
    blank = pa.nulls(len(fact), pa.int64())
    columns = [pa.chunked_array([blank, pair[:, 1]], pa.int64())]
    for k in range(1, 4):
        columns.append(pa.chunked_array([pa.array(fact[:, k]), pa.nulls(len(pair), pa.int64())]))
    ids = pa.chunked_array([fact[:, 0], pair[:, 0]], pa.int64())
    return pa.table([ids, *columns], names=["doc_id", "other", "n_shingles", "key_a", "key_b"])


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes in ``links`` (a, b)."""
    both = links.select("a", "b").union(links.select("b", "a"))
    groups = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "groups")
    while True:
        near = (
            both.join(groups.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("_near"))
        )
        jump = groups.select(F.col("node").alias("component"), F.col("component").alias("_far"))
        stepped = stored(
            groups.join(near, "node")
            .join(jump, "component", "left")
            .select("node", F.least("component", "_near", "_far").alias("_new"), "component"),
            "groups",
        )
        groups = stepped.select("node", F.col("_new").alias("component"))
        if stepped.where("_new < component").isEmpty():
            return groups


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared in full."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", common.alias("_both"), (F.size("_a") + F.size("_b")).alias("_sum"))
        .where(F.col("_both") * 100 >= (F.col("_sum") - F.col("_both")) * percent)
        .select("a", "b")
    )


def _shared_shingles(sets: DataFrame, ids: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What sets have in common, and the rarest shingles of each set.

    Of the sets in ``ids``, the first table has the shingles found in another one,
    with ``n``, the set's size, and ``own``, how many of its shingles no other set has.
    A set with too many of those links with nothing and is left out. The second table
    adds ``rank`` by rarity, own ones first, up to the last rank that a link needs.
    """
    each = sets.join(ids, "doc_id").select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").cast("int").alias("df")).where("df > 1")
    shared = stored(each.join(common, "shingle"), "shared-shingles")
    own = shared.groupBy("doc_id").agg((F.first("n") - F.count("*")).cast("int").alias("own"), F.first("n").alias("_n"))
    own = own.where((F.col("_n") - F.col("own")) * 100 >= F.col("_n") * percent).select("doc_id", "own")
    shared = shared.join(stored(own, "own-shingles"), "doc_id")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("df", "shingle")) + F.col("own")
    rare = shared.withColumn("rank", rank).where(
        F.col("rank") <= F.col("n") - F.ceil(F.col("n") * (percent / 100) - 1e-6) + 1
    )
    return shared.drop("df"), stored(rare.drop("df"), "rare-shingles")


def _central_pairs(shared: DataFrame, rare: DataFrame) -> DataFrame:
    """Each set with the most typical other holder of each of its rarest shingles.

    The text that many copies were made from has the fewest shingles of its own.
    """
    typical = shared.groupBy("shingle").agg(F.min(F.struct("own", "doc_id")).alias("_first"))
    return _in_order(rare.join(typical, "shingle").select(F.col("doc_id").alias("a"), F.col("_first.doc_id").alias("b")))


def _in_order(pairs: DataFrame) -> DataFrame:
    """Pairs of two different documents, the later one as ``a``, each once."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _grouped(nodes: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``nodes`` with ``component``: the group of the node in column ``name``, itself if it has no link."""
    groups = connected_groups(links).select(F.col("node").alias(name), F.col("component").alias("_group"))
    joined = nodes.join(groups, name, "left")
    return joined.withColumn("component", F.coalesce("_group", name)).drop("_group")


def _remaining_pairs(shared: DataFrame, rare: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different groups that may still link.

    Sets of n and m shingles link if they share ``need`` of them. Then one of the
    n - need + 1 rarest of the first is shared, and neither has so many of its own
    that fewer are left. The set of the later group is the one looked up.
    """
    share = percent / 100
    names = ("doc_id", "component", "n", "own")
    later = rare.join(groups, "doc_id").select("shingle", "rank", *[F.col(c).alias(f"_{c}") for c in names])
    need = F.ceil((F.col("_n") + F.col("n")) * (share / (1 + share)) - 1e-6)
    return (
        later.join(shared.join(groups, "doc_id").select("shingle", *names), "shingle")
        .where(
            (F.col("_component") > F.col("component"))
            & (F.col("rank") <= F.col("_n") - need + 1)
            & (F.least(F.col("_n") - F.col("_own"), F.col("n") - F.col("own")) >= need)
        )
        .select(F.col("_doc_id").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
    )


def id_bits(ids: DataFrame) -> np.ndarray:
    """A table of ``2**_ID_BITS`` bits, packed, in which that of each doc_id, modulo the size, is set."""
    word = F.shiftright(F.col("doc_id").bitwiseAND((1 << _ID_BITS) - 1), 6)
    rows = (
        ids.groupBy(word.alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(doc_id & 63))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (_ID_BITS - 6), dtype=np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table


def in_bits(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the bit of each id is set."""
    place = ids & ((1 << _ID_BITS) - 1)
    return (bits[place >> 6] >> (place & 63)) & 1 == 1


def _sets_of(documents: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """The shingles of the documents in ``ids``, and of a few more.

    A bit table of fixed size tells the tasks which texts to take, so no text is
    moved. Other documents with the same bit come along; joins leave them out.
    """
    bits = id_bits(ids)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            batch = batch.filter(pa.array(in_bits(bits, numbers)))
            for words in split_words(batch.column(1), lower=True):
                docs, hashes = shingle_sets(words, shingle)
                bounds = np.searchsorted(docs, np.arange(len(words.counts) + 1))
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                own = batch.column(0).slice(words.first, len(words.counts))
                yield pa.RecordBatch.from_arrays([own, sets], ["doc_id", "shingles"])

    return (
        documents.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(work, "doc_id long, shingles array<long>")
    )


def similar_groups(documents: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked to.

    Links count through other documents, too. Words are runs without ASCII white
    space, with A-Z as a-z. Texts without words have no shingles and stand alone.
    Rows with a NULL doc_id are left out; rows that share a doc_id must be equal.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stored(
        documents.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(
            _sign(parts, percent, shingle, BLOCK_SHINGLES),
            "part int, facts binary, pairs binary, values binary, owners binary, counts binary",
        )
        .groupBy("part")
        .applyInArrow(_meet, "doc_id long, other long, n_shingles long, key_a long, key_b long"),
        "signatures",
    )
    facts = found.where("other is null").drop("other")
    key = ["n_shingles", "key_a", "key_b"]
    # Equal sets are one from here on, named after their first document.
    first = facts.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first"))
    named = facts.join(first, key, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    named = stored(named, "equal-sets")
    name = named.select("doc_id", "first")
    pairs = stored(
        _in_order(
            found.where("other is not null")
            .select("doc_id", "other")
            .join(name.withColumnRenamed("first", "a"), "doc_id")
            .join(name.select(F.col("doc_id").alias("other"), F.col("first").alias("b")), "other")
            .select("a", "b")
        ),
        "pairs",
    )
    met = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "paired")
    sets = stored(_sets_of(documents, met, shingle), "shingle-sets")
    shared, rare = _shared_shingles(sets, met, percent)
    links = stored(_linked(pairs.union(_central_pairs(shared, rare)).distinct(), sets, percent), "links")
    placed = stored(_grouped(met, links, "doc_id"), "groups")
    late = _linked(_remaining_pairs(shared, rare, placed, percent), sets, percent)
    for end in "ab":
        late = late.join(placed.select(F.col("doc_id").alias(end), F.col("component").alias(f"_{end}")), end)
    late = stored(late.select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct(), "links")
    # Whole groups are joined here, so few links are left to follow.
    groups = _grouped(placed, late, "component").select(F.col("doc_id").alias("first"), "component")
    return named.join(groups, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def keep_first_of_similar(documents: DataFrame, **options: int) -> DataFrame:
    """The rows of ``documents``, columns unchanged, without those similar to a smaller doc_id.

    Of each group of linked documents the first stays. Texts without words are
    similar to nothing and stay, as do rows without a doc_id.
    """
    groups = similar_groups(documents, **options)
    later = groups.where("component_id < doc_id").select(F.col("doc_id").alias("_later"))
    return documents.join(later, documents["doc_id"] == later["_later"], "left_anti")
