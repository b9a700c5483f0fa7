"""A Merkle manifest of a dataset: one root digest, and a witness for every row.

Rows of one tree (say, one language) are its leaves in a given order. Every run of
``FANOUT`` consecutive nodes becomes the digest of their digests until one is left, the
tree's own root; these roots, in the order of their trees, are the leaves of one more
tree. A leaf's witness has the other digests of each run on its way up. Folding leaf and
witness gives the root again if, and only if, the row is what it was.

Leaves are appended one after another (:class:`OpenTree`). A run that is still open has
partial witnesses of all leaves below it; completing it extends them. Blocks of
``BLOCK`` leaves are closed on their own, in parallel, and their roots are appended
to the next level in the same way, so no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialcast.llm.frames import stored
from serialcast.operators.ranking import global_row_number

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT**BLOCK_LEVELS
WITNESS = "array<struct<left: string, right: string>>"


def digest_of(*parts: Column | str) -> Column:
    """SHA-256, in hex, of texts put together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column | str) -> Column:
    """The digest of a row's values: ``-`` for NULL, else the length in bytes, a colon and the value as text."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest_of(*parts)


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and its witness give."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, run: digest_of(run["left"], node, run["right"]))


def witness_digest(witness: Column | str) -> Column:
    """The digest of all digests in a witness, from the leaf up and from left to right."""
    runs = F.transform(witness, lambda run: F.concat(run["left"], run["right"]))
    return digest_of(F.array_join(runs, ""))


class OpenTree:
    """A tree that takes leaves one by one and keeps their witnesses up to date.

    ``witnesses[i]`` grows by one (left, right) pair whenever a run above leaf ``i`` is
    complete. ``levels`` is how often runs are put together before one node is left.
    """

    def __init__(self, levels: int):
        self.levels = levels
        self.witnesses: list[list[tuple[str, str]]] = []
        # Per level, the nodes of the open run: digest, and the first leaf below.
        self._open: list[list[tuple[str, int]]] = [[] for _ in range(levels + 1)]

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._add(0, leaf, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        self._open[level].append((digest, first))
        if level < self.levels and len(self._open[level]) == FANOUT:
            self._close(level, len(self.witnesses))

    def _close(self, level: int, end: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [end]
        for place, ((_, first), last) in enumerate(zip(run, ends, strict=True)):
            siblings = ("".join(digests[:place]), "".join(digests[place + 1 :]))
            for leaf in range(first, last):
                self.witnesses[leaf].append(siblings)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def finish(self) -> str:
        """Close all open runs, however short, and return the root."""
        for level in range(self.levels):
            if self._open[level]:
                self._close(level, len(self.witnesses))
        return self._open[self.levels][0][0]


def _levels(count: Column) -> Column:
    """How often runs of a tree are put together until one node is left, a block's levels at most."""
    return sum((count > FANOUT**k).cast("int") for k in range(BLOCK_LEVELS))


def _closed(leaves: pa.Array, levels: int) -> tuple[OpenTree, str]:
    tree = OpenTree(levels)
    for leaf in leaves.field("digest").to_pylist():
        tree.append(leaf)
    return tree, tree.finish()


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = zip(batch.column("leaves"), batch.column("levels").to_pylist(), strict=True)
        roots = pa.array([_closed(leaves.values, levels)[1] for leaves, levels in blocks], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], roots], ["tree", "place", "digest"])


def _witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, (leaves, levels, above) in enumerate(zip(*(batch.column(c) for c in ("leaves", "levels", "above")), strict=True)):
            above = [(run["left"], run["right"]) for run in above.as_py()]
            tree, _ = _closed(leaves.values, levels.as_py())
            runs = [run for witness in tree.witnesses for run in (*witness, *above)]
            ends = [0]
            for witness in tree.witnesses:
                ends.append(ends[-1] + len(witness) + len(above))
            sides = [pa.array([run[side] for run in runs], pa.string()) for side in (0, 1)]
            pairs = pa.StructArray.from_arrays(sides, ["left", "right"])
            tree_id = pa.array([batch.column("tree")[number].as_py()] * len(leaves), pa.int64())
            witness = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)
            yield pa.RecordBatch.from_arrays([tree_id, leaves.values, witness], ["tree", "leaf", "witness"])


def close_blocks(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every level, lowest first, and the root of every tree (tree, digest).

    ``nodes`` has ``tree``, ``place`` (from 0, without gaps), ``digest`` and columns to carry along.
    """
    found = []
    while True:
        rest = [c for c in nodes.columns if c not in ("tree", "place")]
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", *rest))).alias("leaves")
        )
        blocks = stored(blocks, "manifest-blocks")
        sizes = blocks.groupBy("tree").agg(F.sum(F.size("leaves")).alias("count"))
        blocks = blocks.join(sizes, "tree").select("tree", "block", "leaves", _levels(F.col("count")).alias("levels"))
        found.append(blocks)
        nodes = stored(blocks.mapInArrow(_roots, "tree long, place long, digest string"), "manifest-roots")
        if nodes.where("place > 0").isEmpty():
            return found, nodes.select("tree", "digest")


def open_blocks(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``leaf`` (a struct of the node's columns) and ``witness`` of every node of the lowest level.

    ``above`` has the witness of every tree's root (tree, block 0, above).
    """
    for number, blocks in enumerate(reversed(levels)):
        node = blocks.schema["leaves"].dataType.elementType.simpleString()
        opened = blocks.join(above, ["tree", "block"]).mapInArrow(_witnesses, f"tree long, leaf {node}, witness {WITNESS}")
        if number < len(levels) - 1:
            above = stored(opened.select("tree", F.col("leaf.place").alias("block"), F.col("witness").alias("above")), "manifest-above")
    return opened


def add_witnesses(rows: DataFrame, leaf: str, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's tree), ``root`` (of all) and ``witness`` added.

    ``leaf`` names the column of digests, ``tree`` the one that tells trees apart (NULL is
    one, too, and comes first) and ``order`` those that sort the leaves of a tree; rows equal
    in these follow each other by digest. Other columns are kept, but for those named
    like the new ones. They travel with the leaves, so large ones are better joined
    afterwards. An empty table gives an empty one.
    """
    names = [c for c in rows.columns if c not in ("subroot", "root", "witness")]
    # Positions stand for names from here on, so that no column can clash.
    slim = stored(rows.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(names)]), "manifest-rows")
    at = {c: f"_{i}" for i, c in enumerate(names)}
    ranked = global_row_number(slim, [F.col(at[tree]).asc_nulls_first(), *[at[c] for c in order], at[leaf]], "place")
    ranked = stored(ranked, "manifest-leaves")
    first = stored(ranked.groupBy(F.col(at[tree]).alias("name")).agg(F.min("place").alias("first")), "manifest-trees")
    trees = stored(global_row_number(first, [F.col("name").asc_nulls_first()], "tree"), "manifest-trees")
    placed = ranked.join(trees, ranked[at[tree]].eqNullSafe(trees["name"])).select(
        "tree", (F.col("place") - F.col("first")).alias("place"), F.col(at[leaf]).alias("digest"), *slim.columns
    )
    levels, subroots = close_blocks(placed)
    top, root = close_blocks(subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), "digest"))
    end = root.select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(WITNESS).alias("above"))
    above = open_blocks(top, end).select(
        (F.col("leaf.place") + 1).alias("tree"), F.lit(0).cast("long").alias("block"), F.col("witness").alias("above")
    )
    known = root.first()
    return (
        open_blocks(levels, stored(above, "manifest-above"))
        .join(subroots.withColumnRenamed("digest", "subroot"), "tree")
        .select(
            *[F.col(f"leaf.{at[c]}").alias(c) for c in names],
            "subroot",
            F.lit(known["digest"] if known else None).cast("string").alias("root"),
            "witness",
        )
    )


def document_leaves(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``leaf``, the digest of doc_id, source, lang, n_chars and text."""
    return documents.select("doc_id", "lang", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"))


def check_rows(witnessed: DataFrame, presented: str) -> DataFrame:
    """Adds ``proof_sha256``, ``folded_root`` and ``verified``: whether the digest ``presented`` still gives the root."""
    folded = witnessed.withColumns({"proof_sha256": witness_digest("witness"), "folded_root": fold(presented, "witness")})
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
