"""The Merkle manifest, against a tree built at once."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from serialcast.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests left and right of it in every run."""
    found = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 8)
        for k, leaves in enumerate(below):
            run = nodes[k // 8 * 8 : k // 8 * 8 + 8]
            for leaf in leaves:
                found[leaf].append(("".join(run[: k % 8]), "".join(run[k % 8 + 1 :])))
        nodes = [digest(*nodes[s : s + 8]) for s in starts]
        below = [sum(below[s : s + 8], []) for s in starts]
    return nodes[0], found


@pytest.mark.parametrize("size", [1, 2, 8, 9, 64, 65, 513, 4096])
def test_leaves_appended_one_by_one(size):
    leaves = [digest(str(i)) for i in range(size)]
    tree = manifest.OpenTree(sum(size > 8**k for k in range(4)))
    for leaf in leaves:
        tree.append(leaf)
    assert (tree.finish(), tree.witnesses) == plain_tree(leaves)


def test_manifest_of_several_blocks_and_odd_trees(spark):
    sizes = {None: 1, "": 3, "aa": 4096 + 9, "z": 70, "é": 8}
    rows = [(i, lang, f"v{i}", "mine") for lang, n in sizes.items() for i in range(n)]
    rows = spark.createDataFrame(rows, "id long, lang string, value string, place string")
    got = manifest.add_witnesses(rows.withColumn("leaf", manifest.row_digest("value")), "leaf", "lang", ["id"])
    got = manifest.check_rows(got, "leaf").collect()
    trees = {lang: plain_tree([digest(f"{len(f'v{i}')}:v{i}") for i in range(n)]) for lang, n in sizes.items()}
    root, over = plain_tree([trees[lang][0] for lang in sizes])
    assert len(got) == sum(sizes.values())
    for r in got:
        witness = trees[r["lang"]][1][r["id"]] + over[list(sizes).index(r["lang"])]
        assert [tuple(w) for w in r["witness"]] == witness
        assert r["proof_sha256"] == digest(*[side for run in witness for side in run])
        assert (r["subroot"], r["root"], r["folded_root"], r["verified"]) == (trees[r["lang"]][0], root, root, True)
        assert r["place"] == "mine"


def test_changed_rows_do_not_verify(spark):
    rows = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(20)] + [(3, "en", "Text 3")], "id long, lang string, text string")
    rows = rows.withColumn("leaf", manifest.row_digest("id", "text"))
    shown = F.when(F.col("id") % 5 == 0, manifest.row_digest("id", F.lower("text"))).otherwise(F.col("leaf"))
    got = manifest.check_rows(manifest.add_witnesses(rows.withColumn("shown", shown), "leaf", "lang", ["id"]), "shown").collect()
    assert len(got) == 21
    assert all(r["verified"] == (r["id"] % 5 != 0) for r in got)


def test_null_and_empty_values_differ_and_an_empty_table_gives_no_rows(spark):
    rows = spark.createDataFrame([(None, "x"), ("", "x"), ("-", "x")], "a string, b string")
    found = {r["a"]: r["d"] for r in rows.select("a", manifest.row_digest("a", "b").alias("d")).collect()}
    assert found == {None: digest("-1:x"), "": digest("0:1:x"), "-": digest("1:-1:x")}
    empty = rows.limit(0).withColumn("leaf", F.col("a"))
    assert manifest.add_witnesses(empty, "leaf", "b", ["a"]).count() == 0
