"""SimHash fingerprints and their groups, against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from serialcast.llm import fingerprints as fp

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(nodes: list[tuple[int, int]], radius: int = 3) -> dict[int, int]:
    """The smallest id that each id reaches over pairs of close values."""
    group = {i: i for i, _ in nodes}
    changed = True
    while changed:
        changed = False
        for i, a in nodes:
            for j, b in nodes:
                if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_fingerprints_and_groups_of_odd_texts(spark):
    base = "One two three four five six seven eight nine ten eleven twelve"
    texts = [
        base, base.upper(), base + " thirteen", None, "", " \t\n", "word", "Two\twords", "two  words",
        "é è x\ny z", "a b c", "long " * 5000 + base, base, "two words",
    ]
    docs = spark.createDataFrame([(i * 7 % 101, t, i, "x") for i, t in enumerate(texts)], "doc_id int, text string, component_id int, Fingerprint string")
    got = {r["doc_id"]: r for r in fp.fingerprint_groups(docs).collect()}
    values = [(i * 7 % 101, plain_fingerprint(t)) for i, t in enumerate(texts)]
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{v:016x}" for i, v in values}
    assert {i: r["component_id"] for i, r in got.items()} == plain_groups(values)


def test_rows_without_or_with_the_same_doc_id(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c"), (5, "a b c"), (5, "p q r s t"), (7, "p q r s t"), (6, "a b c")]
    got = sorted((r["doc_id"], r["component_id"]) for r in fp.fingerprint_groups(spark.createDataFrame(rows, schema)).collect())
    assert got == [(5, 5), (5, 5), (6, 5), (7, 5)]
    assert fp.fingerprint_groups(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("tree_size", [4, 4096])
def test_links_connect_what_is_close_however_trees_are_cut(spark, tree_size):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = set(centres)
    for centre in centres:
        for _ in range(25):
            value = centre
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
            values.add(value)
    nodes = list(enumerate(sorted(values, key=lambda v: v * 31 % 1009)))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in nodes]
    links = fp.near_fingerprints(spark.createDataFrame(signed, "doc_id long, fingerprint long"), tree_size=tree_size)
    joined = fp.Groups(len(nodes))
    pairs = np.array([(r["a"], r["b"]) for r in links.collect()])
    joined.join(pairs[:, 0], pairs[:, 1])
    assert dict(enumerate(joined.name.tolist())) == plain_groups(nodes)


def test_some_mask_covers_every_small_difference():
    rng = random.Random(5)
    for count in (10, 1 << 30, 1 << 45):
        masks = fp.shard_masks(3, count)
        for _ in range(500):
            difference = sum(1 << bit for bit in rng.sample(range(64), 3))
            assert any(difference & mask == 0 for mask in masks)
    assert len(fp.shard_masks(3, 1 << 45)) > len(fp.shard_masks(3, 10)) == 4
