"""Leading free runs and features against a plain-Python brute force.

The episode rows are random but seeded, made up for the test: repeated order
indexes, missing order indexes, lower-case and NULL access types, and one
novel holding most of the rows so that ranks cross many buckets.
"""

from __future__ import annotations

import random

import pytest

from serialcast.operators import sequences as seq

SCHEMA = (
    "run_id string, novel_id string, order_index bigint, ingest_seq bigint, access_type string, "
    "view_count bigint, like_count bigint, comment_count bigint"
)


def make_rows(seed: int):
    rng = random.Random(seed)
    rows, s = [], 0
    sizes = {"big": 2600, **{f"n{i}": rng.randint(0, 40) for i in range(25)}}
    for novel, size in sizes.items():
        stop = rng.choice([None, rng.randint(0, max(size - 1, 0))])
        for k in range(size):
            order = None if rng.random() < 0.03 else (k if rng.random() > 0.05 else max(k - 1, 0))
            access = "FREE" if stop is None or k < stop else rng.choice(["PAID", None, "free", "FREE"])
            views = None if rng.random() < 0.05 else rng.randint(0, 1000)
            s += 1
            rows.append(("r1", novel, order, s, access, views, rng.randint(0, 20), None if k % 7 == 0 else 1))
    rng.shuffle(rows)
    return rows


def brute_leading(rows):
    """(novel) -> list of kept rows, in reading order, after keep-first deduplication."""
    first = {}
    for r in sorted(rows, key=lambda r: r[3]):
        first.setdefault((r[0], r[1], r[2]), r)
    by_novel = {}
    for r in first.values():
        by_novel.setdefault((r[0], r[1]), []).append(r)
    out = {}
    for key, rs in by_novel.items():
        rs.sort(key=lambda r: (r[2] is None, r[2] or 0, r[3]))
        kept = []
        for r in rs:
            if r[4] != "FREE":
                break
            kept.append(r)
        out[key] = kept
    return out


def ratio(top, first):
    return None if top is None or not first else top / first


@pytest.fixture(scope="module")
def episodes(spark):
    rows = make_rows(11)
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(7)


@pytest.mark.parametrize("width", [3, 64, seq.BUCKET_WIDTH])
def test_ranks_match_brute_force(episodes, width):
    rows, df = episodes
    expected = {
        (k[1], i + 1): r[3] for k, kept in brute_leading(rows).items() for i, r in enumerate(kept)
    }
    ranked = seq.rank_leading_free(seq.dedupe_episodes(df), bucket_width=width)
    got = {(r["novel_id"], r["episode_rank"]): r["ingest_seq"] for r in ranked.collect()}
    assert got == expected


def test_features_match_brute_force(episodes):
    rows, df = episodes
    n = 10
    expected = {}
    for (run, novel), kept in brute_leading(rows).items():
        if len(kept) < n:
            continue
        first = kept[:n]
        v1, v3, vn = first[0][5], first[2][5], first[n - 1][5]
        expected[novel] = (
            len(kept), sum(r[5] or 0 for r in first), ratio(vn, v1), ratio(v3, v1),
            sum(r[6] or 0 for r in first), sum(r[7] or 0 for r in first),
        )
    got = {
        r["novel_id"]: (r["leading_free_episodes"], r["free_views_1_10"], r["retention_1_to_10"],
                        r["retention_1_to_3"], r["likes_1_10"], r["comments_1_10"])
        for r in seq.first_n_features(df, n).collect()
    }
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][:2] == v[:2] and got[k][4:] == v[4:]
        for a, b in zip(got[k][2:4], v[2:4]):
            assert (a is None and b is None) or a == pytest.approx(b)


def test_same_answer_with_one_shuffle_partition(spark, episodes):
    _, df = episodes
    before = sorted(seq.first_n_features(df).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(seq.first_n_features(df.coalesce(1)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_window_below_three_is_an_error(episodes):
    with pytest.raises(ValueError):
        seq.first_n_features(episodes[1], 2)
