"""Repairs of conversations, against a search of all ways. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest

from serialcast.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(marks: str) -> tuple[int, str]:
    """The lowest cost, and the first edits in ASCII order that have it."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, turn, last = heapq.heappop(heap)
        if 2 * turn == len(marks) and last in ("", "a"):
            return cost, edits
        if (turn, last) in done:
            continue
        done.add((turn, last))
        options = [(5, "I", turn, FOLLOWS.get((last, role))) for role in "ua"]
        if 2 * turn < len(marks):
            initial, fault = marks[2 * turn : 2 * turn + 2]
            options.append((2, "D", turn + 1, last))
            if fault in ".t":
                extra = 5 * (fault == "t")
                options.append((extra, "K", turn + 1, FOLLOWS.get((last, initial))))
                options += [(extra + 1, "R", turn + 1, FOLLOWS.get((last, role))) for role in "ua"]
        for more, edit, after, state in options:
            if state is not None:
                heapq.heappush(heap, (cost + more, edits + edit, after, state))


@pytest.mark.parametrize("seed", range(6))
def test_cheapest_edits_equal_a_full_search(seed):
    rng = random.Random(seed)
    for _ in range(300):
        marks = "".join(rng.choice("suuuaaa?") + rng.choice("....tbd") for _ in range(rng.randint(0, 14)))
        repair = turns.Repair(marks)
        assert (repair.cost, "".join(e for e, _, _ in repair.edits())) == plain_repair(marks), marks


def test_time_grows_with_the_length():
    repair = turns.Repair("u.a.u.?bata." * 5000)
    assert len([e for e, _, _ in repair.edits()]) >= 30000


def report(spark, rows, conversations=None):
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS place", "1 AS marks")
    every = table if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return {r["conv_id"]: r.asDict() for r in turns.repair_report(table, every).collect()}


def test_report_counts_each_turn_once_and_digests_the_repair(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 4, "user", "Hi."), (1, 5, "user", " \n"), (1, 5, "user", " \n"),
        (1, 6, "user", "And then"), (1, 7, "assistant", "No? "),
        (2, None, None, None), (2, None, "user", "Well."), (None, 0, "user", "Lost."),
    ]
    got = report(spark, rows, [1, 2, 3])
    lines = "user:Hi.\nassistant:No? "
    assert got[1] == {
        "conv_id": 1, "gaps": 2, "blank": 2, "duplicate": 1, "truncated": 1, "illegal": 3,
        "cost": 10, "audit": "KDDDDDK", "repaired_sha256": sha256(lines.encode()).hexdigest(),
    }
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"], got[2]["cost"]) == (0, 1, "DD", 4)
    assert got[3]["audit"] == "" and got[3]["cost"] == 0 and got[3]["repaired_sha256"] == sha256().hexdigest()


def test_repaired_turns_keep_texts_and_take_new_roles(spark):
    rows = [(9, 0, "system", "Be kind."), (9, 1, "tool", "Say it."), (9, 2, "assistant", "It."), (9, 2, "assistant", "It.")]
    _, left = turns.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [(r["role"], r["text"]) for r in left.orderBy("seq").collect()] == [
        ("system", "Be kind."), ("user", "Say it."), ("assistant", "It."),
    ]


def test_long_conversations_and_empty_tables(spark):
    rows = [(1, t, "assistant" if t % 2 else "user", f"Turn {t}.") for t in range(9000)]
    assert report(spark, rows)[1]["audit"] == "K" * 9000
    assert report(spark, []) == {}
