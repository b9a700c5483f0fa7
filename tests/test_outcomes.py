"""Histories, outcomes, ranges and nearest serials. All rows are made up for the test unless read from tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from serialcast import jobs
from serialcast.constants import  TARGET
from serialcast.plans import neighbours
from serialcast.plans.baselines import LogLogBaseline
from serialcast.plans.history import SerialHistory

NOVELS = (
    "cohort string, novel_id string, run_id string, ingest_seq long, title string, author string, genres string, "
    "serialization_status string"
)


def _history_rows():
    titles = {"r1": "A", "r2": "B", "r3": "A", "r4": "A", "r5": None}
    rows = [("free", "x", run, i, title, None, "g", "s") for i, (run, title) in enumerate(titles.items())]
    rows += [("free", "x", "r1", 99, "late copy", None, "g", "s"), ("free", "y", "r2", 50, "Y", "a", None, None)]
    return [*rows, ("free", "y", "r5", 51, "Y", "b", None, "s"), ("free", None, "r4", 52, None, None, None, None)]


def test_history_is_the_same_in_whatever_order_runs_are_added(spark, tmp_path):
    novels = spark.createDataFrame(_history_rows(), NOVELS).cache()

    def after(name, batches):
        history = SerialHistory(spark, str(tmp_path / name))
        for runs in batches:
            history.add(novels.where(F.col("run_id").isin(list(runs))))
        return sorted(map(repr, history.read().collect()))

    at_once = after("all", [["r1", "r2", "r3", "r4", "r5"]])
    for i, order in enumerate([("r1", "r2", "r3", "r4", "r5"), ("r5", "r3", "r1", "r4", "r2"), ("r4", "r2", "r2", "r5", "r1", "r3")]):
        assert after(f"order{i}", [[r] for r in order]) == at_once
    found = [r for r in SerialHistory(spark, str(tmp_path / "all")).read().orderBy("version").collect() if r["novel_id"] == "x"]
    assert [(r["title"], r["valid_from_run_id"], r["valid_to_run_id"], r["runs"], r["changed"]) for r in found] == [
        ("A", "r1", "r2", 1, []), ("B", "r2", "r3", 1, ["title"]), ("A", "r3", "r5", 2, ["title"]), (None, "r5", None, 1, ["title"]),
    ]


def test_a_kept_history_takes_only_the_runs_it_lacks(spark, small_dir, tmp_path):
    first = sorted(map(repr, jobs.serial_history(spark, small_dir, str(tmp_path / "kept")).collect()))
    assert sorted(map(repr, jobs.serial_history(spark, small_dir, str(tmp_path / "kept")).collect())) == first
    novels = jobs._tables(spark, small_dir).novels
    lacking = SerialHistory(spark, str(tmp_path / "kept")).lacking(novels)
    newest = novels.groupBy("cohort").agg(F.max("run_id").alias("run_id"))
    assert sorted(lacking.select("cohort", "run_id").distinct().collect()) == sorted(newest.collect())


@pytest.mark.parametrize("cell_rows", [5, 16, 10_000])
def test_nearest_equals_comparing_all_pairs(spark, cell_rows):
    rng = random.Random(3)

    def rows(count, name):
        # Many equal points, and some far from all others.
        return [(f"{name}{i:03}", *[rng.choice([0.0, 1.0, rng.gauss(0, 1), 50.0 * (i % 40 == 0)]) for _ in range(3)]) for i in range(count)]

    axes = ["v0", "v1", "v2"]
    schema = "id string, v0 double, v1 double, v2 double"
    asked, held = rows(80, "q"), rows(300, "p")
    found = neighbours.nearest(
        spark.createDataFrame(asked, schema), spark.createDataFrame(held, schema), axes, 5, cell_rows, keep=jobs.materialize
    )
    got = {}
    for r in found.orderBy(*axes, "rank").collect():
        got.setdefault(tuple(r[a] for a in axes), []).append((r["distance"], r["id"]))
    assert set(got) == {q[1:] for q in asked}
    for q, best in got.items():
        expected = sorted((round(math.dist(q, p[1:]), 9), p[0]) for p in held)[:5]
        assert [i for _, i in best] == [i for _, i in expected]
        assert [d for d, _ in best] == pytest.approx([d for d, _ in expected])


def test_only_the_nearest_pairs_leave_a_cell(spark, monkeypatch):
    # Groups of some seven queries, so that one cell is dealt to several.
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 7)
    asked = spark.createDataFrame([(i % 2, i + 0.25) for i in range(60)], "cell long, v0 double")
    held = spark.createDataFrame([(i % 2, f"p{i}", float(i)) for i in range(200)], "cell long, id string, _v0 double")
    found = {}
    for r in neighbours._pairs_in_cells(asked, held, ["v0"], 3).collect():
        found.setdefault(r["v0"], []).append((r["distance"], r["id"]))
    assert len(found) == 60
    for query, pairs in found.items():
        points = range(int(query) % 2, 200, 2)
        assert sorted(pairs) == sorted((round(abs(query - p), 9), f"p{p}") for p in points)[:3]


def test_nearest_with_few_or_no_points(spark):
    schema = "id string, v0 double"
    asked = spark.createDataFrame([("q", 1.0)], schema)
    two = neighbours.nearest(asked, spark.createDataFrame([("b", 0.0), ("a", 2.0)], schema), ["v0"])
    assert [r["id"] for r in two.orderBy("rank").collect()] == ["a", "b"]
    assert neighbours.nearest(asked, spark.createDataFrame([], schema), ["v0"]).count() == 0


def test_a_line_through_equal_views_is_level(spark):
    rows = spark.createDataFrame([(5, 1.0), (5, 3.0)], f"free_views_1_10 long, {TARGET} double")
    line = LogLogBaseline().fit(rows).values()
    assert line == {"_slope": 0.0, "_intercept": pytest.approx((math.log(2) + math.log(4)) / 2)}


def test_every_scored_serial_gets_a_range(spark, small_dir, monkeypatch):
    paid = jobs.ds.paid_inputs(jobs._tables(spark, small_dir))
    labeled = jobs.materialize(jobs.ds.labeled_dataset(paid))
    bounds = spark.createDataFrame([(0.0, 1e6)], "lower double, upper double")
    model = jobs.scoring.StoredModel("", jobs.mdl.ridge().fit(labeled), bounds, None)
    monkeypatch.setattr(jobs, "trained_model", lambda *args, **options: model)
    ranges = jobs.prediction_ranges(spark, small_dir).collect()
    free = jobs.ds.free_dataset(jobs.ds.free_inputs(jobs._tables(spark, small_dir)))
    assert {r["novel_id"] for r in ranges} == {r["novel_id"] for r in free.select("novel_id").collect()}
    assert all(0 <= r["purchases_low"] <= r["purchases_high"] for r in ranges)
