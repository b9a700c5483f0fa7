"""Changes between runs, feature screening, and publishing. All rows are made up for the test unless read from tables."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest

from serialcast import jobs
from serialcast.operators.ranking import exact_quantiles
from serialcast.plans import screening
from serialcast.plans import models as mdl

STATS = (
    "section string, run_id string, novel_id string, ingest_seq long, crawled_at timestamp, "
    "entry_count long, hit_count long, prefer_count long, purchased_count long"
)


def test_rank_correlations_equal_numpy_with_ties_and_gaps(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice([None, 1.0, 2.0, 2.0, rng.random()]), float(rng.randint(0, 9))) for g in "ab" for _ in range(60)]
    rows += [("c", 1.0, float(i)) for i in range(5)]
    table = spark.createDataFrame(rows, "feature string, value double, target double")
    got = {r["feature"]: r["spearman_target"] for r in screening.rank_correlations(table, "feature", "value", ["target"]).collect()}

    def ranks(values):
        return [np.mean([i + 1 for i, v in enumerate(sorted(values)) if v == x]) for x in values]

    for g in "ab":
        known = [(v, t) for f, v, t in rows if f == g and v is not None]
        expected = np.corrcoef(ranks([v for v, _ in known]), ranks([t for _, t in known]))[0, 1]
        assert got[g] == pytest.approx(expected)
    assert got["c"] is None


def test_exact_quantiles_equal_numpy_per_group(spark):
    rng = random.Random(1)
    rows = [(g, rng.choice([None, 3.0, 3.0, float(rng.randint(0, 50))])) for g in "abc" for _ in range(rng.randint(1, 200))]
    shares = [0.0, 0.05, 0.5, 0.77, 1.0]
    got = exact_quantiles(spark.createDataFrame([*rows, ("z", None)], "g string, v double"), "v", shares, ["g"]).collect()
    assert {r["g"] for r in got} == set("abc")
    for r in got:
        assert r["quantiles"] == pytest.approx(np.quantile([v for g, v in rows if g == r["g"] and v is not None], shares).tolist())


def test_episode_trends_equal_a_least_squares_line(spark):
    start = datetime.datetime(2025, 1, 1)
    views = [100, 80, None, 75, -1, 60, 50, 55, 40, 41]
    rows = [("r", "n", i, i, "FREE", v, 0, 0, start + datetime.timedelta(days=2 * i)) for i, v in enumerate(views)]
    rows += [("r", "m", i, 50 + i, "FREE", None, 0, 0, None) for i in range(10)]
    schema = (
        "run_id string, novel_id string, order_index long, ingest_seq long, access_type string, view_count long, "
        "like_count long, comment_count long, published_at timestamp_ntz"
    )
    inputs = jobs.ds.CohortInputs("r", None, spark.createDataFrame(rows, schema))
    got = {r["novel_id"]: (r["view_slope"], r["days_between"]) for r in screening.episode_trends(inputs).collect()}
    known = [(i + 1, math.log1p(v)) for i, v in enumerate(views) if v is not None and v >= 0]
    assert got["n"] == (pytest.approx(np.polyfit(*zip(*known), 1)[0]), pytest.approx(2.0))
    assert got["m"] == (None, None)
