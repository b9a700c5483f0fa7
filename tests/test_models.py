"""Model invariants on a small labeled dataset built in the test.

The rows are made up for the test: purchases grow with early views, with
genres that repeat and a few missing numbers.
"""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from serialcast.constants import PREDICTION, TARGET, dataset_columns
from serialcast.plans import evaluation as ev
from serialcast.plans import models as mdl
from serialcast.plans.baselines import LogLogBaseline, MedianBaseline
from serialcast.plans.scoring import rounded
from serialcast.session import materialize

GENRES = ["판타지", "무협", "판타지, 로맨스", "현대판타지", None]


@pytest.fixture(scope="module")
def labeled(spark):
    rng = random.Random(7)
    rows = []
    for i in range(120):
        views = rng.randint(1_000, 200_000)
        rows.append((
            f"N{i:04d}", rng.randint(10, 80), GENRES[i % len(GENRES)], views,
            None if i % 17 == 0 else rng.uniform(0.2, 0.9), rng.uniform(0.5, 1.0),
            views // 50, views // 400, float(views) / 250 * rng.uniform(0.7, 1.3),
        ))
    schema = (
        "novel_id string, leading_free_episodes bigint, genres string, free_views_1_10 bigint, "
        "retention_1_to_10 double, retention_1_to_3 double, likes_1_10 bigint, comments_1_10 bigint, "
        f"{TARGET} double"
    )
    return spark.createDataFrame(rows, schema).select(*dataset_columns(with_target=True)).cache()


@pytest.mark.parametrize("estimator", mdl.candidates(), ids=lambda e: e.name)
def test_candidates_predict_finite_and_survive_save_load(spark, labeled, estimator, tmp_path):
    fitted = estimator.fit(labeled)
    before = fitted.transform(labeled).select("novel_id", rounded().alias(PREDICTION))
    values = [r[PREDICTION] for r in before.collect()]
    assert len(values) == 120 and all(v is not None and math.isfinite(v) for v in values)
    fitted.save(str(tmp_path / "model"))
    loaded = mdl.FittedModel.load(estimator.name, str(tmp_path / "model"))
    after = loaded.transform(labeled).select("novel_id", rounded().alias("again"))
    assert before.join(after, "novel_id").where(F.col(PREDICTION) != F.col("again")).count() == 0


@pytest.mark.parametrize("estimator", [mdl.ridge(), mdl.elastic_net(), mdl.random_forest(num_trees=5)], ids=lambda e: e.name)
def test_retention_without_a_logarithm_counts_as_missing(labeled, estimator):
    # Made-up miscount: some serials' first episodes have -1 views, so their retention is far below -1.
    def with_retention(value):
        hit = F.col("novel_id").isin("N0003", "N0040", "N0077")
        changed = F.when(hit, F.lit(value).cast("double")).otherwise(F.col("retention_1_to_10"))
        return labeled.withColumn("retention_1_to_10", changed)

    def predictions(rows):
        return {r["novel_id"]: r["prediction"] for r in estimator.fit(rows).transform(rows).select("novel_id", "prediction").collect()}

    got, missing = predictions(with_retention(-556.0)), predictions(with_retention(None))
    assert len(got) == 120
    assert got == pytest.approx(missing, rel=1e-6)


def test_selection_compares_models_over_miscounted_first_episodes(labeled):
    # Made-up miscount, as above, in every seventh serial: some fall into each fold and into the holdout.
    hit = F.substring("novel_id", 2, 4).cast("int") % 7 == 0
    rows = labeled.withColumn("retention_1_to_10", F.when(hit, F.lit(-556.0)).otherwise(F.col("retention_1_to_10")))
    chosen = ev.select_model(rows, [LogLogBaseline()], [mdl.ridge(), mdl.elastic_net()], folds=2, keep=materialize)
    board = {r["model"]: r for r in chosen.leaderboard.collect()}
    assert all(math.isfinite(r["log_rmse"]) for r in board.values())
    assert all(math.isfinite(board[name]["cv_log_rmse"]) for name in ("ridge", "elasticnet"))
    scores = [r["prediction"] for r in chosen.refit.transform(rows).select("prediction").collect()]
    assert len(scores) == 120 and all(math.isfinite(v) for v in scores)


def test_forest_does_not_depend_on_how_rows_are_stored(labeled):
    forest = mdl.random_forest(num_trees=5)
    layouts = [labeled.coalesce(1), labeled.repartition(7, "likes_1_10"), labeled.orderBy(F.desc("novel_id"))]
    found = [
        {r["novel_id"]: r["prediction"] for r in forest.fit(rows).transform(labeled).select("novel_id", "prediction").collect()}
        for rows in layouts
    ]
    assert found[0] == found[1] == found[2]


def test_ridge_beats_median_baseline(labeled):
    split = ev.stratified_split(labeled)
    train, holdout = ev.split_frames(labeled, split)
    ridge = ev.regression_metrics(ev.scored_pairs(mdl.ridge().fit(train), holdout)).first()
    median = ev.regression_metrics(ev.scored_pairs(MedianBaseline().fit(train), holdout)).first()
    assert ridge["log_rmse"] < median["log_rmse"]


def test_loglog_baseline_recovers_an_exact_line(spark):
    # y = expm1(0.5 * log1p(views) + 1) exactly, so the fitted line is exact.
    rows = [(f"L{i}", v, math.expm1(0.5 * math.log1p(v) + 1.0)) for i, v in enumerate([10, 100, 1_000, 5_000, 20_000])]
    df = spark.createDataFrame(rows, f"novel_id string, free_views_1_10 bigint, {TARGET} double")
    out = LogLogBaseline().fit(df).transform(df).select("prediction", TARGET).collect()
    for r in out:
        assert r["prediction"] == pytest.approx(r[TARGET], rel=1e-9)


def test_metrics_of_perfect_predictions(spark):
    pairs = spark.createDataFrame([(f"P{i}", float(i), float(i)) for i in range(1, 9)], "novel_id string, y double, p double")
    m = ev.regression_metrics(pairs).first()
    assert m["log_rmse"] == pytest.approx(0.0, abs=1e-12)
    assert m["log_r2"] == pytest.approx(1.0)
    assert m["mae"] == pytest.approx(0.0, abs=1e-12)
    assert m["spearman"] == pytest.approx(1.0)


def test_metrics_of_constant_target_and_prediction(spark):
    pairs = spark.createDataFrame([(f"C{i}", 5.0, 3.0) for i in range(6)], "novel_id string, y double, p double")
    m = ev.regression_metrics(pairs).first()
    assert m["log_r2"] is None and m["spearman"] is None


def test_negative_predictions_are_clipped_for_metrics(spark):
    pairs = spark.createDataFrame([("A", 0.0, -4.0), ("B", 1.0, 1.0)], "novel_id string, y double, p double")
    assert ev.regression_metrics(pairs).first()["mae"] == pytest.approx(0.0)


def test_error_by_band_with_loglog_baseline_matches_numpy(spark):
    import numpy as np

    # Made-up rows: a noisy power law, with holdout views below, inside and above the training range.
    rng = random.Random(3)
    train = [(f"T{i}", v, math.expm1(0.8 * math.log1p(v) - 1.0) * rng.uniform(0.6, 1.4))
             for i, v in enumerate(rng.randint(500, 50_000) for _ in range(80))]
    hold = [(f"H{i}", v, math.expm1(0.8 * math.log1p(v) - 1.0) * rng.uniform(0.5, 1.5))
            for i, v in enumerate([50, 120, 900, 4_000, 12_000, 30_000, 48_000, 90_000, 250_000])]
    schema = f"novel_id string, free_views_1_10 bigint, {TARGET} double"
    tr, ho = spark.createDataFrame(train, schema), spark.createDataFrame(hold, schema)
    got = {r["support_band"]: (r["rows"], r["mdape"])
           for r in ev.error_by_band(LogLogBaseline().fit(tr), tr, ho).collect()}

    x = np.log1p([r[1] for r in train])
    y = np.log1p([r[2] for r in train])
    slope, intercept = np.polyfit(x, y, 1)
    lower, upper = np.quantile([r[1] for r in train], [0.05, 0.95])
    bands = {}
    for _, v, t in hold:
        p = math.expm1(intercept + slope * math.log1p(v))
        band = "희박(하한 미만)" if v < lower else "희박(상한 초과)" if v > upper else "정상"
        bands.setdefault(band, []).append(abs(p - t) / t * 100)
    assert got.keys() == bands.keys()
    for band, errs in bands.items():
        assert got[band][0] == len(errs)
        assert got[band][1] == pytest.approx(float(np.median(errs)), rel=1e-9)


def test_stratified_split_takes_the_test_share_and_is_seeded(labeled):
    split = ev.stratified_split(labeled)
    rows = split.collect()
    assert len(rows) == 120
    assert sum(r["is_test"] for r in rows) == math.ceil(0.2 * 120)
    again = {r["novel_id"]: r["is_test"] for r in ev.stratified_split(labeled).collect()}
    assert again == {r["novel_id"]: r["is_test"] for r in rows}
    per_stratum = {}
    for r in rows:
        per_stratum.setdefault(r["stratum"], []).append(r["is_test"])
    for flags in per_stratum.values():
        share = sum(flags) / len(flags)
        assert abs(share - 0.2) <= 1 / len(flags) + 1e-9


def test_folds_are_balanced_and_cv_means_the_folds(labeled):
    folds = ev.fold_assignment(labeled, 5).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 1 and sum(sizes) == 120
    per_fold = ev.fold_metrics(LogLogBaseline(), labeled, 5).collect()
    cv = ev.cross_validate(LogLogBaseline(), labeled, 5).first()
    rmses = [r["log_rmse"] for r in per_fold]
    assert cv["cv_log_rmse"] == pytest.approx(sum(rmses) / 5)
    assert cv["cv_log_rmse_std"] == pytest.approx(statistics.pstdev(rmses))


def test_folds_with_large_models_are_fitted_one_after_another(labeled):
    events = []

    class Large(MedianBaseline):
        driver_bytes = 2**60

        def fit(self, train):
            events.append("fit")
            return super().fit(train)

    def keep(rows):
        events.append("keep")
        return materialize(rows)

    got = ev.fold_predictions(Large(), labeled, folds=3, keep=keep)
    # Each fold's predictions are stored before the next model is fitted.
    assert events == ["keep", *["fit", "keep"] * 3]
    assert got.count() == labeled.count()


def test_only_forests_wait_for_the_memory_of_the_driver():
    assert [ev.fits_at_once(mdl.random_forest(), heap << 20) for heap in (750, 2048, 8192)] == [1, 2, 5]
    assert ev.fits_at_once(mdl.ridge(), 750 << 20) == 5


def test_permutation_importance_is_zero_for_unused_columns(labeled):
    # The log-log baseline reads only early views; shuffling anything else changes nothing.
    fitted = LogLogBaseline().fit(labeled)
    got = {r["feature"]: r for r in
           ev.permutation_importance(fitted, labeled, ["genres", "likes_1_10", "free_views_1_10"], repeats=3).collect()}
    for unused in ("genres", "likes_1_10"):
        assert got[unused]["importance_mean"] == pytest.approx(0.0, abs=1e-12)
        assert got[unused]["importance_std"] == pytest.approx(0.0, abs=1e-12)
    assert got["free_views_1_10"]["importance_mean"] > 0


def test_approx_support_bounds_are_near_the_exact_ranks(labeled):
    from serialcast.operators.support import approx_support_bounds, support_bounds

    views = sorted(r[0] for r in labeled.select("free_views_1_10").collect())
    approx = approx_support_bounds(labeled, "free_views_1_10").first()
    exact = support_bounds(labeled, "free_views_1_10").first()
    for q, a, e in ((0.05, approx["lower"], exact["lower"]), (0.95, approx["upper"], exact["upper"])):
        rank = views.index(a)
        assert abs(rank - q * (len(views) - 1)) <= 1.5
        assert abs(a - e) <= max(views[min(rank + 1, len(views) - 1)] - views[max(rank - 1, 0)], 1)
