"""Splitting, scoring and comparing regressors of purchases per paid episode.

Everything here is a DataFrame job over per-novel rows. Row orders that must be
pseudo-random but reproducible come from ``md5(seed:novel_id)``, which does not
depend on partitioning. Positions over a whole table come from range-partitioned
running counts (:mod:`serialcast.operators.ranking`), never from a window
without a partition key.
"""

from __future__ import annotations

import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialcast.constants import (
    DEFAULT_FOLDS,
    DEFAULT_N,
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    TARGET,
)
from serialcast.operators.ranking import exact_quantiles, global_row_number, pick_quantiles, running_counts
from serialcast.operators.support import support_band, support_bounds

METRICS = ["log_rmse", "log_r2", "mae", "mdape", "spearman"]


def seeded_order(seed: int, *parts) -> F.Column:
    """A reproducible pseudo-random sort key of a row."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *parts, F.col("novel_id")))


# ---------------------------------------------------------------- metrics


def _percentage_error(prediction: str, target: str) -> F.Column:
    return F.try_divide(F.abs(F.col(prediction) - F.col(target)), F.col(target)) * 100


def regression_metrics(
    pairs: DataFrame, y: str = "y", p: str = "p", clip: bool = True, group: list[str] | None = None
) -> DataFrame:
    """``log_rmse, log_r2, mae, mdape, spearman`` of (target, prediction) pairs, one row per group.

    Predictions are clipped below at 0 first (unless ``clip`` is off). R-squared
    is NULL for a constant target; Spearman, the correlation of average ranks,
    is NULL for a constant side. Nothing raises on constant inputs.

    Errors, predictions and targets of all groups share one running count, which gives
    both the median and the ranks.
    """
    group = group or []
    yv = F.col(y).cast("double")
    pv = F.greatest(F.col(p).cast("double"), F.lit(0.0)) if clip else F.col(p).cast("double")
    base = pairs.select(*group, "novel_id", yv.alias("_y"), pv.alias("_p"))
    ly, lp = F.log1p(F.col("_y")), F.log1p(F.col("_p"))
    moments = base.groupBy(*group).agg(
        F.sqrt(F.avg((ly - lp) ** 2)).alias("log_rmse"),
        F.sum((ly - lp) ** 2).alias("_ssr"),
        (F.var_pop(ly) * F.count("*")).alias("_sst"),
        F.avg(F.abs(F.col("_p") - F.col("_y"))).alias("mae"),
    )
    measures = {"error": _percentage_error("_p", "_y"), "_p": F.col("_p"), "_y": F.col("_y")}
    pairs_of = [F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()]
    running = running_counts(base.select(*group, F.inline(F.array(*pairs_of))), "value", [*group, "measure"])
    median = pick_quantiles(running.where("measure = 'error'"), "value", [0.5], group)
    ranked = base
    for side in ("_p", "_y"):
        rank = (F.col("_cum") - (F.col("_c") - 1) / 2.0).alias(f"_r{side}")
        ranks = running.where(F.col("measure") == side).select(*group, F.col("value").alias(side), rank)
        ranked = ranked.join(ranks, [*group, side])
    spread = F.stddev_pop("_r_p") * F.stddev_pop("_r_y")
    corr = ranked.groupBy(*group).agg(F.when(spread > 0, F.covar_pop("_r_p", "_r_y") / spread).alias("spearman"))
    joined = moments.join(median, group, "left").join(corr, group, "left") if group else moments.crossJoin(median).crossJoin(corr)
    return joined.select(
        *group,
        F.col("log_rmse").cast("double"),
        F.when(F.col("_sst") > 0, 1 - F.col("_ssr") / F.col("_sst")).cast("double").alias("log_r2"),
        F.col("mae").cast("double"),
        F.col("quantiles")[0].alias("mdape"),
        "spearman",
    )


def r2_original(pairs: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """One row ``r2``: 1 - SSres / SStot of prediction against target in the original scale."""
    yv, pv = F.col(y).cast("double"), F.col(p).cast("double")
    return pairs.agg(
        F.when(F.var_pop(yv) > 0, 1 - F.sum((yv - pv) ** 2) / (F.var_pop(yv) * F.count("*"))).alias("r2")
    )


# ---------------------------------------------------------------- stratified split


def stratified_split(
    labeled: DataFrame, seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE, target: str = TARGET
) -> DataFrame:
    """``novel_id, stratum, is_test``: seeded split with ceil(share * n) test rows, stratified by target decile.

    Strata are the intervals between distinct exact deciles, closed on the
    right (the lowest also holds the minimum). Each stratum gets the floor or
    ceiling of its proportional test share (largest remainders first); within a
    stratum the test rows are the first in seeded order.
    """
    y = F.col(target).cast("double")
    deciles = exact_quantiles(labeled, target, [i / 10 for i in range(11)]).first()["quantiles"]
    edges = sorted({float(e) for e in deciles if e is not None})
    inner = edges[1:-1]
    stratum = F.lit(1)
    for e in inner:
        stratum = stratum + (y > F.lit(e)).cast("int")
    tagged = labeled.select("novel_id", stratum.cast("long").alias("stratum"), seeded_order(seed).alias("_o"))
    sizes = {r["stratum"]: r["c"] for r in tagged.groupBy("stratum").agg(F.count("*").alias("c")).collect()}
    n = sum(sizes.values())
    total = math.ceil(test_share * n)
    quotas = {s: total * c / n for s, c in sizes.items()} if n else {}
    alloc = {s: int(math.floor(q)) for s, q in quotas.items()}
    left = total - sum(alloc.values())
    for s in sorted(quotas, key=lambda s: (-(quotas[s] - alloc[s]), s))[:left]:
        alloc[s] += 1
    # One row per stratum (at most ten): a bounded table.
    spark = labeled.sparkSession
    starts, acc = [], 0
    for s in sorted(sizes):
        starts.append((int(s), acc, int(alloc[s])))
        acc += sizes[s]
    plan = spark.createDataFrame(starts, "stratum long, _start long, _test long")
    ranked = global_row_number(tagged, ["stratum", "_o", "novel_id"], "_pos")
    return ranked.join(F.broadcast(plan), "stratum").select(
        "novel_id", "stratum", (F.col("_pos") - F.col("_start") <= F.col("_test")).alias("is_test")
    )


def split_frames(labeled: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training part, holdout part) of the labeled rows under a split."""
    tagged = labeled.join(split.select("novel_id", "is_test"), "novel_id")
    return tagged.where(~F.col("is_test")).drop("is_test"), tagged.where(F.col("is_test")).drop("is_test")


# ---------------------------------------------------------------- cross-validation

# Independent fits submitted at once. Each fit of a small training set leaves
# most of the cluster idle, so a few run side by side, as MLlib's
# CrossValidator does with its ``parallelism`` setting. All folds fit at once,
# unless the driver's memory holds fewer models of that kind.
DEFAULT_PARALLELISM = DEFAULT_FOLDS


def parallel_map(fn, items, parallelism: int = DEFAULT_PARALLELISM) -> list:
    """``[fn(x) for x in items]`` with up to ``parallelism`` Spark jobs submitted at once; order kept."""
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


def fits_at_once(estimator, heap: int, parallelism: int = DEFAULT_PARALLELISM) -> int:
    """How many fits of ``estimator`` the driver's ``heap`` (bytes) holds side by side: one at least, ``parallelism`` at most."""
    needed = getattr(estimator, "driver_bytes", 0)
    return max(1, min(parallelism, heap // needed)) if needed else parallelism


def fold_assignment(rows: DataFrame, folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``novel_id, fold``: a seeded shuffle dealt round-robin, so fold sizes differ by at most one."""
    ordered = global_row_number(rows.select("novel_id", seeded_order(seed, F.lit("fold")).alias("_o")), ["_o", "novel_id"], "_pos")
    return ordered.select("novel_id", ((F.col("_pos") - 1) % folds).cast("int").alias("fold"))


def scored_pairs(model, holdout: DataFrame, target: str = TARGET) -> DataFrame:
    """``novel_id, y, p`` of a fitted model over rows with a target."""
    return model.transform(holdout).select("novel_id", F.col(target).alias("y"), F.col("prediction").alias("p"))


def fold_predictions(
    estimator,
    rows: DataFrame,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    keep=None,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """``novel_id, y, p, fold``: each row predicted by the estimator fitted on the other folds.

    Predictions are kept fold by fold, so that a fold's model leaves the driver's memory
    before the next one is fitted.
    """
    keep = keep or (lambda df: df)
    heap = rows.sparkSession.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()
    assigned = keep(rows.join(fold_assignment(rows, folds, seed), "novel_id"))

    def one_fold(k: int) -> DataFrame:
        train = assigned.where(F.col("fold") != k).drop("fold")
        test = assigned.where(F.col("fold") == k).drop("fold")
        return keep(scored_pairs(estimator.fit(train), test).withColumn("fold", F.lit(k)))

    parts = parallel_map(one_fold, range(folds), fits_at_once(estimator, heap, parallelism))
    return reduce(DataFrame.unionByName, parts)


def fold_metrics(estimator, rows: DataFrame, *args, **options) -> DataFrame:
    """Per fold: the metrics of :func:`fold_predictions` (preprocessing refitted)."""
    return regression_metrics(fold_predictions(estimator, rows, *args, **options), group=["fold"])


def cross_validate(
    estimator,
    rows: DataFrame,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    keep=None,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """One row: ``cv_`` means of the fold metrics (NULL if any fold's is NULL) and the population deviation of log RMSE."""
    per_fold = fold_metrics(estimator, rows, folds, seed, keep, parallelism)
    means = [
        F.when(F.count_if(F.col(m).isNull()) > 0, F.lit(None)).otherwise(F.avg(m)).cast("double").alias(f"cv_{m}")
        for m in METRICS
    ]
    return per_fold.agg(*means, F.stddev_pop("log_rmse").cast("double").alias("cv_log_rmse_std"))


# ---------------------------------------------------------------- error by band and importance


def error_by_band(model, train: DataFrame, holdout: DataFrame, n: int = DEFAULT_N, target: str = TARGET) -> DataFrame:
    """Per support band of the holdout (bounds from the training part): rows and unclipped MdAPE."""
    views = f"free_views_1_{n}"
    bounds = support_bounds(train, views)
    scored = model.transform(holdout).select(views, F.col(target).cast("double").alias("_y"), F.col("prediction").alias("_p"))
    banded = support_band(scored, bounds, views)
    errors = banded.select("support_band", _percentage_error("_p", "_y").alias("_e"))
    return (
        errors.groupBy("support_band")
        .agg(F.count("*").cast("long").alias("rows"))
        .join(exact_quantiles(errors, "_e", [0.5], ["support_band"]), "support_band", "left")
        .select("support_band", "rows", F.col("quantiles")[0].alias("mdape"))
    )


def permutation_importance(
    model,
    holdout: DataFrame,
    columns: list[str],
    repeats: int = 5,
    seed: int = DEFAULT_SEED,
    target: str = TARGET,
) -> DataFrame:
    """Per input column: mean and population deviation, over seeded shuffles, of the fall in R-squared.

    A shuffle moves one column's values among the holdout rows: rows ranked by
    novel id receive the value of the row at the same rank in a seeded order.
    All shuffles are ranked at once and scored by one ``transform``.
    """
    base_r2 = r2_original(scored_pairs(model, holdout, target)).first()["r2"]
    shuffles = [("", 0, F.col("novel_id"))]
    shuffles += [(c, r, seeded_order(seed, F.lit(c), F.lit(r))) for c in columns for r in range(repeats)]
    orders = [F.struct(F.lit(c).alias("_feature"), F.lit(r).alias("_repeat"), o.alias("_o")) for c, r, o in shuffles]
    each = holdout.select("novel_id", F.inline(F.array(*orders)))
    rows = holdout.count()
    ranked = global_row_number(each, ["_feature", "_repeat", "_o", "novel_id"], "_slot")
    # Every shuffle has all rows, so its slots follow from the overall position.
    ranked = ranked.select("novel_id", "_feature", "_repeat", ((F.col("_slot") - 1) % max(rows, 1)).alias("_slot"))
    donors = ranked.where("_feature <> ''").select(F.col("novel_id").alias("_donor"), "_feature", "_repeat", "_slot")
    values = holdout.select(F.col("novel_id").alias("_donor"), F.struct(*columns).alias("_given"))
    moved = ranked.where("_feature = ''").select("novel_id", "_slot").join(donors, "_slot").join(values, "_donor")
    allv = holdout.join(moved, "novel_id").withColumns(
        {c: F.when(F.col("_feature") == c, F.col(f"_given.{c}")).otherwise(F.col(c)) for c in columns}
    )
    scored = model.transform(allv).select("_feature", "_repeat", F.col(target).cast("double").alias("y"), F.col("prediction").alias("p"))
    per = scored.groupBy("_feature", "_repeat").agg(
        F.when(F.var_pop("y") > 0, 1 - F.sum((F.col("y") - F.col("p")) ** 2) / (F.var_pop("y") * F.count("*"))).alias("r2")
    )
    drop = F.lit(base_r2).cast("double") - F.col("r2")
    return per.groupBy(F.col("_feature").alias("feature")).agg(
        F.avg(drop).cast("double").alias("importance_mean"), F.stddev_pop(drop).cast("double").alias("importance_std")
    )


# ---------------------------------------------------------------- feature windows


def compare_windows(free_rows: dict[int, int], labeled: dict[int, DataFrame], make_estimator, keep=None) -> DataFrame:
    """One row per window n: rows it can score and learn from, and errors on one common holdout.

    The holdout is that of the largest window, whose serials all windows cover. Each
    model learns from all other labeled rows of its own window.
    """
    keep = keep or (lambda df: df)
    split = keep(stratified_split(labeled[max(labeled)]))
    held = split.where("is_test").select("novel_id")
    out = None
    for n, rows in labeled.items():
        fitted = make_estimator(n=n).fit(rows.join(held, "novel_id", "left_anti"))
        pairs = keep(scored_pairs(fitted, rows.join(held, "novel_id")))
        p, y = F.greatest(F.col("p"), F.lit(0.0)), F.col("y")

        def share(inside: F.Column, name: str) -> F.Column:
            return (F.count_if(inside) / F.count("*") * 100).alias(name)

        close = pairs.agg(
            F.count("*").alias("holdout_rows"),
            share(F.abs(p - y) <= 0.25 * y, "within_25_pct"),
            share((p >= y / 2) & (p <= 2 * y), "within_2x_pct"),
            share((p >= y / 5) & (p <= 5 * y), "within_5x_pct"),
        )
        row = regression_metrics(pairs).crossJoin(close).select(
            F.lit(n).cast("long").alias("n"), F.lit(free_rows[n]).cast("long").alias("free_rows"),
            F.lit(rows.count()).cast("long").alias("labeled_rows"), "holdout_rows", "log_rmse", "mdape", "spearman",
            "within_25_pct", "within_2x_pct", "within_5x_pct",
        )
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- model selection


@dataclass
class Selection:
    """Outcome of comparing models: the leaderboard, the chosen candidate and its refit."""

    leaderboard: DataFrame
    selected: str
    refit: object
    train_rows: int
    trained_at: float
    metrics: dict = field(default_factory=dict)


def select_model(
    labeled: DataFrame,
    baselines: list,
    candidates: list,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    keep=None,
    parallelism: int = DEFAULT_PARALLELISM,
) -> Selection:
    """Scores baselines and candidates on one holdout; picks the lowest cross-validated log RMSE.

    Cross-validation runs on the training part only; ties go to the first listed
    candidate. The chosen candidate is refitted on all labeled rows.
    """
    keep = keep or (lambda df: df)
    split = keep(stratified_split(labeled, seed))
    train, holdout = split_frames(labeled, split)
    train, holdout = keep(train), keep(holdout)
    models = [*baselines, *candidates]
    pairs = parallel_map(
        lambda m: scored_pairs(m.fit(train), holdout).withColumn("model", F.lit(m.name)), models, parallelism
    )
    scores = regression_metrics(keep(reduce(DataFrame.unionByName, pairs)), group=["model"])
    held = {row["model"]: row.asDict() for row in scores.collect()}

    def evaluate(c):
        cv = cross_validate(c, train, folds, seed, keep, parallelism).first().asDict()
        return (c.name, held[c.name], cv["cv_log_rmse"], cv["cv_log_rmse_std"], True)

    rows = [(b.name, held[b.name], None, None, False) for b in baselines]
    rows.extend(parallel_map(evaluate, candidates, parallelism))
    cands = [r for r in rows if r[4]]
    best = min(
        range(len(cands)),
        key=lambda i: (math.inf if cands[i][2] is None or math.isnan(cands[i][2]) else cands[i][2], i),
    )
    chosen = cands[best][0]
    ref = next((r for r in rows if r[0] == "loglog_baseline"), None)
    ref_rmse = ref[1]["log_rmse"] if ref else None
    table = []
    for name, m, cvr, cvs, _ in rows:
        gain = None
        if ref_rmse not in (None, 0) and m["log_rmse"] is not None:
            gain = (ref_rmse - m["log_rmse"]) / ref_rmse * 100
        table.append((name, *[m[k] for k in METRICS], cvr, cvs, name == chosen, gain))
    schema = (
        "model string, log_rmse double, log_r2 double, mae double, mdape double, spearman double, "
        "cv_log_rmse double, cv_log_rmse_std double, selected boolean, gain_pct double"
    )
    board = labeled.sparkSession.createDataFrame(table, schema)
    estimator = next(c for c in candidates if c.name == chosen)
    refit = estimator.fit(labeled)
    metrics = {r[0]: dict(zip(METRICS, r[1:6])) for r in table}
    return Selection(board, chosen, refit, labeled.count(), time.time(), metrics)

