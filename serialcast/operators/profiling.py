"""Profiles of the paid sample and the model datasets.

Each report is one aggregate (or a handful of one-row aggregates cross-joined)
over per-novel tables. Quantiles are exact and linearly interpolated, picked from
distributed running counts, unless the name says approximate
(``percentile_approx``, a mergeable sketch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialcast.constants import TARGET
from serialcast.functions.text import genre_tokens_keep_empty
from serialcast.operators.ranking import exact_quantiles

PROFILE_QUANTILES = (0.0, 0.10, 0.25, 0.50, 0.75, 0.90, 1.0)
PROFILE_NAMES = ("q00", "q10", "q25", "q50", "q75", "q90", "q100")


def _long_format(df: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
    """One row per (row, measure) with columns ``measure, value`` (double)."""
    pairs = [F.struct(F.lit(name).alias("measure"), col.cast("double").alias("value")) for name, col in measures.items()]
    return df.select(F.inline(F.array(*pairs)))


def _with_quantiles(agg: DataFrame, long: DataFrame, probabilities: tuple[float, ...], key: str = "measure") -> DataFrame:
    """``agg`` (one row per ``key``) with ``_q``, the exact quantiles of ``value``."""
    found = exact_quantiles(long, "value", list(probabilities), [key])
    return agg.join(found.withColumnRenamed("quantiles", "_q"), key, "left")


def quantile_profile(df: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
    """Per measure: non-NULL count, mean and exact quantiles at 0, 10, 25, 50, 75, 90 and 100%."""
    long = _long_format(df, measures)
    agg = long.groupBy("measure").agg(F.count("value").cast("long").alias("n"), F.avg("value").alias("mean"))
    return _with_quantiles(agg, long, PROFILE_QUANTILES).select(
        "measure", "n", "mean", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(PROFILE_NAMES)]
    )


def approx_quantile_profile(df: DataFrame, measures: dict[str, F.Column], accuracy: int = 100000) -> DataFrame:
    """Per measure: exact non-NULL count and sketch quantiles at 10, 25, 50, 75 and 90%."""
    long = _long_format(df, measures)
    probs = [0.10, 0.25, 0.50, 0.75, 0.90]
    agg = long.groupBy("measure").agg(
        F.count("value").cast("long").alias("n"), F.percentile_approx("value", probs, accuracy).alias("_q")
    )
    names = ["q10", "q25", "q50", "q75", "q90"]
    return agg.select("measure", "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def contiguity_report(profile: DataFrame, first_k: int = 10) -> DataFrame:
    """One row over a contiguity profile: novels, all-free novels, violations, free episodes a cut loses."""
    lost = F.col("free_episodes") - F.col("leading_free_episodes")
    totals = profile.agg(
        F.count("*").cast("long").alias("novels"),
        F.count_if(F.col("first_paid_index").isNull()).cast("long").alias("all_free"),
        F.count_if(F.col("contiguity_violated")).cast("long").alias("violations"),
        F.coalesce(F.sum(lost), F.lit(0)).cast("long").alias("lost_free_sum"),
        F.coalesce(F.max(lost), F.lit(0)).cast("long").alias("lost_free_max"),
    )
    # At most first_k ids are gathered, in ascending text order.
    first = (
        profile.where(F.col("contiguity_violated"))
        .select("novel_id")
        .orderBy("novel_id")
        .limit(int(first_k))
        .agg(F.sort_array(F.collect_list("novel_id")).alias("first_violators"))
    )
    return totals.crossJoin(first)


def n_coverage(profile: DataFrame, windows: tuple[int, ...] = (10, 20, 30, 50)) -> DataFrame:
    """Per window N: share of novels with at least N free episodes (all free ones, not only leading)."""
    shares = profile.agg(
        *[F.avg((F.col("free_episodes") >= n).cast("double")).alias(f"_s{n}") for n in windows]
    )
    return shares.select(
        F.inline(F.array(*[F.struct(F.lit(n).cast("long").alias("n"), F.col(f"_s{n}").alias("share")) for n in windows]))
    )


def target_validity(stats: DataFrame) -> DataFrame:
    """Purchases and rentals (NULL as 0): rows, positive rows and share, mean and quantiles."""
    measures = {
        "purchased_count": F.coalesce(F.col("purchased_count"), F.lit(0)),
        "rented_count": F.coalesce(F.col("rented_count"), F.lit(0)),
    }
    long = _long_format(stats, measures)
    agg = long.groupBy("measure").agg(
        F.count("*").cast("long").alias("rows"),
        F.count_if(F.col("value") > 0).cast("long").alias("positive"),
        F.avg("value").alias("mean"),
    )
    return _with_quantiles(agg, long, PROFILE_QUANTILES).select(
        "measure",
        "rows",
        "positive",
        (F.col("positive") / F.col("rows")).cast("double").alias("positive_share"),
        "mean",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(PROFILE_NAMES)],
    )


def describe_measure(df: DataFrame, column: str = TARGET) -> DataFrame:
    """Count, mean, sample deviation, extremes, exact quantiles and max over median."""
    v = F.col(column).cast("double")
    probs = [0.05, 0.25, 0.50, 0.75, 0.95]
    agg = df.agg(
        F.count(v).cast("long").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ).crossJoin(exact_quantiles(df, column, probs).withColumnRenamed("quantiles", "_q"))
    names = ["q05", "q25", "q50", "q75", "q95"]
    return agg.select(
        "n",
        "mean",
        "std",
        "min",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
        "max",
        F.try_divide(F.col("max"), F.col("_q")[2]).alias("max_over_median"),
    )


def histogram(series: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width bins of each series (columns ``series, value``), empty bins included.

    Each series spans its own minimum to maximum (widened by 0.5 each way when
    they are equal); bin b covers [lo + (b-1)w, lo + bw), the last also holding
    the maximum. Density is count / (values * width).
    """
    vals = series.where(F.col("value").isNotNull() & ~F.isnan("value"))
    ranges = vals.groupBy("series").agg(
        F.min("value").alias("_min"), F.max("value").alias("_max"), F.count("*").alias("_n")
    )
    ranges = ranges.select(
        "series",
        "_n",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # One row per series: a table bounded by the number of series.
    r = F.broadcast(ranges)
    raw_bin = F.least(F.greatest(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")) + 1, F.lit(1)), F.lit(bins))
    fixed = (
        F.when((raw_bin > 1) & (F.col("value") < F.col("_lo") + (raw_bin - 1) * F.col("_w")), raw_bin - 1)
        .when((raw_bin < bins) & (F.col("value") >= F.col("_lo") + raw_bin * F.col("_w")), raw_bin + 1)
        .otherwise(raw_bin)
    )
    counts = vals.join(r, "series").select("series", fixed.cast("long").alias("bin")).groupBy("series", "bin").agg(
        F.count("*").alias("count")
    )
    grid = ranges.select("series", "_lo", "_w", "_n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.withColumn("bin", F.col("bin").cast("long"))
    out = grid.join(counts, ["series", "bin"], "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(
        "series",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        cnt.alias("count"),
        (cnt / (F.col("_n") * F.col("_w"))).cast("double").alias("density"),
    )


def covariate_shift(labeled: DataFrame, free: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: cohort medians, training 5-95% range, percentage of scoring rows in the training range."""
    lab = _long_format(labeled, {f: F.col(f) for f in features}).withColumnRenamed("measure", "feature")
    fre = _long_format(free, {f: F.col(f) for f in features}).withColumnRenamed("measure", "feature")
    train = lab.groupBy("feature").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    train = _with_quantiles(train, lab, (0.5, 0.05, 0.95), "feature").withColumnRenamed("_q", "_p")
    # One row per feature: bounded by the feature count.
    t = F.broadcast(train)
    inside = F.col("value").isNotNull() & (F.col("value") >= F.col("_min")) & (F.col("value") <= F.col("_max"))
    scored = fre.join(t.select("feature", "_min", "_max"), "feature").groupBy("feature").agg(
        (F.count_if(inside) / F.count("*") * 100).alias("pct_within"),
    )
    scored = _with_quantiles(scored, fre, (0.5,), "feature")
    return train.join(scored, "feature").select(
        "feature",
        F.col("_p")[0].alias("median_labeled"),
        F.col("_q")[0].alias("median_free"),
        F.col("_p")[1].alias("train_p05"),
        F.col("_p")[2].alias("train_p95"),
        F.col("pct_within").cast("double"),
    )


def genre_target_medians(labeled: DataFrame, min_rows: int = 30, target: str = TARGET) -> DataFrame:
    """Median target per genre token (empty tokens kept, repeats counted) with enough rows."""
    tokens = labeled.where(F.col("genres").isNotNull()).select(
        F.explode(genre_tokens_keep_empty("genres")).alias("token"), F.col(target).cast("double").alias("value")
    )
    agg = tokens.groupBy("token").agg(F.count("*").cast("long").alias("rows")).where(F.col("rows") >= int(min_rows))
    return _with_quantiles(agg, tokens, (0.5,), "token").select(
        "token", "rows", F.col("_q")[0].alias("median_target")
    ).orderBy(F.col("median_target").desc(), "token")


def entry_count_mismatch(profile: DataFrame, first_stats: DataFrame) -> DataFrame:
    """Over novels in both: how many, and how many whose entry count differs (NULL differs)."""
    both = profile.select("novel_id", "total_episodes").join(first_stats.select("novel_id", "entry_count"), "novel_id")
    return both.agg(
        F.count("*").cast("long").alias("compared"),
        F.count_if(~F.col("entry_count").eqNullSafe(F.col("total_episodes"))).cast("long").alias("mismatched"),
    )
