"""Candidates for new model features, tags among them: how common they are, and what they tell beyond early views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialcast.constants import DEFAULT_N, TARGET
from serialcast.functions.text import tokenize_genres
from serialcast.operators.ranking import average_ranks, exact_quantiles
from serialcast.operators.sequences import NOVEL_KEY, SEQUENCE_COLUMNS, dedupe_episodes, rank_leading_free
from serialcast.plans.baselines import LogLogBaseline
from serialcast.plans.datasets import CohortInputs

CANDIDATES = ["like_rate", "comment_rate", "view_slope", "days_between"]


def episode_trends(inputs: CohortInputs, n: int = DEFAULT_N) -> DataFrame:
    """Per novel, over ranks 1 to ``n`` of its leading free run: ``view_slope`` and ``days_between``.

    The slope is that of ln(1 + views) on the rank, by least squares over ranks with
    known views (NULL with fewer than two); the days are those from one episode to the next.
    """
    columns = inputs.episodes.select(*SEQUENCE_COLUMNS, "published_at")
    ranked = rank_leading_free(dedupe_episodes(columns), max_rank=n)
    known = F.when(F.col("view_count") >= 0, F.log1p(F.col("view_count")))
    rank = F.col("episode_rank")

    def published(at: int):
        return F.max(F.when(rank == at, F.col("published_at")))

    micros = F.timestamp_diff("MICROSECOND", published(1), published(n))
    return ranked.groupBy(*NOVEL_KEY).agg(
        F.when(F.count(known) >= 2, F.regr_slope(known, rank.cast("double"))).alias("view_slope"),
        (micros / 86_400_000_000 / (n - 1)).alias("days_between"),
    ).drop("run_id")


def with_candidates(dataset: DataFrame, trends: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """A model dataset with the candidate features added."""
    views = F.when(F.col(f"free_views_1_{n}") > 0, F.col(f"free_views_1_{n}"))
    return dataset.join(trends, "novel_id", "left").withColumns(
        {"like_rate": F.col(f"likes_1_{n}") / views, "comment_rate": F.col(f"comments_1_{n}") / views}
    )


def rank_correlations(rows: DataFrame, group: str, value: str, others: list[str]) -> DataFrame:
    """Spearman correlation of ``value`` with each of ``others`` per group, over rows where both are known.

    Tied values share their mean rank. NULL when either side is constant.
    """
    out = None
    for other in others:
        known = rows.where(F.col(value).isNotNull() & F.col(other).isNotNull()).select(group, value, other)
        ranked = average_ranks(average_ranks(known, value, "_a", [group]), other, "_b", [group])
        spread = F.stddev_pop("_a") * F.stddev_pop("_b")
        found = ranked.groupBy(group).agg(F.when(spread > 0, F.covar_pop("_a", "_b") / spread).alias(f"spearman_{other}"))
        out = found if out is None else out.join(found, group, "full")
    return out


def baseline_residual(labeled: DataFrame, n: int = DEFAULT_N) -> Column:
    """What the one-feature baseline, fitted on these rows, leaves of ln(1 + target)."""
    baseline = LogLogBaseline(n)
    line = baseline.fit(labeled).values()
    fitted = F.lit(line["_intercept"]) + F.lit(line["_slope"]) * baseline.log_views()
    return F.log1p(F.col(TARGET).cast("double")) - fitted


def candidate_features(free: DataFrame, labeled: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """One row per candidate: share of rows where it is known, and its correlation with target and residual.

    The residual is what the one-feature baseline leaves of ln(1 + target).
    """

    def long(df: DataFrame, *more) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in CANDIDATES]
        return df.select(*more, F.inline(F.array(*pairs)))

    def known(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("feature").agg((F.count("value") / F.count("*") * 100).alias(name))

    target = F.col(TARGET).cast("double")
    learned = long(labeled, target.alias("target"), baseline_residual(labeled, n).alias("residual"))
    every = labeled.sparkSession.createDataFrame([(c,) for c in CANDIDATES], "feature string")
    return (
        every.join(known(long(free), "known_free_pct"), "feature", "left")
        .join(known(learned, "known_labeled_pct"), "feature", "left")
        .join(rank_correlations(learned, "feature", "value", ["target", "residual"]), "feature", "left")
    )


def with_tags(dataset: DataFrame, inputs: CohortInputs) -> DataFrame:
    """One row per serial of a model dataset and tag ``token``, the empty one if it has none."""
    tokens = F.array_distinct(tokenize_genres("tags"))
    tokens = F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit("")))
    return dataset.join(inputs.first_novels_with("tags").select("novel_id", tokens.alias("_tags")), "novel_id").select(
        *dataset.columns, F.explode("_tags").alias("token")
    )


def tag_screening(free: DataFrame, free_in: CohortInputs, labeled: DataFrame, paid_in: CohortInputs, n: int = DEFAULT_N) -> DataFrame:
    """Per tag: serials that have it in both datasets, their median target, and the gap in residuals.

    The gap is the mean baseline residual of labeled serials with the tag minus that of
    those without it, which comes from the totals of all.
    """
    rows = labeled.select("novel_id", F.col(TARGET).cast("double").alias("target"), baseline_residual(labeled, n).alias("residual"))
    total = rows.agg(F.count("*"), F.coalesce(F.sum("residual"), F.lit(0.0))).first()
    all_free = free.count()
    tagged = with_tags(rows, paid_in)
    learned = tagged.groupBy("token").agg(F.count("*").alias("labeled_rows"), F.sum("residual").alias("_sum"))
    median = exact_quantiles(tagged, "target", [0.5], ["token"]).select("token", F.col("quantiles")[0].alias("median_target"))
    common = with_tags(free.select("novel_id"), free_in).groupBy("token").agg(F.count("*").alias("free_rows"))
    found = common.join(learned.join(median, "token", "left"), "token", "full").fillna(0, ["free_rows", "labeled_rows"])
    others = F.lit(total[0]) - F.col("labeled_rows")
    gap = F.col("_sum") / F.col("labeled_rows") - (F.lit(total[1]) - F.col("_sum")) / others
    return found.select(
        "token", "free_rows", "labeled_rows",
        F.coalesce(F.try_divide(F.col("free_rows") * 100.0, F.lit(all_free)), F.lit(0.0)).alias("free_pct"),
        F.coalesce(F.try_divide(F.col("labeled_rows") * 100.0, F.lit(total[0])), F.lit(0.0)).alias("labeled_pct"),
        "median_target", F.when((F.col("labeled_rows") > 0) & (others > 0), gap).alias("residual_gap"),
    )
