"""Model datasets: one row per novel with early-episode features (and the label).

* The *free* dataset scores the newest free run: every free serial with at
  least ``n`` leading free episodes.
* The *labeled* dataset trains the model on the newest paid run: finished paid
  serials, episodes cut at the first paid one, joined to purchases per paid
  episode from the newest finished-serial statistics snapshot.

Both are one lazy plan per cohort; runs are resolved to literals first so the
scans prune to one run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialcast.constants import (
    DEFAULT_N,
    FREE_COHORT,
    PAID_COHORT,
    PAID_SECTION,
    TARGET,
    dataset_columns,
)
from serialcast.operators.ranking import exact_quantiles
from serialcast.operators.sequences import (
    NOVEL_KEY,
    dedupe_keep_first,
    dedupe_novels,
    first_n_features,
    truncate_at_first_paid,
)
from serialcast.operators.targets import paid_episode_counts, purchase_target
from serialcast.sources.tables import (
    RawTables,
    cohort_slice,
    newest_run,
    newest_stats_run,
    stats_slice,
)


class EmptyDatasetError(RuntimeError):
    """Raised instead of producing (or storing) a dataset without rows."""


@dataclass
class CohortInputs:
    """Raw rows of one cohort run, plus the statistics snapshot that pairs with it."""

    run_id: str | None
    novels: DataFrame
    episodes: DataFrame
    stats: DataFrame | None = None

    @property
    def first_novels(self) -> DataFrame:
        return dedupe_novels(self.novels)

    def first_novels_with(self, *columns: str) -> DataFrame:
        """Each novel's first novels row, holding only ``columns`` besides the key.

        Projecting before the keep-first aggregate lets the scan read only
        these columns.
        """
        return dedupe_novels(self.novels.select(*NOVEL_KEY, "ingest_seq", *columns))


def free_inputs(tables: RawTables) -> CohortInputs:
    """Novels and episodes of the newest free run."""
    run = newest_run(tables.novels, FREE_COHORT)
    return CohortInputs(
        run, cohort_slice(tables.novels, FREE_COHORT, run), cohort_slice(tables.episodes, FREE_COHORT, run)
    )


def paid_inputs(tables: RawTables) -> CohortInputs:
    """Novels, first-paid-cut episodes and newest finished-serial stats of the newest paid run."""
    run = newest_run(tables.novels, PAID_COHORT)
    stats_run = newest_stats_run(tables.novel_stats, PAID_SECTION)
    episodes = truncate_at_first_paid(cohort_slice(tables.episodes, PAID_COHORT, run))
    return CohortInputs(
        run,
        cohort_slice(tables.novels, PAID_COHORT, run),
        episodes,
        stats_slice(tables.novel_stats, PAID_SECTION, stats_run),
    )


def novel_features(features: DataFrame, novels: DataFrame) -> DataFrame:
    """Attach each novels row's raw genres to the features of the same run and novel.

    Inner join: novels without features drop out, and a novel landed twice in a
    run gives two rows (``novels_seq`` tells them apart).
    """
    return features.join(
        novels.select(*NOVEL_KEY, F.col("ingest_seq").alias("novels_seq"), "genres"), NOVEL_KEY
    )


def project_dataset(df: DataFrame, n: int = DEFAULT_N, with_target: bool = False) -> DataFrame:
    """Exactly the dataset columns, in order."""
    return df.select(*dataset_columns(n, with_target))


def featurize(inputs: CohortInputs, n: int = DEFAULT_N) -> DataFrame:
    """Features of a cohort run joined to genres from each novel's first novels row."""
    feats = first_n_features(inputs.episodes, n)
    return novel_features(feats, inputs.first_novels_with("genres"))


def free_dataset(inputs: CohortInputs, n: int = DEFAULT_N) -> DataFrame:
    """The scoring dataset of a free run."""
    return project_dataset(featurize(inputs, n), n)


def first_stats_rows(stats: DataFrame) -> DataFrame:
    """First statistics row per novel (lowest landing order) of one snapshot."""
    return dedupe_keep_first(stats, ["run_id", "novel_id"])


def labels(inputs: CohortInputs) -> DataFrame:
    """``purchase_target`` over the snapshot's first row per novel."""
    counts = paid_episode_counts(inputs.first_novels_with("chapter_count"), inputs.episodes)
    return purchase_target(first_stats_rows(inputs.stats), counts)


def labeled_dataset(inputs: CohortInputs, n: int = DEFAULT_N) -> DataFrame:
    """The training dataset of a paid run: features inner-joined to the label."""
    target = labels(inputs).where(F.col("kept")).select("novel_id", TARGET)
    return project_dataset(featurize(inputs, n).join(target, "novel_id"), n, with_target=True)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when a dataset is empty; returns it unchanged otherwise."""
    if df.isEmpty():
        raise EmptyDatasetError(f"{what} has no rows")
    return df


def labeled_with_funnel(inputs: CohortInputs, n: int = DEFAULT_N, keep=None) -> tuple[DataFrame, DataFrame]:
    """:func:`labeled_dataset`, and one row with the counts at each step of building it.

    Features, paid-episode counts and the result feed several steps; ``keep`` is
    applied to them (pass a checkpointing function to compute them once).
    """
    keep = keep or (lambda df: df)
    feats = keep(first_n_features(inputs.episodes, n))
    counts = keep(paid_episode_counts(inputs.first_novels_with("chapter_count"), inputs.episodes))
    labels = purchase_target(first_stats_rows(inputs.stats), counts).where(F.col("kept")).select("novel_id", TARGET)
    featured = novel_features(feats, inputs.first_novels_with("genres"))
    final = keep(project_dataset(featured.join(labels, "novel_id"), n, with_target=True))
    kept = F.col("kept")
    # One row each, put side by side.
    steps = [
        inputs.novels.agg(F.count("*").alias("input_novels")),
        feats.agg(F.count("*").alias("eligible")),
        purchase_target(inputs.stats, counts).agg(F.count_if(kept).alias("with_target"), F.count_if(~kept).alias("dropped")),
        exact_quantiles(counts, "paid_episodes", [0.5]).select(F.col("quantiles")[0].alias("median_paid_episodes")),
        final.agg(F.count("*").alias("final"), F.max(TARGET).cast("double").alias("target_max")),
        exact_quantiles(final, TARGET, [0.5]).select(F.col("quantiles")[0].alias("target_median")),
    ]
    row = steps[0]
    for step in steps[1:]:
        row = row.crossJoin(step)
    return final, row.select(
        "input_novels",
        "eligible",
        (F.col("input_novels") - F.col("eligible")).alias("too_short"),
        "with_target",
        "dropped",
        "final",
        "median_paid_episodes",
        "target_median",
        "target_max",
    )


def feature_contract(df: DataFrame, n: int = DEFAULT_N, with_target: bool = True) -> DataFrame:
    """``column_name, problem``: expected names that are missing and present names that are unexpected.

    Both kinds are reported together; an exact match (in any order) gives no row.
    Unexpected names include columns that would leak the outcome or depend on
    the cohort (lifetime counts, tags, status).
    """
    expected = dataset_columns(n, with_target)
    present = df.columns
    rows = [(c, "missing") for c in expected if c not in present]
    rows += [(c, "unexpected") for c in present if c not in expected]
    return df.sparkSession.createDataFrame(rows, "column_name string, problem string")


def assert_feature_contract(df: DataFrame, n: int = DEFAULT_N, with_target: bool = True) -> DataFrame:
    """Returns ``df`` projected to the contract columns; raises naming every missing and unexpected column."""
    expected = dataset_columns(n, with_target)
    missing = [c for c in expected if c not in df.columns]
    unexpected = [c for c in df.columns if c not in expected]
    if missing or unexpected:
        raise ValueError(f"dataset columns differ: missing {missing}, unexpected {unexpected}")
    return df.select(*expected)
