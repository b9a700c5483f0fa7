"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the raw tables as Parquet datasets named after the table
(``novels``, ``episodes``, ``novel_stats``, ``landed_payloads``,
``score_requests``, ``search_queries``, ``snapshot_files``). Jobs that store
results (snapshots, sinks, models) write under a fresh folder beneath the
session's checkpoint directory unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialcast.constants import (
    DEFAULT_N,
    DEFAULT_PRICE,
    FREE_SECTION,
    PAID_COHORT,
    PAID_SECTION,
    SECTION_OF_COHORT,
    PREDICTION,
    TARGET,
)
from serialcast.functions import text as txt
from serialcast.operators import catalog as cat
from serialcast.operators import ingest as ing
from serialcast.operators import profiling as prof
from serialcast.operators import quality as qa
from serialcast.operators import requests as req
from serialcast.operators import sequences as seq
from serialcast.operators import support as sup
from serialcast.operators.ranking import exact_quantiles
from serialcast.operators.targets import paid_episode_counts as _paid_counts
from serialcast.operators.targets import purchase_target as _purchase_target
from serialcast.plans import changes
from serialcast.plans import datasets as ds
from serialcast.plans import evaluation as ev
from serialcast.plans import models as mdl
from serialcast.plans import neighbours, outcomes, refresh, screening
from serialcast.plans import scoring
from serialcast.plans.baselines import LogLogBaseline, MedianBaseline
from serialcast.plans.history import SerialHistory
from serialcast.plans.scoring import rank_predictions as _rank_predictions
from serialcast.plans.scoring import revenue_leaderboard as _leaderboard
from serialcast.plans.scoring import score_dataset
from serialcast.session import configure, materialize, scratch_path, shared_folder
from serialcast.sources.publication import Publication
from serialcast.sources.tables import RawTables, inputs_key
from serialcast.sources import sinks
from serialcast.sources import snapshots as snap
from serialcast.streaming import ingest as stream_ingest
from serialcast.streaming import limited
from serialcast.streaming.ingest import IngestStore


def _tables(spark: SparkSession, data_dir: str) -> RawTables:
    configure(spark)
    return RawTables(spark, data_dir)


def _datasets(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> tuple[DataFrame, DataFrame]:
    t = _tables(spark, data_dir)
    free = materialize(ds.free_dataset(ds.free_inputs(t), n))
    labeled = materialize(ds.labeled_dataset(ds.paid_inputs(t), n))
    return free, labeled


# ---------------------------------------------------------------- sequences


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First landed episode row per (run, novel, order index), all columns."""
    eps = _tables(spark, data_dir).episodes
    return seq.dedupe_episodes(eps)


def leading_free_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each novel's leading free episodes in reading order, ranked from 1, per run."""
    return seq.leading_free_run(_tables(spark, data_dir).episodes)


def first_n_features(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Early-episode engagement and retention features of every (run, novel)."""
    return seq.first_n_features(_tables(spark, data_dir).episodes, n)


def contiguity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, novel): whether all free episodes precede the first non-free one."""
    return seq.contiguity_profile(_tables(spark, data_dir).episodes)


# ---------------------------------------------------------------- targets and datasets


def paid_episode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated paid episodes of every paid-cohort novel and run."""
    t = _tables(spark, data_dir)
    paid = t.novels.where(F.col("cohort") == PAID_COHORT)
    novels = seq.dedupe_novels(paid.select(*seq.NOVEL_KEY, "ingest_seq", "chapter_count"))
    return _paid_counts(novels, t.episodes.where(F.col("cohort") == PAID_COHORT))


def purchase_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label for every row of the newest finished-serial statistics snapshot."""
    inputs = ds.paid_inputs(_tables(spark, data_dir))
    counts = _paid_counts(inputs.first_novels_with("chapter_count"), inputs.episodes)
    return _purchase_target(inputs.stats, counts)


def novel_features(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Features of every (run, novel) joined to each novels row's genres."""
    t = _tables(spark, data_dir)
    joined = ds.novel_features(seq.first_n_features(t.episodes, n), t.novels)
    return joined.select(
        "novels_seq", "run_id", "novel_id", "genres", "leading_free_episodes", *seq.feature_names(n)
    )


def build_free_dataset(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_N, out_dir: str | None = None
) -> DataFrame:
    """The scoring dataset of the newest free run, also stored as a dated snapshot ``free_dataset``."""
    free = ds.free_dataset(ds.free_inputs(_tables(spark, data_dir)), n)
    free = ds.require_rows(materialize(free), "the free dataset")
    snap.write_dated_snapshot(free, f"{out_dir or scratch_path(spark, 'datasets')}/free_dataset")
    return free


def build_labeled_dataset(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_N, out_dir: str | None = None
) -> DataFrame:
    """The training dataset of the newest paid run.

    It is also stored as a dated snapshot ``labeled_dataset``, with the counts of
    each step of the build beside it as ``labeled_funnel``.
    """
    labeled, funnel = ds.labeled_with_funnel(ds.paid_inputs(_tables(spark, data_dir)), n, keep=materialize)
    ds.require_rows(labeled, "the labeled dataset")
    root = out_dir or scratch_path(spark, "datasets")
    snap.write_dated_snapshot(labeled, f"{root}/labeled_dataset")
    snap.write_dated_snapshot(funnel, f"{root}/labeled_funnel")
    return labeled


def dataset_funnel(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Row counts at each step of building the labeled dataset."""
    return ds.labeled_with_funnel(ds.paid_inputs(_tables(spark, data_dir)), n, keep=materialize)[1]


# ---------------------------------------------------------------- support and baselines


def support_bounds(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Exact 5% and 95% quantiles of early views over the labeled dataset."""
    labeled = ds.labeled_dataset(ds.paid_inputs(_tables(spark, data_dir)), n)
    return sup.support_bounds(labeled, f"free_views_1_{n}")


def approx_support_bounds(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Sketch-based support bounds, and how many free rows fall inside them."""
    free, labeled = _datasets(spark, data_dir, n)
    views = f"free_views_1_{n}"
    lower, upper = sup.bound_values(sup.approx_support_bounds(labeled, views))
    inside = F.col(views).isNull() | ((F.col(views) >= lower) & (F.col(views) <= upper))
    return free.agg(F.count_if(inside).cast("long").alias("band_normal_free")).select(
        lower.alias("lower"), upper.alias("upper"), "band_normal_free"
    )


def support_band(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Support band of every free and labeled dataset row."""
    free, labeled = _datasets(spark, data_dir, n)
    views = f"free_views_1_{n}"
    bounds = sup.support_bounds(labeled, views)
    rows = free.select(F.lit("free").alias("dataset"), "novel_id", views).unionByName(
        labeled.select(F.lit("labeled").alias("dataset"), "novel_id", views)
    )
    return sup.support_band(rows, bounds, views).select("dataset", "novel_id", views, "support_band")


def band_distribution(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Count and share of free serials per support band."""
    free, labeled = _datasets(spark, data_dir, n)
    views = f"free_views_1_{n}"
    banded = sup.support_band(free, sup.support_bounds(labeled, views), views)
    return sup.band_distribution(banded)


def median_baseline(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Training-median prediction for every free dataset row."""
    free, labeled = _datasets(spark, data_dir, n)
    return MedianBaseline().fit(labeled).transform(free).select("novel_id", "prediction")


def loglog_baseline(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """One-feature log-log prediction for every free dataset row, with the fitted line."""
    free, labeled = _datasets(spark, data_dir, n)
    model = LogLogBaseline(n)
    fitted = model.fit(labeled)
    line = fitted.values()
    return fitted.transform(free).select(
        "novel_id",
        "prediction",
        F.lit(line["_slope"]).cast("double").alias("slope"),
        F.lit(line["_intercept"]).cast("double").alias("intercept"),
    )


def revenue_leaderboard(
    spark: SparkSession, data_dir: str, price: int = DEFAULT_PRICE, n: int = DEFAULT_N
) -> DataFrame:
    """Every free serial ranked by estimated revenue per paid episode, with its support band.

    Uses the one-feature log-log model fitted on the whole labeled dataset and
    bounds from the same rows.
    """
    free, labeled = _datasets(spark, data_dir, n)
    bounds = sup.support_bounds(labeled, f"free_views_1_{n}")
    scores = score_dataset(LogLogBaseline(n).fit(labeled), free, bounds, n)
    return _leaderboard(scores, price, n)




# ---------------------------------------------------------------- data quality

_ISSUE = ["table_name", "run_id", "check", "column_name", "level", "count"]


def _per_table(spark: SparkSession, data_dir: str, build) -> DataFrame:
    t = _tables(spark, data_dir)
    parts = [build(t.novels, "novels"), build(t.episodes, "episodes"), build(t.novel_stats, "novel_stats")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*_ISSUE)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows per key in every run slice of the three raw tables."""
    return _per_table(
        spark, data_dir, lambda df, name: qa.duplicate_keys(df, name, ["run_id"], qa.SUITES[name]["key"])
    )


def missing_rate(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Columns whose missing share exceeds the threshold, per raw run slice."""
    return _per_table(
        spark, data_dir, lambda df, name: qa.missing_rate(df, name, ["run_id"], qa.SUITES[name]["missing"], threshold)
    )


def negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of negative values in count columns, per raw run slice."""
    return _per_table(
        spark, data_dir, lambda df, name: qa.negative_values(df, name, ["run_id"], qa.SUITES[name]["negative"])
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode rows whose novel is unknown to the same run's novels, per run."""
    t = _tables(spark, data_dir)
    return qa.orphan_rows(t.episodes, t.novels).select(*_ISSUE)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids only in a section's newest stats snapshot, or only in the matching cohort's newest novels run."""
    t = _tables(spark, data_dir)
    out = None
    for cohort, section in SECTION_OF_COHORT.items():
        stats = ds.stats_slice(t.novel_stats, section, ds.newest_stats_run(t.novel_stats, section))
        novels = ds.cohort_slice(t.novels, cohort, ds.newest_run(t.novels, cohort))
        part = qa.key_coverage(stats, novels).select(F.lit(section).alias("section"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def validate_novels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The novels quality suite on every novels run."""
    return qa.validate_novels(_tables(spark, data_dir).novels).select("run_id", *qa.ISSUE_COLUMNS)


def validate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The episodes quality suite on every episodes run, orphans included."""
    t = _tables(spark, data_dir)
    return qa.validate_episodes(t.episodes, t.novels).select("run_id", *qa.ISSUE_COLUMNS)


def validate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics quality suite on every snapshot, with coverage of each section's newest one."""
    t = _tables(spark, data_dir)
    return qa.validate_stats(t.novel_stats, t.novels).select("run_id", "section", *qa.ISSUE_COLUMNS)


def validate_run(spark: SparkSession, data_dir: str, cohort: str = "free") -> DataFrame:
    """Every quality issue of one cohort's newest run and its statistics snapshot."""
    return refresh.run_issues(_tables(spark, data_dir), cohort)[0]


def validate_run_verdict(spark: SparkSession, data_dir: str, cohort: str = "free") -> DataFrame:
    """Pass or fail of one cohort's newest run: fails on any error or when it has no novels."""
    issues, has_novels = refresh.run_issues(_tables(spark, data_dir), cohort)
    return qa.verdict(issues, has_novels)


# ---------------------------------------------------------------- profiles of the paid sample


def _newest_paid_profile(t: RawTables) -> DataFrame:
    eps = t.episodes.where(F.col("cohort") == PAID_COHORT)
    run = eps.agg(F.max("run_id")).first()[0]
    return seq.contiguity_profile(eps.where(F.col("run_id") == F.lit(run)))


def _newest_paid_stats(t: RawTables) -> DataFrame:
    return ds.stats_slice(t.novel_stats, PAID_SECTION, ds.newest_stats_run(t.novel_stats, PAID_SECTION))


def contiguity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-episode contiguity over the newest paid run: all-free novels, violations, free episodes a cut loses."""
    return prof.contiguity_report(_newest_paid_profile(_tables(spark, data_dir)))


def quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free episodes, total episodes and free percentage of the newest paid run, with exact quantiles."""
    p = _newest_paid_profile(_tables(spark, data_dir))
    return prof.quantile_profile(
        p,
        {
            "free_episodes": F.col("free_episodes"),
            "total_episodes": F.col("total_episodes"),
            "free_pct": F.col("free_ratio") * 100,
        },
    )


def n_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the newest paid run's novels with at least N free episodes, N in 10, 20, 30, 50."""
    return prof.n_coverage(_newest_paid_profile(_tables(spark, data_dir)))


def target_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and rentals of the newest finished-serial snapshot: positives and distribution."""
    return prof.target_validity(_newest_paid_stats(_tables(spark, data_dir)))


def entry_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid serials whose listed entry count differs from the episodes collected."""
    t = _tables(spark, data_dir)
    return prof.entry_count_mismatch(_newest_paid_profile(t), ds.first_stats_rows(_newest_paid_stats(t)))


def paid_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row check of the paid sample: contiguity, window coverage, purchases, entry counts."""
    t = _tables(spark, data_dir)
    profile = _newest_paid_profile(t)
    stats = _newest_paid_stats(t)
    report = prof.contiguity_report(profile).drop("first_violators")
    cov = profile.agg(
        *[F.avg((F.col("free_episodes") >= n).cast("double")).alias(f"share_n{n}") for n in (10, 20, 30, 50)]
    )
    purchases = stats.agg(
        F.count_if(F.coalesce(F.col("purchased_count"), F.lit(0)) > 0).cast("long").alias("with_purchases"),
        F.count("*").cast("long").alias("stats_rows"),
    )
    entry = prof.entry_count_mismatch(profile, ds.first_stats_rows(stats)).select(
        F.col("compared").alias("entry_compared"), F.col("mismatched").alias("entry_mismatch")
    )
    return report.crossJoin(cov).crossJoin(purchases).crossJoin(entry)


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of leading-run length and rank-1 views over every (run, novel)."""
    ranked = seq.rank_leading_free(seq.dedupe_episodes(_tables(spark, data_dir).episodes))
    per_novel = ranked.groupBy("run_id", "novel_id").agg(
        F.max("leading_free_episodes").alias("leading_free_episodes"),
        F.max(F.when(F.col("episode_rank") == 1, F.col("view_count"))).alias("views_rank1"),
    )
    return prof.approx_quantile_profile(
        per_novel,
        {"leading_free_episodes": F.col("leading_free_episodes"), "views_rank1": F.col("views_rank1")},
    )


# ---------------------------------------------------------------- profiles of the model datasets


def describe_measure(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Summary of the training target."""
    labeled = ds.labeled_dataset(ds.paid_inputs(_tables(spark, data_dir)), n)
    return prof.describe_measure(labeled)


def _histogram_series(free: DataFrame, labeled: DataFrame, n: int) -> DataFrame:
    views = f"free_views_1_{n}"
    y = F.col(TARGET).cast("double")
    return (
        labeled.select(F.lit("target").alias("series"), y.alias("value"))
        .unionByName(labeled.select(F.lit("log1p_target").alias("series"), F.log1p(y).alias("value")))
        .unionByName(free.select(F.lit("log1p_views_free").alias("series"), F.log1p(F.col(views)).alias("value")))
        .unionByName(
            labeled.select(F.lit("log1p_views_labeled").alias("series"), F.log1p(F.col(views)).alias("value"))
        )
    )


def histogram(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Sixty equal-width bins of the target (raw and log-scaled) and of log-scaled early views per cohort."""
    free, labeled = _datasets(spark, data_dir, n)
    return prof.histogram(_histogram_series(free, labeled, n))


def covariate_shift(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Each numeric feature compared between the training and scoring cohorts."""
    free, labeled = _datasets(spark, data_dir, n)
    return prof.covariate_shift(labeled, free, seq.feature_names(n))


def genre_target_medians(spark: SparkSession, data_dir: str, min_rows: int = 30, n: int = DEFAULT_N) -> DataFrame:
    """Median training target per genre token with at least ``min_rows`` novels."""
    labeled = ds.labeled_dataset(ds.paid_inputs(_tables(spark, data_dir)), n)
    return prof.genre_target_medians(labeled, min_rows)


def eda_report(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Exploratory profile of both cohorts in one long table ``section, item, metric, value``.

    Sections: target summary, histogram counts, covariate shift, band shares and
    genre medians (tokens with at least 30 labeled rows).
    """
    free, labeled = _datasets(spark, data_dir, n)
    views = f"free_views_1_{n}"

    def melt(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
        pairs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(F.array(*pairs)))

    target = prof.describe_measure(labeled)
    hist = prof.histogram(_histogram_series(free, labeled, n))
    shift = prof.covariate_shift(labeled, free, seq.feature_names(n))
    bands = sup.band_distribution(sup.support_band(free, sup.support_bounds(labeled, views), views))
    genres = prof.genre_target_medians(labeled)
    return (
        melt(target, "target_summary", F.lit(TARGET), target.columns)
        .unionByName(melt(hist, "histogram", F.concat_ws(":", "series", "bin"), ["bin_lo", "bin_hi", "count", "density"]))
        .unionByName(melt(shift, "covariate_shift", F.col("feature"), shift.columns[1:]))
        .unionByName(melt(bands, "band_share", F.col("support_band"), ["count", "pct"]))
        .unionByName(melt(genres, "genre_median", F.col("token"), ["rows", "median_target"]))
    )


# ---------------------------------------------------------------- text functions over the raw tables


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display-clean title, author and genres of every novels row."""
    novels = _tables(spark, data_dir).novels
    return novels.select("ingest_seq", *[txt.clean_text(c).alias(c) for c in ("title", "author", "genres")])


def tokenize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean genre tokens of every novels row."""
    novels = _tables(spark, data_dir).novels
    return novels.select("ingest_seq", txt.tokenize_genres("genres").alias("tokens"))


def extract_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The novel id pasted into each pricing request, if any."""
    return cat.extract_ids(_tables(spark, data_dir).score_requests)


# ---------------------------------------------------------------- the catalog


def _loglog_catalog(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    t = _tables(spark, data_dir)
    inputs = ds.free_inputs(t)
    free = materialize(ds.free_dataset(inputs, n))
    labeled = materialize(ds.labeled_dataset(ds.paid_inputs(t), n))
    bounds = sup.support_bounds(labeled, f"free_views_1_{n}")
    scores = score_dataset(LogLogBaseline(n).fit(labeled), free, bounds, n)
    return materialize(cat.build_catalog(scores, inputs.first_novels_with("title", "author", "genres")))


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed search's first hits in catalog order, up to its limit."""
    catalog = _loglog_catalog(spark, data_dir)
    return cat.catalog_search(catalog, _tables(spark, data_dir).search_queries)


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog row of each pricing request's pasted id."""
    catalog = _loglog_catalog(spark, data_dir)
    return cat.catalog_lookup(catalog, _tables(spark, data_dir).score_requests)


def estimate_revenue(spark: SparkSession, data_dir: str, price: int = DEFAULT_PRICE) -> DataFrame:
    """Revenue per paid episode of every catalog row at one unit price."""
    return cat.estimate_revenue(_loglog_catalog(spark, data_dir), price)


def rank_predictions(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The top ``k`` catalog rows by rounded prediction."""
    return _rank_predictions(_loglog_catalog(spark, data_dir), k)


def request_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pricing request answered: id found in the catalog, typed price, revenue per episode."""
    catalog = _loglog_catalog(spark, data_dir)
    return cat.request_revenue(catalog, _tables(spark, data_dir).score_requests)


def catalog_meta(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Collection dates in Seoul time, counts, missing titles and novels left out of the catalog."""
    inputs = ds.free_inputs(_tables(spark, data_dir))
    free = ds.free_dataset(inputs, n)
    return cat.catalog_meta(inputs.first_novels, free, FREE_SECTION, n)


# ---------------------------------------------------------------- landed responses


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).landed_payloads


def explode_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per novel listed on each landed list page."""
    items = ing.list_items(_landed(spark, data_dir))
    return items.select("run_id", "section", "page", "pos", "novel_id", "title", "page_total")


def list_page_range(spark: SparkSession, data_dir: str, start_page: int = 1, max_pages: int | None = None) -> DataFrame:
    """The list pages each landed run walks."""
    return ing.list_page_range(ing.list_items(_landed(spark, data_dir)), start_page, max_pages)


def normalize_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed statistics rows of every listed novel of every landed list page."""
    return ing.normalize_stats(ing.list_items(_landed(spark, data_dir)))


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and boolean values of the three flags of every listed novel."""
    return ing.coerce_flags(ing.list_items(_landed(spark, data_dir)))


def coalesce_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which field alias supplied title, author, views and chapters in each landed detail."""
    return ing.coalesce_aliases(_landed(spark, data_dir))


def flatten_label_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres and tags of each landed detail as comma-joined text."""
    return ing.flatten_label_lists(_landed(spark, data_dir))


def normalize_novels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed novels rows of landed details of novels not quarantined."""
    return ing.normalize_novels(_landed(spark, data_dir), keep=materialize)


def assemble_chapter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items of each novel's landed chapter pages, in order, through the first short page."""
    return ing.assemble_chapter_pages(_landed(spark, data_dir), keep=materialize)


def normalize_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed episodes rows of assembled chapter items of novels not quarantined."""
    return ing.normalize_episodes(_landed(spark, data_dir), keep=materialize)


def quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Novels whose landed detail or examined chapter pages are malformed, with the reason."""
    return ing.quarantine_payloads(_landed(spark, data_dir), keep=materialize)


def truncate_at_first_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (source, run, novel): rows kept before the first paid episode, and whether one existed.

    ``source`` is 'raw' for the raw episodes (landing order) and 'landed' for the freshly
    normalized episodes of the landed runs (page, position order).
    """
    t = _tables(spark, data_dir)
    raw = seq.truncation_summary(t.episodes)
    fresh = seq.truncation_summary(ing.normalize_episodes(t.landed_payloads, keep=materialize), F.struct("page", "pos"))
    return raw.select(F.lit("raw").alias("source"), "*").unionByName(fresh.select(F.lit("landed").alias("source"), "*"))


# ---------------------------------------------------------------- resumable ingest of landed runs


def _landed_source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/landed_payloads.parquet"


def ingest_landed_run(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest every landed run once per novel id and report each requested id's outcome.

    Writes novels, episodes, statistics, quarantined payloads and a ledger of
    finished ids under ``store_root`` (a fresh folder under the checkpoint
    directory by default) through a resumable stream.
    """
    configure(spark)
    root = store_root or scratch_path(spark, "landed-ingest")
    store = stream_ingest.run_landed_ingest(spark, _landed_source(data_dir), root)
    return stream_ingest.read_outcomes(store).select("run_id", "novel_id", "outcome", "episode_rows", "stats_row")


def ingest_summary(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Per landed run: novels, episodes and statistics written, rejected ids and whether it aborted."""
    outcomes = ingest_landed_run(spark, data_dir, store_root)
    return stream_ingest.ingest_summary(outcomes)


def stats_snapshot_ingest(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """A statistics snapshot of every landed run's list pages, once per listed id; resumable."""
    configure(spark)
    root = store_root or scratch_path(spark, "stats-ingest")
    store = stream_ingest.run_stats_ingest(spark, _landed_source(data_dir), root)
    return stream_ingest.read_table(store, "novel_stats")


# ---------------------------------------------------------------- models


def _model_inputs(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> tuple[DataFrame, DataFrame]:
    free, labeled = _datasets(spark, data_dir, n)
    return free, labeled


def genre_multi_hot(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Genre indicators (one row per set indicator) of both datasets, vocabulary from the labeled one."""
    free, labeled = _model_inputs(spark, data_dir, n)
    lab = mdl.genre_multi_hot(labeled, labeled).select(F.lit("labeled").alias("dataset"), "novel_id", "token")
    fre = mdl.genre_multi_hot(labeled, free).select(F.lit("free").alias("dataset"), "novel_id", "token")
    return lab.unionByName(fre)


def impute_log_scale(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Prepared numeric features of both datasets under the labeled dataset's fit."""
    free, labeled = _model_inputs(spark, data_dir, n)
    feats = seq.feature_names(n)
    lab = mdl.impute_log_scale(labeled, labeled, feats).select(F.lit("labeled").alias("dataset"), "*")
    fre = mdl.impute_log_scale(labeled, free, feats).select(F.lit("free").alias("dataset"), "*")
    return lab.unionByName(fre)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the labeled dataset, stratified by target decile."""
    _, labeled = _model_inputs(spark, data_dir)
    return ev.stratified_split(labeled, seed)


def regression_metrics(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Metrics of the one-feature model fitted and scored on the whole labeled dataset."""
    _, labeled = _model_inputs(spark, data_dir, n)
    return ev.regression_metrics(ev.scored_pairs(LogLogBaseline(n).fit(labeled), labeled))


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 5, n: int = DEFAULT_N) -> DataFrame:
    """Five-fold cross-validated metrics of the one-feature model over the labeled dataset."""
    _, labeled = _model_inputs(spark, data_dir, n)
    return ev.cross_validate(LogLogBaseline(n), labeled, folds, keep=materialize)


def _fit_and_score(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    free, labeled = _model_inputs(spark, data_dir)
    return estimator.fit(labeled).transform(free).select("novel_id", F.col("prediction").cast("double"))


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (alpha 1.0) predictions for every free dataset row."""
    return _fit_and_score(spark, data_dir, mdl.ridge())


def elastic_net_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net (alpha 0.01, L1 ratio 0.5) predictions for every free dataset row."""
    return _fit_and_score(spark, data_dir, mdl.elastic_net())


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest (300 trees) predictions for every free dataset row."""
    return _fit_and_score(spark, data_dir, mdl.random_forest())


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted-tree predictions for every free dataset row."""
    return _fit_and_score(spark, data_dir, mdl.boosted_trees())


def log_target_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the log-target pipeline around the first candidate learner (ridge)."""
    return _fit_and_score(spark, data_dir, mdl.candidates()[0])


def error_by_band(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Holdout MdAPE per support band of the one-feature model, bounds from the training part."""
    _, labeled = _model_inputs(spark, data_dir, n)
    train, holdout = ev.split_frames(labeled, materialize(ev.stratified_split(labeled)))
    return ev.error_by_band(LogLogBaseline(n).fit(train), train, holdout, n)


MODEL_TABLES = ("novels", "episodes", "novel_stats")


def _model_store(spark: SparkSession, data_dir: str, n: int, model_dir: str | None) -> Publication:
    """Where models of these input files are published, below the folder that sessions share."""
    key = inputs_key(_tables(spark, data_dir), MODEL_TABLES)
    return Publication(spark, model_dir or f"{shared_folder(spark)}/models/{key}-n{n}")


def trained_model(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_N, model_dir: str | None = None, retrain: bool = False
) -> scoring.StoredModel:
    """The published model of a data folder, read from storage.

    Models are compared, and the winner stored, only if there is none yet for the same
    input files, or with ``retrain``.
    """
    store = _model_store(spark, data_dir, n, model_dir)
    if retrain or store.current() is None:
        labeled = materialize(ds.labeled_dataset(ds.paid_inputs(_tables(spark, data_dir)), n))
        selection = ev.select_model(labeled, [MedianBaseline(), LogLogBaseline(n)], mdl.candidates(n), keep=materialize)
        draft = store.draft()
        scoring.write_model(selection, labeled, draft, n)
        store.publish(draft)
    return scoring.read_model(spark, store.current())


def train_select_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, retrain: bool = False) -> DataFrame:
    """Leaderboard of baselines and candidates; the winner is refitted and stored with its metadata."""
    return trained_model(spark, data_dir, model_dir=model_dir, retrain=retrain).metrics


def _store_scores(scores: DataFrame, root: str) -> None:
    """Dated snapshots of scores, and of each band's share with the median and largest prediction."""
    snap.write_dated_snapshot(scores, f"{root}/predictions")
    # One row of totals beside a few rows of bands.
    totals = scores.agg(F.max(PREDICTION).alias("max_prediction")).crossJoin(
        exact_quantiles(scores, PREDICTION, [0.5]).select(F.col("quantiles")[0].alias("median_prediction"))
    )
    report = sup.band_distribution(scores).crossJoin(totals)
    snap.write_dated_snapshot(report.select("support_band", "count", "pct", "median_prediction", "max_prediction"), f"{root}/report")


def batch_score(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Every free serial scored by the stored model, highest prediction first.

    Stored as dated snapshots: ``predictions``, and ``report`` with the share of each
    support band and the median and largest prediction.
    """
    model = trained_model(spark, data_dir, model_dir=model_dir)
    free = ds.free_dataset(ds.free_inputs(_tables(spark, data_dir)))
    scores = materialize(score_dataset(model.fitted, free, model.bounds))
    _store_scores(scores, out_dir or scratch_path(spark, "predictions"))
    return scores.orderBy(*cat.catalog_order())


def _scored_catalog(tables: RawTables, model: scoring.StoredModel) -> DataFrame:
    inputs = ds.free_inputs(tables)
    scores = score_dataset(model.fitted, ds.free_dataset(inputs), model.bounds)
    return cat.build_catalog(scores, inputs.first_novels_with("title", "author", "genres"))


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The searchable catalog of the stored model's scores, highest prediction first."""
    return _scored_catalog(_tables(spark, data_dir), trained_model(spark, data_dir)).orderBy(*cat.catalog_order())


def refresh_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Carry the newest landed run of free serials to a published catalog.

    The run is ingested and checked beside the existing tables. If it passes, its
    serials are scored with the model of the existing finished paid serials. Catalog, its
    description and the model are published together; tables, rejects, checks, datasets
    and scores of the run are kept with them. If a check fails, the catalog published
    before stays, or one of the existing tables is published if there is none.
    """
    tables = _tables(spark, data_dir)
    store = Publication(spark, root or scratch_path(spark, "catalog"))
    draft = store.draft()
    model = trained_model(spark, data_dir)
    run = refresh.ingest_free_run(tables.landed_payloads, f"{draft}/run", keep=materialize)
    verdict = refresh.checked(run, f"{draft}/checks") if run is not None else False
    if verdict:
        paid = ds.paid_inputs(tables)
        free = materialize(ds.free_dataset(ds.free_inputs(run)))
        snap.write_dated_snapshot(free, f"{store.root}/datasets/free_dataset")
        labeled, funnel = ds.labeled_with_funnel(paid, keep=materialize)
        snap.write_dated_snapshot(labeled, f"{store.root}/datasets/labeled_dataset")
        snap.write_dated_snapshot(funnel, f"{store.root}/datasets/labeled_funnel")
        scores = materialize(score_dataset(model.fitted, free, model.bounds))
        _store_scores(scores, store.root)
        source = run
        rows = cat.build_catalog(scores, ds.free_inputs(run).first_novels_with("title", "author", "genres"))
    elif store.current() is None:
        source, rows = tables, _scored_catalog(tables, model)
    else:
        source = None
    if source is not None:
        inputs = ds.free_inputs(source)
        rows = rows.select(F.lit(inputs.run_id).alias("run_id"), "*")
        about = cat.catalog_meta(inputs.first_novels, rows, FREE_SECTION, DEFAULT_N)
        scoring.write_bundle(model, rows, about, draft)
        store.publish(draft)
    return store.read("catalog").orderBy(*cat.catalog_order())


def permutation_importance(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Fall in holdout R-squared when each input column is shuffled, for the selected candidate."""
    name = trained_model(spark, data_dir, n).fitted.name
    labeled = materialize(ds.labeled_dataset(ds.paid_inputs(_tables(spark, data_dir)), n))
    estimator = next(c for c in mdl.candidates(n) if c.name == name)
    split = materialize(ev.stratified_split(labeled))
    train, holdout = ev.split_frames(labeled, split)
    holdout = materialize(holdout)
    return ev.permutation_importance(estimator.fit(train), holdout, ["genres", *seq.feature_names(n)])


def feature_window_choice(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = (10, 20)) -> DataFrame:
    """Per feature window: how many serials it can score, and its model's errors on the same unseen serials."""
    tables = _tables(spark, data_dir)
    free_rows, labeled = {}, {}
    for n in windows:
        free_rows[n] = ds.free_dataset(ds.free_inputs(tables), n).count()
        labeled[n] = materialize(ds.labeled_dataset(ds.paid_inputs(tables), n))
    return ev.compare_windows(free_rows, labeled, mdl.boosted_trees, keep=materialize)


# ---------------------------------------------------------------- changes between runs


def stats_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each listed serial grew between consecutive statistics snapshots, and which came or went."""
    return changes.stats_growth(_tables(spark, data_dir).novel_stats)


def run_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each free serial's features and prediction changed between consecutive collection runs."""
    return changes.run_feature_drift(_tables(spark, data_dir), trained_model(spark, data_dir).fitted)


def candidate_features(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """How often each candidate for a new feature is known, and what it tells beyond early views."""
    tables = _tables(spark, data_dir)
    free_in, paid_in = ds.free_inputs(tables), ds.paid_inputs(tables)
    free = screening.with_candidates(ds.free_dataset(free_in, n), screening.episode_trends(free_in, n), n)
    labeled = screening.with_candidates(ds.labeled_dataset(paid_in, n), screening.episode_trends(paid_in, n), n)
    return screening.candidate_features(materialize(free), materialize(labeled), n)


def tag_screening(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Which tags could return to the model: how common each is, and what it tells beyond early views."""
    tables = _tables(spark, data_dir)
    free_in, paid_in = ds.free_inputs(tables), ds.paid_inputs(tables)
    free, labeled = materialize(ds.free_dataset(free_in, n)), materialize(ds.labeled_dataset(paid_in, n))
    return screening.tag_screening(free, free_in, labeled, paid_in, n)


def serial_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every version of every serial's details: what changed, and from which collection run on.

    The history is stored and then brought up to date. With ``store``, one kept from
    earlier calls only takes the runs it lacks.
    """
    novels = _tables(spark, data_dir).novels
    history = SerialHistory(spark, store or scratch_path(spark, "history"))
    if history.store.current() is None:
        newest = novels.groupBy("cohort").agg(F.max("run_id").alias("run_id"))
        history.add(novels.join(newest, ["cohort", "run_id"], "left_anti"))
    history.add(history.lacking(novels))
    return history.read()


# ---------------------------------------------------------------- predictions against outcomes


def conversion_outcomes(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Every serial ever free: still free, turned paid or gone, and its purchases against the prediction."""
    tables = _tables(spark, data_dir)
    labeled = materialize(ds.labeled_dataset(ds.paid_inputs(tables), n))
    return outcomes.conversion_outcomes(tables, labeled, LogLogBaseline(n), n, keep=materialize)


def yearly_backtest(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Whether the one-feature model holds for newer serials: each year predicted from the years before."""
    inputs = ds.paid_inputs(_tables(spark, data_dir))
    return outcomes.yearly_backtest(inputs, ds.labeled_dataset(inputs, n), LogLogBaseline(n), keep=materialize)


def comparable_serials(spark: SparkSession, data_dir: str, k: int = neighbours.NEIGHBOURS) -> DataFrame:
    """The finished paid serials whose early episodes did most like those of each free serial, and how they sold."""
    tables = _tables(spark, data_dir)
    paid = ds.paid_inputs(tables)
    free, labeled = materialize(ds.free_dataset(ds.free_inputs(tables))), materialize(ds.labeled_dataset(paid))
    return neighbours.comparable_serials(free, labeled, paid, k=k, keep=materialize)


def prediction_ranges(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """A likely range of purchases for every free serial, from the stored model's errors on unseen serials."""
    tables = _tables(spark, data_dir)
    model = trained_model(spark, data_dir, n)
    labeled = materialize(ds.labeled_dataset(ds.paid_inputs(tables), n))
    scores = materialize(score_dataset(model.fitted, ds.free_dataset(ds.free_inputs(tables), n), model.bounds, n))
    estimator = next(c for c in mdl.candidates(n) if c.name == model.fitted.name)
    return outcomes.prediction_ranges(scores, labeled, model.bounds, estimator, n, keep=materialize)


# ---------------------------------------------------------------- landed files, sinks and snapshots


def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landed file, and the run its name carries, per raw table and file prefix."""
    return snap.latest_snapshot_scan(_tables(spark, data_dir).snapshot_files)


def paired_run_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prefix, the run of the newest novels file with its same-run episodes, and their row counts."""
    t = _tables(spark, data_dir)
    return snap.paired_run_scan(t.snapshot_files, t.novels, t.episodes)


def run_sink(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stores every (cohort, run) slice of episodes, rewrites the newest free slice, and counts what is stored."""
    t = _tables(spark, data_dir)
    root = store or scratch_path(spark, "run-sink")
    sinks.write_run_slices(t.episodes, root)
    newest_free = ds.cohort_slice(t.episodes, "free", ds.newest_run(t.novels, "free"))
    sinks.write_run_slices(newest_free, root)
    stored = spark.read.parquet(root)
    return stored.groupBy("cohort", "run_id").agg(F.count("*").cast("long").alias("row_count"))


def dated_snapshot_sink(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Dated dataset snapshots: a new date adds a snapshot, the same date replaces it; rows per date."""
    free, labeled = _datasets(spark, data_dir)
    root = store or scratch_path(spark, "dated-snapshots")
    snap.write_dated_snapshot(free, root, "20250401")
    snap.write_dated_snapshot(labeled, root, "20250402")
    snap.write_dated_snapshot(free, root, "20250402")
    stored = spark.read.option("mergeSchema", True).parquet(root)
    return stored.groupBy(F.col("snapshot_date").cast("string").alias("snapshot_date")).agg(
        F.count("*").cast("long").alias("row_count")
    )


# ---------------------------------------------------------------- model bundles and scoring landed responses


def publish_bundle(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the stored model together with the catalog and its metadata.

    Returns the bundle's manifest read back from storage: one row per part
    with its row count, the model name and the snapshot date.
    """
    store = Publication(spark, root or scratch_path(spark, "bundle"))
    draft = store.draft()
    scoring.write_bundle(trained_model(spark, data_dir), build_catalog(spark, data_dir), catalog_meta(spark, data_dir), draft)
    store.publish(draft)
    parts = scoring.load_bundle(spark, store.current())
    info = parts["metadata"].first()
    manifest = None
    for name in scoring.BUNDLE_PARTS:
        if name != "pipeline":
            counted = parts[name].agg(F.count("*").alias("row_count")).select(F.lit(name).alias("part"), "row_count")
            manifest = counted if manifest is None else manifest.unionByName(counted)
    return manifest.select(
        "part", "row_count", F.lit(info["model"]).alias("model"), F.lit(info["snapshot_date"]).alias("snapshot_date")
    )


_SCORED = [
    "title", "author", "leading_free_episodes", PREDICTION, f"free_views_1_{DEFAULT_N}", "support_band",
]


def score_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every novel requested in the landed responses with the stored model, or say why not."""
    model = trained_model(spark, data_dir)
    scored = scoring.score_payloads(_landed(spark, data_dir), model.fitted, model.bounds, keep=materialize)
    return scored.select("run_id", "novel_id", "ok", "reason", *_SCORED)


def score_payloads_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for runs that the site kept refusing: what to ask for again, and what cannot be scored."""
    model = trained_model(spark, data_dir)
    landed = _tables(spark, data_dir).interrupted_payloads
    scored = scoring.score_payloads(landed, model.fitted, model.bounds, keep=materialize, refused_pages=True)
    return scored.select("run_id", "novel_id", "ok", "reason", "refusals", *_SCORED)


def _all_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    return tables.landed_payloads.unionByName(tables.interrupted_payloads)


def resume_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The novels that each collection run has still to fetch, and the list page that names them."""
    return req.resume_worklist(_all_landed(spark, data_dir))


def limited_ingest(spark: SparkSession, data_dir: str, novel_limit: int = 10, store_root: str | None = None) -> DataFrame:
    """Ingest each landed run in calls of at most ``novel_limit`` new novels, until none is left."""
    landed = _all_landed(spark, data_dir)
    store = IngestStore(spark, store_root or scratch_path(spark, "limited-ingest"))
    limited.ingest_calls(store, landed, novel_limit, keep=materialize)
    return limited.call_report(store, landed)


def genre_revenue_summary(spark: SparkSession, data_dir: str, price: int = DEFAULT_PRICE) -> DataFrame:
    """Per genre of the scored free catalog: titles, median and total revenue per episode, normal-band share."""
    return cat.genre_revenue_summary(build_catalog(spark, data_dir), price).orderBy(
        F.col("total_revenue_per_episode").desc_nulls_last(), "genre"
    )
