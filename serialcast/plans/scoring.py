"""Scoring the free cohort: rounded predictions, bands, revenue and rankings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialcast.constants import DEFAULT_N, DEFAULT_PRICE, PREDICTION
from serialcast.operators.ranking import global_row_number
from serialcast.operators.support import support_band, support_bounds
from serialcast.plans.models import FittedModel
from serialcast.sources.snapshots import seoul_today


def rounded(prediction: Column | str = "prediction") -> Column:
    """Prediction rounded half to even to a whole number (NaN becomes NULL), not clipped."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.bround(F.nanvl(p.cast("double"), F.lit(None).cast("double")), 0).cast("long")


def score_dataset(model, dataset: DataFrame, bounds: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Batch scores: ``novel_id``, rounded prediction, early views and support band."""
    views = f"free_views_1_{n}"
    scored = model.transform(dataset).select("novel_id", rounded().alias(PREDICTION), views)
    return support_band(scored, bounds, views).select("novel_id", PREDICTION, views, "support_band")


def revenue_leaderboard(scores: DataFrame, price: int = DEFAULT_PRICE, n: int = DEFAULT_N) -> DataFrame:
    """Every scored novel ranked by revenue per paid episode (ties by novel id)."""
    views = f"free_views_1_{n}"
    with_revenue = scores.withColumn("revenue_per_episode", (F.col(PREDICTION) * F.lit(int(price))).cast("long"))
    ranked = global_row_number(
        with_revenue, [F.col("revenue_per_episode").desc_nulls_last(), F.col("novel_id").asc()]
    )
    return ranked.select("rank", "novel_id", PREDICTION, "revenue_per_episode", views, "support_band")


def rank_predictions(catalog: DataFrame, k: int | None = 50) -> DataFrame:
    """Top ``k`` rows by rounded prediction (ties by novel id), ranked from 1."""
    order = [F.col(PREDICTION).desc_nulls_last(), F.col("novel_id").asc()]
    if k is None:
        return global_row_number(catalog, order).select("rank", "novel_id", PREDICTION)
    from pyspark.sql import Window

    top = catalog.orderBy(*order).limit(int(k))
    # At most k rows: ordering them in one task is bounded by k.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "novel_id", PREDICTION)


# ---------------------------------------------------------------- stored models and bundles

MODEL_PARTS = ("pipeline", "metadata", "metrics")
BUNDLE_PARTS = (*MODEL_PARTS, "catalog", "catalog_meta")


class BundleError(RuntimeError):
    """Raised when a stored model or bundle lacks parts; the message names every missing one."""


@dataclass
class StoredModel:
    """A fitted model read from storage, with what was stored about it."""

    folder: str
    fitted: FittedModel
    metadata: DataFrame
    metrics: DataFrame

    @property
    def bounds(self) -> DataFrame:
        """The support bounds of the rows it was fitted on."""
        return self.metadata.select("lower", "upper")


def write_model(selection, labeled: DataFrame, folder: str, n: int = DEFAULT_N, snapshot_date: str | None = None) -> None:
    """Store the refitted winner of a comparison: the pipeline, a metadata table and the leaderboard.

    Metadata holds the model name, support bounds over the whole labeled set,
    training time, training rows and the date.
    """
    selection.refit.save(f"{folder}/pipeline")
    meta = support_bounds(labeled, f"free_views_1_{n}").select(
        F.lit(selection.selected).alias("model"),
        "lower",
        "upper",
        F.lit(float(selection.trained_at)).alias("trained_at_epoch"),
        F.lit(int(selection.train_rows)).cast("long").alias("train_rows"),
        F.lit(snapshot_date or seoul_today()).alias("snapshot_date"),
    )
    meta.write.mode("overwrite").parquet(f"{folder}/metadata")
    selection.leaderboard.write.mode("overwrite").parquet(f"{folder}/metrics")


def _require(spark: SparkSession, folder: str, parts: tuple[str, ...]) -> None:
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    missing = [p for p in parts if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{p}"))]
    if missing:
        raise BundleError(f"{folder} lacks: {', '.join(missing)}")


def read_model(spark: SparkSession, folder: str) -> StoredModel:
    """The model stored in a folder."""
    _require(spark, folder, MODEL_PARTS)
    metadata = spark.read.parquet(f"{folder}/metadata")
    fitted = FittedModel.load(metadata.first()["model"], f"{folder}/pipeline")
    return StoredModel(folder, fitted, metadata, spark.read.parquet(f"{folder}/metrics"))


def write_bundle(model: StoredModel, catalog: DataFrame, catalog_meta: DataFrame, folder: str) -> None:
    """Store a model together with the catalog that it scored and the catalog's description."""
    model.fitted.save(f"{folder}/pipeline")
    parts = {"metadata": model.metadata, "metrics": model.metrics, "catalog": catalog, "catalog_meta": catalog_meta}
    for name, rows in parts.items():
        rows.write.parquet(f"{folder}/{name}")


def load_bundle(spark: SparkSession, folder: str) -> dict:
    """The parts of a bundle (pipeline as a fitted model, the rest as DataFrames)."""
    _require(spark, folder, BUNDLE_PARTS)
    parts = {p: spark.read.parquet(f"{folder}/{p}") for p in BUNDLE_PARTS if p != "pipeline"}
    parts["pipeline"] = FittedModel.load(parts["metadata"].first()["model"], f"{folder}/pipeline")
    return parts


# ---------------------------------------------------------------- scoring straight from landed responses

SCORE_REASONS = ("blocked", "unavailable", "too_few_free_episodes")


def score_payloads(
    landed: DataFrame, model, bounds: DataFrame, n: int = DEFAULT_N, keep=None, refused_pages: bool = False
) -> DataFrame:
    """One scoring result per requested novel of landed responses, with a reason for each failure.

    Requests are the distinct ``(run_id, novel_id)`` of detail responses.
    Checks run in order: every detail response refused ('blocked'), or with
    ``refused_pages`` every response for one of its chapter pages; no status-200 detail, or the payloads are quarantined ('unavailable'); a
    leading free run shorter than ``n`` episodes ('too_few_free_episodes',
    reporting its length, possibly 0). Otherwise the novel is scored like the
    batch: rounded prediction of ``model`` and support band against ``bounds``.
    ``refusals`` counts refused responses, whatever came of the novel.

    Everything is per-novel aggregates joined on the novel key, so no novel's
    rows meet in one task beyond what the sequence operators bound.
    ``keep`` is applied to the parsed pages and details that several branches
    share (pass a checkpointing function to compute them once).
    """
    from serialcast.functions import json as J
    from serialcast.functions.text import clean_text
    from serialcast.operators import ingest as ing
    from serialcast.operators import requests as req
    from serialcast.operators.sequences import NOVEL_KEY, dedupe_keep_first, window_features

    keep = keep or (lambda df: df)
    views = f"free_views_1_{n}"
    pages = keep(ing.chapter_pages(landed))
    det = keep(ing.details(landed))
    rejects = ing.quarantine_from(det, pages).select(*NOVEL_KEY, F.lit(True).alias("_rejected"))
    status = ing.detail_status(landed)

    valid = det.where(J.is_object(F.col("info"))).join(rejects, NOVEL_KEY, "left_anti")
    novels = ing.map_novels(valid).select(
        "run_id", F.col("requested_id").alias("novel_id"), "crawled_at", "title", "author", "genres"
    )
    first = dedupe_keep_first(novels, NOVEL_KEY, seq_col="crawled_at").select(
        *NOVEL_KEY, clean_text("title").alias("title"), clean_text("author").alias("author"), "genres"
    )

    items = ing.chapter_items(pages).join(rejects, NOVEL_KEY, "left_anti")
    episodes = ing.map_episodes(items).withColumn("ingest_seq", F.struct("page", "pos"))
    feats = window_features(episodes, n)

    decided = keep(
        status.join(req.novel_states(landed, refused_pages), NOVEL_KEY, "left")
        .join(req.refusal_counts(landed), NOVEL_KEY, "left")
        .join(rejects, NOVEL_KEY, "left")
        .join(first, NOVEL_KEY, "left")
        .join(feats, NOVEL_KEY, "left")
        .withColumn(
            "reason",
            F.when(F.coalesce(F.col("refused"), F.col("all_blocked")), F.lit(SCORE_REASONS[0]))
            .when(
                ~F.coalesce(F.col("any_ok"), F.lit(False)) | F.coalesce(F.col("_rejected"), F.lit(False)),
                F.lit(SCORE_REASONS[1]),
            )
            .when(F.coalesce(F.col("leading_free_episodes"), F.lit(0)) < n, F.lit(SCORE_REASONS[2])),
        )
    )
    ok = F.col("reason").isNull()
    scorable = decided.where(ok)
    scored = support_band(
        model.transform(scorable).withColumn(PREDICTION, rounded()), bounds, views
    ).select(*NOVEL_KEY, PREDICTION, "support_band")
    known = F.coalesce(~F.col("reason").isin(*SCORE_REASONS[:2]), F.lit(True))
    return decided.join(scored, NOVEL_KEY, "left").select(
        *NOVEL_KEY,
        ok.alias("ok"),
        "reason",
        F.coalesce(F.col("refusals"), F.lit(0)).alias("refusals"),
        F.when(known, F.col("title")).alias("title"),
        F.when(known, F.col("author")).alias("author"),
        F.when(known, F.coalesce(F.col("leading_free_episodes"), F.lit(0))).cast("long").alias(
            "leading_free_episodes"
        ),
        F.when(ok, F.col(PREDICTION)).cast("long").alias(PREDICTION),
        F.when(ok, F.col(views)).cast("long").alias(views),
        F.when(ok, F.col("support_band")).alias("support_band"),
    )
