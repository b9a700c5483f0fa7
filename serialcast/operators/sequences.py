"""Per-novel episode sequences: deduplication, leading free runs and features.

A novel's episodes are read in *reading order*: ``order_index`` ascending with
NULL last, then landing order (``ingest_seq``). One novel may hold a large share
of all rows, so nothing here funnels a whole novel into one task:

* deduplication is an aggregate (``min_by``), which combines map-side;
* per-novel stop points are aggregates, joined back on the novel key, a join
  adaptive execution splits when one key is skewed;
* episode ranks are computed inside ``(run, novel, order_index div W)`` buckets,
  each holding at most ``W`` deduplicated rows, plus a running count of the
  earlier buckets, so the only novel-wide window runs over bucket counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialcast.constants import ACCESS_FREE, ACCESS_PAID, DEFAULT_N

NOVEL_KEY = ["run_id", "novel_id"]

# Rank buckets hold order indexes [k * W, (k + 1) * W); rows without an order
# index sort after every numbered row and get their own last bucket.
BUCKET_WIDTH = 1024
_NULL_BUCKET = 1 << 62


def reading_key(order_col: str = "order_index", seq_col: str = "ingest_seq") -> Column:
    """Sort key of reading order: order index ascending, NULL last, then landing order."""
    return F.struct(
        F.col(order_col).isNull().alias("o_null"),
        F.coalesce(F.col(order_col), F.lit(0)).alias("o"),
        F.col(seq_col).alias("s"),
    )


def is_exactly_free() -> Column:
    """True only for access type exactly 'FREE' (NULL and 'free' are not)."""
    return F.col("access_type").eqNullSafe(ACCESS_FREE)


def dedupe_keep_first(df: DataFrame, keys: list[str], seq_col: str = "ingest_seq") -> DataFrame:
    """Keep the lowest-``seq_col`` row per key; NULL key values are equal.

    Expressed as ``min_by`` over the whole row so that repeated copies of one
    key combine map-side instead of landing in a single task.
    """
    cols = df.columns
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*cols), F.col(seq_col)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def dedupe_episodes(episodes: DataFrame) -> DataFrame:
    """First landed row per (run, novel, order index)."""
    return dedupe_keep_first(episodes, [*NOVEL_KEY, "order_index"])


def dedupe_novels(novels: DataFrame) -> DataFrame:
    """First landed row per (run, novel)."""
    return dedupe_keep_first(novels, NOVEL_KEY)


def _bucket(width: int) -> Column:
    return F.when(F.col("order_index").isNull(), F.lit(_NULL_BUCKET)).otherwise(
        F.expr(f"order_index div {int(width)}")
    )


def rank_leading_free(
    deduped: DataFrame,
    max_rank: int | None = None,
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Rows of each novel's leading free run with ``episode_rank`` from 1.

    ``deduped`` must hold at most one row per (run, novel, order index). The run
    ends before the first row (in reading order) whose access type is not
    exactly 'FREE'. Adds ``leading_free_episodes``, the full run length. With
    ``max_rank`` only ranks up to it are produced, and later buckets are never
    ranked.
    """
    key = reading_key()
    rows = deduped.withColumn("_bucket", _bucket(bucket_width)).withColumn("_key", key)
    stop_in_bucket = rows.groupBy(*NOVEL_KEY, "_bucket").agg(
        F.min(F.when(~is_exactly_free(), F.col("_key"))).alias("_stop_b")
    )
    stop = stop_in_bucket.groupBy(*NOVEL_KEY).agg(F.min("_stop_b").alias("_stop"))
    buckets = stop_in_bucket.select(*NOVEL_KEY, "_bucket").join(stop, NOVEL_KEY)
    kept = rows.join(buckets, [*NOVEL_KEY, "_bucket"]).where(
        F.col("_stop").isNull() | (F.col("_key") < F.col("_stop"))
    )
    counts = kept.groupBy(*NOVEL_KEY, "_bucket").agg(F.count("*").alias("_n"))
    running = Window.partitionBy(*NOVEL_KEY).orderBy("_bucket")
    offsets = counts.select(
        *NOVEL_KEY,
        "_bucket",
        (F.sum("_n").over(running) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*NOVEL_KEY)).alias("leading_free_episodes"),
    )
    if max_rank is not None:
        offsets = offsets.where(F.col("_before") < F.lit(max_rank))
    in_bucket = Window.partitionBy(*NOVEL_KEY, "_bucket").orderBy("_key")
    ranked = (
        kept.drop("_stop")
        .join(offsets, [*NOVEL_KEY, "_bucket"])
        .withColumn("episode_rank", F.col("_before") + F.row_number().over(in_bucket))
    )
    if max_rank is not None:
        ranked = ranked.where(F.col("episode_rank") <= F.lit(max_rank))
    return ranked.drop("_bucket", "_key", "_before")


# The episode columns the sequence features read. Deduplication keeps whole
# rows through one struct, which hides unused columns from scan pruning, so
# callers project to these first.
SEQUENCE_COLUMNS = [
    *NOVEL_KEY, "order_index", "ingest_seq", "access_type", "view_count", "like_count", "comment_count",
]


def leading_free_run(episodes: DataFrame) -> DataFrame:
    """Each novel's leading free episodes after deduplication, ranked from 1."""
    ranked = rank_leading_free(dedupe_episodes(episodes.select(*SEQUENCE_COLUMNS)))
    return ranked.select(
        *NOVEL_KEY,
        F.col("episode_rank").cast("long"),
        "ingest_seq",
        "order_index",
        "view_count",
        "like_count",
        "comment_count",
    )


def feature_names(n: int = DEFAULT_N) -> list[str]:
    """Feature column names for an n-episode window."""
    return [
        f"free_views_1_{n}",
        f"retention_1_to_{n}",
        "retention_1_to_3",
        f"likes_1_{n}",
        f"comments_1_{n}",
    ]


def first_n_features(episodes: DataFrame, n: int = DEFAULT_N, deduplicated: bool = False) -> DataFrame:
    """Engagement and retention over the first ``n`` leading free episodes.

    One row per (run, novel) whose leading free run has at least ``n`` episodes:
    sums of views, likes and comments over ranks 1..n (NULL counts as 0),
    views at rank n and at rank 3 over views at rank 1 (NULL when that is 0 or
    NULL), and the full run length.
    """
    feats = window_features(episodes, n, deduplicated)
    return feats.where(F.col("leading_free_episodes") >= n)


def window_features(episodes: DataFrame, n: int = DEFAULT_N, deduplicated: bool = False) -> DataFrame:
    """The :func:`first_n_features` columns for every novel whose run has at least one episode.

    Runs shorter than ``n`` keep their rows, so callers can report the run
    length of a novel that has too few free episodes to be scored.
    """
    if n < 3:
        raise ValueError(f"the feature window needs at least 3 episodes, got n={n}")
    deduped = episodes if deduplicated else dedupe_episodes(episodes.select(*SEQUENCE_COLUMNS))
    runs = leading_runs(deduped, ["view_count", "like_count", "comment_count"], n)
    head = F.col("head")

    def total(field: str) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(head, zero, lambda sum_, e: sum_ + F.coalesce(e[field], zero))

    def retention(rank: int) -> Column:
        return F.try_divide(F.get(head, F.lit(rank - 1))["view_count"], head[0]["view_count"]).cast("double")

    return runs.where(F.col("leading_free_episodes") > 0).select(
        *NOVEL_KEY,
        "leading_free_episodes",
        total("view_count").alias(f"free_views_1_{n}"),
        retention(n).alias(f"retention_1_to_{n}"),
        retention(3).alias("retention_1_to_3"),
        total("like_count").alias(f"likes_1_{n}"),
        total("comment_count").alias(f"comments_1_{n}"),
    )


def leading_runs(deduped: DataFrame, fields: list[str], n: int, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Per (run, novel): the length of its leading free run, and ``head``, its first ``n`` episodes' ``fields``.

    Each bucket of order indexes is summed up in one small record: how many free episodes
    it starts with, the first ``n`` of them, and whether it holds a stop. The records of a
    novel, in order, give its run, so no episode row is joined or ranked. ``deduped`` must hold
    at most one row per (run, novel, order index).
    """
    rows = deduped.withColumn("_bucket", _bucket(bucket_width))
    entry = F.struct(
        F.coalesce("order_index", F.lit(0)).alias("o"), F.col("ingest_seq").alias("s"), is_exactly_free().alias("free"),
        F.struct(*fields).alias("e"),
    )
    # A bucket has at most ``bucket_width`` rows.
    ordered = rows.groupBy(*NOVEL_KEY, "_bucket").agg(F.sort_array(F.collect_list(entry)).alias("_rows"))
    stop = F.array_position(F.transform("_rows", lambda r: r["free"]), F.lit(False))
    length = F.when(stop > 0, stop - 1).otherwise(F.size("_rows")).cast("long")
    head = F.transform(F.slice("_rows", F.lit(1), F.least(length, F.lit(n)).cast("int")), lambda r: r["e"])
    buckets = ordered.select(*NOVEL_KEY, F.struct("_bucket", length.alias("n"), (stop > 0).alias("stops"), head.alias("head")).alias("_b"))
    novels = buckets.groupBy(*NOVEL_KEY).agg(F.sort_array(F.collect_list("_b")).alias("_bs"))
    none = F.filter(F.col("_bs")[0]["head"], lambda e: F.lit(False))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(False).alias("stops"), none.alias("head"))

    def follow(run: Column, bucket: Column) -> Column:
        longer = F.struct(
            (run["n"] + bucket["n"]).alias("n"),
            bucket["stops"].alias("stops"),
            F.when(F.size(run["head"]) >= n, run["head"]).otherwise(F.slice(F.concat(run["head"], bucket["head"]), 1, n)).alias("head"),
        )
        return F.when(run["stops"], run).otherwise(longer)

    run = F.aggregate("_bs", start, follow)
    return novels.select(*NOVEL_KEY, run.alias("_run")).select(
        *NOVEL_KEY, F.col("_run.n").alias("leading_free_episodes"), F.col("_run.head").alias("head")
    )


def cut_before_first(df: DataFrame, group: list[str], order_key: Column, is_stop: Column) -> DataFrame:
    """Rows of each group strictly before its first stop row in ``order_key`` order.

    Groups without a stop row keep everything. The stop point is an aggregate
    joined back on the group key.
    """
    tagged = df.withColumn("_ok", order_key)
    stop = tagged.groupBy(*group).agg(F.min(F.when(is_stop, F.col("_ok"))).alias("_stop"))
    return (
        tagged.join(stop, group)
        .where(F.col("_stop").isNull() | (F.col("_ok") < F.col("_stop")))
        .drop("_ok", "_stop")
    )


def truncate_at_first_paid(episodes: DataFrame, order_key: Column | None = None) -> DataFrame:
    """Drop each novel's first exactly-'PAID' episode and all later ones.

    Order is landing order (``ingest_seq``) unless another key is given, e.g.
    ``(page, pos)`` for freshly normalized chapter items. NULL access does not cut.
    """
    key = order_key if order_key is not None else F.col("ingest_seq")
    return cut_before_first(episodes, NOVEL_KEY, key, F.col("access_type").eqNullSafe(ACCESS_PAID))


def truncation_summary(episodes: DataFrame, order_key: Column | None = None) -> DataFrame:
    """Per (run, novel): rows kept by :func:`truncate_at_first_paid` and whether a cut happened."""
    key = order_key if order_key is not None else F.col("ingest_seq")
    tagged = episodes.withColumn("_ok", key)
    paid = F.col("access_type").eqNullSafe(ACCESS_PAID)
    stop = tagged.groupBy(*NOVEL_KEY).agg(F.min(F.when(paid, F.col("_ok"))).alias("_stop"))
    return (
        tagged.join(stop, NOVEL_KEY)
        .groupBy(*NOVEL_KEY)
        .agg(
            F.count_if(F.col("_stop").isNull() | (F.col("_ok") < F.col("_stop"))).cast("long").alias("kept"),
            F.max(F.col("_stop").isNotNull()).alias("cut"),
        )
    )


def contiguity_profile(episodes: DataFrame) -> DataFrame:
    """Per (run, novel), without deduplication: are all free episodes leading?

    ``first_paid_index`` is the 1-based reading position of the first row that is
    not exactly 'FREE' (NULL if none); a free row after it violates contiguity.
    """
    key = reading_key()
    tagged = episodes.withColumn("_key", key)
    per_novel = tagged.groupBy(*NOVEL_KEY).agg(
        F.count("*").alias("total_episodes"),
        F.count_if(is_exactly_free()).alias("free_episodes"),
        F.min(F.when(~is_exactly_free(), F.col("_key"))).alias("_stop"),
    )
    stops = per_novel.where(F.col("_stop").isNotNull()).select(*NOVEL_KEY, "_stop")
    before = (
        tagged.join(stops, NOVEL_KEY)
        .groupBy(*NOVEL_KEY)
        .agg(F.count_if(F.col("_key") < F.col("_stop")).alias("_before"))
    )
    prof = per_novel.join(before, NOVEL_KEY, "left")
    leading = F.when(F.col("_stop").isNull(), F.col("total_episodes")).otherwise(F.col("_before"))
    return prof.select(
        *NOVEL_KEY,
        F.col("total_episodes").cast("long"),
        F.col("free_episodes").cast("long"),
        leading.cast("long").alias("leading_free_episodes"),
        F.when(F.col("_stop").isNotNull(), F.col("_before") + 1).cast("long").alias("first_paid_index"),
        (F.col("free_episodes") > leading).alias("contiguity_violated"),
        (F.col("free_episodes") / F.col("total_episodes")).cast("double").alias("free_ratio"),
    )
