"""The training label: purchases per paid episode.

Lifetime purchases come from the list statistics; the number of paid episodes
is estimated from the chapter count minus the episodes collected (which, for the
paid cohort, are the free ones before the first paid episode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialcast.constants import TARGET

NOVEL_KEY = ["run_id", "novel_id"]


def paid_episode_counts(first_novels: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per novels row: ``collected`` episode rows and ``paid_episodes``.

    ``collected`` counts every episode row of the novel and run (duplicates and
    paid rows included), 0 if none. ``paid_episodes`` is ``chapter_count -
    collected`` floored at 1, and stays NULL when the chapter count is NULL.
    """
    collected = episodes.groupBy(*NOVEL_KEY).agg(F.count("*").alias("collected"))
    chapters = F.col("chapter_count").try_cast("long")
    joined = first_novels.select(*NOVEL_KEY, "chapter_count").join(collected, NOVEL_KEY, "left")
    n = F.coalesce(F.col("collected"), F.lit(0)).cast("long")
    return joined.select(
        *NOVEL_KEY,
        n.alias("collected"),
        F.when(chapters.isNotNull(), F.greatest(chapters - n, F.lit(1))).cast("long").alias("paid_episodes"),
    )


def purchase_target(stats_rows: DataFrame, paid_counts: DataFrame) -> DataFrame:
    """One row per statistics row: whether it yields a label, and the label.

    ``kept`` needs both lifetime purchases and paid episodes numeric and above 0;
    the label is their quotient. Rentals are not purchases and are ignored.
    """
    purchases = F.col("purchased_count").try_cast("double")
    paid = F.col("paid_episodes").try_cast("double")
    joined = stats_rows.select("ingest_seq", "novel_id", "purchased_count").join(
        paid_counts.select("novel_id", "paid_episodes"), "novel_id", "left"
    )
    kept = F.coalesce((purchases > 0) & (paid > 0), F.lit(False))
    return joined.select(
        "ingest_seq",
        "novel_id",
        kept.alias("kept"),
        F.when(kept, purchases / paid).cast("double").alias(TARGET),
    )
