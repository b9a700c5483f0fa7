"""One history of every serial's details across collection runs: what changed, and from which run on.

A serial keeps one details row per run that holds it, the first that landed. Neighbouring
runs with equal details are one version. A stored version remembers its runs, so a run
can be added at any time, also one from before the newest: versions are split, joined
or extended as if all runs had been read at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serialcast.operators.sequences import dedupe_keep_first
from serialcast.sources.publication import Publication

SERIAL = ["cohort", "novel_id"]
DETAILS = ["title", "author", "genres", "serialization_status"]


def seen_details(novels: DataFrame) -> DataFrame:
    """The details of each serial in each run: its first landed row there."""
    rows = novels.select(*SERIAL, "run_id", "ingest_seq", *DETAILS)
    return dedupe_keep_first(rows, [*SERIAL, "run_id"]).drop("ingest_seq")


def versions_of(seen: DataFrame) -> DataFrame:
    """Versions from details with one row per serial and run; ``run_ids`` has the runs that show each.

    A serial has at most one row a run here, so windows over a serial stay short.
    """
    by_run = Window.partitionBy(*SERIAL).orderBy("run_id")
    before = seen.withColumn("_before", F.lag(F.struct(*DETAILS)).over(by_run))
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in DETAILS])
    )
    nothing = F.array().cast("array<string>")
    changed = before.withColumn("changed", F.when(F.col("_before").isNull(), nothing).otherwise(differing))
    starts = F.col("_before").isNull() | (F.size("changed") > 0)
    numbered = changed.withColumn("version", F.sum(starts.cast("long")).over(by_run))
    versions = numbered.groupBy(*SERIAL, "version").agg(
        F.min_by(F.struct(*DETAILS, "changed"), "run_id").alias("_at"),
        F.sort_array(F.collect_list("run_id")).alias("run_ids"),
    )
    start = F.col("run_ids")[0]
    following = F.lead(start).over(Window.partitionBy(*SERIAL).orderBy("version"))
    return versions.select(
        *SERIAL, "version", *[f"_at.{c}" for c in DETAILS], start.alias("valid_from_run_id"),
        following.alias("valid_to_run_id"), F.size("run_ids").cast("long").alias("runs"), "_at.changed", "run_ids",
    )


class SerialHistory:
    """A stored history, brought up to date run by run."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Publication(spark, root)

    def _seen(self) -> DataFrame:
        return self.store.read("versions").select(*SERIAL, F.explode("run_ids").alias("run_id"), *DETAILS)

    def lacking(self, novels: DataFrame) -> DataFrame:
        """The rows of runs that the history does not have, or may have in part as they are the newest."""
        if self.store.current() is None:
            return novels
        newest = novels.groupBy("cohort").agg(F.max("run_id").alias("run_id"))
        # A row per run: Spark broadcasts this list where it is short.
        done = self._seen().select("cohort", "run_id").distinct().join(newest, ["cohort", "run_id"], "left_anti")
        return novels.join(done, ["cohort", "run_id"], "left_anti")

    def add(self, novels: DataFrame) -> None:
        """Add the runs in ``novels``. What the history has of a run stays; a run added again changes nothing."""
        seen = seen_details(novels).withColumn("_added", F.lit(1))
        if self.store.current() is not None:
            both = self._seen().withColumn("_added", F.lit(0)).unionByName(seen)
            # One shuffle by serial serves this grouping and the windows after it.
            seen = dedupe_keep_first(both.repartition(*SERIAL), [*SERIAL, "run_id"], "_added")
        draft = self.store.draft()
        versions_of(seen.drop("_added")).write.parquet(f"{draft}/versions")
        self.store.publish(draft)

    def read(self) -> DataFrame:
        """One row per serial and version."""
        return self.store.read("versions").drop("run_ids")
