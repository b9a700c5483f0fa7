"""Reading the raw tables of a data folder.

A data folder holds one Parquet dataset per table (``{folder}/{name}.parquet``).
Reads are lazy: Catalyst prunes columns and pushes run filters into each scan.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialcast.constants import FREE_COHORT, PAID_COHORT, SECTION_OF_COHORT


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of a data folder as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy handles on the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def novels(self) -> DataFrame:
        return self.table("novels")

    @cached_property
    def episodes(self) -> DataFrame:
        return self.table("episodes")

    @cached_property
    def novel_stats(self) -> DataFrame:
        return self.table("novel_stats")

    @cached_property
    def landed_payloads(self) -> DataFrame:
        return self.table("landed_payloads")

    @cached_property
    def interrupted_payloads(self) -> DataFrame:
        return self.table("interrupted_payloads")

    @cached_property
    def score_requests(self) -> DataFrame:
        return self.table("score_requests")

    @cached_property
    def search_queries(self) -> DataFrame:
        return self.table("search_queries")

    @cached_property
    def snapshot_files(self) -> DataFrame:
        return self.table("snapshot_files")


def inputs_key(tables: RawTables, names: tuple[str, ...]) -> str:
    """A short digest of which files the named tables consist of, from file listings alone."""
    spark = tables.spark
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = hashlib.sha256()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables.folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        changed, size = fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()
        found.update(f"{fs.makeQualified(path)} {changed} {size}\n".encode())
        for file in sorted(tables.table(name).inputFiles()):
            found.update(f"{file}\n".encode())
    return found.hexdigest()[:16]


def newest_run(novels: DataFrame, cohort: str) -> str | None:
    """The greatest run id of a cohort in the novels table.

    Run ids are ``yyyyMMdd_HHmmss`` text, so the greatest is the newest. The
    value is resolved once (a single-row aggregate) so that later scans get a
    literal filter they can push down and prune partitions with.
    """
    row = novels.where(F.col("cohort") == cohort).agg(F.max("run_id").alias("r")).first()
    return row["r"] if row else None


def newest_stats_run(stats: DataFrame, section: str) -> str | None:
    """The greatest run id among statistics snapshots of one section."""
    row = stats.where(F.col("section") == section).agg(F.max("run_id").alias("r")).first()
    return row["r"] if row else None


def cohort_slice(df: DataFrame, cohort: str, run_id: str | None) -> DataFrame:
    """Rows of one cohort and run of a raw novels/episodes table."""
    return df.where((F.col("cohort") == cohort) & (F.col("run_id") == F.lit(run_id)))


def stats_slice(stats: DataFrame, section: str, run_id: str | None) -> DataFrame:
    """Rows of one statistics snapshot."""
    return stats.where((F.col("section") == section) & (F.col("run_id") == F.lit(run_id)))


def newest_cohort_slices(tables: RawTables, cohort: str) -> tuple[DataFrame, DataFrame, str | None]:
    """Novels and episodes of a cohort's newest run (the run is chosen from novels)."""
    run = newest_run(tables.novels, cohort)
    return cohort_slice(tables.novels, cohort, run), cohort_slice(tables.episodes, cohort, run), run


def newest_stats_slice(tables: RawTables, cohort: str = PAID_COHORT) -> DataFrame:
    """The newest statistics snapshot of the section matching a cohort."""
    section = SECTION_OF_COHORT[cohort]
    return stats_slice(tables.novel_stats, section, newest_stats_run(tables.novel_stats, section))


__all__ = [
    "FREE_COHORT",
    "PAID_COHORT",
    "RawTables",
    "cohort_slice",
    "inputs_key",
    "newest_cohort_slices",
    "newest_run",
    "newest_stats_run",
    "newest_stats_slice",
    "read_table",
    "stats_slice",
]
