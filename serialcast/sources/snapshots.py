"""Landed snapshot files and dated result snapshots.

* ``latest_snapshot_scan`` picks, from a listing of landed CSV files, the most
  recently modified ``{prefix}{table}_{run_id}.csv`` per table and prefix.
* ``paired_run_scan`` takes the run of the newest novels file and requires the
  episodes file of that same run, even when another episodes file is newer.
* ``write_dated_snapshot`` stores a dataset under ``snapshot_date=yyyyMMdd``
  (Seoul date by default), replacing only that date.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialcast.constants import COHORT_OF_PREFIX, FREE_PREFIX, PAID_PREFIX, RAW_TABLES


class EmptySnapshotError(RuntimeError):
    """Raised instead of storing a snapshot without rows."""


class MissingRunError(RuntimeError):
    """Raised when a required landed file is absent."""


def seoul_today() -> str:
    """Today's date in Seoul as ``yyyyMMdd``."""
    return _dt.datetime.now(ZoneInfo("Asia/Seoul")).strftime("%Y%m%d")


def _file_name(path_col: str = "path") -> F.Column:
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def latest_snapshot_scan(
    files: DataFrame, tables: tuple[str, ...] = RAW_TABLES, prefixes: tuple[str, ...] = (FREE_PREFIX, PAID_PREFIX)
) -> DataFrame:
    """``table_name, prefix, path, run_id, modified_at`` of the newest matching file per combination.

    A file matches (table, prefix) when its name is exactly
    ``prefix + table + '_' + stem + '.csv'``; the empty prefix never matches
    names starting with 'paid_'. The newest is the greatest ``modified_at``
    (ties: greater path); ``run_id`` is the stem.
    """
    name = _file_name()
    prefix = F.when(name.startswith(PAID_PREFIX), F.lit(PAID_PREFIX)).otherwise(F.lit(FREE_PREFIX))
    rest = F.expr(f"substring({'_name'}, length(prefix) + 1)")
    table = F.lit(None).cast("string")
    # Longest names first, so 'novel_stats_' is never read as another table.
    for t in sorted(tables, key=len, reverse=True):
        table = F.when(table.isNull() & F.col("_rest").startswith(t + "_"), F.lit(t)).otherwise(table)
    named = files.select("path", "modified_at", name.alias("_name")).withColumn("prefix", prefix)
    named = named.withColumn("_rest", rest).withColumn("table_name", table)
    stem = F.expr("substring(_rest, length(table_name) + 2, length(_rest) - length(table_name) - 5)")
    matches = (
        named.where(
            F.col("table_name").isNotNull()
            & F.col("_rest").endswith(".csv")
            & (F.length("_rest") > F.length("table_name") + 5)
            & F.col("prefix").isin(*prefixes)
        )
        .withColumn("run_id", stem)
    )
    newest = matches.groupBy("table_name", "prefix").agg(
        F.max_by(F.struct("path", "run_id", "modified_at"), F.struct("modified_at", "path")).alias("_f")
    )
    return newest.select("table_name", "prefix", "_f.path", "_f.run_id", "_f.modified_at")


def paired_run_scan(files: DataFrame, novels: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per prefix: the novels run of the newest novels file and its episodes, with row counts.

    The prefix gives no rows when the episodes file of that run is missing.
    """
    newest = latest_snapshot_scan(files, ("novels",)).select("prefix", "run_id")
    name = _file_name()
    episode_files = files.select(name.alias("_name"))
    has_episodes = newest.join(
        episode_files,
        F.col("_name") == F.concat(F.col("prefix"), F.lit("episodes_"), F.col("run_id"), F.lit(".csv")),
        "left_semi",
    )
    cohorts = files.sparkSession.createDataFrame(list(COHORT_OF_PREFIX.items()), "prefix string, cohort string")
    runs = has_episodes.join(F.broadcast(cohorts), "prefix")
    counts = (
        novels.groupBy("cohort", "run_id").agg(F.count("*").alias("_n")).withColumn("table_name", F.lit("novels"))
        .unionByName(
            episodes.groupBy("cohort", "run_id").agg(F.count("*").alias("_n")).withColumn("table_name", F.lit("episodes"))
        )
    )
    grid = runs.withColumn("table_name", F.explode(F.array(F.lit("novels"), F.lit("episodes"))))
    return grid.join(counts, ["cohort", "run_id", "table_name"], "left").select(
        "prefix", "table_name", "run_id", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("row_count")
    )


def write_dated_snapshot(df: DataFrame, path: str, snapshot_date: str | None = None) -> str:
    """Store ``df`` under ``path/snapshot_date=<date>``, replacing only that date; fails when empty.

    Returns the date written. Earlier dates are kept.
    """
    date = snapshot_date or seoul_today()
    if df.isEmpty():
        raise EmptySnapshotError(f"refusing to store an empty snapshot at {path} for {date}")
    (
        df.withColumn("snapshot_date", F.lit(date))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )
    return date


def read_snapshot(spark, path: str, snapshot_date: str | None = None) -> DataFrame:
    """One stored date (the newest when not given) of a dated snapshot folder."""
    all_dates = spark.read.parquet(path)
    if snapshot_date is None:
        snapshot_date = all_dates.agg(F.max("snapshot_date")).first()[0]
    return all_dates.where(F.col("snapshot_date") == F.lit(str(snapshot_date))).drop("snapshot_date")
