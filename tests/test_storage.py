"""Sinks and scans: run slices, guarded appends, dated snapshots and typed CSV."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from serialcast.sources import csv as csv_source
from serialcast.sources import sinks
from serialcast.sources import snapshots as snap

ROWS = "novel_id string, title string, run_id string, cohort string"


def test_run_slices_replace_only_their_slice(spark, tmp_path):
    path = str(tmp_path / "episodes")
    first = spark.createDataFrame(
        [("1", "a", "r1", "free"), ("2", "b", "r1", "free"), ("3", "c", "r2", "free"), ("4", "d", "r1", "paid")], ROWS
    )
    sinks.write_run_slices(first, path)
    sinks.write_run_slices(spark.createDataFrame([("9", "z", "r1", "free")], ROWS), path)
    got = {(r["cohort"], r["run_id"]): sorted(r["ids"]) for r in spark.read.parquet(path).groupBy("cohort", "run_id")
           .agg(F.collect_list("novel_id").alias("ids")).collect()}
    assert got == {("free", "r1"): ["9"], ("free", "r2"): ["3"], ("paid", "r1"): ["4"]}


def test_guarded_append(spark, tmp_path):
    path = str(tmp_path / "novels")
    batch = spark.createDataFrame([("1", "a", "r1", "free")], ROWS)
    assert sinks.guarded_append(batch.limit(0), path) is False
    assert sinks.stored_columns(spark, path) is None
    assert sinks.guarded_append(batch, path) is True
    assert sinks.guarded_append(batch.withColumn("title", F.lit("b")), path) is True
    with pytest.raises(sinks.SchemaMismatchError):
        sinks.guarded_append(batch.select("title", "novel_id", "run_id", "cohort"), path)
    with pytest.raises(sinks.SchemaMismatchError):
        sinks.guarded_append(batch.withColumn("extra", F.lit(1)), path)
    stored = spark.read.parquet(path)
    assert stored.columns == ["novel_id", "title", "run_id", "cohort"]
    assert sorted(r["title"] for r in stored.collect()) == ["a", "b"]


def test_dated_snapshots_keep_other_dates(spark, tmp_path):
    path = str(tmp_path / "dataset")
    one = spark.createDataFrame([("1",), ("2",)], "novel_id string")
    snap.write_dated_snapshot(one, path, "20250401")
    snap.write_dated_snapshot(one.limit(1), path, "20250402")
    snap.write_dated_snapshot(one, path, "20250402")
    counts = {r["snapshot_date"]: r["count"] for r in spark.read.parquet(path)
              .groupBy(F.col("snapshot_date").cast("string").alias("snapshot_date")).count().collect()}
    assert counts == {"20250401": 2, "20250402": 2}
    assert snap.read_snapshot(spark, path).count() == 2
    with pytest.raises(snap.EmptySnapshotError):
        snap.write_dated_snapshot(one.limit(0), path, "20250403")


def test_typed_csv_scan_keeps_ids_as_text(spark, tmp_path):
    path = str(tmp_path / "csv")
    text = spark.createDataFrame(
        [("0012", "제목", "10.0", ""), ("34", "b", "7", "3")],
        "`﻿novel_id` string, title string, chapter_count string, like_count string",
    )
    csv_source.write_csv(text, path)
    schema = "novel_id string, title string, chapter_count bigint, like_count bigint"
    got = {r["novel_id"]: r.asDict() for r in csv_source.typed_csv_scan(spark, path, schema).collect()}
    assert got["0012"] == {"novel_id": "0012", "title": "제목", "chapter_count": 10, "like_count": None}
    assert got["34"]["like_count"] == 3
    subset = csv_source.typed_csv_scan(spark, path, schema, columns=["like_count", "novel_id"])
    assert subset.columns == ["like_count", "novel_id"]


def test_seoul_today_is_a_date_stamp():
    stamp = snap.seoul_today()
    assert len(stamp) == 8 and datetime.datetime.strptime(stamp, "%Y%m%d")


def test_loading_an_incomplete_bundle_names_every_missing_part(spark, tmp_path):
    from serialcast.plans.scoring import BundleError, load_bundle

    folder = str(tmp_path / "bundle")
    spark.createDataFrame([("ridge",)], "model string").write.parquet(f"{folder}/metadata")
    spark.createDataFrame([("1",)], "novel_id string").write.parquet(f"{folder}/catalog")
    with pytest.raises(BundleError) as err:
        load_bundle(spark, folder)
    for part in ("pipeline", "metrics", "catalog_meta"):
        assert part in str(err.value)
    assert "metadata" not in str(err.value).split("lacks:")[1]


FILES = "path string, modified_at timestamp"


def _t(day, hour=0):
    return datetime.datetime(2025, 3, day, hour)


def test_latest_snapshot_scan_by_modification_and_prefix(spark):
    # Made-up landed file names and times.
    files = spark.createDataFrame([
        ("raw/novels_20250301_000000.csv", _t(2)),
        ("raw/novels_20250315_000000.csv", _t(16)),
        ("raw/novels_20250320_000000.csv", _t(10)),
        ("raw/paid_novels_20250303_000000.csv", _t(20)),
        ("raw/novel_stats_20250318_000000.csv", _t(19)),
        ("raw/novels_notes.txt", _t(25)),
    ], FILES)
    got = {(r["table_name"], r["prefix"]): r["run_id"] for r in snap.latest_snapshot_scan(files).collect()}
    # The newest by modification time wins, not the greatest run id; prefixes never mix.
    assert got == {
        ("novels", ""): "20250315_000000",
        ("novels", "paid_"): "20250303_000000",
        ("novel_stats", ""): "20250318_000000",
    }


def test_paired_run_scan_takes_episodes_of_the_same_run(spark):
    files = spark.createDataFrame([
        ("raw/novels_r1.csv", _t(2)),
        ("raw/episodes_r1.csv", _t(2)),
        ("raw/episodes_r0.csv", _t(5)),
        ("raw/paid_novels_p1.csv", _t(3)),
    ], FILES)
    novels = spark.createDataFrame([("1", "r1", "free"), ("2", "r1", "free"), ("3", "p1", "paid")],
                                   "novel_id string, run_id string, cohort string")
    episodes = spark.createDataFrame([("1", "r1", "free"), ("9", "r0", "free")], "novel_id string, run_id string, cohort string")
    got = sorted(tuple(r) for r in snap.paired_run_scan(files, novels, episodes).collect())
    # A newer episodes file of another run is ignored; the paid prefix has no partner and gives nothing.
    assert got == [("", "episodes", "r1", 1), ("", "novels", "r1", 2)]
