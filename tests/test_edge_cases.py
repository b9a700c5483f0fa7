"""Edge cases of text cleaning, flags, prices, stored datasets and the linear models, on made-up values."""

from __future__ import annotations

import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from serialcast import jobs
from serialcast.constants import TARGET, dataset_columns
from serialcast.functions import json as js
from serialcast.functions.text import clean_text
from serialcast.plans import models as mdl
from serialcast.sources.snapshots import read_snapshot
from serialcast.sources.tables import RawTables, inputs_key


def test_mark_before_a_final_newline_stays(spark):
    row = spark.createDataFrame([("abc﻿\n",)], "t string").select(clean_text("t")).first()
    assert row[0] == "abc﻿"


def test_zero_with_a_newline_is_a_non_empty_string(spark):
    flags = spark.createDataFrame([('"0"',), ('"0\\n"',), ('"00"',)], "j string").select(js.truthy(F.parse_json("j")))
    assert [r[0] for r in flags.collect()] == [False, True, False]


def test_ridge_equals_the_closed_form(spark):
    rng = np.random.default_rng(4)
    rows = [
        (f"N{i}", 20, f"g{i % 5}", int(rng.integers(1000, 90_000)), float(rng.random()), float(rng.random()),
         int(rng.integers(10, 900)), int(rng.integers(1, 99)), float(rng.random() * 400))
        for i in range(150)
    ]
    schema = (
        "novel_id string, leading_free_episodes bigint, genres string, free_views_1_10 bigint, retention_1_to_10 double, "
        f"retention_1_to_3 double, likes_1_10 bigint, comments_1_10 bigint, {TARGET} double"
    )
    labeled = spark.createDataFrame(rows, schema).select(*dataset_columns(with_target=True))
    out = mdl.ridge(alpha=1.0).fit(labeled).model.transform(labeled)
    got = out.select(mdl.FEATURES, mdl.LOG_PREDICTION, F.log1p(TARGET)).collect()
    x, y = np.array([r[0].toArray() for r in got]), np.array([r[2] for r in got])
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    assert np.allclose([r[1] for r in got], centred @ weights + y.mean(), atol=1e-4)


def test_built_datasets_are_stored_by_date(spark, small_dir, tmp_path):
    free = jobs.build_free_dataset(spark, small_dir, out_dir=str(tmp_path))
    labeled = jobs.build_labeled_dataset(spark, small_dir, out_dir=str(tmp_path))
    for name, built in (("free_dataset", free), ("labeled_dataset", labeled)):
        stored = read_snapshot(spark, str(tmp_path / name))
        assert stored.columns == built.columns and stored.exceptAll(built).isEmpty() and stored.count() == built.count()
    assert not read_snapshot(spark, str(tmp_path / "labeled_funnel")).isEmpty()


def test_changed_input_files_are_told_apart(spark, small_dir, tmp_path):
    for name in ("novels", "episodes", "novel_stats"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    tables = lambda: inputs_key(RawTables(spark, str(tmp_path)), jobs.MODEL_TABLES)
    before = tables()
    assert before == tables()
    os.utime(tmp_path / "novels.parquet", (1, 1))
    spark.catalog.refreshByPath(str(tmp_path))
    assert before != tables()
