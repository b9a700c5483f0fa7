"""Request states, worklists and limited ingest. All responses are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from serialcast import jobs
from serialcast.operators import ingest as ing
from serialcast.plans import scoring
from serialcast.streaming import limited
from serialcast.streaming.ingest import IngestStore
from tests.test_landed import chapters, detail, episode, landed, list_page, listed


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def refused(spark):
    """Novels 1 to 6: fetched, refused, refused then answered, a refused page, gone, never asked for."""
    info = {"title": "Made up"}
    rows = [
        list_page(1, [listed(str(i)) for i in range(1, 7)], 1),
        detail("1", info), chapters("1", 1, [episode(i) for i in range(12)]),
        # The same refusal twice is a replay.
        detail("2", None, 403, body=""), detail("2", None, 429, 1, ""), detail("2", None, 429, 1, ""),
        detail("3", None, 429, body=""), detail("3", info, minute=1), chapters("3", 1, [episode(i) for i in range(3)]),
        detail("4", info), chapters("4", 1, [episode(i) for i in range(100)]), chapters("4", 2, [], 403, ""),
        detail("5", None, 403, body=""), detail("5", None, 404, 1, ""),
    ]
    return landed(spark, rows)


def test_scores_tell_refused_novels_from_unusable_ones(spark, refused):
    class Constant:
        def transform(self, df):
            return df.withColumn("prediction", F.lit(7.4))

    bounds = spark.createDataFrame([(0.0, 1e9)], "lower double, upper double")
    got = scoring.score_payloads(refused, Constant(), bounds, keep=jobs.materialize, refused_pages=True)
    assert _rows(got.fillna("", ["reason"]), "novel_id", "reason", "refusals", "leading_free_episodes") == [
        ("1", "", 0, 12), ("2", "blocked", 2, None), ("3", "too_few_free_episodes", 1, 3), ("4", "blocked", 1, None),
        ("5", "unavailable", 1, None),
    ]
    # Without looking at pages, the novel with a refused page counts as fetched.
    plain = scoring.score_payloads(refused, Constant(), bounds, keep=jobs.materialize)
    assert plain.where("novel_id = '4'").first()["reason"] != "blocked"


def _stored(store):
    return {t: _rows(store.read(t).drop("batch_id"), *sorted(store.read(t).drop("batch_id").columns)) for t in ("episodes", "novels", "ledger")}


def test_limited_calls_take_the_same_novels_however_they_are_stopped(spark, refused, tmp_path):
    one_go = IngestStore(spark, str(tmp_path / "one"))
    assert limited.ingest_calls(one_go, refused, 2, keep=jobs.materialize) == 3
    assert _rows(limited.call_report(one_go, refused).fillna(0, ["call_no"]), "novel_id", "call_no", "outcome") == [
        ("1", 1, "done"), ("2", 0, "blocked"), ("3", 1, "done"), ("4", 0, "blocked"), ("5", 2, "unavailable"),
    ]
    steps = IngestStore(spark, str(tmp_path / "steps"))
    assert limited.ingest_calls(steps, refused, 2, calls=1, keep=jobs.materialize) == 2

    class Stops(IngestStore):
        def write(self, df, name, batch_id):
            if name == "ledger":
                raise KeyboardInterrupt
            super().write(df, name, batch_id)

    with pytest.raises(KeyboardInterrupt):
        limited.ingest_calls(Stops(spark, steps.root), refused, 2, calls=1, keep=jobs.materialize)
    assert limited.ingest_calls(steps, refused, 2, calls=1, keep=jobs.materialize) == 1
    assert limited.ingest_calls(steps, refused, 2, calls=1, keep=jobs.materialize) == 0
    assert _stored(steps) == _stored(one_go)


def test_all_calls_write_what_one_ingest_writes(spark, small_dir, tmp_path):
    tables = jobs._tables(spark, small_dir).landed_payloads
    store = IngestStore(spark, str(tmp_path / "calls"))
    limited.ingest_calls(store, tables, 3, keep=jobs.materialize)
    whole = ing.LandedIngest(tables, keep=jobs.materialize)
    columns = ["run_id", "novel_id", "page", "pos", "episode_id"]
    assert _rows(store.read("episodes").fillna(""), *columns) == _rows(whole.episodes.fillna(""), *columns)
    sizes = store.read("ledger").groupBy("run_id", "call").count().collect()
    last = {}
    for r in sizes:
        last[r["run_id"]] = max(last.get(r["run_id"], 0), r["call"])
    assert all(r["count"] == 3 for r in sizes if r["call"] < last[r["run_id"]])
