"""Resumable streaming ingest over landed files.

A stream that is stopped mid-way and resumed writes the same tables as one
uninterrupted stream over the same files; over files landed in arrival order
both equal the one-shot batch result.
"""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from serialcast.operators import ingest as ing
from serialcast.sources.tables import read_table
from serialcast.streaming import ingest as stream_ingest
from tests.test_landed import chapters, detail, episode, landed, list_page, listed

OUTCOME_COLUMNS = ["run_id", "novel_id", "outcome", "episode_rows", "stats_row"]


def _rows(df):
    cols = sorted(df.columns)
    text = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in cols]
    return sorted(tuple(r) for r in df.select(*text).collect())


def _land_in_arrival_order(spark, landed, source, parts=4):
    """Write the responses as separate files, oldest first, as a collector would land them."""
    stamps = sorted(r[0] for r in landed.select("crawled_at").distinct().collect())
    step = max(1, -(-len(stamps) // parts))
    for i in range(0, len(stamps), step):
        lo, hi = stamps[i], stamps[min(i + step, len(stamps)) - 1]
        landed.where(F.col("crawled_at").between(lo, hi)).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)


def _tables(store):
    return {
        "outcomes": stream_ingest.read_outcomes(store).select(*OUTCOME_COLUMNS),
        "novels": stream_ingest.read_table(store, "novels"),
        "episodes": stream_ingest.read_table(store, "episodes"),
        "rejects": stream_ingest.read_table(store, "rejects"),
    }


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def streamed(spark, request, tmp_path_factory):
    folder = request.getfixturevalue(request.param)
    landed = read_table(spark, folder, "landed_payloads")
    base = tmp_path_factory.mktemp("stream")
    source = str(base / "landed")
    _land_in_arrival_order(spark, landed, source)
    whole = stream_ingest.run_landed_ingest(spark, source, str(base / "whole"), max_files_per_trigger=1)
    resumed_root = str(base / "resumed")
    stream_ingest.run_landed_ingest(spark, source, resumed_root, max_files_per_trigger=1, stop_after=2)
    resumed = stream_ingest.run_landed_ingest(spark, source, resumed_root, max_files_per_trigger=1)
    return landed, _tables(whole), _tables(resumed), resumed


@pytest.mark.parametrize("name", ["outcomes", "novels", "episodes", "rejects"])
def test_resumed_stream_equals_uninterrupted(streamed, name):
    _, whole, resumed, _ = streamed
    assert _rows(resumed[name]) == _rows(whole[name])


def test_stream_equals_batch(streamed):
    landed, whole, _, _ = streamed
    batch = ing.LandedIngest(landed)
    assert _rows(whole["outcomes"]) == _rows(batch.outcomes.select(*OUTCOME_COLUMNS))
    assert _rows(whole["novels"]) == _rows(batch.novels)
    assert _rows(whole["episodes"]) == _rows(batch.episodes)


def test_no_id_finished_twice(streamed):
    store = streamed[3]
    ledger = stream_ingest.read_table(store, "ledger")
    assert ledger.count() == ledger.select("run_id", "novel_id").distinct().count()


def test_list_page_landing_after_its_novel_still_gives_stats(spark, small_dir, tmp_path):
    landed = read_table(spark, small_dir, "landed_payloads")
    source = str(tmp_path / "landed")
    # Details and chapter pages first, list pages last.
    landed.where(F.col("kind") != "list").coalesce(1).write.parquet(source)
    time.sleep(1.1)
    landed.where(F.col("kind") == "list").coalesce(1).write.mode("append").parquet(source)
    store = stream_ingest.run_landed_ingest(spark, source, str(tmp_path / "store"), max_files_per_trigger=1)
    batch = ing.LandedIngest(landed)
    assert _rows(stream_ingest.read_outcomes(store).select(*OUTCOME_COLUMNS)) == _rows(
        batch.outcomes.select(*OUTCOME_COLUMNS)
    )
    assert _rows(stream_ingest.read_table(store, "novel_stats")) == _rows(batch.stats)


def test_tables_do_not_depend_on_the_order_in_which_responses_land(spark, tmp_path):
    # Made-up responses: A is listed on both pages, and a refused detail of B is tried again later.
    late_page = [list_page(2, [listed("A", nvSumEntry=7), listed("C")], last=2), detail("B", None, status=404, body="")]
    early_page = [
        list_page(1, [listed("A", nvSumEntry=3), listed("B")], last=2),
        *[detail(i, {"title": i, "author": "someone"}, minute=1) for i in "AB"],
        *[chapters(i, 1, [episode(k) for k in range(3)]) for i in "AB"],
    ]
    source = str(tmp_path / "landed")
    for rows in (late_page, early_page):
        landed(spark, rows).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)
    batch = ing.LandedIngest(spark.read.parquet(source))
    assert batch.stats.count() == 3
    for _ in range(2):
        # The second pass finds nothing new and leaves the tables as they are.
        store = stream_ingest.run_landed_ingest(spark, source, str(tmp_path / "store"), max_files_per_trigger=1)
        assert _rows(stream_ingest.read_table(store, "novel_stats")) == _rows(batch.stats)
        assert _rows(stream_ingest.read_outcomes(store)) == _rows(batch.outcomes)
        assert _rows(stream_ingest.read_table(store, "episodes")) == _rows(batch.episodes)
        lists = stream_ingest.run_stats_ingest(spark, source, str(tmp_path / "lists"), max_files_per_trigger=1)
        assert _rows(stream_ingest.read_table(lists, "novel_stats")) == _rows(ing.stats_snapshot(spark.read.parquet(source)))
