"""Landed responses to tables and to scoring results, on small hand-built responses.

All bodies below are made up for the tests; they imitate the collection site's
envelope (``{"code", "message", "result"}``) with drifting field names.
"""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from serialcast.operators import ingest as ing
from serialcast.plans.scoring import score_payloads

SCHEMA = (
    "run_id string, section string, kind string, novel_id string, page bigint, "
    "http_status int, crawled_at timestamp, body string"
)
T0 = datetime.datetime(2025, 4, 2, 12, 0, 0)
RUN = "20250402_213000"
FREE = "nv.free"


def envelope(result) -> str:
    return json.dumps({"code": "M000_00000", "message": "OK", "result": result}, ensure_ascii=False)


def detail(novel_id, info, status=200, minute=0, body=None):
    text = body if body is not None else envelope({"novelInfo": info})
    return (RUN, FREE, "detail", novel_id, None, status, T0 + datetime.timedelta(minutes=minute), text)


def chapters(novel_id, page, items, status=200, body=None):
    text = body if body is not None else envelope({"total": len(items), "list": items})
    return (RUN, FREE, "chapters", novel_id, page, status, T0, text)


def episode(i, access="FREE", views=100, likes=2, comments=1):
    return {"id": 9000 + i, "order": i, "title": f"{i}화", "accessType": access, "viewCount": views,
            "likeCount": likes, "commentCount": comments}


def landed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


class ViewsModel:
    """A stand-in model: prediction is a tenth of the early views."""

    def transform(self, df):
        return df.withColumn("prediction", F.col("free_views_1_10") / 10.0)


@pytest.fixture(scope="module")
def score_rows(spark):
    rows = [
        # Every detail response refused.
        detail("A", None, status=403, body=""),
        detail("A", None, status=429, minute=1, body=""),
        # No successful detail.
        detail("B", None, status=404, body=""),
        # A successful detail whose body is not JSON: quarantined.
        detail("C", None, body="{not json"),
        # Five free episodes only; the title carries edge marks and blanks to be cleaned.
        detail("D", {"novelTitle": "﻿  Title D  ", "penName": " Pen D"}),
        chapters("D", 1, [episode(i) for i in range(1, 6)]),
        # The first episode is paid: a leading run of 0.
        detail("E", {"title": "Title E", "author": "Author E"}),
        chapters("E", 1, [episode(1, "PAID")] + [episode(i) for i in range(2, 13)]),
        # Twelve free episodes, one refused replay beside a successful detail: scored.
        detail("F", None, status=403, minute=2, body=""),
        detail("F", {"title": "Title F", "author": "Author F", "genres": ["판타지"]}),
        chapters("F", 1, [episode(i) for i in range(1, 13)]),
        # A successful detail but no chapter pages at all.
        detail("G", {"title": "Title G", "author": "Author G"}),
    ]
    bounds = spark.createDataFrame([(0.0, 10_000.0)], "lower double, upper double")
    out = score_payloads(landed(spark, rows), ViewsModel(), bounds)
    return out, {r["novel_id"]: r.asDict() for r in out.collect()}


def test_score_payloads_schema(score_rows):
    out, _ = score_rows
    assert out.columns == [
        "run_id", "novel_id", "ok", "reason", "refusals", "title", "author", "leading_free_episodes",
        "predicted_paid_events_per_episode", "free_views_1_10", "support_band",
    ]


def test_score_payloads_one_row_per_request(score_rows):
    _, got = score_rows
    assert sorted(got) == ["A", "B", "C", "D", "E", "F", "G"]


@pytest.mark.parametrize(
    "novel_id,reason,title,author,leading",
    [
        ("A", "blocked", None, None, None),
        ("B", "unavailable", None, None, None),
        ("C", "unavailable", None, None, None),
        ("D", "too_few_free_episodes", "Title D", "Pen D", 5),
        ("E", "too_few_free_episodes", "Title E", "Author E", 0),
        ("G", "too_few_free_episodes", "Title G", "Author G", 0),
    ],
)
def test_score_payloads_failures(score_rows, novel_id, reason, title, author, leading):
    row = score_rows[1][novel_id]
    assert row["ok"] is False
    assert row["reason"] == reason
    assert (row["title"], row["author"], row["leading_free_episodes"]) == (title, author, leading)
    assert row["predicted_paid_events_per_episode"] is None and row["support_band"] is None


def test_score_payloads_scored(score_rows):
    row = score_rows[1]["F"]
    assert row["ok"] is True and row["reason"] is None
    assert (row["title"], row["author"], row["leading_free_episodes"]) == ("Title F", "Author F", 12)
    # Ten episodes of 100 views, divided by ten.
    assert row["predicted_paid_events_per_episode"] == 100
    assert row["support_band"] == "정상"


def test_quarantine_reasons(spark):
    rows = [
        detail("J1", None, body="{bad"),
        detail("J2", None, body=envelope({"novelInfo": [1, 2]})),
        detail("J3", {"title": "t"}),
        chapters("J3", 1, [], body="oops"),
        detail("J4", {"title": "t"}),
        chapters("J4", 1, [], body=envelope("text")),
        detail("J5", {"title": "t"}),
        chapters("J5", 1, [], body=envelope({"list": {"a": 1}})),
        detail("J6", {"title": "t"}),
        chapters("J6", 1, [], body=envelope({"list": [episode(1), 7]})),
        # A result without a list is not rejected.
        detail("J7", {"title": "t"}),
        chapters("J7", 1, [], body=envelope({"total": 0})),
    ]
    got = {r["novel_id"]: r["reason"] for r in ing.quarantine_payloads(landed(spark, rows)).collect()}
    assert got == {
        "J1": "detail_invalid_json",
        "J2": "detail_not_object",
        "J3": "chapters_invalid_json",
        "J4": "chapters_not_object",
        "J5": "list_not_array",
        "J6": "item_not_object",
    }


def test_quarantined_novels_leave_normalized_tables(spark):
    rows = [
        detail("K1", {"title": "kept"}),
        chapters("K1", 1, [episode(1)]),
        detail("K2", {"title": "rejected"}),
        chapters("K2", 1, [episode(1), "x"]),
    ]
    df = landed(spark, rows)
    assert {r["novel_id"] for r in ing.normalize_novels(df).collect()} == {"K1"}
    assert {r["novel_id"] for r in ing.normalize_episodes(df).collect()} == {"K1"}


def test_normalize_novels_aliases_and_status(spark):
    rows = [
        detail("N1", {"novelId": 77, "novelTitle": "Alias", "penName": "P", "view_count": 0,
                      "episodeCount": 12, "finish": True, "genre": "무협"}),
        detail("N2", {"id": "N2", "title": "Plain", "viewCount": "many", "pause": 1, "finish": 0}),
        detail("N3", {"id": "N3", "title": "Open", "finish": False}),
        detail("N4", {"id": "N4", "title": "Unknown"}),
        detail("N5", {"id": "N5", "title": "Explicit", "serializationStatus": "연재중", "finish": True}),
    ]
    got = {r["requested_id"]: r.asDict() for r in ing.normalize_novels(landed(spark, rows)).collect()}
    assert got["N1"]["novel_id"] == "77"
    assert (got["N1"]["title"], got["N1"]["author"]) == ("Alias", "P")
    assert got["N1"]["total_view_count"] == 0 and got["N1"]["chapter_count"] == 12
    assert got["N1"]["genres"] == "무협"
    # A value that does not cast is NULL, not the next alias.
    assert got["N2"]["total_view_count"] is None
    assert [got[k]["serialization_status"] for k in ("N1", "N2", "N3", "N4", "N5")] == [
        "완결", "연재중단", "연재중", None, "연재중",
    ]


def test_assemble_stops_after_first_short_page(spark):
    full = [episode(i) for i in range(1, 101)]
    rows = [
        detail("P1", {"title": "t"}),
        chapters("P1", 1, full),
        chapters("P1", 2, [episode(i) for i in range(101, 104)]),
        chapters("P1", 3, [episode(200)]),
        detail("P2", {"title": "t"}),
        chapters("P2", 1, [episode(1), episode(2)]),
        chapters("P2", 2, [episode(3)]),
    ]
    out = ing.assemble_chapter_pages(landed(spark, rows))
    counts = {r["novel_id"]: r["n"] for r in out.groupBy("novel_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {"P1": 103, "P2": 2}


def list_page(page, items, last, minute=0):
    body = json.dumps({"list": items, "last": last}, ensure_ascii=False)
    return (RUN, FREE, "list", None, page, 200, T0 + datetime.timedelta(minutes=minute), body)


def listed(nv, title="t", **extra):
    return {"nvSrl": nv, "nvTitle": title, **extra}


def test_list_items_drop_missing_ids_and_repeats_within_a_page(spark):
    rows = [
        list_page(1, [listed(101), listed(None), listed("101", "again"), listed(102)], 3),
        # A later landing of page 1 is ignored; the earliest one is read.
        list_page(1, [listed(999)], 3, minute=5),
        list_page(2, [listed(101), listed(103)], 3),
    ]
    items = ing.list_items(landed(spark, rows))
    got = sorted((r["page"], r["pos"], r["novel_id"], r["title"]) for r in items.collect())
    assert got == [(1, 0, "101", "t"), (1, 3, "102", "t"), (2, 0, "101", "t"), (2, 1, "103", "t")]


def test_page_walk_stops_at_the_page_reaching_its_total(spark):
    rows = [list_page(p, [listed(100 + p)], 3) for p in (1, 2, 3, 4)]
    items = ing.list_items(landed(spark, rows))

    def walk(start, most):
        return sorted(r["page"] for r in ing.list_page_range(items, start, most).collect())

    assert walk(1, None) == [1, 2, 3]
    assert walk(2, None) == [2, 3]
    assert walk(1, 2) == [1, 2]


@pytest.mark.parametrize(
    "raw,expected",
    [(None, None), ("0", False), ("007", True), ("00", False), ("false", True), ("", False), (0, False),
     (2.5, True), (True, True), (False, False), ([], False), ([0], True), ({}, False), ({"a": 1}, True)],
)
def test_flag_truthiness(spark, raw, expected):
    rows = [list_page(1, [listed(1, nvOptFinish=raw)], 1)]
    got = ing.coerce_flags(ing.list_items(landed(spark, rows))).where(F.col("flag") == "nvOptFinish").first()
    assert got["value"] is expected


def test_label_lists_flatten(spark):
    rows = [
        detail("L1", {"genres": ["판타지", {"id": 1, "title": "무협"}], "tags": [{"id": 2, "title": "회귀"}]}),
        detail("L2", {"genre": "로맨스", "tags": None}),
        detail("L3", {"genres": [], "tags": [{"id": 3}]}),
    ]
    got = {r["requested_id"]: (r["genres"], r["tags"]) for r in ing.flatten_label_lists(landed(spark, rows)).collect()}
    assert got["L1"] == ("판타지,무협", "회귀")
    assert got["L2"] == ("로맨스", "")
    assert got["L3"] == ("", '{"id":3}')


def test_episode_access_type_derivation(spark):
    items = [
        {"id": 1, "order": 1, "accessType": "PAID", "free": True},
        {"id": 2, "order": 2, "free": True},
        {"id": 3, "order": 3, "free": "0"},
        {"id": 4, "order": 4},
        {"id": 5, "no": 5, "free": 1, "view_count": "12"},
        {"id": 6, "order": 6, "free": None, "viewCount": "lots"},
    ]
    rows = [detail("E1", {"title": "t"}), chapters("E1", 1, items)]
    got = {r["episode_id"]: r.asDict() for r in ing.normalize_episodes(landed(spark, rows)).collect()}
    assert [got[str(i)]["access_type"] for i in range(1, 7)] == ["PAID", "FREE", "PAID", None, "FREE", "PAID"]
    # Values are cast: text holding a number gives the number, other text gives NULL.
    assert got["5"]["order_index"] == 5 and got["5"]["view_count"] == 12
    assert got["6"]["view_count"] is None


def test_list_item_statistics_are_typed(spark):
    item = listed(7, nvSumEntry=12, nvSumScore="4.5", nvSumPurchased="many", nvGnMain="판타지", nvOptAdult="1")
    stats = ing.normalize_stats(ing.list_items(landed(spark, [list_page(1, [item], 1)]))).first()
    assert (stats["novel_id"], stats["entry_count"], stats["score"]) == ("7", 12, 4.5)
    assert stats["purchased_count"] is None and stats["genre_main"] == "판타지"
    assert stats["is_adult"] is True and stats["is_finished"] is None


def test_paid_serials_cut_at_first_paid_and_ignore_later_pages(spark):
    paid = "pl.serial_end"

    def paid_row(kind, novel_id, page, body):
        return (RUN, paid, kind, novel_id, page, 200, T0, body)

    # Page 1 is full and holds the first paid episode; page 2 is malformed but never examined.
    first = [episode(1), {**episode(2), "accessType": None}, episode(3, "PAID"), episode(4)]
    first += [episode(i) for i in range(5, 101)]
    rows = [
        paid_row("detail", "S1", None, envelope({"novelInfo": {"title": "Paid"}})),
        paid_row("chapters", "S1", 1, envelope({"list": first})),
        paid_row("chapters", "S1", 2, "not json"),
    ]
    df = landed(spark, rows)
    assert ing.quarantine_payloads(df).count() == 0
    run = ing.LandedIngest(df)
    kept = sorted(r["order_index"] for r in run.episodes.collect())
    # NULL access does not cut; the first PAID one and everything after it go.
    assert kept == [1, 2]
    assert [r["outcome"] for r in run.outcomes.collect()] == ["done"]


def test_ingest_outcomes_per_requested_id(spark):
    rows = [
        list_page(1, [listed("A"), listed("B"), listed("F"), listed("Q")], 1),
        detail("A", None, status=403, body=""),
        detail("B", None, status=500, body=""),
        detail("F", {"title": "ok"}),
        chapters("F", 1, [episode(i) for i in range(1, 4)]),
        detail("Q", {"title": "bad"}),
        chapters("Q", 1, [episode(1), 5]),
        # Fetched without being listed: no statistics row.
        detail("Z", {"title": "unlisted"}),
        chapters("Z", 1, [episode(1)]),
    ]
    run = ing.LandedIngest(landed(spark, rows))
    got = {r["novel_id"]: (r["outcome"], r["episode_rows"], r["stats_row"]) for r in run.outcomes.collect()}
    assert got == {
        "A": ("blocked", 0, False),
        "B": ("unavailable", 0, True),
        "F": ("done", 3, True),
        "Q": ("rejected", 0, True),
        "Z": ("done", 1, False),
    }
    assert {r["novel_id"] for r in run.stats.collect()} == {"B", "F", "Q"}
    assert {r["novel_id"] for r in run.rejects.collect()} == {"Q"}
