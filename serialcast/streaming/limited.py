"""Ingest of landed responses in calls of limited size, with a ledger between them.

The order in which novels are taken follows from the list pages alone, so a call that
stopped before its ledger was written is simply done again: it takes the same novels
and replaces what it had written. Only the bodies of the novels that a call takes are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialcast.operators import ingest as ing
from serialcast.operators import requests as req
from serialcast.streaming.ingest import IngestStore

NOVEL_KEY = ["run_id", "novel_id"]
LEDGER = "run_id string, novel_id string, call long, outcome string, episode_rows long"


def ingest_calls(store: IngestStore, landed: DataFrame, novel_limit: int = 10, calls: int | None = None, keep=None) -> int:
    """Take the next ``calls`` calls of every run (all that are left when None) in one go.

    Each call finishes up to ``novel_limit`` new novels of a run (0: no limit). Novels with
    a request that stays refused are not finished and are looked at again next time.
    Returns how many novels were finished.
    """
    keep = keep or (lambda df: df)
    done = store.read("ledger", LEDGER)
    batch = done.agg(F.max("batch_id")).first()[0]
    batch = 0 if batch is None else batch + 1
    states = req.novel_states(landed).where(~F.col("refused"))
    items = keep(ing.items_in_range(ing.list_items(landed), 1, None))
    places = items.groupBy(*NOVEL_KEY).agg(F.min(F.struct("page", "pos")).alias("_p")).select(*NOVEL_KEY, "_p.*")
    plan = req.call_plan(states.join(done, NOVEL_KEY, "left_anti"), places, novel_limit)
    if calls is not None:
        plan = plan.where(F.col("call") <= calls)
    earlier = done.groupBy("run_id").agg(F.max("call").alias("_earlier"))
    plan = plan.join(earlier, "run_id", "left").select(
        *NOVEL_KEY, (F.col("call") + F.coalesce("_earlier", F.lit(0))).alias("call")
    )
    plan = keep(plan)
    if plan.isEmpty():
        return 0
    responses = landed.where(F.col("kind") != "list").join(plan.select(*NOVEL_KEY), NOVEL_KEY, "left_semi")
    result = ing.LandedIngest(responses.unionByName(landed.where(F.col("kind") == "list")), keep=keep)
    taken = plan.select(*NOVEL_KEY)
    store.write(result.novels.join(taken.withColumnRenamed("novel_id", "requested_id"), ["run_id", "requested_id"], "left_semi"), "novels", batch)
    store.write(result.episodes, "episodes", batch)
    store.write(result.stats.join(taken, NOVEL_KEY, "left_semi"), "novel_stats", batch)
    store.write(result.rejects, "rejects", batch)
    ledger = plan.join(result.outcomes, NOVEL_KEY).select(*NOVEL_KEY, "call", "outcome", "episode_rows")
    # The ledger goes after the data: a novel counts as finished only once its rows are stored.
    store.write(ledger, "ledger", batch)
    return plan.count()


def call_report(store: IngestStore, landed: DataFrame) -> DataFrame:
    """``call_no``, outcome and episode rows of every (run, novel) asked for; refused ones have no call."""
    done = store.read("ledger", LEDGER).withColumnRenamed("call", "call_no")
    states = req.novel_states(landed)
    return states.join(done, NOVEL_KEY, "left").select(
        *NOVEL_KEY, "call_no", F.coalesce("outcome", F.lit("blocked")).alias("outcome"),
        F.coalesce("episode_rows", F.lit(0)).alias("episode_rows"),
    )
