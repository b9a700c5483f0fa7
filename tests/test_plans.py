"""Physical plans: no Python UDFs in the hot jobs, and episode scans pruned to the columns used."""

from __future__ import annotations

import re

import pytest

from serialcast import jobs

HOT_JOBS = [
    jobs.dedupe_keep_first,
    jobs.leading_free_run,
    jobs.first_n_features,
    jobs.contiguity_profile,
    jobs.paid_episode_counts,
    jobs.purchase_target,
    jobs.validate_run,
    jobs.normalize_episodes,
    jobs.quarantine_payloads,
    jobs.normalize_novels,
    jobs.explode_list_pages,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", HOT_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("job", [jobs.leading_free_run, jobs.first_n_features], ids=lambda j: j.__name__)
def test_episode_scans_read_only_sequence_columns(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    plan = _plan(df)
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    assert scans
    for cols in scans:
        names = {c.split("#")[0] for c in cols.split(",")}
        assert "title" not in names and "published_at" not in names and "episode_id" not in names


@pytest.mark.parametrize(
    "job", [jobs.normalize_episodes, jobs.normalize_novels, jobs.quarantine_payloads], ids=lambda j: j.__name__
)
def test_landed_jobs_read_parsed_pages_not_the_bodies_again(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    assert "landed_payloads" not in _plan(df)
