"""Each job against its plain-SQL statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from serialcast import jobs
from serialcast.operators import sql as op_sql
from serialcast.operators.sequences import truncation_summary
from serialcast.plans import sql as plan_sql
from serialcast.sources.tables import RawTables
from tests.oracle import assert_same_rows, duck

CASES = [
    ("dedupe_keep_first", jobs.dedupe_keep_first, op_sql.DEDUPE_KEEP_FIRST),
    ("leading_free_run", jobs.leading_free_run, op_sql.LEADING_FREE_RUN),
    ("first_n_features", jobs.first_n_features, op_sql.FIRST_N_FEATURES),
    ("novel_features", jobs.novel_features, op_sql.NOVEL_FEATURES),
    ("contiguity_profile", jobs.contiguity_profile, op_sql.CONTIGUITY_PROFILE),
    ("truncation_summary", lambda spark, folder: truncation_summary(RawTables(spark, folder).episodes),
     op_sql.TRUNCATION_SUMMARY),
    ("paid_episode_counts", jobs.paid_episode_counts, op_sql.PAID_EPISODE_COUNTS),
    ("purchase_target", jobs.purchase_target, plan_sql.PURCHASE_TARGET),
    ("build_free_dataset", jobs.build_free_dataset, plan_sql.BUILD_FREE_DATASET),
    ("build_labeled_dataset", jobs.build_labeled_dataset, plan_sql.BUILD_LABELED_DATASET),
    ("dataset_funnel", jobs.dataset_funnel, plan_sql.DATASET_FUNNEL),
    ("support_bounds", jobs.support_bounds, plan_sql.SUPPORT_BOUNDS),
    ("support_band", jobs.support_band, plan_sql.SUPPORT_BAND),
    ("band_distribution", jobs.band_distribution, plan_sql.BAND_DISTRIBUTION),
    ("median_baseline", jobs.median_baseline, plan_sql.MEDIAN_BASELINE),
    ("loglog_baseline", jobs.loglog_baseline, plan_sql.LOGLOG_BASELINE),
    ("revenue_leaderboard", jobs.revenue_leaderboard, plan_sql.REVENUE_LEADERBOARD),
    ("duplicate_keys", jobs.duplicate_keys, op_sql.DUPLICATE_KEYS),
    ("missing_rate", jobs.missing_rate, op_sql.MISSING_RATE),
    ("negative_values", jobs.negative_values, op_sql.NEGATIVE_VALUES),
    ("orphan_rows", jobs.orphan_rows, op_sql.ORPHAN_ROWS),
    ("key_coverage", jobs.key_coverage, op_sql.KEY_COVERAGE),
    ("validate_novels", jobs.validate_novels, op_sql.VALIDATE_NOVELS),
    ("validate_episodes", jobs.validate_episodes, op_sql.VALIDATE_EPISODES),
    ("validate_stats", jobs.validate_stats, op_sql.VALIDATE_STATS),
    ("validate_run", jobs.validate_run, op_sql.VALIDATE_RUN),
    ("contiguity_report", jobs.contiguity_report, op_sql.CONTIGUITY_REPORT),
    ("quantile_profile", jobs.quantile_profile, op_sql.QUANTILE_PROFILE),
    ("n_coverage", jobs.n_coverage, op_sql.N_COVERAGE),
    ("target_validity", jobs.target_validity, op_sql.TARGET_VALIDITY),
    ("entry_count_mismatch", jobs.entry_count_mismatch, op_sql.ENTRY_COUNT_MISMATCH),
    ("paid_sample_report", jobs.paid_sample_report, op_sql.PAID_SAMPLE_REPORT),
    ("clean_text", jobs.clean_text, op_sql.CLEAN_TEXT),
    ("tokenize_genres", jobs.tokenize_genres, op_sql.TOKENIZE_GENRES),
    ("extract_ids", jobs.extract_ids, op_sql.EXTRACT_IDS),
    ("describe_measure", jobs.describe_measure, plan_sql.DESCRIBE_MEASURE),
    ("covariate_shift", jobs.covariate_shift, plan_sql.COVARIATE_SHIFT),
    ("genre_target_medians", jobs.genre_target_medians, plan_sql.GENRE_TARGET_MEDIANS),
    ("histogram", jobs.histogram, plan_sql.HISTOGRAM),
    ("catalog_search", jobs.catalog_search, plan_sql.CATALOG_SEARCH),
    ("catalog_lookup", jobs.catalog_lookup, plan_sql.CATALOG_LOOKUP),
    ("estimate_revenue", jobs.estimate_revenue, plan_sql.ESTIMATE_REVENUE),
    ("rank_predictions", jobs.rank_predictions, plan_sql.RANK_PREDICTIONS),
    ("request_revenue", jobs.request_revenue, plan_sql.REQUEST_REVENUE),
    ("catalog_meta", jobs.catalog_meta, plan_sql.CATALOG_META),
    ("serial_history", jobs.serial_history, plan_sql.SERIAL_HISTORY),
    ("yearly_backtest", jobs.yearly_backtest, plan_sql.YEARLY_BACKTEST),
    ("tag_screening", jobs.tag_screening, plan_sql.TAG_SCREENING),
    ("conversion_outcomes", jobs.conversion_outcomes, plan_sql.CONVERSION_OUTCOMES),
    ("comparable_serials", jobs.comparable_serials, plan_sql.COMPARABLE_SERIALS),
]


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    df = job(spark, folder)
    assert_same_rows(df, duck(folder), sql)
