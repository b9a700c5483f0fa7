"""Stored values shared across the library.

The section names, status labels and support-band labels are the values the
collection site and the downstream consumers store; they must be kept exactly.
"""

# Collection sections: free serials to score, finished paid serials to learn from.
FREE_SECTION = "nv.free"
PAID_SECTION = "pl.serial_end"

# Cohort labels carried by the raw novels/episodes tables.
FREE_COHORT = "free"
PAID_COHORT = "paid"

# Cohort -> list section whose statistics snapshot belongs to it.
SECTION_OF_COHORT = {FREE_COHORT: FREE_SECTION, PAID_COHORT: PAID_SECTION}

# Snapshot file prefixes: '' holds free-cohort files, 'paid_' the paid cohort.
FREE_PREFIX = ""
PAID_PREFIX = "paid_"
COHORT_OF_PREFIX = {FREE_PREFIX: FREE_COHORT, PAID_PREFIX: PAID_COHORT}

# Serialization status labels: finished, paused, ongoing.
STATUS_FINISHED = "완결"
STATUS_PAUSED = "연재중단"
STATUS_ONGOING = "연재중"

# Support band labels: normal, sparse below the lower bound, sparse above the upper bound.
BAND_NORMAL = "정상"
BAND_BELOW = "희박(하한 미만)"
BAND_ABOVE = "희박(상한 초과)"

# Episode access labels.
ACCESS_FREE = "FREE"
ACCESS_PAID = "PAID"

# HTTP statuses that mean the site refused the client.
BLOCKED_STATUSES = (403, 429)

# Chapter pages carry at most this many items; a shorter page is the last one.
CHAPTER_PAGE_SIZE = 100

# Feature window and thresholds.
DEFAULT_N = 10
DEFAULT_MISSING_THRESHOLD = 0.3
DEFAULT_PRICE = 100
DEFAULT_SEARCH_LIMIT = 50
DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2
DEFAULT_FOLDS = 5
SUPPORT_QUANTILES = (0.05, 0.95)

# Raw tables and their natural keys used by the quality checks.
RAW_TABLES = ("novels", "episodes", "novel_stats")

# Model input columns, in dataset order.
NUMERIC_FEATURES_TEMPLATE = (
    "free_views_1_{n}",
    "retention_1_to_{n}",
    "retention_1_to_3",
    "likes_1_{n}",
    "comments_1_{n}",
)


def numeric_features(n: int = DEFAULT_N) -> list[str]:
    """Names of the five numeric features for an n-episode window."""
    return [name.format(n=n) for name in NUMERIC_FEATURES_TEMPLATE]


def dataset_columns(n: int = DEFAULT_N, with_target: bool = False) -> list[str]:
    """The exact column list of a free (or, with the target, labeled) dataset."""
    cols = ["novel_id", "leading_free_episodes", "genres", *numeric_features(n)]
    if with_target:
        cols.append(TARGET)
    return cols


TARGET = "target_paid_events_per_episode"
PREDICTION = "predicted_paid_events_per_episode"
