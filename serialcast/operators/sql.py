"""Plain-SQL statements of what the sequence and label operators return.

Written for an embedded SQL engine over the raw tables registered as views
under their table names, with ordinary whole-group windows: the direct
statement of each result, used to check the distributed plans.
"""

DEDUPE_KEEP_FIRST = """
SELECT ingest_seq, novel_id, episode_id, title, published_at, access_type, view_count, like_count,
       comment_count, order_index, crawled_at, run_id, cohort
FROM episodes
QUALIFY row_number() OVER (PARTITION BY run_id, novel_id, order_index ORDER BY ingest_seq) = 1
"""

_LEADING = """
dd AS (
  SELECT * FROM episodes
  QUALIFY row_number() OVER (PARTITION BY run_id, novel_id, order_index ORDER BY ingest_seq) = 1),
seqd AS (
  SELECT *,
    row_number() OVER (PARTITION BY run_id, novel_id ORDER BY order_index ASC NULLS LAST, ingest_seq) AS rk,
    sum(CASE WHEN access_type IS NOT DISTINCT FROM 'FREE' THEN 0 ELSE 1 END)
      OVER (PARTITION BY run_id, novel_id ORDER BY order_index ASC NULLS LAST, ingest_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bad
  FROM dd),
lead AS (SELECT * FROM seqd WHERE bad = 0)
"""

LEADING_FREE_RUN = (
    "WITH "
    + _LEADING
    + """SELECT run_id, novel_id, rk AS episode_rank, ingest_seq, order_index, view_count, like_count, comment_count
FROM lead"""
)

_FEATURES = (
    _LEADING
    + """, feat AS (
  SELECT run_id, novel_id, count(*) AS leading_free_episodes,
    CAST(coalesce(sum(CASE WHEN rk <= 10 THEN view_count END), 0) AS BIGINT) AS free_views_1_10,
    max(CASE WHEN rk = 10 THEN view_count END) / nullif(max(CASE WHEN rk = 1 THEN view_count END), 0) AS retention_1_to_10,
    max(CASE WHEN rk = 3 THEN view_count END) / nullif(max(CASE WHEN rk = 1 THEN view_count END), 0) AS retention_1_to_3,
    CAST(coalesce(sum(CASE WHEN rk <= 10 THEN like_count END), 0) AS BIGINT) AS likes_1_10,
    CAST(coalesce(sum(CASE WHEN rk <= 10 THEN comment_count END), 0) AS BIGINT) AS comments_1_10
  FROM lead GROUP BY run_id, novel_id HAVING count(*) >= 10)
"""
)

FIRST_N_FEATURES = "WITH " + _FEATURES + "SELECT * FROM feat"

NOVEL_FEATURES = (
    "WITH "
    + _FEATURES
    + """SELECT n.ingest_seq AS novels_seq, f.run_id, f.novel_id, n.genres, f.leading_free_episodes,
       f.free_views_1_10, f.retention_1_to_10, f.retention_1_to_3, f.likes_1_10, f.comments_1_10
FROM feat f JOIN novels n ON f.run_id = n.run_id AND f.novel_id = n.novel_id"""
)

CONTIGUITY_PROFILE = """
WITH s AS (
  SELECT *,
    row_number() OVER (PARTITION BY run_id, novel_id ORDER BY order_index ASC NULLS LAST, ingest_seq) AS pos,
    access_type IS NOT DISTINCT FROM 'FREE' AS is_free
  FROM episodes)
SELECT run_id, novel_id, count(*) AS total_episodes, count(*) FILTER (WHERE is_free) AS free_episodes,
       coalesce(min(pos) FILTER (WHERE NOT is_free) - 1, count(*)) AS leading_free_episodes,
       min(pos) FILTER (WHERE NOT is_free) AS first_paid_index,
       count(*) FILTER (WHERE is_free) > coalesce(min(pos) FILTER (WHERE NOT is_free) - 1, count(*))
         AS contiguity_violated,
       count(*) FILTER (WHERE is_free) / count(*) AS free_ratio
FROM s GROUP BY run_id, novel_id
"""

TRUNCATION_SUMMARY = """
WITH s AS (
  SELECT *, min(CASE WHEN access_type = 'PAID' THEN ingest_seq END)
              OVER (PARTITION BY run_id, novel_id) AS stop_seq
  FROM episodes)
SELECT run_id, novel_id, count(*) FILTER (WHERE stop_seq IS NULL OR ingest_seq < stop_seq) AS kept,
       bool_or(stop_seq IS NOT NULL) AS cut
FROM s GROUP BY run_id, novel_id
"""

PAID_EPISODE_COUNTS = """
WITH n AS (
  SELECT * FROM novels WHERE cohort = 'paid'
  QUALIFY row_number() OVER (PARTITION BY run_id, novel_id ORDER BY ingest_seq) = 1),
c AS (SELECT run_id, novel_id, count(*) AS collected FROM episodes WHERE cohort = 'paid' GROUP BY run_id, novel_id)
SELECT n.run_id, n.novel_id, coalesce(c.collected, 0) AS collected,
       CASE WHEN n.chapter_count IS NULL THEN NULL
            ELSE greatest(n.chapter_count - coalesce(c.collected, 0), 1) END AS paid_episodes
FROM n LEFT JOIN c ON n.run_id = c.run_id AND n.novel_id = c.novel_id
"""

_DUP = """SELECT '{t}' AS table_name, run_id, 'duplicate_keys' AS "check", '{k}' AS column_name,
       'error' AS level, count(*) - count(DISTINCT struct_pack(k := {k})) AS count
FROM {t} GROUP BY run_id HAVING count(*) - count(DISTINCT struct_pack(k := {k})) > 0"""

DUPLICATE_KEYS = "\nUNION ALL\n".join(
    [_DUP.format(t="novels", k="novel_id"), _DUP.format(t="episodes", k="episode_id"),
     _DUP.format(t="novel_stats", k="novel_id")]
)


def _missing(table: str, column: str, text: bool, slices: str = "run_id") -> str:
    miss = f"({column} IS NULL OR {column} = '')" if text else f"({column} IS NULL)"
    return f"""SELECT {slices}, '{table}' AS table_name, 'missing_rate' AS "check", '{column}' AS column_name,
       'warning' AS level, count(*) FILTER (WHERE {miss}) AS count
FROM {table} GROUP BY {slices} HAVING count(*) FILTER (WHERE {miss}) / count(*) > 0.3"""


def _negative(table: str, column: str, slices: str = "run_id") -> str:
    return f"""SELECT {slices}, '{table}' AS table_name, 'negative_values' AS "check", '{column}' AS column_name,
       'error' AS level, count(*) FILTER (WHERE {column} < 0) AS count
FROM {table} GROUP BY {slices} HAVING count(*) FILTER (WHERE {column} < 0) > 0"""


_MISSING_COLS = {
    "novels": [("title", True), ("author", True), ("genres", True)],
    "episodes": [("title", True), ("published_at", False)],
    "novel_stats": [("genre_main", True), ("score", False), ("purchased_count", False)],
}
_NEGATIVE_COLS = {
    "novels": ["chapter_count", "total_view_count", "like_count", "preference_count"],
    "episodes": ["view_count", "like_count", "comment_count", "order_index"],
    "novel_stats": ["entry_count", "comment_count", "purchased_count", "rented_count", "hit_count",
                    "good_count", "prefer_count", "char_count"],
}

MISSING_RATE = "\nUNION ALL\n".join(_missing(t, c, x) for t, cols in _MISSING_COLS.items() for c, x in cols)

NEGATIVE_VALUES = "\nUNION ALL\n".join(_negative(t, c) for t, cols in _NEGATIVE_COLS.items() for c in cols)

ORPHAN_ROWS = """
SELECT 'episodes' AS table_name, e.run_id, 'orphan_rows' AS "check", 'novel_id' AS column_name,
       'error' AS level, count(*) AS count
FROM episodes e
WHERE NOT EXISTS (SELECT 1 FROM novels n WHERE n.run_id = e.run_id AND n.novel_id = e.novel_id)
GROUP BY e.run_id
"""

_COVERAGE = """
{name} AS (
  SELECT '{section}' AS section,
    (SELECT count(DISTINCT novel_id) FROM novel_stats s
      WHERE s.section = '{section}' AND s.run_id = (SELECT max(run_id) FROM novel_stats WHERE section = '{section}')
        AND s.novel_id NOT IN (SELECT novel_id FROM novels WHERE cohort = '{cohort}'
              AND run_id = (SELECT max(run_id) FROM novels WHERE cohort = '{cohort}'))) AS only_in_stats,
    (SELECT count(DISTINCT novel_id) FROM novels n
      WHERE n.cohort = '{cohort}' AND n.run_id = (SELECT max(run_id) FROM novels WHERE cohort = '{cohort}')
        AND n.novel_id NOT IN (SELECT novel_id FROM novel_stats WHERE section = '{section}'
              AND run_id = (SELECT max(run_id) FROM novel_stats WHERE section = '{section}'))) AS only_in_novels)"""

KEY_COVERAGE = (
    "WITH "
    + _COVERAGE.format(name="cf", section="nv.free", cohort="free")
    + ","
    + _COVERAGE.format(name="cp", section="pl.serial_end", cohort="paid")
    + """, c AS (SELECT * FROM cf UNION ALL SELECT * FROM cp)
SELECT section, 'only_in_stats' AS "check", 'novel_id' AS column_name, 'warning' AS level, only_in_stats AS count
FROM c WHERE only_in_stats > 0
UNION ALL
SELECT section, 'only_in_novels', 'novel_id', 'warning', only_in_novels FROM c WHERE only_in_novels > 0"""
)


def _suite(table: str, slices: str = "run_id") -> str:
    key = {"novels": "novel_id", "episodes": "episode_id", "novel_stats": "novel_id"}[table]
    dup = f"""SELECT {slices}, '{table}' AS table_name, 'duplicate_keys' AS "check", '{key}' AS column_name,
       'error' AS level, count(*) - count(DISTINCT struct_pack(k := {key})) AS count
FROM {table} GROUP BY {slices} HAVING count(*) - count(DISTINCT struct_pack(k := {key})) > 0"""
    parts = [dup]
    parts += [_missing(table, c, x, slices) for c, x in _MISSING_COLS[table]]
    parts += [_negative(table, c, slices) for c in _NEGATIVE_COLS[table]]
    return "\nUNION ALL\n".join(parts)


VALIDATE_NOVELS = _suite("novels")

VALIDATE_EPISODES = (
    _suite("episodes")
    + """
UNION ALL
SELECT e.run_id, 'episodes' AS table_name, 'orphan_rows' AS "check", 'novel_id' AS column_name,
       'error' AS level, count(*) AS count
FROM episodes e
WHERE NOT EXISTS (SELECT 1 FROM novels n WHERE n.run_id = e.run_id AND n.novel_id = e.novel_id)
GROUP BY e.run_id"""
)

VALIDATE_STATS = (
    _suite("novel_stats", "run_id, section")
    + """
UNION ALL
SELECT * FROM (WITH """
    + _COVERAGE.format(name="cf", section="nv.free", cohort="free")
    + ","
    + _COVERAGE.format(name="cp", section="pl.serial_end", cohort="paid")
    + """, c AS (SELECT * FROM cf UNION ALL SELECT * FROM cp)
SELECT (SELECT max(run_id) FROM novel_stats s WHERE s.section = c.section) AS run_id, section,
       'novel_stats' AS table_name, 'only_in_stats' AS "check", 'novel_id' AS column_name, 'warning' AS level,
       only_in_stats AS count
FROM c WHERE only_in_stats > 0
UNION ALL
SELECT (SELECT max(run_id) FROM novel_stats s WHERE s.section = c.section), section, 'novel_stats',
       'only_in_novels', 'novel_id', 'warning', only_in_novels FROM c WHERE only_in_novels > 0)"""
)

VALIDATE_RUN = """
WITH r AS (SELECT max(run_id) AS r FROM novels WHERE cohort = 'free'),
sr AS (SELECT max(run_id) AS r FROM novel_stats WHERE section = 'nv.free'),
nv AS (SELECT * FROM novels WHERE cohort = 'free' AND run_id = (SELECT r FROM r)),
ep AS (SELECT * FROM episodes WHERE cohort = 'free' AND run_id = (SELECT r FROM r)),
st AS (SELECT * FROM novel_stats WHERE section = 'nv.free' AND run_id = (SELECT r FROM sr)),
issues AS (
  SELECT 'novels' AS table_name, 'duplicate_keys' AS "check", 'novel_id' AS column_name, 'error' AS level,
         count(*) - count(DISTINCT struct_pack(k := novel_id)) AS count FROM nv
  UNION ALL SELECT 'episodes', 'duplicate_keys', 'episode_id', 'error',
         count(*) - count(DISTINCT struct_pack(k := episode_id)) FROM ep
  UNION ALL SELECT 'novel_stats', 'duplicate_keys', 'novel_id', 'error',
         count(*) - count(DISTINCT struct_pack(k := novel_id)) FROM st
  UNION ALL SELECT 'novels', 'missing_rate', 'title', 'warning', count(*) FILTER (WHERE title IS NULL OR title = '')
         FROM nv HAVING count(*) FILTER (WHERE title IS NULL OR title = '') / count(*) > 0.3
  UNION ALL SELECT 'novels', 'missing_rate', 'author', 'warning', count(*) FILTER (WHERE author IS NULL OR author = '')
         FROM nv HAVING count(*) FILTER (WHERE author IS NULL OR author = '') / count(*) > 0.3
  UNION ALL SELECT 'novels', 'missing_rate', 'genres', 'warning', count(*) FILTER (WHERE genres IS NULL OR genres = '')
         FROM nv HAVING count(*) FILTER (WHERE genres IS NULL OR genres = '') / count(*) > 0.3
  UNION ALL SELECT 'episodes', 'missing_rate', 'title', 'warning', count(*) FILTER (WHERE title IS NULL OR title = '')
         FROM ep HAVING count(*) FILTER (WHERE title IS NULL OR title = '') / count(*) > 0.3
  UNION ALL SELECT 'episodes', 'missing_rate', 'published_at', 'warning', count(*) FILTER (WHERE published_at IS NULL)
         FROM ep HAVING count(*) FILTER (WHERE published_at IS NULL) / count(*) > 0.3
  UNION ALL SELECT 'novel_stats', 'missing_rate', 'genre_main', 'warning',
         count(*) FILTER (WHERE genre_main IS NULL OR genre_main = '')
         FROM st HAVING count(*) FILTER (WHERE genre_main IS NULL OR genre_main = '') / count(*) > 0.3
  UNION ALL SELECT 'novel_stats', 'missing_rate', 'score', 'warning', count(*) FILTER (WHERE score IS NULL)
         FROM st HAVING count(*) FILTER (WHERE score IS NULL) / count(*) > 0.3
  UNION ALL SELECT 'novel_stats', 'missing_rate', 'purchased_count', 'warning',
         count(*) FILTER (WHERE purchased_count IS NULL)
         FROM st HAVING count(*) FILTER (WHERE purchased_count IS NULL) / count(*) > 0.3
  UNION ALL SELECT 'novels', 'negative_values', c, 'error', n FROM (
     SELECT unnest(['chapter_count', 'total_view_count', 'like_count', 'preference_count']) AS c,
            unnest([count(*) FILTER (WHERE chapter_count < 0), count(*) FILTER (WHERE total_view_count < 0),
                    count(*) FILTER (WHERE like_count < 0), count(*) FILTER (WHERE preference_count < 0)]) AS n
     FROM nv)
  UNION ALL SELECT 'episodes', 'negative_values', c, 'error', n FROM (
     SELECT unnest(['view_count', 'like_count', 'comment_count', 'order_index']) AS c,
            unnest([count(*) FILTER (WHERE view_count < 0), count(*) FILTER (WHERE like_count < 0),
                    count(*) FILTER (WHERE comment_count < 0), count(*) FILTER (WHERE order_index < 0)]) AS n
     FROM ep)
  UNION ALL SELECT 'novel_stats', 'negative_values', c, 'error', n FROM (
     SELECT unnest(['entry_count', 'comment_count', 'purchased_count', 'rented_count', 'hit_count',
                    'good_count', 'prefer_count', 'char_count']) AS c,
            unnest([count(*) FILTER (WHERE entry_count < 0), count(*) FILTER (WHERE comment_count < 0),
                    count(*) FILTER (WHERE purchased_count < 0), count(*) FILTER (WHERE rented_count < 0),
                    count(*) FILTER (WHERE hit_count < 0), count(*) FILTER (WHERE good_count < 0),
                    count(*) FILTER (WHERE prefer_count < 0), count(*) FILTER (WHERE char_count < 0)]) AS n
     FROM st)
  UNION ALL SELECT 'episodes', 'orphan_rows', 'novel_id', 'error', count(*) FROM ep
     WHERE novel_id NOT IN (SELECT novel_id FROM nv)
  UNION ALL SELECT 'novel_stats', 'only_in_stats', 'novel_id', 'warning', count(DISTINCT novel_id) FROM st
     WHERE novel_id NOT IN (SELECT novel_id FROM nv)
  UNION ALL SELECT 'novel_stats', 'only_in_novels', 'novel_id', 'warning', count(DISTINCT novel_id) FROM nv
     WHERE novel_id NOT IN (SELECT novel_id FROM st))
SELECT * FROM issues WHERE count > 0
"""

# ---------------------------------------------------------------- profiles of the paid sample

_PAID_PROFILE = """
pr AS (SELECT max(run_id) AS r FROM episodes WHERE cohort = 'paid'),
s AS (
  SELECT *,
    row_number() OVER (PARTITION BY run_id, novel_id ORDER BY order_index ASC NULLS LAST, ingest_seq) AS pos,
    access_type IS NOT DISTINCT FROM 'FREE' AS is_free
  FROM episodes WHERE cohort = 'paid' AND run_id = (SELECT r FROM pr)),
prof AS (
  SELECT run_id, novel_id, count(*) AS total_episodes, count(*) FILTER (WHERE is_free) AS free_episodes,
         coalesce(min(pos) FILTER (WHERE NOT is_free) - 1, count(*)) AS leading_free_episodes,
         min(pos) FILTER (WHERE NOT is_free) AS first_paid_index,
         count(*) FILTER (WHERE is_free) / count(*) AS free_ratio
  FROM s GROUP BY run_id, novel_id),
sr AS (SELECT max(run_id) AS r FROM novel_stats WHERE section = 'pl.serial_end'),
st_all AS (SELECT * FROM novel_stats WHERE section = 'pl.serial_end' AND run_id = (SELECT r FROM sr)),
st AS (SELECT * FROM st_all QUALIFY row_number() OVER (PARTITION BY novel_id ORDER BY ingest_seq) = 1)
"""

_CONTIGUITY_TOTALS = """
  count(*) AS novels,
  count(*) FILTER (WHERE first_paid_index IS NULL) AS all_free,
  count(*) FILTER (WHERE free_episodes > leading_free_episodes) AS violations,
  coalesce(sum(free_episodes - leading_free_episodes), 0) AS lost_free_sum,
  coalesce(max(free_episodes - leading_free_episodes), 0) AS lost_free_max"""

CONTIGUITY_REPORT = (
    "WITH "
    + _PAID_PROFILE
    + "SELECT "
    + _CONTIGUITY_TOTALS
    + """,
  coalesce((SELECT list(novel_id ORDER BY novel_id) FROM (SELECT novel_id FROM prof
            WHERE free_episodes > leading_free_episodes ORDER BY novel_id LIMIT 10)), []) AS first_violators
FROM prof"""
)

_QUANTILES = "[0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]"
_QNAMES = ["q00", "q10", "q25", "q50", "q75", "q90", "q100"]
_QSELECT = ", ".join(f"q[{i + 1}] AS {n}" for i, n in enumerate(_QNAMES))

QUANTILE_PROFILE = (
    "WITH "
    + _PAID_PROFILE
    + f""", long AS (
  SELECT 'free_episodes' AS measure, CAST(free_episodes AS DOUBLE) AS v FROM prof
  UNION ALL SELECT 'total_episodes', CAST(total_episodes AS DOUBLE) FROM prof
  UNION ALL SELECT 'free_pct', free_ratio * 100 FROM prof),
agg AS (SELECT measure, count(v) AS n, avg(v) AS mean, quantile_cont(v, {_QUANTILES}) AS q FROM long GROUP BY measure)
SELECT measure, n, mean, {_QSELECT} FROM agg"""
)

N_COVERAGE = (
    "WITH "
    + _PAID_PROFILE
    + """SELECT n, (SELECT avg(CASE WHEN free_episodes >= n THEN 1.0 ELSE 0.0 END) FROM prof) AS share
FROM (VALUES (10), (20), (30), (50)) t(n)"""
)

TARGET_VALIDITY = (
    "WITH "
    + _PAID_PROFILE
    + f""", long AS (
  SELECT 'purchased_count' AS measure, CAST(coalesce(purchased_count, 0) AS DOUBLE) AS v FROM st_all
  UNION ALL SELECT 'rented_count', CAST(coalesce(rented_count, 0) AS DOUBLE) FROM st_all),
agg AS (SELECT measure, count(*) AS rows, count(*) FILTER (WHERE v > 0) AS positive, avg(v) AS mean,
               quantile_cont(v, {_QUANTILES}) AS q FROM long GROUP BY measure)
SELECT measure, rows, positive, positive / rows AS positive_share, mean, {_QSELECT} FROM agg"""
)

_ENTRY = """(SELECT count(*) FROM prof p JOIN st ON p.novel_id = st.novel_id) AS {c},
  (SELECT count(*) FROM prof p JOIN st ON p.novel_id = st.novel_id
    WHERE st.entry_count IS DISTINCT FROM p.total_episodes) AS {m}"""

ENTRY_COUNT_MISMATCH = "WITH " + _PAID_PROFILE + "SELECT " + _ENTRY.format(c="compared", m="mismatched")

PAID_SAMPLE_REPORT = (
    "WITH "
    + _PAID_PROFILE
    + "SELECT "
    + _CONTIGUITY_TOTALS
    + """,
  avg(CASE WHEN free_episodes >= 10 THEN 1.0 ELSE 0.0 END) AS share_n10,
  avg(CASE WHEN free_episodes >= 20 THEN 1.0 ELSE 0.0 END) AS share_n20,
  avg(CASE WHEN free_episodes >= 30 THEN 1.0 ELSE 0.0 END) AS share_n30,
  avg(CASE WHEN free_episodes >= 50 THEN 1.0 ELSE 0.0 END) AS share_n50,
  (SELECT count(*) FROM st_all WHERE coalesce(purchased_count, 0) > 0) AS with_purchases,
  (SELECT count(*) FROM st_all) AS stats_rows, """
    + _ENTRY.format(c="entry_compared", m="entry_mismatch")
    + "\nFROM prof"
)

# ---------------------------------------------------------------- text functions

_WS = r"[\s\p{Z}\x{85}\x{0B}]"
_MARKS = r"[\x{FEFF}\x{200B}]"


def _clean(col: str) -> str:
    return (
        f"regexp_replace(regexp_replace(coalesce({col}, ''), '^{_MARKS}+|{_MARKS}+$', '', 'g'),"
        f" '^{_WS}+|{_WS}+$', '', 'g')"
    )


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


CLEAN_TEXT = f"""
SELECT ingest_seq, {_clean('title')} AS title, {_clean('author')} AS author, {_clean('genres')} AS genres
FROM novels
"""

TOKENIZE_GENRES = f"""
SELECT ingest_seq,
       list_filter(list_transform(string_split(coalesce(genres, ''), ','), lambda t: {_strip('t')}),
                   lambda t: t <> '') AS tokens
FROM novels
"""

_EXTRACT = r"""nullif(list_reduce(list_prepend('', regexp_extract_all({col}, '\p{{Nd}}{{4,}}')),
                   lambda acc, x: CASE WHEN length(x) > length(acc) THEN x ELSE acc END), '')"""

EXTRACT_IDS = (
    "SELECT request_id, "
    + _EXTRACT.format(col="request_text")
    + """ AS novel_id
FROM (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1)"""
)
