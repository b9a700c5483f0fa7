"""Plain-SQL statements of what the dataset, baseline and scoring jobs return.

They are written for an embedded SQL engine over the raw tables registered as
views under their table names, with windows over whole groups: the direct
statement of each result, used to check the distributed plans.
"""

from serialcast.operators.sql import FIRST_N_FEATURES

# Newest runs, datasets of both cohorts (ds = 'free' or 'labeled'), the label.
DATASET_CTES = """
fr AS (SELECT max(run_id) AS r FROM novels WHERE cohort = 'free'),
pr AS (SELECT max(run_id) AS r FROM novels WHERE cohort = 'paid'),
sr AS (SELECT max(run_id) AS r FROM novel_stats WHERE section = 'pl.serial_end'),
paid_raw AS (
  SELECT * FROM episodes WHERE cohort = 'paid' AND run_id = (SELECT r FROM pr)),
paid_cut AS (
  SELECT * EXCLUDE (stop_seq) FROM (
    SELECT *, min(CASE WHEN access_type = 'PAID' THEN ingest_seq END)
                OVER (PARTITION BY novel_id) AS stop_seq
    FROM paid_raw)
  WHERE stop_seq IS NULL OR ingest_seq < stop_seq),
eps AS (
  SELECT 'free' AS ds, * FROM episodes WHERE cohort = 'free' AND run_id = (SELECT r FROM fr)
  UNION ALL BY NAME
  SELECT 'labeled' AS ds, * FROM paid_cut),
dd AS (
  SELECT * FROM eps
  QUALIFY row_number() OVER (PARTITION BY ds, novel_id, order_index ORDER BY ingest_seq) = 1),
seqd AS (
  SELECT *,
    row_number() OVER (PARTITION BY ds, novel_id ORDER BY order_index ASC NULLS LAST, ingest_seq) AS rk,
    sum(CASE WHEN access_type IS NOT DISTINCT FROM 'FREE' THEN 0 ELSE 1 END)
      OVER (PARTITION BY ds, novel_id ORDER BY order_index ASC NULLS LAST, ingest_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bad
  FROM dd),
lead AS (SELECT * FROM seqd WHERE bad = 0),
feat AS (
  SELECT ds, novel_id, count(*) AS leading_free_episodes,
    CAST(coalesce(sum(CASE WHEN rk <= 10 THEN view_count END), 0) AS BIGINT) AS free_views_1_10,
    max(CASE WHEN rk = 10 THEN view_count END) / nullif(max(CASE WHEN rk = 1 THEN view_count END), 0) AS retention_1_to_10,
    max(CASE WHEN rk = 3 THEN view_count END) / nullif(max(CASE WHEN rk = 1 THEN view_count END), 0) AS retention_1_to_3,
    CAST(coalesce(sum(CASE WHEN rk <= 10 THEN like_count END), 0) AS BIGINT) AS likes_1_10,
    CAST(coalesce(sum(CASE WHEN rk <= 10 THEN comment_count END), 0) AS BIGINT) AS comments_1_10
  FROM lead GROUP BY ds, novel_id HAVING count(*) >= 10),
nv AS (
  SELECT CASE WHEN cohort = 'free' THEN 'free' ELSE 'labeled' END AS ds, *
  FROM novels
  WHERE (cohort = 'free' AND run_id = (SELECT r FROM fr)) OR (cohort = 'paid' AND run_id = (SELECT r FROM pr))
  QUALIFY row_number() OVER (PARTITION BY cohort, novel_id ORDER BY ingest_seq) = 1),
dataset AS (
  SELECT f.ds, f.novel_id, f.leading_free_episodes, n.genres, f.free_views_1_10, f.retention_1_to_10,
         f.retention_1_to_3, f.likes_1_10, f.comments_1_10
  FROM feat f JOIN nv n ON f.ds = n.ds AND f.novel_id = n.novel_id),
collected AS (SELECT novel_id, count(*) AS c FROM paid_cut GROUP BY novel_id),
paid_eps AS (
  SELECT n.novel_id, coalesce(c.c, 0) AS collected,
         CASE WHEN n.chapter_count IS NULL THEN NULL ELSE greatest(n.chapter_count - coalesce(c.c, 0), 1) END AS pe
  FROM nv n LEFT JOIN collected c ON n.novel_id = c.novel_id WHERE n.ds = 'labeled'),
st_all AS (SELECT * FROM novel_stats WHERE section = 'pl.serial_end' AND run_id = (SELECT r FROM sr)),
st AS (SELECT * FROM st_all QUALIFY row_number() OVER (PARTITION BY novel_id ORDER BY ingest_seq) = 1),
tgt AS (
  SELECT s.novel_id, s.purchased_count / p.pe AS target_paid_events_per_episode
  FROM st s JOIN paid_eps p ON s.novel_id = p.novel_id
  WHERE s.purchased_count > 0 AND p.pe > 0),
free_ds AS (SELECT * EXCLUDE (ds) FROM dataset WHERE ds = 'free'),
labeled_ds AS (
  SELECT d.* EXCLUDE (ds), t.target_paid_events_per_episode
  FROM dataset d JOIN tgt t ON d.novel_id = t.novel_id WHERE d.ds = 'labeled'),
fit AS (
  SELECT regr_slope(ln(1 + target_paid_events_per_episode), ln(1 + free_views_1_10)) AS slope,
         regr_intercept(ln(1 + target_paid_events_per_episode), ln(1 + free_views_1_10)) AS intercept,
         quantile_cont(free_views_1_10, 0.05) AS lo,
         quantile_cont(free_views_1_10, 0.95) AS hi,
         quantile_cont(target_paid_events_per_episode, 0.5) AS median_target
  FROM labeled_ds)
"""

BUILD_FREE_DATASET = "WITH " + DATASET_CTES + "SELECT * FROM free_ds"

BUILD_LABELED_DATASET = "WITH " + DATASET_CTES + "SELECT * FROM labeled_ds"

SUPPORT_BOUNDS = "WITH " + DATASET_CTES + "SELECT lo AS lower, hi AS upper FROM fit"

MEDIAN_BASELINE = (
    "WITH " + DATASET_CTES + "SELECT d.novel_id, f.median_target AS prediction FROM free_ds d, fit f"
)

LOGLOG_BASELINE = (
    "WITH "
    + DATASET_CTES
    + """SELECT d.novel_id, exp(f.intercept + f.slope * ln(1 + d.free_views_1_10)) - 1 AS prediction,
       f.slope, f.intercept
FROM free_ds d, fit f"""
)

_BAND = """CASE WHEN d.free_views_1_10 < f.lo THEN '희박(하한 미만)'
            WHEN d.free_views_1_10 > f.hi THEN '희박(상한 초과)' ELSE '정상' END"""

SUPPORT_BAND = (
    "WITH "
    + DATASET_CTES
    + f"""SELECT 'free' AS dataset, d.novel_id, d.free_views_1_10, {_BAND} AS support_band FROM free_ds d, fit f
UNION ALL
SELECT 'labeled' AS dataset, d.novel_id, d.free_views_1_10, {_BAND} AS support_band FROM labeled_ds d, fit f"""
)

BAND_DISTRIBUTION = (
    "WITH "
    + DATASET_CTES
    + f""", banded AS (SELECT {_BAND} AS support_band FROM free_ds d, fit f)
SELECT support_band, count(*) AS count, count(*) * 100.0 / (SELECT count(*) FROM banded) AS pct
FROM banded GROUP BY support_band"""
)

_SCORED = f""", scored AS (
  SELECT d.novel_id,
         CAST(round_even(exp(f.intercept + f.slope * ln(1 + d.free_views_1_10)) - 1, 0) AS BIGINT)
           AS predicted_paid_events_per_episode,
         d.free_views_1_10, {_BAND} AS support_band
  FROM free_ds d, fit f)
"""

REVENUE_LEADERBOARD = (
    "WITH "
    + DATASET_CTES
    + _SCORED
    + """SELECT row_number() OVER (ORDER BY predicted_paid_events_per_episode * 100 DESC NULLS LAST, novel_id) AS rank,
       novel_id, predicted_paid_events_per_episode,
       predicted_paid_events_per_episode * 100 AS revenue_per_episode,
       free_views_1_10, support_band
FROM scored"""
)

PURCHASE_TARGET = (
    "WITH "
    + DATASET_CTES
    + """SELECT s.ingest_seq, s.novel_id,
       coalesce(s.purchased_count > 0 AND p.pe > 0, false) AS kept,
       CASE WHEN s.purchased_count > 0 AND p.pe > 0 THEN s.purchased_count / p.pe END
         AS target_paid_events_per_episode
FROM st_all s LEFT JOIN paid_eps p ON s.novel_id = p.novel_id"""
)

DATASET_FUNNEL = (
    "WITH "
    + DATASET_CTES
    + """SELECT
  (SELECT count(*) FROM novels WHERE cohort = 'paid' AND run_id = (SELECT r FROM pr)) AS input_novels,
  (SELECT count(*) FROM feat WHERE ds = 'labeled') AS eligible,
  (SELECT count(*) FROM novels WHERE cohort = 'paid' AND run_id = (SELECT r FROM pr))
    - (SELECT count(*) FROM feat WHERE ds = 'labeled') AS too_short,
  (SELECT count(*) FROM st_all s JOIN paid_eps p ON s.novel_id = p.novel_id
     WHERE s.purchased_count > 0 AND p.pe > 0) AS with_target,
  (SELECT count(*) FROM st_all) - (SELECT count(*) FROM st_all s JOIN paid_eps p ON s.novel_id = p.novel_id
     WHERE s.purchased_count > 0 AND p.pe > 0) AS dropped,
  (SELECT count(*) FROM labeled_ds) AS final,
  (SELECT quantile_cont(pe, 0.5) FROM paid_eps) AS median_paid_episodes,
  (SELECT quantile_cont(target_paid_events_per_episode, 0.5) FROM labeled_ds) AS target_median,
  (SELECT max(target_paid_events_per_episode) FROM labeled_ds) AS target_max"""
)

# ---------------------------------------------------------------- dataset profiles

DESCRIBE_MEASURE = (
    "WITH "
    + DATASET_CTES
    + """, d AS (SELECT count(target_paid_events_per_episode) AS n, avg(target_paid_events_per_episode) AS mean,
              stddev_samp(target_paid_events_per_episode) AS std, min(target_paid_events_per_episode) AS min,
              quantile_cont(target_paid_events_per_episode, [0.05, 0.25, 0.5, 0.75, 0.95]) AS q,
              max(target_paid_events_per_episode) AS max FROM labeled_ds)
SELECT n, mean, std, min, q[1] AS q05, q[2] AS q25, q[3] AS q50, q[4] AS q75, q[5] AS q95, max,
       max / nullif(q[3], 0) AS max_over_median FROM d"""
)

_FEATURE_LIST = ["free_views_1_10", "retention_1_to_10", "retention_1_to_3", "likes_1_10", "comments_1_10"]


def _long(source: str) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM {source}" for f in _FEATURE_LIST
    )


COVARIATE_SHIFT = (
    "WITH "
    + DATASET_CTES
    + f""", lab AS ({_long('labeled_ds')}),
fre AS ({_long('free_ds')}),
tr AS (SELECT feature, quantile_cont(v, 0.5) AS median_labeled, quantile_cont(v, 0.05) AS train_p05,
              quantile_cont(v, 0.95) AS train_p95, min(v) AS lo, max(v) AS hi FROM lab GROUP BY feature),
sc AS (SELECT f.feature, quantile_cont(f.v, 0.5) AS median_free,
              count(*) FILTER (WHERE f.v IS NOT NULL AND f.v BETWEEN t.lo AND t.hi) * 100.0 / count(*) AS pct_within
       FROM fre f JOIN tr t ON f.feature = t.feature GROUP BY f.feature)
SELECT t.feature, t.median_labeled, s.median_free, t.train_p05, t.train_p95, s.pct_within
FROM tr t JOIN sc s ON t.feature = s.feature"""
)

_WS = r"[\s\p{Z}\x{85}\x{0B}]"

GENRE_TARGET_MEDIANS = (
    "WITH "
    + DATASET_CTES
    + f""", tok AS (
  SELECT regexp_replace(unnest(string_split(genres, ',')), '^{_WS}+|{_WS}+$', '', 'g') AS token,
         target_paid_events_per_episode AS y
  FROM labeled_ds WHERE genres IS NOT NULL)
SELECT token, count(*) AS rows, quantile_cont(y, 0.5) AS median_target
FROM tok GROUP BY token HAVING count(*) >= 30"""
)

HISTOGRAM = (
    "WITH "
    + DATASET_CTES
    + """, series AS (
  SELECT 'target' AS series, CAST(target_paid_events_per_episode AS DOUBLE) AS v FROM labeled_ds
  UNION ALL SELECT 'log1p_target', ln(1 + target_paid_events_per_episode) FROM labeled_ds
  UNION ALL SELECT 'log1p_views_free', ln(1 + free_views_1_10) FROM free_ds
  UNION ALL SELECT 'log1p_views_labeled', ln(1 + free_views_1_10) FROM labeled_ds),
r AS (SELECT series, count(v) AS n,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM series WHERE v IS NOT NULL GROUP BY series),
g AS (SELECT r.series, b.bin, r.n, r.lo + (b.bin - 1) * (r.hi - r.lo) / 60 AS bin_lo,
             r.lo + b.bin * (r.hi - r.lo) / 60 AS bin_hi, (r.hi - r.lo) / 60 AS w
      FROM r, (SELECT range AS bin FROM range(1, 61)) b)
SELECT g.series, g.bin, g.bin_lo, g.bin_hi,
       (SELECT count(*) FROM series s WHERE s.series = g.series AND s.v IS NOT NULL AND s.v >= g.bin_lo
          AND (s.v < g.bin_hi OR (g.bin = 60 AND s.v <= g.bin_hi))) AS count,
       (SELECT count(*) FROM series s WHERE s.series = g.series AND s.v IS NOT NULL AND s.v >= g.bin_lo
          AND (s.v < g.bin_hi OR (g.bin = 60 AND s.v <= g.bin_hi))) / (g.n * g.w) AS density
FROM g"""
)

# ---------------------------------------------------------------- the catalog (one-feature model)

_MARKS = r"[\x{FEFF}\x{200B}]"


def _clean(col: str) -> str:
    return (
        f"regexp_replace(regexp_replace(coalesce({col}, ''), '^{_MARKS}+|{_MARKS}+$', '', 'g'),"
        f" '^{_WS}+|{_WS}+$', '', 'g')"
    )


_CATALOG = (
    DATASET_CTES
    + _SCORED
    + f""", cat AS (
  SELECT s.novel_id, {_clean('n.title')} AS title, {_clean('n.author')} AS author, {_clean('n.genres')} AS genres,
         s.predicted_paid_events_per_episode, s.free_views_1_10, s.support_band
  FROM scored s LEFT JOIN nv n ON n.ds = 'free' AND n.novel_id = s.novel_id),
req AS (
  SELECT *, nullif(list_reduce(list_prepend('', regexp_extract_all(request_text, '\\p{{Nd}}{{4,}}')),
                   lambda acc, x: CASE WHEN length(x) > length(acc) THEN x ELSE acc END), '') AS rid
  FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1)
"""
)

CATALOG_SEARCH = (
    "WITH "
    + _CATALOG
    + f""", q AS (
  SELECT query_id, replace(lower(regexp_replace(coalesce(query_text, ''), '^{_WS}+|{_WS}+$', '', 'g')), ' ', '') AS q,
         coalesce(max_hits, 50) AS k
  FROM search_queries),
h AS (
  SELECT q.query_id, c.novel_id, q.k,
         row_number() OVER (PARTITION BY q.query_id
                            ORDER BY c.predicted_paid_events_per_episode DESC NULLS LAST, c.novel_id) AS hit_rank
  FROM q JOIN cat c ON length(q.q) > 0
   AND (contains(replace(lower(c.title), ' ', ''), q.q) OR contains(replace(lower(c.author), ' ', ''), q.q)))
SELECT query_id, novel_id, hit_rank FROM h WHERE hit_rank <= k"""
)

CATALOG_LOOKUP = (
    "WITH "
    + _CATALOG
    + """SELECT r.request_id, c.* FROM req r JOIN cat c ON r.rid = c.novel_id"""
)

ESTIMATE_REVENUE = (
    "WITH "
    + _CATALOG
    + """SELECT novel_id, predicted_paid_events_per_episode,
       predicted_paid_events_per_episode * 100 AS revenue_per_episode FROM cat"""
)

RANK_PREDICTIONS = (
    "WITH "
    + _CATALOG
    + """SELECT row_number() OVER (ORDER BY predicted_paid_events_per_episode DESC NULLS LAST, novel_id) AS rank,
       novel_id, predicted_paid_events_per_episode
FROM cat ORDER BY rank LIMIT 50"""
)

REQUEST_REVENUE = (
    "WITH "
    + _CATALOG
    + f""", priced AS (
  SELECT r.request_id, r.rid AS novel_id, c.novel_id IS NOT NULL AS found,
         CASE WHEN r.unit_price IS NULL THEN 100
              WHEN replace(regexp_replace(r.unit_price, '^{_WS}+|{_WS}+$', '', 'g'), ',', '') = '' THEN 0
              WHEN regexp_full_match(replace(regexp_replace(r.unit_price, '^{_WS}+|{_WS}+$', '', 'g'), ',', ''),
                                     '[0-9]+')
                THEN TRY_CAST(replace(regexp_replace(r.unit_price, '^{_WS}+|{_WS}+$', '', 'g'), ',', '') AS BIGINT)
         END AS price,
         c.predicted_paid_events_per_episode AS p
  FROM req r LEFT JOIN cat c ON r.rid = c.novel_id)
SELECT request_id, novel_id, found, price, CASE WHEN found AND price IS NOT NULL THEN p * price END AS revenue_per_episode
FROM priced"""
)

CATALOG_META = (
    "WITH "
    + DATASET_CTES
    + """, fn AS (SELECT * FROM nv WHERE ds = 'free')
SELECT CAST(min(timezone('Asia/Seoul', crawled_at)) AS DATE) AS first_collected,
       CAST(max(timezone('Asia/Seoul', crawled_at)) AS DATE) AS last_collected,
       count(*) AS novel_count,
       (SELECT count(*) FROM free_ds) AS catalog_rows,
       count(*) FILTER (WHERE title IS NULL OR title = '') AS missing_titles,
       count(*) - (SELECT count(*) FROM free_ds f JOIN fn n ON f.novel_id = n.novel_id) AS left_out,
       'nv.free' AS section, 10 AS n
FROM fn"""
)

SERIAL_HISTORY = """
WITH runs AS (
  SELECT cohort, novel_id, run_id, title, author, genres, serialization_status,
    [title, author, genres, serialization_status] AS now
  FROM novels QUALIFY row_number() OVER (PARTITION BY cohort, run_id, novel_id ORDER BY ingest_seq) = 1),
steps AS (
  SELECT *, lag(now) OVER w AS before, row_number() OVER w AS nr FROM runs
  WINDOW w AS (PARTITION BY cohort, novel_id ORDER BY run_id)),
marked AS (
  SELECT *, CASE WHEN nr = 1 THEN [] ELSE
    [c FOR c, i IN ['title', 'author', 'genres', 'serialization_status'] IF now[i] IS DISTINCT FROM before[i]] END AS changed
  FROM steps),
numbered AS (
  SELECT *, sum(CASE WHEN nr = 1 OR len(changed) > 0 THEN 1 ELSE 0 END)
    OVER (PARTITION BY cohort, novel_id ORDER BY run_id) AS version
  FROM marked),
sized AS (
  SELECT *, count(*) OVER (PARTITION BY cohort, novel_id, version) AS runs FROM numbered
  QUALIFY row_number() OVER (PARTITION BY cohort, novel_id, version ORDER BY run_id) = 1)
SELECT cohort, novel_id, CAST(version AS BIGINT) AS version, title, author, genres, serialization_status,
  run_id AS valid_from_run_id,
  lead(run_id) OVER (PARTITION BY cohort, novel_id ORDER BY version) AS valid_to_run_id, runs, changed
FROM sized
"""

YEARLY_BACKTEST = (
    "WITH "
    + DATASET_CTES
    + """, rows AS (
  SELECT d.novel_id, year(n.created_at) AS year, d.target_paid_events_per_episode AS y,
    ln(1 + greatest(d.free_views_1_10, 0)) AS x
  FROM labeled_ds d JOIN nv n ON n.ds = 'labeled' AND n.novel_id = d.novel_id WHERE n.created_at IS NOT NULL),
fits AS (
  SELECT t.year, count(*) AS train_rows, regr_slope(ln(1 + r.y), r.x) AS slope,
    coalesce(CASE WHEN var_pop(r.x) > 0 THEN regr_intercept(ln(1 + r.y), r.x) END, avg(ln(1 + r.y))) AS intercept,
    var_pop(r.x) AS spread
  FROM (SELECT DISTINCT year FROM rows) t JOIN rows r ON r.year < t.year GROUP BY t.year),
pairs AS (
  SELECT r.year, f.train_rows, r.y,
    greatest(exp(f.intercept + CASE WHEN f.spread > 0 THEN f.slope ELSE 0 END * r.x) - 1, 0) AS p
  FROM rows r JOIN fits f ON r.year = f.year),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY year ORDER BY y) + (count(*) OVER (PARTITION BY year, y) - 1) / 2.0 AS ry,
    rank() OVER (PARTITION BY year ORDER BY p) + (count(*) OVER (PARTITION BY year, p) - 1) / 2.0 AS rp
  FROM pairs)
SELECT CAST(year AS BIGINT) AS year, min(train_rows) AS train_rows, count(*) AS test_rows,
  sqrt(avg((ln(1 + y) - ln(1 + p)) ^ 2)) AS log_rmse,
  CASE WHEN min(y) < max(y) THEN 1 - sum((ln(1 + y) - ln(1 + p)) ^ 2) / (var_pop(ln(1 + y)) * count(*)) END AS log_r2,
  avg(abs(p - y)) AS mae, median(abs(p - y) / y * 100) AS mdape,
  CASE WHEN min(y) < max(y) AND min(p) < max(p) THEN corr(rp, ry) END AS spearman,
  median(p / y) AS median_ratio
FROM ranked GROUP BY year"""
)

TAG_SCREENING = (
    "WITH "
    + DATASET_CTES
    + f""", split AS (
  SELECT ds, novel_id, [t FOR t IN [regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g') FOR x IN
    string_split(coalesce(tags, ''), ',')] IF t <> ''] AS tokens
  FROM nv),
tagged AS (
  SELECT DISTINCT ds, novel_id, unnest(CASE WHEN len(tokens) = 0 THEN [''] ELSE tokens END) AS token FROM split),
res AS (
  SELECT d.novel_id, d.target_paid_events_per_episode AS y,
    ln(1 + d.target_paid_events_per_episode) - (f.intercept + f.slope * ln(1 + greatest(d.free_views_1_10, 0))) AS r
  FROM labeled_ds d, fit f),
fr_tags AS (SELECT token, d.novel_id FROM tagged t JOIN free_ds d ON t.ds = 'free' AND t.novel_id = d.novel_id),
la_tags AS (SELECT token, d.novel_id, y, r FROM tagged t JOIN res d ON t.ds = 'labeled' AND t.novel_id = d.novel_id)
SELECT *, free_rows * 100.0 / (SELECT count(*) FROM free_ds) AS free_pct,
  labeled_rows * 100.0 / (SELECT count(*) FROM labeled_ds) AS labeled_pct
FROM (
  SELECT k.token,
    (SELECT count(*) FROM fr_tags t WHERE t.token = k.token) AS free_rows,
    (SELECT count(*) FROM la_tags t WHERE t.token = k.token) AS labeled_rows,
    (SELECT median(y) FROM la_tags t WHERE t.token = k.token) AS median_target,
    (SELECT avg(r) FROM la_tags t WHERE t.token = k.token)
      - (SELECT avg(r) FROM res WHERE novel_id NOT IN (SELECT novel_id FROM la_tags t WHERE t.token = k.token)) AS residual_gap
  FROM (SELECT token FROM fr_tags UNION SELECT token FROM la_tags) k)"""
)

CONVERSION_OUTCOMES = (
    "WITH "
    + DATASET_CTES
    + f""", first_free AS (SELECT novel_id, min(run_id) AS f, max(run_id) AS l FROM novel_stats WHERE section = 'nv.free' GROUP BY novel_id),
followed AS (
  SELECT a.novel_id, a.l, min(s.run_id) AS converted_run_id
  FROM first_free a LEFT JOIN novel_stats s ON s.novel_id = a.novel_id AND s.section LIKE 'pl.%' AND s.run_id > a.f
  GROUP BY a.novel_id, a.l),
line AS (
  SELECT regr_slope(ln(1 + target_paid_events_per_episode), ln(1 + greatest(free_views_1_10, 0))) AS slope,
    regr_intercept(ln(1 + target_paid_events_per_episode), ln(1 + greatest(free_views_1_10, 0))) AS intercept
  FROM labeled_ds WHERE novel_id NOT IN (SELECT novel_id FROM followed WHERE converted_run_id IS NOT NULL)),
last_run AS (
  SELECT f.novel_id, max(n.run_id) AS run_id FROM followed f JOIN novels n
    ON n.novel_id = f.novel_id AND n.cohort = 'free' AND (f.converted_run_id IS NULL OR n.run_id < f.converted_run_id)
  GROUP BY f.novel_id),
every AS ({FIRST_N_FEATURES}),
guess AS (
  SELECT l.novel_id, exp(m.intercept + m.slope * ln(1 + greatest(e.free_views_1_10, 0))) - 1 AS p
  FROM last_run l JOIN every e ON e.run_id = l.run_id AND e.novel_id = l.novel_id, line m)
SELECT f.novel_id,
  CASE WHEN f.converted_run_id IS NOT NULL THEN 'converted'
       WHEN f.l = (SELECT max(run_id) FROM novel_stats WHERE section = 'nv.free') THEN 'free' ELSE 'gone' END AS state,
  f.converted_run_id, g.p AS predicted,
  CASE WHEN f.converted_run_id IS NOT NULL THEN d.target_paid_events_per_episode END AS actual,
  CASE WHEN g.p > 0 AND f.converted_run_id IS NOT NULL THEN d.target_paid_events_per_episode / g.p END AS ratio
FROM followed f LEFT JOIN guess g ON f.novel_id = g.novel_id LEFT JOIN labeled_ds d ON f.novel_id = d.novel_id"""
)


def _scaled(column: str) -> str:
    known = f"CASE WHEN {column} >= 0 THEN {column} END"
    return f"ln(1 + coalesce({known}, (SELECT median({known}) FROM labeled_ds), 0))"


_DEVIATIONS = ", ".join(f"stddev_pop({_scaled(c)}) AS s{i}" for i, c in enumerate(_FEATURE_LIST))
_VALUES = ", ".join(
    f"{_scaled(c)} / (SELECT CASE WHEN s{i} = 0 THEN 1 ELSE s{i} END FROM deviations) AS v{i}" for i, c in enumerate(_FEATURE_LIST)
)
_SQUARES = " + ".join(f"(a.v{i} - b.v{i}) ^ 2" for i in range(len(_FEATURE_LIST)))

COMPARABLE_SERIALS = (
    "WITH "
    + DATASET_CTES
    + f""", deviations AS (SELECT {_DEVIATIONS} FROM labeled_ds),
a AS (SELECT novel_id, {_VALUES} FROM free_ds),
b AS (SELECT novel_id, target_paid_events_per_episode, {_VALUES} FROM labeled_ds),
pairs AS (
  SELECT a.novel_id, b.novel_id AS paid_novel_id, round(sqrt({_SQUARES}), 9) AS distance, b.target_paid_events_per_episode
  FROM a, b),
best AS (
  SELECT *, row_number() OVER (PARTITION BY novel_id ORDER BY distance, paid_novel_id) AS rank FROM pairs QUALIFY rank <= 5)
SELECT p.novel_id, p.rank, p.paid_novel_id, p.distance, {_clean('n.title')} AS paid_title, e.pe AS paid_episodes,
  p.target_paid_events_per_episode
FROM best p JOIN nv n ON n.ds = 'labeled' AND n.novel_id = p.paid_novel_id JOIN paid_eps e ON e.novel_id = p.paid_novel_id"""
)
