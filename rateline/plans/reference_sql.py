"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is a complete query over views named ``ratings``, ``movies`` and
``archive_lines``. They are written for clarity (window ranking, correlated tests,
one aggregate per lambda), not for scale, and the test-suite compares every job with
its statement. Doubles are rounded to six decimals, like the jobs' outputs, and
timestamps are given as UTC wall-clock values.
"""

from __future__ import annotations

_VALID_RATING = "rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

_BASE = f"""
clean AS (
  SELECT userId, movieId, rating, "timestamp", loaded_at, count(*)::BIGINT AS copies
  FROM ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND "timestamp" IS NOT NULL
    AND {_VALID_RATING}
    AND "timestamp" >= 788918400 AND "timestamp" * 1000000 <= epoch_us(loaded_at)
  GROUP BY ALL
),
ranked_cur AS (
  SELECT *,
         row_number() OVER (PARTITION BY userId, movieId
                            ORDER BY "timestamp" DESC, loaded_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY userId, movieId) AS versions,
         min("timestamp") OVER (PARTITION BY userId, movieId) AS first_timestamp
  FROM clean
),
cur AS (
  SELECT userId, movieId, rating, "timestamp", loaded_at, versions::BIGINT AS versions, first_timestamp
  FROM ranked_cur WHERE rn = 1
),
mi AS (
  SELECT c.userId, c.movieId, c.rating, c."timestamp", m.title, m.genres,
         make_timestamp((c."timestamp" + 302400
                         - (((c."timestamp" + 43200) % 604800) + 604800) % 604800) * 1000000) AS date,
         CASE WHEN length(m.title) >= 5
                   AND regexp_full_match(substr(m.title, length(m.title) - 4, 4), '[0-9]{{4}}')
              THEN CAST(substr(m.title, length(m.title) - 4, 4) AS INTEGER) END AS released
  FROM cur c LEFT JOIN movies m ON c.movieId = m.movieId
)"""


def _sample(src: str, name: str, p: str, seed: int) -> str:
    """CTEs ``{name}_s`` (rows of ``src`` with stratum and in_sample) and the split labels."""
    return f"""
{name}_q AS (SELECT quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]) AS qs FROM {src}),
{name}_brk AS (SELECT DISTINCT unnest(qs) AS b FROM {name}_q),
{name}_int AS (
  SELECT b FROM {name}_brk
  WHERE b > (SELECT min(b) FROM {name}_brk) AND b < (SELECT max(b) FROM {name}_brk)
),
{name}_st AS (
  SELECT x.*, (SELECT count(*) FROM {name}_int i WHERE i.b < x.rating)::INTEGER AS stratum,
         md5('{seed}:' || CAST(x.userId AS VARCHAR) || ':' || CAST(x.movieId AS VARCHAR)) AS dg
  FROM {src} x
),
{name}_rk AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY dg, userId, movieId) AS srn,
         count(*) OVER (PARTITION BY stratum) AS sn
  FROM {name}_st
),
{name}_s AS (
  SELECT * EXCLUDE (srn, sn, dg), srn <= ceil(sn * {p}) AS in_sample FROM {name}_rk
)"""


def _holdout(name: str, held: str, kept: str) -> str:
    return f"""
{name}_rest AS (SELECT * FROM {name}_s WHERE NOT in_sample),
{name}_lab AS (
  SELECT * EXCLUDE (stratum, in_sample),
         CASE WHEN in_sample
                   AND movieId IN (SELECT movieId FROM {name}_rest)
                   AND userId IN (SELECT userId FROM {name}_rest)
              THEN '{held}' ELSE '{kept}' END AS split
  FROM {name}_s
)"""


_SPLITS = _BASE + "," + _sample("mi", "outer", "0.1", 1) + "," + _holdout("outer", "validation", "dev") + """,
dev AS (SELECT * EXCLUDE (split) FROM outer_lab WHERE split = 'dev'),
validation AS (SELECT * EXCLUDE (split) FROM outer_lab WHERE split = 'validation'),""" + _sample(
    "dev", "inner", "0.2", 2) + "," + _holdout("inner", "test", "train") + """,
train AS (SELECT * EXCLUDE (split) FROM inner_lab WHERE split = 'train'),
test AS (SELECT * EXCLUDE (split) FROM inner_lab WHERE split = 'test'),
splits AS (
  SELECT * FROM inner_lab
  UNION ALL
  SELECT * FROM outer_lab WHERE split = 'validation'
)"""


def _effects(fit: str, tag: str, lam: str | None, release_mean: bool) -> str:
    """Five effects fitted in order on ``fit``; with ``lam`` None they are plain means."""
    def b(resid: str, last: bool = False) -> str:
        if lam is None:
            return f"avg({resid})"
        if last and release_mean:
            return f"avg({resid}) / (count(*) + {lam})"
        return f"sum({resid}) / (count(*) + {lam})"

    mu = f"(SELECT avg(rating) FROM {fit})"
    return f"""
{tag}_mu AS (SELECT avg(rating) AS mu FROM {fit}),
{tag}_movie AS (
  SELECT f.movieId, {b(f"f.rating - {mu}")} AS b, count(*)::BIGINT AS n FROM {fit} f GROUP BY f.movieId
),
{tag}_user AS (
  SELECT f.userId, {b(f"f.rating - {mu} - m.b")} AS b, count(*)::BIGINT AS n
  FROM {fit} f LEFT JOIN {tag}_movie m ON f.movieId IS NOT DISTINCT FROM m.movieId
  GROUP BY f.userId
),
{tag}_genres AS (
  SELECT f.genres, {b(f"f.rating - {mu} - m.b - u.b")} AS b, count(*)::BIGINT AS n
  FROM {fit} f
  LEFT JOIN {tag}_movie m ON f.movieId IS NOT DISTINCT FROM m.movieId
  LEFT JOIN {tag}_user u ON f.userId IS NOT DISTINCT FROM u.userId
  GROUP BY f.genres
),
{tag}_week AS (
  SELECT f.date, {b(f"f.rating - {mu} - m.b - u.b - g.b")} AS b, count(*)::BIGINT AS n
  FROM {fit} f
  LEFT JOIN {tag}_movie m ON f.movieId IS NOT DISTINCT FROM m.movieId
  LEFT JOIN {tag}_user u ON f.userId IS NOT DISTINCT FROM u.userId
  LEFT JOIN {tag}_genres g ON f.genres IS NOT DISTINCT FROM g.genres
  GROUP BY f.date
),
{tag}_release AS (
  SELECT f.released, {b(f"f.rating - {mu} - m.b - u.b - g.b - w.b", last=True)} AS b, count(*)::BIGINT AS n
  FROM {fit} f
  LEFT JOIN {tag}_movie m ON f.movieId IS NOT DISTINCT FROM m.movieId
  LEFT JOIN {tag}_user u ON f.userId IS NOT DISTINCT FROM u.userId
  LEFT JOIN {tag}_genres g ON f.genres IS NOT DISTINCT FROM g.genres
  LEFT JOIN {tag}_week w ON f.date IS NOT DISTINCT FROM w.date
  GROUP BY f.released
)"""


def _scored(src: str, tag: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT s.userId, s.movieId, s.rating, s."timestamp", s.genres,
         m.b AS b_movie, u.b AS b_user, g.b AS b_genres, w.b AS b_week, r.b AS b_release,
         (SELECT mu FROM {tag}_mu) AS mu
  FROM {src} s
  LEFT JOIN {tag}_movie m ON s.movieId IS NOT DISTINCT FROM m.movieId
  LEFT JOIN {tag}_user u ON s.userId IS NOT DISTINCT FROM u.userId
  LEFT JOIN {tag}_genres g ON s.genres IS NOT DISTINCT FROM g.genres
  LEFT JOIN {tag}_week w ON s.date IS NOT DISTINCT FROM w.date
  LEFT JOIN {tag}_release r ON s.released IS NOT DISTINCT FROM r.released
)"""


def _rmse_of(pred: str, src: str) -> str:
    return (f"CASE WHEN count({pred}) = count(*) THEN sqrt(avg(({pred} - rating) * ({pred} - rating))) END")


_UNREG = _SPLITS + "," + _effects("train", "ur", None, False) + "," + _scored("test", "ur", "ur_test")

_PREFIXES = ["mu", "mu + b_movie", "mu + b_movie + b_user", "mu + b_movie + b_user + b_genres",
             "mu + b_movie + b_user + b_genres + b_week",
             "mu + b_movie + b_user + b_genres + b_week + b_release"]


def _model_step(k: int) -> str:
    pred = _PREFIXES[k]
    return f"""WITH {_UNREG}
SELECT round({_rmse_of(pred, 'ur_test')}, 6) + 0.0 AS rmse, count(*)::BIGINT AS n_test,
       (count(*) - count({pred}))::BIGINT AS n_unscored
FROM ur_test"""


def _lam_text(lam: float) -> str:
    return repr(float(lam))


def _regularized(lam: float, fit: str = "train", score: str = "test", tag: str = "rg") -> str:
    return (f"{_effects(fit, tag, _lam_text(lam), True)},{_scored(score, tag, tag + '_scored')}")


def _regularized_score(lam: float) -> str:
    pred = "mu + b_movie + b_user + b_genres + b_week + b_release"
    return f"""WITH {_SPLITS},{_regularized(lam)}
SELECT {_lam_text(lam)}::DOUBLE AS lam, round({_rmse_of(pred, 'rg_scored')}, 6) + 0.0 AS rmse,
       (count(*) - count({pred}))::BIGINT AS n_unscored
FROM rg_scored"""


LAMBDAS = [i / 2 for i in range(21)]
_FULL_PRED = "mu + b_movie + b_user + b_genres + b_week + b_release"


def _sweep_ctes() -> str:
    parts = []
    for i, lam in enumerate(LAMBDAS):
        tag = f"sw{i}"
        parts.append(_regularized(lam, tag=tag))
    rows = " UNION ALL ".join(
        f"SELECT {_lam_text(lam)}::DOUBLE AS lam, {_rmse_of(_FULL_PRED, '')} AS rmse, "
        f"(count(*) - count({_FULL_PRED}))::BIGINT AS n_unscored FROM sw{i}_scored"
        for i, lam in enumerate(LAMBDAS))
    return ",".join(parts) + f",\nsweep AS ({rows}),\nbest AS (SELECT lam, rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1)"


CLEAN_RATINGS = f"WITH {_BASE}\nSELECT userId, movieId, rating, \"timestamp\", timezone('UTC', loaded_at) AS loaded_at, copies FROM clean"

RATINGS_QUARANTINE = f"""
WITH tagged AS (
  SELECT *, CASE
      WHEN userId IS NULL OR movieId IS NULL OR rating IS NULL OR "timestamp" IS NULL THEN 'null_field'
      WHEN NOT ({_VALID_RATING}) THEN 'bad_rating'
      WHEN "timestamp" < 788918400 OR "timestamp" * 1000000 > epoch_us(loaded_at) THEN 'bad_time'
    END AS reason
  FROM ratings
)
SELECT userId, movieId, rating, "timestamp", timezone('UTC', loaded_at) AS loaded_at, reason,
       count(*)::BIGINT AS copies
FROM tagged WHERE reason IS NOT NULL GROUP BY ALL"""

CURRENT_RATINGS = f"""WITH {_BASE}
SELECT userId, movieId, rating, "timestamp", timezone('UTC', loaded_at) AS loaded_at, versions, first_timestamp FROM cur"""

RATING_REVISIONS = f"""WITH {_BASE},
ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp", loaded_at DESC, rating DESC) AS first_rn,
    row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, loaded_at DESC, rating DESC) AS last_rn,
    count(*) OVER (PARTITION BY userId, movieId) AS versions,
    count(DISTINCT "timestamp") OVER (PARTITION BY userId, movieId) AS n_times
  FROM clean
)
SELECT f.userId, f.movieId, f.versions::BIGINT AS versions, f."timestamp" AS first_timestamp, f.rating AS first_rating,
       l."timestamp" AS last_timestamp, l.rating AS last_rating, round(l.rating - f.rating, 6) + 0.0 AS change
FROM ordered f JOIN ordered l ON f.userId = l.userId AND f.movieId = l.movieId AND l.last_rn = 1
WHERE f.first_rn = 1 AND f.n_times >= 2"""

LATE_ARRIVALS = f"""WITH {_BASE}
SELECT c.userId, c.movieId, c.rating, c."timestamp", timezone('UTC', c.loaded_at) AS loaded_at,
       CAST(floor((epoch_us(c.loaded_at) - c."timestamp" * 1000000) / 1000000) AS BIGINT) AS delay_s,
       EXISTS (SELECT 1 FROM clean o WHERE o.userId = c.userId AND o.movieId = c.movieId
               AND o."timestamp" > c."timestamp" AND o.loaded_at < c.loaded_at) AS superseded
FROM clean c
WHERE epoch_us(c.loaded_at) - c."timestamp" * 1000000 > 259200000000"""

_STANDARD = ("'Action','Adventure','Animation','Children','Comedy','Crime','Documentary','Drama','Fantasy',"
             "'Film-Noir','Horror','IMAX','Musical','Mystery','Romance','Sci-Fi','Thriller','War','Western'")

MOVIES_QUALITY = f"""WITH {_BASE},
tags AS (
  SELECT movieId, unnest(string_split(genres, '|')) AS tag FROM movies WHERE genres IS NOT NULL
),
tag_flags AS (
  SELECT movieId,
         bool_or(tag = '' OR tag NOT IN ({_STANDARD})) AS has_bad,
         count(*) > count(DISTINCT tag) AS has_repeat
  FROM tags GROUP BY movieId
),
n AS (SELECT movieId, count(*)::BIGINT AS n_ratings FROM cur GROUP BY movieId),
yr AS (
  SELECT movieId, title, genres,
         CASE WHEN length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{{4}}')
              THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS released
  FROM movies
)
SELECT y.movieId, y.title, y.released, y.released IS NULL AS no_year,
       y.title <> trim(y.title, ' ' || chr(9)) AS padded_title,
       (y.genres IS NULL OR y.genres = ''
        OR (y.genres <> '(no genres listed)' AND (coalesce(t.has_bad, false) OR coalesce(t.has_repeat, false))))
         AS bad_genres,
       coalesce(n.n_ratings, 0)::BIGINT AS n_ratings
FROM yr y LEFT JOIN tag_flags t ON y.movieId = t.movieId LEFT JOIN n ON y.movieId = n.movieId"""

ORPHAN_RATINGS = f"""WITH {_BASE}
SELECT movieId, count(*)::BIGINT AS n_ratings, count(DISTINCT userId)::BIGINT AS n_users,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM cur WHERE movieId NOT IN (SELECT movieId FROM movies) GROUP BY movieId"""

JOIN_MOVIES = f"""WITH {_BASE}
SELECT c.userId, c.movieId, c.rating, c."timestamp", m.title, m.genres
FROM cur c LEFT JOIN movies m ON c.movieId = m.movieId"""

RELEASE_YEAR = """
SELECT movieId, title,
       CASE WHEN length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}')
            THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS released
FROM movies"""

EPOCH_TO_TIMESTAMP = f"""WITH {_BASE}
SELECT userId, movieId, "timestamp", make_timestamp("timestamp" * 1000000) AS rated_at FROM cur"""

ROUND_TO_WEEK = f"""WITH {_BASE}
SELECT userId, movieId, "timestamp",
       make_timestamp(("timestamp" + 302400 - ((("timestamp" + 43200) % 604800) + 604800) % 604800) * 1000000) AS date
FROM cur"""

EXPLODE_GENRES = """
SELECT movieId, 0 AS pos, NULL::VARCHAR AS genre FROM movies WHERE genres IS NULL
UNION ALL
SELECT movieId, CAST(generate_subscripts(string_split(genres, '|'), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(genres, '|')) AS genre
FROM movies WHERE genres IS NOT NULL"""

DERIVE_FEATURES = f"WITH {_BASE}\nSELECT * FROM mi"
MODEL_INPUT = DERIVE_FEATURES

STRATIFIED_SAMPLE = f"""WITH {_BASE},{_sample("mi", "outer", "0.1", 1)}
SELECT userId, movieId, stratum, in_sample FROM outer_s"""

SELECT_PARTITION = f"""WITH {_BASE},{_sample("mi", "outer", "0.1", 1)}
SELECT userId, movieId, rating, CASE WHEN in_sample THEN 'sampled' ELSE 'rest' END AS part FROM outer_s"""

_SEMI = f"""{_BASE},{_sample("mi", "outer", "0.1", 1)},
rest AS (SELECT * EXCLUDE (stratum, in_sample) FROM outer_s WHERE NOT in_sample),
sampled AS (SELECT * EXCLUDE (stratum, in_sample) FROM outer_s WHERE in_sample),
kept AS (
  SELECT * FROM sampled
  WHERE movieId IN (SELECT movieId FROM rest) AND userId IN (SELECT userId FROM rest)
),
dropped AS (
  SELECT * FROM sampled s
  WHERE NOT EXISTS (
    SELECT 1 FROM kept k
    WHERE s.userId IS NOT DISTINCT FROM k.userId AND s.movieId IS NOT DISTINCT FROM k.movieId
      AND s.rating IS NOT DISTINCT FROM k.rating AND s."timestamp" IS NOT DISTINCT FROM k."timestamp"
      AND s.title IS NOT DISTINCT FROM k.title AND s.genres IS NOT DISTINCT FROM k.genres
      AND s.date IS NOT DISTINCT FROM k.date AND s.released IS NOT DISTINCT FROM k.released)
)"""

SEMI_JOIN_KNOWN = f"WITH {_SEMI}\nSELECT userId, movieId, rating FROM kept"
ANTI_JOIN_ROWS = f"WITH {_SEMI}\nSELECT * FROM dropped"
UNION_ROWS = f"WITH {_SEMI}\nSELECT * FROM rest UNION ALL SELECT * FROM dropped"

HOLDOUT_SPLIT = f"WITH {_SPLITS}\nSELECT userId, movieId, split FROM outer_lab"
NESTED_SPLIT = f"WITH {_SPLITS}\nSELECT userId, movieId, split FROM splits"

SPLIT_SUMMARY = f"""WITH {_SPLITS},
labels AS (SELECT * FROM (VALUES ('train'), ('test'), ('validation')) v(split))
SELECT l.split, count(s.userId)::BIGINT AS n_rows, count(DISTINCT s.userId)::BIGINT AS n_users,
       count(DISTINCT s.movieId)::BIGINT AS n_movies, round(avg(s.rating), 6) + 0.0 AS mean_rating,
       count(DISTINCT s.userId) FILTER (WHERE s.userId NOT IN (SELECT userId FROM train))::BIGINT AS unknown_users,
       count(DISTINCT s.movieId) FILTER (WHERE s.movieId NOT IN (SELECT movieId FROM train))::BIGINT AS unknown_movies
FROM labels l LEFT JOIN splits s ON s.split = l.split GROUP BY l.split"""

TABLE_SHAPE = f"""WITH {_SPLITS},
labels AS (SELECT * FROM (VALUES ('dev'), ('validation'), ('train'), ('test')) v(split)),
labelled AS (SELECT split FROM splits UNION ALL SELECT 'dev' FROM splits WHERE split IN ('train', 'test'))
SELECT l.split, count(x.split)::BIGINT AS n_rows, 8 AS n_cols
FROM labels l LEFT JOIN labelled x ON x.split = l.split GROUP BY l.split"""

SUMMARY_STATS = f"""WITH {_SPLITS}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*)::BIGINT AS n_rows, round(min({c})::DOUBLE, 6) + 0.0 AS min,
       round(quantile_cont({c}, 0.25), 6) + 0.0 AS q1, round(quantile_cont({c}, 0.5), 6) + 0.0 AS median,
       round(avg({c}), 6) + 0.0 AS mean, round(quantile_cont({c}, 0.75), 6) + 0.0 AS q3,
       round(max({c})::DOUBLE, 6) + 0.0 AS max, (count(*) - count({c}))::BIGINT AS n_missing FROM dev"""
    for c in ["userId", "movieId", "rating", '"timestamp"']).replace("'\"timestamp\"'", "'timestamp'") + "\nUNION ALL\n" + \
    "\nUNION ALL\n".join(
        f"""SELECT '{c}', count(*)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       NULL::DOUBLE, (count(*) - count({c}))::BIGINT FROM dev""" for c in ["title", "genres"])

COUNT_DISTINCT_KEYS = f"""WITH {_SPLITS},
labels AS (SELECT * FROM (VALUES ('dev'), ('validation')) v(split))
SELECT l.split, count(DISTINCT o.movieId)::BIGINT AS n_movies, count(DISTINCT o.userId)::BIGINT AS n_users
FROM labels l LEFT JOIN outer_lab o ON o.split = l.split GROUP BY l.split"""

COLUMN_RANGE = f"""WITH {_SPLITS}
SELECT min(date) AS date_min, max(date) AS date_max, min(released) AS released_min, max(released) AS released_max
FROM dev"""

RATING_COUNTS = f"WITH {_SPLITS}\nSELECT rating, count(*)::BIGINT AS n FROM dev GROUP BY rating"


def _histogram(x: str, width: str) -> str:
    return f"""
xs AS (SELECT CAST({x} AS DOUBLE) AS x FROM dev WHERE {x} IS NOT NULL),
w AS (SELECT {width} AS w FROM (SELECT min(x) AS mn, max(x) AS mx FROM xs)),
binned AS (SELECT CAST(ceil(x / (SELECT w FROM w) - 0.5) AS BIGINT) AS bin FROM xs),
counts AS (SELECT bin, count(*)::BIGINT AS n FROM binned GROUP BY bin),
every AS (SELECT unnest(range((SELECT min(bin) FROM counts), (SELECT max(bin) FROM counts) + 1)) AS bin)
SELECT e.bin, round((e.bin - 0.5) * (SELECT w FROM w), 6) + 0.0 AS lo,
       round((e.bin + 0.5) * (SELECT w FROM w), 6) + 0.0 AS hi, coalesce(c.n, 0)::BIGINT AS n
FROM every e LEFT JOIN counts c ON e.bin = c.bin"""


HISTOGRAM_BY_BINS = f"""WITH {_SPLITS},""" + _histogram(
    "epoch(date)", "CASE WHEN mx > mn THEN (mx - mn) / 39.0 ELSE 1.0 END")
HISTOGRAM_BY_WIDTH = f"""WITH {_SPLITS},""" + _histogram("released", "1.0")

GENRE_RATING_COUNTS = f"""WITH {_SPLITS}
SELECT genre, count(*)::BIGINT AS n FROM (
  SELECT unnest(string_split(genres, '|')) AS genre FROM dev WHERE genres IS NOT NULL
  UNION ALL SELECT NULL FROM dev WHERE genres IS NULL
) GROUP BY genre"""

_COMBO_COUNTS = """
combos AS (SELECT DISTINCT genres FROM train),
combo_counts AS (
  SELECT genre, count(*)::BIGINT AS n FROM (
    SELECT unnest(string_split(genres, '|')) AS genre FROM combos WHERE genres IS NOT NULL
    UNION ALL SELECT NULL FROM combos WHERE genres IS NULL
  ) GROUP BY genre
)"""

GENRE_COMBO_COUNTS = f"WITH {_SPLITS},{_COMBO_COUNTS}\nSELECT * FROM combo_counts"
SORT_BY_COUNT = f"""WITH {_SPLITS},{_COMBO_COUNTS}
SELECT CAST(row_number() OVER (ORDER BY n DESC, genre ASC NULLS LAST) AS INTEGER) AS position, genre, n
FROM combo_counts"""

HEAD_ROWS = f"""WITH {_SPLITS}
SELECT CAST(row_number() OVER (ORDER BY userId, movieId) AS INTEGER) AS position, *
FROM (SELECT * FROM dev ORDER BY userId, movieId LIMIT 6)"""

DATASET_PROFILE = f"""WITH {_SPLITS},
labelled AS (SELECT * FROM splits UNION ALL SELECT * REPLACE ('dev' AS split) FROM splits WHERE split IN ('train', 'test')),
labels AS (SELECT * FROM (VALUES ('dev'), ('validation'), ('train'), ('test')) v(split)),
top AS (
  SELECT split, rating AS top_rating FROM (
    SELECT split, rating, row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, rating DESC) AS rn
    FROM labelled GROUP BY split, rating) WHERE rn = 1
),
base AS (
  SELECT split, count(*)::BIGINT AS n_rows, count(DISTINCT userId)::BIGINT AS n_users,
         count(DISTINCT movieId)::BIGINT AS n_movies, round(avg(rating), 6) + 0.0 AS mean_rating,
         round(quantile_cont(rating, 0.5), 6) + 0.0 AS median_rating, min(date) AS first_date, max(date) AS last_date,
         min(released) AS first_released, max(released) AS last_released
  FROM labelled GROUP BY split
)
SELECT l.split, coalesce(b.n_rows, 0)::BIGINT AS n_rows, coalesce(b.n_users, 0)::BIGINT AS n_users,
       coalesce(b.n_movies, 0)::BIGINT AS n_movies, b.mean_rating, b.median_rating, b.first_date, b.last_date,
       b.first_released, b.last_released, t.top_rating
FROM labels l LEFT JOIN base b ON b.split = l.split LEFT JOIN top t ON t.split = l.split"""

GLOBAL_MEAN = f"WITH {_SPLITS}\nSELECT round(avg(rating), 6) + 0.0 AS mu, count(*)::BIGINT AS n FROM train"

EFFECT_MEAN = f"""WITH {_UNREG}
SELECT movieId, round(b, 6) + 0.0 AS b, n FROM ur_movie"""

EFFECT_SHRUNK_SUM = f"""WITH {_SPLITS},{_effects("train", "rg", "5.0", True)}
SELECT movieId, round(b, 6) + 0.0 AS b, n FROM rg_movie"""

EFFECT_SHRUNK_MEAN = f"""WITH {_SPLITS},{_effects("train", "rg", "5.0", True)}
SELECT released, round(b, 6) + 0.0 AS b, n FROM rg_release"""

JOIN_EFFECTS = f"""WITH {_UNREG}
SELECT userId, movieId, rating, round(b_movie, 6) + 0.0 AS b_movie, round(b_user, 6) + 0.0 AS b_user,
       round(b_genres, 6) + 0.0 AS b_genres, round(b_week, 6) + 0.0 AS b_week,
       round(b_release, 6) + 0.0 AS b_release
FROM ur_test"""

PREDICT_ADDITIVE = f"""WITH {_UNREG}
SELECT userId, movieId, rating, round({_FULL_PRED}, 6) + 0.0 AS pred FROM ur_test"""

PROJECT_COLUMNS = f"""WITH {_UNREG}
SELECT userId, movieId, round(mu + b_movie, 6) + 0.0 AS pred, rating AS obs FROM ur_test"""

RMSE = f"""WITH {_UNREG}
SELECT round({_rmse_of(_FULL_PRED, 'ur_test')}, 6) + 0.0 AS rmse, count(*)::BIGINT AS n_rows,
       (count(*) - count({_FULL_PRED}))::BIGINT AS n_unscored
FROM ur_test"""

MODEL_MEAN = _model_step(0)
MODEL_MOVIE = _model_step(1)
MODEL_USER = _model_step(2)
MODEL_GENRE = _model_step(3)
MODEL_WEEK = _model_step(4)
MODEL_RELEASE = _model_step(5)

MODEL_REGULARIZED = _regularized_score(5.0)

LAMBDA_SWEEP = f"""WITH {_SPLITS},{_sweep_ctes()}
SELECT lam, round(rmse, 6) + 0.0 AS rmse, n_unscored FROM sweep"""

BEST_LAMBDA = f"""WITH {_SPLITS},{_sweep_ctes()}
SELECT lam, round(rmse, 6) + 0.0 AS rmse FROM best"""

_STEP_NAMES = ["model_mean", "model_movie", "model_user", "model_genre", "model_week", "model_release"]

RMSE_LEADERBOARD = f"""WITH {_UNREG},{_sweep_ctes()},
prefix AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT {k + 1} AS step, '{_STEP_NAMES[k]}' AS method, NULL::DOUBLE AS lam, "
    f"{_rmse_of(_PREFIXES[k], '')} AS rmse, (count(*) - count({_PREFIXES[k]}))::BIGINT AS n_unscored FROM ur_test"
    for k in range(6)) + """
)
SELECT step, method, lam, round(rmse, 6) + 0.0 AS rmse, n_unscored FROM prefix
UNION ALL
SELECT 7, 'model_regularized', b.lam, round(s.rmse, 6) + 0.0, s.n_unscored
FROM (SELECT 1) one LEFT JOIN best b ON true LEFT JOIN sweep s ON s.lam = b.lam"""


def _final_ctes() -> str:
    """Refit on dev at the best lambda (a single-row CTE, so the fit reads it as a scalar)."""
    fin = _effects("dev", "fin", "(SELECT lam FROM best)", True)
    return f"{_sweep_ctes()},{fin},{_scored('validation', 'fin', 'fin_scored')}"


FINAL_VALIDATION = f"""WITH {_SPLITS},{_final_ctes()}
SELECT (SELECT lam FROM best) AS lam, round({_rmse_of(_FULL_PRED, 'fin_scored')}, 6) + 0.0 AS rmse,
       (count(*) - count({_FULL_PRED}))::BIGINT AS n_unscored, count(*)::BIGINT AS n_validation
FROM fin_scored HAVING (SELECT count(*) FROM best) > 0"""

RATINGS_REPORT = RMSE_LEADERBOARD.replace(
    "SELECT step, method, lam, round(rmse, 6) + 0.0 AS rmse, n_unscored FROM prefix",
    "SELECT step, method, lam, round(rmse, 6) + 0.0 AS rmse, n_unscored FROM prefix").replace(
    f"WITH {_UNREG},{_sweep_ctes()},", f"WITH {_UNREG},{_final_ctes()},") + f"""
UNION ALL
SELECT 8, 'final_validation', (SELECT lam FROM best), round({_rmse_of(_FULL_PRED, 'fin_scored')}, 6) + 0.0,
       CASE WHEN (SELECT count(*) FROM best) > 0 THEN (count(*) - count({_FULL_PRED}))::BIGINT END
FROM fin_scored"""

EFFECT_TABLES = f"""WITH {_SPLITS},{_final_ctes()}
SELECT 'movie' AS effect, CAST(movieId AS VARCHAR) AS key, n, round(b, 6) + 0.0 AS b FROM fin_movie WHERE (SELECT count(*) FROM best) > 0
UNION ALL SELECT 'user', CAST(userId AS VARCHAR), n, round(b, 6) + 0.0 FROM fin_user WHERE (SELECT count(*) FROM best) > 0
UNION ALL SELECT 'genres', genres, n, round(b, 6) + 0.0 FROM fin_genres WHERE (SELECT count(*) FROM best) > 0
UNION ALL SELECT 'week', strftime(date, '%Y-%m-%d'), n, round(b, 6) + 0.0 FROM fin_week WHERE (SELECT count(*) FROM best) > 0
UNION ALL SELECT 'release', CAST(released AS VARCHAR), n, round(b, 6) + 0.0 FROM fin_release WHERE (SELECT count(*) FROM best) > 0"""

SCORE_RATINGS = f"""WITH {_SPLITS},{_final_ctes()}
SELECT userId, movieId, rating, round({_FULL_PRED}, 6) + 0.0 AS pred,
       round({_FULL_PRED} - rating, 6) + 0.0 AS error
FROM fin_scored WHERE (SELECT count(*) FROM best) > 0"""

ERROR_BY_GENRE = f"""WITH {_SPLITS},{_final_ctes()},
tagged AS (
  SELECT unnest(string_split(genres, '|')) AS genre, {_FULL_PRED} AS pred, rating FROM fin_scored WHERE genres IS NOT NULL
  UNION ALL SELECT NULL, {_FULL_PRED}, rating FROM fin_scored WHERE genres IS NULL
)
SELECT genre, count(*)::BIGINT AS n, (count(*) - count(pred))::BIGINT AS n_unscored,
       round(sqrt(avg((pred - rating) * (pred - rating)) FILTER (WHERE pred IS NOT NULL)), 6) + 0.0 AS rmse
FROM tagged WHERE (SELECT count(*) FROM best) > 0 GROUP BY genre"""


# Delivered archives ----------------------------------------------------------------------

_PREP = "regexp_replace(regexp_replace(line, '^﻿', ''), '\\r$', '')"
_RATING_LINES = f"""
rl AS (
  SELECT archive, member, line_no, line, trim({_PREP}, ' ' || chr(9)) AS prepared
  FROM archive_lines WHERE member = 'data/ratings.dat'
),
rf AS (SELECT *, string_split(prepared, '::') AS f FROM rl),
rp AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS userId,
    CASE WHEN regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END AS movieId,
    CASE WHEN regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         THEN TRY_CAST(trim(f[3], ' ') AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(trim(f[4], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END AS "timestamp"
  FROM rf
),
rr AS (
  SELECT *, CASE
      WHEN prepared = '' THEN 'empty'
      WHEN len(f) <> 4 THEN 'field_count'
      WHEN userId IS NULL OR movieId IS NULL OR rating IS NULL OR "timestamp" IS NULL THEN 'bad_number'
      WHEN NOT ({_VALID_RATING}) OR "timestamp" < 788918400 THEN 'out_of_range'
    END AS reason
  FROM rp
)"""

_MOVIE_LINES = f"""
ml AS (
  SELECT archive, member, line_no, line, {_PREP} AS prepared FROM archive_lines WHERE member = 'data/movies.dat'
),
mf AS (
  SELECT *,
    CASE WHEN strpos(prepared, '::') = 0 THEN prepared ELSE substr(prepared, 1, strpos(prepared, '::') - 1) END AS field1,
    CASE WHEN strpos(prepared, '::') = 0 THEN NULL ELSE substr(prepared, strpos(prepared, '::') + 2) END AS rest1
  FROM ml
),
mg AS (
  SELECT *,
    coalesce(CASE WHEN strpos(rest1, '::') = 0 THEN rest1 ELSE substr(rest1, 1, strpos(rest1, '::') - 1) END, '') AS title,
    coalesce(CASE WHEN strpos(rest1, '::') = 0 THEN '' ELSE substr(rest1, strpos(rest1, '::') + 2) END, '') AS genres,
    (CASE WHEN rest1 IS NULL THEN 0 WHEN strpos(rest1, '::') = 0 THEN 1 ELSE 2 END) AS n_delims,
    CASE WHEN regexp_full_match(trim(field1, ' ' || chr(9)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(field1, ' ' || chr(9)) AS BIGINT) END AS movieId
  FROM mf
),
mr AS (
  SELECT *, CASE
      WHEN prepared = '' THEN 'empty'
      WHEN n_delims < 2 THEN 'field_count'
      WHEN movieId IS NULL OR movieId <= 0 THEN 'bad_number'
      WHEN trim(title, ' ' || chr(9)) = '' THEN 'no_title'
    END AS reason
  FROM mg
)"""

READ_ARCHIVE_LINES = "SELECT archive, line_no, line FROM archive_lines WHERE member = 'data/ratings.dat'"

READ_RATINGS = f"""WITH {_RATING_LINES}
SELECT archive, line_no, userId, movieId, rating, "timestamp" FROM rp WHERE prepared <> '' AND len(f) = 4"""

READ_MOVIES = f"""WITH {_MOVIE_LINES}
SELECT archive, line_no, movieId, title, genres FROM mg"""

REPLACE_DELIMITER = """
SELECT archive, line_no, replace(line, '::', chr(9)) AS line FROM archive_lines WHERE member = 'data/ratings.dat'"""

SPLIT_FIXED = f"""WITH {_MOVIE_LINES.replace(_PREP + ' AS prepared', 'line AS prepared')}
SELECT archive, line_no, field1, title AS field2, genres AS field3 FROM mg"""

NAME_AND_CAST = f"""WITH {_MOVIE_LINES.replace(_PREP + ' AS prepared', 'line AS prepared')}
SELECT archive, line_no, movieId, title, genres FROM mg"""

ARCHIVE_QUARANTINE = f"""WITH {_RATING_LINES},{_MOVIE_LINES}
SELECT archive, member, line_no, line, reason FROM rr WHERE reason IS NOT NULL
UNION ALL
SELECT archive, member, line_no, line, reason FROM mr WHERE reason IS NOT NULL"""

LOAD_ARCHIVE_RATINGS = f"""WITH {_RATING_LINES},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId, rating, "timestamp" ORDER BY archive, line_no) AS rn,
         count(*) OVER (PARTITION BY userId, movieId, rating, "timestamp") AS n_lines
  FROM rr WHERE reason IS NULL
)
SELECT userId, movieId, rating, "timestamp", archive, line_no, n_lines::BIGINT AS n_lines FROM firsts WHERE rn = 1"""

LOAD_ARCHIVE_MOVIES = f"""WITH {_MOVIE_LINES},
winners AS (
  SELECT movieId, title, genres, archive AS source FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY archive DESC, line_no DESC) AS rn
    FROM mr WHERE movieId > 0 AND trim(title, ' ' || chr(9)) <> '') WHERE rn = 1
)
SELECT movieId, title, genres, NULL::VARCHAR AS source FROM movies WHERE movieId NOT IN (SELECT movieId FROM winners)
UNION ALL
SELECT movieId, title, genres, source FROM winners"""

ARCHIVE_MANIFEST = f"""WITH {_RATING_LINES},{_MOVIE_LINES},
q AS (
  SELECT archive, member, count(*) AS n FROM (
    SELECT archive, member FROM rr WHERE reason IS NOT NULL
    UNION ALL SELECT archive, member FROM mr WHERE reason IS NOT NULL) GROUP BY ALL
),
readme AS (
  SELECT archive, arg_min(line, line_no) AS line FROM archive_lines
  WHERE member = 'data/README.txt'
    AND regexp_full_match(line, 'This drop holds ([0-9]+) rating records and ([0-9]+) movie records\\.')
  GROUP BY archive
),
counts AS (SELECT archive, member, count(*)::BIGINT AS n_lines FROM archive_lines GROUP BY ALL)
SELECT c.archive, c.member, c.n_lines,
       CASE WHEN c.member IN ('data/ratings.dat', 'data/movies.dat') THEN c.n_lines - coalesce(q.n, 0) END::BIGINT AS n_valid,
       coalesce(q.n, 0)::BIGINT AS n_quarantined,
       CASE WHEN c.member = 'data/ratings.dat'
              THEN CAST(regexp_extract(r.line, 'This drop holds ([0-9]+) rating records', 1) AS BIGINT)
            WHEN c.member = 'data/movies.dat'
              THEN CAST(regexp_extract(r.line, 'and ([0-9]+) movie records', 1) AS BIGINT) END AS declared,
       CASE WHEN c.member = 'data/ratings.dat'
              THEN CAST(regexp_extract(r.line, 'This drop holds ([0-9]+) rating records', 1) AS BIGINT) = c.n_lines
            WHEN c.member = 'data/movies.dat'
              THEN CAST(regexp_extract(r.line, 'and ([0-9]+) movie records', 1) AS BIGINT) = c.n_lines END AS matches
FROM counts c LEFT JOIN q ON q.archive = c.archive AND q.member = c.member
LEFT JOIN readme r ON r.archive = c.archive"""


# Further analysis -----------------------------------------------------------------------

USER_ACTIVITY = f"""WITH {_BASE}
SELECT userId, count(*)::BIGINT AS n_ratings, round(avg(rating), 6) + 0.0 AS mean_rating,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       round(count(*) / (SELECT count(*) FROM mi), 6) + 0.0 AS share
FROM mi GROUP BY userId"""

MOVIE_EFFECT_SHRINKAGE = f"""WITH {_SPLITS},{_final_ctes()},
plain AS (SELECT movieId, avg(rating - (SELECT avg(rating) FROM dev)) AS b FROM dev GROUP BY movieId)
SELECT f.movieId, f.n, round(p.b, 6) + 0.0 AS b_unregularized, round(f.b, 6) + 0.0 AS b_final,
       (SELECT lam FROM best) AS lam
FROM fin_movie f JOIN plain p ON f.movieId = p.movieId
WHERE (SELECT count(*) FROM best) > 0"""

VALIDATION_BY_ACTIVITY = f"""WITH {_SPLITS},{_final_ctes()},
activity AS (SELECT userId, count(*) AS dev_ratings FROM dev GROUP BY userId),
banded AS (
  SELECT s.userId, {_FULL_PRED} AS pred, s.rating,
         CASE WHEN a.dev_ratings BETWEEN 1 AND 9 THEN '1-9' WHEN a.dev_ratings BETWEEN 10 AND 49 THEN '10-49'
              WHEN a.dev_ratings BETWEEN 50 AND 199 THEN '50-199' WHEN a.dev_ratings >= 200 THEN '200+' END AS band
  FROM fin_scored s LEFT JOIN activity a ON s.userId = a.userId
)
SELECT band, count(DISTINCT userId)::BIGINT AS n_users, count(*)::BIGINT AS n,
       (count(*) - count(pred))::BIGINT AS n_unscored,
       round(sqrt(avg((pred - rating) * (pred - rating)) FILTER (WHERE pred IS NOT NULL)), 6) + 0.0 AS rmse
FROM banded WHERE (SELECT count(*) FROM best) > 0 GROUP BY band"""

RATING_TIME_OF_DAY = f"""WITH {_SPLITS},{_final_ctes()},
timed AS (
  SELECT ((floor("timestamp" / 86400)::BIGINT + 4) % 7 + 7) % 7 + 1 AS weekday,
         floor(((("timestamp" % 86400) + 86400) % 86400) / 3600) AS hour,
         rating, {_FULL_PRED} - rating AS error
  FROM fin_scored
)
SELECT weekday::INTEGER AS weekday, hour::INTEGER AS hour, count(*)::BIGINT AS n,
       round(avg(rating), 6) + 0.0 AS mean_rating, (count(*) - count(error))::BIGINT AS n_unscored,
       round(avg(error), 6) + 0.0 AS mean_error, round(sqrt(avg(error * error)), 6) + 0.0 AS rmse
FROM timed WHERE (SELECT count(*) FROM best) > 0 GROUP BY weekday, hour"""
