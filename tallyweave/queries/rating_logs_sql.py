"""DuckDB reference SQL for the rating log queries."""

from tallyweave.queries.inputs_sql import BUCKET, LOG_LINES, parse_integer_sql

_BUCKETS_BY_RULE = f"""
{LOG_LINES},
buckets AS (
    SELECT 'staged' AS rule, trunc(sum(integer_rating::DOUBLE) / count(*) * 10)::BIGINT AS bucket
    FROM log_lines
    WHERE line_text NOT LIKE '%:%' AND user_id IS NOT NULL AND integer_rating IS NOT NULL
    GROUP BY user_id
    UNION ALL
    SELECT 'sql', {BUCKET} FROM log_ratings GROUP BY user_id
    UNION ALL
    SELECT 'lenient', {BUCKET} FROM log_lines
    WHERE decimal_user IS NOT NULL AND rating IS NOT NULL GROUP BY decimal_user)"""

_RATINGS_WITH_MOVIES = f"""
{LOG_LINES},
headers AS (
    SELECT file_name, line_id, {parse_integer_sql("line_text[:-2]")} AS movie_id
    FROM rating_lines WHERE line_text LIKE '%:' AND line_text NOT LIKE '%,%'),
rated AS (
    SELECT r.line_id, movie_id, user_id, rating, rated_on
    FROM log_ratings r
    ASOF LEFT JOIN headers h ON h.file_name = r.file_name AND r.line_id >= h.line_id)"""


def _build_histogram_sql(rule: str) -> str:
    return f"""
WITH {_BUCKETS_BY_RULE}
SELECT bucket / 10 AS avg_rating, count(*) AS n_users
FROM buckets WHERE rule = '{rule}' GROUP BY bucket"""


RATING_HISTOGRAM_STAGED = _build_histogram_sql("staged")
RATING_HISTOGRAM_SQL = _build_histogram_sql("sql")
RATING_HISTOGRAM_LENIENT = _build_histogram_sql("lenient")

RATING_RULE_COMPARISON = f"""
WITH {_BUCKETS_BY_RULE}
SELECT bucket / 10 AS avg_rating,
       count(*) FILTER (rule = 'staged') AS n_staged,
       count(*) FILTER (rule = 'sql') AS n_sql,
       count(*) FILTER (rule = 'lenient') AS n_lenient,
       n_staged = n_sql AND n_sql = n_lenient AS agree
FROM buckets GROUP BY bucket"""

RATING_LOG_AUDIT = f"""
WITH {LOG_LINES}
SELECT file_name,
       CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank'
            WHEN line_text LIKE '%:' AND ({parse_integer_sql("line_text[:-2]")}) IS NOT NULL THEN 'header'
            WHEN line_text NOT LIKE '%,%' THEN 'no_comma'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
            WHEN rated_on IS NULL THEN 'bad_date'
            ELSE 'ok' END AS line_kind,
       count(*) AS n_lines, min(line_id) AS first_line_id
FROM log_lines GROUP BY ALL"""

RATING_LOG_INGEST = f"WITH {_RATINGS_WITH_MOVIES} SELECT * FROM rated"

MOVIE_RATING_HISTOGRAM = f"""
WITH {_RATINGS_WITH_MOVIES}
SELECT bucket / 10 AS avg_rating, count(*) AS n_movies
FROM (SELECT {BUCKET} AS bucket FROM rated WHERE movie_id IS NOT NULL GROUP BY movie_id)
GROUP BY bucket"""

STREAM_LOG_USER_TOTALS = f"""
WITH {LOG_LINES}
SELECT user_id, count(*) AS n_ratings, sum(rating) AS rating_sum, {BUCKET} AS bucket
FROM log_ratings GROUP BY user_id"""

RATING_HISTORY_BACKFILL = f"""
WITH {_RATINGS_WITH_MOVIES},
daily AS (
    SELECT * FROM (
        SELECT *, 'archive' AS source FROM rated
        UNION ALL BY NAME SELECT *, rated_at::DATE AS rated_on, 'feed' AS source FROM ratings)
    WHERE rating BETWEEN 1 AND 5
      AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, rated_on
        ORDER BY source = 'feed' DESC, rated_at DESC, rating_id DESC, line_id DESC) = 1)
SELECT user_id, movie_id, rated_on AS valid_from,
       lead(rated_on) OVER (PARTITION BY user_id, movie_id ORDER BY rated_on) AS valid_to,
       rating, source
FROM daily"""
