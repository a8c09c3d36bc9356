"""DuckDB reference SQL giving the exact expected results of the rating feed queries."""

from tallyweave.queries.inputs_sql import BUCKET, VALID_RATINGS, converged_labels_cte

USER_RATING_BUCKETS = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(*) AS n_ratings, sum(rating) AS rating_sum, {BUCKET} AS bucket,
       bucket / 10 AS avg_rating
FROM valid GROUP BY user_id"""

RATING_HISTOGRAM = f"""
SELECT avg_rating, count(*) AS n_users FROM ({USER_RATING_BUCKETS}) GROUP BY avg_rating"""

STREAM_RATING_HISTOGRAM = RATING_HISTOGRAM

RATING_HISTOGRAM_BY_ACTIVITY = f"""
SELECT (2 ** floor(log2(n_ratings)))::BIGINT AS activity_band, avg_rating, count(*) AS n_users,
       n_users / sum(n_users) OVER (PARTITION BY activity_band) AS share,
       sum(n_users) OVER (PARTITION BY activity_band ORDER BY avg_rating)
           / sum(n_users) OVER (PARTITION BY activity_band) AS cumulative_share
FROM ({USER_RATING_BUCKETS}) GROUP BY activity_band, avg_rating"""

USER_BUCKET_TRANSITIONS = f"""
WITH {VALID_RATINGS},
yearly AS (SELECT user_id, year(rated_at)::INT AS y, {BUCKET} AS bucket FROM valid GROUP BY 1, 2)
SELECT a.y AS from_year, a.bucket / 10 AS from_rating, b.bucket / 10 AS to_rating,
       count(*) AS n_users
FROM yearly a JOIN yearly b ON b.user_id = a.user_id AND b.y = a.y + 1 GROUP BY ALL"""

USER_MEAN_RANKS = f"""
WITH {VALID_RATINGS}
SELECT *, rank() OVER (ORDER BY mean_rating DESC) AS mean_rank,
       cume_dist() OVER (ORDER BY mean_rating) AS share_at_or_below
FROM (SELECT user_id, sum(rating) / count(*) AS mean_rating FROM valid GROUP BY user_id)"""

RUNNING_USER_MEAN = f"""
WITH {VALID_RATINGS}
SELECT rating_id, user_id, count(*) OVER so_far AS n_so_far,
       sum(rating) OVER so_far / n_so_far AS mean_so_far,
       floor(mean_so_far * 10)::BIGINT AS bucket_so_far
FROM valid WINDOW so_far AS (PARTITION BY user_id ORDER BY rated_at, rating_id)"""

CENTERED_RATING_MATRIX = f"""
WITH {VALID_RATINGS}
SELECT dense_rank() OVER (ORDER BY user_id) - 1 AS i,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS j,
       user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS v
FROM latest"""

MOVIE_RATING_STATS = f"""
WITH {VALID_RATINGS}
SELECT movie_id, any_value(title) AS title, count(rating) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       median(rating) AS median_rating, stddev_samp(rating) AS stddev_rating
FROM movies FULL JOIN valid USING (movie_id) GROUP BY movie_id"""

TOP_MOVIES_BY_DECADE = f"""
WITH {VALID_RATINGS},
qualified AS (
    SELECT (floor(release_year / 10) * 10)::INT AS decade, movie_id, title,
           count(*) AS n_users, sum(rating) / count(*) AS mean_rating
    FROM latest JOIN movies USING (movie_id) WHERE release_year IS NOT NULL
    GROUP BY 1, 2, 3 HAVING count(*) >= 5)
SELECT decade,
       row_number() OVER (
           PARTITION BY decade ORDER BY mean_rating DESC, n_users DESC, movie_id)::INT AS place,
       movie_id, title, n_users, mean_rating
FROM qualified QUALIFY place <= 10"""

_RANKED_MOVIES = f"""
{VALID_RATINGS},
audience AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n
    FROM (SELECT DISTINCT user_id, movie_id FROM valid)),
comparable AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_shared,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING count(*) >= 3),
ranked AS (
    SELECT movie_id,
           row_number() OVER (
               PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INT AS place,
           other_movie_id, n_shared, similarity
    FROM comparable)"""

SIMILAR_MOVIES = f"WITH {_RANKED_MOVIES} SELECT * FROM ranked WHERE place <= 10"

MOVIE_CLUSTERS = f"""
WITH RECURSIVE {_RANKED_MOVIES},
closest AS (SELECT movie_id AS src, other_movie_id AS dst FROM ranked WHERE place <= 3),
mutual AS (SELECT src, dst FROM closest INTERSECT SELECT dst, src FROM closest),
{converged_labels_cte("clusters", "SELECT DISTINCT movie_id, movie_id FROM valid", "mutual")}
SELECT vertex_id AS movie_id, label, count(*) OVER (PARTITION BY label) AS size FROM clusters"""

HELD_OUT_SPLIT = f"""
WITH {VALID_RATINGS}
SELECT user_id, movie_id, rating,
       row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, rating_id DESC)
           <= count(*) OVER (PARTITION BY user_id) // 5 AS held_out
FROM latest"""

RATING_BIAS_MODEL = f"""
WITH split AS ({HELD_OUT_SPLIT}),
training AS (SELECT *, rating - avg(rating) OVER () AS centered FROM split WHERE NOT held_out),
by_movie AS (SELECT movie_id, sum(centered) / (count(*) + 5) AS m FROM training GROUP BY 1),
by_user AS (
    SELECT user_id, sum(centered - m) / (count(*) + 5) AS u
    FROM training JOIN by_movie USING (movie_id) GROUP BY 1)
SELECT user_id, movie_id, rating,
       least(5, greatest(1, (SELECT avg(rating) FROM training) + coalesce(m, 0) + coalesce(u, 0)))
           AS predicted
FROM split LEFT JOIN by_movie USING (movie_id) LEFT JOIN by_user USING (user_id) WHERE held_out"""

LATEST_RATINGS_UPSERT = f"""
WITH {VALID_RATINGS} SELECT user_id, movie_id, rating_id, rating, rated_at FROM latest"""

RATING_HISTOGRAM_INCREMENTAL = f"""
WITH {VALID_RATINGS},
quarters AS (SELECT DISTINCT date_trunc('quarter', received_at)::DATE AS quarter_start FROM valid),
buckets AS (
    SELECT quarter_start, {BUCKET} AS bucket
    FROM quarters JOIN valid ON date_trunc('quarter', received_at) <= quarter_start
    GROUP BY quarter_start, user_id)
SELECT quarter_start, bucket / 10 AS avg_rating, count(*) AS n_users FROM buckets GROUP BY ALL"""

STREAM_MOVIE_WEEKS = f"""
WITH {VALID_RATINGS}
SELECT movie_id, date_trunc('week', rated_at)::DATE AS week_start, count(*) AS n_ratings,
       avg(rating) AS mean_rating,
       count(*) FILTER (received_at > rated_at + INTERVAL 24 HOURS) AS n_late
FROM valid GROUP BY ALL"""

STREAM_RATING_SESSIONS = f"""
WITH {VALID_RATINGS},
marked AS (
    SELECT *, rated_at > INTERVAL 30 MINUTES + lag(rated_at) OVER (
                  PARTITION BY user_id ORDER BY rated_at, rating_id) AS after_pause
    FROM valid),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
                  PARTITION BY user_id ORDER BY rated_at, rating_id) AS sitting
    FROM marked)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting"""

USER_COHORT_RETENTION = f"""
WITH {VALID_RATINGS},
users AS (
    SELECT user_id, date_trunc('month', min(rated_at))::DATE AS cohort_start,
           count(*) OVER (PARTITION BY cohort_start) AS cohort_size
    FROM valid GROUP BY user_id)
SELECT cohort_start, date_diff('month', cohort_start, rated_at::DATE)::INT AS months_since,
       count(DISTINCT user_id) AS n_users, n_users / cohort_size AS retention,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM valid JOIN users USING (user_id) GROUP BY cohort_start, months_since, cohort_size"""
