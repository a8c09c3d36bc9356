"""DuckDB reference SQL for the individual steps of the histogram jobs."""

from tallyweave.queries.inputs_sql import BUCKET, LOG_LINES

READ_RATINGS = f"WITH {LOG_LINES} SELECT user_id, rating FROM log_ratings"

READ_DELIMITED = (
    f"WITH {LOG_LINES} SELECT decimal_user AS user_id, rating FROM log_lines"
)

DROP_HEADER_LINES = "SELECT * FROM rating_lines WHERE line_text LIKE '%,%'"

SPLIT_FIELDS = (
    f"WITH {LOG_LINES} SELECT line_id, user_id, rating, rated_on FROM log_lines"
)

DROP_INCOMPLETE = (
    "SELECT * FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL"
)

TO_TENTHS = f"""
WITH {LOG_LINES}
SELECT user_id, sum(rating) / count(*) AS mean_rating, {BUCKET} AS floored,
       trunc(mean_rating * 10)::BIGINT AS truncated
FROM log_ratings GROUP BY user_id"""

USER_BUCKETS = f"""
WITH {LOG_LINES}
SELECT user_id, count(*) AS n_ratings, sum(rating) AS rating_sum, {BUCKET} AS bucket
FROM log_ratings GROUP BY user_id"""

FROM_TENTHS = f"SELECT user_id, bucket, bucket / 10 AS avg_rating FROM ({USER_BUCKETS})"

BUCKET_HISTOGRAM = f"""
SELECT bucket / 10 AS avg_rating, count(*) AS n_users FROM ({USER_BUCKETS}) GROUP BY bucket"""

SORT_BY_KEY = f"{USER_BUCKETS} ORDER BY bucket, user_id"

PREVIEW = f"{BUCKET_HISTOGRAM} ORDER BY avg_rating LIMIT 20"

WRITE_DELIMITED = f"SELECT user_id, bucket FROM ({USER_BUCKETS})"
