"""Individual steps of the histogram jobs, each run on a full table for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions import buckets, parsing
from tallyweave.operators.ratings import histogram
from tallyweave.operators.ratings.users import compute_user_means
from tallyweave.plans import frames, ordering
from tallyweave.plans.scratch import new_shared_path
from tallyweave.queries import inputs
from tallyweave.sources import rating_log, text
from tallyweave.sources.rejects import filter_valid
from tallyweave.sources.tables import load_table


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user and rating from every well-formed line of the log files."""
    return rating_log.read_ratings(spark, inputs.prepare_rating_files(spark, data_dir))


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first two fields of every log line as doubles, with null for invalid values."""
    input_dir = inputs.prepare_rating_files(spark, data_dir)
    return text.read_delimited(spark, input_dir, "user_id double, rating double")


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only log lines containing a comma, which are treated as ratings."""
    return rating_log.drop_header_lines(load_table(spark, data_dir, "rating_lines"))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user, rating and date from every log line, with null for invalid values."""
    parsers = {
        "user_id": parsing.to_long,
        "rating": parsing.to_padded_double,
        "rated_on": parsing.to_leading_date,
    }
    lines = load_table(spark, data_dir, "rating_lines")
    fields = parsing.split_fields(F.col("line_text"), parsers)
    return frames.expand_struct(lines, fields).select("line_id", *parsers)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feed records with a null user or rating."""
    return frames.drop_null_rows(
        load_table(spark, data_dir, "ratings"), ["user_id", "rating"]
    )


def to_tenths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each user's mean rating in the log to integer tenths, both floored and truncated."""
    mean = F.col("mean_rating")
    return compute_user_means(_load_log_ratings(spark, data_dir)).withColumns(
        {
            "floored": buckets.to_tenths(mean),
            "truncated": buckets.to_tenths(mean, "trunc"),
        }
    )


def user_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, sum and bucket for each user in the log."""
    return histogram.compute_user_buckets(_load_log_ratings(spark, data_dir))


def from_tenths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket and its corresponding rating value for each user in the log."""
    rating = buckets.from_tenths(F.col("bucket"))
    return user_buckets(spark, data_dir).select(
        "user_id", "bucket", rating.alias("avg_rating")
    )


def bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's users per bucket."""
    return histogram.build_bucket_histogram(user_buckets(spark, data_dir))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the log's users by bucket, then user ID, in ascending order."""
    return ordering.sort_by_key(user_buckets(spark, data_dir), "bucket", "user_id")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the log's histogram by ascending average rating."""
    return ordering.preview(bucket_histogram(spark, data_dir), "avg_rating")


def write_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log's user buckets as tab-separated text and read them back."""
    output_dir = new_shared_path(spark, "buckets")
    text.write_delimited(
        user_buckets(spark, data_dir).select("user_id", "bucket"), output_dir, "\t"
    )
    return text.read_delimited(
        spark, output_dir, "user_id long, bucket long", "\t", strict=True
    )


def _load_log_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid(
        rating_log.parse_ratings(load_table(spark, data_dir, "rating_lines"))
    )
