"""Backfill an SCD Type 2 history of user-movie ratings from archived logs and the live feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave import folders
from tallyweave.operators.ratings.feed import MAX_RATING, MIN_RATING
from tallyweave.plans.ordering import get_latest_per_key
from tallyweave.plans.scratch import materialize
from tallyweave.sources.archive import read_numbered_lines
from tallyweave.sources.rating_log import attach_movie_ids, classify_lines
from tallyweave.sources.rejects import filter_valid, nullify_on_valid_rows
from tallyweave.sources.tables import read_table, stage_table
from tallyweave.sources.text import read_lines, with_line_ids


def run_backfill(
    spark: SparkSession,
    archive_path: str,
    feed_path: str,
    output_folder: str,
    numbered: bool = False,
) -> DataFrame:
    """Combine rating log files and a rating feed into the ``history`` and ``quarantine`` tables.

    The history has one row per user, movie and day with a valid rating, effective until that pair's
    next row. Within a day, the latest feed rating takes precedence, falling back to the last
    archive line. Files are ordered by name unless ``numbered`` is set, in which case each line
    starts with its id and a tab.
    """
    for path in (archive_path, feed_path):
        folders.require_disjoint_paths(spark, path, output_folder)
    if numbered:
        lines = read_numbered_lines(spark, archive_path)
    else:
        lines = with_line_ids(read_lines(spark, archive_path)).drop("split_start")
    feed_ratings = _parse_feed_ratings(read_table(spark, feed_path, "ratings"))
    ratings = _parse_archive_ratings(lines).unionByName(
        feed_ratings, allowMissingColumns=True
    )

    rejected = ratings.filter(F.isnotnull("reason"))
    quarantine = rejected.select(
        "source", "line_id", "rating_id", "file_name", "line_text", "reason"
    )
    stage_table(quarantine.distinct(), folders.join(output_folder, "quarantine"))
    return stage_table(
        build_rating_intervals(filter_valid(ratings)),
        folders.join(output_folder, "history"),
    )


def build_rating_intervals(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user, movie and day, with its validity interval.

    Ratings are deduplicated first, so each window partition has at most one row per day.
    """
    # Archived ratings have a null timestamp, so they sort before all feed ratings.
    key_cols = ["user_id", "movie_id"]
    order_cols = ["rated_at", "rating_id", "line_id"]
    candidates = ratings.select(*key_cols, "rated_on", "rating", "source", *order_cols)
    daily_ratings = get_latest_per_key(candidates, [*key_cols, "rated_on"], order_cols)
    next_rated_on = F.lead("rated_on").over(
        Window.partitionBy(*key_cols).orderBy("rated_on")
    )
    return daily_ratings.select(
        *key_cols,
        F.col("rated_on").alias("valid_from"),
        next_rated_on.alias("valid_to"),
        "rating",
        "source"
    )


def _parse_archive_ratings(lines: DataFrame) -> DataFrame:
    """Parse, validate and materialize archive lines, skipping blank lines and headers."""
    validated = (
        classify_lines(attach_movie_ids(lines))
        .filter(F.isnotnull("rating") | F.isnotnull("reason"))
        .withColumns(
            {
                "source": F.lit("archive"),
                "reason": F.coalesce("reason", _rejection_reason()),
            }
        )
    )
    return materialize(nullify_on_valid_rows(validated, "file_name", "line_text"))


def _parse_feed_ratings(feed: DataFrame) -> DataFrame:
    with_date = feed.withColumn("rated_on", F.col("rated_at").cast("date"))
    return with_date.withColumns(
        {"source": F.lit("feed"), "reason": _rejection_reason()}
    )


def _rejection_reason() -> Column:
    is_in_range = F.col("rating").between(MIN_RATING, MAX_RATING)
    return (
        F.when(F.isnull("user_id"), "bad_user")
        .when(~is_in_range.eqNullSafe(True), "bad_rating")
        .when(F.isnull("movie_id"), "bad_movie")
        .when(F.isnull("rated_on"), "bad_date")
    )
