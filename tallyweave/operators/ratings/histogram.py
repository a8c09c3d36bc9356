"""Histograms of users or movies by mean rating."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.buckets import Rounding, from_tenths, to_tenths
from tallyweave.functions.numbers import power_of_two_floor


def compute_rating_totals(ratings: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per group, without deduplicating ratings."""
    return ratings.groupBy(*group_cols).agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def merge_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial aggregates from :func:`compute_rating_totals`."""
    return totals.groupBy(*group_cols).agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum")
    )


def mean_from_totals() -> Column:
    """Return the mean rating expression for the output of :func:`compute_rating_totals`."""
    return F.col("rating_sum") / F.col("n_ratings")


def with_bucket(totals: DataFrame, rounding: Rounding = "floor") -> DataFrame:
    """Add a ``bucket`` column: the mean rating as an integer number of tenths."""
    return totals.withColumn("bucket", to_tenths(mean_from_totals(), rounding))


def compute_user_buckets(ratings: DataFrame, rounding: Rounding = "floor") -> DataFrame:
    """Compute ``n_ratings``, ``rating_sum`` and ``bucket`` for each user."""
    return with_bucket(compute_rating_totals(ratings, "user_id"), rounding)


def build_bucket_histogram(
    buckets: DataFrame, *group_cols: str, count_as: str = "n_users"
) -> DataFrame:
    """Count the rows in each non-empty bucket, reporting the bucket as ``avg_rating``."""
    counts = buckets.groupBy(*group_cols, "bucket").agg(F.count("*").alias(count_as))
    return counts.select(
        *group_cols, from_tenths(F.col("bucket")).alias("avg_rating"), count_as
    )


def rating_histogram(ratings: DataFrame, rounding: Rounding = "floor") -> DataFrame:
    """Count users per mean rating bucket, from ``(user_id, rating)`` rows."""
    return build_bucket_histogram(compute_user_buckets(ratings, rounding))


def build_histogram_by_activity(ratings: DataFrame) -> DataFrame:
    """Build a histogram per ``activity_band`` (1, 2, 4, ... ratings), with within-band shares."""
    users = compute_user_buckets(ratings).withColumn(
        "activity_band", power_of_two_floor(F.col("n_ratings"))
    )
    band_window = Window.partitionBy("activity_band")
    band_total = F.sum("n_users").over(band_window)
    return build_bucket_histogram(users, "activity_band").withColumns(
        {
            "share": F.col("n_users") / band_total,
            "cumulative_share": F.sum("n_users").over(band_window.orderBy("avg_rating"))
            / band_total,
        }
    )


def count_bucket_transitions(ratings: DataFrame) -> DataFrame:
    """Count users per transition between mean rating buckets in consecutive years."""
    yearly = with_bucket(
        compute_rating_totals(ratings, "user_id", F.year("rated_at").alias("year"))
    )
    user_window = Window.partitionBy("user_id").orderBy("year")
    transitions = yearly.select(
        F.col("year").alias("from_year"),
        F.lead("year").over(user_window).alias("to_year"),
        from_tenths(F.col("bucket")).alias("from_rating"),
        from_tenths(F.lead("bucket").over(user_window)).alias("to_rating"),
    )
    return (
        transitions.filter(F.col("to_year") == F.col("from_year") + 1)
        .groupBy("from_year", "from_rating", "to_rating")
        .agg(F.count("*").alias("n_users"))
    )
