"""Per-user rating statistics."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.buckets import to_tenths
from tallyweave.operators.ratings.histogram import (
    mean_from_totals,
    compute_rating_totals,
)
from tallyweave.plans.ordering import add_row_numbers, add_running_sums
from tallyweave.plans.scratch import materialize, save
from tallyweave.plans.skew import lookup_join, lookup_join_each


def compute_user_means(ratings: DataFrame) -> DataFrame:
    """Return each user's ``mean_rating``."""
    totals = compute_rating_totals(ratings, "user_id")
    return totals.select("user_id", mean_from_totals().alias("mean_rating"))


def rank_users_by_mean(ratings: DataFrame) -> DataFrame:
    """Rank users by descending mean rating. Ties share a rank and leave a gap, as in SQL RANK."""
    users = save(compute_user_means(ratings), n_users=F.count("*"))
    n_users = F.lit(users.metrics["n_users"])
    counts_by_mean = users.rows.groupBy("mean_rating").agg(
        F.count("*").alias("n_equal")
    )
    ranks = add_running_sums(
        counts_by_mean, [], ["mean_rating"], at_or_below=F.col("n_equal")
    ).select(
        "mean_rating",
        (n_users - F.col("at_or_below") + 1).alias("mean_rank"),
        (F.col("at_or_below") / n_users).alias("share_at_or_below"),
    )
    return lookup_join(users.rows, ranks, "mean_rating").select(
        "user_id", *ranks.columns
    )


def compute_running_means(ratings: DataFrame) -> DataFrame:
    """Return the user's running count, mean and bucket up to and including each rating."""
    running_totals = add_running_sums(
        ratings.select("rating_id", "user_id", "rated_at", "rating"),
        group=["user_id"],
        order=["rated_at", "rating_id"],
        n_ratings=F.lit(1),
        rating_sum=F.col("rating"),
    )
    return running_totals.select(
        "rating_id",
        "user_id",
        F.col("n_ratings").alias("n_so_far"),
        mean_from_totals().alias("mean_so_far"),
        to_tenths(mean_from_totals()).alias("bucket_so_far"),
    )


def compute_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention and rating statistics per cohort (month of first rating)."""
    month = F.trunc(F.col("rated_at").cast("date"), "month").alias("month")
    cohort_start = F.min("month").over(Window.partitionBy("user_id"))
    months_since = (
        F.months_between("month", "cohort_start").cast("int").alias("months_since")
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_start"))
    return (
        compute_rating_totals(ratings, "user_id", month)
        .withColumn("cohort_start", cohort_start)
        .groupBy("cohort_start", months_since)
        .agg(
            F.count("*").alias("n_users"),
            *(F.sum(name).alias(name) for name in ("n_ratings", "rating_sum")),
        )
        .select(
            *("cohort_start", "months_since", "n_users"),
            (F.col("n_users") / cohort_size).alias("retention"),
            "n_ratings",
            mean_from_totals().alias("mean_rating"),
        )
    )


class RatingMatrix(NamedTuple):
    """A user-by-movie matrix and the tables that map its indices to ids."""

    cells: DataFrame
    user_index: DataFrame
    movie_index: DataFrame


def build_centered_matrix(ratings: DataFrame) -> RatingMatrix:
    """Build a rating matrix with contiguous indices, centered on each user's mean.

    Expects at most one rating per user and movie.
    """
    ratings = materialize(ratings.select("user_id", "movie_id", "rating"))
    users = add_row_numbers(compute_user_means(ratings), ["user_id"], "i")
    movies = add_row_numbers(ratings.select("movie_id").distinct(), ["movie_id"], "j")
    cells = lookup_join_each(ratings, user_id=users, movie_id=movies).select(
        "i",
        "j",
        "user_id",
        "movie_id",
        (F.col("rating") - F.col("mean_rating")).alias("v"),
    )
    return RatingMatrix(
        cells, users.select("i", "user_id"), movies.select("j", "movie_id")
    )
