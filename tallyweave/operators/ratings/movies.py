"""Statistics per movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.ratings.histogram import (
    mean_from_totals,
    compute_rating_totals,
)
from tallyweave.plans.ordering import add_running_sums, top_k_per_group
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join


def compute_movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute counts, mean, median and standard deviation for every catalogued or rated movie."""
    ratings = materialize(ratings.select("movie_id", "user_id", "rating"))
    stddev = F.when(
        F.min("rating") < F.max("rating"), F.stddev_samp("rating")
    ).otherwise(0.0)
    moments = materialize(
        ratings.groupBy("movie_id").agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
            F.when(F.count("*") > 1, stddev).alias("stddev_rating"),
        )
    )
    stats = moments.join(
        _compute_medians(ratings, moments.select("movie_id", "n_ratings")), "movie_id"
    )
    return movies.join(stats, "movie_id", "full").select(
        "movie_id",
        "title",
        F.zeroifnull("n_ratings").alias("n_ratings"),
        F.zeroifnull("n_users").alias("n_users"),
        "mean_rating",
        "median_rating",
        "stddev_rating",
    )


def _compute_medians(ratings: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute exact medians from cumulative counts.

    Avoids Spark's ``median``, which holds a group's values in memory.
    """
    value_counts = ratings.groupBy("movie_id", "rating").agg(
        F.count("*").alias("n_equal")
    )
    cumulative = add_running_sums(
        value_counts, ["movie_id"], ["rating"], at_or_below=F.col("n_equal")
    )
    n_below = F.col("at_or_below") - F.col("n_equal")
    middle_values = lookup_join(cumulative, counts, "movie_id").filter(
        F.col("n_ratings").between(2 * n_below, 2 * F.col("at_or_below"))
    )
    return middle_values.groupBy("movie_id").agg(F.avg("rating").alias("median_rating"))


def get_top_movies_by_decade(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_users: int = 5
) -> DataFrame:
    """Return the top ``k`` movies by mean rating for each release decade.

    Expects one rating per user and movie.
    """
    means = compute_rating_totals(ratings, "movie_id").select(
        "movie_id",
        F.col("n_ratings").alias("n_users"),
        mean_from_totals().alias("mean_rating"),
    )
    year = F.col("release_year")
    eligible_movies = (
        means.filter(F.col("n_users") >= min_users)
        .join(movies.filter(year.isNotNull()), "movie_id")
        .withColumn("decade", year - F.pmod(year, 10))
    )
    order_by = [F.desc("mean_rating"), F.desc("n_users"), "movie_id"]
    return top_k_per_group(eligible_movies, ["decade"], order_by, k).select(
        "decade", "place", "movie_id", "title", "n_users", "mean_rating"
    )
