"""Queries on the typed rating feed, ``ratings``, and the catalogue, ``movies``.

A rating is valid if its row has no nulls and its value is between 1 and 5. Redelivered records
are deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.buckets import from_tenths
from tallyweave.jobs.exports import export_rating_matrix
from tallyweave.jobs.rating_model import save_model
from tallyweave.jobs.rating_stores import CurrentRatings, HistogramHistory
from tallyweave.operators.ratings import histogram, movies, prediction, sketches, users
from tallyweave.operators.ratings.recommendations import recommend_movies
from tallyweave.operators.ratings.similar_movies import (
    find_similar_movies,
    cluster_movies,
)
from tallyweave.operators.ratings.similar_users import similar_users
from tallyweave.operators.ratings.styles import cluster_rating_styles
from tallyweave.plans.scratch import new_shared_path, new_scratch_path
from tallyweave.queries import inputs
from tallyweave.sources.tables import load_table, stage_table
from tallyweave.streaming.ratings import (
    RatingHistogramJob,
    WeeklyMovieRatingsJob,
    RatingSessionsJob,
)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by mean rating, floored to one decimal place."""
    return histogram.rating_histogram(inputs.load_valid_ratings(spark, data_dir))


def user_rating_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, sum and bucket (the mean in integer tenths)."""
    buckets = histogram.compute_user_buckets(inputs.load_valid_ratings(spark, data_dir))
    return buckets.withColumn("avg_rating", from_tenths(F.col("bucket")))


def rating_histogram_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the histogram per activity band to separate one-off raters from frequent ones."""
    return histogram.build_histogram_by_activity(
        inputs.load_valid_ratings(spark, data_dir)
    )


def user_bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year user transitions between buckets."""
    return histogram.count_bucket_transitions(
        inputs.load_valid_ratings(spark, data_dir)
    )


def user_mean_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by mean rating in descending order."""
    return users.rank_users_by_mean(inputs.load_valid_ratings(spark, data_dir))


def running_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's running count, mean and bucket after every rating."""
    return users.compute_running_means(inputs.load_valid_ratings(spark, data_dir))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and mean rating per user cohort (month of first rating)."""
    return users.compute_cohort_retention(inputs.load_valid_ratings(spark, data_dir))


def centered_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-by-movie matrix with contiguous indices, mean-centered per user."""
    ratings = inputs.load_latest_ratings(spark, data_dir)
    return export_rating_matrix(ratings, new_shared_path(spark, "rating-matrix"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title and rating stats, including unrated and uncatalogued movies."""
    catalogue = load_table(spark, data_dir, "movies")
    return movies.compute_movie_stats(
        inputs.load_valid_ratings(spark, data_dir), catalogue
    )


def top_movies_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies per decade, using the latest rating per user and movie."""
    catalogue = load_table(spark, data_dir, "movies")
    return movies.get_top_movies_by_decade(
        inputs.load_latest_ratings(spark, data_dir), catalogue
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbors by Jaccard similarity of their raters."""
    return find_similar_movies(inputs.load_user_movie_pairs(spark, data_dir))


def movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies into connected components of the mutual 3-nearest-neighbor graph."""
    return cluster_movies(inputs.load_user_movie_pairs(spark, data_dir))


def sampled_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the histogram from a deterministic 10% sample of users."""
    return sketches.estimate_histogram(load_table(spark, data_dir, "ratings"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct rater count, per year and overall, from stored sketches."""
    yearly_sketches = sketches.rater_sketches(
        inputs.load_valid_ratings(spark, data_dir)
    )
    return sketches.estimate_distinct_raters(
        stage_table(yearly_sketches, new_shared_path(spark, "rater-sketches"))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and movies that account for over 0.1% of the raw feed and would cause skew."""
    feed = load_table(spark, data_dir, "ratings")
    return sketches.find_heavy_hitters(feed, {"user": "user_id", "movie": "movie_id"})


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with at least ten rated movies each and at least 70% overlap."""
    return similar_users(inputs.load_user_movie_pairs(spark, data_dir))


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's latest 20% of ratings from movie and user biases."""
    training, held_out = prediction.hold_out_latest(
        inputs.load_latest_ratings(spark, data_dir)
    )
    return _predict_held_out(prediction.fit_bias_model(training), held_out)


def rating_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's latest 20% of ratings from stored biases and latent factors."""
    training, held_out = prediction.hold_out_latest(
        inputs.load_latest_ratings(spark, data_dir)
    )
    model = save_model(
        prediction.fit_factor_model(training), new_shared_path(spark, "rating-model")
    )
    return _predict_held_out(model, held_out)


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per user, holding out their latest 20% of ratings."""
    training, _ = prediction.hold_out_latest(
        inputs.load_latest_ratings(spark, data_dir)
    )
    return recommend_movies(training)


def user_rating_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five clusters by their star rating distribution."""
    return cluster_rating_styles(inputs.load_valid_ratings(spark, data_dir))


def latest_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest rating per user and movie into a stored table in quarterly batches."""
    store = CurrentRatings(spark, new_scratch_path(spark, "current-ratings"))
    return store.catch_up(load_table(spark, data_dir, "ratings"))


def rating_histogram_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram after each ingestion quarter, refreshed from stored totals."""
    store = HistogramHistory(spark, new_scratch_path(spark, "histogram-history"))
    return store.catch_up(load_table(spark, data_dir, "ratings"))


def stream_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the histogram from the rating stream."""
    job = RatingHistogramJob(spark, new_scratch_path(spark, "live-histogram"))
    return job.backfill(load_table(spark, data_dir, "ratings"))


def stream_movie_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly counts and means per movie by event time from the rating stream."""
    job = WeeklyMovieRatingsJob(spark, new_scratch_path(spark, "movie-weeks"))
    return job.backfill(load_table(spark, data_dir, "ratings"))


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the rating stream per user, ending a session after a gap of over 30 minutes."""
    job = RatingSessionsJob(spark, new_scratch_path(spark, "sessions"))
    return job.backfill(load_table(spark, data_dir, "ratings"))


def _predict_held_out(model: prediction.RatingModel, held_out: DataFrame) -> DataFrame:
    return model.predict(held_out).select("user_id", "movie_id", "rating", "predicted")
