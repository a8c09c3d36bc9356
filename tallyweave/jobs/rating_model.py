"""Jobs that train and save a rating model, and run batch predictions with it."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave import folders
from tallyweave.operators.ratings.feed import get_latest_ratings
from tallyweave.operators.ratings.prediction import RatingModel, fit_factor_model
from tallyweave.plans.frames import create_local_dataframe
from tallyweave.plans.scratch import materialize
from tallyweave.sources.tables import read_table, stage_table


def save_model(model: RatingModel, folder: str) -> RatingModel:
    """Write the ``users``, ``movies`` and ``mean`` tables, and return the saved model."""
    users = stage_table(model.users, folders.join(folder, "users"))
    movies = stage_table(model.movies, folders.join(folder, "movies"))
    mean = create_local_dataframe(users.sparkSession, [(model.mean,)], "mean double")
    stage_table(mean, folders.join(folder, "mean"))
    return RatingModel(model.mean, users, movies)


def load_model(spark: SparkSession, folder: str) -> RatingModel:
    """Load a model written by :func:`save_model`."""
    mean, users, movies = (
        spark.read.parquet(folders.join(folder, name))
        for name in ("mean", "users", "movies")
    )
    return RatingModel(mean.first().mean, users, movies)


def run_training(
    spark: SparkSession, feed_path: str, model_folder: str, rank: int = 8
) -> DataFrame:
    """Fit biases and latent factors on a rating feed, and save the model.

    Returns the movie biases and factors.
    """
    folders.require_disjoint_paths(spark, feed_path, model_folder)
    training_ratings = materialize(
        get_latest_ratings(read_table(spark, feed_path, "ratings"))
    )
    return save_model(fit_factor_model(training_ratings, rank), model_folder).movies


def run_prediction(
    spark: SparkSession, model_folder: str, pairs_path: str, output_folder: str
) -> DataFrame:
    """Predict a rating for each distinct user-movie pair in a Parquet table and save the result."""
    folders.require_disjoint_paths(spark, model_folder, pairs_path, output_folder)
    pairs = (
        spark.read.schema("user_id long, movie_id long").parquet(pairs_path).distinct()
    )
    return stage_table(
        load_model(spark, model_folder).predict(materialize(pairs)), output_folder
    )
