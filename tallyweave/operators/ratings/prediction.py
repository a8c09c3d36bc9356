"""Rating prediction from bias terms and latent factors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.numbers import div
from tallyweave.operators.ratings.factors import fit_factors
from tallyweave.operators.ratings.feed import MAX_RATING, MIN_RATING
from tallyweave.plans.ordering import add_running_sums
from tallyweave.plans.scratch import materialize, save
from tallyweave.plans.sizing import get_rows_per_task
from tallyweave.plans.skew import lookup_join, lookup_join_each


def hold_out_latest(
    ratings: DataFrame, holdout_divisor: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split ratings chronologically into training and holdout sets.

    The latest ``n div holdout_divisor`` of each user's ``n`` ratings are held out. Ranking takes
    one shuffle; only hot users, with more than one task's worth of rows, are ranked in slices.
    """
    ratings = materialize(ratings.filter(F.isnotnull("user_id")))
    newest_first = [F.desc("rated_at"), F.desc("rating_id")]
    user_window = Window.partitionBy("user_id").orderBy(*newest_first)
    full_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "nth": F.row_number().over(user_window),
        "count": F.count("*").over(full_window),
    }

    is_hot = F.col("count") > get_rows_per_task(ratings.sparkSession)
    hot_users = save(
        ratings.groupBy("user_id").count().filter(is_hot), n_users=F.count("*")
    )
    if hot_users.metrics["n_users"]:
        hot_ratings = lookup_join(ratings, hot_users.rows, "user_id")
        other_ratings = lookup_join(ratings, hot_users.rows, "user_id", how="left_anti")
        hot_ranked = add_running_sums(
            hot_ratings, ["user_id"], newest_first, nth=F.lit(1)
        )
        ranked = other_ratings.withColumns(rank_cols).unionByName(hot_ranked)
    else:
        ranked = ratings.withColumns(rank_cols)
    is_holdout = F.col("nth") <= div(F.col("count"), holdout_divisor)
    flagged = materialize(
        ranked.select("user_id", "movie_id", "rating", is_holdout.alias("held"))
    )
    return flagged.filter(~F.col("held")).drop("held"), flagged.filter("held").drop(
        "held"
    )


@dataclass(frozen=True)
class RatingModel:
    """The global mean, plus a bias (``offset``) and optional ``factors`` per user and movie."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted``, the score clipped to the valid rating range.

        Unknown users and movies contribute no bias or factor term.
        """
        clipped = F.least(F.greatest("score", F.lit(MIN_RATING)), F.lit(MAX_RATING))
        return self.score(pairs).select(*pairs.columns, clipped.alias("predicted"))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``score``, the raw prediction before clipping."""
        joined = lookup_join_each(
            pairs,
            how="left",
            user_id=self.users.select("user_id", F.struct("*").alias("of_user")),
            movie_id=self.movies.select("movie_id", F.struct("*").alias("of_movie")),
        )
        score = (
            self.mean + F.zeroifnull("of_movie.offset") + F.zeroifnull("of_user.offset")
        )
        if "factors" in self.users.columns:
            score += F.zeroifnull(
                _dot_product(F.col("of_user.factors"), F.col("of_movie.factors"))
            )
        return joined.select(*pairs.columns, score.alias("score"))


def fit_bias_model(training: DataFrame, damping: float = 5) -> RatingModel:
    """Fit movie biases, then user biases. ``damping`` shrinks those with few ratings toward 0."""
    global_mean = training.agg(F.zeroifnull(F.avg("rating"))).first()[0]

    def compute_biases(ratings: DataFrame, key: str, residual: Column) -> DataFrame:
        bias = F.sum(residual) / (F.count("*") + damping)
        return materialize(ratings.groupBy(key).agg(bias.alias("offset")))

    centered = F.col("rating") - global_mean
    movies = compute_biases(training, "movie_id", centered)
    users = compute_biases(
        lookup_join(training, movies, "movie_id"), "user_id", centered - F.col("offset")
    )
    return RatingModel(global_mean, users, movies)


def fit_factor_model(
    training: DataFrame,
    rank: int = 8,
    regularization: float = 0.12,
    iterations: int = 8,
) -> RatingModel:
    """Fit the bias model, then fit low-rank factors to its residuals."""
    bias_model = fit_bias_model(training)
    residuals = bias_model.score(training).select(
        "user_id", "movie_id", (F.col("rating") - F.col("score")).alias("value")
    )
    factors = fit_factors(residuals, rank, regularization, iterations)
    return RatingModel(
        bias_model.mean,
        bias_model.users.join(factors.users, "user_id"),
        bias_model.movies.join(factors.movies, "movie_id"),
    )


def _dot_product(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
