"""Cluster users by their distribution of star ratings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.ratings.feed import MAX_RATING, MIN_RATING
from tallyweave.plans.scratch import save

_STAR_VALUES = range(MIN_RATING, MAX_RATING + 1)


def cluster_rating_styles(
    ratings: DataFrame,
    n_clusters: int = 5,
    target_cost_ratio: float = 0.5,
    max_attempts: int = 8,
) -> DataFrame:
    """Assign each user a ``cluster`` using k-means on their fraction of ratings per whole star.

    K-means can converge to a poor local optimum, so it is run with up to ``max_attempts`` seeds,
    until at most ``target_cost_ratio`` of the variance is unexplained. The lowest-cost model is used.
    """
    star = F.floor("rating")
    distribution = F.array(
        *(F.count_if(star == value) / F.count("*") for value in _STAR_VALUES)
    )
    variance = sum(F.var_pop(F.col("features")[i]) for i in range(len(_STAR_VALUES)))
    users = save(
        ratings.groupBy("user_id").agg(
            F.count("*").alias("n_ratings"), distribution.alias("features")
        ),
        spread=variance * F.count("*"),
    )
    if not users.metrics["spread"]:
        return users.rows.select("user_id", "n_ratings", F.lit(0).alias("cluster"))

    user_features = users.rows.withColumn("features", array_to_vector("features"))
    models = []
    for seed in range(max_attempts):
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        k_means = KMeans(
            k=n_clusters, solver="row", seed=seed, tol=0.005, predictionCol="cluster"
        )
        models.append(k_means.fit(user_features))
        if (
            models[-1].summary.trainingCost
            <= target_cost_ratio * users.metrics["spread"]
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(user_features).drop("features")
