"""Movie recommendations from implicit feedback."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.numbers import div
from tallyweave.operators import kernels
from tallyweave.operators.ratings.factors import Factors, fit_factors
from tallyweave.plans.ordering import top_k_per_group
from tallyweave.plans.sizing import get_shuffle_partitions
from tallyweave.plans.skew import grid_join

# Approximate number of users and movies in each scoring group.
USERS_PER_BLOCK = 4096
MOVIES_PER_SLICE = 4096

_SCORE_SCHEMA = "user_id long, movie_id long, score double"


def recommend_movies(training: DataFrame, k: int = 10, rank: int = 8) -> DataFrame:
    """Recommend the top ``k`` movies each user has not rated, ranked by descending score.

    ``training`` has one row per user and movie. Ratings are treated as implicit feedback, so their
    values are ignored.
    """
    seen = training.select("user_id", "movie_id")
    factors = fit_factors(
        seen.withColumn("value", F.lit(1.0)),
        rank,
        regularization=0.1,
        iterations=6,
        implicit=True,
    )
    return get_top_k_unseen(factors, seen, k)


def get_top_k_unseen(
    factors: Factors,
    seen: DataFrame,
    k: int,
    movies_per_slice: int = MOVIES_PER_SLICE,
    users_per_block: int = USERS_PER_BLOCK,
) -> DataFrame:
    """Return each user's exact top ``k`` by inner product, excluding the distinct ``seen`` pairs.

    The scores are a block matrix product that is never materialised. Each user block is cogrouped
    with each catalogue slice. Every group has bounded size and emits only its top ``k`` per user.
    """
    n_blocks = max(1, math.ceil(factors.users.count() / users_per_block))
    n_slices = max(1, math.ceil(factors.movies.count() / movies_per_slice))
    user_block = F.pmod(F.xxhash64("user_id"), n_blocks).alias("block")
    movie_slice = F.pmod(F.xxhash64("movie_id"), n_slices).alias("slice")

    seen_in_slice = seen.groupBy("user_id", movie_slice).agg(
        F.collect_list("movie_id").alias("seen")
    )
    users = factors.users.select(
        "user_id", "factors", user_block, _explode_range("slice", n_slices)
    ).join(seen_in_slice, ["user_id", "slice"], "left")
    catalogue = factors.movies.select("movie_id", "factors", movie_slice)
    movies = replicate_per_block(catalogue, n_blocks, n_slices)

    n_partitions = min(n_blocks * n_slices, get_shuffle_partitions(seen.sparkSession))
    user_groups, movie_groups = (
        df.repartition(n_partitions, "block", "slice").groupBy("block", "slice")
        for df in (users, movies)
    )
    candidates = user_groups.cogroup(movie_groups).applyInArrow(
        kernels.make_top_k_unseen_kernel(k), _SCORE_SCHEMA
    )
    ranked = top_k_per_group(candidates, ["user_id"], [F.desc("score"), "movie_id"], k)
    return ranked.select("user_id", "place", "movie_id")


def replicate_per_block(
    catalogue: DataFrame, n_blocks: int, n_slices: int
) -> DataFrame:
    """Replicate each ``slice`` once per ``block``, distributing the work across all tasks."""
    pair_id = F.col("id")
    block_slice_pairs = catalogue.sparkSession.range(n_blocks * n_slices).select(
        div(pair_id, n_slices).alias("block"), (pair_id % n_slices).alias("slice")
    )
    return grid_join(block_slice_pairs, catalogue, "slice")


def _explode_range(name: str, count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1))).alias(name)
