"""Alternating least squares (ALS) with support for 64-bit ids and skewed ratings."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.plans.branches import map_concurrently
from tallyweave.plans.frames import create_local_dataframe
from tallyweave.plans.ordering import add_running_sums
from tallyweave.plans.scratch import materialize, save
from tallyweave.plans.sizing import get_rows_per_task, compute_task_count
from tallyweave.plans.skew import lookup_join_each

_ID_COLUMNS = ("user_id", "movie_id")
_MAX_SLOTS = 2**31 - 1
# ALS packs values into primitive arrays, so one block fits this many tasks' worth of rows.
_TASKS_PER_BLOCK = 16


class Factors(NamedTuple):
    """Latent factors: a ``factors`` array per ``user_id`` and per ``movie_id``."""

    users: DataFrame
    movies: DataFrame


def fit_factors(
    observations: DataFrame,
    rank: int,
    regularization: float,
    iterations: int,
    implicit: bool = False,
    seed: int = 0,
) -> Factors:
    """Factorise ``(user_id, movie_id, value)`` rows with Spark's ALS.

    ALS requires 32-bit ids and keeps all values of an id in one block. Each user and movie is
    therefore mapped to a surrogate id (a slot). Hot keys are salted across several slots, whose
    factors are merged after fitting.
    """
    spark = observations.sparkSession
    saved = save(observations, n_rows=F.count("*"))
    if not saved.metrics["n_rows"]:
        schemas = (f"{key} long, factors array<double>" for key in _ID_COLUMNS)
        return Factors(
            *(create_local_dataframe(spark, [], schema) for schema in schemas)
        )

    users, movies = map_concurrently(
        spark, partial(_assign_slot_ranges, saved.rows), _ID_COLUMNS
    )
    # Both salts hash the full (user, movie) pair. Otherwise the slots would form disconnected
    # components, whose factors could not be merged.
    user_salt = F.xxhash64("user_id", "movie_id")
    item_salt = F.hash("movie_id", "user_id")
    salted_ratings = lookup_join_each(
        saved.rows,
        user_id=users.toDF("user_id", "user_slots", "last_user"),
        movie_id=movies.toDF("movie_id", "item_slots", "last_item"),
    ).select(
        (F.col("last_user") - F.pmod(user_salt, "user_slots")).alias("user"),
        (F.col("last_item") - F.pmod(item_salt, "item_slots")).alias("item"),
        F.col("value").alias("rating"),
    )
    n_user_blocks, n_movie_blocks = _choose_block_counts(
        spark, saved.metrics["n_rows"], rank
    )
    model = ALS(
        rank=rank,
        regParam=regularization,
        maxIter=iterations,
        implicitPrefs=implicit,
        numUserBlocks=n_user_blocks,
        numItemBlocks=n_movie_blocks,
        seed=seed,
    ).fit(salted_ratings)

    # With explicit feedback each slot estimates the id's full factors, so average them. With
    # implicit feedback each slot captures only its share, so sum them.
    agg_func = F.sum if implicit else F.avg
    merged_factors = F.array(
        *(agg_func(F.col("features")[k]) for k in range(rank))
    ).alias("factors")
    slots = F.explode(
        F.sequence(F.col("last_slot") - F.col("n_slots") + 1, "last_slot")
    )

    def merge_slot_factors(
        slot_ranges: DataFrame, key: str, factors: DataFrame
    ) -> DataFrame:
        slot_mapping = slot_ranges.select(key, slots.alias("id"))
        return materialize(
            factors.join(slot_mapping, "id").groupBy(key).agg(merged_factors)
        )

    slot_factors = [model.userFactors, model.itemFactors]
    return Factors(
        *map_concurrently(
            spark, merge_slot_factors, [users, movies], _ID_COLUMNS, slot_factors
        )
    )


def _choose_block_counts(
    spark: SparkSession, n_rows: int, rank: int
) -> tuple[int, int]:
    """Return the number of user blocks and movie blocks for ALS.

    Every iteration shuffles a user's factors to each block containing one of their movies, so use
    only as many movie blocks as are needed to occupy all cores and fit in memory.
    """
    n_user_blocks = compute_task_count(spark, n_rows * rank)
    min_blocks = compute_task_count(spark, n_rows / _TASKS_PER_BLOCK)
    return n_user_blocks, min(
        n_user_blocks, max(min_blocks, spark.sparkContext.defaultParallelism)
    )


def _assign_slot_ranges(observations: DataFrame, key: str) -> DataFrame:
    """Assign each key a contiguous slot range, as ``(key, n_slots, last_slot)`` rows.

    Each slot holds up to about one task's worth of rows.
    """
    n_slots = F.ceil(F.count("*") / get_rows_per_task(observations.sparkSession))
    slot_counts = observations.groupBy(key).agg(n_slots.alias("n_slots"))
    saved = save(
        add_running_sums(slot_counts, [], [key], last_slot=F.col("n_slots")),
        n_slots=F.max("last_slot"),
    )
    if saved.metrics["n_slots"] > _MAX_SLOTS:
        raise ValueError(f"ALS cannot hold more than {_MAX_SLOTS} values of {key}")
    return saved.rows
