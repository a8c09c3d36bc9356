"""Approximate aggregations based on sampling and mergeable sketches."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.ratings.feed import get_valid_ratings
from tallyweave.operators.ratings.histogram import rating_histogram

# 2^13 registers: a sketch takes at most 8 KB and has a standard error of about 1.2%.
_LOG_REGISTERS = 13

_SKETCHES_PER_MERGE = 1000


def estimate_histogram(
    feed: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the histogram from a deterministic sample of users, taken before any shuffle."""
    sampled = feed.filter(
        F.pmod(F.xxhash64(F.lit(seed), "user_id"), downsample_factor) == 0
    )
    return rating_histogram(get_valid_ratings(sampled)).select(
        "avg_rating",
        F.col("n_users").alias("n_sampled"),
        (F.col("n_users") * downsample_factor).alias("est_users"),
    )


def rater_sketches(ratings: DataFrame) -> DataFrame:
    """Return the rating count and a HyperLogLog sketch of the raters per movie and year."""
    return ratings.groupBy("movie_id", F.year("rated_at").alias("year")).agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_agg("user_id", _LOG_REGISTERS).alias("raters"),
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate each movie's distinct raters per year and overall (``period`` 'all')."""
    periods = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("movie_id", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("est_users"),
        )
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Mapping[str, str], share: float = 0.001
) -> DataFrame:
    """Return the ids whose relative frequency exceeds ``share``, for each ``key_kind: column``.

    A single scan builds a frequent-items sketch per task, and the sketches are merged in two
    levels. They overestimate by less than a third of ``share``, so no heavy hitter is missed and no
    id far below the threshold is reported.
    """
    max_tracked = F.lit(math.ceil(12 / share))
    top_k = F.lit(math.ceil(2 / share))
    sketch = F.col("sketch")
    keys = rows.select(*(F.col(name).alias(kind) for kind, name in columns.items()))
    top_items = F.inline(F.call_function("approx_top_k_estimate", sketch, top_k))
    return (
        keys.unpivot([], list(columns), "key_kind", "key_id")
        .filter(F.isnotnull("key_id"))
        .withColumn("branch", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("key_kind", "branch")
        .agg(
            F.count("*").alias("n"),
            F.call_function(
                "approx_top_k_accumulate", F.col("key_id"), max_tracked
            ).alias("sketch"),
        )
        .groupBy("key_kind")
        .agg(
            F.sum("n").alias("n"),
            F.call_function("approx_top_k_combine", sketch, max_tracked).alias(
                "sketch"
            ),
        )
        .select("key_kind", "n", top_items.alias("key_id", "est_rows"))
        .filter(F.col("est_rows") > F.col("n") * share)
        .drop("n")
    )
