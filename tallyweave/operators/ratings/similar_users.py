"""Find users with near-identical sets of rated movies using MinHash LSH."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.plans.ordering import add_running_sums
from tallyweave.plans.scratch import materialize, save
from tallyweave.plans.sizing import compute_task_count_for_memory
from tallyweave.plans.skew import (
    drop_singleton_keys,
    grid_join,
    lookup_join,
    lookup_join_each,
)

# Buckets with more sets than this are split before candidate pairs are generated.
HOT_BUCKET_THRESHOLD = 64

# Store each movie set as one row per chunk of 2^16 ids to bound row size for very active users.
_MOVIE_CHUNK_BITS = 16


def similar_users(
    user_movies: DataFrame,
    threshold: float = 0.7,
    min_movies: int = 10,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Return user pairs whose movie sets have a Jaccard similarity of at least ``threshold``.

    There are no false positives and all reported values are exact. A pair exactly at the threshold
    is missed with probability ``miss_rate``, and more similar pairs far less often. Users with
    identical sets are never missed, because their sets are deduplicated before the search.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
    movie_chunks = materialize(
        user_movies.groupBy(
            "user_id", F.shiftright("movie_id", _MOVIE_CHUNK_BITS).alias("shelf")
        ).agg(F.sort_array(F.collect_set("movie_id")).alias("movies"))
    )
    members = materialize(_group_identical_sets(movie_chunks, min_movies))
    distinct_sets = members.filter(F.col("user_id") == F.col("set_id"))
    saved = save(
        lookup_join(movie_chunks, distinct_sets, "user_id").drop("user_id"),
        n_entries=F.zeroifnull(F.sum(F.array_size("movies"))),
    )
    sets = saved.rows

    n_sets = distinct_sets.count()
    n_bands, band_width = _choose_lsh_bands(n_sets, threshold, miss_rate)
    n_hashes = saved.metrics["n_entries"] * n_bands * band_width
    n_tasks = compute_task_count_for_memory(
        sets.sparkSession, n_sets * n_bands, work=n_hashes
    )
    buckets = materialize(
        _assign_lsh_buckets(sets.repartition(n_tasks, "set_id"), n_bands, band_width)
    )
    # Most buckets hold a single set and produce no pairs, so drop them before the joins.
    shared_buckets = materialize(
        drop_singleton_keys(buckets, "bucket", n_sets * n_bands)
    )
    candidates = _candidates(
        _split_hot_buckets(shared_buckets, sets, threshold), threshold
    )
    similar_pairs = _verify_candidates(materialize(candidates), sets, threshold)
    self_pairs = distinct_sets.select("set_id", "set_id", "size", F.lit(1.0))
    return _expand_to_user_pairs(
        similar_pairs.union(self_pairs), members.select("set_id", "user_id")
    )


def _group_identical_sets(movie_chunks: DataFrame, min_movies: int) -> DataFrame:
    """Return each user's ``size`` and ``set_id`` (lowest user id with the same 128-bit digest)."""
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "movies")) for seed in range(2))
    )
    users = materialize(
        movie_chunks.groupBy("user_id")
        .agg(F.sum(F.array_size("movies")).alias("size"), digest.alias("digest"))
        .filter(F.col("size") >= min_movies)
    )
    set_ids = users.groupBy("digest").agg(F.min("user_id").alias("set_id"))
    return lookup_join(users, set_ids, "digest").drop("digest")


def _choose_lsh_bands(
    n_sets: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the band count and width. Bands widen with ``n_sets`` to limit random collisions."""
    width = min(max(5, math.ceil(math.log10(n_sets + 1)) + 1), 12)
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**width))), width


def _assign_lsh_buckets(sets: DataFrame, n_bands: int, band_width: int) -> DataFrame:
    """Return ``(bucket, set_id, size)`` per band. Sets that match on a band share a bucket."""

    def min_hash(offset: int) -> Column:
        return F.min(F.xxhash64(F.col("band") * band_width + offset, "movie_id"))

    return (
        sets.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))))
        .select("set_id", "size", "band", F.explode("movies").alias("movie_id"))
        .groupBy("set_id", "size", "band")
        .agg(F.xxhash64("band", *map(min_hash, range(band_width))).alias("bucket"))
        .select("bucket", "set_id", "size")
    )


def _split_hot_buckets(
    buckets: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Split hot buckets by each set's rarest movies without losing any similar pairs.

    Hot buckets are caused by very popular movies. A set shares at least ``threshold`` of its movies
    with any similar set, so their rarest shared movie must be in each set's prefix: its rarest
    ``1 - threshold`` fraction of movies, plus one (prefix filtering; Chaudhuri et al., 2006).
    """
    bucket_sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n_sets"))
    hot_buckets = save(
        bucket_sizes.filter(F.col("n_sets") > HOT_BUCKET_THRESHOLD),
        n_buckets=F.count("*"),
    )
    if not hot_buckets.metrics["n_buckets"]:
        return buckets

    flagged = lookup_join(buckets, hot_buckets.rows, "bucket", how="left")
    hot_set_ids = materialize(
        flagged.filter(F.isnotnull("n_sets")).select("set_id").distinct()
    )
    movie_id = F.explode("movies").alias("movie_id")
    entries = sets.join(hot_set_ids, "set_id", "left_semi").select(
        "set_id", "size", movie_id
    )
    movie_counts = materialize(sets.select(movie_id).groupBy("movie_id").count())
    entries_with_counts = lookup_join(entries, movie_counts, "movie_id")
    prefixes = (
        add_running_sums(
            entries_with_counts, ["set_id"], ["count", "movie_id"], nth=F.lit(1)
        )
        .filter((F.col("size") - F.col("nth") + 1) / F.col("size") >= threshold)
        .select("set_id", "movie_id", F.lit(True).alias("is_crowded"))
    )
    return materialize(
        flagged.withColumn("is_crowded", F.isnotnull("n_sets"))
        .join(prefixes, ["set_id", "is_crowded"], "left")
        .select(F.xxhash64("bucket", "movie_id").alias("bucket"), "set_id", "size")
    )


def _candidates(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return set pairs that share a bucket and are close enough in size to reach the threshold."""
    pairs = grid_join(
        buckets.toDF("bucket", "set_a", "size_a"),
        buckets.toDF("bucket", "set_b", "size_b"),
        "bucket",
    )
    max_similarity = F.least("size_a", "size_b") / F.greatest("size_a", "size_b")
    return (
        pairs.filter((F.col("set_a") < F.col("set_b")) & (max_similarity >= threshold))
        .select("set_a", "set_b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidates that meet the threshold, with their exact overlap and similarity."""
    movie_chunks = sets.select("set_id", "shelf", "movies")
    chunk_pairs = lookup_join_each(
        candidates,
        set_a=movie_chunks.toDF("set_a", "shelf_a", "a"),
        set_b=movie_chunks.toDF("set_b", "shelf_b", "b"),
    ).filter(F.col("shelf_a") == F.col("shelf_b"))
    n_shared = F.sum(F.array_size(F.array_intersect("a", "b")))
    return (
        chunk_pairs.groupBy("set_a", "set_b", "sizes")
        .agg(n_shared.alias("n_shared"))
        .withColumn(
            "similarity", F.col("n_shared") / (F.col("sizes") - F.col("n_shared"))
        )
        .filter(F.col("similarity") >= threshold)
        .drop("sizes")
    )


def _expand_to_user_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand set pairs into unique user pairs."""
    with_user_a = grid_join(materialize(set_pairs), members.toDF("set_a", "a"), "set_a")
    pairs = grid_join(materialize(with_user_a), members.toDF("set_b", "b"), "set_b")
    return pairs.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("user_a"),
        F.greatest("a", "b").alias("user_b"),
        "n_shared",
        "similarity",
    )
