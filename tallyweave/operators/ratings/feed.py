"""Validation and deduplication of the typed rating feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators import kernels
from tallyweave.plans.frames import drop_null_rows
from tallyweave.plans.ordering import get_latest_per_key

MIN_RATING = 1
MAX_RATING = 5


def filter_well_formed(feed: DataFrame) -> DataFrame:
    """Keep records with no nulls and a rating in the valid range. Duplicates are not removed."""
    return drop_null_rows(feed).filter(F.col("rating").between(MIN_RATING, MAX_RATING))


def get_valid_ratings(feed: DataFrame) -> DataFrame:
    """Return well-formed ratings deduplicated by ``rating_id``, from a batch or streaming feed.

    Spark drops duplicates before the shuffle in batch mode, but only after it in streaming mode,
    where a burst of redeliveries would overload one task. Streams are therefore deduplicated
    map-side first.
    """
    ratings = filter_well_formed(feed)
    if ratings.isStreaming:
        ratings = ratings.mapInArrow(
            partial(kernels.first_copies, id_column="rating_id"), ratings.schema
        )
    return ratings.dropDuplicates(["rating_id"])


def get_latest_ratings(feed: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, by ``rated_at`` and then ``rating_id``.

    A redelivered record ties with its original, so no separate deduplication pass is needed.
    """
    ratings = filter_well_formed(feed).select(
        "user_id", "movie_id", "rating_id", "rating", "rated_at"
    )
    return get_latest_per_key(
        ratings, ["user_id", "movie_id"], ["rated_at", "rating_id"]
    )


def get_user_movie_pairs(feed: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs that have a valid rating."""
    return filter_well_formed(feed).select("user_id", "movie_id").distinct()
