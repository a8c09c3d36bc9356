"""Streaming jobs for ratings, using Spark's state store for deduplication and running totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.jobs.rating_stores import HistogramSnapshots
from tallyweave.operators.ratings.feed import get_valid_ratings
from tallyweave.operators.ratings.histogram import (
    compute_rating_totals,
    compute_user_buckets,
)
from tallyweave.operators.ratings.sessions import (
    aggregate_activity_slots,
    merge_slots_into_sessions,
)
from tallyweave.sources.rating_log import parse_ratings
from tallyweave.sources.rejects import filter_valid
from tallyweave.streaming.feeds import replay_files
from tallyweave.streaming.job import AggregateJob

LATE_THRESHOLD_HOURS = 24


class RatingHistogramJob(AggregateJob):
    """Publishes a histogram of users by mean rating after each micro-batch."""

    schema = "user_id long, n_ratings long, rating_sum double"
    key = ("user_id",)

    @property
    def snapshots(self) -> HistogramSnapshots:
        return HistogramSnapshots(self.spark, self.path("snapshots"))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return compute_rating_totals(get_valid_ratings(stream_df), "user_id")

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        super().store(batch_name, batch_df)
        self.snapshots.publish(batch_name, self.table.read())

    def result(self) -> DataFrame:
        return self.snapshots.last()


class LogUserTotalsJob(AggregateJob):
    """Maintains each user's rating count, sum and bucket from log lines, skipping invalid ones."""

    schema = "user_id long, n_ratings long, rating_sum double, bucket long"
    key = ("user_id",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return compute_user_buckets(filter_valid(parse_ratings(stream_df)))

    def replay(self, rows: DataFrame, folder: str) -> DataFrame:
        return replay_files(rows, folder)


class WeeklyMovieRatingsJob(AggregateJob):
    """Maintains weekly rating statistics per movie. Late ratings update their ``rated_at`` week."""

    schema = "movie_id long, week_start date, n_ratings long, mean_rating double, n_late long"
    key = ("movie_id", "week_start")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        week_start = F.trunc(F.col("rated_at").cast("date"), "week")
        late_cutoff = F.col("rated_at") + F.make_dt_interval(
            hours=F.lit(LATE_THRESHOLD_HOURS)
        )
        return (
            get_valid_ratings(stream_df)
            .groupBy("movie_id", week_start.alias("week_start"))
            .agg(
                F.count("*").alias("n_ratings"),
                F.avg("rating").alias("mean_rating"),
                F.count_if(F.col("received_at") > late_cutoff).alias("n_late"),
            )
        )


class RatingSessionsJob(AggregateJob):
    """Maintains each user's rating sessions. A late rating can merge two sessions.

    State is keyed by user and time slot to avoid skew: a very active user is spread across all
    tasks, whereas Spark's ``session_window`` would process that user in a single task.
    """

    schema = (
        "user_id long, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz, "
        "n_ratings long, rating_sum double"
    )
    key = ("user_id", "slot")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_activity_slots(get_valid_ratings(stream_df))

    def result(self) -> DataFrame:
        return merge_slots_into_sessions(self.table.read())
