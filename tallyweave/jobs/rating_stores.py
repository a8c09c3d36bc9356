"""Rating tables that are updated incrementally in batches.

Batches are identified by name and applying one is idempotent, so an interrupted job can simply be
rerun: it resumes after the last committed batch.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave import folders
from tallyweave.operators.ratings.feed import (
    get_latest_ratings,
    get_valid_ratings,
    filter_well_formed,
)
from tallyweave.operators.ratings.histogram import (
    merge_totals,
    build_bucket_histogram,
    compute_rating_totals,
    with_bucket,
)
from tallyweave.plans.batches import Batch, label_of, split_new_batches_by_label
from tallyweave.sources.keyed_table import KeyedTable
from tallyweave.sources.tables import read_table


def get_pending_quarter_batches(feed: DataFrame, table: KeyedTable) -> list[Batch]:
    """Return a batch of well-formed records for each arrival quarter with unprocessed data.

    Batches are labeled with the quarter's start date. A redelivered record keeps its original
    arrival time, so both copies fall into the same batch.
    """
    quarter = F.trunc(F.col("received_at").cast("date"), "quarter")
    return split_new_batches_by_label(
        filter_well_formed(feed), quarter, "rating_id", table.batches()
    )


class CurrentRatings:
    """Table of the latest rating per user and movie, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "user_id long, movie_id long, rating_id long, rating double, rated_at timestamp_ntz"
        self.table = KeyedTable(
            spark,
            folder,
            schema,
            ["user_id", "movie_id"],
            newest_by=["rated_at", "rating_id"],
        )

    def apply(self, batch_name: str, feed: DataFrame) -> None:
        """Upsert ratings by user and movie. An older rating never overwrites a newer one."""
        self.table.upsert(batch_name, get_latest_ratings(feed))

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Apply every quarter of the feed that has unprocessed data, and return the table."""
        for batch in get_pending_quarter_batches(feed, self.table):
            self.apply(*batch)
        return self.read()

    def read(self) -> DataFrame:
        """Return the current ratings."""
        return self.table.read()


class HistogramSnapshots:
    """Named snapshots of the histogram of users by mean rating."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "snapshot string, avg_rating double, n_users long"
        self.table = KeyedTable(spark, folder, schema, ["snapshot", "avg_rating"])

    def publish(self, snapshot_name: str, totals: DataFrame) -> None:
        """Save a histogram built from per-user totals, unless the snapshot already exists."""
        histogram = build_bucket_histogram(with_bucket(totals))
        self.table.upsert(
            snapshot_name, histogram.withColumn("snapshot", F.lit(snapshot_name))
        )

    def last(self) -> DataFrame:
        """Return the most recently published histogram."""
        return self.table.read_batch(*self.table.batches()[-1:]).drop("snapshot")


class HistogramHistory:
    """Rating totals per user and arrival quarter, with a cumulative histogram as of each quarter.

    When a quarter receives more data, its totals are overwritten and the histograms for that
    quarter and all later ones are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "quarter string, user_id long, n_ratings long, rating_sum double"
        key_cols = ["quarter", "user_id"]
        self.totals = KeyedTable(
            spark, folders.join(folder, "totals"), schema, key_cols
        )
        self.snapshots = HistogramSnapshots(spark, folders.join(folder, "snapshots"))

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Ingest every quarter of the feed that has unprocessed data, and return the histograms.

        The feed may omit entire quarters, but must contain all records received so far for each
        quarter it includes.
        """
        for batch_name, records in get_pending_quarter_batches(feed, self.totals):
            totals = compute_rating_totals(get_valid_ratings(records), "user_id")
            self.totals.upsert(
                batch_name, totals.withColumn("quarter", F.lit(label_of(batch_name)))
            )
            self._publish(until=label_of(batch_name))
        self._publish()
        return self.read()

    def read(self) -> DataFrame:
        """Return the latest histogram for each ``quarter_start``."""
        latest = self.snapshots.table.read_batch(
            *_get_latest_batch_per_quarter(self.snapshots.table).values()
        )
        quarter_start = (
            F.substring_index("snapshot", ".", 1).cast("date").alias("quarter_start")
        )
        return latest.select(quarter_start, "avg_rating", "n_users")

    def _publish(self, until: str | None = None) -> None:
        """Publish missing snapshots, each named by quarter and a hash of its input batch names."""
        published = self.snapshots.table.batches()
        hasher = hashlib.sha256()
        for quarter, batch_name in sorted(
            _get_latest_batch_per_quarter(self.totals).items()
        ):
            hasher.update(batch_name.encode())
            snapshot_name = f"{quarter}.{hasher.hexdigest()[:16]}"
            if snapshot_name not in published and quarter <= (until or quarter):
                totals_to_date = self.totals.read().filter(F.col("quarter") <= quarter)
                self.snapshots.publish(
                    snapshot_name, merge_totals(totals_to_date, "user_id")
                )


def run_current(spark: SparkSession, feed_path: str, store_folder: str) -> DataFrame:
    """Upsert a rating feed into the table of the latest rating per user and movie."""
    folders.require_disjoint_paths(spark, feed_path, store_folder)
    return CurrentRatings(spark, store_folder).catch_up(
        read_table(spark, feed_path, "ratings")
    )


def run_history(spark: SparkSession, feed_path: str, store_folder: str) -> DataFrame:
    """Upsert totals for a feed's new or updated quarters, and publish a histogram as of each."""
    folders.require_disjoint_paths(spark, feed_path, store_folder)
    return HistogramHistory(spark, store_folder).catch_up(
        read_table(spark, feed_path, "ratings")
    )


def _get_latest_batch_per_quarter(table: KeyedTable) -> dict[str, str]:
    return {label_of(batch_name): batch_name for batch_name in table.batches()}
