"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweave import folders
from tallyweave.session import overriding
from tallyweave.sources.keyed_table import KeyedTable
from tallyweave.streaming.feeds import replay_table

# Late data is never dropped, so state never expires. Keep it on disk rather than on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that update tables incrementally from a stream.

    ``folder`` holds both the tables and the checkpoint, which must be kept together. On restart,
    Spark replays the in-flight micro-batch with the same batch ID, and the tables skip batches they
    have already committed. This gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of rows to write. Aggregations emit only each batch's updated groups."""
        return stream_df

    @abstractmethod
    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch of :meth:`changes` to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the tables."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        With a ``trigger_interval`` such as '1 minute', it runs until stopped. Otherwise it
        processes all available data and terminates.

        The number of state ``partitions`` is fixed permanently on the first start. It defaults to
        the session's shuffle partition count, regardless of how little data has arrived.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with overriding(self.spark, STATE_STORE_CONF | shuffle_conf):
            return (
                self.changes(stream_df)
                .writeStream.outputMode("update")
                .option("checkpointLocation", self.path("progress"))
                .foreachBatch(
                    lambda batch_df, batch_id: self.store(
                        f"stream-{batch_id}", batch_df
                    )
                )
                .trigger(**trigger)
                .start()
            )

    def catch_up(
        self, stream_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df, partitions=partitions).awaitTermination()
        return self.result()

    def backfill(self, rows: DataFrame) -> DataFrame:
        """Replay historical rows through the job and return the result.

        A job supports one backfill. Calling this again, e.g. after a failure, resumes the original.
        """
        return self.catch_up(self.replay(rows, self.path("backlog")))

    def replay(self, rows: DataFrame, folder: str) -> DataFrame:
        """Replay stored rows as a stream in this job's input format."""
        return replay_table(rows, folder)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the job's folder."""
        return folders.join(self.folder, name)


class AggregateJob(StreamJob):
    """A streaming aggregation that upserts each micro-batch's updated groups into one table."""

    schema: str
    key: tuple[str, ...]

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path("table"), self.schema, self.key)

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        if self.table.has_batch(batch_name):
            # Force evaluation: Spark commits a replayed batch's state only if its rows are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_name, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()
