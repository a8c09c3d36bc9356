"""Streaming jobs for edge updates. State is kept in the output tables, not in a state store."""

from pyspark.sql import DataFrame

from tallyweave.jobs.graph_stores import DegreeStore, LabelStore
from tallyweave.operators.graphs.labels import component_sizes
from tallyweave.streaming.job import StreamJob


class VertexDegreesJob(StreamJob):
    """Maintains vertex degrees. Call ``tables.initialize`` first to start from an existing graph."""

    @property
    def tables(self) -> DegreeStore:
        return DegreeStore(self.spark, self.folder)

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        self.tables.apply(batch_name, batch_df)

    def result(self) -> DataFrame:
        return self.tables.read()


class ConnectedComponentsJob(StreamJob):
    """Maintains the sizes of connected components, ignoring edge removals.

    Call ``tables.initialize`` first to start from an existing graph.
    """

    @property
    def tables(self) -> LabelStore:
        return LabelStore(self.spark, self.path("labels"))

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        self.tables.link(batch_name, batch_df)

    def result(self) -> DataFrame:
        return component_sizes(self.tables.read())
