"""Entry points for streaming jobs that watch an input folder and write to a state folder.

Each processes the files added since its last run and returns the job's current result. If
``every`` is set to a trigger interval such as '1 minute', the job runs until it is stopped.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyweave import folders
from tallyweave.operators.graphs.graph import Graph
from tallyweave.sources.tables import SCHEMAS, read_table
from tallyweave.streaming.feeds import read_parquet_stream, read_text_stream
from tallyweave.streaming.graphs import ConnectedComponentsJob, VertexDegreesJob
from tallyweave.streaming.job import StreamJob
from tallyweave.streaming.matrices import MatrixSumJob
from tallyweave.streaming.ratings import (
    RatingHistogramJob,
    LogUserTotalsJob,
    WeeklyMovieRatingsJob,
    RatingSessionsJob,
)

_RATING_JOBS = {
    "histogram": RatingHistogramJob,
    "weeks": WeeklyMovieRatingsJob,
    "sittings": RatingSessionsJob,
}


def run_logs(
    spark: SparkSession, input_folder: str, state_folder: str, every: str | None = None
) -> DataFrame:
    """Update per-user totals from incoming rating log files."""
    folders.require_disjoint_paths(spark, input_folder, state_folder)
    return _follow(
        LogUserTotalsJob(spark, state_folder),
        read_text_stream(spark, input_folder),
        every,
    )


def run_ratings(
    spark: SparkSession,
    keep: Literal["histogram", "weeks", "sittings"],
    input_folder: str,
    state_folder: str,
    every: str | None = None,
) -> DataFrame:
    """Update the rating histogram, weekly movie statistics or user sessions, as set by ``keep``."""
    folders.require_disjoint_paths(spark, input_folder, state_folder)
    job = _RATING_JOBS[keep](spark, folders.join(state_folder, keep))
    return _follow(
        job, read_parquet_stream(spark, input_folder, SCHEMAS["ratings"]), every
    )


def run_sum(
    spark: SparkSession,
    input_folder: str,
    left: str,
    right: str,
    state_folder: str,
    every: str | None = None,
) -> DataFrame:
    """Update the sum of two named matrices from incoming cell writes."""
    folders.require_disjoint_paths(spark, input_folder, state_folder)
    job = MatrixSumJob(spark, state_folder, left, right)
    return _follow(
        job, read_parquet_stream(spark, input_folder, SCHEMAS["matrix_cells"]), every
    )


def run_degrees(
    spark: SparkSession,
    edges_path: str,
    input_folder: str,
    state_folder: str,
    every: str | None = None,
) -> DataFrame:
    """Update a graph's vertex degrees from incoming edge additions and removals."""
    folders.require_disjoint_paths(spark, edges_path, input_folder, state_folder)
    job = VertexDegreesJob(spark, state_folder)
    job.tables.initialize(Graph(read_table(spark, edges_path, "graph_edges")))
    return _follow(
        job, read_parquet_stream(spark, input_folder, SCHEMAS["edge_updates"]), every
    )


def run_groups(
    spark: SparkSession,
    edges_path: str,
    input_folder: str,
    state_folder: str,
    vertices_path: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update connected component sizes from incoming edge additions. Removals are ignored."""
    folders.require_disjoint_paths(spark, edges_path, input_folder, state_folder)
    vertices = (
        read_table(spark, vertices_path, "graph_vertices") if vertices_path else None
    )
    job = ConnectedComponentsJob(spark, state_folder)
    job.tables.initialize(Graph(read_table(spark, edges_path, "graph_edges"), vertices))
    return _follow(
        job, read_parquet_stream(spark, input_folder, SCHEMAS["edge_updates"]), every
    )


def _follow(job: StreamJob, stream_df: DataFrame, every: str | None) -> DataFrame:
    job.start(stream_df, every).awaitTermination()
    return job.result()
