"""Streaming file sources, and helpers for replaying stored tables as streams."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyweave.plans.stages import run_stage
from tallyweave.sources.archive import write_files
from tallyweave.sources.tables import stage_table
from tallyweave.sources.text import read_lines

REPLAY_BATCHES = 3

# The file source tracks processed files by path, so a completed copy must never be rewritten.
_COPIED_MARKER = "copied"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``folder`` or its subfolders."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``line_text`` rows from text files as they arrive in ``folder`` or its subfolders."""
    return _build_stream_reader(spark, files_per_batch).text(folder).toDF("line_text")


def replay_table(
    rows: DataFrame, folder: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Copy a table to ``folder`` once and stream the copy in micro-batches."""
    spark = rows.sparkSession

    def write_copy(target_folder: str) -> None:
        stage_table(
            rows,
            target_folder,
            {"maxRecordsPerFile": str(math.ceil(rows.count() / n_batches))},
        )

    run_stage(spark, folder, _COPIED_MARKER, write_copy)
    return read_parquet_stream(
        spark, folder, rows.schema, _compute_files_per_batch(spark, folder, n_batches)
    )


def replay_files(
    lines: DataFrame, folder: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Restore a line archive's files to ``folder`` once and stream them in micro-batches."""
    spark = lines.sparkSession
    run_stage(spark, folder, _COPIED_MARKER, partial(write_files, lines))
    return read_text_stream(
        spark, folder, _compute_files_per_batch(spark, folder, n_batches)
    )


def _compute_files_per_batch(spark: SparkSession, folder: str, n_batches: int) -> int:
    return math.ceil(len(read_lines(spark, folder).inputFiles()) / n_batches)


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
