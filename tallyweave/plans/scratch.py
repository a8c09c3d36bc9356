"""Intermediate tables in the cluster's shared folder.

Writing a result as Parquet and reading it back truncates its lineage, protects it from executor
loss, and gives the optimizer accurate size statistics for choosing a join strategy.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyweave import folders

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# Tasks read whole row groups. Without a limit, a single row group could hold millions of small rows.
_WRITE_OPTIONS = {"parquet.block.row.count.limit": "250000"}

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return folders.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is deleted when the current scope exits."""
    folder = new_shared_path(spark, prefix)
    if cleanup := _current_scope.get():
        cleanup.callback(folders.remove, spark, folder)
    return folder


@dataclass(frozen=True)
class Saved:
    """A table written by :func:`save` and the metrics observed during the write."""

    rows: DataFrame
    metrics: dict[str, Any]
    _folder: str

    def discard(self) -> None:
        """Delete the table. DataFrames derived from ``rows`` can no longer be evaluated."""
        folders.remove(self.rows.sparkSession, self._folder)

    def together_with(self, *others: "Saved") -> DataFrame:
        """Read this table and ``others`` in a single scan, using this table's schema."""
        reader = self.rows.sparkSession.read.schema(self.rows.schema)
        return reader.parquet(*(table._folder for table in (self, *others)))


def save(rows: DataFrame, folder_per: str | None = None, **metrics: Column) -> Saved:
    """Write ``rows`` to a new scratch table, partitioned by ``folder_per`` if given.

    ``metrics`` are aggregates computed during the write, without an extra pass over the data.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "scratch")
    observed, observation = observe(rows, **metrics) if metrics else (rows, None)
    observed.write.options(**_WRITE_OPTIONS).parquet(folder, partitionBy=folder_per)
    reloaded = spark.read.schema(rows.schema).parquet(folder)
    return Saved(reloaded, observation.get if observation else {}, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new scratch table and read them back."""
    return save(rows).rows


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named metrics that are computed by the next action on the returned DataFrame."""
    observation = Observation()
    named_metrics = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *named_metrics), observation


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables and folders created inside the block when it exits."""
    with ExitStack() as cleanup, owned_by(cleanup):
        yield


@contextmanager
def owned_by(cleanup: ExitStack) -> Iterator[None]:
    """Register scratch tables saved inside the block for deletion when ``cleanup`` closes."""
    token = _current_scope.set(cleanup)
    try:
        yield
    finally:
        _current_scope.reset(token)
