"""Task and partition sizing heuristics."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK_SETTING = "spark.tallyweave.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Maximum number of rows a task should hold in a hash table or sort buffer.
HELD_ROWS_PER_TASK = 1_000_000

# Low-end estimate of the on-disk size of a row.
_BYTES_PER_ROW = 4


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key or table is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the task count for ``n_rows``, capped at the number of shuffle partitions."""
    return max(
        1,
        min(
            math.ceil(n_rows / get_rows_per_task(spark)), get_shuffle_partitions(spark)
        ),
    )


def compute_task_count_for_memory(
    spark: SparkSession, n_held: float, work: float
) -> int:
    """Return the task count for ``work``, increased if needed to fit ``n_held`` rows in memory.

    The result may exceed the number of shuffle partitions.
    """
    return max(compute_task_count(spark, work), math.ceil(n_held / HELD_ROWS_PER_TASK))


def broadcast_if_small(rows: DataFrame, n_rows: float) -> DataFrame:
    """Add a broadcast hint if the known row count fits in one task. Assumes narrow rows."""
    return F.broadcast(rows) if n_rows <= get_rows_per_task(rows.sparkSession) else rows


def repartition_by_work(rows: DataFrame, work: float, *key: str) -> DataFrame:
    """Repartition by ``key`` into enough tasks for ``work``, measured in row equivalents.

    Spark sizes tasks by input bytes, so it allocates too few for rows that are about to fan out.
    """
    n_tasks = compute_task_count(rows.sparkSession, work)
    return rows.repartition(n_tasks, *key) if n_tasks > 1 else rows


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job.

    Use it only to choose between equivalent plans. It must never affect results.
    """
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits in one task, based on the optimizer's size estimate."""
    return (
        estimate_size_in_bytes(rows)
        <= get_rows_per_task(rows.sparkSession) * _BYTES_PER_ROW
    )
