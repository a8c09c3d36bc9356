"""Ranking, running totals and deduplication that never route a table or hot group to one task."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.plans.scratch import materialize, save
from tallyweave.plans.skew import lookup_join

SortOrder = Sequence[Column | str]


def sort_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Sort ascending by ``key``. Output files preserve this order when read in filename order."""
    return rows.orderBy(*key)


def preview(rows: DataFrame, *key: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows in key order."""
    return sort_by_key(rows, *key).limit(n)


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, using map-side aggregation."""
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    value_cols = [name for name in rows.columns if name not in key]
    if len(order) == 1:
        # Plain columns allow a hash aggregate, whereas a struct would force a sort aggregate.
        latest = rows.groupBy(*key).agg(
            *(F.max_by(name, sort_key).alias(name) for name in value_cols)
        )
    else:
        packed = rows.groupBy(*key).agg(
            F.max_by(F.struct(*value_cols), sort_key).alias("_winner")
        )
        latest = packed.select(*key, "_winner.*")
    return latest.select(*rows.columns)


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies rank limits of up to 1,000 on the map side, so each task shuffles at most
    ``k`` rows of a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def add_row_numbers(rows: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add contiguous 0-based row numbers following ``order``, which must have no ties.

    The result is a plain scan, so downstream joins can use its actual size to choose a broadcast.
    """
    partitioned = rows.orderBy(*order).withColumn("_slice", F.spark_partition_id())
    saved, offsets = _compute_run_offsets(partitioned, ["_slice"])
    offset_map = dict(offsets.collect())
    offset_array = np.array(
        [offset_map.get(n, 0) for n in range(max(offset_map, default=0) + 1)], np.int64
    )
    row_number = F.col("_seq") + F.lit(offset_array)[F.col("_slice")]
    return saved.select(*rows.columns, row_number.alias(output_col))


def add_row_numbers_by_run(
    rows: DataFrame, run_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 0-based row numbers in input order, without sorting the rows.

    A run is a sequence of rows that one task reads in order, such as a file split. ``run_cols``
    identify and order the runs. Only one row per run is sorted, and nothing is collected.
    """
    saved, offsets = _compute_run_offsets(rows, run_cols)
    run_id = F.xxhash64(*run_cols).alias("_run")
    offsets_by_run = materialize(offsets.select(run_id, "_shift"))
    with_offsets = lookup_join(saved.select("*", run_id), offsets_by_run, "_run")
    return with_offsets.select(
        *rows.columns, (F.col("_seq") + F.col("_shift")).alias(output_col)
    )


def _compute_run_offsets(
    rows: DataFrame, run_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows saved with a per-run counter ``_seq``, and each run's offset ``_shift``."""
    saved = materialize(rows.withColumn("_seq", F.monotonically_increasing_id()))
    runs = saved.groupBy(*run_cols).agg(
        F.max("_seq").alias("_last"), F.count("*").alias("_n_rows")
    )
    running_count = F.sum("_n_rows").over(
        Window.partitionBy(F.lit(0)).orderBy(*run_cols)
    )
    return saved, runs.select(
        *run_cols, (running_count - 1 - F.col("_last")).alias("_shift")
    )


def add_running_sums(
    rows: DataFrame, group: Sequence[str], order: SortOrder, **values: Column
) -> DataFrame:
    """Add a per-group running sum of each of ``values``, including the current row."""
    return _add_running_aggregate(rows, group, order, values, F.sum, _null_safe_add)


def add_running_max(
    rows: DataFrame, group: Sequence[str], order: SortOrder, **values: Column
) -> DataFrame:
    """Add a per-group running maximum of each of ``values``, including the current row."""
    return _add_running_aggregate(rows, group, order, values, F.max, F.greatest)


def _add_running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    values: dict[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a two-level cumulative window. Requires non-null group keys and no ties in ``order``.

    Range partitioning splits the rows evenly, even within a hot group. Each partition computes a
    local window and combines it with the group's aggregate from the preceding partitions.
    """
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    saved = save(partitioned, last_slice=F.zeroifnull(F.max("_slice")))
    saved_rows = saved.rows
    n_partitions = saved.metrics["last_slice"] + 1
    local_key = [*group, "_slice"]
    carry_cols = {name: f"_before_{name}" for name in values}

    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only groups that cross a partition boundary carry over, so there is at most one per partition.
    carryovers = (
        saved_rows.groupBy(*local_key)
        .agg(
            *(
                aggregate(value).alias(carry_cols[name])
                for name, value in values.items()
            )
        )
        .withColumns(
            {c: aggregate(F.col(c)).over(preceding_window) for c in carry_cols.values()}
        )
        .dropna(how="all", subset=list(carry_cols.values()))
    )
    local_window = (
        Window.partitionBy(*local_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = saved_rows.repartitionById(n_partitions, "_slice")
    return repartitioned.join(F.broadcast(carryovers), local_key, "left").select(
        *rows.columns,
        *(
            combine(F.col(carry_cols[name]), aggregate(value).over(local_window)).alias(
                name
            )
            for name, value in values.items()
        ),
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, right, left)
