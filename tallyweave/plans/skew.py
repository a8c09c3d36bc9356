"""Joins that stay balanced when the join key is skewed.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, and it measures skew by input bytes rather than output rows. These joins detect hot keys
first and salt only those, each in proportion to its share of the work. Salts are row hashes, so
partitioning is deterministic across task retries.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.plans.scratch import observe, owned_by, save
from tallyweave.plans.sizing import (
    broadcast_if_small,
    compute_task_count_for_memory,
    is_small,
    get_rows_per_task,
    get_shuffle_partitions,
    compute_task_count,
)

# A key is hot if it exceeds this fraction of the per-task workload. There are therefore fewer
# than four hot keys per task regardless of data size, so the list can be broadcast.
_HOT_KEY_SHARE = 0.25

# Salt buckets are hash partitioned, so several small ones balance better than one large one.
_SALTS_PER_TASK = 8

# Expected number of rows in the hot key detection sample for a key that exactly fills one task.
_SAMPLED_ROWS_PER_TASK = 200


@dataclass(frozen=True)
class _SaltCounts:
    """The number of salts per hot key ``_hash``, for one or more salt columns."""

    key_hash: Column
    counts: DataFrame

    def draw(self, rows: DataFrame, **salts: Column) -> DataFrame:
        """Add salt columns, each computed from the count of the same name (1 for non-hot keys)."""
        with_counts = rows.select("*", self.key_hash).join(
            F.broadcast(self.counts), "_hash", "left"
        )
        salt_cols = (salt.alias(name) for name, salt in salts.items())
        return with_counts.fillna(1, list(salts)).select(*rows.columns, *salt_cols)


@dataclass(frozen=True)
class HotKeys:
    """The join key values, if any, that are too frequent for a single task."""

    key: Sequence[str]
    salts: _SaltCounts | None = None
    own_salt: Column | None = None

    @classmethod
    def of(cls, rows: DataFrame, *key: str, weight: Column | None = None) -> "HotKeys":
        """Detect hot keys in ``rows``. This scans the input, so it should be cheap to compute.

        Unweighted rows are sampled. If ``weight`` gives a per-row cost, all rows are aggregated,
        because a sample could miss rare expensive rows.
        """
        if is_small(rows):
            return cls(key)
        key_hash = _key_hash(rows, key)
        rows_to_count = rows
        if weight is None:
            fraction = min(
                1.0, _SAMPLED_ROWS_PER_TASK / get_rows_per_task(rows.sparkSession)
            )
            rows_to_count = rows.select(*key).sample(fraction, seed=0)
            weight = F.lit(1 / fraction)
        hot_keys, _ = _find_hot_keys(
            rows_to_count.groupBy(key_hash).agg(F.sum(weight).alias("work"))
        )
        if hot_keys is None:
            return cls(key)
        salt_counts = hot_keys.select("_hash", F.col("n_salts").alias("_salt"))
        return cls(
            key,
            _SaltCounts(key_hash, salt_counts),
            _assign_salt("_salt", rows.drop("_salt")),
        )

    @property
    def salted_key(self) -> list[str]:
        return [*self.key, "_salt"] if self.salts else [*self.key]

    def scatter(self, rows: DataFrame) -> "SpreadRows":
        """Salt each hot key's rows by hashing the columns of the DataFrame used for detection."""
        return SpreadRows(
            self.salts.draw(rows, _salt=self.own_salt) if self.salts else rows, self
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot key's rows across all of its salts."""
        return (
            self.salts.draw(rows, _salt=_explode_salts("_salt")) if self.salts else rows
        )


@dataclass(frozen=True)
class SpreadRows:
    """The many side of a many-to-one join, with its hot keys salted."""

    rows: DataFrame
    hot: HotKeys

    def join(
        self, lookup: DataFrame, how: str = "inner", n_rows: float = math.inf
    ) -> DataFrame:
        """Join a lookup table with few rows per key, broadcasting it if ``n_rows`` is small enough.

        ``how`` can be inner or any left join type. A right join may also emit unmatched copies of a
        hot key's ``lookup`` row, so use it only when such duplicates are harmless.
        """
        lookup = broadcast_if_small(self.hot.replicate(lookup), n_rows)
        return self.rows.join(lookup, self.hot.salted_key, how).drop("_salt")


def lookup_join(
    rows: DataFrame | SpreadRows,
    lookup: DataFrame,
    *key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one join that handles skewed keys in ``rows``.

    A small ``lookup`` is broadcast. Otherwise hot keys are salted, which distributes distinct rows
    but not exact duplicates. If given, ``like`` is scanned for hot keys instead of ``rows``. It
    should be cheaper to scan and have the same keys and a subset of the columns.
    """
    if isinstance(rows, SpreadRows):
        return rows.join(lookup, how)
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), list(key), how)
    return (
        HotKeys.of(rows if like is None else like, *key).scatter(rows).join(lookup, how)
    )


def lookup_join_each(
    rows: DataFrame, how: str = "inner", **lookups_by_key: DataFrame
) -> DataFrame:
    """Join multiple lookup tables, using each keyword name as the join key."""
    joined = rows
    for key, lookup in lookups_by_key.items():
        joined = lookup_join(joined, lookup, key, how=how, like=rows)
    return joined


@contextmanager
def pinned(
    rows: DataFrame, *key: str, weight: Column | None = None
) -> Iterator[SpreadRows]:
    """Partition and sort ``rows`` once for repeated joins on ``key``.

    The partitioned rows are cached and backed by a scratch table, so Spark can recompute them after
    executor loss. Save results inside the block, because the cache and the table are both removed
    on exit. ``weight`` is the per-row cost, measured in row equivalents.
    """
    spark = rows.sparkSession
    with ExitStack() as cleanup:
        with owned_by(cleanup):
            saved = save(
                rows,
                work=F.count("*") if weight is None else F.zeroifnull(F.sum(weight)),
            )
            is_large = saved.metrics["work"] > get_rows_per_task(spark)
            hot_keys = (
                HotKeys.of(saved.rows, *key, weight=weight)
                if is_large
                else HotKeys(key)
            )
        salted = hot_keys.scatter(saved.rows).rows
        if is_large:
            partitioned = salted.repartition(
                get_shuffle_partitions(spark), *hot_keys.salted_key
            )
            salted = partitioned.sortWithinPartitions(*hot_keys.salted_key).persist()
            cleanup.callback(salted.unpersist)
            # Populate the cache eagerly, or all iterations in a query would do so concurrently.
            salted.count()
        yield SpreadRows(salted, hot_keys)


def grid_join(
    left: DataFrame, right: DataFrame, key: str, pair_cost: float = 1
) -> DataFrame:
    """Perform a many-to-many inner join that distributes each hot key's output across tasks.

    Hot keys are salted on both sides, and each pair of salts is joined in its own grid cell
    (a fragment-and-replicate join). ``pair_cost`` is the cost of one output row, measured in row
    equivalents. Both inputs are scanned twice.
    """
    n_left = F.col("n_left").cast("double")
    n_right = F.col("n_right")
    n_cells = F.col("n_salts")
    key_hash = _key_hash(left, [key])
    hot_keys, n_tasks = _find_hot_keys(
        left.groupBy(key_hash)
        .agg(F.count("*").alias("n_left"))
        .join(right.groupBy(key_hash).agg(F.count("*").alias("n_right")), "_hash")
        .withColumn("work", n_left * n_right * pair_cost)
    )
    join_keys = [key]
    if hot_keys is not None:
        # Square cells minimize row replication.
        height = F.least(F.ceil(F.sqrt(n_cells * n_left / n_right)), n_cells)
        grid_shapes = hot_keys.select(
            "_hash", height.alias("_row"), F.ceil(n_cells / height).alias("_col")
        )
        salt_counts = _SaltCounts(key_hash, grid_shapes)
        left = salt_counts.draw(
            left, _row=_assign_salt("_row", left), _col=_explode_salts("_col")
        )
        right = salt_counts.draw(
            right, _row=_explode_salts("_row"), _col=_assign_salt("_col", right)
        )
        join_keys += ["_row", "_col"]
    # An explicit partition count stops AQE from coalescing small inputs that have a high fan-out.
    if n_tasks > 1:
        left = left.repartition(n_tasks, *join_keys)
        right = right.repartition(n_tasks, *join_keys)
    return left.join(right, join_keys).drop("_row", "_col")


def drop_singleton_keys(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Drop rows whose ``key`` occurs only once. The input, of size ``n_rows``, is scanned twice."""
    hot_keys = HotKeys.of(rows, key)
    salted = rows
    is_shared = F.count("*").over(Window.partitionBy(*hot_keys.salted_key)) > 1
    if hot_keys.salts:
        # Hot key salts start at 1, so a row is kept even if it is the only one with its salt.
        salt = F.when(F.col("_salt") > 1, hot_keys.own_salt + 1).otherwise(0)
        salted = hot_keys.salts.draw(rows, _salt=salt)
        is_shared = is_shared | (F.col("_salt") > 0)
    n_tasks = compute_task_count_for_memory(rows.sparkSession, n_rows, work=n_rows)
    flagged = salted.repartition(n_tasks, *hot_keys.salted_key).withColumn(
        "_is_shared", is_shared
    )
    return flagged.filter("_is_shared").select(*rows.columns)


def _find_hot_keys(work_by_key: DataFrame) -> tuple[DataFrame | None, int]:
    """Return the hot keys with their ``n_salts`` (or None), and the task count for all ``work``."""
    spark = work_by_key.sparkSession
    work = F.col("work")
    work_by_key, observation = observe(work_by_key, total=F.sum(work))
    candidates = save(
        work_by_key.filter(work > get_rows_per_task(spark)),
        greatest=F.zeroifnull(F.max(work)),
    )
    total_work = observation.get.get("total") or 0
    n_tasks = compute_task_count(spark, total_work)
    work_per_task = total_work / n_tasks
    if candidates.metrics["greatest"] <= _HOT_KEY_SHARE * work_per_task:
        return None, n_tasks
    hot_keys = candidates.rows.filter(work > _HOT_KEY_SHARE * work_per_task)
    return (
        hot_keys.withColumn("n_salts", F.ceil(work / work_per_task * _SALTS_PER_TASK)),
        n_tasks,
    )


def _key_hash(rows: DataFrame, key: Sequence[str]) -> Column:
    """Hash the key after casting to its types in ``rows``, as the other join side may differ."""
    return F.xxhash64(*(F.col(c).try_cast(rows.schema[c].dataType) for c in key)).alias(
        "_hash"
    )


def _assign_salt(count_col: str, rows: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*rows.columns), count_col)


def _explode_salts(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
