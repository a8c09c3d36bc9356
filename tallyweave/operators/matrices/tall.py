"""Least squares and singular vectors of tall-and-skinny matrices.

Both use a distributed QR decomposition (TSQR; Demmel, Grigori, Hoemmen and Langou, 2012).
It reduces any number of rows to a small triangular R factor in one pass, without squaring the
condition number as the normal equations would.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.tiles import densify
from tallyweave.operators import kernels
from tallyweave.plans.frames import create_local_dataframe
from tallyweave.plans.sizing import get_shuffle_partitions

# At this width an R factor takes 8 MB.
MAX_COLUMNS = 1024

# Singular values below this fraction of the largest count as rounding error, regardless of width.
RANK_TOLERANCE = 1e-11

_TRIANGLES_PER_MERGE = 16


def collect_columns_if_narrow(cells: DataFrame) -> list[int] | None:
    """Return the sorted column indices, or ``None`` if there are more than ``MAX_COLUMNS``."""
    distinct_columns = cells.select("j").distinct().take(MAX_COLUMNS + 1)
    return (
        sorted(row.j for row in distinct_columns)
        if len(distinct_columns) <= MAX_COLUMNS
        else None
    )


def fit_ridge_weights(
    cells: DataFrame, columns: list[int], labels: DataFrame, penalty: float
) -> list[float]:
    """Return the intercept followed by the column weights, or ``[]`` if there are no labels."""

    def make_entry(pos: int, value: Column) -> Column:
        return F.array(F.struct(F.lit(pos).alias("pos"), value.alias("v")))

    width = len(columns) + 1
    entries = F.concat(
        make_entry(0, F.lit(1.0)),
        F.coalesce("entries", F.array()),
        make_entry(width, F.col("v")),
    )
    rows = labels.join(_to_sparse_rows(cells, columns, first_pos=1), "i", "left")
    r_factor = compute_r_factor(
        _to_dense_rows(rows.select(entries.alias("entries")), width + 1), width + 1
    )
    if not len(r_factor):
        return []

    # Add one L2 penalty row per column to shrink its weight toward 0.
    penalty_rows = np.sqrt(penalty) * np.eye(width + 1)[1:width]
    system = np.linalg.qr(np.vstack([r_factor, penalty_rows]), mode="r")[:width]
    return np.linalg.solve(system[:, :width], system[:, width]).tolist()


def compute_singular_vectors(cells: DataFrame, columns: list[int], k: int) -> DataFrame:
    """Compute the top ``k`` right singular vectors. Their signs are arbitrary."""
    loadings = []
    if columns:
        _, values, vectors = np.linalg.svd(
            compute_r_factor_of_columns(cells, columns), full_matrices=False
        )
        for n in range(min(k, rank(values))):
            loadings += [
                (n + 1, j, values[n], loading)
                for j, loading in zip(columns, vectors[n])
            ]
    schema = "component int, j long, singular_value double, loading double"
    return create_local_dataframe(cells.sparkSession, loadings, schema)


def rank(singular_values: np.ndarray) -> int:
    """Return the numerical rank, given singular values in descending order."""
    return int(np.count_nonzero(singular_values > singular_values[0] * RANK_TOLERANCE))


def compute_r_factor_of_columns(cells: DataFrame, columns: list[int]) -> np.ndarray:
    """Compute the R factor of the QR decomposition of the given matrix columns."""
    if not columns:
        return np.empty((0, 0))
    return compute_r_factor(
        _to_dense_rows(_to_sparse_rows(cells, columns), len(columns)), len(columns)
    )


def compute_r_factor(rows: DataFrame, width: int) -> np.ndarray:
    """Compute the R factor of dense ``row_values`` by tree reduction of per-partition factors."""
    kernel = partial(kernels.triangularize, width=width)
    schema = "row_values array<double>"
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    r_factors = rows.coalesce(n_partitions).mapInArrow(kernel, schema)
    while n_partitions > _TRIANGLES_PER_MERGE:
        n_partitions //= _TRIANGLES_PER_MERGE
        # A retried task may produce a different but equivalent R factor, so all rows of a factor
        # must be shuffled to the same partition.
        repartitioned = r_factors.withColumn(
            "origin", F.spark_partition_id()
        ).repartition(n_partitions, "origin")
        r_factors = repartitioned.mapInArrow(kernel, schema)
    stacked = r_factors.toArrow()["row_values"].combine_chunks().flatten().to_numpy()
    return np.linalg.qr(stacked.reshape(-1, width), mode="r")


def _to_sparse_rows(
    cells: DataFrame, columns: list[int], first_pos: int = 0
) -> DataFrame:
    """Collect each row into sorted ``(pos, v)`` ``entries``, indexed by position in ``columns``."""
    positions = create_local_dataframe(
        cells.sparkSession, enumerate(columns, first_pos), "pos int, j long"
    )
    return (
        cells.join(F.broadcast(positions), "j")
        .groupBy("i")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("entries"))
    )


def _to_dense_rows(rows: DataFrame, width: int) -> DataFrame:
    return rows.select(densify(F.col("entries"), width).alias("row_values"))
