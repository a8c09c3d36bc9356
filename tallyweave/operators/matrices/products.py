"""Matrix products."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.tiles import DEFAULT_TILE_SHAPE, TILE_KEY, TileShape
from tallyweave.operators import kernels
from tallyweave.operators.matrices.cells import drop_zeros
from tallyweave.operators.matrices.tiles import repartition_by_tile, prepare_join_side
from tallyweave.plans.branches import map_concurrently
from tallyweave.plans.scratch import materialize, save
from tallyweave.plans.sizing import compute_task_count
from tallyweave.plans.skew import SpreadRows, grid_join, lookup_join
from tallyweave.sources.tables import TILE_SCHEMA

# Rows with more cells than this are split into strips to distribute their products across tasks.
CELLS_PER_STRIP = 4096

# Approximate cost of one multiplication in NumPy, relative to processing one row in Spark.
_PRODUCT_COST = 0.05


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two sparse matrices. Terms that cancel out produce an explicit zero."""
    operands = [
        drop_zeros(left).select("i", F.col("j").alias("k"), F.col("v").alias("a")),
        drop_zeros(right).select(F.col("i").alias("k"), "j", F.col("v").alias("b")),
    ]
    terms = grid_join(*map_concurrently(left.sparkSession, materialize, operands), "k")
    return terms.groupBy("i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("v"))


def multiply_vector(matrix: DataFrame | SpreadRows, vector: DataFrame) -> DataFrame:
    """Multiply a matrix by an ``(i, v)`` vector, returning one entry per non-empty matrix row."""
    terms = lookup_join(matrix, vector.select("i", "v").toDF("j", "x"), "j", how="left")
    return terms.groupBy("i").agg(
        F.zeroifnull(F.sum(F.col("v") * F.col("x"))).alias("v")
    )


def multiply_blocks(
    left: DataFrame,
    right: DataFrame,
    left_shape: TileShape = DEFAULT_TILE_SHAPE,
    right_shape: TileShape = DEFAULT_TILE_SHAPE,
) -> DataFrame:
    """Multiply two block matrices.

    Tiles are joined on their inner index and multiplied with BLAS. Each task pre-aggregates its
    products by output tile before the shuffle.
    """
    if left_shape.cols != right_shape.rows:
        raise ValueError(
            f"cannot multiply tiles of {left_shape} by tiles of {right_shape}"
        )
    pairs = grid_join(
        prepare_join_side(left, "left").withColumnRenamed("block_col", "k"),
        prepare_join_side(right, "right").withColumnRenamed("block_row", "k"),
        "k",
        pair_cost=left_shape.size,
    )
    kernel = partial(
        kernels.multiply_tiles, rows=left_shape.rows, cols=right_shape.cols
    )
    partial_sums = pairs.sortWithinPartitions(*TILE_KEY).mapInArrow(kernel, TILE_SCHEMA)
    repartitioned = repartition_by_tile(partial_sums).sortWithinPartitions(*TILE_KEY)
    return repartitioned.mapInArrow(kernels.sum_tiles, TILE_SCHEMA)


def compute_gram_matrix(
    cells: DataFrame, cells_per_strip: int = CELLS_PER_STRIP
) -> DataFrame:
    """Compute the inner products ``(j1, j2, v)`` of a matrix's columns, for ``j1 <= j2``.

    Each task sums the outer products of its rows in memory and emits only the partial sums, so the
    shuffle size scales with the result rather than the number of terms. Zeros may be omitted.
    ``cells`` is scanned more than once.
    """
    row_length = F.col("count")
    row_lengths = save(
        cells.groupBy("i").count(),
        longest=F.zeroifnull(F.max(row_length)),
        n_terms=F.zeroifnull(F.sum(row_length.cast("double") * row_length)),
    )
    n_partitions = compute_task_count(
        cells.sparkSession, row_lengths.metrics["n_terms"] * _PRODUCT_COST
    )
    if row_lengths.metrics["longest"] <= cells_per_strip:
        pairs = _pair_whole_rows(cells, n_partitions)
    else:
        long_rows = row_lengths.rows.filter(row_length > cells_per_strip)
        pairs = _pair_whole_rows(
            lookup_join(cells, long_rows, "i", how="left_anti"), n_partitions
        ).unionByName(
            _pair_row_strips(lookup_join(cells, long_rows, "i"), cells_per_strip)
        )
    partial_sums = pairs.mapInArrow(
        kernels.sum_outer_products, "j1 long, j2 long, v double"
    )
    return partial_sums.groupBy("j1", "j2").agg(F.sum("v").alias("v"))


def _pair_whole_rows(cells: DataFrame, n_partitions: int) -> DataFrame:
    """Collect each row's cells into identical ``left`` and ``right`` arrays."""
    rows = (
        cells.repartition(n_partitions, "i")
        .groupBy("i")
        .agg(_collect_cells().alias("left"))
    )
    return rows.withColumn("right", F.col("left"))


def _pair_row_strips(cells: DataFrame, cells_per_strip: int) -> DataFrame:
    """Split long rows into strips and self-join them, giving one pair per outer product block.

    ``cells`` must have a ``count`` column with the number of cells in each row.
    """
    strip = F.pmod(F.xxhash64("j"), F.ceil(F.col("count") / cells_per_strip)).alias(
        "strip"
    )
    strips = materialize(
        cells.groupBy("i", strip).agg(_collect_cells().alias("left")).drop("strip")
    )
    block_cost = cells_per_strip**2 * _PRODUCT_COST
    return grid_join(strips, strips.toDF("i", "right"), "i", pair_cost=block_cost)


def _collect_cells() -> Column:
    return F.collect_list(F.struct("j", "v"))
