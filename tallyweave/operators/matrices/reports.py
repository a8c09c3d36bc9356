"""Profiling reports on a matrix's shape, values and structure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.tiles import DEFAULT_TILE_SHAPE, TILE_KEY, TileShape
from tallyweave.operators.graphs.components import connected_components
from tallyweave.operators.graphs.graph import Graph
from tallyweave.operators.matrices.cells import (
    align_cells,
    add_block_coordinates,
    drop_zeros,
)
from tallyweave.plans.scratch import materialize

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def profile_matrices(
    matrices: DataFrame, shape: TileShape = DEFAULT_TILE_SHAPE
) -> DataFrame:
    """Compute shape, cell and tile counts, value range and Frobenius norm per ``matrix_name``."""
    value = F.col("v")
    return (
        add_block_coordinates(matrices, shape)
        .groupBy("matrix_name")
        .agg(
            F.try_add(F.max("i"), F.lit(1)).alias("n_rows"),
            F.try_add(F.max("j"), F.lit(1)).alias("n_cols"),
            F.count("*").alias("n_cells"),
            F.count_if(value != 0).alias("n_nonzero"),
            F.count_distinct(*TILE_KEY).alias("n_tiles"),
            F.min(value).alias("min_v"),
            F.max(value).alias("max_v"),
            F.sqrt(F.sum(value * value)).alias("frobenius"),
        )
    )


def approx_value_quantiles(
    matrices: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Approximate cell value percentiles per ``matrix_name``, within a relative ``rank_error``."""
    quantiles = F.percentile_approx(
        "v", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    quantile_rows = F.inline(F.arrays_zip(F.lit(list(percentiles)), "quantiles"))
    return (
        matrices.groupBy("matrix_name")
        .agg(quantiles.alias("quantiles"))
        .select("matrix_name", quantile_rows.alias("percent", "v"))
    )


def compare_tiles(
    left: DataFrame,
    right: DataFrame,
    shape: TileShape = DEFAULT_TILE_SHAPE,
    order_by: str = "v",
) -> DataFrame:
    """Compare two matrices tile by tile.

    Reports each matrix's cell count, the shared cell count, the maximum absolute difference, and
    whether the tile appears in only one matrix.
    """
    return (
        add_block_coordinates(align_cells(left, right, order_by), shape)
        .groupBy(*TILE_KEY)
        .agg(
            F.count("left").alias("m_cells"),
            F.count("right").alias("n_cells"),
            F.count_if(F.isnotnull("left") & F.isnotnull("right")).alias(
                "shared_cells"
            ),
            F.max(F.abs(F.zeroifnull("left") - F.zeroifnull("right"))).alias("max_gap"),
        )
        .withColumn("lost_by_inner", F.least("m_cells", "n_cells") == 0)
    )


def find_independent_blocks(cells: DataFrame) -> DataFrame:
    """Find the blocks of rows and columns connected by non-zero cells, and return their sizes."""
    # In the bipartite row-column graph, column j gets the negative vertex id ~j.
    edges = materialize(
        drop_zeros(cells).select("i", F.bitwise_not("j")).toDF("src", "dst")
    )
    row_sizes = edges.groupBy("src").count().toDF("vertex_id", "n_cells")
    is_row = F.col("vertex_id") >= 0
    return (
        connected_components(Graph(edges))
        .join(row_sizes, "vertex_id", "left")
        .groupBy("label")
        .agg(
            F.min(F.when(is_row, F.col("vertex_id"))).alias("first_row"),
            F.count_if(is_row).alias("n_rows"),
            F.count_if(~is_row).alias("n_cols"),
            F.sum("n_cells").alias("n_cells"),
        )
        .drop("label")
    )
