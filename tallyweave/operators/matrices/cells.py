"""Sparse matrices in coordinate (COO) format: one ``(i, j, v)`` row per cell, 0 if missing."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.numbers import div, is_finite
from tallyweave.functions.tiles import DEFAULT_TILE_SHAPE, TILE_KEY, TileShape
from tallyweave.plans.ordering import get_latest_per_key, add_row_numbers
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join

TileJoinType = Literal["outer", "inner"]


def filter_valid_writes(writes: DataFrame) -> DataFrame:
    """Return the cell writes that have non-negative indices and a finite value."""
    return writes.filter((F.col("i") >= 0) & (F.col("j") >= 0) & is_finite(F.col("v")))


def deduplicate_cells(
    cells: DataFrame, order_by: str = "v", per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cell, keeping the value with the greatest ``order_by``."""
    return get_latest_per_key(cells, [*per, "i", "j"], [order_by]).select(
        *per, "i", "j", "v"
    )


def get_current_matrices(writes: DataFrame) -> DataFrame:
    """Return the latest valid value of each cell for every matrix in a write log."""
    return deduplicate_cells(
        filter_valid_writes(writes), "write_id", per=["matrix_name"]
    )


def get_current_matrix(writes: DataFrame, name: str) -> DataFrame:
    """Return the latest valid value of each cell for one matrix in a write log."""
    return deduplicate_cells(
        filter_valid_writes(select_matrix(writes, name)), "write_id"
    )


def select_matrix(rows: DataFrame, name: str) -> DataFrame:
    """Filter to the given ``matrix_name`` and drop that column."""
    return rows.filter(F.col("matrix_name") == name).drop("matrix_name")


def drop_zeros(cells: DataFrame) -> DataFrame:
    """Drop explicit zeros."""
    return cells.filter(F.col("v") != 0)


def get_column_vector(cells: DataFrame, j: int = 0) -> DataFrame:
    """Return column ``j`` of a matrix as an ``(i, v)`` vector."""
    return cells.filter(F.col("j") == j).select("i", "v")


def add_block_coordinates(
    cells: DataFrame, shape: TileShape = DEFAULT_TILE_SHAPE
) -> DataFrame:
    """Add each cell's tile and its offsets within it. A negative index fails the job."""
    i, j = _validate_index("i"), _validate_index("j")
    return cells.withColumns(
        {
            "block_row": div(i, shape.rows),
            "block_col": div(j, shape.cols),
            "row_offset": (i % shape.rows).cast("int"),
            "col_offset": (j % shape.cols).cast("int"),
        }
    )


def union_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union the cells or tiles of two matrices, flagging each row's source with ``is_left``."""
    return left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )


def align_cells(left: DataFrame, right: DataFrame, order_by: str = "v") -> DataFrame:
    """Return ``(i, j, left, right)`` for every cell of either matrix, with null for a missing side.

    Duplicate cells within a matrix take the value with the greatest ``order_by``. Duplicates are
    aggregated map-side before the single shuffle. A negative index fails the job.
    """
    columns = [
        _validate_index("i"),
        _validate_index("j"),
        "v",
        F.col(order_by).alias("rank"),
    ]
    is_left, rank = F.col("is_left"), F.col("rank")
    rank_by_side = {"left": F.when(is_left, rank), "right": F.when(~is_left, rank)}
    return (
        union_matrices(left.select(*columns), right.select(*columns))
        .groupBy("i", "j")
        .agg(
            *(
                F.max_by("v", side_rank).alias(side)
                for side, side_rank in rank_by_side.items()
            )
        )
    )


def matrix_add(
    left: DataFrame,
    right: DataFrame,
    how: TileJoinType = "outer",
    shape: TileShape = DEFAULT_TILE_SHAPE,
    order_by: str = "v",
) -> DataFrame:
    """Add two matrices aligned by :func:`align_cells`, keeping explicit zeros and zero sums.

    ``outer`` returns the full sum. ``inner`` keeps only the tiles in which both matrices have a
    cell, though not necessarily the same one.
    """
    aligned = align_cells(left, right, order_by)
    if how == "inner":
        tile_window = Window.partitionBy(*TILE_KEY)
        in_both = (
            F.least(
                F.count("left").over(tile_window), F.count("right").over(tile_window)
            )
            > 0
        )
        aligned = (
            add_block_coordinates(aligned, shape)
            .withColumn("kept", in_both)
            .filter("kept")
        )
    elif how != "outer":
        raise ValueError(f"how must be 'outer' or 'inner', not {how!r}")
    return aligned.select(
        "i", "j", (F.zeroifnull("left") + F.zeroifnull("right")).alias("v")
    )


def normalize_rows(cells: DataFrame) -> DataFrame:
    """Drop explicit zeros and scale each row to unit L1 norm."""
    cells = materialize(drop_zeros(cells))
    row_norms = cells.groupBy("i").agg(F.sum(F.abs("v")).alias("weight"))
    return lookup_join(cells, row_norms, "i").select(
        "i", "j", (F.col("v") / F.col("weight")).alias("v")
    )


def add_row_major_positions(cells: DataFrame) -> DataFrame:
    """Add each cell's row-major position (``entry_no``) and its row's offset (``row_start``)."""
    entries = add_row_numbers(cells, ["i", "j"], "entry_no")
    row_starts = entries.groupBy("i").agg(F.min("entry_no").alias("row_start"))
    return lookup_join(entries, row_starts, "i")


def _validate_index(name: str) -> Column:
    error = F.raise_error(
        F.format_string("cell (%d, %d) has a negative index", "i", "j")
    )
    return F.when(F.col(name) < 0, error).otherwise(F.col(name)).alias(name)
