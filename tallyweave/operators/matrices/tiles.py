"""Block matrices as ``(block_row, block_col, tile_values)`` rows. A missing tile is all zeros."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.numbers import div
from tallyweave.functions.tiles import (
    DEFAULT_TILE_SHAPE,
    TILE_KEY,
    TileShape,
    add_arrays,
    densify,
    is_complete_tile,
    transpose_array,
)
from tallyweave.operators.matrices.cells import (
    TileJoinType,
    add_block_coordinates,
    drop_zeros,
)
from tallyweave.plans.sizing import get_shuffle_partitions


def get_valid_tiles(
    tiles: DataFrame, shape: TileShape = DEFAULT_TILE_SHAPE
) -> DataFrame:
    """Filter to complete tiles with finite values and deduplicate them."""
    key_columns = [name for name in tiles.columns if name != "tile_values"]
    return tiles.filter(is_complete_tile(F.col("tile_values"), shape)).dropDuplicates(
        key_columns
    )


def to_blocks(
    cells: DataFrame, shape: TileShape = DEFAULT_TILE_SHAPE, order_by: str = "v"
) -> DataFrame:
    """Group cells into dense tiles. A tile is emitted if it has any cell, even an explicit zero.

    Duplicate cells resolve to the value with the greatest ``order_by``. A negative index fails
    the job.
    """
    values = densify(F.col("entries"), shape.size)
    return to_sparse_tiles(cells, shape, order_by).select(
        *TILE_KEY, values.alias("tile_values")
    )


def to_sparse_tiles(
    cells: DataFrame, shape: TileShape, order_by: str, keep_order: bool = False
) -> DataFrame:
    """Group cells into sparse tiles, each with an ``entries`` array sorted by ``pos``.

    Duplicate cells resolve to the ``v`` with the greatest ``order_by``. The cells are shuffled
    once, by tile key. With ``keep_order``, the entries also include the ``order_by`` field.
    """
    pos = F.col("row_offset") * shape.cols + F.col("col_offset")
    indexed_cells = add_block_coordinates(cells, shape).withColumn("pos", pos)
    fields = ["v", order_by] if keep_order else ["v"]
    return (
        repartition_by_tile(indexed_cells)
        .groupBy(*TILE_KEY, "pos")
        .agg(*(F.max_by(name, order_by).alias(name) for name in fields))
        .groupBy(*TILE_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("pos", *fields))).alias("entries"))
    )


def repartition_by_tile(rows: DataFrame) -> DataFrame:
    """Repartition by tile key into the full number of shuffle partitions.

    The count is explicit because adaptive query execution coalesces partitions by compressed
    size, and a tile that compresses to a few bytes still has thousands of values to process.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *TILE_KEY)


def tile_entries(tiles: DataFrame) -> DataFrame:
    """Explode each tile into one ``(pos, v)`` row per value, keeping its other columns."""
    # With plain posexplode, Spark adds an empty-array filter that recomputes every tile.
    entries = F.posexplode_outer("tile_values").alias("pos", "v")
    return tiles.select("*", entries).drop("tile_values")


def to_cells(tiles: DataFrame, shape: TileShape = DEFAULT_TILE_SHAPE) -> DataFrame:
    """Convert tiles to non-zero ``(i, j, v)`` cells, preceded by any extra tile columns."""
    extra_columns = [
        name for name in tiles.columns if name not in (*TILE_KEY, "tile_values")
    ]
    return drop_zeros(tile_entries(tiles)).select(
        *extra_columns,
        (F.col("block_row") * shape.rows + div(F.col("pos"), shape.cols)).alias("i"),
        (F.col("block_col") * shape.cols + F.col("pos") % shape.cols).alias("j"),
        "v",
    )


def add_blocks(
    left: DataFrame, right: DataFrame, how: TileJoinType = "outer"
) -> DataFrame:
    """Add two block matrices. ``in_left`` and ``in_right`` flag which inputs had each tile.

    With ``outer`` an unmatched tile passes through; with ``inner`` it is dropped.
    """
    if how not in ("outer", "inner"):
        raise ValueError(f"how must be 'outer' or 'inner', not {how!r}")
    a, b = F.col("left"), F.col("right")
    joined = prepare_join_side(left, "left").join(
        prepare_join_side(right, "right"), TILE_KEY, how
    )
    return joined.select(
        *TILE_KEY,
        F.coalesce(add_arrays(a, b), a, b).alias("tile_values"),
        a.isNotNull().alias("in_left"),
        b.isNotNull().alias("in_right"),
    )


def add_shared_tiles(left: DataFrame, right: DataFrame, shape: TileShape) -> DataFrame:
    """Inner-join and add two :func:`to_sparse_tiles` results, densifying only matched tiles."""
    a = left.toDF(*TILE_KEY, "a")
    b = right.toDF(*TILE_KEY, "b").hint("merge")
    tile_sum = add_arrays(
        densify(F.col("a"), shape.size), densify(F.col("b"), shape.size)
    )
    return a.join(b, TILE_KEY).select(*TILE_KEY, tile_sum.alias("tile_values"))


def transpose_blocks(
    tiles: DataFrame, shape: TileShape = DEFAULT_TILE_SHAPE
) -> DataFrame:
    """Transpose a block matrix without a shuffle. Output tiles have the transposed shape."""
    return tiles.select(
        F.col("block_col").alias("block_row"),
        F.col("block_row").alias("block_col"),
        transpose_array(F.col("tile_values"), shape).alias("tile_values"),
    )


def prepare_join_side(tiles: DataFrame, values_alias: str) -> DataFrame:
    """Alias ``tile_values`` and add a sort-merge join hint.

    Sparse tiles compress so well that, without the hint, Spark could broadcast gigabytes of data
    based on their size on disk.
    """
    return tiles.select(*TILE_KEY, F.col("tile_values").alias(values_alias)).hint(
        "merge"
    )
