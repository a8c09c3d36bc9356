"""Individual steps of the matrix addition jobs, each run on a full table for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions import tiles as tile_functions
from tallyweave.functions.tiles import TILE_KEY
from tallyweave.operators.matrices import cells, tiles
from tallyweave.plans.scratch import new_shared_path
from tallyweave.queries import inputs
from tallyweave.sources import block_text, coordinates


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of M from its text files."""
    return coordinates.read_cells(spark, inputs.matrix_files(spark, data_dir, "M"))


def block_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of M with their tile keys and in-tile offsets."""
    return cells.add_block_coordinates(inputs.load_text_matrix(spark, data_dir, "M"))


def to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert M to dense tiles and return their non-zero values."""
    return _get_nonzero_values(
        tiles.to_blocks(inputs.load_text_matrix(spark, data_dir, "M"))
    )


def union_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cells of M and N."""
    return cells.union_matrices(*_load_text_matrices(spark, data_dir))


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cells of M + N without building dense tiles."""
    m, n = (inputs.cell_lines(spark, data_dir, name) for name in "MN")
    return cells.matrix_add(m, n, order_by="line_id")


def matrix_add_shared_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cells of M + N for tiles in both matrices, without building dense tiles."""
    m, n = (inputs.cell_lines(spark, data_dir, name) for name in "MN")
    return cells.matrix_add(m, n, how="inner", order_by="line_id")


def add_blocks_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the tiles of M and N with a full outer join and return the non-zero values."""
    m, n = map(tiles.to_blocks, _load_text_matrices(spark, data_dir))
    return _get_nonzero_values(tiles.add_blocks(m, n, "outer"))


def add_blocks_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the tiles of M and N with an inner join and return the non-zero values."""
    m, n = map(tiles.to_blocks, _load_text_matrices(spark, data_dir))
    return _get_nonzero_values(tiles.add_blocks(m, n, "inner"))


def add_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero element-wise sums of the tiles present in both P and Q."""
    p, q = (
        tiles.prepare_join_side(inputs.tiles(spark, data_dir, name), name)
        for name in "PQ"
    )
    tile_sum = tile_functions.add_arrays(F.col("P"), F.col("Q"))
    return _get_nonzero_values(p.join(q, TILE_KEY).withColumn("tile_values", tile_sum))


def format_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each tile of M as a text grid."""
    grid = tile_functions.format_block(F.col("tile_values"))
    blocks = tiles.to_blocks(inputs.load_text_matrix(spark, data_dir, "M"))
    return blocks.select(*TILE_KEY, grid.alias("grid"))


def write_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tiles of N as tuple-style records and read them back."""
    output_dir = new_shared_path(spark, "blocks")
    blocks = tiles.to_blocks(inputs.load_text_matrix(spark, data_dir, "N"))
    block_text.write_blocks(blocks, output_dir, "tuple")
    return block_text.read_block_records(spark, output_dir, "tuple")


def _load_text_matrices(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [inputs.load_text_matrix(spark, data_dir, name) for name in "MN"]


def _get_nonzero_values(blocks: DataFrame) -> DataFrame:
    return cells.drop_zeros(tiles.tile_entries(blocks.select(*TILE_KEY, "tile_values")))
