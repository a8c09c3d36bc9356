"""Jobs that add two coordinate-format matrices into text tiles, and generate random input.

The addition jobs return ``(block_row, block_col, record)`` rows, read back from their output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyweave import folders
from tallyweave.functions.tiles import DEFAULT_TILE_SHAPE, TILE_KEY, TileShape
from tallyweave.operators.matrices.cells import add_block_coordinates
from tallyweave.operators.matrices.tiles import (
    add_blocks,
    add_shared_tiles,
    to_sparse_tiles,
    to_blocks,
)
from tallyweave.plans.branches import map_concurrently
from tallyweave.plans.ordering import get_latest_per_key
from tallyweave.plans.scratch import new_shared_path
from tallyweave.plans.sizing import get_shuffle_partitions
from tallyweave.plans.skew import HotKeys
from tallyweave.plans.stages import compute_fingerprint, run_stage
from tallyweave.sources.block_text import read_block_records, write_blocks
from tallyweave.sources.coordinates import (
    generate_random_cells,
    read_cell_lines,
    write_cells,
)
from tallyweave.sources.tables import TILE_SCHEMA, stage_tiles


def run_outer(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    left_stage: str,
    right_stage: str,
    output_folder: str,
    strict: bool = False,
    shape: TileShape = DEFAULT_TILE_SHAPE,
) -> DataFrame:
    """Tile and stage two matrices, add them as a full outer join, and write tab-separated records.

    Each stage folder holds the matrix's ``tiles`` and its ``rejected`` lines. A rerun on the same
    input reuses a completed stage. The output is sorted by tile key.
    """
    for path in (left_path, right_path):
        folders.require_disjoint_paths(
            spark, path, left_stage, right_stage, output_folder
        )

    def load_staged_tiles(path: str, stage_folder: str) -> DataFrame:
        def write_tiles(folder: str) -> None:
            lines = read_cell_lines(
                spark, path, strict, folders.join(stage_folder, "rejected")
            )
            stage_tiles(
                to_blocks(_pre_aggregate_if_skewed(lines, shape), shape, "line_id"),
                folder,
            )

        tiles_folder = folders.join(stage_folder, "tiles")
        run_stage(
            spark,
            tiles_folder,
            compute_fingerprint(spark, path, strict, shape),
            write_tiles,
        )
        return spark.read.schema(TILE_SCHEMA).parquet(tiles_folder)

    operands = map_concurrently(
        spark, load_staged_tiles, [left_path, right_path], [left_stage, right_stage]
    )
    partitioned = add_blocks(*operands).repartitionByRange(
        get_shuffle_partitions(spark), *TILE_KEY
    )
    write_blocks(
        partitioned.sortWithinPartitions(*TILE_KEY), output_folder, "tabbed", shape
    )
    return read_block_records(spark, output_folder, "tabbed")


def run_inner(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output_folder: str,
    strict: bool = False,
    rejects_folder: str | None = None,
    shape: TileShape = DEFAULT_TILE_SHAPE,
) -> DataFrame:
    """Tile two matrices, add them as an inner join on the tile key, and write tuple-format records.

    Rejected lines are written to ``left`` and ``right`` under ``rejects_folder``, which defaults to
    a new shared folder.
    """
    rejects_folder = rejects_folder or new_shared_path(spark, "rejected")
    for path in (left_path, right_path):
        folders.require_disjoint_paths(spark, path, rejects_folder, output_folder)

    def load_tiles(path: str, side: str) -> DataFrame:
        lines = read_cell_lines(spark, path, strict, folders.join(rejects_folder, side))
        return to_sparse_tiles(_pre_aggregate_if_skewed(lines, shape), shape, "line_id")

    operands = map_concurrently(
        spark, load_tiles, [left_path, right_path], ["left", "right"]
    )
    write_blocks(add_shared_tiles(*operands, shape), output_folder, "tuple", shape)
    return read_block_records(spark, output_folder, "tuple")


def run_random(
    spark: SparkSession, n_rows: int, n_cols: int, seed: int, output_folder: str
) -> DataFrame:
    """Write a seeded dense random matrix as coordinate text with three decimal places."""
    cells = generate_random_cells(spark, n_rows, n_cols, seed)
    write_cells(cells, output_folder, decimals=3)
    return cells


def _pre_aggregate_if_skewed(lines: DataFrame, shape: TileShape) -> DataFrame:
    """Keep only the last line per cell if any tile is a hot key; otherwise return the input."""
    hot_keys = HotKeys.of(
        add_block_coordinates(lines, shape).select(*TILE_KEY), *TILE_KEY
    )
    return (
        get_latest_per_key(lines, ["i", "j"], ["line_id"]) if hot_keys.salts else lines
    )
