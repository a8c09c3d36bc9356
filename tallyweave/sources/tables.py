"""Read the standard Parquet input tables and write staging tables for downstream jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyweave import folders

TILE_SCHEMA = "block_row long, block_col long, tile_values array<double>"

SCHEMAS = {
    "rating_lines": "line_id long, file_name string, line_text string",
    "ratings": (
        "rating_id long, user_id long, movie_id long, rating double, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "movies": "movie_id long, release_year int, title string",
    "matrix_lines": "line_id long, matrix_name string, line_text string",
    "matrix_cells": "write_id long, matrix_name string, i long, j long, v double",
    "matrix_tiles": f"matrix_name string, {TILE_SCHEMA}",
    "graph_lines": "line_id long, line_text string",
    "graph_vertices": "vertex_id long, category string",
    "graph_edges": "src long, dst long",
    "edge_updates": (
        "update_id long, src long, dst long, edit_kind string, changed_at timestamp_ntz"
    ),
}

# Limit row group size: readers decode up to 4,096 rows at once, or 330 MB of standard tiles.
TILE_TABLE_OPTIONS = {"parquet.block.row.count.limit": "256"}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return read_table(
        spark, folders.join(data_dir, f"{table_name}.parquet"), table_name
    )


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema of the standard table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def get_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Check that ``folder`` is safe to overwrite and return a writer in static overwrite mode."""
    folders.require_safe_to_overwrite(rows.sparkSession, folder)
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def stage_table(
    rows: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to a Parquet table and read it back. Nested columns are supported."""
    get_overwrite_writer(rows, folder).options(**(options or {})).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_tiles(tiles: DataFrame, folder: str) -> DataFrame:
    """Write dense tiles to a Parquet table and read it back."""
    return stage_table(tiles, folder, TILE_TABLE_OPTIONS)
