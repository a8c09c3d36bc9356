"""Matrix queries over coordinate text, the cell write log, and stored tiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.tiles import TILE_KEY, TileShape
from tallyweave.jobs import matrix_addition
from tallyweave.jobs.exports import export_sorted_matrix
from tallyweave.jobs.ingest import ingest_matrices
from tallyweave.jobs.tile_store import TileStore
from tallyweave.operators.graphs import forests
from tallyweave.operators.graphs.degrees import find_max_out_degree_vertex
from tallyweave.operators.graphs.graph import Graph, drop_self_loops
from tallyweave.operators.graphs.paths import shortest_distances
from tallyweave.operators.matrices import (
    cells,
    correlation,
    linear_models,
    products,
    reports,
    solvers,
    tiles,
)
from tallyweave.plans.branches import map_concurrently
from tallyweave.plans.scratch import materialize, new_shared_path, new_scratch_path
from tallyweave.queries import inputs
from tallyweave.sources.coordinates import write_cells
from tallyweave.sources.tables import load_table, stage_tiles
from tallyweave.streaming.matrices import MatrixSumJob


def matrix_add_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add text matrices M and N via staged tiles, keeping unmatched tiles, and write tab-delimited text."""
    m_path, n_path = map_concurrently(
        spark, partial(inputs.matrix_files, spark, data_dir), "MN"
    )
    staging_paths = new_scratch_path(spark, "stage"), new_scratch_path(spark, "stage")
    return matrix_addition.run_outer(
        spark, m_path, n_path, *staging_paths, new_shared_path(spark, "sum")
    )


def matrix_add_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the tiles present in both text matrices M and N, and write them in bracketed format."""
    m_path, n_path = map_concurrently(
        spark, partial(inputs.matrix_files, spark, data_dir), "MN"
    )
    return matrix_addition.run_inner(
        spark, m_path, n_path, new_shared_path(spark, "sum")
    )


def random_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a seeded random matrix with 25 columns and one row per row index in A's writes."""
    writes = cells.select_matrix(load_table(spark, data_dir, "matrix_cells"), "A")
    n_rows = writes.filter(F.col("i") >= 0).select("i").distinct().count()
    output_path = new_shared_path(spark, "random-matrix")
    return matrix_addition.run_random(
        spark, n_rows, n_cols=25, seed=42, output_folder=output_path
    )


def matrix_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text matrices into a typed cell table with tile coordinates."""
    return ingest_matrices(
        load_table(spark, data_dir, "matrix_lines"), new_shared_path(spark, "cells")
    )


def matrix_tile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare M and N by tile, reporting overlap, differences and tiles an inner join drops."""
    m_lines, n_lines = (inputs.cell_lines(spark, data_dir, name) for name in "MN")
    return reports.compare_tiles(m_lines, n_lines, order_by="line_id")


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, density, value range and norm of each matrix in the write log."""
    return reports.profile_matrices(
        cells.get_current_matrices(load_table(spark, data_dir, "matrix_cells"))
    )


def approx_cell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles of each matrix's values with bounded rank error."""
    matrices = cells.get_current_matrices(load_table(spark, data_dir, "matrix_cells"))
    return reports.approx_value_quantiles(matrices)


def matrix_independent_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group B's rows and columns into disjoint blocks that can be solved independently."""
    return reports.find_independent_blocks(inputs.matrix(spark, data_dir, "B"))


def sparse_matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum of A and B."""
    writes = cells.filter_valid_writes(load_table(spark, data_dir, "matrix_cells"))
    return cells.matrix_add(
        *(cells.select_matrix(writes, name) for name in "AB"), order_by="write_id"
    )


def sparse_matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matrix product of A and B."""
    return products.multiply(*(inputs.matrix(spark, data_dir, name) for name in "AB"))


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply A by the vector in the first column of X."""
    vector = cells.get_column_vector(inputs.matrix(spark, data_dir, "X"))
    return products.multiply_vector(
        materialize(inputs.matrix(spark, data_dir, "A")), vector
    )


def matrix_row_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each row of A to a total weight of 1."""
    return cells.normalize_rows(inputs.matrix(spark, data_dir, "A"))


def matrix_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export A as text in row-major order and return its entry and row offsets."""
    return export_sorted_matrix(
        inputs.matrix(spark, data_dir, "A"), new_shared_path(spark, "sorted")
    )


def power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate A's dominant eigenvector and eigenvalue magnitude with ten power iterations."""
    return solvers.power_iteration(inputs.matrix(spark, data_dir, "A"))


def jacobi_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the solution of B z = X with ten Jacobi iterations."""
    rhs = cells.get_column_vector(inputs.matrix(spark, data_dir, "X"))
    return solvers.jacobi_solve(inputs.matrix(spark, data_dir, "B"), rhs)


def weighted_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths from the highest out-degree vertex, weighted by A's positive cells."""
    positive_cells = inputs.matrix(spark, data_dir, "A").filter(F.col("v") > 0)
    edges = materialize(drop_self_loops(positive_cells.toDF("src", "dst", "length")))
    return shortest_distances(edges, find_max_out_degree_vertex(Graph(edges)))


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum spanning forest, treating A's positive cells as weighted edges."""
    positive_cells = inputs.matrix(spark, data_dir, "A").filter(F.col("v") > 0)
    return forests.minimum_spanning_forest(positive_cells.toDF("src", "dst", "length"))


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inner product, covariance and correlation for each pair of columns in F."""
    return correlation.compute_column_correlations(inputs.matrix(spark, data_dir, "F"))


def matrix_ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on features F and labels Y, returning the weights and intercept."""
    labels = cells.get_column_vector(inputs.matrix(spark, data_dir, "Y"))
    return linear_models.fit_ridge_regression(
        inputs.matrix(spark, data_dir, "F"), labels
    )


def matrix_low_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return F's top three singular vectors and write each row's projection onto them as text."""
    features = materialize(inputs.matrix(spark, data_dir, "F"))
    singular_vectors = linear_models.compute_truncated_svd(features)
    write_cells(
        linear_models.project(features, singular_vectors),
        new_shared_path(spark, "coordinates"),
    )
    return singular_vectors


def stream_matrix_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update A + B from a stream of cell writes."""
    job = MatrixSumJob(spark, new_scratch_path(spark, "matrix-sum"), "A", "B")
    return job.backfill(load_table(spark, data_dir, "matrix_cells"))


def matrix_to_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store F as dense tiles of 50 rows by 8 columns and return all tile entries."""
    blocks = tiles.to_blocks(inputs.matrix(spark, data_dir, "F"), TileShape(50, 8))
    return tiles.tile_entries(stage_tiles(blocks, new_shared_path(spark, "tiles")))


def tiles_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tiles' non-zero cells and write them as text, one directory per matrix."""
    nonzero_cells = tiles.to_cells(
        tiles.get_valid_tiles(load_table(spark, data_dir, "matrix_tiles"))
    )
    write_cells(
        nonzero_cells, new_shared_path(spark, "cells"), folder_per="matrix_name"
    )
    return nonzero_cells


def stored_tiles_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store P + Q as tiles and return the non-zero entries with each tile's source matrices."""
    summed_tiles = tiles.add_blocks(
        *(inputs.tiles(spark, data_dir, name) for name in "PQ")
    )
    found_in = (
        F.when(~F.col("in_right"), "P").when(~F.col("in_left"), "Q").otherwise("both")
    )
    return _round_trip_tile_values(summed_tiles).select(
        *TILE_KEY, "pos", "v", found_in.alias("found_in")
    )


def stored_tiles_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the transpose of P as tiles and return the non-zero entries."""
    return _round_trip_tile_values(
        tiles.transpose_blocks(inputs.tiles(spark, data_dir, "P"))
    )


def stored_tiles_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the matrix product of P and Q as tiles and return the non-zero entries."""
    p_tiles, q_tiles = (inputs.tiles(spark, data_dir, name) for name in "PQ")
    return _round_trip_tile_values(products.multiply_blocks(p_tiles, q_tiles))


def tile_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged cell writes into a stored copy of P and return the non-zero entries."""
    store = TileStore(spark, new_scratch_path(spark, "tile-store"))
    store.initialize(inputs.tiles(spark, data_dir, "P"))
    writes = cells.select_matrix(load_table(spark, data_dir, "matrix_cells"), "P")
    return cells.drop_zeros(tiles.tile_entries(store.catch_up(writes)))


def _round_trip_tile_values(blocks: DataFrame) -> DataFrame:
    staged_tiles = stage_tiles(blocks, new_shared_path(blocks.sparkSession, "tiles"))
    return cells.drop_zeros(tiles.tile_entries(staged_tiles))
