"""Loaders that prepare the standard tables as query inputs."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators.graphs.graph import Graph
from tallyweave.operators.matrices.cells import (
    get_current_matrix,
    select_matrix,
    deduplicate_cells,
)
from tallyweave.operators.matrices.tiles import get_valid_tiles
from tallyweave.operators.ratings import feed
from tallyweave.sources.adjacency import load_adjacency_chunked, parse_adjacency
from tallyweave.sources.archive import restore_text
from tallyweave.sources.coordinates import parse_cells
from tallyweave.sources.rejects import filter_valid
from tallyweave.sources.tables import load_table


def load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, deduplicated ratings from the feed."""
    return feed.get_valid_ratings(load_table(spark, data_dir, "ratings"))


def load_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid rating for each (user, movie) pair."""
    return feed.get_latest_ratings(load_table(spark, data_dir, "ratings"))


def load_user_movie_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the (user, movie) pairs that have a rating."""
    return feed.get_user_movie_pairs(load_table(spark, data_dir, "ratings"))


def prepare_rating_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived rating log to text files and return their directory."""
    return restore_text(load_table(spark, data_dir, "rating_lines"))


def matrix(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a matrix's current cells from the write log."""
    return get_current_matrix(load_table(spark, data_dir, "matrix_cells"), name)


def cell_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parse the well-formed lines of an archived text matrix, keeping duplicate cells."""
    return filter_valid(
        parse_cells(select_matrix(load_table(spark, data_dir, "matrix_lines"), name))
    )


def load_text_matrix(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load and deduplicate an archived text matrix, keeping the last line for each cell."""
    return deduplicate_cells(cell_lines(spark, data_dir, name), order_by="line_id")


def matrix_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Restore an archived matrix to text files and return their directory."""
    return restore_text(
        select_matrix(load_table(spark, data_dir, "matrix_lines"), name), ordered=True
    )


def tiles(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the valid tiles of a stored block matrix."""
    return get_valid_tiles(
        select_matrix(load_table(spark, data_dir, "matrix_tiles"), name)
    )


def graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build a graph from the edge and vertex tables."""
    edges = load_table(spark, data_dir, "graph_edges")
    return Graph(edges, load_table(spark, data_dir, "graph_vertices"))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived text graph and return its valid adjacency lists."""
    parsed = parse_adjacency(load_table(spark, data_dir, "graph_lines"))
    return filter_valid(parsed).select("line_id", "vertex_id", "neighbors")


def load_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the valid adjacency lists, splitting long lists across multiple rows."""
    return load_adjacency_chunked(load_table(spark, data_dir, "graph_lines"))


def prepare_graph_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived graph to text files and return their directory."""
    return restore_text(load_table(spark, data_dir, "graph_lines"))
