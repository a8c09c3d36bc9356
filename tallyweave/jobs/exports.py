"""Jobs that export data in formats that other jobs and external tools can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave import folders
from tallyweave.functions.tiles import DEFAULT_TILE_SHAPE, TileShape
from tallyweave.operators.graphs.components import largest_component
from tallyweave.operators.graphs.degrees import laplacian
from tallyweave.operators.graphs.graph import Graph, symmetrize, to_edges
from tallyweave.operators.graphs.sharding import assign_balanced_shards
from tallyweave.operators.matrices.cells import (
    drop_zeros,
    select_matrix,
    add_row_major_positions,
)
from tallyweave.operators.matrices.tiles import to_cells, get_valid_tiles
from tallyweave.operators.ratings.users import build_centered_matrix
from tallyweave.plans.ordering import add_row_numbers, sort_by_key
from tallyweave.plans.scratch import materialize
from tallyweave.sources.adjacency import (
    load_adjacency_chunked,
    read_adjacency_chunked,
    write_adjacency,
)
from tallyweave.sources.coordinates import write_cells
from tallyweave.sources.tables import read_table, stage_table
from tallyweave.sources.text import read_lines


def export_sorted_matrix(cells: DataFrame, folder: str) -> DataFrame:
    """Write the non-zero cells as text, in row-major order when the files are sorted by name.

    Returns the cells with the offsets needed by a compressed sparse row (CSR) reader.
    """
    entries = materialize(add_row_major_positions(drop_zeros(cells)))
    write_cells(sort_by_key(entries, "entry_no"), folder)
    return entries


def export_rating_matrix(ratings: DataFrame, folder: str) -> DataFrame:
    """Write mean-centered ratings as ``matrix`` text with ``users`` and ``movies`` index tables."""
    matrix = build_centered_matrix(ratings)
    write_cells(matrix.cells, folders.join(folder, "matrix"))
    stage_table(matrix.user_index, folders.join(folder, "users"))
    stage_table(matrix.movie_index, folders.join(folder, "movies"))
    return matrix.cells


def export_laplacian(graph: Graph, folder: str) -> DataFrame:
    """Write a graph's Laplacian as ``matrix`` text with a ``vertices`` index table."""
    matrix = laplacian(graph)
    write_cells(matrix.cells, folders.join(folder, "matrix"))
    stage_table(matrix.vertex_index, folders.join(folder, "vertices"))
    return matrix.cells


def export_embeddings(embeddings: DataFrame, folder: str) -> DataFrame:
    """Write vertex embeddings as the rows of ``matrix`` text with a ``vertices`` index table."""
    indexed_embeddings = add_row_numbers(embeddings, ["vertex_id"], "i")
    entries = indexed_embeddings.select(
        "vertex_id", "i", F.posexplode("embedding").alias("j", "v")
    )
    cells = entries.withColumn("j", F.col("j").cast("long"))
    write_cells(cells, folders.join(folder, "matrix"))
    stage_table(
        indexed_embeddings.select("i", "vertex_id"), folders.join(folder, "vertices")
    )
    return cells


def export_largest_component(graph: Graph, folder: str) -> DataFrame:
    """Write a graph's largest component as adjacency-list text and return its edges."""
    component = largest_component(graph)
    edges = component.edge_rows
    write_adjacency(component.declared, edges, folder)
    return edges


def export_shards(graph: Graph, n_shards: int, folder: str) -> DataFrame:
    """Write balanced shard assignments to ``vertices``, and ``graph`` text partitioned by shard."""
    shards = stage_table(
        assign_balanced_shards(graph, n_shards), folders.join(folder, "vertices")
    )
    edges = materialize(graph.edges)
    write_adjacency(shards, edges, folders.join(folder, "graph"), folder_per="shard")
    return shards


def repair_adjacency(lines: DataFrame, folder: str) -> DataFrame:
    """Write symmetrized adjacency lists to ``graph`` and quarantine invalid lines in ``rejected``.

    Adds missing reverse edges and a line for every vertex, and drops duplicate edges and
    self-loops. Returns the edges, with ``added`` flagging the new ones.
    """
    adjacency = load_adjacency_chunked(
        lines, rejects_folder=folders.join(folder, "rejected")
    )
    edges = materialize(symmetrize(to_edges(adjacency)))
    write_adjacency(
        Graph.from_adjacency(adjacency).vertices, edges, folders.join(folder, "graph")
    )
    return edges


def run_repair(spark: SparkSession, input_path: str, output_folder: str) -> DataFrame:
    """Symmetrize adjacency-list text and add a line for every undeclared vertex."""
    folders.require_disjoint_paths(spark, input_path, output_folder)
    return repair_adjacency(
        read_lines(spark, input_path).drop("split_start"), output_folder
    )


def run_shards(
    spark: SparkSession, input_path: str, n_shards: int, output_folder: str
) -> DataFrame:
    """Partition adjacency-list text into balanced shards with few cross-shard edges."""
    folders.require_disjoint_paths(spark, input_path, output_folder)
    rejects_folder = folders.join(output_folder, "rejected")
    adjacency = read_adjacency_chunked(spark, input_path, rejects_folder=rejects_folder)
    return export_shards(Graph.from_adjacency(adjacency), n_shards, output_folder)


def run_cells(
    spark: SparkSession,
    tiles_path: str,
    name: str,
    output_folder: str,
    shape: TileShape = DEFAULT_TILE_SHAPE,
) -> DataFrame:
    """Export the non-zero values of a stored block matrix as coordinate (COO) text."""
    folders.require_disjoint_paths(spark, tiles_path, output_folder)
    tiles = select_matrix(read_table(spark, tiles_path, "matrix_tiles"), name)
    cells = to_cells(get_valid_tiles(tiles, shape), shape)
    write_cells(cells, output_folder)
    return cells
