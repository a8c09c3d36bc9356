"""Jobs that ingest numbered text lines into typed tables and quarantine invalid lines.

Input comes from a line archive or, for the ``run_*`` jobs, from files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave import folders
from tallyweave.functions.tiles import DEFAULT_TILE_SHAPE, TileShape
from tallyweave.operators.graphs.graph import to_edges
from tallyweave.operators.graphs.labels import seed_labels
from tallyweave.operators.matrices.cells import add_block_coordinates
from tallyweave.plans.skew import lookup_join
from tallyweave.sources.adjacency import load_adjacency_chunked
from tallyweave.sources.archive import file_key
from tallyweave.sources.block_text import RecordStyle, read_blocks
from tallyweave.sources.coordinates import parse_cells
from tallyweave.sources.rating_log import attach_movie_ids, classify_lines
from tallyweave.sources.rejects import nullify_on_valid_rows, quarantine_rejects
from tallyweave.sources.tables import stage_table, stage_tiles
from tallyweave.sources.text import list_files, read_lines, with_line_ids


@dataclass(frozen=True)
class RatingLogTable:
    """Table of parsed ratings and quarantined lines, partitioned by log file.

    Reloading a file overwrites its partition, replacing both its ratings and its quarantined lines,
    even if the new version has no rows of one kind.
    """

    spark: SparkSession
    folder: str

    _SCHEMA = (
        "line_id long, movie_id long, user_id long, rating double, rated_on date, "
        "line_text string, reason string, file_name string, file_key string"
    )

    def load(self, lines: DataFrame, files: DataFrame | None = None) -> None:
        """Load complete files from ``(file_name, line_id, line_text)`` rows.

        Partitions for other files are left unchanged. A file that is now empty has no rows in
        ``lines``, so list it in ``files`` to clear its partition.
        """
        parsed = classify_lines(
            attach_movie_ids(lines.select("file_name", "line_id", "line_text"))
        )
        if files is not None:
            parsed = parsed.unionByName(
                files.select("file_name"), allowMissingColumns=True
            )
        writer = (
            nullify_on_valid_rows(parsed, "line_text").select("*", file_key()).write
        )
        writer.partitionBy("file_key").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder)

    def ratings(self) -> DataFrame:
        """Return all ratings, with the preceding header's movie ID and the date where available."""
        ratings = self._rows().filter(F.isnull("reason") & F.isnotnull("rating"))
        return ratings.select(
            "line_id", "movie_id", "user_id", "rating", "rated_on", "file_name"
        )

    def quarantine(self) -> DataFrame:
        """Return the non-blank lines that could not be parsed as a header or a rating."""
        rejected_lines = self._rows().filter(F.isnotnull("reason"))
        return rejected_lines.select("file_name", "line_id", "line_text", "reason")

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self.folder)


def ingest_matrices(
    lines: DataFrame, folder: str, shape: TileShape = DEFAULT_TILE_SHAPE
) -> DataFrame:
    """Ingest ``(matrix_name, line_id, line_text)`` rows into ``cells`` and ``quarantine`` tables.

    Cells are deduplicated by keeping the value from the last line, and ``n_lines`` counts the input
    lines per cell. Returns the stored cells with their tile coordinates.
    """
    cells = (
        quarantine_rejects(parse_cells(lines), folders.join(folder, "quarantine"))
        .groupBy("matrix_name", "i", "j")
        .agg(F.max_by("v", "line_id").alias("v"), F.count("*").alias("n_lines"))
    )
    return stage_table(
        add_block_coordinates(cells, shape), folders.join(folder, "cells")
    )


def ingest_graph(lines: DataFrame, folder: str) -> DataFrame:
    """Ingest ``(line_id, line_text)`` rows into ``vertices``, ``edges`` and ``quarantine`` tables.

    Returns the stored, deduplicated edges. ``n_listed`` counts each edge's occurrences, and
    ``dst_declared`` flags whether its destination has its own adjacency line.
    """
    adjacency = load_adjacency_chunked(
        lines, rejects_folder=folders.join(folder, "quarantine")
    )
    vertices = stage_table(seed_labels(adjacency), folders.join(folder, "vertices"))
    raw_edges = to_edges(adjacency)
    edge_counts = raw_edges.groupBy("src", "dst").agg(F.count("*").alias("n_listed"))
    dst_vertices = vertices.withColumnRenamed("vertex_id", "dst")
    edges = lookup_join(
        edge_counts, dst_vertices, "dst", how="left", like=raw_edges
    ).select("src", "dst", "n_listed", F.isnotnull("label").alias("dst_declared"))
    return stage_table(edges, folders.join(folder, "edges"))


def run_ratings(spark: SparkSession, input_path: str, table_folder: str) -> DataFrame:
    """Load rating log files into a typed table, overwriting earlier loads of the same files."""
    table = RatingLogTable(spark, table_folder)
    table.load(
        _read_numbered_lines(spark, input_path, table_folder),
        list_files(spark, input_path),
    )
    return table.ratings()


def run_matrix(
    spark: SparkSession, input_path: str, name: str, output_folder: str
) -> DataFrame:
    """Load a coordinate (COO) text matrix into the ``cells`` and ``quarantine`` tables."""
    lines = _read_numbered_lines(spark, input_path, output_folder)
    return ingest_matrices(lines.withColumn("matrix_name", F.lit(name)), output_folder)


def run_tiles(
    spark: SparkSession,
    input_path: str,
    name: str,
    output_folder: str,
    style: RecordStyle = "tabbed",
    shape: TileShape = DEFAULT_TILE_SHAPE,
) -> DataFrame:
    """Load the text output of a matrix addition job into a table of dense tiles."""
    folders.require_disjoint_paths(spark, input_path, output_folder)
    tiles = read_blocks(spark, input_path, style, shape)
    return stage_tiles(
        tiles.select(F.lit(name).alias("matrix_name"), "*"), output_folder
    )


def run_graph(spark: SparkSession, input_path: str, output_folder: str) -> DataFrame:
    """Load adjacency-list text into the ``vertices``, ``edges`` and ``quarantine`` tables."""
    return ingest_graph(
        _read_numbered_lines(spark, input_path, output_folder), output_folder
    )


def _read_numbered_lines(
    spark: SparkSession, input_path: str, output_folder: str
) -> DataFrame:
    folders.require_disjoint_paths(spark, input_path, output_folder)
    return with_line_ids(read_lines(spark, input_path)).drop("split_start")
