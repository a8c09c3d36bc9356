"""A DataFrame-backed directed graph and the common views used by graph algorithms."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    """A graph over raw ``(src, dst)`` rows and, optionally, raw ``vertex_id`` rows.

    Duplicates and edges with a null endpoint are ignored. Edges may reference undeclared
    vertices. Each view cleans the raw rows in a single shuffle.
    """

    edge_rows: DataFrame
    vertex_rows: DataFrame | None = None

    @classmethod
    def from_adjacency(cls, adjacency: DataFrame) -> "Graph":
        """Build a graph from ``(vertex_id, neighbors)`` rows, merging rows with the same id."""
        return cls(to_edges(adjacency), adjacency)

    @property
    def edges(self) -> DataFrame:
        """The distinct directed edges."""
        return self._complete_edges.distinct()

    @property
    def declared(self) -> DataFrame:
        """The ids in ``vertex_rows``, including duplicates."""
        if self.vertex_rows is None:
            return edge_endpoints(self.edge_rows).limit(0)
        return self.vertex_rows.select("vertex_id")

    @property
    def vertices(self) -> DataFrame:
        """The distinct ids of all declared vertices and edge endpoints."""
        return edge_endpoints(self._complete_edges).union(self.declared).distinct()

    @property
    def pairs(self) -> DataFrame:
        """The distinct undirected edges, normalized to ``src <= dst``.

        Each declared vertex gets a self-loop so that isolated vertices are included.
        """
        return (
            ascending(self._complete_edges).union(self_loops(self.declared)).distinct()
        )

    @property
    def _complete_edges(self) -> DataFrame:
        return self.edge_rows.select("src", "dst").filter(
            F.isnotnull("src") & F.isnotnull("dst")
        )


def to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into directed edges, keeping duplicates and self-loops."""
    return adjacency.select(
        F.col("vertex_id").alias("src"), F.explode("neighbors").alias("dst")
    )


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return a ``vertex_id`` row for each endpoint of each edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex_id"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges between different vertices."""
    return edges.filter(F.col("src") != F.col("dst"))


def self_loops(vertices: DataFrame) -> DataFrame:
    """Return an edge from each vertex to itself."""
    return vertices.select(
        F.col("vertex_id").alias("src"), F.col("vertex_id").alias("dst")
    )


def ascending(edges: DataFrame) -> DataFrame:
    """Orient each edge so that ``src <= dst``."""
    return edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )


def add_reverse_edges(edges: DataFrame, flag: str | None = None) -> DataFrame:
    """Add each edge's reverse in a single scan. An optional ``flag`` column marks reversed edges."""

    def build_edge(src: str, dst: str, is_reverse: bool) -> Column:
        flag_cols = [F.lit(is_reverse).alias(flag)] if flag else []
        return F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"), *flag_cols)

    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    both_directions = F.array(
        build_edge("src", "dst", False), build_edge("dst", "src", True)
    )
    return edges.select(F.inline(both_directions), *attribute_cols)


def find_reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Return pairs connected in both directions, with ``src < dst``. Edges must be distinct."""
    return (
        ascending(edges)
        .groupBy("src", "dst")
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )


def symmetrize(edges: DataFrame) -> DataFrame:
    """Add reverse edges, drop self-loops and deduplicate. ``added`` marks the new edges."""
    bidirectional = add_reverse_edges(drop_self_loops(edges), flag="is_reverse")
    return bidirectional.groupBy("src", "dst").agg(
        F.bool_and("is_reverse").alias("added")
    )
