"""Vertex degrees and tables derived from them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.graph import Graph, add_reverse_edges, drop_self_loops
from tallyweave.plans.ordering import add_row_numbers
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join_each


def degree_contributions(edges: DataFrame, weight: Column) -> DataFrame:
    """Return each edge's contribution to its source's ``out_degree`` and target's ``in_degree``."""
    weight = weight.cast("long")
    zero = F.lit(0).cast("long")
    terms = F.stack(F.lit(2), "src", weight, zero, "dst", zero, weight)
    return edges.select(terms.alias("vertex_id", "out_degree", "in_degree"))


def sum_degrees(terms: DataFrame) -> DataFrame:
    """Sum the degree contributions per vertex."""
    return terms.groupBy("vertex_id").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("out_degree", "in_degree"))
    )


def directed_degrees(graph: Graph) -> DataFrame:
    """Return each vertex's ``out_degree`` and ``in_degree``. A self-loop counts toward both."""
    terms = degree_contributions(graph.edges, F.lit(1))
    return sum_degrees(terms.unionByName(graph.declared, allowMissingColumns=True))


def to_undirected(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Return the undirected edges and each vertex's ``degree``, both materialized.

    An undirected edge is a pair ``src < dst`` connected in either direction.
    """
    pairs = materialize(graph.pairs)
    # Isolated vertices appear in the pairs as self-loops, which do not count toward their degree.
    endpoints = pairs.select(
        F.explode(F.array("src", "dst")).alias("vertex_id"),
        (F.col("src") != F.col("dst")).alias("is_link"),
    )
    degrees = endpoints.groupBy("vertex_id").agg(F.count_if("is_link").alias("degree"))
    return drop_self_loops(pairs), materialize(degrees)


def find_max_out_degree_vertex(graph: Graph) -> DataFrame:
    """Return the vertex with the highest out-degree, if any, breaking ties by smallest id."""
    ranked = directed_degrees(graph).orderBy(F.desc("out_degree"), "vertex_id")
    return ranked.limit(1).select("vertex_id")


def degree_histogram(graph: Graph) -> DataFrame:
    """Count vertices by ``direction`` ('in' or 'out') and ``degree``."""
    degrees = (
        directed_degrees(graph).select("in_degree", "out_degree").toDF("in", "out")
    )
    return (
        degrees.unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("n_vertices"))
    )


class VertexMatrix(NamedTuple):
    """A matrix with one row per vertex, and a lookup table from index ``i`` to ``vertex_id``."""

    cells: DataFrame
    vertex_index: DataFrame


def laplacian(graph: Graph) -> VertexMatrix:
    """Return the undirected graph's Laplacian (degree minus adjacency), indexed in id order."""
    edges, degrees = to_undirected(graph)
    vertices = add_row_numbers(degrees, ["vertex_id"], "i")
    index = vertices.select("i", "vertex_id")
    indexed_edges = lookup_join_each(
        edges, src=index.toDF("i", "src"), dst=index.toDF("j", "dst")
    )
    off_diagonal = add_reverse_edges(indexed_edges.select("i", "j").toDF("src", "dst"))
    diagonal = vertices.filter(F.col("degree") > 0).select(
        "i", "i", F.col("degree").cast("double")
    )
    cells = off_diagonal.select("src", "dst", F.lit(-1.0)).union(diagonal)
    return VertexMatrix(cells.toDF("i", "j", "v"), index)
