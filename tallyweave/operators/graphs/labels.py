"""Minimum-label propagation along directed edges.

Labels are ``(vertex_id, label)`` rows. After k rounds a vertex has the smallest initial label
that reaches it within k hops. This identifies its connected component only if the graph is
symmetric and k is large enough; the ``components`` module requires neither.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.graph import edge_endpoints
from tallyweave.operators.graphs.relaxation import relax
from tallyweave.plans.skew import lookup_join

DEFAULT_ROUNDS = 5
DEFAULT_LABEL = 0


def seed_labels(vertices: DataFrame) -> DataFrame:
    """Deduplicate vertices and label each with its own id."""
    return (
        vertices.select("vertex_id").distinct().withColumn("label", F.col("vertex_id"))
    )


def add_missing_vertices(
    labels: DataFrame, edges: DataFrame, default: int = DEFAULT_LABEL
) -> DataFrame:
    """Add unlabelled edge endpoints with the default label."""
    all_vertices = labels.unionByName(edge_endpoints(edges), allowMissingColumns=True)
    label = F.coalesce(F.min("label"), F.lit(default))
    return all_vertices.groupBy("vertex_id").agg(label.alias("label"))


def label_candidates(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex's candidate labels: its own, plus one per incoming edge."""
    messages = lookup_join(edges, labels.withColumnRenamed("vertex_id", "src"), "src")
    return messages.select(F.col("dst").alias("vertex_id"), "label").unionByName(labels)


def min_labels(candidates: DataFrame) -> DataFrame:
    """Return the minimum candidate label for each vertex."""
    return candidates.groupBy("vertex_id").agg(F.min("label").alias("label"))


def improving_messages(triplets: DataFrame) -> DataFrame:
    """Return a ``(vertex_id, label)`` message for each edge that would lower its target's label."""
    improving = triplets.filter(F.col("src_label") < F.col("dst_label"))
    return improving.select("dst", "src_label").toDF("vertex_id", "label")


def attach_labels(labels: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Join labels to adjacency rows. Vertices without an adjacency row are dropped."""
    return lookup_join(adjacency, labels, "vertex_id")


def component_sizes(labels: DataFrame) -> DataFrame:
    """Count the vertices per label as ``size``."""
    return labels.groupBy("label").agg(F.count("*").alias("size"))


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add each vertex's component ``size``. ``labels`` is scanned more than once."""
    return lookup_join(labels, component_sizes(labels), "label").select(
        *labels.columns, "size"
    )


def propagate_labels(
    seeds: DataFrame, edges: DataFrame, rounds: int | None = None
) -> DataFrame:
    """Propagate seed labels for up to ``rounds`` rounds, or until convergence by default."""
    return relax(seeds, edges, {"label": F.col("label")}, rounds)
