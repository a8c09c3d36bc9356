"""Exact connected components, regardless of path lengths and edge directions."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators import kernels
from tallyweave.operators.graphs.degrees import to_undirected
from tallyweave.operators.graphs.graph import Graph, drop_self_loops
from tallyweave.operators.graphs.propagation import edge_triplets
from tallyweave.plans.iteration import RollingCheckpoint
from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizing import compute_task_count
from tallyweave.plans.skew import lookup_join


def connected_components(graph: Graph) -> DataFrame:
    """Return each vertex with its component's smallest id as ``label``, and the component ``size``.

    The graph is contracted level by level. Each task finds the local components of its partition,
    every vertex is assigned the root with the lowest random priority across tasks, and the edges
    between roots form the next level. As in randomized contraction (Boegeholz, Brand and Todor,
    2020), the number of levels is logarithmic in the size of the graph, regardless of its diameter.
    """
    labels_by_level = []
    checkpoint = RollingCheckpoint()
    for level in count():
        pairs = checkpoint(graph.pairs, n_pairs=F.count("*"))
        n_pairs = pairs.metrics["n_pairs"]
        n_tasks = compute_task_count(pairs.rows.sparkSession, n_pairs)
        is_last_level = n_tasks == 1 and n_pairs <= kernels.PIECE
        partitioned_pairs = pairs.rows.repartitionByRange(n_tasks, "src", "dst")
        roots = (
            pairs.rows.coalesce(1) if is_last_level else partitioned_pairs
        ).mapInArrow(
            partial(kernels.merge_links, seed=level),
            "vertex_id long, root long, priority long",
        )
        labels = roots.groupBy("vertex_id").agg(
            F.min_by("root", "priority").alias("label")
        )
        labels_by_level.append(materialize(labels))
        if is_last_level:
            break
        graph = Graph(contract_edges(pairs.rows, labels_by_level[-1]))

    labels = labels_by_level.pop()
    for fine_labels in reversed(labels_by_level):
        labels = materialize(relabel(fine_labels, labels))
    return label_by_min_vertex_id(labels, "label")


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels and drop self-loops. Duplicate edges are kept."""
    triplets = edge_triplets(labels.select("vertex_id", "label"), edges)
    return drop_self_loops(triplets.select("src_label", "dst_label").toDF("src", "dst"))


def relabel(labels: DataFrame, coarse_labels: DataFrame) -> DataFrame:
    """Remap each label by looking it up as a vertex in ``coarse_labels``. Keep it if unmatched."""
    label_mapping = coarse_labels.select("vertex_id", "label").toDF(
        "label", "new_label"
    )
    return lookup_join(labels, label_mapping, "label", how="left").select(
        "vertex_id", F.coalesce("new_label", "label").alias("label")
    )


def component_profiles(graph: Graph) -> DataFrame:
    """Return each component's size, edge count, highest-degree vertex, and whether it is a tree."""
    edges, degrees = to_undirected(graph)
    max_degree_vertex = F.min(F.struct(-F.col("degree"), "vertex_id"))
    return (
        connected_components(Graph(edges, degrees))
        .join(degrees, "vertex_id")
        .groupBy("label", "size")
        .agg(
            F.shiftright(F.sum("degree"), 1).alias("n_links"),
            max_degree_vertex["vertex_id"].alias("hub"),
            F.max("degree").alias("max_degree"),
        )
        .withColumn("is_tree", F.col("n_links") == F.col("size") - 1)
    )


def largest_component(graph: Graph) -> Graph:
    """Return the component with the most vertices, breaking ties by smallest vertex id."""
    labels = connected_components(graph)
    largest = labels.orderBy(F.desc("size"), "label").limit(1).select("label")
    vertices = materialize(
        labels.join(F.broadcast(largest), "label").select("vertex_id")
    )
    edges = lookup_join(
        materialize(graph.edges), vertices.toDF("src"), "src", how="left_semi"
    )
    return Graph(edges, vertices)


def label_by_min_vertex_id(vertices: DataFrame, *group_cols: str) -> DataFrame:
    """Return each vertex with the smallest id in its group as ``label``, and the group ``size``."""
    group_stats = vertices.groupBy(*group_cols).agg(
        F.min("vertex_id").alias("smallest"), F.count("*").alias("size")
    )
    joined = lookup_join(
        vertices.select("vertex_id", *group_cols), group_stats, *group_cols
    )
    return joined.select("vertex_id", F.col("smallest").alias("label"), "size")
