"""Cohesive subgraphs of an undirected graph: triangles, k-cores and communities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.degrees import to_undirected
from tallyweave.operators.graphs.frontier import Frontier
from tallyweave.operators.graphs.graph import Graph, add_reverse_edges
from tallyweave.operators.graphs.labels import DEFAULT_ROUNDS, with_component_sizes
from tallyweave.operators.graphs.propagation import edge_triplets
from tallyweave.operators.graphs.relaxation import cache_edges_with_self_loops
from tallyweave.plans.iteration import iterate
from tallyweave.plans.scratch import save
from tallyweave.plans.sizing import repartition_by_work
from tallyweave.plans.skew import lookup_join


def find_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return each triangle once, as its vertices ``(a, b, c)``.

    Edges are oriented toward the higher-degree endpoint. This leaves hubs with almost no outgoing
    edges, and bounds every out-degree by the square root of twice the edge count. Triangles are
    then found by intersecting the out-neighbors of each edge's endpoints.
    """
    src_is_lower = F.col("src_degree") <= F.col("dst_degree")
    oriented_edges = edge_triplets(degrees, edges).select(
        F.when(src_is_lower, F.col("src")).otherwise(F.col("dst")).alias("a"),
        F.when(src_is_lower, F.col("dst")).otherwise(F.col("src")).alias("b"),
    )
    out_degree = F.array_size("of_a")
    neighbor = F.explode("of_a").alias("b")
    saved = save(
        oriented_edges.groupBy("a").agg(F.collect_list("b").alias("of_a")),
        n_comparisons=F.zeroifnull(F.sum(out_degree**2)),
    )
    out_neighbors = saved.rows.toDF("b", "of_b")
    wedge_centers = saved.rows.filter(out_degree > 1)
    candidate_edges = repartition_by_work(
        wedge_centers, saved.metrics["n_comparisons"], "a"
    ).select("*", neighbor)
    return lookup_join(
        candidate_edges, out_neighbors, "b", like=wedge_centers.select("a", neighbor)
    ).select("a", "b", F.explode(F.array_intersect("of_a", "of_b")).alias("c"))


def count_triangles(graph: Graph) -> DataFrame:
    """Return each vertex's ``degree``, ``n_triangles`` and local ``clustering`` coefficient."""
    edges, degrees = to_undirected(graph)
    triangle_vertices = find_triangles(edges, degrees).select(
        F.explode(F.array("a", "b", "c")).alias("vertex_id")
    )
    degree = F.col("degree").cast("double")
    n_triangles = F.zeroifnull("count")
    return degrees.join(
        triangle_vertices.groupBy("vertex_id").count(), "vertex_id", "left"
    ).select(
        "vertex_id",
        "degree",
        n_triangles.alias("n_triangles"),
        F.zeroifnull(F.try_divide(2 * n_triangles, degree * (degree - 1))).alias(
            "clustering"
        ),
    )


def k_core(graph: Graph, k: int) -> DataFrame:
    """Return each vertex and ``core_degree`` in the maximal subgraph with all degrees >= ``k``.

    Each round removes the vertices with degree below ``k``. Only those vertices send messages to
    their neighbors, and their edges are pruned from later rounds.
    """
    edges, degrees = to_undirected(graph)
    is_removed = F.col("degree") < k
    frontier = Frontier(degrees, sends=is_removed)

    def decrement_degrees(messages: DataFrame, states: DataFrame) -> None:
        decrements = messages.select(
            F.col("dst").alias("vertex_id"), F.lit(1).alias("lost")
        )
        frontier.advance(
            states.unionByName(decrements, allowMissingColumns=True)
            .groupBy("vertex_id")
            .agg(F.min("degree").alias("degree"), F.sum("lost").alias("lost"))
            .filter(~is_removed & F.isnotnull("lost"))
            .select("vertex_id", (F.col("degree") - F.col("lost")).alias("degree"))
        )

    frontier.settle(
        add_reverse_edges(edges), decrement_degrees, is_final=lambda: is_removed
    )
    return frontier.values().filter(~is_removed).toDF("vertex_id", "core_degree")


def detect_majority_communities(
    graph: Graph, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Return each vertex's community ``label`` and ``size`` after majority-vote label propagation.

    In each round a vertex takes the most frequent label among itself and its neighbors, breaking
    ties by smallest label.
    """
    edges, degrees = to_undirected(graph)
    seeds = degrees.select("vertex_id", "vertex_id").toDF("src", "label")
    most_frequent_label = F.min(F.struct(-F.col("count"), "label"))["label"]
    with cache_edges_with_self_loops(degrees, add_reverse_edges(edges)) as edges_by_src:

        def update_labels(labels: DataFrame) -> DataFrame:
            label_counts = edges_by_src.join(labels).groupBy("dst", "label").count()
            return (
                label_counts.groupBy("dst")
                .agg(most_frequent_label)
                .toDF("src", "label")
            )

        labels = iterate(seeds, update_labels, rounds)
    return with_component_sizes(labels.toDF("vertex_id", "label"))
