"""Vertex ranking with PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.degrees import directed_degrees
from tallyweave.operators.graphs.graph import Graph
from tallyweave.plans.iteration import RollingCheckpoint
from tallyweave.plans.skew import pinned


def pagerank(graph: Graph, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Compute each vertex's PageRank ``score`` after ``rounds`` rounds from a uniform start.

    Scores sum to 1. Dangling vertices (no outgoing edges) distribute their score to all vertices.
    """
    # Scores are scaled to average 1 inside the loop, so the first checkpoint needs no vertex count.
    dangling_mass = F.zeroifnull(
        F.sum(F.when(F.col("out_degree") == 0, F.col("score")))
    )
    checkpoint = RollingCheckpoint()
    initial_scores = directed_degrees(graph).select(
        "vertex_id", "out_degree", F.lit(1.0).alias("score")
    )
    saved = checkpoint(initial_scores, stranded=dangling_mass, n_vertices=F.count("*"))
    n_vertices = max(saved.metrics["n_vertices"], 1)

    with pinned(graph.edges, "src") as edges_by_src:
        for _ in range(rounds):
            shares = saved.rows.select("vertex_id", F.try_divide("score", "out_degree"))
            contributions = edges_by_src.join(shares.toDF("src", "share")).select(
                "dst", F.lit(0), "share"
            )
            vertices = saved.rows.select(
                "vertex_id", "out_degree", F.lit(0.0).alias("share")
            )
            base_score = 1 - damping + damping * saved.metrics["stranded"] / n_vertices
            scores = (
                vertices.union(contributions)
                .groupBy("vertex_id")
                .agg(
                    F.max("out_degree").alias("out_degree"),
                    (base_score + damping * F.sum("share")).alias("score"),
                )
            )
            saved = checkpoint(scores, stranded=dangling_mass)
    return saved.rows.select("vertex_id", (F.col("score") / n_vertices).alias("score"))
