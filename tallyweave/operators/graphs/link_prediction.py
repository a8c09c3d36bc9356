"""Link prediction based on vertex degree and two-hop path strength."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.cohesion import find_triangles
from tallyweave.operators.graphs.degrees import to_undirected
from tallyweave.operators.graphs.graph import (
    Graph,
    ascending,
    add_reverse_edges,
    drop_self_loops,
)
from tallyweave.operators.graphs.propagation import edge_triplets
from tallyweave.plans.ordering import add_row_numbers, add_running_sums, top_k_per_group
from tallyweave.plans.scratch import materialize, save
from tallyweave.plans.sizing import repartition_by_work
from tallyweave.plans.skew import lookup_join


def suggest_links(graph: Graph, k: int = 5) -> DataFrame:
    """Return the ``k`` most likely new neighbours ``dst`` for each vertex ``src``.

    New links tend to attach to hubs or close triangles. The first ``place`` goes to the
    highest-degree candidate, followed by the endpoints of the strongest two-hop paths. Other
    high-degree vertices fill any remaining places. Both rankings are exact, and neither
    enumerates all pairs of a hub's neighbours.
    """
    links, degrees = to_undirected(graph)
    ranked = add_row_numbers(degrees, [F.desc("degree"), "vertex_id"], "rank")
    saved = save(
        edge_triplets(
            ranked, add_reverse_edges(_count_common_neighbors(links, degrees))
        ),
        n_paths=F.zeroifnull(F.sum(_search_depth(k))),
    )
    triplets = saved.rows

    # Path scores lie between 0 and 1, so they rank below the top degree candidate and above the rest.
    score = F.when(F.col("place") == 1, 2.0).otherwise(-F.col("place"))
    candidates = (
        _find_top_degree_candidates(triplets, ranked, k)
        .select("src", "dst", score.alias("score"))
        .unionByName(
            _find_strongest_two_hop_paths(triplets, k, saved.metrics["n_paths"])
        )
        .groupBy("src", "dst")
        .agg(F.max("score").alias("score"))
    )
    top_k = top_k_per_group(
        _drop_existing_links(candidates, triplets), ["src"], [F.desc("score"), "dst"], k
    )
    return top_k.select("src", "place", "dst")


def _count_common_neighbors(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return each link with ``n_shared``, the number of triangles that contain it."""
    triangle_edges = F.stack(F.lit(3), "a", "b", "b", "c", "a", "c").alias("src", "dst")
    return materialize(
        ascending(find_triangles(links, degrees).select(triangle_edges))
        .unionByName(links)
        .groupBy("src", "dst")
        .agg((F.count("*") - 1).alias("n_shared"))
    )


def _find_strongest_two_hop_paths(
    triplets: DataFrame, k: int, n_paths: int
) -> DataFrame:
    """Return a superset of each vertex's top ``k`` two-hop paths, by product of edge strengths.

    An edge's strength is the normalized neighbourhood overlap of its endpoints.
    """
    degree_norm = F.sqrt((F.col("src_degree") + 1.0) * (F.col("dst_degree") + 1.0))
    triplets = triplets.withColumn("strength", (F.col("n_shared") + 1) / degree_norm)
    second_hops = add_running_sums(
        triplets.select("src", "dst", "strength"),
        ["src"],
        [F.desc("strength"), "dst"],
        nth=F.lit(1),
    ).toDF("via", "dst", "second", "nth")

    def explode_ranks(first_hops: DataFrame) -> DataFrame:
        ranks = F.explode(F.sequence(F.lit(1), _search_depth(k)))
        return first_hops.select("src", "dst", "strength", ranks).toDF(
            "src", "via", "first", "nth"
        )

    repartitioned = repartition_by_work(triplets, n_paths, "src", "dst")
    return lookup_join(
        explode_ranks(repartitioned),
        second_hops,
        "via",
        "nth",
        like=explode_ranks(triplets),
    ).select("src", "dst", (F.col("first") * F.col("second")).alias("score"))


def _search_depth(k: int) -> Column:
    """Return how many of the strongest edges from ``dst`` cover the top ``k`` candidates.

    Only the edges back to ``src`` and to common neighbours yield no candidate.
    """
    return F.least(F.col("n_shared") + k + 1, "dst_degree")


def _find_top_degree_candidates(
    triplets: DataFrame, ranked: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` highest-degree candidates for each vertex.

    They lie within the first ``k + 1 + degree`` ranks, each at most ``k + 1`` ranks after the top
    of the ranking or after one of the vertex's neighbours.
    """
    neighbor_ranks = triplets.filter(
        F.col("dst_rank") <= F.col("src_degree") + k
    ).select("src", "dst_rank")
    start_ranks = neighbor_ranks.union(ranked.select("vertex_id", F.lit(-1)))
    next_ranks = F.explode(F.sequence(F.col("dst_rank") + 1, F.col("dst_rank") + k + 1))
    candidate_ranks = start_ranks.select("src", next_ranks.alias("rank"))
    candidates = lookup_join(
        candidate_ranks, ranked.select(F.col("vertex_id").alias("dst"), "rank"), "rank"
    )
    return top_k_per_group(
        _drop_existing_links(candidates.distinct(), triplets), ["src"], ["rank"], k
    )


def _drop_existing_links(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    return drop_self_loops(candidates).join(edges, ["src", "dst"], "left_anti")
