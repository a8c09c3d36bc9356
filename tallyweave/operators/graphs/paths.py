"""Shortest paths and reachability in directed graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.degrees import directed_degrees
from tallyweave.operators.graphs.graph import Graph
from tallyweave.operators.graphs.labels import DEFAULT_ROUNDS
from tallyweave.operators.graphs.propagation import propagate
from tallyweave.operators.graphs.relaxation import cache_edges_with_self_loops, relax
from tallyweave.plans.iteration import iterate
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join


def hop_distances(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return each vertex's ``hops`` from the nearest source and its shortest-path ``parent``.

    Both are null for unreachable vertices. Ties between parents go to the smallest id.
    """
    edges = materialize(graph.edges)
    distances = shortest_distances(edges.withColumn("length", F.lit(1.0)), sources)
    reachable = distances.select(
        "vertex_id", F.col("distance").cast("int").alias("hops")
    )
    parents = (
        lookup_join(edges, reachable.withColumnRenamed("vertex_id", "src"), "src")
        .groupBy(F.col("dst").alias("vertex_id"))
        .agg(F.min(F.struct("hops", "src"))["src"].alias("parent"))
    )
    return (
        graph.vertices.join(reachable, "vertex_id", "left")
        .join(parents, "vertex_id", "left")
        .withColumn("parent", F.when(F.col("hops") > 0, F.col("parent")))
    )


def shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``distance`` from the nearest source to each reachable vertex.

    Every edge must have a non-negative ``length``.
    """
    initial_distances = sources.select("vertex_id", F.lit(0.0).alias("distance"))
    length = F.when(F.col("length") >= 0, F.col("length")).otherwise(
        F.raise_error("every edge needs a length of at least 0")
    )
    validated_edges = edges.select("src", "dst", length.alias("length"))
    return relax(
        initial_distances,
        validated_edges,
        {"distance": F.col("distance") + F.col("length")},
    )


def find_max_degree_ancestors(graph: Graph, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Find each vertex's ``leader``: its highest out-degree ancestor within ``rounds`` hops.

    A vertex can be its own leader, and ties go to the smallest id. ``hops`` is the length of the
    shortest path from the leader.
    """

    def build_state(rank: Column, leader: Column, hops: Column) -> Column:
        """Build a state struct. States merge by minimum, so ``rank`` is the negated out-degree."""
        return F.struct(rank.alias("rank"), leader.alias("leader"), hops.alias("hops"))

    def send(src: Column, dst: Column) -> Column:
        candidate = build_state(src["rank"], src["leader"], src["hops"] + 1)
        return F.when(candidate < dst, candidate)

    sentinel = build_state(F.lit(1).cast("long"), F.lit(None).cast("long"), F.lit(0))
    initial_state = build_state(-F.col("out_degree"), F.col("vertex_id"), F.lit(0))
    return propagate(
        directed_degrees(graph).select("vertex_id", initial_state.alias("state")),
        graph.edges,
        send=send,
        merge=F.min,
        update=F.least,
        first_message=sentinel,
        max_rounds=rounds,
        wake_on="src",
    ).select(
        "vertex_id",
        "state.leader",
        (-F.col("state.rank")).alias("leader_degree"),
        "state.hops",
    )


def estimate_ancestor_counts(
    graph: Graph, rounds: int = DEFAULT_ROUNDS, log_registers: int = 9
) -> DataFrame:
    """Estimate how many vertices reach each vertex within ``rounds`` hops, including itself.

    Vertices propagate HyperLogLog sketches of their ancestors (HyperANF; Boldi, Rosa and Vigna,
    2011). The default sketch takes at most 552 bytes and has a standard error of 4.6%.
    """
    vertices = materialize(graph.vertices)
    initial_sketches = vertices.groupBy("vertex_id").agg(
        F.hll_sketch_agg("vertex_id", log_registers)
    )
    with cache_edges_with_self_loops(vertices, graph.edges) as edges_by_src:

        def merge_sketches(sketches: DataFrame) -> DataFrame:
            merged = (
                edges_by_src.join(sketches)
                .groupBy("dst")
                .agg(F.hll_union_agg("sketch"))
            )
            return merged.toDF("src", "sketch")

        sketches = iterate(
            initial_sketches.toDF("src", "sketch"), merge_sketches, rounds
        )
    # A sketch's running estimate depends on input order. A self-union forces the estimate to be
    # computed from the registers alone, which makes it deterministic.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return sketches.select(F.col("src").alias("vertex_id"), estimate.alias("est_reach"))
