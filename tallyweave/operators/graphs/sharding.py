"""Balanced graph partitioning with a small edge cut.

The graph is coarsened by multilevel label propagation (Meyerhenke, Sanders and Schulz, 2014).
Vertices are sorted by cluster and split into ranges of equal weight. Refinement then moves
individual vertices to the shard that holds most of their neighbours, subject to its capacity.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.numbers import div
from tallyweave.operators.graphs.degrees import to_undirected
from tallyweave.operators.graphs.graph import Graph, add_reverse_edges
from tallyweave.operators.graphs.relaxation import cache_edges_with_self_loops
from tallyweave.plans.iteration import RollingCheckpoint
from tallyweave.plans.ordering import add_running_sums
from tallyweave.plans.scratch import materialize, save
from tallyweave.plans.sizing import compute_task_count_for_memory
from tallyweave.plans.skew import HotKeys, SpreadRows, lookup_join

BALANCE_TOLERANCE = 0.1

_VOTING_ROUNDS_PER_LEVEL = 4
_REFINEMENT_ROUNDS = 2
# Coarsening stops when a level retains more than this fraction of the inter-cluster links.
_MAX_COARSENING_RATIO = 0.7


@dataclass(frozen=True)
class _Neighborhoods:
    """A cached symmetric graph with one self-loop per vertex and ``n_rows`` edges in total."""

    vertices: DataFrame
    by_source: SpreadRows
    hubs: HotKeys
    n_rows: int

    def around(self, labels: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each vertex's edges with its ``own_label``, ``weight`` and neighbour's ``label``.

        Edges are shuffled once by vertex, with hubs salted by label, so that aggregating them
        needs no further shuffle.
        """
        label_cols = ["label", *extra_cols]
        join_key = self.hubs.salted_key
        senders = labels.select(F.col("vertex_id").alias("src"), *label_cols)
        messages = self.by_source.join(senders, n_rows=self.n_rows).select(
            F.col("dst").alias("vertex_id"), *label_cols, "n_links"
        )
        own_labels = labels.withColumnsRenamed(
            {name: f"own_{name}" for name in label_cols}
        )
        n_partitions = compute_task_count_for_memory(
            labels.sparkSession, self.n_rows, work=2 * self.n_rows
        )
        receivers = (
            self.hubs.replicate(own_labels)
            .repartition(n_partitions, *join_key)
            .hint("shuffle_hash")
        )
        return (
            self.hubs.scatter(messages)
            .rows.repartition(n_partitions, *join_key)
            .join(receivers, join_key)
        )


@contextmanager
def _pin_neighborhoods(
    vertices: DataFrame, edges: DataFrame, n_rows: int
) -> Iterator[_Neighborhoods]:
    with cache_edges_with_self_loops(vertices, edges) as edges_by_src:
        targets = edges_by_src.rows.select("dst", "src").toDF("vertex_id", "label")
        hubs = (
            HotKeys.of(targets, "vertex_id")
            if edges_by_src.hot.salts
            else HotKeys(["vertex_id"])
        )
        # Force a sort-merge join: labels compress so well that Spark would broadcast millions.
        hinted_edges = SpreadRows(edges_by_src.rows.hint("merge"), edges_by_src.hot)
        yield _Neighborhoods(vertices, hinted_edges, hubs, n_rows)


def assign_balanced_shards(
    graph: Graph, n_shards: int, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Return each vertex's ``shard``, ``degree`` and number of cross-shard links, ``n_cut``.

    A vertex's weight is its degree plus 1. A shard's weight is at most ``1 + tolerance`` times the
    average, or the average plus one vertex. The assignment is deterministic.
    """
    if n_shards < 1:
        raise ValueError(f"a graph needs at least one shard, not {n_shards}")
    links, degrees = to_undirected(graph)
    vertex_weights = degrees.select("vertex_id", (F.col("degree") + 1).alias("weight"))
    total_weight = vertex_weights.agg(F.sum("weight")).first()[0] or 1
    edges = add_reverse_edges(links).withColumn("n_links", F.lit(1))

    with _pin_neighborhoods(vertex_weights, edges, total_weight) as neighborhoods:
        paths = _build_cluster_paths(
            _build_cluster_levels(
                neighborhoods, total_weight, limit=total_weight / n_shards
            )
        )
        cumulative_weights = add_running_sums(paths, [], ["path"], end=F.col("weight"))
        shard_id = div((F.col("end") - F.col("weight")) * n_shards, total_weight).cast(
            "int"
        )
        shards = materialize(
            cumulative_weights.select("vertex_id", "weight", shard_id.alias("label"))
        )
        for seed in range(_REFINEMENT_ROUNDS):
            shards = _refine_shards(
                neighborhoods,
                shards,
                n_shards,
                (1 + tolerance) * total_weight / n_shards,
                seed,
            )
        internal_links = _sum_link_counts(
            neighborhoods.around(shards).filter(_is_own_label())
        )
        degree = F.col("weight") - 1
        result = internal_links.select(
            "vertex_id", "label", degree, degree - F.col("n_links")
        )
        return materialize(result.toDF("vertex_id", "shard", "degree", "n_cut"))


def _build_cluster_levels(
    finest_graph: _Neighborhoods, total_weight: int, limit: float
) -> list[DataFrame]:
    """Coarsen the graph repeatedly and return each level's cluster assignments, finest first."""
    levels = []
    graph_context = nullcontext(finest_graph)
    prev_cut_size = total_weight
    for level in count():
        with graph_context as neighborhoods:
            levels.append(_cluster_vertices(neighborhoods, total_weight, limit, level))
            cut_edges = neighborhoods.around(levels[-1]).filter(~_is_own_label())
            cluster_edges = cut_edges.select("label", "own_label", "n_links").toDF(
                "src", "dst", "n_links"
            )
            edges = save(
                _sum_link_counts(cluster_edges), n=F.sum("n_links"), n_rows=F.count("*")
            )
        if (
            not edges.metrics["n"]
            or edges.metrics["n"] > _MAX_COARSENING_RATIO * prev_cut_size
        ):
            return levels
        vertices = save(
            _sum_weights_by_label(levels[-1]).toDF("vertex_id", "weight"),
            n_rows=F.count("*"),
        )
        n_rows = vertices.metrics["n_rows"] + edges.metrics["n_rows"]
        graph_context = _pin_neighborhoods(vertices.rows, edges.rows, n_rows)
        prev_cut_size = edges.metrics["n"]


def _build_cluster_paths(levels: list[DataFrame]) -> DataFrame:
    """Build each vertex's ``path`` through the hierarchy, from its coarsest cluster to itself."""
    paths = levels[-1].withColumn("path", F.array("label", "vertex_id")).drop("label")
    for finer_level in reversed(levels[:-1]):
        children = lookup_join(
            finer_level,
            paths.select("vertex_id", "path").toDF("label", "path"),
            "label",
        )
        child_path = F.array_append("path", F.col("vertex_id")).alias("path")
        paths = materialize(children.select("vertex_id", "weight", child_path))
    return paths


def _cluster_vertices(
    neighborhoods: _Neighborhoods, total_weight: int, limit: float, level: int
) -> DataFrame:
    """Assign each vertex to the cluster with the best modularity gain (actual minus expected links).

    Vertices move only to higher-ranked clusters in a random ordering, so no two swap clusters.
    """

    def cluster_rank(iteration: int, label_col: str, load_col: str) -> Column:
        label_hash = F.xxhash64(F.lit(level), F.lit(iteration), label_col)
        return F.struct(F.col(load_col) * int(iteration == 0), label_hash)

    weight, load = F.col("weight"), F.col("load")
    load_without_self = F.when(_is_own_label(), load - weight).otherwise(load)
    clusters = neighborhoods.vertices.withColumns(
        {"label": F.col("vertex_id"), "load": weight}
    )
    checkpoint = RollingCheckpoint()
    for iteration in range(_VOTING_ROUNDS_PER_LEVEL):
        if iteration:
            clusters = checkpoint(
                lookup_join(clusters, _sum_weights_by_label(clusters), "label")
            ).rows
        rank = cluster_rank(iteration, "label", "load")
        is_eligible = (rank > cluster_rank(iteration, "own_label", "own_load")) & (
            load + weight <= limit
        )
        candidate_edges = neighborhoods.around(clusters, "load").filter(
            _is_own_label() | is_eligible
        )
        # All clusters are singletons in the first round, so no aggregation is needed.
        candidates = _sum_link_counts(candidate_edges) if iteration else candidate_edges
        best = F.max(
            F.struct(
                F.zeroifnull("n_links") - load_without_self / total_weight * weight,
                rank,
                "label",
            )
        )
        assignments = candidates.groupBy("vertex_id").agg(
            F.max(weight).alias("weight"), best["label"].alias("label")
        )
        clusters = checkpoint(assignments).rows
    return clusters


def _refine_shards(
    neighborhoods: _Neighborhoods,
    shards: DataFrame,
    n_shards: int,
    capacity: float,
    seed: int,
) -> DataFrame:
    """Move vertices to shards where they have more links, highest gain per unit weight first."""
    best = F.max(F.struct("n_links", "label"))
    gain = best["n_links"] - F.max(F.when(_is_own_label(), F.col("n_links")))
    candidate_moves = (
        _sum_link_counts(neighborhoods.around(shards))
        .groupBy("vertex_id")
        .agg(
            best["label"].alias("goal"),
            F.max("weight").alias("weight"),
            gain.alias("gain"),
        )
        # Skip a quarter of the vertices so that neighbours do not oscillate between shards.
        .filter((F.col("gain") > 0) & (F.xxhash64(F.lit(seed), "vertex_id") % 4 != 0))
        .withColumn("turn", -F.col("gain") / F.col("weight"))
    )
    ranked_moves = add_running_sums(
        materialize(candidate_moves),
        ["goal"],
        ["turn", "vertex_id"],
        end=F.col("weight"),
    )
    loads = dict(_sum_weights_by_label(shards).collect())
    free_capacity = F.lit(
        np.array([capacity - loads.get(shard, 0) for shard in range(n_shards)])
    )
    moves = ranked_moves.filter(F.col("end") <= free_capacity[F.col("goal")]).select(
        "vertex_id", "goal"
    )
    reassigned = shards.join(moves, "vertex_id", "left").withColumn(
        "label", F.coalesce("goal", "label")
    )
    return materialize(reassigned.drop("goal"))


def _sum_link_counts(edges: DataFrame) -> DataFrame:
    """Sum ``n_links``, grouping by all other columns. Self-loops contribute zero."""
    n_links = F.zeroifnull(F.sum("n_links")).alias("n_links")
    return edges.groupBy(*edges.drop("n_links").columns).agg(n_links)


def _is_own_label() -> Column:
    return F.col("label") == F.col("own_label")


def _sum_weights_by_label(labels: DataFrame) -> DataFrame:
    return labels.groupBy("label").agg(F.sum("weight").alias("load"))
