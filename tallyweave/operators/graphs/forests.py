"""Minimum spanning forests and bridges (edges that belong to every spanning forest)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.components import connected_components
from tallyweave.operators.graphs.graph import Graph, add_reverse_edges, drop_self_loops
from tallyweave.operators.graphs.paths import hop_distances
from tallyweave.operators.graphs.propagation import edge_triplets
from tallyweave.plans.frames import union_all
from tallyweave.plans.iteration import RollingCheckpoint
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join

# Columns holding two independent 64-bit hashes of an edge.
_MARK_COLUMNS = ("mark_0", "mark_1")


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the ``(src, dst, length)`` edges of the minimum spanning forest, with ``src < dst``.

    Direction is ignored, only the shortest of any parallel edges is used, and ties are broken by
    ``src`` and then ``dst``. ``label`` is the smallest vertex id in the edge's component.

    In each round every tree selects its shortest edge to another tree, which at least halves the
    number of trees (Boruvka, 1926).
    """
    edge = F.struct(
        "length", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    )
    checkpoint = RollingCheckpoint()
    n_edges = F.count("*")
    cross_edges = checkpoint(
        drop_self_loops(edges).select("src", "dst", edge.alias("link")), n=n_edges
    )
    selected_by_round = [cross_edges.rows.limit(0)]
    while cross_edges.metrics["n"]:
        min_edge = F.min(F.struct("link", "dst")).alias("best")
        min_edge_per_tree = (
            add_reverse_edges(cross_edges.rows).groupBy("src").agg(min_edge)
        )
        selected_by_round.append(
            materialize(min_edge_per_tree.select("src", "best.dst", "best.link"))
        )
        trees = materialize(
            connected_components(Graph(selected_by_round[-1])).drop("size")
        )
        relabeled = edge_triplets(trees, cross_edges.rows).select(
            "src_label", "dst_label", "link"
        )
        by_tree_pair = drop_self_loops(relabeled.toDF("src", "dst", "link")).groupBy(
            "src", "dst"
        )
        cross_edges = checkpoint(
            by_tree_pair.agg(F.min("link").alias("link")), n=n_edges
        )

    selected_edges = (
        union_all(selected_by_round)
        .select("link.a", "link.b", "link.length")
        .toDF("src", "dst", "length")
    )
    forest = materialize(selected_edges.distinct())
    labels = connected_components(Graph(forest)).drop("size").toDF("src", "label")
    return lookup_join(forest, labels, "src")


def find_bridges(graph: Graph) -> DataFrame:
    """Return edges ``src < dst`` whose removal splits a component, with each side's vertex count.

    A spanning tree edge is a bridge if no other edge leaves the subtree below it. Each vertex gets
    the XOR of its incident edges' hashes, so a subtree's internal edges cancel out (Pritchard and
    Thurimella, 2011). Other edges cancel only with probability 2^-128.
    """
    edges = materialize(drop_self_loops(graph.pairs))
    components = materialize(connected_components(Graph(edges)))
    roots = components.filter(F.col("vertex_id") == F.col("label"))
    trees = hop_distances(Graph(add_reverse_edges(edges)), roots).select(
        "vertex_id", "parent"
    )
    edge_hashes = {
        name: F.xxhash64(F.lit(name), "src", "dst") for name in _MARK_COLUMNS
    }
    vertex_hashes = (
        add_reverse_edges(edges.withColumns(edge_hashes))
        .groupBy(F.col("src").alias("vertex_id"))
        .agg(*(F.bit_xor(name).alias(name) for name in _MARK_COLUMNS))
    )
    bridges = _aggregate_subtrees(trees.join(vertex_hashes, "vertex_id")).withColumns(
        {
            "src": F.least("vertex_id", "parent"),
            "dst": F.greatest("vertex_id", "parent"),
        }
    )
    for name, edge_hash in edge_hashes.items():
        bridges = bridges.filter(F.isnotnull("parent") & (F.col(name) == edge_hash))
    subtree_size = F.col("n_below")
    complement_size = F.col("size") - F.col("n_below")
    n_src_side = F.when(F.col("src") == F.col("vertex_id"), subtree_size).otherwise(
        complement_size
    )
    return bridges.join(components, "vertex_id").select(
        *("src", "dst", "label"),
        n_src_side.alias("n_src_side"),
        (F.col("size") - n_src_side).alias("n_dst_side"),
    )


def _aggregate_subtrees(vertices: DataFrame) -> DataFrame:
    """Compute the size (``n_below``) and XORed hashes of each vertex's subtree, including itself.

    Uses pointer jumping: in each round a vertex sends its totals to an ancestor twice as far up, so
    the number of rounds is logarithmic in the tree depth.
    """
    checkpoint = RollingCheckpoint()
    n_active = F.count("ancestor")
    initial_cols = {"n_below": F.lit(1).cast("long"), "ancestor": F.col("parent")}
    saved = checkpoint(vertices.withColumns(initial_cols), n_climbing=n_active)
    agg_exprs = [
        F.sum("n_below").alias("n_below"),
        *(F.bit_xor(name).alias(name) for name in _MARK_COLUMNS),
    ]
    while saved.metrics["n_climbing"]:
        next_ancestors = saved.rows.select("vertex_id", "ancestor").toDF(
            "ancestor", "further"
        )
        messages = saved.rows.select(
            F.col("ancestor").alias("vertex_id"), "n_below", *_MARK_COLUMNS
        )
        next_states = (
            lookup_join(saved.rows, next_ancestors, "ancestor", how="left")
            .unionByName(messages.dropna(), allowMissingColumns=True)
            .groupBy("vertex_id")
            .agg(
                F.max("parent").alias("parent"),
                F.max("further").alias("ancestor"),
                *agg_exprs,
            )
        )
        saved = checkpoint(next_states, n_climbing=n_active)
    return saved.rows.drop("ancestor")
