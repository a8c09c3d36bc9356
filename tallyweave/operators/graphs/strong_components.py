"""Strongly connected components (SCCs) of a directed graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.components import (
    connected_components,
    contract_edges,
    label_by_min_vertex_id,
    relabel,
)
from tallyweave.operators.graphs.graph import (
    Graph,
    add_reverse_edges,
    find_reciprocal_edges,
    drop_self_loops,
)
from tallyweave.operators.graphs.propagation import edge_triplets
from tallyweave.operators.graphs.relaxation import relax
from tallyweave.plans.frames import union_all
from tallyweave.plans.iteration import RollingCheckpoint
from tallyweave.plans.scratch import materialize

# Independent random vertex orderings evaluated in a single search. Each additional ordering
# increases the message size but prunes more edges, so fewer searches are needed.
_PRIORITY_ORDERINGS = range(4)


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return each vertex with its SCC's ``label`` (the minimum vertex id) and ``size``.

    Reciprocal edges are contracted first. In the remaining graph, each vertex gets the minimum
    random priority among its ancestors and among its descendants. If the two are equal, they
    identify its SCC. Vertices that differ in either value cannot share an SCC, so the edges
    between them are pruned and the search repeats on all remaining subgraphs in parallel.
    """
    edges = materialize(drop_self_loops(graph.edges))
    initial_labels = materialize(
        connected_components(Graph(find_reciprocal_edges(edges), graph.vertices))
    )

    resolved, checkpoint = [], RollingCheckpoint()
    remaining = checkpoint(
        contract_edges(edges, initial_labels).distinct(), n_edges=F.count("*")
    )
    while remaining.metrics["n_edges"]:
        search_result = _search_components(remaining.rows, seed=len(resolved))
        resolved.append(search_result.filter(F.isnotnull("group")))
        active_edges = edge_triplets(search_result, remaining.rows).filter(
            (F.col("src_lowest") == F.col("dst_lowest")) & F.isnull("src_group")
        )
        remaining = checkpoint(active_edges.select("src", "dst"), n_edges=F.count("*"))

    if not resolved:
        return initial_labels
    scc_labels = label_by_min_vertex_id(union_all(resolved), "group")
    return label_by_min_vertex_id(
        materialize(relabel(initial_labels, scc_labels)), "label"
    )


def _search_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return each vertex's ``lowest`` ancestor/descendant priorities and ``group``, if resolved."""

    def component_id(ordering: int) -> Column:
        upstream_min = F.col(f"up_{ordering}")
        downstream_min = F.col(f"down_{ordering}")
        return F.when(
            upstream_min == downstream_min,
            F.array(F.lit(seed), F.lit(ordering), upstream_min),
        )

    priorities, messages = {}, {}
    for ordering in _PRIORITY_ORDERINGS:
        for name, is_reverse in [(f"up_{ordering}", False), (f"down_{ordering}", True)]:
            # For a fixed seed the hash of a single long is one-to-one, so priorities never tie.
            priorities[name] = F.xxhash64(F.lit(seed), F.lit(ordering), "vertex_id")
            messages[name] = F.when(F.col("is_reverse") == is_reverse, F.col(name))

    initial_state = Graph(edges).vertices.withColumns(priorities)
    return relax(
        initial_state, add_reverse_edges(edges, flag="is_reverse"), messages
    ).select(
        "vertex_id",
        F.array(*messages).alias("lowest"),
        F.coalesce(*map(component_id, _PRIORITY_ORDERINGS)).alias("group"),
    )
