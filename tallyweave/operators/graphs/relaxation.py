"""Iterative edge relaxation, used for minimum-label propagation and shortest paths."""

import operator
from collections.abc import Mapping
from contextlib import AbstractContextManager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.labels import merge_label
from tallyweave.operators import kernels
from tallyweave.operators.graphs.frontier import Frontier, iter_prune_intervals
from tallyweave.operators.graphs.graph import self_loops, drop_self_loops
from tallyweave.operators.graphs.shortcuts import add_shortcut_edges
from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizing import get_rows_per_task
from tallyweave.plans.skew import SpreadRows, lookup_join, pinned

# A run that has not converged after this many prune intervals is probably traversing a long chain.
SPANS_BEFORE_SHORTCUTS = 2


def relax(
    values: DataFrame,
    edges: DataFrame,
    message_exprs: Mapping[str, Column],
    rounds: int | None = None,
) -> DataFrame:
    """Lower each vertex value to the minimum of its incoming messages until convergence.

    Only vertices updated in the previous round send messages. Without a round limit, converged
    vertices and their edges are pruned. Slow-converging runs then get shortcut edges, or finish in
    a single task once the remaining edge count is small enough.

    Args:
        values: ``vertex_id`` and a column for each key of ``message_exprs``. Other vertices start
            without a value and are added once a message reaches them.
        edges: Distinct ``(src, dst)`` rows with any additional columns.
        message_exprs: For each value column, the message an edge sends its target: the source's
            value, plus the edge's non-negative ``length`` if it has one, or null for no message.
        rounds: The round limit, if any.
    """
    frontier = Frontier(values)
    edges = drop_self_loops(edges)

    def relax_once(active_edges: DataFrame, history: DataFrame) -> None:
        frontier.advance(find_improved_vertices(active_edges, history, message_exprs))

    if rounds is not None:
        frontier.run(edges, relax_once, rounds)
        return frontier.values()
    for n_intervals, interval in enumerate(iter_prune_intervals()):
        use_shortcuts = n_intervals >= SPANS_BEFORE_SHORTCUTS
        frontier.run(
            add_shortcut_edges(edges) if use_shortcuts else edges, relax_once, interval
        )
        if not frontier.size:
            break
        remaining = frontier.open_edges(edges, frontier.is_below_all_news())
        edges = remaining.rows
        if remaining.metrics["n_edges"] <= get_rows_per_task(edges.sparkSession):
            frontier.advance(
                _min_path_candidates(frontier.values(), edges, message_exprs)
            )
            break
    return frontier.values()


def find_improved_vertices(
    active_edges: DataFrame, history: DataFrame, message_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return the vertices improved by relaxing ``active_edges``, with their new values."""
    message_cols = {name: f"offered_{name}" for name in message_exprs}
    messages = active_edges.select(
        F.col("dst").alias("vertex_id"),
        *(message_exprs[name].alias(message_cols[name]) for name in message_exprs),
    )
    new_values = {
        name: merge_label(F.min(name), F.min(message_cols[name]))
        for name in message_exprs
    }
    changed = reduce(
        operator.or_,
        (~new_values[name].eqNullSafe(F.min(name)) for name in message_exprs),
    )
    return (
        history.unionByName(messages, allowMissingColumns=True)
        .groupBy("vertex_id")
        .agg(
            changed.alias("changed"),
            *(value.alias(name) for name, value in new_values.items()),
        )
        .filter("changed")
        .drop("changed")
    )


def cache_edges_with_self_loops(
    vertices: DataFrame, edges: DataFrame
) -> AbstractContextManager[SpreadRows]:
    """Cache the edges with one self-loop per vertex, so each receives its own value every round."""
    edges_with_loops = drop_self_loops(edges).unionByName(
        self_loops(vertices), allowMissingColumns=True
    )
    return pinned(edges_with_loops, "src")


def _min_path_candidates(
    values: DataFrame, edges: DataFrame, message_exprs: Mapping[str, Column]
) -> DataFrame:
    """Find each vertex's minimum over all paths in a small graph, using one task per value column."""
    src_values = values.withColumnRenamed("vertex_id", "src")
    edges_with_values = materialize(lookup_join(edges, src_values, "src", how="left"))

    def relax_column(name: str) -> DataFrame:
        dtype = values.schema[name].dataType.simpleString()
        zeroed = edges_with_values.withColumns(
            {"start": F.col(name), name: F.lit(0).cast(dtype)}
        )
        weighted_edges = zeroed.select(
            "src", "dst", "start", message_exprs[name].alias("step")
        )
        return (
            weighted_edges.filter(F.isnotnull("step"))
            .coalesce(1)
            .mapInArrow(kernels.lowest_offers, f"vertex_id long, offer {dtype}")
            .toDF("vertex_id", name)
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(relax_column, message_exprs),
    )
