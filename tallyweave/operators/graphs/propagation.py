"""Pregel-style message passing with custom send, merge and update functions."""

from collections.abc import Callable
from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.plans.iteration import RollingCheckpoint
from tallyweave.plans.skew import HotKeys, lookup_join_each, pinned


def prefix_vertex_columns(
    vertices: DataFrame, endpoint: Literal["src", "dst"]
) -> DataFrame:
    """Rename vertex columns for a join on an edge endpoint, e.g. ``label`` to ``src_label``."""
    return vertices.toDF(
        *(endpoint if c == "vertex_id" else f"{endpoint}_{c}" for c in vertices.columns)
    )


def edge_triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Join edges to the columns of both endpoints, dropping edges with an unknown endpoint."""
    return lookup_join_each(
        edges,
        src=prefix_vertex_columns(vertices, "src"),
        dst=prefix_vertex_columns(vertices, "dst"),
    )


def propagate(
    states: DataFrame,
    edges: DataFrame,
    *,
    send: Callable[[Column, Column], Column],
    merge: Callable[[Column], Column],
    update: Callable[[Column, Column], Column],
    first_message: Column | None = None,
    max_rounds: int | None = None,
    wake_on: Literal["either", "src"] = "either",
) -> DataFrame:
    """Update ``(vertex_id, state)`` rows until no messages are sent or ``max_rounds`` is reached.

    Args:
        states: The initial state of each vertex, which may be a struct.
        edges: ``(src, dst)`` rows. ``send`` may reference any additional columns by name.
        send: Maps the source and target states to a message for the target, or null for none.
        merge: An aggregate function that combines the messages for one vertex.
        update: Maps a state and its merged message to the new state. Vertices that receive no
            message keep their state.
        first_message: A message delivered to every vertex before the first round.
        max_rounds: The round limit, if any.
        wake_on: After the first round, an edge is active only if ``either`` endpoint, or only if
            its ``src``, received a message in the previous round. ``src`` is much cheaper, and is
            sufficient when an update to the target can never trigger a new message from the source.
    """
    active_filters = {
        "either": F.col("src_active") | F.col("dst_active"),
        "src": F.col("src_active"),
    }
    if wake_on not in active_filters:
        raise ValueError(f"wake_on must be 'either' or 'src', not {wake_on!r}")
    state, message = F.col("state"), F.col("message")
    outgoing_message = send(F.col("src_state"), F.col("dst_state")).alias("message")
    new_state = (
        F.when(message.isNull(), state).otherwise(update(state, message)).alias("state")
    )
    initial_state = state if first_message is None else update(state, first_message)

    checkpoint = RollingCheckpoint()
    states = checkpoint(
        states.select(
            "vertex_id", initial_state.alias("state"), F.lit(True).alias("active")
        )
    ).rows
    with pinned(edges, "src") as edges_by_src:
        hot_dst_keys = HotKeys.of(edges_by_src.rows, "dst")
        for _ in count() if max_rounds is None else range(max_rounds):
            salted_edges = hot_dst_keys.scatter(
                edges_by_src.join(prefix_vertex_columns(states, "src"))
            )
            merged_messages = (
                salted_edges.join(prefix_vertex_columns(states, "dst"))
                .filter(active_filters[wake_on])
                .select(F.col("dst").alias("vertex_id"), outgoing_message)
                .filter(message.isNotNull())
                .groupBy("vertex_id")
                .agg(merge(message).alias("message"))
            )
            joined = states.join(merged_messages, "vertex_id", "left")
            saved = checkpoint(
                joined.select(
                    "vertex_id", new_state, message.isNotNull().alias("active")
                ),
                n_active=F.count_if("active"),
            )
            states = saved.rows
            if not saved.metrics["n_active"]:
                break
    return states.drop("active")
