"""Minimum-label propagation directly on ``(vertex_id, neighbors)`` rows.

Each round joins one row per adjacency list rather than one per edge, and explodes only the lists of
``active`` vertices: those whose label decreased in the previous round. Their messages are partially
aggregated to one per target before the shuffle.

The adjacency rows are scanned more than once, so they should come from a materialized table.
"""

from contextlib import AbstractContextManager
from functools import partial
from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.labels import merge_label
from tallyweave.operators.graphs.graph import to_edges
from tallyweave.operators.graphs.labels import (
    DEFAULT_LABEL,
    DEFAULT_ROUNDS,
    add_missing_vertices,
    seed_labels,
)
from tallyweave.plans.iteration import RollingCheckpoint, iterate
from tallyweave.plans.skew import HotKeys, SpreadRows, pinned


def fixed_round_labels(
    adjacency: DataFrame,
    rounds: int | None = DEFAULT_ROUNDS,
    undeclared: Literal["adopt", "drop"] = "adopt",
) -> DataFrame:
    """Propagate labels for ``rounds`` rounds, seeded from the ids that have an adjacency row.

    An undeclared neighbor (one without a row) never uses its own id as a label. With ``adopt`` it
    takes the smallest label it receives; with ``drop`` it is excluded from the result.
    """
    if undeclared not in ("adopt", "drop"):
        raise ValueError(f"undeclared must be 'adopt' or 'drop', not {undeclared!r}")
    states = _run_rounds(adjacency, rounds)
    result = states if undeclared == "adopt" else states.filter("declared")
    return result.select("vertex_id", "label")


def early_stop_labels(
    adjacency: DataFrame,
    max_rounds: int | None = DEFAULT_ROUNDS,
    default_label: int = DEFAULT_LABEL,
) -> DataFrame:
    """Propagate only labels that changed in the previous round, stopping early on convergence.

    A neighbor without an adjacency row starts with ``default_label``.
    """
    seeds = add_missing_vertices(
        seed_labels(adjacency), to_edges(adjacency), default_label
    )
    checkpoint = RollingCheckpoint()
    saved = checkpoint(activate_all_vertices(seeds))
    with cache_adjacency_lists(adjacency) as lists:
        for _ in count() if max_rounds is None else range(max_rounds):
            saved = checkpoint(
                label_round(lists, saved.rows), n_active=F.count_if("active")
            )
            if not saved.metrics["n_active"]:
                break
    return saved.rows.select("vertex_id", "label")


def compare_undeclared_policies(
    adjacency: DataFrame, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Count the vertices per label under each of the three policies for undeclared neighbors.

    An undeclared neighbor has no outgoing edges and cannot affect other labels, so a single
    propagation run covers all three policies.
    """
    if rounds < 1:
        raise ValueError(
            f"the rules can be compared after one round or more, not {rounds}"
        )
    label = F.col("label")
    declared = F.col("declared")
    label_by_policy = {
        "n_staged": label,
        "n_declared": F.when(declared, label),
        "n_early_stop": merge_label(label, F.when(~declared, DEFAULT_LABEL)),
    }
    return (
        _run_rounds(adjacency, rounds)
        .select(*(value.alias(policy) for policy, value in label_by_policy.items()))
        .unpivot([], list(label_by_policy), "rule", "label")
        .filter(label.isNotNull())
        .groupBy("label")
        .agg(
            *(
                F.count_if(F.col("rule") == policy).alias(policy)
                for policy in label_by_policy
            )
        )
        .withColumn("agree", F.least(*label_by_policy) == F.greatest(*label_by_policy))
    )


def activate_all_vertices(labels: DataFrame) -> DataFrame:
    """Mark every vertex as active, so that all of them send their label in the first round."""
    return labels.withColumn("active", F.lit(True))


def cache_adjacency_lists(adjacency: DataFrame) -> AbstractContextManager[SpreadRows]:
    """Partition and cache the adjacency lists for reuse by rounds that run as separate queries."""
    lists = adjacency.select("vertex_id", "neighbors").distinct()
    return pinned(lists, "vertex_id", weight=_message_count())


def label_round(lists: SpreadRows, states: DataFrame) -> DataFrame:
    """Run one propagation round and return ``(vertex_id, label, active, declared)`` rows."""
    is_self_message = F.col("pos") == 0
    recipients = F.coalesce(F.when(F.col("active"), F.col("neighbors")), F.array())
    messages = lists.join(states, "right").select(
        "label",
        F.isnotnull("neighbors").alias("has_list"),
        F.concat(F.array("vertex_id"), recipients).alias("targets"),
    )
    min_label = F.min("label")
    previous_label = F.min(F.when(is_self_message, F.col("label")))
    return (
        messages.select(
            "label", "has_list", F.posexplode_outer("targets").alias("pos", "vertex_id")
        )
        .groupBy("vertex_id")
        .agg(
            min_label.alias("label"),
            (~min_label.eqNullSafe(previous_label)).alias("active"),
            F.bool_or(is_self_message & F.col("has_list")).alias("declared"),
        )
    )


def _run_rounds(adjacency: DataFrame, rounds: int | None) -> DataFrame:
    """Run several rounds per query. They reuse one shuffle of the lists, so no cache is needed."""
    lists = adjacency.select("vertex_id", "neighbors")
    hot_keys = HotKeys.of(lists, "vertex_id", weight=_message_count())
    if hot_keys.salts:
        # Deduplicate first, because salting cannot spread identical rows across partitions.
        lists = lists.distinct()
    # Force a sort-merge join: broadcasting the lists would explode all edges in the few tasks that
    # process the labels.
    salted_lists = SpreadRows(hot_keys.scatter(lists).rows.hint("merge"), hot_keys)
    initial_states = activate_all_vertices(seed_labels(adjacency)).withColumn(
        "declared", F.lit(True)
    )
    return iterate(
        initial_states,
        partial(label_round, salted_lists),
        rounds,
        while_any=F.col("active"),
    )


def _message_count() -> Column:
    return F.array_size("neighbors") + 1
