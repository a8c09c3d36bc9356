"""Convergence diagnostics for minimum-label propagation, including errors from a round limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.components import connected_components
from tallyweave.operators.graphs.frontier import Frontier
from tallyweave.operators.graphs.graph import Graph
from tallyweave.operators.graphs.labels import (
    DEFAULT_ROUNDS,
    min_labels,
    seed_labels,
    propagate_labels,
)
from tallyweave.plans.frames import create_local_dataframe
from tallyweave.plans.scratch import Saved, materialize
from tallyweave.plans.skew import HotKeys


def measure_round_limit_errors(graph: Graph, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Count distinct labels and mislabeled vertices per true ``component`` after ``rounds``."""
    true_components = connected_components(graph).withColumnRenamed(
        "label", "component"
    )
    return (
        propagate_labels(seed_labels(graph.vertices), graph.edges, rounds)
        .join(true_components, "vertex_id")
        .groupBy("component", "size")
        .agg(
            F.count_distinct("label").alias("n_labels"),
            F.count_if(F.col("label") != F.col("component")).alias("n_wrong"),
        )
    )


def trace_propagation(graph: Graph) -> DataFrame:
    """Return per-round counts of label-lowering messages, changed vertices and remaining labels.

    The trace ends with the first round that sends no such messages.
    """
    edges = materialize(graph.edges)
    frontier = Frontier(seed_labels(graph.vertices))
    hot_dst_keys = HotKeys.of(edges, "dst")
    n_labels, changes_by_round = frontier.size, []

    def update_labels(messages: DataFrame, states: DataFrame) -> None:
        candidates = hot_dst_keys.scatter(messages).join(
            min_labels(states).toDF("dst", "old_label")
        )
        changes = (
            candidates.filter(F.col("label") < F.col("old_label"))
            .groupBy(F.col("dst").alias("vertex_id"), "old_label")
            .agg(F.min("label").alias("label"), F.count("*").alias("n_messages"))
            .withColumn("round_no", F.lit(len(changes_by_round) + 1))
        )
        changes_by_round.append(
            frontier.advance(changes, n_messages=F.zeroifnull(F.sum("n_messages")))
        )

    frontier.settle(edges, update_labels, frontier.is_below_all_news)
    eliminated_counts = (
        _count_eliminated_labels(changes_by_round) if changes_by_round else {}
    )
    trace = []
    for round_no, changes in enumerate(changes_by_round, 1):
        n_labels -= eliminated_counts.get(round_no, 0)
        trace.append(
            (
                round_no,
                changes.metrics["n_messages"],
                changes.metrics["n_rows"],
                n_labels,
            )
        )
    schema = "round_no int, n_messages long, n_changed long, n_labels long"
    return create_local_dataframe(edges.sparkSession, trace or [(1, 0, 0, 0)], schema)


def _count_eliminated_labels(changes_by_round: list[Saved]) -> dict[int, int]:
    """Count the labels that lost their last vertex in each round. Each label starts with one."""
    deltas = F.stack(F.lit(2), "old_label", F.lit(-1), "label", F.lit(1)).alias(
        "moved", "holders"
    )
    net_changes = (
        changes_by_round[0]
        .together_with(*changes_by_round[1:])
        .select(deltas, "round_no")
        .groupBy("moved")
        .agg(F.sum("holders").alias("gained"), F.max("round_no").alias("round_no"))
    )
    return dict(
        net_changes.filter(F.col("gained") < 0).groupBy("round_no").count().collect()
    )
