"""Frontier-based iteration, where each round processes only recently updated vertices."""

from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.plans.iteration import RollingCheckpoint
from tallyweave.plans.scratch import Saved, materialize, save
from tallyweave.plans.sizing import is_small, get_rows_per_task
from tallyweave.plans.skew import SpreadRows, lookup_join_each, pinned

# A round function takes the frontier's outgoing edges, joined with their source values, and the
# value history of their destinations. It must finish by advancing the frontier.
RoundFunction = Callable[[DataFrame, DataFrame], object]

# Number of rounds before edges are first pruned. The interval doubles after each pruning.
INITIAL_PRUNE_INTERVAL = 6

_COMPACTION_THRESHOLD = 12


class Frontier:
    """Tracks monotonically decreasing vertex values and the active vertices that propagate them.

    Each round saves only a delta, and a vertex's value is the minimum across all saved tables. Small
    frontiers are broadcast, which avoids shuffling the edges and the remaining values.
    """

    def __init__(self, values: DataFrame, sends: Column | None = None) -> None:
        """Initialize from ``vertex_id`` and value columns. ``sends`` selects updates to propagate."""
        self.names = values.drop("vertex_id").columns
        self._sends = F.lit(True) if sends is None else sends
        self._few = get_rows_per_task(values.sparkSession)
        self._tables: list[Saved] = []
        self._save_sent = RollingCheckpoint()
        self.advance(values)

    @property
    def size(self) -> int:
        """The number of active vertices in the next round."""
        return self._tables[-1].metrics["n_senders"]

    def senders(self) -> DataFrame:
        """Return the active vertices and their values."""
        return (
            self._tables[-1].rows.filter(self._sends).select("vertex_id", *self.names)
        )

    def values(self) -> DataFrame:
        """Return the current values of all vertices."""
        return self._least(self._tables)

    def advance(self, updates: DataFrame, **metrics: Column) -> Saved:
        """Save a round's vertex updates as a new delta."""
        delta = save(
            updates, n_rows=F.count("*"), n_senders=F.count_if(self._sends), **metrics
        )
        self._fold()
        self._tables.append(delta)
        return delta

    def spread(self, edges_by_src: SpreadRows) -> tuple[DataFrame, DataFrame]:
        """Return the active edges and value history to pass to the next round."""
        senders = self.senders().withColumnRenamed("vertex_id", "src")
        active_edges = edges_by_src.join(senders, n_rows=self.size)
        history = self._tables[0].together_with(*self._tables[1:])
        if self.size > self._few or is_small(history):
            return active_edges, history
        saved = self._save_sent(active_edges, n_rows=F.count("*"))
        if saved.metrics["n_rows"] <= self._few:
            targets = F.broadcast(saved.rows.select(F.col("dst").alias("vertex_id")))
            history = history.join(targets, "vertex_id", "left_semi")
        return saved.rows, history

    def run(self, edges: DataFrame, round_fn: RoundFunction, rounds: int) -> None:
        """Run up to ``rounds`` rounds, stopping early if the frontier is empty."""
        with pinned(edges, "src") as edges_by_src:
            for _ in range(rounds):
                if not self.size:
                    break
                round_fn(*self.spread(edges_by_src))

    def settle(
        self, edges: DataFrame, round_fn: RoundFunction, is_final: Callable[[], Column]
    ) -> None:
        """Run until the frontier is empty, periodically pruning the edges of converged vertices."""
        for rounds in iter_prune_intervals():
            self.run(edges, round_fn, rounds)
            if not self.size:
                return
            edges = self.open_edges(edges, is_final()).rows

    def open_edges(self, edges: DataFrame, is_final: Column) -> Saved:
        """Drop edges with a final, inactive endpoint. Save the rest with an ``n_edges`` metric."""
        converged = (
            self.values()
            .filter(is_final)
            .join(self.senders(), "vertex_id", "left_anti")
        )
        pruned_ids = materialize(converged.select("vertex_id"))
        remaining = lookup_join_each(
            edges,
            how="left_anti",
            src=pruned_ids.toDF("src"),
            dst=pruned_ids.toDF("dst"),
        )
        return save(remaining, n_edges=F.count("*"))

    def is_below_all_news(self) -> Column:
        """Build a predicate for vertices whose values are all at or below the frontier's minimums."""
        min_values = self.senders().agg(*map(F.min, self.names)).first()
        predicate = F.lit(True)
        for name, min_value in zip(self.names, min_values):
            if min_value is not None:
                predicate &= F.col(name) <= min_value
        return predicate

    def _fold(self) -> None:
        """Compact accumulated deltas, merging them into the base table once they outgrow it."""
        base_size, *delta_sizes = [
            table.metrics["n_rows"] for table in self._tables
        ] or [0]
        full_compaction = sum(delta_sizes) > max(base_size, self._few)
        if full_compaction or len(self._tables) >= _COMPACTION_THRESHOLD:
            to_compact = slice(0 if full_compaction else 1, None)
            self._tables[to_compact] = [
                save(self._least(self._tables[to_compact]), n_rows=F.count("*"))
            ]

    def _least(self, tables: list[Saved]) -> DataFrame:
        combined = tables[0].together_with(*tables[1:])
        return combined.groupBy("vertex_id").agg(
            *(F.min(name).alias(name) for name in self.names)
        )


def iter_prune_intervals() -> Iterator[int]:
    """Yield the number of rounds between edge prunings, doubling each time."""
    return (INITIAL_PRUNE_INTERVAL << n for n in count())
