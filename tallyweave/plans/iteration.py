"""DataFrame iteration with checkpoints that truncate lineage and survive executor loss."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.plans.scratch import Saved, save

Step = Callable[[DataFrame], DataFrame]

ROUNDS_PER_SAVE = 5


class RollingCheckpoint:
    """Checkpoints successive loop states, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._previous: Saved | None = None

    def __call__(self, state: DataFrame, **metrics: Column) -> Saved:
        saved = save(state, **metrics)
        if self._previous:
            self._previous.discard()
        self._previous = saved
        return saved


def iterate_with_checkpoints(
    state: DataFrame, step: Step, rounds: int | None = None, **metrics: Column
) -> Iterator[Saved]:
    """Apply ``step`` for ``rounds`` iterations (indefinitely if None), yielding each checkpoint.

    Several iterations run as one query between checkpoints. ``step`` must therefore read its input
    only once, or the plan would double each iteration, and must leave a converged state unchanged.
    """
    remaining = math.inf if rounds is None else rounds
    checkpoint = RollingCheckpoint()
    while True:
        n_steps = min(remaining, ROUNDS_PER_SAVE)
        for _ in range(n_steps):
            state = step(state)
        saved = checkpoint(state, **metrics)
        yield saved
        state, remaining = saved.rows, remaining - n_steps
        if remaining <= 0:
            return


def iterate(
    state: DataFrame,
    step: Step,
    rounds: int | None = None,
    while_any: Column | None = None,
) -> DataFrame:
    """Apply ``step`` up to ``rounds`` times, or until no checkpointed row matches ``while_any``."""
    if rounds is None and while_any is None:
        raise ValueError("a loop needs a number of rounds or a condition")
    n_pending = F.count_if(F.lit(True) if while_any is None else while_any)
    for saved in iterate_with_checkpoints(state, step, rounds, pending=n_pending):
        if not saved.metrics["pending"]:
            break
    return saved.rows
