"""Tests that query results remain correct under repeated executor loss."""

import threading
from contextlib import contextmanager

import pytest

from tallyweave.queries.catalog import QUERIES, get_reference_sql
from tests.helpers import assert_matches_sql


@contextmanager
def losing_executors(spark, every_seconds):
    """Simulate executor loss by periodically dropping all shuffle output and cached blocks."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def simulate_executor_loss():
        while not stop_event.wait(every_seconds):
            block_manager = spark_env.blockManager()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                block_manager.master().removeRdd(rdd_id, True)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
        assert thread.is_alive()
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.thorough
@pytest.mark.parametrize(
    "name",
    [
        "running_user_mean",
        "matrix_add_outer",
        "matrix_sorted_export",
        "sparse_matrix_multiply",
        "connected_components",
        "min_label_fixpoint",
        "pagerank",
    ],
)
def test_query_recovers_from_executor_loss(crowded, awkward_dir, name):
    with losing_executors(crowded, every_seconds=0.7):
        assert_matches_sql(
            QUERIES[name](crowded, awkward_dir), get_reference_sql(name), awkward_dir
        )
