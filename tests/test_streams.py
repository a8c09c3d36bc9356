"""Tests for streaming jobs with duplicate delivery, late-arriving data and restarts."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tallyweave.operators.ratings.sessions import (
    aggregate_activity_slots,
    merge_slots_into_sessions,
)
from tallyweave.sources.tables import SCHEMAS
from tallyweave.streaming.feeds import read_parquet_stream, read_text_stream
from tallyweave.streaming.graphs import ConnectedComponentsJob, VertexDegreesJob
from tallyweave.streaming.matrices import MatrixSumJob
from tallyweave.streaming.ratings import (
    RatingHistogramJob,
    LogUserTotalsJob,
    WeeklyMovieRatingsJob,
    RatingSessionsJob,
)
from tests.helpers import make_graph, rows, stopping_before_commit, table, write_text

MONDAY = datetime(2024, 1, 1)


def at(minutes):
    return MONDAY + timedelta(minutes=minutes)


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def run_with_restart(spark, tmp_path):
    """Run a job on two micro-batches, interrupt it before the second commits, then restart it."""
    input_dir = str(tmp_path / "inbox")

    def run(job, table_name, first_batch, second_batch):
        def process_available():
            return rows(
                job.catch_up(read_parquet_stream(spark, input_dir, SCHEMAS[table_name]))
            )

        table(spark, table_name, first_batch).write.parquet(f"{input_dir}/first")
        committed_rows = process_available()
        table(spark, table_name, second_batch).write.parquet(f"{input_dir}/second")
        with stopping_before_commit("stream-1"):
            process_available()
        assert rows(job.result()) == committed_rows
        return process_available()

    return run


def test_histogram_removes_user_from_previous_bucket(spark, state, run_with_restart):
    first_batch = [(1, 7, 1, 1.0, MONDAY, MONDAY), (2, 8, 1, 5.0, MONDAY, MONDAY)]
    second_batch = [first_batch[0], (3, 7, 1, 4.0, datetime(1999, 1, 1), MONDAY)]
    job = RatingHistogramJob(spark, state)
    assert run_with_restart(job, "ratings", first_batch, second_batch) == [
        (2.5, 1),
        (5, 1),
    ]


def test_most_duplicates_are_dropped_before_state_store(spark, state, tmp_path):
    records = [(1, 7, 1, 1.0, MONDAY, MONDAY)] * 5000 + [(2, 7, 1, 4.0, MONDAY, MONDAY)]
    input_dir = str(tmp_path / "inbox")
    job = RatingHistogramJob(spark, state)
    table(spark, "ratings", records).repartition(4).write.parquet(input_dir)
    query = job.start(read_parquet_stream(spark, input_dir, SCHEMAS["ratings"]))
    query.awaitTermination()
    operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert (
        0
        < sum(op.customMetrics.get("numDroppedDuplicateRows", 0) for op in operators)
        < 4
    )
    assert rows(job.result()) == [(2.5, 1)]


def test_late_rating_updates_weekly_aggregate(spark, state, run_with_restart):
    first_batch = [
        (1, 7, 1, 1.0, at(-1), at(-1 + 24 * 60)),
        (2, 7, 1, 5.0, MONDAY, MONDAY),
    ]
    second_batch = [first_batch[1], (3, 7, 1, 4.0, at(-1), at(24 * 60))]
    assert run_with_restart(
        WeeklyMovieRatingsJob(spark, state), "ratings", first_batch, second_batch
    ) == [
        (1, date(2023, 12, 25), 2, 2.5, 1),
        (1, date(2024, 1, 1), 1, 5, 0),
    ]


def test_late_rating_merges_two_sessions(spark, state, run_with_restart):
    first_batch = [
        (n, 7, 1, 1.0, at(minutes), MONDAY) for n, minutes in enumerate([5, 65, 96])
    ]
    second_batch = [first_batch[0], (9, 7, 1, 4.0, at(35), at(90_000))]
    assert run_with_restart(
        RatingSessionsJob(spark, state), "ratings", first_batch, second_batch
    ) == [
        (7, at(5), at(65), 3, 2),
        (7, at(96), at(96), 1, 1),
    ]


def test_sessions_span_week_boundaries(spark):
    week_minutes = 7 * 24 * 60
    sessions = [
        [-30, 0],
        [100],
        [week_minutes - 1, week_minutes + 29],
        [2 * week_minutes - 1],
        [2 * week_minutes + 30],
        range(3 * week_minutes - 90, 5 * week_minutes + 90, 30),
    ]
    records = [(n, 7, 1, 2.0, at(n), MONDAY) for minutes in sessions for n in minutes]
    assert rows(
        merge_slots_into_sessions(
            aggregate_activity_slots(table(spark, "ratings", records))
        )
    ) == [(7, at(minutes[0]), at(minutes[-1]), len(minutes), 2) for minutes in sessions]


def test_matrix_sum_ignores_stale_writes(spark, state, run_with_restart):
    first_batch = [(5, "A", 0, 0, 1.0), (2, "B", 0, 0, 10.0), (3, "B", 1, 1, 7.0)]
    second_batch = [
        (1, "A", 0, 0, 99.0),
        (4, "B", 0, 0, -1.0),
        (9, "X", 0, 0, 5.0),
        (8, "B", 1, 1, None),
    ]
    job = MatrixSumJob(spark, state, "A", "B")
    assert run_with_restart(job, "matrix_cells", first_batch, second_batch) == [
        (0, 0, 0, 5),
        (1, 1, 7, 3),
    ]


def test_degrees_reflect_latest_edge_update(spark, state, run_with_restart):
    job = VertexDegreesJob(spark, state)
    job.tables.initialize(make_graph(spark, [(1, 2), (1, 3)]))
    first_batch = [(1, 1, 2, "remove", at(5)), (2, 1, 3, "add", at(5))]
    second_batch = [(3, 1, 2, "add", at(1)), (4, 3, 3, "add", at(1))]
    assert run_with_restart(job, "edge_updates", first_batch, second_batch) == [
        (1, 1, 0),
        (3, 1, 2),
    ]


def test_components_merge_and_never_split(spark, state, run_with_restart):
    job = ConnectedComponentsJob(spark, state)
    job.tables.initialize(make_graph(spark, [(1, 2), (3, 4)], [9]))
    first_batch = [(1, 4, 2, "add", MONDAY), (2, 1, 2, "remove", MONDAY)]
    second_batch = [(3, 0, 3, "add", MONDAY), (4, 7, 7, "add", MONDAY)]
    assert run_with_restart(job, "edge_updates", first_batch, second_batch) == [
        (0, 5),
        (7, 1),
        (9, 1),
    ]


def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, state, tmp_path
):
    job = LogUserTotalsJob(spark, state)
    input_dir = tmp_path / "inbox"
    write_text(input_dir / "a.txt", ["1:", "7,1", "007,2", "junk,"])
    assert rows(job.catch_up(read_text_stream(spark, str(input_dir)))) == [
        (7, 2, 3, 15)
    ]
    for commit_file in (tmp_path / "state" / "progress" / "commits").iterdir():
        commit_file.unlink()
    write_text(input_dir / "b.txt", ["7,2"])
    assert rows(job.catch_up(read_text_stream(spark, str(input_dir)))) == [
        (7, 3, 5, 16)
    ]


def test_resumed_backfill_does_not_double_count_files(spark, state):
    lines_df = table(
        spark, "rating_lines", [(n, f"{n}.txt", f"7,{n}") for n in (1, 2, 3)]
    )
    job = LogUserTotalsJob(spark, state)
    with stopping_before_commit("stream-1"):
        job.backfill(lines_df)
    assert rows(job.backfill(lines_df)) == [(7, 3, 6, 20)]
    assert job.table.batches() == ["stream-0", "stream-1", "stream-2"]


def test_backfill_splits_table_into_multiple_batches(spark, state):
    writes_df = table(
        spark, "matrix_cells", [(n, "A", 0, 0, float(n)) for n in range(9)]
    )
    job = MatrixSumJob(spark, state, "A", "B")
    assert rows(job.backfill(writes_df.coalesce(1))) == [(0, 0, 8, 8)]
    assert len(job.table.batches()) == 3


def test_state_store_uses_rocksdb_and_all_shuffle_partitions_without_changing_session(
    spark, state
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    MatrixSumJob(spark, state, "A", "B").backfill(
        table(spark, "matrix_cells", [(1, "A", 0, 0, 1.0)])
    )
    changelogs = Path(state).glob("progress/state/0/*/1.changelog")
    assert len(list(changelogs)) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert "RocksDB" not in spark.conf.get(provider_key)
