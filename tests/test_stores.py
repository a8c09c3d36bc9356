"""Tests for how stores handle late-arriving rows, replayed batches and interrupted commits."""

from datetime import datetime

import pytest

from tallyweave.functions.tiles import TileShape
from tallyweave.jobs.graph_stores import DegreeStore, EdgeStore, LabelStore
from tallyweave.jobs.rating_stores import CurrentRatings, HistogramHistory
from tallyweave.jobs.tile_store import TileStore
from tallyweave.plans.batches import label_of
from tallyweave.sources.tables import TILE_SCHEMA
from tests.helpers import (
    make_graph,
    collect_as_dict,
    rows,
    stopping_before_commit,
    table,
)

WRITE_SCHEMA = "write_id long, i long, j long, v double"


def month(number):
    return datetime(2023, number, 1)


def test_late_or_invalid_rating_does_not_overwrite_current_rating(spark, tmp_path):
    feed = [
        (1, 7, 1, 2.0, month(2), month(2)),
        (2, 7, 2, 2.0, month(2), month(2)),
        (3, 7, 1, 5.0, month(1), month(4)),
        (4, 7, 2, 3.0, month(2), month(4)),
        (5, 7, 2, 9.0, month(4), month(4)),
    ]
    store = CurrentRatings(spark, str(tmp_path))
    store.catch_up(table(spark, "ratings", feed[:3]))
    for _ in range(2):
        store.catch_up(table(spark, "ratings", feed))
    assert [name[:7] for name in store.table.batches()] == [
        "2023-01",
        "2023-04",
        "2023-04",
    ]
    store.apply("replayed", table(spark, "ratings", feed[:2]))
    assert rows(store.read()) == [(7, 1, 1, 2, month(2)), (7, 2, 4, 3, month(2))]


def test_distinct_batches_with_duplicate_rows_are_both_applied(spark, tmp_path):
    store = CurrentRatings(spark, str(tmp_path))
    for n in (1, 2):
        store.catch_up(
            table(spark, "ratings", [(n, 7, n, 2.0, month(2), month(2))] * 2)
        )
    assert rows(store.read(), "rating_id") == [(1,), (2,)]


def test_late_rating_updates_histograms_for_its_quarter_and_later_quarters(
    spark, tmp_path
):
    feed = [(1, 7, 1, 2.0, month(2), month(2)), (2, 8, 1, 5.0, month(4), month(4))]
    late_rating = (3, 7, 2, 4.0, month(2), month(3))
    store = HistogramHistory(spark, str(tmp_path))
    q1 = month(1).date()
    q2 = month(4).date()
    for records, mean in [(feed, 2), ([*feed, late_rating], 3), (feed, 3)]:
        histograms = store.catch_up(table(spark, "ratings", records))
        assert rows(histograms) == [(q1, mean, 1), (q2, mean, 1), (q2, 5, 1)]


@pytest.mark.parametrize("stop_in", ["totals", "snapshots"])
def test_histogram_history_counts_each_batch_once_after_interrupted_commit(
    spark, tmp_path, stop_in
):
    first_batch = [
        (1, 7, 1, 1.0, month(1), month(1)),
        (2, 8, 1, 5.0, month(1), month(1)),
    ]
    second_batch = [(3, 7, 1, 4.0, month(7), month(7))] * 2
    store = HistogramHistory(spark, str(tmp_path))
    q1 = month(1).date()
    q3 = month(7).date()
    store.catch_up(table(spark, "ratings", first_batch))
    with stopping_before_commit(f"/{stop_in}/"):
        store.catch_up(table(spark, "ratings", second_batch))
    for feed in (first_batch, second_batch, first_batch + second_batch):
        store.catch_up(table(spark, "ratings", feed))
    assert rows(store.read()) == [(q1, 1, 1), (q1, 5, 1), (q3, 2.5, 1), (q3, 5, 1)]
    assert len(store.totals.batches()) == len(store.snapshots.table.batches()) == 2


def test_tile_writes_update_clear_and_insert_atomically(spark, tmp_path):
    initial_tiles = [(0, 0, [1, 2]), (1, 0, [3, 4]), (2, 0, [5, 6])]
    writes = table(
        spark, WRITE_SCHEMA, [(1, 0, 1, 9.0), (2, 1, 0, 0.0), (3, 7, 3, 8.0)]
    )
    store = TileStore(spark, str(tmp_path), TileShape(1, 2))
    store.initialize(table(spark, TILE_SCHEMA, initial_tiles))
    with stopping_before_commit("=writes"):
        store.apply("writes", writes)
    assert rows(store.read()) == initial_tiles
    for batch in ("writes", "writes", "renamed"):
        store.apply(batch, writes)
    assert rows(store.read()) == [
        (0, 0, [1, 9]),
        (1, 0, [0, 4]),
        (2, 0, [5, 6]),
        (7, 1, [0, 8]),
    ]
    assert store.table.read_batch("writes").count() == 3


@pytest.mark.parametrize("order", ["abc", "cba"])
def test_tiles_are_independent_of_batch_order(spark, tmp_path, order):
    batches = {
        "a": [(9, 0, 0, 9.0), (-5, 0, 1, 5.0)],
        "b": [(3, 0, 0, 3.0), (4, 0, 1, 0.0), (1, 0, 2, 1.0), (2, 0, 2, 2.0)],
        "c": [(6, 0, 0, 6.0), (10, 0, 2, None)],
    }
    store = TileStore(spark, str(tmp_path), TileShape(1, 4))
    for name in order:
        store.apply(name, table(spark, WRITE_SCHEMA, batches[name]))
    assert rows(store.read()) == [(0, 0, [9, 0, 2, 0])]


def test_incremental_load_merges_only_new_and_changed_id_ranges(spark, tmp_path):
    def catch_up(ids):
        store.catch_up(
            table(spark, "edge_updates", [(n, n, 0, "add", month(1)) for n in ids])
        )
        return [label_of(name) for name in store.table.batches()]

    store = EdgeStore(spark, str(tmp_path))
    initial_ids = list(range(10, 90, 10))
    assert (
        catch_up(initial_ids)
        == catch_up(initial_ids)
        == ["to_20", "to_40", "to_60", "to_80"]
    )
    assert catch_up([*initial_ids, 35, 2**63 - 2])[4:] == ["to_40", f"to_{2**63 - 2}"]
    assert store.read().count() == 10


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_edges_are_independent_of_batch_order(spark, tmp_path, order):
    batches = {
        "a": [
            (1, 1, 2, "add", month(1)),
            (2, 3, 3, "add", month(1)),
            (3, 8, 9, "ADD", month(1)),
        ],
        "b": [(4, 1, 2, "remove", month(2)), (0, 3, 3, "remove", month(1))],
    }
    store = EdgeStore(spark, str(tmp_path))
    store.initialize(make_graph(spark, [(1, 2), (2, 1)]))
    for name in order:
        store.apply(name, table(spark, "edge_updates", batches[name]))
    assert rows(store.read()) == [(2, 1, None), (3, 3, 2)]


def test_degree_store_recovers_from_failure_between_table_commits(spark, tmp_path):
    edits = [(1, 2, "add"), (2, 3, "remove"), (5, 6, "remove"), (4, 4, "add")]
    updates = table(
        spark, "edge_updates", [(n, *edit, month(1)) for n, edit in enumerate(edits)]
    )
    store = DegreeStore(spark, str(tmp_path))
    store.initialize(make_graph(spark, [(1, 2), (2, 3)]))
    with stopping_before_commit("/degrees/"):
        store.apply("a", updates)
    for batch in ("a", "renamed"):
        store.apply(batch, updates)
    assert rows(store.read()) == [(1, 1, 0), (2, 0, 1), (4, 1, 1)]


def test_component_labels_update_on_splits_merges_and_new_vertices(spark, tmp_path):
    graph = make_graph(spark, [(1, 2), (2, 3), (5, 6), (6, 5), (8, 9), (20, 21)])
    edits = [
        (1, 2, "remove"),
        (5, 6, "remove"),
        (3, 9, "add"),
        (30, 30, "add"),
        (0, 21, "add"),
    ]
    updates = table(
        spark, "edge_updates", [(n, *edit, month(1)) for n, edit in enumerate(edits)]
    )
    store = LabelStore(spark, str(tmp_path))
    store.initialize(graph)
    store.edit("a", graph, updates)
    assert rows(store.changes("a")) == [
        *[(0, None, 0), (2, 1, 2), (3, 1, 2), (8, 8, 2)],
        *[(9, 8, 2), (20, 20, 0), (21, 20, 0), (30, None, 30)],
    ]
    assert collect_as_dict(store.read()).items() >= {1: 1, 3: 2, 6: 5, 30: 30}.items()
