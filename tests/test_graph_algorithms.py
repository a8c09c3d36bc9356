"""Graph operator tests against plain Python, mostly with tasks so small that every key is hot."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyweave.operators.graphs import (
    adjacency_labels,
    cohesion,
    components,
    convergence,
    labels,
    paths,
    ranking,
    relaxation,
)
from tallyweave.operators.graphs.frontier import INITIAL_PRUNE_INTERVAL, Frontier
from tallyweave.operators.graphs.propagation import propagate
from tallyweave.operators.graphs.strong_components import strongly_connected_components
from tallyweave.plans import iteration
from tallyweave.plans.sizing import ROWS_PER_TASK_SETTING
from tallyweave.plans.skew import pinned
from tallyweave.session import overriding
from tests.helpers import make_graph, collect_as_dict, recording_plans, rows, table


def compute_hop_distances(edges, start):
    """Return the BFS hop distance from ``start`` to every reachable vertex."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    hops, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbor in adjacency[vertex]:
            if neighbor not in hops:
                hops[neighbor] = hops[vertex] + 1
                queue.append(neighbor)
    return hops


def reverse_edges(edges):
    return [(dst, src) for src, dst in edges]


def ends(edges):
    return {vertex for edge in edges for vertex in edge}


def add_component_sizes(label_by_vertex):
    sizes = Counter(label_by_vertex.values())
    return sorted(
        (vertex, label, sizes[label]) for vertex, label in label_by_vertex.items()
    )


@pytest.fixture
def saves(monkeypatch):
    """Record every checkpoint saved by an iterative algorithm."""
    checkpoints, original_save = [], iteration.save

    def recording_save(*args, **metrics):
        checkpoints.append(original_save(*args, **metrics))
        return checkpoints[-1]

    monkeypatch.setattr(iteration, "save", recording_save)
    return checkpoints


@pytest.fixture
def rounds_run(monkeypatch):
    """Record the number of unpruned edges in each frontier iteration."""
    edge_counts = []
    original_spread = Frontier.spread
    count = cache(lambda edges: edges.count())

    def recording_spread(frontier, by_source):
        edge_counts.append(count(by_source.rows))
        return original_spread(frontier, by_source)

    monkeypatch.setattr(Frontier, "spread", recording_spread)
    return edge_counts


def test_connected_components_converge_quickly_on_hub_and_long_path(crowded, saves):
    rng = random.Random(3)
    path = list(pairwise(rng.sample(range(1000, 9000), 2000)))
    hub = [(2**63 - 1, v) for v in range(-300, 0)] + [(-1, -(2**63))]
    random_edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges = path + hub + random_edges
    expected = {}
    for vertex in sorted(ends(edges) | {500}):
        if vertex not in expected:
            expected |= dict.fromkeys(
                compute_hop_distances(edges + reverse_edges(edges), vertex), vertex
            )
    result = components.connected_components(
        make_graph(crowded, [*edges, (600, None)], [500, 500])
    )
    assert rows(result) == add_component_sizes(expected)
    assert 2 < len(saves) < 12


def test_strongly_connected_components(crowded):
    cycles = [(1, 2), (2, 3), (3, 1), (7, 6), (6, 5), (5, 4), (4, 7)]
    edges = cycles + [
        (3, 4),
        (7, 8),
        (8, 9),
        (9, 8),
        (9, 10),
        (10, 11),
        (11, 9),
        (0, 1),
        (12, 12),
    ]
    expected = {
        vertex: min(
            compute_hop_distances(edges, vertex).keys()
            & compute_hop_distances(reverse_edges(edges), vertex).keys()
        )
        for vertex in ends(edges) | {-1}
    }
    result = strongly_connected_components(make_graph(crowded, edges, [-1]))
    assert rows(result) == add_component_sizes(expected)


def test_label_propagation_prunes_converged_vertices(crowded, rounds_run):
    edges = [(0, v) for v in range(1, 60)] + list(
        pairwise([59, *range(115, 100, -1), 3])
    )
    graph = make_graph(crowded, edges)
    final_labels = labels.propagate_labels(
        labels.seed_labels(graph.vertices), graph.edges
    )
    assert collect_as_dict(final_labels) == dict.fromkeys(ends(edges), 0)
    assert rounds_run[-1] < 12


def test_iteration_joins_and_saves_only_changed_vertices(crowded):
    graph = make_graph(crowded, pairwise(range(200)))
    frontier = Frontier(labels.seed_labels(graph.vertices))
    frontier.advance(table(crowded, "vertex_id long, label long", [(50, 0)]))
    with pinned(graph.edges, "src") as by_source, recording_plans() as plans:
        messages, current_states = frontier.spread(by_source)
        plan_above_cache = plans[0].partition("InMemoryRelation")[0]
        assert (
            "BroadcastHashJoin" in plan_above_cache
            and "Exchange" not in plan_above_cache
        )
        assert (rows(messages), rows(current_states)) == ([(50, 51, 0)], [(51, 51)])
        assert rows(
            relaxation.find_improved_vertices(
                messages, current_states, {"label": F.col("label")}
            )
        ) == [(51, 0)]


def test_hop_distances_converge_quickly_on_long_bidirectional_chain(spark, rounds_run):
    chain = random.Random(7).sample(range(10_000), 3000)
    edges = [
        *pairwise(chain),
        *pairwise(chain[::-1]),
        (chain[1000], chain[1500]),
        (chain[70], -1),
    ]
    source = table(spark, "vertex_id long", [(chain[0],)])
    with overriding(spark, {ROWS_PER_TASK_SETTING: "5000"}):
        result = paths.hop_distances(make_graph(spark, edges), source)
    assert collect_as_dict(result, "vertex_id", "hops") == compute_hop_distances(
        edges, chain[0]
    )
    assert 20 < len(rounds_run) < 45


def test_scc_converges_quickly_on_long_cycle_with_tail(spark, rounds_run, monkeypatch):
    monkeypatch.setattr(relaxation, "SPANS_BEFORE_SHORTCUTS", 1)
    edges = [*pairwise(range(1003)), (1000, 0)]
    with overriding(spark, {ROWS_PER_TASK_SETTING: "1500"}):
        result = strongly_connected_components(make_graph(spark, edges))
    assert rows(result) == add_component_sizes(
        {v: v if v > 1000 else 0 for v in range(1003)}
    )
    assert 8 < len(rounds_run) < 30


def test_stops_iterating_when_remaining_graph_fits_one_task(spark, rounds_run):
    edges = [(v, v + step) for v in range(400) for step in (1, 2, 3)]
    result = paths.hop_distances(
        make_graph(spark, edges), table(spark, "vertex_id long", [(0,)])
    )
    assert collect_as_dict(result, "vertex_id", "hops") == compute_hop_distances(
        edges, 0
    )
    assert len(rounds_run) == INITIAL_PRUNE_INTERVAL


def test_hop_distances_and_parents(crowded):
    edges = [(0, v) for v in range(1, 30)] + [
        (9, 40),
        (4, 40),
        (99, 0),
        *pairwise(range(40, 48)),
    ]
    result = paths.hop_distances(
        make_graph(crowded, edges), table(crowded, "vertex_id long", [(0,)])
    )
    hops = compute_hop_distances(edges, 0)
    parents = {
        vertex: min(
            src for src, dst in edges if dst == vertex and hops.get(src) == distance - 1
        )
        for vertex, distance in hops.items()
        if distance
    }
    assert rows(result) == [
        (v, hops.get(v), parents.get(v)) for v in sorted(ends(edges))
    ]


def test_shortest_distances_minimize_weight_and_reject_negative_edges(spark):
    schema = "src long, dst long, length double"
    source = table(spark, "vertex_id long", [(0,)])
    edges = [
        (0, 8, 9.0),
        (8, 9, 0.0),
        (20, 0, 1.0),
        *((v, v + 1, 0.5) for v in range(8)),
    ]
    distances = paths.shortest_distances(table(spark, schema, edges), source)
    assert collect_as_dict(distances) == {v: min(v, 8) / 2 for v in range(10)}
    with pytest.raises(PySparkException, match="at least 0"):
        paths.shortest_distances(table(spark, schema, [(0, 1, -1.0)]), source)


def test_send_function_can_read_endpoint_states_and_edge_columns(crowded):
    states = table(crowded, "vertex_id long, state long", [(v, v) for v in range(12)])
    edges = table(
        crowded, "src long, dst long, weight long", [(v, 0, 2) for v in range(1, 11)]
    )
    result = propagate(
        states,
        edges,
        send=lambda src, dst: (src - dst) * F.col("weight"),
        merge=F.sum,
        update=lambda state, message: state + message,
        first_message=F.lit(100),
        max_rounds=1,
    )
    assert collect_as_dict(result) == {v: 100 + v for v in range(12)} | {
        0: 100 + 2 * 55
    }


def test_wake_on_controls_whether_destination_change_reactivates_edges(spark):
    def run_propagation(wake_on):
        return propagate(
            table(spark, "vertex_id long, state long", [(1, 3), (2, 0)]),
            table(spark, "graph_edges", [(1, 2)]),
            send=lambda src, dst: F.when(dst < src, 1),
            merge=F.sum,
            update=lambda state, message: state + message,
            wake_on=wake_on,
        )

    assert collect_as_dict(run_propagation("either")) == {1: 3, 2: 3}
    assert collect_as_dict(run_propagation("src")) == {1: 3, 2: 1}


def test_propagation_stops_on_convergence(spark, saves):
    adjacency = table(
        spark, "vertex_id long, neighbors array<long>", [(1, [2]), (2, [1])]
    )
    assert collect_as_dict(adjacency_labels.early_stop_labels(adjacency)) == {
        1: 1,
        2: 1,
    }
    assert [checkpoint.metrics.get("n_active") for checkpoint in saves] == [None, 1, 0]


@pytest.mark.parametrize("rounds", [0, 3, None])
def test_adjacency_labels_handle_multi_row_hub_and_duplicate_rows(crowded, rounds):
    records = [(9, [v, v + 1, 200 + v]) for v in range(20, 60)] + [(5, [9, 5, -3])] * 30
    records += [(v, [v + 1]) for v in range(58, 66)] + [(-8, [900]), (70, [])]
    edges = [(src, dst) for src, neighbors in records for dst in neighbors]
    declared = dict(records)
    expected = {}
    for start in sorted(declared, reverse=True):
        hops = compute_hop_distances(edges, start)
        expected |= {
            vertex: start for vertex in hops if rounds is None or hops[vertex] <= rounds
        }
    undeclared_labels = {
        v: min(expected.get(v, 0), 0) for v in ends(edges) - declared.keys()
    }

    adjacency = table(crowded, "vertex_id long, neighbors array<long>", records)
    assert (
        collect_as_dict(adjacency_labels.fixed_round_labels(adjacency, rounds))
        == expected
    )
    assert (
        collect_as_dict(adjacency_labels.early_stop_labels(adjacency, rounds))
        == expected | undeclared_labels
    )


def test_trace_propagation_on_path_graph(spark):
    trace = convergence.trace_propagation(make_graph(spark, pairwise(range(7)), [50]))
    assert rows(trace) == [(n, 7 - n, 7 - n, max(7 - n, 1) + 1) for n in range(1, 8)]


def test_count_triangles_with_hub_vertex(crowded):
    rng = random.Random(4)
    edges = [(0, v) for v in range(40)] + [
        (rng.randrange(40), rng.randrange(9)) for _ in range(90)
    ]
    symmetric_edges = {
        edge for edge in edges + reverse_edges(edges) if edge[0] != edge[1]
    }
    expected = {
        vertex: sum(
            pair in symmetric_edges
            for pair in combinations([b for a, b in symmetric_edges if a == vertex], 2)
        )
        for vertex in [*range(40), 77]
    }
    counts = cohesion.count_triangles(make_graph(crowded, edges, [77]))
    assert collect_as_dict(counts, "vertex_id", "n_triangles") == expected


def test_k_core_handles_cascading_removals(crowded, rounds_run):
    edges = [*combinations(range(4), 2), *pairwise(range(3, 12)), (20, 20)]
    assert collect_as_dict(
        cohesion.k_core(make_graph(crowded, edges), k=2)
    ) == dict.fromkeys(range(4), 3)
    assert (rounds_run[0], rounds_run[-1]) == (28, 16)


def test_pagerank_redistributes_dangling_mass(crowded):
    edges = [(0, v) for v in range(20)] + [(v, 0) for v in range(1, 20, 2)]
    vertices = [*range(20), 50]
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(vertices, 1 / 21)
    for _ in range(3):
        dangling_mass = sum(scores[v] for v in vertices if not out_degree[v])
        incoming = {
            v: sum(scores[a] / out_degree[a] for a, b in edges if b == v)
            for v in vertices
        }
        scores = {
            v: 0.15 / 21 + 0.85 * (incoming[v] + dangling_mass / 21) for v in vertices
        }
    result = ranking.pagerank(make_graph(crowded, edges * 2, [50]), rounds=3)
    assert collect_as_dict(result) == pytest.approx(scores)
