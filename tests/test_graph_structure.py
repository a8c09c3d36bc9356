"""Tests for spanning forests, bridges and sharding against plain Python references."""

import random
from collections import Counter
from itertools import combinations, pairwise

from tallyweave.jobs import exports
from tallyweave.operators.graphs import forests
from tallyweave.operators.graphs.graph import to_edges
from tallyweave.operators.graphs.sharding import assign_balanced_shards
from tallyweave.plans.sizing import ROWS_PER_TASK_SETTING
from tallyweave.queries.graphs import graph_balanced_shards
from tallyweave.session import overriding
from tallyweave.sources.adjacency import read_adjacency
from tests.helpers import (
    make_graph,
    collect_as_dict,
    recording_plans,
    rows,
    table,
    write_text,
)


def component(edges, start):
    visited = {start}
    while (
        frontier := {vertex for edge in edges if visited & set(edge) for vertex in edge}
        - visited
    ):
        visited |= frontier
    return visited


def assert_balanced(shards, n_shards):
    loads = Counter()
    for _, shard, degree, _ in shards:
        loads[shard] += degree + 1
    max_vertex_load = max(degree for _, _, degree, _ in shards) + 1
    assert loads.keys() <= set(range(n_shards))
    assert max(loads.values()) <= 1.1 * loads.total() / n_shards + max_vertex_load


def test_minimum_spanning_forest_matches_kruskal_with_tied_weights(crowded):
    rng = random.Random(1)
    edges = [
        (rng.randrange(40), rng.randrange(40), rng.randint(1, 4)) for _ in range(60)
    ]
    edges += [(0, vertex, 3) for vertex in range(20)] + [(51, 50, 2), (50, 51, 1)]
    forest = {}
    for length, src, dst in sorted(
        (length, min(a, b), max(a, b)) for a, b, length in edges
    ):
        if dst not in component(forest, src):
            forest[src, dst] = length
    expected = sorted(
        (*edge, forest[edge], min(component(forest, edge[0]))) for edge in forest
    )
    weighted_edges = table(crowded, "src long, dst long, length double", edges)
    assert rows(forests.minimum_spanning_forest(weighted_edges)) == expected


def test_bridges_match_brute_force_edge_removal(crowded):
    rng = random.Random(2)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(45)]
    edges += [
        *pairwise(range(100, 110)),
        (107, 104),
        (101, 100),
        *((-1, -v) for v in range(30)),
    ]
    undirected_edges = {(min(edge), max(edge)) for edge in edges if edge[0] != edge[1]}
    expected = []
    for edge in sorted(undirected_edges):
        src_side, dst_side = (
            component(undirected_edges - {edge}, vertex) for vertex in edge
        )
        if src_side != dst_side:
            expected.append(
                (*edge, min(src_side | dst_side), len(src_side), len(dst_side))
            )
    assert rows(forests.find_bridges(make_graph(crowded, edges))) == expected


def test_sharding_colocates_cliques_and_preserves_all_edges(spark, tmp_path):
    ids = random.Random(3).sample(range(1000), 48)
    edges = [
        pair
        for start in range(0, 48, 8)
        for pair in combinations(ids[start : start + 8], 2)
    ]
    edges += [*pairwise(ids[::8]), (ids[0], ids[0])]
    path = write_text(
        tmp_path / "graph.txt", [*(f"{src},{dst}" for src, dst in edges), "-1"]
    )
    shards = exports.run_shards(spark, path, 3, str(tmp_path / "out"))
    assert_balanced(rows(shards), 3)
    shard_by_vertex = collect_as_dict(shards, "vertex_id", "shard")
    cut_counts = Counter(
        v
        for edge in edges
        if shard_by_vertex[edge[0]] != shard_by_vertex[edge[1]]
        for v in edge
    )
    assert (
        +Counter(collect_as_dict(shards, "vertex_id", "n_cut")) == cut_counts
        and cut_counts.total() <= 2 * 5
    )
    for shard in range(3):
        adjacency = read_adjacency(spark, f"{tmp_path}/out/graph/shard={shard}")
        assert collect_as_dict(adjacency).keys() == {
            v for v in shard_by_vertex if shard_by_vertex[v] == shard
        }
        assert rows(to_edges(adjacency)) == sorted(
            e for e in edges if shard_by_vertex[e[0]] == shard
        )
    assert rows(
        assign_balanced_shards(make_graph(spark, edges[::-1], [-1]), 3)
    ) == rows(shards)


def test_sample_graph_edge_cut_is_below_20_percent(spark, sample_dir):
    shards = rows(graph_balanced_shards(spark, sample_dir))
    assert_balanced(shards, 8)
    assert (
        sum(n_cut for *_, n_cut in shards)
        < sum(degree for _, _, degree, _ in shards) / 5
    )


def test_salting_hub_preserves_shards_without_recomputing_aggregations(spark):
    edges = [
        pair
        for start in range(0, 24, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    graph = make_graph(spark, [*edges, *((-1, vertex) for vertex in range(24))])
    with overriding(spark, {ROWS_PER_TASK_SETTING: "20"}), recording_plans() as plans:
        salted_shards = rows(assign_balanced_shards(graph, 3))
    aggregation_plans = [plan for plan in plans if "sum(n_links" in plan]
    assert any("_salt" in plan for plan in aggregation_plans)
    assert not any("Sample" in plan for plan in aggregation_plans)
    assert salted_shards == rows(assign_balanced_shards(graph, 3))
