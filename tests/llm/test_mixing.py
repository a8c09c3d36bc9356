"""Tests for source mixing with min-cost flow."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tallyweave.llm.flow import compute_capped_targets, solve_min_cost_flow
from tallyweave.llm.mixing import cyclic_weights, mix_sources
from tests.helpers import collect_as_dict, rows, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_edge_case_documents,
    words_of,
)


def compute_repetition_cost(sizes, supplied):
    """Return the total cost, where the k-th word a pattern supplies costs ``ceil(16 * k / size)``.

    This is the number of sixteenths of an epoch started by that point.
    """
    return sum(
        -(-16 * k // sizes[p]) for p, n in supplied.items() for k in range(1, n + 1)
    )


def brute_force_optimum(sizes, quotas, max_epochs):
    arcs = [(pattern, source) for pattern in sizes for source in pattern]
    objective_values = []
    for amounts in product(
        *(range(min(quotas[s], max_epochs * sizes[p]) + 1) for p, s in arcs)
    ):
        supplied, received = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            supplied[pattern] += amount
            received[source] += amount
        if received <= Counter(quotas) and all(
            supplied[p] <= max_epochs * sizes[p] for p in sizes
        ):
            objective_values.append(
                (-sum(amounts), compute_repetition_cost(sizes, supplied))
            )
    return min(objective_values)


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 150, "d": 50}
    weights = {"a": 5, "b": 1, "c": 2}
    assert compute_capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 80,
        "c": 200,
        "d": 0,
    }


@pytest.mark.parametrize("seed", range(15))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(1, 3)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("c",)]
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    flows = solve_min_cost_flow(sizes, quotas, 2)
    supplied = sum(flows.values(), Counter())
    assert all(flows[source].total() <= quota for source, quota in quotas.items())
    actual = -supplied.total(), compute_repetition_cost(sizes, supplied)
    assert actual == brute_force_optimum(sizes, quotas, 2)


def test_flow_meets_all_quotas_with_thousands_of_patterns():
    sources = "abcdefghijkl"
    sizes = {pattern: 100 for n in range(1, 13) for pattern in combinations(sources, n)}
    quotas = {source: 8000 * n for n, source in enumerate(sources)}
    assert {
        s: flow.total() for s, flow in solve_min_cost_flow(sizes, quotas, 2).items()
    } == quotas


def test_assigns_shared_documents_to_source_without_exclusive_documents(spark):
    records = [
        (n, "w " * 10, ["web", "science"] if n < 20 else ["web"]) for n in range(100)
    ]
    records.append((100, "w", None))
    docs_df = table(spark, "doc_id long, text string, tags array<string>", records)
    mix = mix_sources(
        docs_df, {"web": 7, "science": 3}, 1000 / 1001, membership=F.col("tags")
    )
    assert collect_as_dict(mix.sources, "source", "routed") == {
        "web": 700,
        "science": 300,
    }
    assignments_df = mix.choices.select(F.col("doc_id") < 20, F.explode("serves"))
    assert Counter(rows(assignments_df)) == {(True, "science"): 30, (False, "web"): 70}
    assert Counter(rows(mix.choices.filter("doc_id < 20"), "copies")) == {
        (1,): 10,
        (2,): 10,
    }


def test_sampling_meets_targets_and_is_deterministic_per_seed(crowded):
    records = [
        (n, "w " * (1 + n % 17), "hot" if n % 3 else f"s{n % 4}") for n in range(600)
    ]
    docs_df = table(crowded, "doc_id long, text string, source string", records)

    def mix_with_seed(input_df, seed):
        return mix_sources(input_df, cyclic_weights(5, 2, 1), budget=1.5, seed=seed)

    mix = mix_with_seed(docs_df, 0)
    words_by_source = collect_as_dict(
        mix.choices.groupBy(F.col("sources")[0]).sum("taken")
    )
    assert words_by_source == pytest.approx(
        collect_as_dict(mix.sources, "source", "target"), abs=17 / 2 + 1
    )
    copies = collect_as_dict(mix.choices, "doc_id", "copies")
    assert max(copies.values()) == 2
    assert Counter(doc_id for doc_id, *_ in rows(mix.documents())) == +Counter(copies)
    assert (
        collect_as_dict(
            mix_with_seed(docs_df.repartition(5), 0).choices, "doc_id", "copies"
        )
        == copies
    )
    assert (
        collect_as_dict(mix_with_seed(docs_df, 1).choices, "doc_id", "copies") != copies
    )


def test_handles_edge_case_rows(spark):
    mix = mix_sources(make_edge_case_documents(spark), cyclic_weights(1), budget=2)
    sizes = [(row[0], len(words_of(row[1]))) for row in EDGE_CASE_ROWS]
    expected = sort_rows((doc_id, size, 2 * size) for doc_id, size in sizes)
    assert rows(mix.choices, "doc_id", "size", "taken") == expected
    non_blank_records = [row for row in EDGE_CASE_ROWS if words_of(row[1])]
    assert rows(mix.documents()) == rows(
        make_edge_case_documents(spark, non_blank_records * 2)
    )


def test_samples_duplicate_rows_individually(spark):
    docs_df = make_edge_case_documents(spark, EDGE_CASE_ROWS[:1] * 10)
    sampled_df = mix_sources(docs_df, {"web": 1}, budget=1.3).documents()
    assert rows(sampled_df) == rows(docs_df)[:1] * 13


def test_handles_empty_input(spark):
    mix = mix_sources(make_edge_case_documents(spark, []), cyclic_weights(1))
    assert mix.choices.isEmpty() and mix.sources.isEmpty() and mix.documents().isEmpty()
