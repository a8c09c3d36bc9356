"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm import order_filter, shingles
from tallyweave.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.helpers import rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    words_of,
)

JACCARD_THRESHOLD = Fraction(4, 5)


def brute_force_jaccard_dedup(records, threshold=JACCARD_THRESHOLD, width=5):
    records = sorted(records, key=lambda record: (record[0] is None, record[0]))
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (words_of(record[1]) for record in records)
    ]
    roots, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = [min_root if root == max_root else root for root in roots]
    return sort_rows(
        (
            record[0],
            len(shingle_sets[n]),
            records[roots[n]][0],
            n_links[n],
            roots[n] == n,
        )
        for n, record in enumerate(records)
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def make_mixed_texts():
    """Build a shuffled corpus with several kinds of overlap.

    Includes a large near-duplicate cluster, a transitive chain, exact duplicates,
    texts sharing a passage, and unrelated texts.
    """
    rng = random.Random(0)
    original = generate_text("crowd", 150)
    passage = generate_text("passage", 60)
    texts = [
        replace_words(original, *rng.sample(range(150), rng.randint(1, 4)))
        for _ in range(60)
    ]
    texts += [make_numbered_words(start, start + 50) for start in range(0, 100, 4)]
    texts += [generate_text("copied", 30), generate_text("copied", 30).upper()] * 20
    texts += [f"{passage} {generate_text(n, n)}" for n in range(1, 25)]
    texts += [generate_text(n, n % 7) for n in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("sized", ["spark", "crowded"])
def test_groups_and_link_counts_match_brute_force(request, sized):
    texts = make_mixed_texts()
    result_df = find_near_duplicates(documents(request.getfixturevalue(sized), texts))
    assert rows(result_df) == brute_force_jaccard_dedup(enumerate(texts))


def test_dedup_keeps_first_row_per_group_with_small_tasks(crowded):
    texts = make_mixed_texts()
    expected = [
        (row[0], texts[row[0]])
        for row in brute_force_jaccard_dedup(enumerate(texts))
        if row[-1]
    ]
    assert rows(drop_near_duplicates(documents(crowded, texts))) == expected


def test_dense_overlaps_with_custom_threshold_and_shingle_size(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 14))) for _ in range(150)]
    result_df = find_near_duplicates(
        documents(spark, texts), threshold=0.6, shingle_words=2
    )
    assert rows(result_df) == brute_force_jaccard_dedup(
        enumerate(texts), Fraction(3, 5), 2
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    boundary_records = enumerate(
        [make_numbered_words(0, stop) for stop in (8, 9, 11)], 20
    )
    records = [
        *EDGE_CASE_ROWS,
        *boundary_records,
        (1, replace_words(LONG_TEXT, 5, -5)),
        (2, "ONE"),
    ]
    actual = rows(find_near_duplicates(make_edge_case_documents(spark, records)))
    assert actual == brute_force_jaccard_dedup(records)
    assert {(21, 5, 20, 1, False), (22, 7, 22, 0, True)} <= set(actual)


def test_dedup_keeps_complete_rows_and_all_blank_texts(spark):
    deduped_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert rows(deduped_df) == rows(
        make_edge_case_documents(
            spark, [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[2], *EDGE_CASE_ROWS[4:]]
        )
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_edge_case_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "fan_out", [shingles.FAN_OUT, 6], ids=["one leg", "three legs"]
)
def test_prefilter_prunes_texts_that_only_share_a_passage(spark, monkeypatch, fan_out):
    monkeypatch.setattr(shingles, "FAN_OUT", fan_out)
    passage = generate_text("passage", 60)
    texts = [f"{passage} {generate_text(n, 60)}" for n in range(5)]
    texts += [generate_text(9, 99), replace_words(generate_text(9, 99), 0)]
    result = shingles.prefilter_unique_docs(
        documents(spark, texts).repartitionByRange(7, "doc_id"), 5, JACCARD_THRESHOLD
    )
    assert rows(result.suspects, "doc_id") == [(5,), (6,)]
    assert result.cleared.count() == 5


def test_each_additional_order_prunes_candidates_without_false_negatives():
    rng = np.random.default_rng(0)
    shingles_by_rarity = rng.permutation(30)
    shared_shingles = [shingles_by_rarity[rng.random(30) < 0.7] for _ in range(200)]
    shingle_sets = pa.array(
        {
            "set_id": n,
            "size": len(shingle_ids),
            "copies": 1,
            "crowd": -1,
            "shared": shingle_ids,
        }
        for n, shingle_ids in enumerate(shared_shingles)
    )
    cell = order_filter.Cell(shingle_sets, JACCARD_THRESHOLD)
    match_mask = order_filter.verify_pairs(
        cell, cell, np.triu(np.ones((200, 200), bool), 1), JACCARD_THRESHOLD
    )
    candidate_counts = []
    for n_orders in range(len(order_filter.GLOBAL_ORDERS) + 1):
        orders = order_filter.GLOBAL_ORDERS[:n_orders]
        candidate_mask = order_filter.find_candidate_pairs(
            cell, cell, JACCARD_THRESHOLD, orders
        )
        assert match_mask.any() and candidate_mask[match_mask].all()
        candidate_counts.append(candidate_mask.sum())
    assert candidate_counts == sorted(set(candidate_counts), reverse=True)
