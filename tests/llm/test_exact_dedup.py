"""Tests for exact deduplication by progressive refinement."""

import hashlib
import re
from collections import defaultdict

import pytest

from tallyweave.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import collect_as_dict, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(records):
    groups = defaultdict(list)
    for doc_id, text, *_ in records:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for n, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), n == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("sized", ["spark", "crowded"])
def test_duplicate_groups_match_brute_force_on_skewed_data(request, sized):
    shared_prefix = generate_text(0, 60)
    texts = [generate_text(n % 25, 12) for n in range(40)] + [
        "hot\n\ncopy",
        "hot copy",
    ] * 15
    texts += [
        shared_prefix + " a",
        shared_prefix + " b",
        shared_prefix + "\t a",
        " x",
        "x",
        "x ",
        "X",
    ]
    result_df = find_exact_duplicates(
        documents(request.getfixturevalue(sized), texts), digest_all=True
    )
    assert rows(result_df, *COLUMNS) == sort_rows(brute_force_dedup(enumerate(texts)))


def test_computes_full_hash_only_when_length_and_prefix_match(spark):
    texts = ["unique length", "abcd-1", "abcd-2", "wxyz-1", "abcd-1"]
    digests = collect_as_dict(
        find_exact_duplicates(documents(spark, texts), prefix_bytes=4),
        "doc_id",
        "text_sha256",
    )
    assert [doc_id for doc_id, digest in digests.items() if digest] == [1, 2, 4]


def test_handles_edge_case_rows(spark):
    records = [
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT[:-1] + "?"),
        (9, LONG_TEXT.replace(" ", "\n", 5)),
    ]
    result_df = find_exact_duplicates(
        make_edge_case_documents(spark, records), digest_all=True
    )
    assert rows(result_df, *COLUMNS) == sort_rows(brute_force_dedup(records))


def test_dedup_keeps_one_complete_row_per_group(spark):
    docs_df = make_edge_case_documents(spark)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df) == rows(
        make_edge_case_documents(
            spark, [EDGE_CASE_ROWS[n] for n in (0, 2, 5, 6, 8, 9, 10)]
        )
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_edge_case_documents(spark, [])).isEmpty()
