"""Tests for the homomorphic multiset hash."""

import pytest
from pyspark.sql import functions as F

from tallyweave.llm import fingerprints
from tallyweave.llm.fingerprints import (
    combine_fingerprints,
    delete,
    fingerprint,
    insert,
    estimate_cosine_similarity,
)
from tests.helpers import get_physical_plan, rows, table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
)


def lines(start, stop):
    return "\n".join(f"line {n}" for n in range(start, stop))


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    equivalent_texts = ["a\nb\nb", "b\na\nb", "\nb\r\n\nb\na\n"]
    distinct_texts = [
        "a\nb",
        "a\na\nb",
        "a b b",
        "A\nb\nb",
        "",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
    ]
    docs_df = documents(spark, equivalent_texts + distinct_texts)
    hex_df = docs_df.select("doc_id", fingerprints.to_hex(fingerprint("text")))
    digests = [value for _, value in rows(hex_df)]
    assert len(set(digests[:3])) == 1 and len(set(digests)) == 1 + len(distinct_texts)
    assert len(set(map(len, digests))) == 1
    assert "Python" not in get_physical_plan(
        hex_df
    ) and "Arrow" not in get_physical_plan(hex_df)


def test_incremental_updates_match_full_recomputation(spark):
    pairs = [
        ("a\nb", "c\na"),
        (None, "x"),
        ("x", None),
        ("", ""),
        (lines(0, 900), lines(450, 999)),
    ]
    full_fingerprint = fingerprint(F.concat_ws("\n", "old", "new"))
    checks_df = table(spark, "old string, new string", pairs).select(
        insert(fingerprint("old"), "new") == full_fingerprint,
        delete(full_fingerprint, "new") == fingerprint("old"),
        insert(delete(fingerprint("old"), "new"), "new") == fingerprint("old"),
        combine_fingerprints(fingerprint("old"), fingerprint("new"))
        == full_fingerprint,
        fingerprints.from_hex(fingerprints.to_hex(full_fingerprint))
        == full_fingerprint,
    )
    assert rows(checks_df) == [(True,) * 5] * len(pairs)


def test_lanes_wrap_on_overflow(spark):
    single, repeated = (
        spark.range(1)
        .select(*(fingerprint(F.lit("a\n" * n)) for n in (1, 1000)))
        .first()
    )
    widths = [fingerprints.HASH_BITS] * fingerprints.HASH_LANES
    widths += [fingerprints.SIGN_BITS] * fingerprints.SIGN_LANES
    assert repeated == [1000 * lane % 2**width for lane, width in zip(single, widths)]


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    pairs = [
        (overlap, lines(0, 100), lines(100 - overlap, 200 - overlap))
        for overlap in (0, 30, 70, 100)
    ]
    pairs += [(100, None, ""), (0, "", "a")]
    similarity_df = table(spark, "share int, one string, other string", pairs).select(
        "share", estimate_cosine_similarity(fingerprint("one"), fingerprint("other"))
    )
    for overlap, estimate in rows(similarity_df):
        assert 0 <= estimate <= 1
        assert estimate == pytest.approx(overlap / 100, abs=0.2 * (overlap < 100))


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, records):
    actual = rows(make_edge_case_documents(spark, records), "text", fingerprint("text"))
    assert len(actual) == len(records)
    assert all(any(vector) == bool(text) for text, vector in actual)
    assert len({tuple(vector) for _, vector in actual}) == len(
        {text or "" for text, _ in actual}
    )
