"""Tests for the built-in corpus queries on the sample tables."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest

from tallyweave.llm import queries, queries_sql
from tests.helpers import collect_as_dict, rows
from tests.llm.corpus import sort_rows, library_bpe, encode_with_library, pack_token_ids


@pytest.fixture(scope="module")
def duck(sample_dir):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["TEXT"], "BIGINT"
    )
    for name in ("documents", "labels"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    return connection


@pytest.fixture(scope="module")
def texts(duck):
    return dict(
        duck.sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
        ).fetchall()
    )


def up_to_rounding(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.near_copy_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.license_mentions, queries_sql.LICENSE_NAME_POSITIONS),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
        (queries.source_mix, queries_sql.SOURCE_TARGETS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, duck, query, sql):
    expected = duck.sql(sql)
    actual = rows(query(spark, sample_dir), *expected.columns)
    assert actual == [
        tuple(map(up_to_rounding, row)) for row in sort_rows(expected.fetchall())
    ]


def test_quality_predictions_match_held_out_labels(spark, sample_dir, duck):
    held_out_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    predictions = collect_as_dict(held_out_df, "doc_id", "predicted")
    labels = duck.sql(
        "SELECT doc_id, quality FROM labels WHERE crc32(doc_id::TEXT) % 3 = 1"
    )
    for quality in (0, 1):
        correct = [
            predictions[doc_id] == label
            for doc_id, label in labels.fetchall()
            if label == quality
        ]
        assert np.mean(correct) >= 0.9


def test_source_mix_is_within_one_document_of_each_target(spark, sample_dir):
    by_source = queries.source_mix(spark, sample_dir).groupBy("source", "target")
    totals_df = by_source.agg({"taken": "sum", "size": "max"})
    for target, sampled_size, max_doc_size in rows(
        totals_df, "target", "sum(taken)", "max(size)"
    ):
        assert abs(sampled_size - target) <= max_doc_size / 2 + 1


def test_stored_ids_match_tokenizers_library(spark, sample_dir, texts):
    ids = [[*encode_with_library(text), 2] for text in texts.values()]
    checksums = [zlib.crc32(pack_token_ids(tokens)) for tokens in ids]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert rows(queries.token_store_round_trip(spark, sample_dir)) == list(expected)


def test_byte_level_ids_match_tiktoken(spark, sample_dir, texts):
    def build_expected_row(doc_id, text):
        ids = library_bpe().encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        return doc_id, len(ids), *digests

    assert rows(queries.bpe_round_trip(spark, sample_dir)) == [
        build_expected_row(*d) for d in texts.items()
    ]
