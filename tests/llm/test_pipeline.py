"""Tests for the corpus pipeline stages, from raw documents to token IDs."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyweave.llm.tables import LABELS_SCHEMA, load_documents, save_stage
from tests.helpers import rows, table
from tests.llm.corpus import (
    replace_words,
    junk,
    library_bpe,
    make_edge_case_documents,
    pack_token_ids,
    generate_text,
)


def write_corpus(spark, data_dir, records, labels):
    make_edge_case_documents(spark, records).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, LABELS_SCHEMA, labels).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    texts = [generate_text(n, 120) for n in range(60)] + [
        junk(n, 120) for n in range(20)
    ]
    texts += [
        texts[0].replace(" ", "  ", 2),
        texts[1],
        replace_words(texts[2], 50),
        replace_words(texts[3], 0),
    ]
    records = [
        (n, text, "en", "small" if n < 10 else "wide", 0)
        for n, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        spark, tmp_path, records, [(n, int(n < 60)) for n in range(4, 75)]
    )

    docs, ids_by_stage = load_documents(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES:
        docs = save_stage(stage, spark, docs, data_dir)
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert ids_by_stage[:3] == [
        [*range(60), *range(80, 84)],
        [*range(60), 82, 83],
        [*range(60)],
    ]
    copy_counts = Counter(ids_by_stage[3])
    assert [copy_counts[n] for n in range(10)] == [2] * 10 and copy_counts.total() == 90
    expected = [
        (n, pack_token_ids(library_bpe().encode_ordinary(texts[n])))
        for n in ids_by_stage[3]
    ]
    assert rows(docs, "doc_id", "token_ids") == expected


@pytest.mark.parametrize(
    ("name", "row_counts"),
    [
        ("quality_classifier", [11]),
        ("exact_dedup", [7]),
        ("ngram_jaccard_join", [9]),
        # Four rows are sampled twice and the long book once; the two short ones depend on the seed.
        ("source_mixing", [11, 12, 13]),
        ("byte_level_bpe", [11]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, row_counts):
    docs = make_edge_case_documents(spark)
    data_dir = write_corpus(spark, tmp_path, [], [(None, None)])
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result.count() in row_counts
    assert result.dtypes == docs.dtypes or name == "byte_level_bpe"


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result.isEmpty() and "token_ids" in result.columns
