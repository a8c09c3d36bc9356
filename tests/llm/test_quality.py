"""Tests for the attention-based quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm import attention
from tallyweave.llm.passages import PASSAGE_BYTES, extract_passage_features
from tallyweave.llm.quality import drop_low_quality, score_quality, train_quality_model
from tallyweave.plans.scratch import scratch_scope
from tests.helpers import collect_as_dict, rows, table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    junk,
    make_edge_case_documents,
    generate_text,
)


def make_corrupted_text(seed, words_before, words_after):
    """Return clean text with one junk span inserted, and the span's (start, stop) byte offsets."""
    prefix = generate_text(seed, words_before) + " "
    junk_text = junk(seed, 80)
    span = len(prefix.encode()), len(prefix.encode()) + len(junk_text)
    return f"{prefix}{junk_text} {generate_text(-seed, words_after)}", span


def make_labelled_texts(seeds):
    return [
        (
            generate_text(n, 30 + n % 500)
            if n % 2
            else make_corrupted_text(n, n % 400, n % 170)[0]
        )
        for n in seeds
    ]


def labels(spark, records):
    return table(spark, "doc_id long, quality int", records)


@pytest.fixture(scope="module")
def model(session):
    seeds = range(0, 2100, 7)
    labels_df = labels(session, [(doc_id, n % 2) for doc_id, n in enumerate(seeds)])
    with scratch_scope():
        return train_quality_model(
            documents(session, make_labelled_texts(seeds)), labels_df, steps=150
        )


def test_classifies_held_out_texts_accurately(spark, model):
    seeds = range(5001, 6001, 5)
    scores = collect_as_dict(
        score_quality(documents(spark, make_labelled_texts(seeds)), model),
        "doc_id",
        "score",
    )
    assert (
        np.mean([(scores[doc_id] >= 0.5) == n % 2 for doc_id, n in enumerate(seeds)])
        >= 0.97
    )


def test_attention_locates_junk_span_from_document_level_labels(spark, model):
    texts, spans = zip(
        *(make_corrupted_text(9000 + n, 100 * n, 900 - 100 * n) for n in range(10))
    )
    scored_df = score_quality(documents(spark, texts), model)
    for (_, start, stop), span in zip(
        rows(scored_df, "doc_id", "focus_start", "focus_stop"), spans
    ):
        assert start < span[1] and span[0] < stop


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = attention.init_parameters(5, 0.3, rng)
    model["output"] = rng.normal(size=attention.ENCODING_WIDTH)
    inputs = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    targets = np.array([1, 0, 1])

    def compute_loss(name, delta):
        scores = attention.forward(
            model | {name: model[name] + delta}, inputs, offsets
        ).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(
        model, inputs, offsets, targets
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_diff = compute_loss(name, delta) - compute_loss(name, -delta)
        assert loss_diff == pytest.approx(2 * np.sum(gradient * delta), rel=1e-4), name


def test_passages_cover_text_and_are_independent_of_batching():
    texts = [generate_text(1, 400), "", generate_text(1, 400), "x"]
    batched = extract_passage_features(pa.array(texts))
    per_text = [extract_passage_features(pa.array([text])) for text in texts]
    np.testing.assert_array_equal(
        batched.features, np.vstack([passages.features for passages in per_text])
    )
    assert [0, *per_text[0].byte_stops] == [
        *per_text[0].byte_starts,
        len(texts[0].encode()),
    ]


def test_scores_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    scored = rows(score_quality(docs, model), "doc_id", "score", "n_passages")
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score, _ in scored
    )
    assert len({round(score, 12) for _, score, _ in scored}) == len(
        {r[1] or "" for r in EDGE_CASE_ROWS}
    )
    assert max(n for *_, n in scored) == -(-len(LONG_TEXT.encode()) // PASSAGE_BYTES)
    assert rows(drop_low_quality(docs, model, threshold=0)) == rows(docs)


def test_rows_with_duplicate_ids_are_filtered_independently(spark, model):
    clean_rows = [
        (1, generate_text(1, 200)),
        (1, generate_text(1, 200)),
        (None, generate_text(2, 200)),
    ]
    docs = make_edge_case_documents(
        spark, [*clean_rows, (1, junk(1, 200)), (None, junk(2, 200))]
    )
    assert rows(drop_low_quality(docs, model)) == rows(
        make_edge_case_documents(spark, clean_rows)
    )


@pytest.mark.parametrize(
    ("records", "known", "max_documents", "score"),
    [
        ([], [(1, 1)], 9, 1 / 2),
        (
            EDGE_CASE_ROWS,
            [(None, 0), (4, None), (5, 7), (3, 0), (3, 1), (7, 1), (7, 1)],
            9,
            3 / 4,
        ),
        (EDGE_CASE_ROWS, [(3, 0), (4, 0), (5, 0)], 1, 1 / 3),
    ],
    ids=["no documents", "unusable and repeated labels", "a sample of one"],
)
def test_scores_are_constant_when_training_data_lacks_a_class(
    spark, records, known, max_documents, score
):
    docs = make_edge_case_documents(spark, records)
    model = train_quality_model(docs, labels(spark, known), max_documents=max_documents)
    assert rows(score_quality(docs, model), "score") == [(pytest.approx(score),)] * len(
        records
    )
