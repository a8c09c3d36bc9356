"""Tests for the context-mixing language model and the unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm.context_mixing import Mixer, Scorer, extract_byte_windows
from tallyweave.llm.language_model import score_texts, train_language_model
from tallyweave.llm.texts import split_words
from tallyweave.plans.scratch import scratch_scope
from tests.helpers import collect_as_dict, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    junk,
    make_edge_case_documents,
    generate_text,
    words_of,
)


@pytest.fixture(scope="module")
def model(session):
    with scratch_scope():
        yield train_language_model(
            documents(session, [generate_text(n, 200) for n in range(100)])
        )


def bits(scorer, *texts):
    return scorer.bits(*extract_byte_windows(split_words(pa.array(texts))))


def compute_unigram_scores(training_texts, records):
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), ""]
    )
    for doc_id, text, *_ in records:
        token_counts = [counts[token] for token in [*words_of(text), ""]]
        log_probs = np.log10(
            np.add(token_counts, 1) / (counts.total() + len(counts) + 1)
        )
        yield doc_id, len(token_counts), np.count_nonzero(token_counts), log_probs.sum()


def test_held_out_text_scores_higher_than_shuffled_text_and_noise(spark, model):
    text = generate_text("held out", 300)
    texts = [text, "".join(random.Random(0).sample(text, len(text))), junk(0, 300)]
    scored_rows = (
        score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert (
        scored_rows[0].bits_per_byte < 2.5
        and min(row.bits_per_byte for row in scored_rows[1:]) > 5
    )
    assert scored_rows[0].base_score < 0 and scored_rows[0].score == pytest.approx(
        -scored_rows[0].bits_per_byte * (len(text.encode()) + 2) * math.log10(2)
    )


@pytest.mark.parametrize("n_bytes", [0, 31, 32, 700])
def test_next_byte_probabilities_sum_to_one(model, n_bytes):
    scorer = Scorer(model.bit_counts, model.mixer.to_vector())
    windows = extract_byte_windows(split_words(pa.array([generate_text("new", 200)])))[
        0
    ][: n_bytes + 1]
    continuations = np.tile(windows, (256, 1))
    bit_offset = int(windows[-1]).bit_length() - 1 & -8
    continuations[:, -1] = [
        int(windows[-1]) % 2**bit_offset + (b << bit_offset) for b in range(256)
    ]
    prefix_bits = scorer.bits(windows[:-1], np.array([0, n_bytes]))
    total_bits = scorer.bits(continuations.ravel(), np.arange(257) * len(windows))
    assert np.exp2(prefix_bits - total_bits).sum() == pytest.approx(1, abs=2e-3)


def test_trained_mixer_outperforms_longest_context_baseline(model):
    mixers = model.mixer, Mixer.untrained()
    trained, untrained = (
        Scorer(model.bit_counts, mixer.to_vector()) for mixer in mixers
    )
    assert bits(trained, generate_text("new", 500)) < 0.97 * bits(
        untrained, generate_text("new", 500)
    )


def test_mixer_adapts_within_text_and_resets_between_texts(model):
    scorer = Scorer(model.bit_counts, model.mixer.to_vector())
    unseen_text = "abedif ogukah " * 100
    single_bits, doubled_bits, rescored_bits = bits(
        scorer, unseen_text, unseen_text * 2, unseen_text
    )
    assert doubled_bits - single_bits < 0.97 * single_bits
    assert rescored_bits == pytest.approx(single_bits) == bits(scorer, unseen_text)[0]


@pytest.mark.parametrize("common_words", [0, 30, 100_000])
def test_baseline_matches_reference_on_edge_cases_for_any_broadcast_size(
    spark, common_words
):
    training_records = EDGE_CASE_ROWS[:-1]
    records = (
        training_records + [(1, generate_text(3, 99))]
        if common_words < 100
        else EDGE_CASE_ROWS
    )
    model = train_language_model(make_edge_case_documents(spark, training_records))
    scored_df = score_texts(
        make_edge_case_documents(spark, records), model, common_words
    )
    actual = rows(scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score")
    expected = sort_rows(
        compute_unigram_scores([row[1] for row in training_records], records)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_handles_empty_inputs(spark):
    model = train_language_model(make_edge_case_documents(spark, []))
    assert score_texts(make_edge_case_documents(spark, []), model).isEmpty()
    scored_df = score_texts(documents(spark, ["Some words", None]), model)
    assert collect_as_dict(scored_df, "doc_id", "bits_per_byte") == {0: 8, 1: 8}
    assert rows(scored_df, "n_tokens", "n_known", "base_score") == [
        (1, 0, 0),
        (3, 0, 0),
    ]
