"""Tests for license scanning with the positional index."""

import math
import random

import pyarrow as pa
import pytest

from tallyweave.llm.license_templates import BASE_TEMPLATES, TEMPLATES, Template
from tallyweave.llm.licenses import compute_idf, scan_licenses
from tests.helpers import collect_as_dict, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

BSD = next(template.text for template in TEMPLATES if template.name == "bsd-grant")


def matches(spark, texts, *scan_args):
    scanned_df = scan_licenses(documents(spark, texts), *scan_args)
    return list(collect_as_dict(scanned_df, "doc_id", "matches").values())


def test_license_name_detection_matches_brute_force(spark):
    rng = random.Random(0)
    vocabulary = "mit apache general public license other".split()
    word_lists = [rng.choices(vocabulary, k=rng.randint(0, 60)) for _ in range(150)]
    texts = [
        "".join(w.upper() + rng.choice([" ", "-", ".\n", "_"]) for w in words)
        for words in word_lists
    ]
    phrases = {
        template.label: template.text.lower().split() for template in BASE_TEMPLATES
    }
    for words, doc_matches in zip(
        word_lists, matches(spark, texts, BASE_TEMPLATES), strict=True
    ):
        assert [(match.first_word, match.label) for match in doc_matches] == [
            (start, label)
            for start in range(len(words))
            for label, phrase in phrases.items()
            if words[start : start + len(phrase)] == phrase
        ]


def test_every_template_matches_its_own_text(spark):
    texts = [
        f"{generate_text(0, 20)} {template.text} {generate_text(1, 5)}"
        for template in TEMPLATES
    ]
    for template, doc_matches in zip(TEMPLATES, matches(spark, texts), strict=True):
        assert [
            match.first_word for match in doc_matches if match.template == template.name
        ] == [20]


def test_fuzzy_matching_tolerates_edits_but_requires_key_phrases(spark):
    # These variants of the license text are synthetic.
    exact, replaced, inserted, negated, truncated, shuffled = matches(
        spark,
        [
            BSD,
            BSD.replace("following", "listed"),
            BSD.replace("with or without", "either with or without"),
            BSD.replace("are permitted", "are forbidden"),
            BSD[: BSD.index("provided")],
            " ".join(sorted(BSD.split())),
        ],
    )
    assert [match.label for match in exact + replaced + inserted] == ["bsd"] * 3
    assert 0.8 < replaced[0].score < exact[0].score == 1
    assert inserted[0].n_words == exact[0].n_words + 1
    assert negated == truncated == shuffled == []


def test_idf_counts_each_document_once(spark):
    docs_df = documents(spark, ["rare common common", "Common", "common.", None])
    idf = compute_idf(docs_df, pa.array([b"rare", b"common", b"absent"]))
    assert idf.tolist() == pytest.approx([1 + math.log(5 / n) for n in (2, 4, 1)])


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    records = [
        *EDGE_CASE_ROWS,
        (8, f"{LONG_TEXT} Lesser General Public License"),
        (9, "mit licenseé"),
    ]
    actual = rows(
        scan_licenses(make_edge_case_documents(spark, records)),
        "score",
        "n_words",
        "labels",
    )
    assert len(actual) == len(records)
    assert actual[-1] == (0.5, 450_004, ["gpl", "lgpl"])
    assert actual[:4] == [(0, 0, [])] * 4 and actual[-2][0] == 0


def test_handles_empty_input(spark):
    assert scan_licenses(make_edge_case_documents(spark, [])).isEmpty()


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase of broken"):
        matches(
            spark, [], [Template("broken", "x", "some words here", ("other words",))]
        )
