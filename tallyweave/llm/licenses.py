"""License detection using a positional inverted index of rare words.

The first pass computes the document frequency of each word in the license vocabulary. The second
looks up each document's rarest license words, intersects their postings by relative position, and
verifies the key phrases of the candidate templates. Only counts for the fixed license vocabulary
are shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.license_index import (
    SEPARATORS,
    LicenseIndex,
    to_word_ids,
    build_template_vocabulary,
)
from tallyweave.llm.license_templates import TEMPLATES, Template
from tallyweave.llm.texts import (
    Batches,
    iter_chunks,
    map_texts,
    offsets_to_segment_ids,
    split_words,
    spread,
    text_bytes,
)

MIN_COVERAGE = 0.8

_MATCH_SCHEMA = (
    "label: string, template: string, first_word: long, n_words: long, score: double"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``labels`` and the best ``score`` for each row.

    A match contains all of a template's key phrases and at least the ``coverage`` fraction of its
    words. It is a struct of ``label``, ``template``, ``first_word`` (zero-based), ``n_words`` and
    ``score``. The score is the matched fraction of the template's total IDF, scaled down for short
    matches. Rows without a match score 0.

    Null or empty text has no words. Texts are never truncated. Overlapping and tied matches are all
    returned, sorted by position and then template order. Null ids and duplicate rows pass through,
    other columns are ignored, and empty input returns no rows.
    """
    idf = compute_idf(docs, build_template_vocabulary(templates))
    index = LicenseIndex(templates, idf, coverage)
    labels = pa.array(t.label for t in templates)
    names = pa.array(t.name for t in templates)

    def search_batch(texts: pa.Array) -> list:
        words = split_words(texts, SEPARATORS)
        text_ids, template_ids, *match_fields = index.search(words)
        matches = pa.StructArray.from_arrays(
            [labels.take(template_ids), names.take(template_ids), *match_fields],
            ["label", "template", "first_word", "n_words", "score"],
        )
        offsets = text_ids.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
        return [np.diff(words.offsets), pa.ListArray.from_arrays(offsets, matches)]

    scanned_docs = map_texts(
        docs, search_batch, f"n_words long, matches array<struct<{_MATCH_SCHEMA}>>"
    )
    return scanned_docs.withColumns(
        {
            "labels": distinct_labels(F.col("matches")),
            "score": F.zeroifnull(F.array_max("matches.score")),
        }
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels of an array of matches."""
    return F.array_sort(F.array_distinct(matches["label"]))


def compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word over all documents. Values are at least 1."""
    # The last slot (the out-of-vocabulary id) is reused to hold the total document count.
    n_slots = len(vocabulary) + 1

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_slots, np.int64)
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"], SEPARATORS)
            doc_word_keys = pa.array(
                offsets_to_segment_ids(words.offsets) * n_slots
                + to_word_ids(words, vocabulary)
            )
            counts = np.bincount(
                doc_word_keys.unique().to_numpy() % n_slots, minlength=n_slots
            )
            totals += [*counts[:-1], chunk.num_rows]
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "n_docs": totals[totals > 0]}
        )

    partial_counts = spread(docs.select(text_bytes())).mapInArrow(
        count_partition, "place long, n_docs long"
    )
    totals = dict(partial_counts.groupBy("place").agg(F.sum("n_docs")).collect())
    doc_freqs = np.array([totals.get(word_id, 0) for word_id in range(n_slots)])
    return 1 + np.log((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 1))
