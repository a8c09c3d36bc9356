"""Build and search a positional inverted index of the rare words in license templates."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweave.llm.license_templates import Template
from tallyweave.llm.texts import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)

# Words are runs of ASCII letters, digits and non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())

# Maximum number of positions by which inserted or deleted words may shift the rest of a match.
MAX_DRIFT = 2

# Matches with fewer words than this are weaker evidence, so their score is scaled proportionally.
_MIN_CONFIDENT_WORDS = 8


class Matches(NamedTuple):
    """Parallel arrays that describe the matches in a chunk, ordered by text and position."""

    text: np.ndarray
    template: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray
    score: np.ndarray


class _IndexEntry(NamedTuple):
    words: np.ndarray
    key_spans: list[slice]
    n_required: int
    anchors: np.ndarray
    n_votes: int


def build_template_vocabulary(templates: Sequence[Template]) -> pa.Array:
    """Return the distinct words of the templates. A word's array index is its word id."""
    return _tokenize(template.text for template in templates).distinct


def to_word_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Map words to vocabulary ids. Out-of-vocabulary words get the id ``len(vocabulary)``."""
    distinct_ids = pc.index_in(words.distinct, vocabulary).fill_null(len(vocabulary))
    return distinct_ids.to_numpy()[words.codes]


class LicenseIndex:
    """Inverted index of ``(template, position)`` postings for each template's highest-IDF words.

    If a match may omit ``k`` of a template's words, its ``k + 2`` rarest words are indexed. Every
    match then contains at least two of them, so no match without positional drift is missed and
    common words are never probed.
    """

    def __init__(
        self, templates: Sequence[Template], idf: np.ndarray, coverage: float
    ) -> None:
        self.vocabulary = build_template_vocabulary(templates)
        self._idf = idf
        self._entries = [self._entry(template, coverage) for template in templates]
        postings = sorted(
            (entry.words[position], template_id, position)
            for template_id, entry in enumerate(self._entries)
            for position in entry.anchors
        )
        word_ids, self._templates, self._positions = np.array(postings).T
        self._offsets = word_ids.searchsorted(np.arange(len(self.vocabulary) + 2))

    def search(self, words: Words) -> Matches:
        """Return all template matches in the tokenized texts."""
        word_ids = to_word_ids(words, self.vocabulary)
        results = [Matches(*np.empty((4, 0), np.int64), np.empty(0))]
        for template_id, text_ids, starts in self._candidates(word_ids, words.offsets):
            results.append(
                self._verify(template_id, text_ids, starts, word_ids, words.offsets)
            )
        matches = Matches(*map(np.concatenate, zip(*results)))
        order = np.lexsort((matches.template, matches.first_word, matches.text))
        return Matches(*(field[order] for field in matches))

    def _entry(self, template: Template, coverage: float) -> _IndexEntry:
        tokens = _tokenize([template.text, *(template.key_phrases or [template.text])])
        word_ids, *phrases = np.split(
            to_word_ids(tokens, self.vocabulary), tokens.offsets[1:-1]
        )
        n_required = (
            math.ceil(coverage * len(word_ids))
            if template.key_phrases
            else len(word_ids)
        )
        max_missing = len(word_ids) - n_required
        anchors = np.argsort(-self._idf[word_ids], kind="stable")[: max_missing + 2]
        spans = [
            _find_key_phrase(phrase.tolist(), word_ids.tolist(), template)
            for phrase in phrases
        ]
        return _IndexEntry(
            word_ids, spans, n_required, anchors, len(anchors) - max_missing
        )

    def _candidates(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield, per template, the text ids and start positions where enough postings align."""
        n_postings = np.diff(self._offsets)
        hits = np.flatnonzero((n_postings > 0)[word_ids])
        hit_offsets = lengths_to_offsets(n_postings[word_ids[hits]])
        hit_idx = offsets_to_segment_ids(hit_offsets)
        posting_idx = (
            self._offsets[word_ids[hits]][hit_idx]
            + np.arange(len(hit_idx))
            - hit_offsets[hit_idx]
        )
        text_idx = offsets.searchsorted(hits, "right")[hit_idx] - 1
        votes = np.stack(
            [
                hits[hit_idx] - self._positions[posting_idx],
                text_idx,
                self._templates[posting_idx],
            ]
        )
        votes = votes[:, np.lexsort(votes)]
        group_offsets = np.flatnonzero(np.diff(votes, prepend=-1).any(axis=0))
        starts, text_ids, template_ids = votes[:, group_offsets]
        min_votes = np.array([entry.n_votes for entry in self._entries])
        is_candidate = (
            np.diff(group_offsets, append=len(hit_idx)) >= min_votes[template_ids]
        )
        for template_id in np.unique(template_ids[is_candidate]):
            mask = is_candidate & (template_ids == template_id)
            yield template_id, text_ids[mask], starts[mask]

    def _verify(
        self,
        template_id: int,
        text_ids: np.ndarray,
        starts: np.ndarray,
        word_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> Matches:
        entry = self._entries[template_id]
        drift = MAX_DRIFT if entry.n_required < len(entry.words) else 0
        shifts = np.array(sorted(range(-drift, drift + 1), key=abs))
        # Shape: (candidate, shift, template word).
        positions = (starts[:, None] + shifts)[:, :, None] + np.arange(len(entry.words))
        word_matches = word_ids.take(positions, mode="clip") == entry.words
        word_matches &= (positions >= offsets[text_ids, None, None]) & (
            positions < offsets[text_ids + 1, None, None]
        )
        is_present = word_matches.any(axis=1)
        is_match = is_present.sum(axis=1) >= entry.n_required
        for span in entry.key_spans:
            is_match &= word_matches[:, :, span].all(axis=2).any(axis=1)

        # A match with drift is found once per alignment, so deduplicate by keeping the first.
        match_idx = np.flatnonzero(is_match)
        is_duplicate = (np.diff(starts[match_idx]) <= 2 * drift) & (
            np.diff(text_ids[match_idx]) == 0
        )
        match_idx = np.delete(match_idx, np.flatnonzero(is_duplicate) + 1)
        text_ids = text_ids[match_idx]
        is_present = is_present[match_idx]
        word_matches = word_matches[match_idx]
        aligned_positions = (
            positions[match_idx, 0]
            + shifts[word_matches.argmax(axis=1)]
            - offsets[text_ids, None]
        )
        first_word = aligned_positions.min(
            axis=1, where=is_present, initial=len(word_ids)
        )
        last_word = aligned_positions.max(axis=1, where=is_present, initial=0)
        idf = self._idf[entry.words]
        idf_coverage = 1 - (~is_present @ idf) / idf.sum()
        score = idf_coverage * np.minimum(
            is_present.sum(axis=1) / _MIN_CONFIDENT_WORDS, 1
        )
        return Matches(
            text_ids,
            np.full(len(text_ids), template_id),
            first_word,
            last_word - first_word + 1,
            score,
        )


def _tokenize(texts: Sequence[str]) -> Words:
    return split_words(pa.array(texts, pa.string()), SEPARATORS)


def _find_key_phrase(
    phrase: list[int], word_ids: list[int], template: Template
) -> slice:
    for start in range(len(word_ids)):
        if phrase and word_ids[start : start + len(phrase)] == phrase:
            return slice(start, start + len(phrase))
    raise ValueError(
        f"a key phrase of {template.name} has no words or is not part of its text"
    )
