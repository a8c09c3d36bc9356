"""Split texts into passages and extract a fixed-length feature vector for each passage."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyweave.llm.texts import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
    split_words,
)

PASSAGE_BYTES = 512

# Byte classes whose bigrams capture a text's typography. Unlisted bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,",
    b"'\"()-:;?",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_TABLE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        _N_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)
_WORD_BUCKETS = 128
_WORD_LENGTHS = 16
_N_MEASURES = 4

N_FEATURES = 256 + _N_BYTE_CLASSES**2 + _WORD_BUCKETS + _WORD_LENGTHS + _N_MEASURES


class Passages(NamedTuple):
    """Passages for a batch of texts, one per row. ``offsets`` delimits each text's rows."""

    features: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_stops: np.ndarray


def extract_passage_features(texts: pa.Array) -> Passages:
    """Split each text evenly into passages of at most ``PASSAGE_BYTES`` and compute their features.

    The features are the square roots of the relative frequencies of bytes, byte class bigrams,
    hashed words and word lengths, followed by three repetition rates and the passage length. An
    empty text produces one passage.
    """
    data, text_offsets = flatten_bytes(texts)
    text_lengths = np.diff(text_offsets)
    n_passages = np.maximum(-(-text_lengths // PASSAGE_BYTES), 1)
    offsets = lengths_to_offsets(n_passages)
    text_ids = offsets_to_segment_ids(offsets)
    starts = (
        (np.arange(len(text_ids)) - offsets[text_ids])
        * text_lengths[text_ids]
        // n_passages[text_ids]
    )
    byte_bounds = np.append(text_offsets[text_ids] + starts, len(data))

    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    prev_classes = np.append(np.uint8(0), classes)
    prev_classes[text_offsets] = _BYTE_CLASS_TABLE[ord("\n")]

    words = split_words(texts)
    word_bounds = words.byte_starts.searchsorted(byte_bounds)
    hashes = words.hashes()
    word_lengths = np.diff(flatten_bytes(words.distinct)[1])[words.codes]
    # Salt hashes with the text index so words from other texts in the chunk don't count as repeats.
    text_salted = splitmix64(
        hashes + offsets_to_segment_ids(words.offsets).astype(np.uint64)
    )
    previous = _previous(text_salted, words.offsets)
    trigrams = splitmix64(
        text_salted
        + splitmix64(previous + splitmix64(_previous(previous, words.offsets)))
    )
    passage_salted = hashes + offsets_to_segment_ids(word_bounds).astype(np.uint64)
    repeat_flags = (
        text_salted == previous,
        _is_repeat_occurrence(passage_salted),
        _is_repeat_occurrence(trigrams),
    )

    features = np.hstack(
        [
            _sqrt_frequencies(data, byte_bounds, 256),
            _sqrt_frequencies(
                prev_classes[:-1] * _N_BYTE_CLASSES + classes,
                byte_bounds,
                _N_BYTE_CLASSES**2,
            ),
            _sqrt_frequencies(
                (hashes % _WORD_BUCKETS).astype(np.int64), word_bounds, _WORD_BUCKETS
            ),
            _sqrt_frequencies(
                np.minimum(word_lengths, _WORD_LENGTHS) - 1, word_bounds, _WORD_LENGTHS
            ),
            *(
                _sqrt_frequencies(flags, word_bounds, 2)[:, 1:] ** 2
                for flags in repeat_flags
            ),
            np.diff(byte_bounds)[:, None].astype(np.float32) / PASSAGE_BYTES,
        ]
    )
    return Passages(features, offsets, starts, starts + np.diff(byte_bounds))


def _sqrt_frequencies(
    values: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    n_segments = len(offsets) - 1
    bin_indices = np.repeat(np.arange(n_segments) * n_bins, np.diff(offsets))
    bin_indices += values
    counts = np.bincount(bin_indices, minlength=n_segments * n_bins).reshape(
        n_segments, n_bins
    )
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None], dtype=np.float32)


def _previous(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag values by one within each segment, filling the first position with 0."""
    shifted = np.append(np.uint64(0), values)
    shifted[offsets] = 0
    return shifted[:-1]


def _is_repeat_occurrence(values: np.ndarray) -> np.ndarray:
    # Dictionary codes are assigned in order of first occurrence.
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return codes <= np.maximum.accumulate(np.append(-1, codes))[:-1]
