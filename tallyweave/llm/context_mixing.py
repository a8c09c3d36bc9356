"""Bit-level text prediction with logistic context mixing (Mahoney, 2005).

1. For each order, the preceding bytes and the partial current byte are hashed to a slot that counts
   the 0s and 1s seen in that context. The log-odds of those counts are that order's prediction.
2. A gate selects a weight set based on the longest matching order and its total count.
3. An adaptive probability map (APM) adds a correction to the weighted sum.
4. During scoring, the weights of the short and long orders adapt online to the current text.

A byte's features depend only on its *window*: the byte and its history, packed into one integer.
"""

from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tallyweave.llm.texts import Words, flatten_bytes, splitmix64

CONTEXT_ORDERS = (1, 2, 3, 4)

_HISTORY_BYTES = max(CONTEXT_ORDERS)
# Per-text adaptation uses one weight for the short-order and APM terms, and one for the rest.
_TERM_GROUP_MATRIX = np.eye(2, dtype=np.float32)[
    [*(int(order > 2) for order in CONTEXT_ORDERS), 0]
]
_N_GROUPS = _TERM_GROUP_MATRIX.shape[1]
_PRIOR_COUNT = 0.4
_CONFIDENCE_LEVELS = 10
# The APM has an interpolation knot at each integer logit within this distance of zero.
_APM_LOGIT_RANGE = 12
_LOGIT_LIMIT = 30

_WINDOWS_PER_UPDATE = 256
_LEAST_UPDATES = 400
_CORPUS_RATE = 0.08
_FIRST_BLOCKS = (32, 32, 64, 128, 256)
_BLOCK = 512
_TEXT_RATE, _TEXT_INERTIA = 0.3, 1e4
_TEXTS_PER_BATCH = 64
_CACHE_BITS = 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Mixer(NamedTuple):
    """Mixing ``weights`` by gate and order, and APM ``corrections`` by partial byte and knot."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """Return an initial mixer that puts all weight on the longest matching order."""
        weights_by_match = np.eye(
            len(CONTEXT_ORDERS) + 1, len(CONTEXT_ORDERS), -1, np.float32
        )
        weights = np.repeat(weights_by_match, _CONFIDENCE_LEVELS, axis=0)
        return cls(weights, np.zeros(256 * (2 * _APM_LOGIT_RANGE + 2), np.float32))

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "Mixer":
        shape = cls.untrained().weights.shape
        weights, corrections = np.split(vector.astype(np.float32), [np.prod(shape)])
        return cls(weights.reshape(shape), corrections)

    def to_vector(self) -> np.ndarray:
        return np.concatenate([self.weights.ravel(), self.corrections])


class _Prediction(NamedTuple):
    """Arrays indexed by window and bit. ``terms`` sum to the logit of a 1; the APM term is last."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    knots: np.ndarray
    toward_next: np.ndarray
    terms: np.ndarray


def extract_byte_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated byte windows of all texts, and the offsets that delimit the texts.

    Each text is serialized as its words, each followed by a space, and terminated by a newline.
    Its initial history is padded with newlines.
    """
    spaced_words = pc.binary_join_element_wise(words.distinct, b"", b" ").take(
        words.codes
    )
    data, word_offsets = flatten_bytes(spaced_words)
    offsets = word_offsets[words.offsets]
    text_indices = np.arange(len(words.offsets))
    stream = np.insert(data, np.repeat(offsets, _HISTORY_BYTES), ord("\n"))
    sliding_windows = np.ndarray(
        len(stream) - _HISTORY_BYTES, "<u8", np.pad(stream, (0, 8)), strides=(1,)
    )
    padding_indices = (offsets[1:] + _HISTORY_BYTES * text_indices[:-1])[
        :, None
    ] + np.arange(1, _HISTORY_BYTES)
    windows = np.delete(sliding_windows, padding_indices.ravel())
    windows &= np.uint64(256 ** (_HISTORY_BYTES + 1) - 1)
    return windows, offsets + text_indices


def compute_context_slots(
    windows: np.ndarray, table_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window and bit, return the bit, preceding partial byte and hash slot per order."""
    with_sentinel = (windows >> (8 * _HISTORY_BYTES) | 256)[:, None]
    shifts = np.arange(8, 0, -1, dtype=np.uint64)
    bits = (with_sentinel >> (shifts - 1)) & 1
    partial_bytes = with_sentinel >> shifts
    history = windows & np.uint64(256**_HISTORY_BYTES - 1) | np.uint64(
        256**_HISTORY_BYTES
    )
    context_hashes = splitmix64(
        history[:, None] >> (8 * (_HISTORY_BYTES - np.array(CONTEXT_ORDERS, np.uint64)))
    )
    slots = (context_hashes[:, None] + (partial_bytes * _GOLDEN_RATIO)[..., None]) >> (
        64 - table_bits
    )
    return bits.view(np.int64), partial_bytes.view(np.int64), slots.view(np.int64)


def train_mixer(
    counts: np.ndarray, windows: np.ndarray, frequencies: np.ndarray
) -> Mixer:
    """Train a mixer online with AdaGrad, on windows included in ``counts`` with these frequencies.

    Each bit is predicted from leave-one-out counts, so the mixer learns how reliable each order is
    on unseen text. Small inputs are trained on for multiple epochs.
    """
    mixer = Mixer.untrained()
    grad_sq_sums = [np.ones(param.shape) for param in mixer]
    starts = range(0, len(windows), _WINDOWS_PER_UPDATE)
    for start in np.resize(starts, max(len(starts), _LEAST_UPDATES)):
        batch = slice(start, start + _WINDOWS_PER_UPDATE)
        prediction = _predict(counts, mixer, windows[batch], is_counted=True)
        grads = _compute_gradients(mixer, prediction, frequencies[batch, None])
        for param, grad, grad_sq_sum in zip(mixer, grads, grad_sq_sums):
            grad_sq_sum += grad**2
            param += _CORPUS_RATE * grad / np.sqrt(grad_sq_sum)
    return mixer


class Scorer:
    """Computes code lengths in bits, with a fixed-size cache of logit terms for recent windows."""

    def __init__(self, counts: np.ndarray, mixer_vector: np.ndarray) -> None:
        self._counts = counts
        self._mixer = Mixer.from_vector(mixer_vector)
        self._cached_windows = np.full(1 << _CACHE_BITS, 2**64 - 1, np.uint64)
        self._cached_terms = np.zeros((1 << _CACHE_BITS, 8 * _N_GROUPS), np.float32)

    def bits(self, windows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the code length of each text. Every text starts from the trained weights."""
        total_bits = np.empty(len(offsets) - 1)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        for start in range(0, len(lengths), _TEXTS_PER_BATCH):
            batch = longest_first[start : start + _TEXTS_PER_BATCH]
            total_bits[batch] = self._read_together(
                windows, offsets[batch], lengths[batch]
            )
        return total_bits

    def _read_together(
        self, windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Score a batch of texts sorted longest first, updating weights only after each block."""
        total_bits = np.zeros(len(starts))
        weights = np.ones((len(starts), _N_GROUPS), np.float32)
        grad_sq_sums = np.full_like(weights, _TEXT_INERTIA)
        for block in _iter_minibatch_indices(lengths[0]):
            n_active = np.count_nonzero(lengths > block[0])
            terms = self._terms(
                windows.take(starts[:n_active, None] + block, mode="clip").ravel()
            )
            neg_weights = np.kron(
                np.eye(8, dtype=np.float32), -weights[:n_active, :, None]
            )
            odds = terms.reshape(n_active, len(block), -1) @ neg_weights
            np.exp(odds.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=odds), out=odds)
            odds[block >= lengths[:n_active, None]] = 0
            inverse_probs = odds + 1
            total_bits[:n_active] += np.log2(
                inverse_probs.reshape(n_active, 8, -1).prod(1, np.float64)
            ).sum(axis=1)
            errors = (odds / inverse_probs).reshape(n_active, 1, -1)
            grads = (errors @ terms.reshape(n_active, -1, _N_GROUPS))[:, 0]
            grad_sq_sums[:n_active] += grads**2
            weights[:n_active] += _TEXT_RATE * grads / np.sqrt(grad_sq_sums[:n_active])
        return total_bits

    def _terms(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's grouped logit terms, signed in favor of its eight observed bits."""
        cache_slots = ((windows * _GOLDEN_RATIO) >> (64 - _CACHE_BITS)).view(np.int64)
        terms = self._cached_terms.take(cache_slots, axis=0)
        misses = np.flatnonzero(self._cached_windows[cache_slots] != windows)
        prediction = _predict(
            self._counts, self._mixer, windows[misses], is_counted=False
        )
        signs = (2 * prediction.bits - 1).astype(np.float32)
        grouped = (
            np.tensordot(prediction.terms, _TERM_GROUP_MATRIX, 1) * signs[..., None]
        )
        terms[misses] = grouped.reshape(-1, 8 * _N_GROUPS)
        unique_slots, first_indices = np.unique(cache_slots[misses], return_index=True)
        self._cached_windows[unique_slots] = windows[misses[first_indices]]
        self._cached_terms[unique_slots] = terms[misses[first_indices]]
        return terms


def _iter_minibatch_indices(length: int) -> Iterator[np.ndarray]:
    start = 0
    for size in chain(_FIRST_BLOCKS, repeat(_BLOCK)):
        if start >= length:
            return
        yield np.arange(start, start + size)
        start += size


def _predict(
    counts: np.ndarray, mixer: Mixer, windows: np.ndarray, is_counted: bool
) -> _Prediction:
    bits, partial_bytes, slots = compute_context_slots(
        windows, len(counts).bit_length() - 1
    )
    n_zeros, n_ones = np.moveaxis(counts.take(slots, axis=0), -1, 0).astype(
        np.float32, order="C"
    )
    if is_counted:
        is_one = bits[..., None] == 1
        n_zeros = np.maximum(n_zeros - ~is_one, 0)
        n_ones = np.maximum(n_ones - is_one, 0)
    inputs = np.log((n_ones + _PRIOR_COUNT) / (n_zeros + _PRIOR_COUNT))

    # If a lower-order context has no counts, any higher-order counts come from a hash collision.
    longest_match = np.zeros(bits.shape, np.int64)
    match_count = np.ones(bits.shape, np.float32)
    for order_index, context_count in enumerate(np.moveaxis(n_zeros + n_ones, -1, 0)):
        is_match = (longest_match == order_index) & (context_count >= 1)
        longest_match += is_match
        np.copyto(match_count, context_count, where=is_match)
    confidence = np.minimum(np.frexp(match_count)[1], _CONFIDENCE_LEVELS) - 1
    gates = longest_match * _CONFIDENCE_LEVELS + confidence

    weighted_inputs = mixer.weights.take(gates, axis=0) * inputs
    mixed_logits = np.einsum("wbo->wb", weighted_inputs).clip(
        -_APM_LOGIT_RANGE, _APM_LOGIT_RANGE
    )
    interp_weight, knots = np.modf(mixed_logits + _APM_LOGIT_RANGE)
    knots = partial_bytes * (2 * _APM_LOGIT_RANGE + 2) + knots.astype(np.int64)
    lower = mixer.corrections[knots]
    upper = mixer.corrections[knots + 1]
    terms = np.dstack([weighted_inputs, lower + interp_weight * (upper - lower)])
    return _Prediction(bits, inputs, gates, knots, interp_weight, terms)


def _compute_gradients(
    mixer: Mixer, prediction: _Prediction, frequencies: np.ndarray
) -> list[np.ndarray]:
    """Return log-likelihood gradients for the weights (pre-APM) and the corrections (post-APM)."""
    mixed_logits = prediction.terms[..., :-1].sum(axis=-1)
    mixed_error, final_error = (
        (frequencies * (prediction.bits - 0.5 - 0.5 * np.tanh(logits / 2))).ravel()
        for logits in (mixed_logits, mixed_logits + prediction.terms[..., -1])
    )
    weight_grads = [
        np.bincount(
            prediction.gates.ravel(), mixed_error * inputs.ravel(), len(mixer.weights)
        )
        for inputs in np.moveaxis(prediction.inputs, -1, 0)
    ]
    knots = prediction.knots.ravel()
    interp_weight = prediction.toward_next.ravel()
    correction_grads = np.bincount(
        knots, final_error * (1 - interp_weight), len(mixer.corrections)
    )
    correction_grads += np.bincount(
        knots + 1, final_error * interp_weight, len(mixer.corrections)
    )
    return [np.stack(weight_grads, axis=1), correction_grads]
