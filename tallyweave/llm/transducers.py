"""State machines for byte-level BPE: a bytes-to-tokens encoder and a streaming UTF-8 decoder."""

import math
from collections.abc import Mapping
from functools import lru_cache, partial
from itertools import chain
from os.path import commonprefix
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweave.llm.texts import (
    to_binary_array,
    iter_balanced_ranges,
    flatten_bytes,
    concat_segments,
)

# Each arc uses about 100 bytes, including amortized state storage.
_MAX_ARCS = 1 << 19
_MERGE_CACHE_SIZE = 1 << 15
_BYTES_PER_BATCH = 1 << 16
# Sentinel appended after the last byte of a piece.
_END_SYMBOL = 256
# Longer pieces would stall the vectorized batch, so they are encoded individually.
_MAX_VECTORIZED_LENGTH = 64

# Well-formed UTF-8, from table 3-7 of the Unicode standard: the lead byte's range, and the ranges
# of its continuation bytes.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: ranges for lead_range, ranges in _UTF8_SEQUENCES for byte in lead_range
}


class BpeTransducer:
    """A deterministic transducer that reads a piece byte by byte and emits its BPE tokens.

    A nondeterministic transducer would guess where the current token starts. Here each state
    represents all remaining candidate starts, and is keyed by the bytes not yet emitted. An arc
    emits the tokens common to all candidates. For a fixed set of merges the lookahead is bounded
    (Berglund and van der Merwe, 2023), so there are finitely many states, but too many to build.
    Arcs are therefore compiled lazily, and all are evicted once their count reaches ``max_arcs``.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = _MAX_ARCS) -> None:
        ids = to_binary_array(
            np.fromiter(ranks.values(), "<u4"), np.arange(len(ranks) + 1)
        )
        self._ranks = ranks
        self._vocabulary = pa.record_batch({"token": [*ranks], "ids": ids})
        self._unfinished = {token[:n] for token in ranks for n in range(len(token))}
        self._token_cuts = lru_cache(_MERGE_CACHE_SIZE)(
            partial(_apply_merges, ranks=ranks)
        )
        self._max_arcs = max_arcs
        self._forget()

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each split-pattern match as packed ids. A match in the vocabulary is one token."""
        pieces = pieces.cast(pa.binary())
        vocab_ids = self._vocabulary["ids"].take(
            pc.index_in(pieces, self._vocabulary["token"])
        )
        is_long = pc.greater(pc.binary_length(pieces), _MAX_VECTORIZED_LENGTH)
        data, offsets = flatten_bytes(
            pc.if_else(pc.or_(is_long, vocab_ids.is_valid()), b"", pieces)
        )
        symbols = np.insert(data.astype(np.int32), offsets[1:], _END_SYMBOL)
        offsets += np.arange(len(offsets))
        batches = (
            offsets[start : stop + 1]
            for start, stop in iter_balanced_ranges(offsets, _BYTES_PER_BATCH)
        )
        batch_ids = pa.concat_arrays(
            [vocab_ids[:0], *(self._read_in_step(symbols, batch) for batch in batches)]
        )
        long_piece_ids = pa.array(
            map(self._read_alone, pieces.filter(is_long).to_pylist()), pa.binary()
        )
        return pc.coalesce(
            vocab_ids, pc.replace_with_mask(batch_ids, is_long, long_piece_ids)
        )

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any state built so far."""
        return max(map(len, self._pending))

    def _read_in_step(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode a batch of pieces in lockstep, consuming one symbol of each per iteration."""
        self._make_room(0)
        symbols = symbols[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        traversed_arcs = np.empty(len(symbols), np.int32)
        positions = offsets[:-1]
        states = np.zeros(len(positions), np.int32)
        while len(positions):
            inputs = symbols[positions]
            is_missing = self._arc(states, inputs) == 0
            for state, symbol in set(
                zip(states[is_missing].tolist(), inputs[is_missing].tolist())
            ):
                self._compile(state, symbol)
            traversed_arcs[positions] = arcs = self._arc(states, inputs)
            positions = positions[inputs != _END_SYMBOL] + 1
            states = self._targets[arcs[inputs != _END_SYMBOL]]
        output = np.frombuffer(self._output, np.uint8)
        arc_outputs = to_binary_array(output, self._output_offsets[: self._n_arcs + 1])
        return concat_segments(arc_outputs.take(traversed_arcs), offsets)

    def _read_alone(self, piece: bytes) -> bytes:
        state, packed_ids = 0, bytearray()
        for symbol in chain(piece, [_END_SYMBOL]):
            arc = self._arc(state, symbol) or self._compile(
                self._make_room(state), symbol
            )
            packed_ids += self._output[
                self._output_offsets[arc] : self._output_offsets[arc + 1]
            ]
            state = self._targets.item(arc)
        return bytes(packed_ids)

    def _arc(self, states: np.ndarray | int, symbols: np.ndarray | int) -> np.ndarray:
        """Return arc ids, or 0 if missing. Arcs are sparse, so use on-demand 16-symbol pages."""
        return self._pages[self._page_of[states, symbols >> 4], symbols & 15]

    def _make_room(self, state: int) -> int:
        """Evict all arcs if the limit is reached, and return the state's possibly changed id."""
        pending = self._pending[state]
        if self._n_arcs >= self._max_arcs:
            self._forget()
        return self._state(pending)

    def _forget(self) -> None:
        """Reset the tables, with spare capacity for one more batch. Arc ids start at 1."""
        capacity = self._max_arcs + 2 * _BYTES_PER_BATCH
        self._page_of, self._pages = np.zeros((capacity, 17), np.int32), np.zeros(
            (capacity, 16), np.int32
        )
        self._targets, self._output_offsets = np.zeros((2, capacity), np.int32)
        self._pending, self._states, self._output = [b""], {b"": 0}, bytearray()
        self._n_arcs = self._n_pages = 1

    def _compile(self, state: int, symbol: int) -> int:
        if symbol == _END_SYMBOL:
            buffered = self._pending[state]
            boundaries = self._token_cuts(buffered)
        else:
            buffered = self._pending[state] + bytes([symbol])
            candidate_starts = [
                n for n in range(len(buffered) + 1) if buffered[n:] in self._unfinished
            ]
            boundaries = commonprefix(
                [self._token_cuts(buffered[:n]) for n in candidate_starts]
            )
        for start, stop in zip(boundaries, boundaries[1:]):
            self._output += pack("<I", self._ranks[buffered[start:stop]])
        if not self._page_of[state, symbol >> 4]:
            self._page_of[state, symbol >> 4] = self._n_pages
            self._n_pages += 1
        self._pages[self._page_of[state, symbol >> 4], symbol & 15] = arc = self._n_arcs
        self._targets[arc] = self._state(buffered[boundaries[-1] :])
        self._output_offsets[arc + 1] = len(self._output)
        self._n_arcs += 1
        return arc

    def _state(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending]


def _apply_merges(text: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """Apply BPE merges, lowest rank and leftmost first, and return the token boundary offsets."""
    boundaries = list(range(len(text) + 1))
    pair_ranks = [
        ranks.get(text[start : start + 2], math.inf) for start in boundaries[:-2]
    ]
    while pair_ranks and (min_rank := min(pair_ranks)) < math.inf:
        merge_index = pair_ranks.index(min_rank)
        del boundaries[merge_index + 1], pair_ranks[merge_index]
        for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(pair_ranks))):
            pair_ranks[i] = ranks.get(text[boundaries[i] : boundaries[i + 2]], math.inf)
    return tuple(boundaries)


class Utf8Decoder:
    """An incremental UTF-8 decoder for byte streams whose chunks may end mid-character.

    An incomplete character is buffered between calls. Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk and return the characters it completes."""
        data = self._unfinished + data
        # UTF-8 is self-synchronizing, so the last three bytes determine the state.
        expected, start = (), len(data)
        for i in range(max(len(data) - 3, 0), len(data)):
            if expected and data[i] in expected[0]:
                expected = expected[1:]
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(data[i], ())
                start = i
        end = start if expected else len(data)
        self._unfinished = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        """Flush any incomplete character and reset the decoder for a new stream."""
        remainder, self._unfinished = self._unfinished, b""
        return "�" if remainder else ""
