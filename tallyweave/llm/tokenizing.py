"""Tokenizers for use in Spark tasks, which encode each distinct word once and cache the result.

Token ids are packed as little-endian unsigned 32-bit integers in a binary column.
"""

import json
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.texts import (
    to_bytes_list,
    to_binary_array,
    flatten_bytes,
    is_byte_in,
    concat_segments,
    lengths_to_offsets,
    cache_per_worker,
    splitmix64,
)

ID_DTYPE = np.dtype("<u4")

Encoder = Callable[[pa.Array], pa.Array]

# Each cache slot holds one entry for the word and one for its token ids: 64 MB in total.
_ENTRY_BYTES, _CACHE_BITS = 32, 20

# Bytes grouped by the class of character they start or end. In UTF-8, non-ASCII whitespace starts
# with C2, E1, E2 or E3, and every character starting with C3 is a letter, except two math symbols.
_BYTE_CLASSES = {
    "unknown": b"",
    "letter": string.ascii_letters.encode(),
    "digit": string.digits.encode(),
    "sign": string.punctuation.replace("'", "").encode(),
    "quote": b"'",
    "space": b" ",
    "feed": b"\n",
    "wide": bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_VISIBLE_CLASSES = "letter digit sign quote wide"
_LATIN_1_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))

# Tokenizer pipeline steps that never look across a boundary from ``find_word_boundaries``, and the
# split and replace patterns for which that holds.
_WORD_LOCAL_STEPS = {"Sequence", "NFC", "Lowercase", "ByteLevel", "Split", "Replace"}
_WORD_LOCAL_PATTERNS = {
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}


@dataclass(frozen=True)
class Tokenizer:
    """Encodes texts as packed token ids less than ``n_ids``. Call it inside a Spark task."""

    n_ids: int
    _encoder: Callable[[], Encoder]

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self._encoder()(texts)


def load_json_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a Hugging Face ``tokenizers`` JSON file, which only needs to exist on the driver.

    The tokenizer adds no special tokens, and encodes any that appear in the input as ordinary text.
    """
    definition = Path(path).read_text(encoding="utf-8")
    n_ids = max(tokenizers.Tokenizer.from_str(definition).get_vocab().values()) + 1
    return Tokenizer(n_ids, cache_per_worker(spark, _build_hf_encoder, definition))


def unpack_ids(packed: Column | str) -> Column:
    """Unpack token ids into an integer array. Null input returns an empty array."""

    @F.arrow_udf("array<int>")
    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(values)
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view("<i4")
        )

    return unpack(packed)


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus positions where the standard split patterns always split.

    These are the transitions between letters, digits and punctuation, and the spaces and line feeds
    adjacent to a visible character.
    """
    byte_classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASS_TABLE), np.uint8)
    lead_positions = np.flatnonzero(data[:-1] == 0xC3)
    letter_positions = lead_positions[
        (data[lead_positions + 1] != 0x97) & (data[lead_positions + 1] != 0xB7)
    ]
    byte_classes[letter_positions] = byte_classes[letter_positions + 1] = (
        _BYTE_CLASS_TABLE[ord("a")]
    )
    pair_codes = np.zeros(len(data) + 1, np.uint8)
    pair_codes[1:-1] = byte_classes[:-1] * len(_BYTE_CLASSES) + byte_classes[1:]
    pair_codes[offsets] = 0
    boundary_codes = _encode_class_pairs(
        letter="digit sign quote space feed",
        digit="letter sign quote space feed",
        sign="letter digit space feed",
        feed=_VISIBLE_CLASSES,
    )
    is_whitespace_end = is_byte_in(
        pair_codes, _encode_class_pairs(space=_VISIBLE_CLASSES, feed=_VISIBLE_CLASSES)
    )
    is_boundary = is_byte_in(pair_codes, boundary_codes) | np.roll(
        is_whitespace_end, -1
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts word by word, keeping the token ids of short words in a fixed-size cache.

    ``encode_words`` receives only the distinct words in a batch that miss the cache.
    """

    def __init__(self, encode_words: Encoder, cache_bits: int = _CACHE_BITS) -> None:
        self._encode_words = encode_words
        self._cache_bits = cache_bits
        self._entries = np.zeros((1 << cache_bits, 2, _ENTRY_BYTES // 8), np.uint64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        boundaries = find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        return concat_segments(encoded, boundaries.searchsorted(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        keys, key_fits = _to_cache_entries(words)
        slots = reduce(lambda acc, key_part: splitmix64(acc + key_part), keys.T, 0)
        slots = (slots >> (64 - self._cache_bits)).view(np.int64)
        cached = self._entries.take(slots, axis=0)
        is_miss = (cached[:, 0] != keys).any(axis=1)
        new_ids = self._encode_words(words.filter(is_miss))
        values, value_fits = _to_cache_entries(new_ids)
        is_cacheable = key_fits[is_miss] & value_fits
        self._entries[slots[is_miss][is_cacheable]] = np.stack(
            [keys[is_miss], values], axis=1
        )[is_cacheable]
        return pc.replace_with_mask(_from_cache_entries(cached[:, 1]), is_miss, new_ids)


def _encode_class_pairs(**successors: str) -> bytes:
    """Return a one-byte code for each pair of a byte class and one of its listed successors."""
    class_names = list(_BYTE_CLASSES)
    return bytes(
        class_names.index(first) * len(class_names) + class_names.index(second)
        for first, successor_names in successors.items()
        for second in successor_names.split()
    )


def _to_cache_entries(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as padded or truncated length-suffixed entries, and whether each fits."""
    data, offsets = flatten_bytes(pc.binary_slice(values, 0, _ENTRY_BYTES))
    lengths = np.diff(offsets).astype(np.uint8)
    entries = np.zeros((len(values), _ENTRY_BYTES), np.uint8)
    entries[_length_mask(lengths)] = data
    entries[:, -1] = lengths
    return entries.view(np.uint64), lengths < _ENTRY_BYTES


def _from_cache_entries(entries: np.ndarray) -> pa.Array:
    entries = np.ascontiguousarray(entries).view(np.uint8)
    return to_binary_array(
        entries[_length_mask(entries[:, -1])], lengths_to_offsets(entries[:, -1])
    )


def _length_mask(lengths: np.ndarray) -> np.ndarray:
    return np.tri(_ENTRY_BYTES + 1, _ENTRY_BYTES, -1, np.bool_).take(lengths, axis=0)


def _build_hf_encoder(definition: str) -> Encoder:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    hf_tokenizer = tokenizers.Tokenizer.from_str(definition)
    hf_tokenizer.encode_special_tokens = True
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    use_word_cache = _supports_per_word_encoding(json.loads(definition))
    if use_word_cache and isinstance(hf_tokenizer.model, tokenizers.models.BPE):
        # The model only sees WordCache misses, so its own cache would add overhead and never hit.
        hf_tokenizer.model._resize_cache(0)
    normalization_table = (
        _build_normalization_table(hf_tokenizer) if use_word_cache else None
    )
    is_latin1_word = re.compile(f" ?[{_LATIN_1_LETTERS}]+").fullmatch
    tokenize = hf_tokenizer.model.tokenize

    def encode(word: str) -> bytes:
        if normalization_table and is_latin1_word(word):
            ids = [token.id for token in tokenize(word.translate(normalization_table))]
        else:
            ids = hf_tokenizer.encode(word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def encode_batch(values: pa.Array) -> pa.Array:
        texts = (
            value.decode(errors="replace")
            for value in to_bytes_list(values.cast(pa.binary()))
        )
        return pa.array(list(map(encode, texts)), pa.binary())

    return WordCache(encode_batch) if use_word_cache else encode_batch


def _build_normalization_table(hf_tokenizer: tokenizers.Tokenizer) -> dict[int, str]:
    """Map each Latin-1 letter and the leading space to its normalized, pre-tokenized form.

    This lets a Latin-1 word be passed directly to the model, which takes a quarter of the time.
    """

    def preprocess(text: str) -> str:
        normalized = (
            hf_tokenizer.normalizer.normalize_str(text)
            if hf_tokenizer.normalizer
            else text
        )
        return "".join(
            piece
            for piece, _ in hf_tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    space = preprocess(" a").removesuffix(preprocess("a"))
    return str.maketrans(
        {" ": space, **{letter: preprocess(letter) for letter in _LATIN_1_LETTERS}}
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether encoding word by word is known to match encoding the whole text."""
    steps = [
        step for step in (definition["normalizer"], definition["pre_tokenizer"]) if step
    ]
    for step in steps:
        steps.extend(step.get("normalizers", []) + step.get("pretokenizers", []))
    return (
        any(step.get("invert") or step.get("use_regex") for step in steps)
        and all(token["special"] for token in definition["added_tokens"])
        and all(
            step["type"] in _WORD_LOCAL_STEPS
            and not step.get("add_prefix_space")
            and (
                "pattern" not in step
                or step["pattern"].get("Regex") in _WORD_LOCAL_PATTERNS
            )
            for step in steps
        )
    )
