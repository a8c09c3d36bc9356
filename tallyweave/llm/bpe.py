"""Byte-level BPE for a corpus: encoding with a lazily built transducer, and streaming decoding."""

import base64
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.texts import (
    to_bytes_list,
    flatten_bytes,
    concat_segments,
    map_last_column,
    map_texts,
    cache_per_worker,
)
from tallyweave.llm.tokenizing import ID_DTYPE, Encoder, Tokenizer, WordCache
from tallyweave.llm.transducers import BpeTransducer, Utf8Decoder

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Fast path: most words match this pattern, and SPLIT_PATTERN never splits those.
_SINGLE_PRETOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

_ENCODED_SCHEMA = "n_tokens long, token_ids binary"
_IDS_PER_BATCH = 4096
# Each worker also holds the transducer, which leaves less memory for text.
_CHUNK_BYTES = 1 << 19
# The transducer is fast, so only the most frequent words are worth caching.
_CACHE_BITS = 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read BPE ranks from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"{path} is not a byte-level vocabulary: it lacks byte {missing[0]}"
        )
    return ranks


def load_bpe_tokenizer(
    spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a tokenizer from a rank file, which only needs to exist on the driver."""
    ranks = read_ranks(ranks_path)
    return Tokenizer(
        max(ranks.values()) + 1, cache_per_worker(spark, bpe_encoder, ranks, pattern)
    )


def bpe_encoder(ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Encoder:
    """Build an encoder from texts to packed ids that encodes each ``pattern`` match separately."""
    transducer = BpeTransducer(ranks)
    pretokenize = regex.compile(pattern).findall

    def encode_matches(texts: pa.Array) -> pa.Array:
        matches = [
            pretokenize(text.decode(errors="replace"))
            for text in to_bytes_list(texts.cast(pa.binary()))
        ]
        pretokens = pa.array(matches, pa.list_(pa.string()))
        return concat_segments(
            transducer.encode(pretokens.values), pretokens.offsets.to_numpy()
        )

    def encode_words(words: pa.Array) -> pa.Array:
        needs_split = pc.invert(
            pc.match_substring_regex(words.view(pa.string()), _SINGLE_PRETOKEN_PATTERN)
        )
        fast_path_ids = transducer.encode(pc.if_else(needs_split, b"", words))
        return pc.replace_with_mask(
            fast_path_ids, needs_split, encode_matches(words.filter(needs_split))
        )

    return (
        WordCache(encode_words, _CACHE_BITS)
        if pattern == SPLIT_PATTERN
        else encode_matches
    )


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and packed ``token_ids``, without a shuffle.

    No special tokens are added. Null or empty text produces no tokens. Texts and words of any
    length are encoded in linear time, without truncation. Null document ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    tokenizer = load_bpe_tokenizer(docs.sparkSession, ranks_path, pattern)
    return map_texts(
        docs,
        lambda texts: _with_token_counts(tokenizer(texts)),
        _ENCODED_SCHEMA,
        size=_CHUNK_BYTES,
    )


def encode_and_decode(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Like :func:`encode`, but also decode the ids back to ``text`` in the same Python worker."""
    tokenizer = load_bpe_tokenizer(docs.sparkSession, ranks_path, pattern)
    get_decoder = cache_per_worker(
        docs.sparkSession, StreamDecoder, read_ranks(ranks_path)
    )

    def round_trip(texts: pa.Array) -> list:
        packed_ids = tokenizer(texts)
        return [*_with_token_counts(packed_ids), get_decoder().texts(packed_ids)]

    return map_texts(
        docs, round_trip, f"{_ENCODED_SCHEMA}, text string", size=_CHUNK_BYTES
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the packed ``token_ids`` column with its decoded ``text``.

    Null or empty ids decode to an empty string. Unknown ids and invalid UTF-8 decode to U+FFFD.
    An existing ``text`` column is overwritten, and all other columns are preserved.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, StreamDecoder, read_ranks(ranks_path)
    )
    passthrough_cols = encoded.colRegex("`(?!(?:text|token_ids)$).*`")
    df = encoded.select(passthrough_cols, F.coalesce("token_ids", F.lit(b"")))
    return map_last_column(
        df, lambda packed_ids: [get_decoder().texts(packed_ids)], "text string"
    )


class StreamDecoder:
    """Incremental token decoder that buffers UTF-8 characters split across tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens = ["�".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())

    def __call__(self, steps: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the text decoded from each array of ids, then flush the buffer at end of stream."""
        utf8_decoder = Utf8Decoder()
        for ids in steps:
            tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
            yield utf8_decoder.feed(flatten_bytes(tokens)[0].tobytes())
        yield utf8_decoder.finish()

    def texts(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each document's packed ids as an independent stream."""
        data, offsets = flatten_bytes(packed_ids)
        ids_per_doc = np.split(data.view(ID_DTYPE), offsets[1:-1] // ID_DTYPE.itemsize)
        return pa.array(
            ["".join(self(_iter_id_batches(ids))) for ids in ids_per_doc], pa.string()
        )


def _with_token_counts(packed_ids: pa.Array) -> list:
    return [np.diff(flatten_bytes(packed_ids)[1]) // ID_DTYPE.itemsize, packed_ids]


def _iter_id_batches(ids: np.ndarray) -> Iterator[np.ndarray]:
    return (
        ids[start : start + _IDS_PER_BATCH]
        for start in range(0, len(ids), _IDS_PER_BATCH)
    )
