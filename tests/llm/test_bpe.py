"""Tests for byte-level BPE, checked against tiktoken, and for streaming decoding."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.llm import bpe
from tallyweave.llm.queries import BYTE_RANKS
from tallyweave.llm.tables import get_tokenizer_path
from tallyweave.llm.tokenizing import unpack_ids
from tallyweave.llm.transducers import BpeTransducer, Utf8Decoder
from tests.helpers import get_physical_plan, rows, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    library_bpe,
    make_edge_case_documents,
    pack_token_ids,
    generate_text,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
EDGE_CASE_TEXT = st.text(" \n\t\r\x1c\x85 　'stlrevdmAé×ß日本🙂٣²09.,!?-́", max_size=40)


@pytest.fixture(scope="module")
def ranks_path():
    return get_tokenizer_path(BYTE_RANKS)


@pytest.fixture(scope="module")
def ranks(ranks_path):
    return bpe.read_ranks(ranks_path)


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.bpe_encoder(ranks)


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
def test_encoder_matches_tiktoken(encoder, texts):
    expected = [pack_token_ids(library_bpe().encode_ordinary(text)) for text in texts]
    assert encoder(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("max_arcs", [50, 100_000])
def test_lookahead_is_bounded_for_any_piece_length(ranks, max_arcs):
    letters = "".join(filter(str.isalpha, generate_text(0, 600)))
    pieces = [
        "a" * 3001,
        "=" * 700,
        "",
        letters,
        *(letters[n : n + n % 70] for n in range(2500)),
    ]
    transducer = BpeTransducer(ranks, max_arcs)
    expected = [
        pack_token_ids(library_bpe().encode_ordinary(piece)) for piece in pieces
    ]
    assert transducer.encode(pa.array(pieces)).to_pylist() == expected
    assert transducer.lookahead <= 2 * max(map(len, ranks))


def test_trailing_byte_can_change_earlier_merges():
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {b"de": 256, b"cd": 257, b"bc": 258, b"ab": 259}
    encoded = BpeTransducer(ranks).encode(pa.array(["abcd", "abcde"]))
    assert encoded.to_pylist() == [
        pack_token_ids([259, 257]),
        pack_token_ids([ord("a"), 258, 256]),
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.binary(max_size=3)
        | st.sampled_from([b"\xf0\x9f", b"\x99", b"\x82", b"\xed"])
    )
)
def test_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8Decoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_stream_decoder_buffers_incomplete_characters(ranks):
    token_batches = [np.array([ranks[bytes([byte])]]) for byte in "a🙂".encode()]
    assert list(bpe.StreamDecoder(ranks)(token_batches)) == ["a", "", "", "", "🙂", ""]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks_path):
    docs_df = make_edge_case_documents(spark)
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    ids_per_doc = [library_bpe().encode_ordinary(text) for _, text in texts]
    expected = (
        (doc_id, len(ids), pack_token_ids(ids), text)
        for (doc_id, text), ids in zip(texts, ids_per_doc)
    )
    assert rows(bpe.encode_and_decode(docs_df, ranks_path)) == sort_rows(expected)
    decoded_df = bpe.decode(bpe.encode(docs_df, ranks_path), ranks_path)
    assert rows(decoded_df, "doc_id", "text") == sort_rows(texts)


def test_handles_null_unknown_and_truncated_token_ids(spark, ranks_path, ranks):
    # The token IDs in rows 2 and 3 are intentionally corrupt.
    packed_ids = [
        None,
        pack_token_ids([ranks[b"a"], 2**31 - 1]),
        pack_token_ids([ranks[b"\xf0"]]),
    ]
    encoded_df = table(
        spark, "n int, token_ids binary, text string", zip([1, 2, 3], packed_ids, "xyz")
    )
    assert rows(bpe.decode(encoded_df, ranks_path)) == [(1, ""), (2, "a�"), (3, "�")]
    unpacked_ids = [
        ids for _, ids in rows(encoded_df.select("n", unpack_ids("token_ids")))
    ]
    assert unpacked_ids == [[], [ranks[b"a"], 2**31 - 1], [ranks[b"\xf0"]]]


def test_handles_empty_input_without_shuffle(spark, ranks_path):
    encoded_df = bpe.encode(table(spark, "doc_id long, text string", []), ranks_path)
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert bpe.decode(encoded_df, ranks_path).isEmpty()


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks byte 0"):
        bpe.read_ranks(str(tmp_path / "ranks"))
