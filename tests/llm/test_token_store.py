"""Tests for token stores with Elias-Fano encoded document boundaries."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyweave.llm.elias_fano import EliasFano
from tallyweave.llm.queries import WORD_TOKENIZER
from tallyweave.llm.tables import get_tokenizer_path
from tallyweave.llm.token_store import read_token_store, write_token_store
from tallyweave.llm.tokenizing import WordCache, load_json_tokenizer
from tallyweave.session import overriding
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    encode_with_library,
    make_edge_case_documents,
    pack_token_ids,
    generate_text,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
EDGE_CASE_TEXT = st.text(" \n\t\x1c 'stlAΣİé×ßª日🙂09.,:!#<|≯́", max_size=30)
SMALL_INTEGERS = st.integers(0, 12)
END = 2


@pytest.fixture(scope="module")
def tokenizer(session):
    return load_json_tokenizer(session, get_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def named_tokenizer(request, session):
    return request.param, load_json_tokenizer(
        session, get_tokenizer_path(request.param)
    )


@HYPOTHESIS_SETTINGS
@example(texts=["ends in white space\n\n", "which the next text must not cut"])
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
def test_per_word_encoding_matches_tokenizers_library(named_tokenizer, texts):
    name, tokenizer = named_tokenizer
    expected = [pack_token_ids(encode_with_library(text, name)) for text in texts]
    assert tokenizer(pa.array(texts)).to_pylist() == expected


def test_word_cache_handles_hash_collisions():
    texts = pa.array(
        [
            generate_text(0, 300),
            " ".join("x" * (n // 2) + "ab"[n % 2] for n in range(90)),
        ]
    )
    cache = WordCache(pc.binary_reverse, cache_bits=3)
    first_result = cache(texts)
    assert cache(texts) == first_result == WordCache(pc.binary_reverse)(texts)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(0, 2**64 - 1) | SMALL_INTEGERS), SMALL_INTEGERS, SMALL_INTEGERS
)
def test_elias_fano_round_trips_any_slice(values, start, stop):
    values.sort()
    encoded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    assert encoded.values(start, stop).tolist() == values[start:stop]


def test_elias_fano_selects_every_offset_in_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 3000)).astype(
        np.uint64
    )
    encoded = EliasFano.of(offsets)
    assert [encoded.values(n, n + 1)[0] for n in range(3000)] == offsets.tolist()
    assert 8 * len(encoded.to_bytes()) / 3000 < 2.3 + np.log2(1000)
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.of(offsets[::-1])


def test_full_and_range_reads_span_multiple_shards(spark, tokenizer, tmp_path):
    texts = [generate_text(n, n % 13) + " ##" * (n % 2) for n in range(200)]
    store_dir = str(tmp_path / "store")
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            documents(spark, texts), tokenizer, END, store_dir, tokens_per_shard=100
        )
    ids = [[*encode_with_library(text), END] for text in texts]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (n, n, start, len(tokens), pack_token_ids(tokens))
        for n, (start, tokens) in enumerate(zip(starts, ids))
    ]
    assert rows(read_token_store(spark, store_dir)) == expected
    assert rows(read_token_store(spark, store_dir, 37, 151)) == expected[37:151]
    shards = list((tmp_path / "store").glob("*.tokens"))
    assert len(shards) > 20
    assert sum(shard.stat().st_size for shard in shards) == 2 * sum(map(len, ids))


def test_round_trips_edge_case_rows_with_four_byte_end_id(spark, tokenizer, tmp_path):
    store_dir = str(tmp_path / "a store%20")
    end_id = 70_000
    write_token_store(make_edge_case_documents(spark), tokenizer, end_id, store_dir)
    actual = rows(read_token_store(spark, store_dir), "ordinal", "doc_id", "token_ids")
    expected = [
        (doc_id, pack_token_ids([*encode_with_library(text), end_id]))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sort_rows(row[1:] for row in actual) == sort_rows(expected)
    assert [row[1] for row in actual] == [
        -(2**63),
        3,
        4,
        5,
        6,
        7,
        7,
        7,
        2**63 - 1,
        None,
        None,
    ]


def test_ignores_orphan_files_from_failed_tasks(spark, tokenizer, tmp_path):
    write_token_store(
        documents(spark, ["a", "b"]), tokenizer, END, str(tmp_path / "store")
    )
    (tmp_path / "store" / "part-000000-lost.tokens").write_bytes(b"\1\0\2\0")
    assert rows(read_token_store(spark, str(tmp_path / "store")), "doc_id") == [
        (0,),
        (1,),
    ]


def test_writes_empty_table_and_rejects_existing_directory(spark, tokenizer, tmp_path):
    store_dir = str(tmp_path / "store")
    write_token_store(make_edge_case_documents(spark, []), tokenizer, END, store_dir)
    assert read_token_store(spark, store_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(
            make_edge_case_documents(spark, []), tokenizer, END, store_dir
        )
