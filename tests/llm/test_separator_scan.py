"""Tests for counting tokens in flat files without an index."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweave.llm.bpe import load_bpe_tokenizer
from tallyweave.llm.queries import BYTE_RANKS
from tallyweave.llm.separator_scan import count_tokens, list_token_files
from tallyweave.llm.tables import get_tokenizer_path
from tallyweave.llm.token_files import write_flat_tokens
from tests.helpers import rows, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    library_bpe,
    make_edge_case_documents,
)

END = 0x0100


def brute_force_scan(name, ids):
    ordinal = start = 0
    for position, token in enumerate(ids):
        if token == END:
            yield name, ordinal, start, position - start, True
            ordinal, start = ordinal + 1, position + 1
    if start < len(ids):
        yield name, ordinal, start, len(ids) - start, False


def collect_with_file_stems(counts_df):
    return [(Path(path).stem, *rest) for path, *rest in rows(counts_df)]


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (4, 7), (2, 1000)])
def test_counts_tokens_across_block_boundaries(spark, tmp_path, id_bytes, block_tokens):
    files = {
        "random": np.random.default_rng(0).choice([END, 5, 6, 7], 200).tolist(),
        "long": [5] * 60 + [END, END] + [6] * 30,
        "no end": [5] * 21,
        "only ends": [END] * 14,
        "end bytes across two ids": [0x0005, 0x0001, END],
        "empty": [],
    }
    for name, ids in files.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / f"{name}.tokens")
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), END, id_bytes, block_tokens
    )
    assert collect_with_file_stems(counts_df) == sorted(
        row for file in files.items() for row in brute_force_scan(*file)
    )


def test_handles_duplicates_nulls_trailing_bytes_and_column_name_collisions(
    spark, tmp_path
):
    path = tmp_path / "cut.tokens"
    # The file is deliberately truncated in the middle of a token ID.
    path.write_bytes(np.array([5, END, 6], "<u2").tobytes() + b"\1")
    file_rows = [(str(path), 7), (str(path), 7), (None, 4), (str(path), None)]
    extra_columns = {
        name: F.lit(name)
        for name in ("start", "block", "ends", "n_tokens", "file_tokens")
    }
    files_df = table(spark, "path string, length long", file_rows).withColumns(
        extra_columns
    )
    assert collect_with_file_stems(count_tokens(files_df, END)) == [
        ("cut", 0, 0, 1, True),
        ("cut", 1, 2, 1, False),
    ]
    assert count_tokens(files_df.limit(0), END).isEmpty()


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_written_token_counts_match_tiktoken(spark, tmp_path, records):
    tokenizer = load_bpe_tokenizer(spark, get_tokenizer_path(BYTE_RANKS))
    output_dir = str(tmp_path / "flat")
    manifest_df = write_flat_tokens(
        make_edge_case_documents(spark, records), tokenizer, tokenizer.n_ids, output_dir
    )
    counts_df = count_tokens(
        list_token_files(spark, output_dir), tokenizer.n_ids, block_tokens=100_000
    )
    expected = (
        (row[0], len(library_bpe().encode_ordinary(row[1] or ""))) for row in records
    )
    joined_df = counts_df.join(manifest_df, ["path", "ordinal"], "full")
    assert rows(joined_df, "doc_id", "n_tokens") == sort_rows(expected)
