"""Exact deduplication by progressive refinement, using only native Spark expressions.

Documents are grouped by length, then by a hash of their first bytes. Only documents that still
collide with another are re-read and hashed in full. The text itself is never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.selection import (
    filter_kept_rows,
    bloom_filter_by_id,
    row_key,
    seniority,
)
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join

PREFIX_BYTES = 128

Normalizer = Callable[[Column], Column]


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips single spaces."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = collapse_whitespace,
    prefix_bytes: int = PREFIX_BYTES,
    digest_all: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among rows with the same normalized text, exactly one is kept: the one with the smallest id.
    ``text_sha256`` is null for texts found to be unique by length or prefix, unless ``digest_all``
    is set.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids
    sort last. Identical rows each count as a duplicate. Other columns are ignored, and empty input
    returns no rows.
    """
    unique_docs, candidates = _split_unique_and_hashed(
        docs, normalize, prefix_bytes, digest_all
    )
    unique_defaults = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    return candidates.select(*columns).union(
        unique_docs.withColumns(unique_defaults).select(*columns)
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = collapse_whitespace
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with their original columns."""
    _, candidates = _split_unique_and_hashed(
        docs, normalize, PREFIX_BYTES, digest_all=False
    )
    return filter_kept_rows(docs, candidates)


def _split_unique_and_hashed(
    docs: DataFrame, normalize: Normalizer, prefix_bytes: int, digest_all: bool
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those unique by length or prefix and candidates grouped by full hash."""
    docs = docs.select("doc_id", "text")
    blocking_keys = ("length", "prefix_hash")
    content = normalize(F.coalesce("text", F.lit(""))).cast("binary").alias("content")
    signature_cols = (
        "doc_id",
        F.length("content").alias("length"),
        F.xxhash64(F.substring("content", 1, prefix_bytes)).alias("prefix_hash"),
    )
    digest = F.sha2("content", 256)

    optional_digest = F.when(F.lit(digest_all), digest).alias("text_sha256")
    signatures = materialize(
        docs.select("doc_id", content).select(*signature_cols, optional_digest)
    )
    same_length = lookup_join(
        signatures,
        _find_duplicate_keys(signatures, "length"),
        "length",
        how="left_semi",
    )
    duplicate_keys = _find_duplicate_keys(same_length, *blocking_keys)

    hashed_docs = (
        bloom_filter_by_id(
            docs,
            lookup_join(signatures, duplicate_keys, *blocking_keys, how="left_semi"),
        )
        .select("doc_id", row_key(), content)
        .select(*signature_cols, "row_key", digest.alias("text_sha256"))
    )
    candidates = lookup_join(
        hashed_docs, duplicate_keys, *blocking_keys, how="left_semi", like=signatures
    )
    return lookup_join(
        signatures, duplicate_keys, *blocking_keys, how="left_anti"
    ), _group_by_digest(candidates)


def _find_duplicate_keys(rows: DataFrame, *key_cols: str) -> DataFrame:
    return materialize(
        rows.groupBy(*key_cols).count().filter(F.col("count") > 1).select(*key_cols)
    )


def _group_by_digest(hashed_docs: DataFrame) -> DataFrame:
    hashed_docs = materialize(hashed_docs.select("*", seniority()))
    groups = hashed_docs.groupBy("text_sha256").agg(
        F.min("seniority").alias("first"), F.count("*").alias("group_size")
    )
    return lookup_join(hashed_docs, groups, "text_sha256").withColumns(
        {"keep_id": F.col("first.doc_id"), "kept": F.col("seniority") == F.col("first")}
    )
