"""Word shingle sets, and a prefilter for documents that share too few shingles to be duplicates.

Shingles are identified by a 64-bit hash. For any two documents of 10,000 words each, the
probability of a false match caused by a hash collision is below 1e-11.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweave.llm.tables import save_step
from tallyweave.llm.texts import (
    Batches,
    to_binary_array,
    iter_chunks,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
    split_words,
    spread,
    text_bytes,
)
from tallyweave.plans.sizing import broadcast_if_small

# Input text per prefilter bucket: at most four million shingles, and typically a third of that.
_BYTES_PER_BUCKET = 8 << 20
# Buckets are hash-partitioned across tasks, so even a small corpus needs many to avoid skew.
_MIN_BUCKETS = 128
# Maximum destination buckets per chunk or bucket, so that each payload holds dozens of shingles.
FAN_OUT = 8192

_TALLY = pa.schema(dict.fromkeys(["doc_id", "n_shingles", "n_shared"], pa.int64()))
_PARCELS = pa.schema(
    [
        ("bucket", pa.int64()),
        *_TALLY,
        *((name, pa.binary()) for name in ("once", "holders", "repeated")),
    ]
)


class _SeenShingles(NamedTuple):
    """Shingles seen ``once``, their document ids (``holders``), and the ``repeated`` shingles."""

    once: np.ndarray
    holders: np.ndarray
    repeated: np.ndarray


class PrefilterResult(NamedTuple):
    """The prefilter's split of the input documents.

    ``cleared`` has the ``doc_id`` and ``n_shingles`` of the documents ruled out as duplicates.
    ``suspects`` has the unchanged ``doc_id`` and ``text`` of the remaining candidates.
    """

    cleared: DataFrame
    suspects: DataFrame


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, with per-text offsets.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    hashes = words.hashes()
    lengths = np.diff(words.offsets)
    offsets = lengths_to_offsets(
        np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    )
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.arange(len(text_ids)) + (words.offsets - offsets)[text_ids]
    limits = lengths[text_ids]
    shingles = np.zeros(len(text_ids), np.uint64)
    for i in range(width):
        extended = splitmix64(shingles + hashes.take(starts + i, mode="clip"))
        np.copyto(shingles, extended, where=i < limits)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(text_ids), np.bool_)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def prefilter_unique_docs(
    docs: DataFrame, width: int, threshold: Fraction
) -> PrefilterResult:
    """Rule out documents whose fraction of shingles shared with others is below ``threshold``.

    With shingles ordered rarest first, the prefixes of these documents hold only unique shingles.
    Shingles are shuffled to their buckets in packed payloads, over several rounds if there are more
    than ``FAN_OUT`` buckets. Repeated shingles are deduplicated before each round, so bucket size
    does not grow with the corpus. Hash collisions and duplicate ids can only add false positives to
    the candidates.
    """
    n_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_buckets = max(_MIN_BUCKETS, math.ceil(n_bytes / _BYTES_PER_BUCKET))
    strides = [1]
    while strides[0] * FAN_OUT < n_buckets:
        strides.insert(0, strides[0] * FAN_OUT)

    def partition_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, offsets = compute_shingle_sets(chunk["text"], width)
            ids = chunk["doc_id"].fill_null(0).to_numpy().astype(np.int64)
            sizes = np.diff(offsets)
            counts = _build_table(_TALLY, doc_id=chunk["doc_id"], n_shingles=sizes)
            combined = _count_repeated_shingles(
                counts, _SeenShingles(shingles, np.repeat(ids, sizes), shingles[:0])
            )
            salt = xxhash.xxh32_intdigest(ids.tobytes() + shingles[:64].tobytes())
            yield from _pack_shuffle_payloads(
                *combined, salt, n_buckets, strides[0]
            ).to_batches()

    def make_combiner(stride: int) -> Callable[[pa.Table], pa.Table]:
        return lambda payloads: _pack_shuffle_payloads(
            *_count_repeated_shingles(*_unpack_shuffle_payloads(payloads, np.uint64)),
            payloads["bucket"][0].as_py(),
            n_buckets,
            stride
        )

    def count_shared(payloads: pa.Table) -> pa.Table:
        return _count_repeated_shingles(*_unpack_shuffle_payloads(payloads, np.uint32))[
            0
        ]

    texts = spread(docs.select("doc_id", text_bytes()))
    schema = from_arrow_schema(_PARCELS)
    buckets = texts.mapInArrow(partition_shingles, schema).groupBy("bucket")
    for stride in strides[1:]:
        buckets = buckets.applyInArrow(make_combiner(stride), schema).groupBy("bucket")
    counts = save_step(
        buckets.applyInArrow(count_shared, from_arrow_schema(_TALLY))
    ).rows

    doc_key = F.zeroifnull("doc_id")
    min_size = F.min(F.nullifzero("n_shingles"))
    is_candidate = (
        F.sum("n_shared") * threshold.denominator >= min_size * threshold.numerator
    )
    flagged = counts.groupBy(doc_key.alias("holder")).agg(
        is_candidate.alias("is_suspect")
    )
    candidates = save_step(flagged.where("is_suspect").select("holder"), n=F.count("*"))
    candidate_ids = broadcast_if_small(candidates.rows, candidates.metrics["n"])
    sizes = counts.where(F.isnotnull("n_shingles")).drop("n_shared")
    return PrefilterResult(
        sizes.join(candidate_ids, doc_key == F.col("holder"), "left_anti"),
        docs.select("doc_id", "text").join(
            candidate_ids, doc_key == F.col("holder"), "left_semi"
        ),
    )


def _count_repeated_shingles(
    counts: pa.Table, seen: _SeenShingles
) -> tuple[pa.Table, _SeenShingles]:
    """Append per-document counts of newly repeated shingles, and deduplicate ``seen``."""
    sorted_hashes = np.sort(np.concatenate([seen.once, seen.repeated, seen.repeated]))
    repeated = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ).unique()
    is_shared = pc.is_in(seen.once, repeated).to_numpy(zero_copy_only=False)
    ids, n_shared = pa.array(seen.holders[is_shared]).value_counts().flatten()
    return (
        pa.concat_tables([counts, _build_table(_TALLY, doc_id=ids, n_shared=n_shared)]),
        _SeenShingles(
            seen.once[~is_shared], seen.holders[~is_shared], repeated.to_numpy()
        ),
    )


def _pack_shuffle_payloads(
    counts: pa.Table, seen: _SeenShingles, salt: int, n_buckets: int, stride: int
) -> pa.Table:
    """Pack one payload per range of ``stride`` buckets, and distribute ``counts`` round-robin.

    ``salt`` selects the bucket within each range. In the final round a shingle needs only four
    bytes.
    """

    def assign_buckets(hashes: np.ndarray) -> np.ndarray:
        final_buckets = ((hashes >> 32) % n_buckets).astype(
            np.min_scalar_type(n_buckets + stride)
        )
        return final_buckets // stride * stride + salt % stride

    def pack_by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
        order = np.argsort(buckets, kind="stable")
        offsets = np.append(buckets[order].searchsorted(used_buckets), len(order))
        return [to_binary_array(values[order], offsets) for values in columns]

    kind = np.uint32 if stride == 1 else np.uint64
    once_buckets = assign_buckets(seen.once)
    repeated_buckets = assign_buckets(seen.repeated)
    used_buckets = np.sort(
        pa.array(np.concatenate([once_buckets, repeated_buckets])).unique()
    )
    once, doc_ids = pack_by_bucket(once_buckets, seen.once.astype(kind), seen.holders)
    (repeated,) = pack_by_bucket(repeated_buckets, seen.repeated.astype(kind))
    payloads = _build_table(
        _PARCELS, bucket=used_buckets, once=once, holders=doc_ids, repeated=repeated
    )
    bucketed_counts = counts.append_column(
        "bucket", [(salt + np.arange(counts.num_rows)) % n_buckets]
    )
    return pa.concat_tables([payloads, bucketed_counts], promote_options="default")


def _unpack_shuffle_payloads(
    payloads: pa.Table, kind: type
) -> tuple[pa.Table, _SeenShingles]:
    def concat_column(name: str) -> np.ndarray:
        return flatten_bytes(payloads[name].drop_null().combine_chunks())[0]

    arrays = (
        concat_column(name).view(dtype)
        for name, dtype in zip(_SeenShingles._fields, (kind, np.int64, kind))
    )
    return payloads.filter(payloads["once"].is_null()).select(_TALLY.names).cast(
        _TALLY
    ), _SeenShingles(*arrays)


def _build_table(schema: pa.Schema, **columns: pa.Array | np.ndarray) -> pa.Table:
    """Build a table with the given schema, filling missing columns with nulls."""
    n_rows = len(columns[schema.names[0]])
    null_columns = {field.name: pa.nulls(n_rows, field.type) for field in schema}
    return pa.table(null_columns | columns).cast(schema)
