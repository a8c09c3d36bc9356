"""Utilities for applying NumPy kernels to whole texts in chunks of a few megabytes."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweave.plans.sizing import estimate_size_in_bytes

Batches = Iterable[pa.RecordBatch]
Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]
Built = TypeVar("Built")

WHITESPACE = b" \t\n\v\f\r"

# Kernels use a few dozen bytes of memory per input byte. A text is never split across chunks.
CHUNK_BYTES = 2 << 20

# An executor holds about five copies of each task's Arrow batch, all off-heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES)}


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, as it is often one row group and so one task."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        CHUNK_BYTES // 4 < estimate_size_in_bytes(rows) < 2 * cores * CHUNK_BYTES
    )
    return rows.repartition(cores) if should_repartition else rows


def map_texts(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    *passthrough_cols: Column | str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each text and return ``doc_id``, ``passthrough_cols`` and its output."""
    texts = spread(docs.select("doc_id", *passthrough_cols, text_bytes()))
    return map_last_column(texts, kernel, schema, size)


def map_last_column(
    rows: DataFrame, kernel: Kernel, schema: str, size: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``kernel`` to the last column, which must be binary, and replace it with the output.

    The result is evaluated lazily, so ``SMALL_BATCH_CONF`` stays set on the session. An existing
    batch size setting takes precedence.
    """
    for key, value in SMALL_BATCH_CONF.items():
        rows.sparkSession.conf.set(key, rows.sparkSession.conf.get(key, value))
    output_schema = StructType(
        rows.schema.fields[:-1] + StructType.fromDDL(schema).fields
    ).toNullable()
    names = output_schema.names

    def run_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size):
            yield pa.record_batch(
                [*chunk.columns[:-1], *kernel(chunk.columns[-1])], names=names
            )

    return rows.mapInArrow(run_kernel, output_schema)


def iter_chunks(batches: Batches, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Yield slices of the batches, each with about ``size`` bytes in its last column."""
    for batch in batches:
        for start, stop in iter_balanced_ranges(
            flatten_bytes(batch.columns[-1])[1], size
        ):
            yield batch.slice(start, stop - start)
    _release_memory()


def _release_memory() -> None:
    """Return unused memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_balanced_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, stop)`` index ranges whose offsets each span about ``size``."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(offsets) - 1])


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter for tasks that computes ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            # Objects cached on this worker by an earlier job may still await garbage collection.
            gc.collect()
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the items between consecutive offsets into one binary value per segment."""
    byte_offsets = pa.array(offsets * items.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(items))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def concat_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive offsets into one value per segment."""
    data, byte_offsets = flatten_bytes(values)
    return to_binary_array(data, byte_offsets[offsets])


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert the values to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_byte_in(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order."""
        distinct_hashes = map(xxhash.xxh3_64_intdigest, to_bytes_list(self.distinct))
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.codes]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split the texts into words on the separator bytes, lowercasing ASCII letters."""
    data, offsets = flatten_bytes(texts)
    in_word = ~is_byte_in(data, separators)
    continues_word = np.zeros(len(data) + 1, np.bool_)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    word_bytes = np.frombuffer(
        data.tobytes().translate(None, separators).lower(), np.uint8
    )
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(lengths)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts.searchsorted(offsets),
        starts,
    )
