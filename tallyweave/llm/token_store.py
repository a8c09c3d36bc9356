"""Store a corpus as one concatenated array of token ids, with Elias-Fano coded document boundaries.

The array is split into shards in ascending ``doc_id`` order. Each shard has three files:

- ``<name>.tokens``: the token ids, as a flat token file.
- ``<name>.bounds``: the document offsets, from 0 to the end of the shard, Elias-Fano coded.
- ``<name>.docs``: the document ids relative to the first, Elias-Fano coded. Null ids are omitted.

The ``manifest`` Parquet table has one row per shard, including the number of tokens and documents
that precede it. It is written last, so a store without a manifest is incomplete. Each offset takes
about 12 bits instead of 64, and an Elias-Fano select retrieves it without decoding the others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave import folders
from tallyweave.llm.elias_fano import EliasFano
from tallyweave.llm.tables import save_step
from tallyweave.llm.texts import (
    CHUNK_BYTES,
    Batches,
    to_binary_array,
    iter_chunks,
    iter_balanced_ranges,
    lengths_to_offsets,
    text_bytes,
)
from tallyweave.llm.token_files import (
    TokenWriter,
    make_attempt_file_name,
    create_file,
    id_bytes,
    resolve_new_output_folder,
    open_file,
    read_ids,
)
from tallyweave.llm.tokenizing import ID_DTYPE, Tokenizer
from tallyweave.plans.ordering import add_running_sums
from tallyweave.plans.sizing import get_shuffle_partitions

TOKENS_PER_SHARD = 1 << 27
_MAX_DOCS_PER_SHARD = 1 << 19
_TOKENS_PER_READ = 1 << 20

_SHARDS_SCHEMA = "task int, part int, name string, first_id long, last_id long, n_docs long, n_tokens long"
_SHARDS_ARROW_SCHEMA = pa.schema(
    {"task": pa.int32(), "part": pa.int32(), "name": pa.string()}
    | dict.fromkeys(["first_id", "last_id", "n_docs", "n_tokens"], pa.int64())
)
_DOCUMENTS_SCHEMA = (
    "doc_id long, ordinal long, start long, n_tokens long, token_ids binary"
)


def write_token_store(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    folder: str,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each text, append ``end_id``, and write a token store to a new folder.

    Document boundaries do not depend on ``end_id``, so it may also occur inside a text. A null or
    empty text is stored as just ``end_id``, and texts are never truncated or split across shards.
    Null ids sort last. Rows with duplicate ids are all stored, ordered by a hash of their text.
    Other columns are ignored, and an empty input produces a store with no shards.
    """
    folder = resolve_new_output_folder(docs.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        shard_rows, writer = [], None
        for chunk in iter_chunks(batches, min(CHUNK_BYTES, tokens_per_shard)):
            writer = writer or _ShardWriter(folder, tokenizer, end_id)
            writer.append(chunk)
            if (
                writer.n_tokens >= tokens_per_shard
                or writer.n_docs >= _MAX_DOCS_PER_SHARD
            ):
                shard_rows.append(writer.close(len(shard_rows)))
                writer = None
        if writer:
            shard_rows.append(writer.close(len(shard_rows)))
        yield pa.RecordBatch.from_pylist(shard_rows, _SHARDS_ARROW_SCHEMA)

    # Sort before tokenizing, because range partitioning evaluates its input twice.
    texts = docs.select("doc_id", text_bytes()).withColumn("tie", F.xxhash64("text"))
    sorted_texts = texts.orderBy(F.asc_nulls_last("doc_id"), "tie").drop("tie")
    shards = save_step(sorted_texts.mapInArrow(write_partition, _SHARDS_SCHEMA)).rows
    running_totals = add_running_sums(
        shards,
        [],
        ["task", "part"],
        token_end=F.col("n_tokens"),
        doc_end=F.col("n_docs"),
    )
    running_totals.select(
        *("name", "first_id", "last_id", "n_docs", "n_tokens"),
        (F.col("doc_end") - F.col("n_docs")).alias("docs_before"),
        (F.col("token_end") - F.col("n_tokens")).alias("tokens_before"),
        F.lit(id_bytes(tokenizer, end_id)).alias("id_bytes"),
    ).write.parquet(folders.join(folder, "manifest"))


def read_token_store(
    spark: SparkSession, folder: str, first: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the documents whose zero-based ordinals are in ``[first, stop)`` from a token store.

    Each row has ``doc_id``, ``ordinal``, ``start`` (its token offset in the whole array),
    ``n_tokens`` and the packed ``token_ids``. Only the requested token ranges are read.
    """
    folder = folders.resolve_path(spark, folder)[1].toString()
    docs_before = F.col("docs_before")
    n_docs = F.col("n_docs")
    shard_ranges = spark.read.parquet(folders.join(folder, "manifest")).withColumns(
        {
            "first": F.greatest(first - docs_before, F.lit(0)),
            "stop": n_docs if stop is None else F.least(stop - docs_before, n_docs),
        }
    )

    def read_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(f"{folder}/{shard['name']}", shard)

    shard_ranges = shard_ranges.filter(F.col("first") < F.col("stop"))
    return shard_ranges.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_shards, _DOCUMENTS_SCHEMA
    )


class _ShardWriter:
    def __init__(self, folder: str, tokenizer: Tokenizer, end_id: int) -> None:
        self._name = make_attempt_file_name()
        self._stem = f"{folder}/{self._name}"
        self._tokens = TokenWriter(f"{self._stem}.tokens", tokenizer, end_id)
        self._doc_ids, self._lengths = [], []
        self.n_docs = self.n_tokens = 0

    def append(self, chunk: pa.RecordBatch) -> None:
        self._doc_ids.append(chunk["doc_id"].drop_null().to_numpy().copy())
        self._lengths.append(self._tokens.append(chunk["text"]))
        self.n_docs += chunk.num_rows
        self.n_tokens += int(self._lengths[-1].sum())

    def close(self, shard_index: int) -> dict:
        """Close the token file, write the index files, and return the shard's metadata."""
        self._tokens.close()
        doc_ids = np.concatenate(self._doc_ids)
        bounds = lengths_to_offsets(np.concatenate(self._lengths))
        for suffix, values in ("bounds", bounds), ("docs", doc_ids - doc_ids[:1]):
            with create_file(f"{self._stem}.{suffix}") as file:
                file.write(EliasFano.of(values.view(np.uint64)).to_bytes())
        first_id, last_id = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
        partition_id = TaskContext.get().partitionId()
        metadata = (
            partition_id,
            shard_index,
            self._name,
            first_id,
            last_id,
            self.n_docs,
            self.n_tokens,
        )
        return dict(zip(_SHARDS_ARROW_SCHEMA.names, metadata))


def _read_shard(path_prefix: str, shard: dict) -> Iterator[pa.RecordBatch]:
    first, stop = shard["first"], shard["stop"]
    offsets = (
        _read_index(f"{path_prefix}.bounds").values(first, stop + 1).view(np.int64)
    )
    relative_ids = _read_index(f"{path_prefix}.docs").values(first, stop).view(np.int64)
    null_ids = pa.nulls(stop - first - len(relative_ids), pa.int64())
    doc_ids = pa.concat_arrays(
        [pa.array(relative_ids + (shard["first_id"] or 0)), null_ids]
    )
    with open_file(f"{path_prefix}.tokens") as file:
        for start, end in iter_balanced_ranges(offsets, _TOKENS_PER_READ):
            bounds = offsets[start : end + 1]
            token_ids = read_ids(file, shard["id_bytes"], bounds[0], bounds[-1])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "ordinal": shard["docs_before"] + first + np.arange(start, end),
                    "start": shard["tokens_before"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": to_binary_array(
                        token_ids.astype(ID_DTYPE), bounds - bounds[0]
                    ),
                }
            )


def _read_index(path: str) -> EliasFano:
    with open_file(path) as file:
        return EliasFano.from_bytes(file.read())
