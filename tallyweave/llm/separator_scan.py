"""Count tokens per document in flat token files that have no index.

Files are split into blocks, which tasks scan independently for the end-of-document id. A prefix
scan then gives each block the number of documents that ended before it and where the last one
ended, so documents can span any number of blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.texts import Batches
from tallyweave.llm.token_files import open_file, read_ids
from tallyweave.plans.ordering import add_running_max, add_running_sums
from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizing import get_shuffle_partitions

BLOCK_TOKENS = 1 << 22


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.tokens"
) -> DataFrame:
    """Recursively list the ``path`` and byte ``length`` of matching files without opening them."""
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    return files.select("path", "length")


def count_tokens(
    files: DataFrame, end_id: int, id_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return the position and token count of each document in the ``(path, length)`` files.

    The columns are ``path``, the document's ``ordinal`` and ``start`` in that file, ``n_tokens``
    excluding the end id, and ``terminated``, which is false for tokens after a file's last end id.

    Consecutive end ids delimit an empty document, and document length is unbounded. A file listed
    twice is read once. Empty input, empty files and null rows produce no output. Trailing bytes
    after the last complete id are ignored, as are other columns.
    """
    blocks = materialize(
        _find_document_ends(
            _split_into_blocks(files, id_bytes, block_tokens), end_id, id_bytes
        )
    )
    ends = F.col("ends")
    first_doc_start = F.zeroifnull("opened_at")
    spans = blocks.join(
        _compute_block_carryover(blocks), ["path", "block"], "left"
    ).select(
        "path",
        "file_tokens",
        F.zeroifnull("ended_before").alias("ended_before"),
        F.posexplode(
            F.transform(
                ends,
                lambda end, i: F.struct(
                    F.coalesce(F.get(ends, i - 1) + 1, first_doc_start).alias("start"),
                    end.alias("end"),
                ),
            )
        ).alias("n", "span"),
    )
    start = F.col("span.start")
    end = F.col("span.end")
    return spans.filter(start < F.col("file_tokens")).select(
        "path",
        (F.col("ended_before") + F.col("n")).alias("ordinal"),
        start,
        (end - start).alias("n_tokens"),
        (end < F.col("file_tokens")).alias("terminated"),
    )


def _split_into_blocks(files: DataFrame, id_bytes: int, block_tokens: int) -> DataFrame:
    file_tokens = F.col("file_tokens")
    start = F.col("start")
    return (
        files.select("path", F.floor(F.col("length") / id_bytes).alias("file_tokens"))
        .filter(F.isnotnull("path") & (file_tokens > 0))
        .distinct()
        .select(
            "*",
            F.posexplode(
                F.sequence(F.lit(0), file_tokens - 1, F.lit(block_tokens))
            ).alias("block", "start"),
        )
        .withColumn("stop", F.least(start + block_tokens, file_tokens))
        .repartition(get_shuffle_partitions(files.sparkSession))
    )


def _find_document_ends(blocks: DataFrame, end_id: int, id_bytes: int) -> DataFrame:
    """Return each block with ``ends``, the positions of its end ids. EOF also counts as an end."""

    def scan_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                with open_file(block["path"]) as file:
                    ids = read_ids(file, id_bytes, block["start"], block["stop"])
                ends = np.flatnonzero(ids == end_id) + block["start"]
                if block["stop"] == block["file_tokens"]:
                    ends = np.append(ends, block["stop"])
                block_metadata = batch.slice(row_index, 1).select(
                    ["path", "file_tokens", "block"]
                )
                yield block_metadata.append_column(
                    "ends", pa.array([ends], pa.list_(pa.int64()))
                )

    return blocks.mapInArrow(
        scan_blocks, "path string, file_tokens long, block int, ends array<long>"
    )


def _compute_block_carryover(blocks: DataFrame) -> DataFrame:
    """For each block, count the documents that ended before it and find the current one's start."""
    summaries = blocks.select(
        "path",
        "block",
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last_end"),
    )
    with_counts = add_running_sums(
        summaries, ["path"], ["block"], ended_before=F.col("n_ends")
    )
    with_starts = add_running_max(
        with_counts, ["path"], ["block"], opened_at=F.col("last_end") + 1
    )
    return with_starts.select(
        "path", (F.col("block") + 1).alias("block"), "ended_before", "opened_at"
    )
