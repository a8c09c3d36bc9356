"""Read and write flat token files: headerless arrays of little-endian unsigned token ids.

Tasks access the files directly, on any file system available to both Spark and Arrow. Each task
attempt writes to unique file names, and a file is valid only once a committed Spark table
references it. A failed or retried task can therefore leave an orphaned file, but never an incorrect
result.
"""

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyweave import folders
from tallyweave.llm.texts import Batches, iter_chunks, flatten_bytes, spread, text_bytes
from tallyweave.llm.tokenizing import ID_DTYPE, Tokenizer


def write_flat_tokens(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, folder: str
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write one file per task to a new folder.

    Returns the table ``<folder>/contents``, with each row's ``doc_id``, its file's ``path``, and
    its ``ordinal`` in that file. A null or empty text is written as just ``end_id``. Long texts,
    null ids and duplicate rows get no special handling, and other columns are ignored. The write
    itself needs no shuffle.
    """
    folder = resolve_new_output_folder(docs.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        writer = TokenWriter(
            f"{folder}/{make_attempt_file_name()}.tokens", tokenizer, end_id
        )
        for chunk in iter_chunks(batches):
            ordinals = writer.n_docs + np.arange(chunk.num_rows)
            writer.append(chunk["text"])
            paths = pa.repeat(writer.path, chunk.num_rows)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "path": paths, "ordinal": ordinals}
            )
        writer.close()

    schema = "doc_id long, path string, ordinal long"
    table_path = folders.join(folder, "contents")
    texts = spread(docs.select("doc_id", text_bytes()))
    texts.mapInArrow(write_partition, schema).write.parquet(table_path)
    return docs.sparkSession.read.schema(schema).parquet(table_path)


class TokenWriter:
    """Appends documents to a token file, which is created lazily on the first write."""

    def __init__(self, path: str, tokenizer: Tokenizer, end_id: int) -> None:
        self.path, self.n_docs = path, 0
        self._tokenizer, self._end_id = tokenizer, end_id
        self._stream: pa.NativeFile | None = None

    def append(self, texts: pa.Array) -> np.ndarray:
        """Tokenize and write the texts, and return their token counts, including the end token."""
        data, offsets = flatten_bytes(self._tokenizer(texts))
        offsets = offsets // ID_DTYPE.itemsize
        token_ids = np.insert(data.view(ID_DTYPE), offsets[1:], self._end_id)
        if self._stream is None:
            self._stream = create_file(self.path)
        self._stream.write(
            token_ids.astype(f"<u{id_bytes(self._tokenizer, self._end_id)}")
        )
        self.n_docs += len(texts)
        return np.diff(offsets) + 1

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()


def id_bytes(tokenizer: Tokenizer, end_id: int) -> int:
    """Return the bytes per stored token id: 2 if every id fits in 16 bits, otherwise 4."""
    return 2 if max(tokenizer.n_ids - 1, end_id) < 1 << 16 else 4


def resolve_new_output_folder(spark: SparkSession, folder: str) -> str:
    """Resolve the folder to a URI that tasks can open, raising if it already exists."""
    if folders.exists(spark, folder):
        raise FileExistsError(f"will not write token files into the existing {folder}")
    return folders.resolve_path(spark, folder)[1].toString()


def make_attempt_file_name() -> str:
    """Generate a file name that is unique across tasks and task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, fs_path = _resolve_filesystem(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    return file_system.open_output_stream(fs_path, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def read_ids(
    file: pa.NativeFile, bytes_per_id: int, start: int, stop: int
) -> np.ndarray:
    """Read the token ids at positions ``[start, stop)`` of a token file."""
    data = file.read_at((stop - start) * bytes_per_id, start * bytes_per_id)
    return np.frombuffer(data, f"<u{bytes_per_id}", stop - start)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it.

    The URI is parsed manually because Hadoop leaves paths unescaped and has its own S3 schemes.
    """
    scheme, authority, fs_path = re.fullmatch(
        r"(?:(\w+):)?(//[^/]*)?(.*)", path
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), fs_path
    file_system, root = FileSystem.from_uri(
        f"{re.sub('s3.', 's3', scheme)}:{authority or '//'}/"
    )
    return file_system, root.rstrip("/") + fs_path
