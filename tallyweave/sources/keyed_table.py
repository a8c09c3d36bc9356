"""A Parquet table with one row per key that supports idempotent upserts in named batches."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweave import folders
from tallyweave.plans.frames import create_local_dataframe
from tallyweave.plans.ordering import get_latest_per_key
from tallyweave.plans.scratch import materialize, scratch_scope
from tallyweave.plans.sizing import estimate_size_in_bytes, compute_task_count

INITIAL_BATCH = "initial"

_COMMITTED = "_COMMITTED"
_COMPACTED = "compacted"
_FOLDED = "folded"
_BATCH_NAME_PATTERN = r"[\w.-]+"
_MAX_CHANGE_RATIO = 0.2
# Converts stored bytes to an equivalent row count when choosing a version's partition count.
_BYTES_PER_ROW = 8


class _TableVersion(NamedTuple):
    number: int
    batch: str
    n_parts: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each batch writes its changed rows to a new version folder.

    Commits are atomic: a version becomes visible only once its commit marker is written. Replayed
    batches are detected by name and skipped. Committed versions are immutable, and large ones are
    hash-partitioned by key so that lookups can prune partitions. Concurrent writers are not
    supported.

    Reads return the latest row per key, by commit order unless ``newest_by`` names other ordering
    columns. In that case rows may arrive out of order, and a batch is still merged without reading
    the table.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    newest_by: Sequence[str] = ("version",)
    compact_after: int = 16
    write_options: Mapping[str, str] = field(default_factory=dict)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [
            v.batch for v in self._versions() if v.batch not in (_COMPACTED, _FOLDED)
        ]

    def has_batch(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return batch_name in self.batches()

    def read(self) -> DataFrame:
        """Return the current rows, without deduplicating the whole base if changes are small."""
        versions = self._live_versions()
        if len(versions) < 2:
            return self._scan(versions).drop("version")
        base_df = self._scan(versions[:1])
        changes_df = self._scan(versions[1:])
        if not _is_small_changeset(changes_df, base_df):
            return self._newest(base_df.union(changes_df))
        unchanged_df = base_df.join(changes_df, list(self.key), "left_anti").drop(
            "version"
        )
        if self.newest_by[0] != "version":
            changes_df = changes_df.unionByName(
                base_df.join(changes_df, list(self.key), "left_semi")
            )
        return self._newest(changes_df).unionByName(unchanged_df)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, which should be unique."""
        lookup_df = keys_df.select(*self.key)
        stored_df = self._scan(self._live_versions(), lookup_df)
        return self._newest(stored_df.join(lookup_df, list(self.key), "left_semi"))

    def read_batch(self, *batch_names: str) -> DataFrame:
        """Return the rows written by the given batches."""
        return self._scan([v for v in self._versions() if v.batch in batch_names]).drop(
            "version"
        )

    def upsert(self, batch_name: str, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have unique keys, unless the batch is already committed."""
        if batch_name in (_COMPACTED, _FOLDED) or not re.fullmatch(
            _BATCH_NAME_PATTERN, batch_name
        ):
            raise ValueError(f"{batch_name!r} cannot name a batch")
        if self.has_batch(batch_name):
            return
        self._commit(batch_name, rows)
        if len(self._live_versions()) > self.compact_after:
            self.compact()

    def merge(
        self,
        batch_name: str,
        rows: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Combine new rows with the stored rows that share their keys, and upsert the result.

        ``reduce_fn`` must return one row per key and be safe to reapply to its own output.
        """
        if not self.has_batch(batch_name):
            with scratch_scope():
                incoming_df = materialize(reduce_fn(rows.select(*self._schema().names)))
                self.upsert(
                    batch_name,
                    reduce_fn(self.read_keys(incoming_df).unionByName(incoming_df)),
                )

    def compact(self) -> None:
        """Compact the live versions so that readers scan fewer folders.

        While the changes are small relative to the base, only they are merged (minor compaction).
        A large table is therefore rewritten only once a significant fraction of it has changed,
        rather than every few batches.
        """
        versions = self._live_versions()
        base_df = self._scan(versions[:1])
        changes_df = self._scan(versions[1:])
        if len(versions) > 2 and _is_small_changeset(changes_df, base_df):
            self._commit(_FOLDED, self._newest(changes_df))
        else:
            self._commit(_COMPACTED, self.read())

    def _commit(self, batch_name: str, rows: DataFrame) -> None:
        # The input may be evaluated only once, and its size is unknown until it is written.
        version = staged_version = self._write(batch_name, rows, n_parts=1)
        staged_df = self._scan([staged_version])
        n_parts = compute_task_count(
            self.spark, estimate_size_in_bytes(staged_df) / _BYTES_PER_ROW
        )
        if n_parts > 1:
            version = self._write(batch_name, staged_df, n_parts)
            folders.remove(self.spark, self._folder_of(staged_version))
        folders.touch(
            self.spark,
            folders.join(self._folder_of(version), f"{_COMMITTED}-{n_parts}"),
        )

    def _write(self, batch_name: str, rows: DataFrame, n_parts: int) -> _TableVersion:
        # Version numbers are never reused, so files left by an interrupted write are ignored.
        existing_paths = folders.glob_paths(
            self.spark, folders.join(self.folder, "version=*")
        )
        next_number = (
            max((int(path.rpartition("=")[2]) for path in existing_paths), default=0)
            + 1
        )
        version = _TableVersion(next_number, batch_name, n_parts)
        rows = rows.select(*self._schema().names)
        folder = self._folder_of(version)
        if n_parts == 1:
            rows.write.options(**self.write_options).parquet(
                folders.join(folder, "part=0")
            )
        else:
            partitioned_df = rows.withColumn(
                "part", self._part(n_parts)
            ).repartitionById(n_parts, "part")
            partitioned_df.write.options(**self.write_options).parquet(
                folder, partitionBy="part"
            )
        return version

    def _versions(self) -> list[_TableVersion]:
        pattern = folders.join(self.folder, "version=*", "batch=*", f"{_COMMITTED}-*")
        matches = (
            re.search(
                rf"version=(\d+)/batch=({_BATCH_NAME_PATTERN})/{_COMMITTED}-(\d+)$",
                path,
            )
            for path in folders.glob_paths(self.spark, pattern)
        )
        return sorted(
            _TableVersion(int(match[1]), match[2], int(match[3])) for match in matches
        )

    def _live_versions(self) -> list[_TableVersion]:
        """Return the base version, followed by the later versions not superseded by compaction."""
        live_versions: list[_TableVersion] = []
        for version in self._versions():
            if version.batch == _COMPACTED:
                live_versions.clear()
            elif version.batch == _FOLDED:
                del live_versions[1:]
            live_versions.append(version)
        return live_versions

    def _folder_of(self, version: _TableVersion) -> str:
        return folders.join(
            self.folder, f"version={version.number}", f"batch={version.batch}"
        )

    def _schema(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _part(self, n_parts: int) -> Column:
        key_cols = (
            F.col(name).cast(self._schema()[name].dataType) for name in self.key
        )
        return F.pmod(F.xxhash64(*key_cols), n_parts).cast("int")

    def _scan(
        self, versions: Sequence[_TableVersion], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read versions with a ``version`` column, pruning partitions by ``keys_df`` if given."""
        schema = f"{self.schema}, version long"
        if not versions:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, batch string, part int")
        df = reader.option("basePath", self.folder).parquet(
            *map(self._folder_of, versions)
        )
        partitioned_versions = [version for version in versions if version.n_parts > 1]
        if keys_df is not None and partitioned_versions:
            parts_per_version = keys_df.agg(
                *(F.collect_set(self._part(v.n_parts)) for v in partitioned_versions)
            ).first()
            for version, parts in zip(partitioned_versions, parts_per_version):
                df = df.filter(
                    (F.col("version") != version.number) | F.col("part").isin(parts)
                )
        return df.drop("batch", "part")

    def _newest(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self.key, self.newest_by).drop("version")


def _is_small_changeset(changes_df: DataFrame, base_df: DataFrame) -> bool:
    return estimate_size_in_bytes(
        changes_df
    ) <= _MAX_CHANGE_RATIO * estimate_size_in_bytes(base_df)
