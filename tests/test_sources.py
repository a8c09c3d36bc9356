"""Tests for readers and writers. All input, including the malformed text, is synthetic."""

import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyweave import folders
from tallyweave.functions.tiles import TileShape
from tallyweave.plans.scratch import scratch_scope
from tallyweave.session import overriding
from tallyweave.sources import adjacency, block_text, coordinates, text
from tallyweave.sources.keyed_table import KeyedTable
from tallyweave.sources.tables import TILE_SCHEMA, stage_table
from tests.helpers import collect_as_dict, read_text, rows, table, write_text

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
}


def test_read_delimited_permissive_and_strict_modes(spark, tmp_path):
    path = write_text(
        tmp_path / "in.txt", ["1,2.5,2020-01-31,a,extra", "x,,,", '"3",4']
    )
    schema = "a long, b double, c date, d string"
    assert rows(text.read_delimited(spark, path, schema)) == [
        (None, None, None, None),
        (None, 4, None, None),
        (1, 2.5, date(2020, 1, 31), "a"),
    ]
    with pytest.raises(
        PySparkException, match=r"rejected line \(bad_a\) in .*in.txt: x,,,"
    ):
        text.read_delimited(spark, path, schema, strict=True).count()


def test_downstream_filter_does_not_bypass_strict_validation(spark, tmp_path):
    path = write_text(tmp_path / "in.txt", ["1", "x"])
    with pytest.raises(PySparkException, match="rejected line"):
        text.read_delimited(spark, path, "a long", strict=True).filter(
            "a > 0"
        ).collect()


def test_delimited_text_round_trip(spark, tmp_path):
    records = [(None, 1e-7, "b"), (1, 0.1 + 0.2, None)]
    schema = "a long, b double, c string"
    text.write_delimited(table(spark, schema, records), str(tmp_path), "\t")
    assert rows(text.read_delimited(spark, str(tmp_path), schema, "\t")) == records


def test_line_ids_preserve_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n}" for n in range(400)]
    write_text(tmp_path / "a.txt", lines[:20])
    write_text(tmp_path / "b c.txt", lines[20:300])
    (tmp_path / "d.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[300:]).encode())
    )
    with overriding(spark, SMALL_SPLIT_CONF):
        numbered = text.with_line_ids(text.read_lines(spark, str(tmp_path)))
    assert collect_as_dict(numbered, "line_id", "line_text") == dict(enumerate(lines))


def test_read_cells_keeps_last_valid_duplicate_across_files_and_splits(spark, tmp_path):
    write_text(tmp_path / "a.txt", [f"{n % 2},0,{-n}" for n in range(200)])
    write_text(tmp_path / "b.txt", ["01,+0,-500", "1,0,bad"])
    with overriding(spark, SMALL_SPLIT_CONF):
        cells = coordinates.read_cells(spark, str(tmp_path))
    assert rows(cells) == [(0, 0, -198), (1, 0, -500)]


def test_cells_round_trip_without_precision_loss(spark, tmp_path):
    cells = [(0, 0, 0.1 + 0.2), (1, 2**62, -1e-300), (2, 0, 1.5e22)]
    coordinates.write_cells(
        table(spark, "i long, j long, v double", cells), str(tmp_path)
    )
    assert rows(coordinates.read_cells(spark, str(tmp_path))) == cells


@pytest.mark.parametrize("style", ["tabbed", "tuple"])
def test_text_tiles_round_trip_and_reject_shape_mismatch(spark, tmp_path, style):
    tiles = [(0, 2**40, [0, -1.5, 2, 3, 4, 5.125]), (7, 0, [0] * 6)]
    block_text.write_blocks(
        table(spark, TILE_SCHEMA, tiles), str(tmp_path), style, TileShape(2, 3)
    )
    assert (
        rows(block_text.read_blocks(spark, str(tmp_path), style, TileShape(2, 3)))
        == tiles
    )
    with pytest.raises(PySparkException, match="bad_row_count"):
        block_text.read_blocks(spark, str(tmp_path), style, TileShape(3, 2)).collect()


@pytest.mark.parametrize(
    ("key", "row", "reason"),
    [
        ("0\t", "\t1\t2", "bad_key"),
        ("0\t0\t", "\t1\tx", "bad_values"),
        ("0\t0\t", "\t1", "bad_values"),
    ],
)
def test_read_blocks_raises_on_malformed_tile(spark, tmp_path, key, row, reason):
    path = write_text(tmp_path / "sum.txt", [key, row, ""])
    with pytest.raises(PySparkException, match=reason):
        block_text.read_blocks(spark, path, "tabbed", TileShape(1, 2)).collect()


def test_write_adjacency_splits_high_degree_vertex_across_lines(spark, tmp_path):
    vertices = table(spark, "vertex_id long", [(v,) for v in range(7)])
    edges = table(spark, "src long, dst long", [(0, v) for v in range(1, 6)] + [(1, 1)])
    adjacency.write_adjacency(vertices, edges, str(tmp_path), neighbors_per_line=2)
    lines = sorted(read_text(tmp_path).splitlines())
    assert lines == ["0,1,2", "0,3,4", "0,5", "1,1", "2", "3", "4", "5", "6"]


def test_long_adjacency_line_is_parsed_or_rejected_in_full(spark, tmp_path):
    neighbors = ",".join(map(str, range(250_000)))
    path = write_text(tmp_path / "in.txt", [f"1,{neighbors}", f"2,{neighbors},x"])
    valid_df = adjacency.read_adjacency(
        spark, path, rejects_folder=str(tmp_path / "rejected")
    )
    assert rows(valid_df) == [(1, list(range(250_000)))]
    assert rows(spark.read.parquet(str(tmp_path / "rejected")), "reason") == [
        ("bad_neighbor",)
    ]
    chunks = adjacency.read_adjacency_chunked(spark, path)
    sizes = rows(chunks, "vertex_id", F.array_size("neighbors"))
    assert sizes == [(1, 50_000), (1, 100_000), (1, 100_000)]
    assert chunks.select(F.explode("neighbors")).distinct().count() == 250_000


def test_stage_table_overwrites_job_output_but_not_unrelated_files(spark, tmp_path):
    stage_table(spark.range(5), str(tmp_path))
    assert stage_table(spark.range(2), str(tmp_path)).count() == 2
    notes_path = write_text(tmp_path / "notes.txt", ["not an output"])
    for target in (str(tmp_path), notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            stage_table(spark.range(1), target)
    assert (tmp_path / "notes.txt").exists()


def test_nested_paths_are_rejected(spark, tmp_path):
    folders.require_disjoint_paths(spark, f"{tmp_path}/in", f"{tmp_path}/in2")
    with pytest.raises(ValueError, match="must lie outside"):
        folders.require_disjoint_paths(
            spark, f"{tmp_path}/in/out", f"file:{tmp_path}/in/"
        )


class TestKeyedTable:
    SCHEMA = "key long, value string"

    @pytest.fixture
    def store(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path / "a table"), self.SCHEMA, ["key"], compact_after=3
        )

    def test_upsert_keeps_latest_row_across_compactions(self, spark, store):
        assert rows(store.read()) == []
        expected = {}
        for n in range(7):
            changes = {n: "new", 0: None if n % 2 else str(n)}
            store.upsert(f"batch-{n}", table(spark, self.SCHEMA, changes.items()))
            expected |= changes
            assert collect_as_dict(store.read()) == expected
        assert store.batches() == [f"batch-{n}" for n in range(7)]
        assert collect_as_dict(store.read_batch("batch-1")) == {0: None, 1: "new"}
        assert collect_as_dict(
            store.read_keys(table(spark, "key long", [(0,), (99,)]))
        ) == {0: "6"}

    def test_small_upsert_into_large_base(self, spark, store):
        store.upsert(
            "base", spark.range(5000).select("id", F.uuid()).toDF("key", "value")
        )
        store.upsert(
            "few", table(spark, self.SCHEMA, [(7, "changed"), (-1, "changed")])
        )
        assert store.read().count() == 5001
        assert rows(store.read().filter("value = 'changed'"), "key") == [(-1,), (7,)]

    def test_compaction_does_not_rewrite_large_base(self, spark, store):
        store.upsert(
            "base", spark.range(20_000).select("id", F.uuid()).toDF("key", "value")
        )
        base_files = set(store.read().inputFiles())
        for n in range(7):
            store.upsert(
                f"few-{n}", table(spark, self.SCHEMA, [(7, str(n)), (-1 - n, "new")])
            )
        live_files = set(store.read().inputFiles())
        assert base_files < live_files
        assert (
            len({uri.rpartition("/")[0] for uri in live_files}) <= store.compact_after
        )
        assert store.read().count() == 20_007
        changed = collect_as_dict(store.read().filter("length(value) < 9"))
        assert changed == dict.fromkeys(range(-7, 0), "new") | {7: "6"}

    @pytest.mark.parametrize("n_keys", [2, 20_000])
    def test_version_column_determines_latest_row(self, spark, tmp_path, n_keys):
        schema = "key long, edition long, value string"
        store = KeyedTable(
            spark, str(tmp_path), schema, ["key"], ["edition"], compact_after=2
        )
        base = spark.range(n_keys).select("id", F.lit(5).cast("long"), F.uuid())
        store.upsert("base", base.toDF("key", "edition", "value"))
        for batch, version in [("newer", 7), ("late", 6), ("later", 1)]:
            store.upsert(
                batch, table(spark, schema, [(0, 4, batch), (1, version, batch)])
            )
            assert collect_as_dict(
                store.read().filter("key < 2"), "key", "edition"
            ) == {0: 5, 1: 7}
        assert store.read().count() == n_keys

    def test_key_lookup_prunes_to_single_partition(self, crowded, store):
        store.upsert(
            "base", crowded.range(2000).select("id", F.hex("id")).toDF("key", "value")
        )
        store.upsert("few", table(crowded, self.SCHEMA, [(8, "changed")]))
        assert store.read().count() == 2000
        files = list(Path(store.folder).glob("*/batch=base/*/*.parquet"))
        files_without_key = [
            file
            for file in files
            if 255 not in pq.ParquetFile(file).read()[0].to_pylist()
        ]
        assert (len(files), len(files_without_key)) == (8, 7)
        for file in files_without_key:
            file.write_text("damaged on purpose, so that reading this part would fail")
        assert rows(store.read_keys(table(crowded, "key int", [(255,)]))) == [
            (255, "FF")
        ]

    def test_replayed_batch_is_ignored(self, spark, store):
        for batch, value in [("a", "first"), ("b", "second"), ("a", "first")]:
            store.upsert(batch, table(spark, self.SCHEMA, [(1, value)]))
        assert rows(store.read()) == [(1, "second")]

    def test_uncommitted_batch_is_invisible_and_can_be_retried(
        self, spark, store, monkeypatch
    ):
        store.upsert("a", table(spark, self.SCHEMA, [(1, "old")]))
        with monkeypatch.context() as patch:
            patch.setattr(folders, "touch", lambda *_: None)
            store.upsert("b", table(spark, self.SCHEMA, [(1, "lost"), (2, "lost")]))
        assert rows(store.read()) == [(1, "old")]
        store.upsert("b", table(spark, self.SCHEMA, [(1, "new")]))
        assert rows(store.read()) == [(1, "new")]

    def test_rejects_path_traversal_in_batch_name(self, spark, store):
        with pytest.raises(ValueError, match="cannot name a batch"):
            store.upsert("../x", table(spark, self.SCHEMA, []))
