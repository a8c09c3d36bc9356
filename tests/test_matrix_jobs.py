"""Tests for matrix jobs. All input data, including the malformed text, is synthetic."""

import re

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallyweave.functions.tiles import TileShape
from tallyweave.jobs import exports
from tallyweave.jobs import matrix_addition as jobs
from tallyweave.jobs.ingest import ingest_matrices
from tallyweave.plans.sizing import ROWS_PER_TASK_SETTING
from tallyweave.queries.matrices import random_matrix
from tallyweave.session import overriding
from tallyweave.sources.coordinates import generate_random_cells, read_cells
from tests.helpers import (
    collect_as_dict,
    list_part_files,
    read_text,
    recording_plans,
    rows,
    fetch_sql_rows,
    table,
    write_text,
)

# Example data: two 4x3 matrices, their expected sum, and the sum's tile formatted as text.
M = [
    [87.892, 95.891, 62.272],
    [55.774, 12.850, 17.923],
    [40.835, 25.771, 40.581],
    [25.805, 28.638, 88.290],
]
N = [
    [35.742, 71.047, 4.006],
    [46.662, 81.552, 43.122],
    [95.006, 55.559, 8.298],
    [6.816, 33.330, 46.305],
]
EXPECTED_SUM = [
    ["123.634", "166.938", "66.278"],
    ["102.436", "94.402", "61.045"],
    ["135.841", "81.330", "48.879"],
    ["32.621", "61.968", "134.595"],
]
EXPECTED_GRID = "\n" + "".join(
    "\t" + "\t".join(row + ["0.000"] * (100 - len(row))) + "\n"
    for row in EXPECTED_SUM + [[]] * 96
)
TILE_SHAPE_1X2 = TileShape(1, 2)


def to_coordinate_lines(matrix):
    return [
        f"{i},{j},{v:.3f}" for i, row in enumerate(matrix) for j, v in enumerate(row)
    ][::-1]


@pytest.fixture
def inputs(tmp_path):
    return lambda m, n: (
        write_text(tmp_path / "m.txt", m),
        write_text(tmp_path / "n.txt", n),
    )


@pytest.fixture
def places(tmp_path):
    return [str(tmp_path / name) for name in ("left", "right", "out")]


def test_outer_addition_end_to_end(spark, inputs, places):
    records = jobs.run_outer(
        spark, *inputs(to_coordinate_lines(M), to_coordinate_lines(N)), *places
    )
    assert read_text(places[-1]) == f"0\t0\t{EXPECTED_GRID}\n"
    assert rows(records) == [(0, 0, f"0\t0\t{EXPECTED_GRID}")]


def test_inner_addition_end_to_end(spark, inputs, places):
    records = jobs.run_inner(
        spark, *inputs(to_coordinate_lines(M), to_coordinate_lines(N)), places[-1]
    )
    assert read_text(places[-1]) == f"((0,0),{EXPECTED_GRID})\n"
    assert rows(records) == [(0, 0, f"((0,0),{EXPECTED_GRID})")]


def test_addition_joins_on_tiles_not_cells(spark, inputs, places):
    paths = inputs(["10,0,2", "0,0,5", "0,0,1", "9,2,0"], ["0,1,3"])
    jobs.run_outer(spark, *paths, *places, shape=TILE_SHAPE_1X2)
    assert read_text(places[-1]) == (
        "0\t0\t\n\t1.000\t3.000\n\n9\t1\t\n\t0.000\t0.000\n\n10\t0\t\n\t2.000\t0.000\n\n"
    )
    jobs.run_inner(spark, *paths, places[-1], shape=TILE_SHAPE_1X2)
    assert read_text(places[-1]) == "((0,0),\n\t1.000\t3.000\n)\n"


def test_inner_addition_shuffles_each_matrix_once(spark, inputs, places):
    with recording_plans() as plans:
        jobs.run_inner(
            spark, *inputs(to_coordinate_lines(M), to_coordinate_lines(N)), places[-1]
        )
    shuffle_keys = re.findall(r"Exchange \w+partitioning\((\w+)", plans[-1])
    assert shuffle_keys == ["block_row", "block_row"]
    assert not re.search(r"partitioning\((i|block_row)#", "".join(plans[:-1]))


def test_hot_cell_is_deduplicated_before_tile_shuffle(crowded, inputs, places):
    paths = inputs([f"0,0,{-n}" for n in range(300)], ["0,1,3"])
    with recording_plans() as plans:
        jobs.run_inner(crowded, *paths, places[-1], shape=TILE_SHAPE_1X2)
    assert read_text(places[-1]) == "((0,0),\n\t-299.000\t3.000\n)\n"
    assert len(re.findall(r"partitioning\(i#", plans[-1])) == 1


def test_rerun_recomputes_only_incomplete_stage(spark, inputs, places, tmp_path):
    paths = inputs(["0,0,1"], ["0,0,2"])
    left_dir = tmp_path / "left" / "tiles"
    right_dir = tmp_path / "right" / "tiles"
    jobs.run_outer(spark, *paths, *places, shape=TILE_SHAPE_1X2)
    left_files = list_part_files(left_dir)
    right_files = list_part_files(right_dir)
    next(right_dir.glob("_FINISHED*")).unlink()
    jobs.run_outer(spark, *paths, *places, shape=TILE_SHAPE_1X2)
    assert (
        list_part_files(left_dir) == left_files
        and list_part_files(right_dir) != right_files
    )
    assert read_text(places[-1]) == "0\t0\t\n\t3.000\t0.000\n\n"


def test_invalid_lines_are_quarantined_or_raise_in_strict_mode(
    spark, inputs, places, tmp_path
):
    paths = inputs(["0,0,1", "-1,0,1"], ["0,0,2"])
    rejects_dir = str(tmp_path / "rejected")
    jobs.run_inner(
        spark, *paths, places[-1], rejects_folder=rejects_dir, shape=TILE_SHAPE_1X2
    )
    rejected = spark.read.parquet(f"{rejects_dir}/left")
    assert rows(rejected, "line_text", "reason") == [("-1,0,1", "negative_index")]
    with pytest.raises(PySparkException, match="negative_index"):
        jobs.run_outer(spark, *paths, *places, strict=True)


def test_ingest_accounts_for_every_line(spark, tmp_path):
    raw_lines = ["101,7,1", "0101,+7,2,note", "101,7,nan", "", "1.5,0,1", "1, 0,1"]
    lines = table(
        spark, "matrix_lines", [(n, "M", text) for n, text in enumerate(raw_lines)]
    )
    assert rows(ingest_matrices(lines, str(tmp_path))) == [
        ("M", 101, 7, 2, 2, 1, 0, 1, 7)
    ]
    reasons = collect_as_dict(
        spark.read.parquet(str(tmp_path / "quarantine")), "line_id", "reason"
    )
    assert reasons == {2: "bad_value", 3: "blank", 4: "bad_index", 5: "bad_index"}


def test_sorted_export_sorts_numerically_across_files(spark, tmp_path):
    cells = [(i, j, float(i + j)) for i in (10, 9, 0) for j in range(12)]
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        cells_df = table(spark, "i long, j long, v double", cells)
        entries = exports.export_sorted_matrix(cells_df, str(tmp_path))
    assert len(list_part_files(tmp_path)) > 1
    assert read_text(tmp_path).splitlines() == [
        f"{i},{j},{v}" for i, j, v in sorted(cells) if v
    ]
    assert collect_as_dict(entries.select("i", "row_start").distinct()) == {
        0: 0,
        9: 11,
        10: 23,
    }


def test_rating_matrix_export_round_trip(spark, tmp_path):
    records = [(50, 9, 5.0), (50, 3, 2.0), (-4, 9, 1.0)]
    ratings = table(spark, "user_id long, movie_id long, rating double", records)
    exports.export_rating_matrix(ratings, str(tmp_path))
    assert rows(read_cells(spark, f"{tmp_path}/matrix")) == [
        (0, 1, 0),
        (1, 0, -1.5),
        (1, 1, 1.5),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/users")) == [(0, -4), (1, 50)]
    assert rows(spark.read.parquet(f"{tmp_path}/movies")) == [(0, 3), (1, 9)]


def test_random_matrix_depends_only_on_shape_and_seed(spark, tmp_path):
    cells = rows(jobs.run_random(spark, 6, 5, 1, str(tmp_path)))
    assert [cell[:2] for cell in cells] == [(i, j) for i in range(6) for j in range(5)]
    assert re.fullmatch(r"(\d,\d,\d+\.\d{3}\n){30}", read_text(tmp_path))
    assert rows(read_cells(spark, str(tmp_path))) == cells
    assert rows(generate_random_cells(spark, 6, 5, 2)) != cells
    with overriding(spark, {ROWS_PER_TASK_SETTING: "4"}):
        assert rows(generate_random_cells(spark, 6, 5, 1)) == cells
    assert generate_random_cells(spark, 6, 0, 1).isEmpty()


def test_random_values_are_uniform_and_independent(spark, sample_dir):
    i, j, v = np.array(rows(random_matrix(spark, sample_dir))).T
    sql = (
        "SELECT count(DISTINCT i) FROM matrix_cells WHERE matrix_name = 'A' AND i >= 0"
    )
    assert len(v) == 25 * fetch_sql_rows(sample_dir, sql)[0][0]
    bin_counts, _ = np.histogram(v, bins=10, range=(0, 100))
    assert bin_counts.sum() == len(v)
    assert np.abs(bin_counts - len(v) / 10).max() <= 1.5 * np.sqrt(len(v))
    for a, b in [(v, i), (v, j), (v[:-1], v[1:])]:
        assert abs(np.corrcoef(a, b)[0, 1]) <= 5 / np.sqrt(len(v))
