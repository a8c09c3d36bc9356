"""Tests for graph jobs. All input data, including the malformed text, is synthetic."""

import pytest
from pyspark.errors import PySparkException

from tallyweave.jobs import component_sizes as jobs
from tallyweave.jobs import exports
from tallyweave.jobs.ingest import ingest_graph
from tallyweave.operators.graphs.audit import audit_adjacency
from tallyweave.queries import graph_steps
from tallyweave.session import overriding
from tallyweave.sources.coordinates import read_cells
from tallyweave.sources.text import read_lines
from tests.awkward_tables import write_tables
from tests.helpers import (
    get_max_partition_rows,
    make_graph,
    collect_as_dict,
    list_part_files,
    read_text,
    rows,
    table,
    write_text,
)

# Example adjacency lines: ten vertices in connected components of size three and seven.
TWO_COMPONENTS = "0,8,9 1,3,4,6 2,4,3 3,2,1 4,2,1 5,6 6,5,7,1 7,6 8,0 9,0".split()

PATH_OF_EIGHT = ["10,11", *(f"{v},{v - 1},{v + 1}" for v in range(11, 17)), "17,16"]
ONE_WAY_EDGE = ["22,21", "21"]
UNDECLARED_NEIGHBOR_LINES = ["31,39", "35,32"]
DUPLICATE_ID_LINES = ["41,42", "41,43", "42", "43"]
ISOLATED_VERTICES = ["54", "57,57", "58,"]
EDGE_CASE_GRAPH = (
    PATH_OF_EIGHT
    + ONE_WAY_EDGE
    + UNDECLARED_NEIGHBOR_LINES
    + DUPLICATE_ID_LINES
    + ISOLATED_VERTICES
)
UNAMBIGUOUS_COMPONENT_SIZES = {
    10: 6,
    11: 1,
    12: 1,
    21: 1,
    22: 1,
    41: 3,
    54: 1,
    57: 1,
    58: 1,
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, lines=None, **options):
        path = tmp_path / "graph.txt"
        if lines:
            write_text(path, lines)
        staging_args = [str(tmp_path / "stage")] if job is jobs.run_staged else []
        return collect_as_dict(
            job(spark, str(path), *staging_args, str(tmp_path / "out"), **options)
        )

    return run_job


@pytest.mark.parametrize(
    ("job", "text"),
    [
        (jobs.run_staged, "0\t3\n1\t7\n"),
        (jobs.run_declared, "(0,3)\n(1,7)\n"),
        (jobs.run_early_stop, "(0,3)\n(1,7)\n"),
    ],
)
def test_component_sizes_end_to_end(run, tmp_path, job, text):
    assert run(job, TWO_COMPONENTS, strict=True) == {0: 3, 1: 7}
    assert read_text(tmp_path / "out") == text
    with pytest.raises(PySparkException, match="bad_neighbor"):
        run(job, ["1,,2"], strict=True)


@pytest.mark.parametrize(
    ("job", "disputed_sizes"),
    [
        (jobs.run_staged, {31: 2, 35: 2}),
        (jobs.run_declared, {31: 1, 35: 1}),
        (jobs.run_early_stop, {0: 2, 31: 1, 35: 1}),
    ],
)
def test_variants_differ_only_in_undeclared_neighbors(run, job, disputed_sizes):
    assert (
        run(job, [*EDGE_CASE_GRAPH, "", "1, 10"])
        == UNAMBIGUOUS_COMPONENT_SIZES | disputed_sizes
    )


def test_staged_job_resumes_from_last_completed_iteration(run, tmp_path):
    staging_dir = tmp_path / "stage"
    assert run(jobs.run_staged, PATH_OF_EIGHT, rounds=3) == {
        10: 4,
        11: 1,
        12: 1,
        13: 1,
        14: 1,
    }
    before = {
        name: list_part_files(staging_dir / name)
        for name in ("graph", "labels-2", "labels-3")
    }
    next((staging_dir / "labels-3").glob("_FINISHED*")).unlink()
    assert run(jobs.run_staged) == {10: 6, 11: 1, 12: 1}
    reused_stages = [
        name for name in before if list_part_files(staging_dir / name) == before[name]
    ]
    assert reused_stages == ["graph", "labels-2"]
    assert run(jobs.run_staged, ONE_WAY_EDGE) == {21: 1, 22: 1}


def test_ingest(spark, tmp_path):
    lines = table(
        spark,
        "graph_lines",
        enumerate(["1,2,+2,1", "001,2,9,", "2", " ", "x,1", "3,y"]),
    )
    edges = ingest_graph(lines, str(tmp_path))
    assert rows(edges) == [(1, 1, 1, True), (1, 2, 3, True), (1, 9, 1, False)]
    assert rows(spark.read.parquet(f"{tmp_path}/vertices")) == [(1, 1), (2, 2)]
    reasons = collect_as_dict(
        spark.read.parquet(f"{tmp_path}/quarantine"), "line_id", "reason"
    )
    assert reasons == {3: "blank", 4: "bad_id", 5: "bad_neighbor"}


@pytest.mark.parametrize("neighbors_per_row", [1, 100])
def test_audit(spark, monkeypatch, neighbors_per_row):
    monkeypatch.setattr(
        "tallyweave.sources.adjacency.NEIGHBORS_PER_LINE", neighbors_per_row
    )
    lines = table(
        spark, "graph_lines", enumerate(["1,2,2,1", "1,9", "2,1,3", "3", "4", "5,x"])
    )
    assert audit_adjacency(lines).first().asDict() == {
        "n_lines": 6,
        "n_rejected": 1,
        "n_declared": 4,
        "n_repeated_ids": 1,
        "n_undeclared": 1,
        "n_edges": 5,
        "n_repeated_edges": 1,
        "n_self_loops": 1,
        "n_one_way": 2,
        "n_isolated": 1,
    }


def test_repair_adjacency_is_idempotent(spark, tmp_path):
    lines = table(
        spark, "graph_lines", enumerate(["1,2,2,3", "2,1", "4,4", "5", "bad"])
    )
    edges = exports.repair_adjacency(lines, f"{tmp_path}/once")
    assert rows(edges) == [(1, 2, False), (1, 3, False), (2, 1, False), (3, 1, True)]
    assert sorted(read_text(f"{tmp_path}/once/graph").split()) == [
        "1,2,3",
        "2,1",
        "3,1",
        "4",
        "5",
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/once/rejected")) == [
        (4, "bad", "bad_id")
    ]
    repaired = read_lines(spark, f"{tmp_path}/once/graph")
    assert (
        exports.repair_adjacency(repaired, f"{tmp_path}/twice")
        .filter("added")
        .isEmpty()
    )


def test_export_largest_component_breaks_ties_by_smallest_id(spark, tmp_path):
    graph = make_graph(
        spark, [(9, 1), (9, 9), (9, 8), (9, 8), (9, None), (2, 3), (3, 4)], [0]
    )
    edges = exports.export_largest_component(graph, str(tmp_path))
    assert rows(edges) == [(9, 1), (9, 8), (9, 9)]
    assert sorted(read_text(tmp_path).split()) == ["1", "8", "9,1,8,9"]


def test_laplacian_export_round_trip(spark, tmp_path):
    exports.export_laplacian(
        make_graph(spark, [(10, 30), (30, 10), (40, 40)], [20]), str(tmp_path)
    )
    cells = read_cells(spark, f"{tmp_path}/matrix")
    assert rows(cells) == [(0, 0, 1), (0, 2, -1), (2, 0, -1), (2, 2, 1)]
    assert collect_as_dict(spark.read.parquet(f"{tmp_path}/vertices")) == {
        0: 10,
        1: 20,
        2: 30,
        3: 40,
    }


def test_hub_line_explodes_across_partitions_but_is_output_as_one_row(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyweave.sources.adjacency.NEIGHBORS_PER_LINE", 50)
    neighbors = ",".join(map(str, range(1, 2001)))
    data_dir = write_tables(tmp_path, {"graph_lines": [(9, f"0,{neighbors}")]})
    with overriding(spark, {"spark.sql.files.minPartitionNum": "8"}):
        assert get_max_partition_rows(graph_steps.to_edges(spark, data_dir)) <= 1000
    assert rows(graph_steps.component_sizes(spark, data_dir)) == [(0, 2001)]
    assert rows(graph_steps.attach_labels(spark, data_dir)) == [(0, 9, neighbors, 0)]
    assert rows(graph_steps.stage_table(spark, data_dir)) == [(9, 0, neighbors)]
    assert rows(graph_steps.read_adjacency(spark, data_dir)) == [(0, neighbors)]
