"""Tests for the CLI. All input data, including the malformed text, is synthetic."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from tallyweave.cli import main
from tallyweave.jobs.ingest import RatingLogTable
from tallyweave.queries.catalog import QUERIES, get_reference_sql
from tallyweave.streaming.ratings import LogUserTotalsJob
from tests.helpers import assert_matches_sql, read_text, rows, table, write_text


def test_generated_matrices_can_be_added(spark, tmp_path):
    left, right, output = (str(tmp_path / name) for name in ("left", "right", "sum"))
    main(["random-matrix", "3", "2", "1", left])
    main(["random-matrix", "1", "2", "2", right])
    main(["add-inner", left, right, output, "--shape", "1x2", "--strict"])
    a, b = (
        [float(line.split(",")[2]) for line in read_text(m).split()]
        for m in (left, right)
    )
    assert read_text(output) == f"((0,0),\n\t{a[0] + b[0]:.3f}\t{a[1] + b[1]:.3f}\n)\n"


def test_matrix_additions_can_be_chained(spark, tmp_path):
    matrix = write_text(tmp_path / "m.txt", ["0,1,1.5", "3,2,-2"])
    doubled, tiles, cells, tripled = (str(tmp_path / name) for name in "abcd")
    main(["add-inner", matrix, matrix, doubled, "--shape", "1x2"])
    main(["ingest-tiles", doubled, "S", tiles, "--style", "tuple", "--shape", "1x2"])
    main(["export-cells", tiles, "S", cells, "--shape", "1x2"])
    main(["add-inner", cells, matrix, tripled, "--shape", "1x2"])
    assert sorted(read_text(tripled).split(")\n")[:-1]) == [
        "((0,0),\n\t0.000\t4.500\n",
        "((3,1),\n\t-6.000\t0.000\n",
    ]


def test_repaired_graph_has_correct_connected_components(spark, tmp_path):
    main(
        [
            "repair-graph",
            write_text(tmp_path / "graph.txt", ["2,1", "3,2"]),
            f"{tmp_path}/whole",
        ]
    )
    main(
        [
            "groups-declared",
            f"{tmp_path}/whole/graph",
            "--output-folder",
            f"{tmp_path}/out",
        ]
    )
    assert read_text(tmp_path / "out") == "(1,3)\n"


@pytest.mark.parametrize(
    ("command", "feed", "query"),
    [
        ("merge-ratings {feed}", "ratings", "latest_ratings_upsert"),
        ("merge-histogram {feed}", "ratings", "rating_histogram_incremental"),
        ("merge-edges {edges} {feed}", "edge_updates", "graph_apply_updates"),
        ("watch-ratings weeks {feed}", "ratings", "stream_movie_weeks"),
        ("watch-sum {feed} A B", "matrix_cells", "stream_matrix_sum"),
        ("watch-degrees {edges} {feed}", "edge_updates", "stream_vertex_degrees"),
        (
            "watch-groups --vertices-path {vertices} {edges} {feed}",
            "edge_updates",
            "stream_component_sizes",
        ),
    ],
)
def test_incremental_table_matches_reference_sql_after_rerun(
    spark, awkward_dir, tmp_path, command, feed, query
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{awkward_dir}/{feed}.parquet", input_dir)
    graph_paths = {
        name: f"{awkward_dir}/graph_{name}.parquet" for name in ("edges", "vertices")
    }
    argv = [arg.format(feed=input_dir, **graph_paths) for arg in command.split()] + [
        f"{tmp_path}/state"
    ]
    main(argv)
    main([*argv, "--result-folder", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), get_reference_sql(query), awkward_dir
    )


def test_merge_tiles_applies_appended_updates(spark, tmp_path):
    tiles, updates, store, result = (str(tmp_path / name) for name in "abcd")
    table(spark, "matrix_tiles", [("P", 0, 0, [1, 2])]).write.parquet(tiles)
    for update in [(1, "P", 0, 1, 5.0), (2, "P", 1, 0, 7.0)]:
        table(spark, "matrix_cells", [update]).write.mode("append").parquet(updates)
        main(
            [
                "merge-tiles",
                tiles,
                updates,
                "P",
                store,
                "--shape=1x2",
                "--result-folder",
                result,
            ]
        )
    assert rows(spark.read.parquet(result)) == [(0, 0, [1, 5]), (1, 0, [7, 0])]


def test_result_cannot_overwrite_input(spark, tmp_path, capsys):
    input_dir = str(tmp_path / "feed")
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "merge-ratings",
                input_dir,
                f"{tmp_path}/store",
                "--result-folder",
                input_dir,
            ]
        )
    assert "must lie outside" in capsys.readouterr().err


def test_saved_model_predicts_known_and_unknown_pairs(spark, tmp_path):
    ratings_dir, model_dir, pairs_dir, output_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    day = datetime(2024, 1, 1)
    ratings = [(n, n // 2, n % 2, 1.0 + 4 * (n % 2), day, day) for n in range(40)]
    table(spark, "ratings", ratings).write.parquet(ratings_dir)
    table(
        spark, "user_id long, movie_id long", [(0, 0), (0, 1), (99, 9)] * 2
    ).write.parquet(pairs_dir)
    main(["train-ratings", ratings_dir, model_dir, "--rank", "2"])
    main(["predict-ratings", model_dir, pairs_dir, output_dir])
    disliked, liked, unknown = (row[-1] for row in rows(spark.read.parquet(output_dir)))
    assert disliked < 2 and liked > 4 and unknown == 3


def test_command_cleans_up_scratch_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("scratch-*"))
    graph = write_text(tmp_path / "graph.txt", ["1,2", "2,3", "3"])
    main(
        [
            "groups-declared",
            graph,
            "--output-folder",
            str(tmp_path / "out"),
            "--rounds",
            "1",
        ]
    )
    assert read_text(tmp_path / "out") == "(1,2)\n(2,1)\n"
    assert set(checkpoint_dir.glob("scratch-*")) == existing_dirs


def test_strict_mode_exits_with_error_on_malformed_line(spark, tmp_path, capsys):
    log = write_text(tmp_path / "log.txt", ["1,x"])
    with pytest.raises(SystemExit, match="1"):
        main(["histogram-sql", log, "--strict"])
    assert "rejected line (bad_rating)" in capsys.readouterr().err


def test_text_files_are_ingested(spark, tmp_path):
    log = write_text(tmp_path / "log.txt", ["7:", "1,5", "8:", "2,4"])
    main(["ingest-ratings", log, f"{tmp_path}/ratings"])
    ratings_df = RatingLogTable(spark, f"{tmp_path}/ratings").ratings()
    assert rows(ratings_df, "movie_id", "user_id") == [(7, 1), (8, 2)]

    matrix = write_text(tmp_path / "matrix.txt", ["0,0,5", "0,0,2"])
    main(["ingest-matrix", matrix, "M", f"{tmp_path}/matrix"])
    assert rows(spark.read.parquet(f"{tmp_path}/matrix/cells"), "matrix_name", "v") == [
        ("M", 2)
    ]

    main(
        [
            "ingest-graph",
            write_text(tmp_path / "graph.txt", ["1,2"]),
            f"{tmp_path}/graph",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/graph/edges")) == [(1, 2, 1, False)]


def test_new_logs_are_added_to_the_totals(spark, tmp_path):
    for name in ("a.txt", "b.txt"):
        write_text(tmp_path / "logs" / name, ["7,4"])
        main(["watch-logs", f"{tmp_path}/logs", f"{tmp_path}/state"])
    assert rows(LogUserTotalsJob(spark, f"{tmp_path}/state").result()) == [
        (7, 2, 8, 40)
    ]


def test_query_result_is_written_to_parquet(spark, sample_dir, tmp_path):
    main(["query", "rating_histogram", sample_dir, "--output-folder", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).columns == ["avg_rating", "n_users"]


def test_lists_queries_and_rejects_unknown_names(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    with pytest.raises(SystemExit):
        main(["query", "unknown", "tables"])
