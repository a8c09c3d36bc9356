"""Command-line interface with one subcommand per job and one for the built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any, Literal, get_args, get_origin

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from tallyweave import folders
from tallyweave.functions.tiles import TileShape
from tallyweave.jobs import (
    component_sizes,
    exports,
    graph_stores,
    ingest,
    matrix_addition,
    rating_histogram,
    rating_history,
    rating_model,
    rating_stores,
    tile_store,
)
from tallyweave.plans.scratch import scratch_scope
from tallyweave.queries.catalog import QUERIES
from tallyweave.session import build_session
from tallyweave.sources.tables import stage_table
from tallyweave.streaming import watch


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_folder: str | None = None
) -> None:
    """Run a built-in query and write the result as Parquet or show the first rows."""
    if output_folder:
        folders.require_disjoint_paths(spark, data_dir, output_folder)
        stage_table(QUERIES[name](spark, data_dir), output_folder)
    else:
        QUERIES[name](spark, data_dir).show()


def tile_shape(text: str) -> TileShape:
    """Parse a ``ROWSxCOLS`` string into a tile shape."""
    return TileShape(*map(int, text.split("x")))


# These commands maintain versioned tables, so they can also export the current snapshot as Parquet.
_STORE_COMMANDS: dict[str, Callable] = {
    "merge-ratings": rating_stores.run_current,
    "merge-histogram": rating_stores.run_history,
    "merge-tiles": tile_store.run_writes,
    "merge-edges": graph_stores.run_edges,
    "watch-logs": watch.run_logs,
    "watch-ratings": watch.run_ratings,
    "watch-sum": watch.run_sum,
    "watch-degrees": watch.run_degrees,
    "watch-groups": watch.run_groups,
}

COMMANDS: dict[str, Callable] = {
    "histogram-staged": rating_histogram.run_staged,
    "histogram-sql": rating_histogram.run_sql,
    "histogram-lenient": rating_histogram.run_lenient,
    "add-outer": matrix_addition.run_outer,
    "add-inner": matrix_addition.run_inner,
    "random-matrix": matrix_addition.run_random,
    "groups-staged": component_sizes.run_staged,
    "groups-declared": component_sizes.run_declared,
    "groups-early-stop": component_sizes.run_early_stop,
    "ingest-ratings": ingest.run_ratings,
    "ingest-matrix": ingest.run_matrix,
    "ingest-tiles": ingest.run_tiles,
    "ingest-graph": ingest.run_graph,
    "export-cells": exports.run_cells,
    "repair-graph": exports.run_repair,
    "shard-graph": exports.run_shards,
    "backfill-history": rating_history.run_backfill,
    "train-ratings": rating_model.run_training,
    "predict-ratings": rating_model.run_prediction,
    **_STORE_COMMANDS,
    "query": run_query,
}

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    TileShape: {"type": tile_shape, "metavar": "ROWSxCOLS"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the job signatures.

    Required parameters become positional arguments, and those with defaults become options.
    """
    parser = argparse.ArgumentParser(
        "tallyweave", description="Rating, matrix and graph jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            kwargs = _get_argparse_kwargs(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **kwargs)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=parameter.default, **kwargs)
        if command in _STORE_COMMANDS:
            subparser.add_argument(
                "--result-folder", help="also store the result as Parquet"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up any scratch tables it created."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return
    if command == "query" and arguments["name"] not in QUERIES:
        parser.error(f"there is no query {arguments['name']!r}; see 'tallyweave list'")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyweave").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tallyweave {command}")
    try:
        with scratch_scope():
            _run(spark, COMMANDS[command], **arguments)
    except (
        AnalysisException,
        SparkRuntimeException,
        FileExistsError,
        ValueError,
    ) as error:
        parser.exit(1, f"tallyweave {command}: {error}\n")


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    return _ARGPARSE_KWARGS_BY_TYPE.get(annotation, {})


def _run(
    spark: SparkSession,
    job: Callable,
    result_folder: str | None = None,
    **arguments: Any,
) -> None:
    if not result_folder:
        job(spark, **arguments)
        return
    for name, value in arguments.items():
        if value and name.endswith(("_path", "_folder")):
            folders.require_disjoint_paths(spark, value, result_folder)
    stage_table(job(spark, **arguments), result_folder)
