"""Jobs that compute component sizes from adjacency-list text using minimum-label propagation.

The three variants differ in how they handle undeclared vertices (neighbors with no adjacency line
of their own) and in which outputs they write. Each returns ``(label, size)`` rows read back from
its output.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave import folders
from tallyweave.functions.parsing import split_fields, to_long
from tallyweave.operators.graphs.adjacency_labels import (
    activate_all_vertices,
    early_stop_labels,
    fixed_round_labels,
    label_round,
    cache_adjacency_lists,
)
from tallyweave.operators.graphs.labels import (
    DEFAULT_LABEL,
    DEFAULT_ROUNDS,
    component_sizes,
    seed_labels,
)
from tallyweave.plans.frames import expand_struct
from tallyweave.plans.ordering import sort_by_key
from tallyweave.plans.scratch import new_shared_path
from tallyweave.plans.stages import compute_fingerprint, is_finished, run_stage
from tallyweave.sources.adjacency import read_adjacency_chunked
from tallyweave.sources.tables import stage_table
from tallyweave.sources.text import (
    read_delimited,
    read_lines,
    write_delimited,
    write_lines,
)

logger = logging.getLogger(__name__)


def run_staged(
    spark: SparkSession,
    input_path: str,
    stage_folder: str,
    output_folder: str,
    strict: bool = False,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Compute component sizes, checkpointing the labels after each round.

    Undeclared vertices adopt a propagated label. ``stage_folder`` holds the parsed ``graph``, the
    ``rejected`` lines and each round's labels in ``labels-1``, ``labels-2`` and so on. A rerun on
    the same input resumes from the last completed round. The output is tab-separated label and
    size, sorted by label.
    """
    folders.require_disjoint_paths(spark, input_path, stage_folder, output_folder)
    fingerprint = compute_fingerprint(spark, input_path, strict)
    stage_path = partial(folders.join, stage_folder)

    def write_graph(folder: str) -> None:
        stage_table(
            read_adjacency_chunked(spark, input_path, strict, stage_path("rejected")),
            folder,
        )

    run_stage(spark, stage_path("graph"), fingerprint, write_graph)
    adjacency = spark.read.schema("vertex_id long, neighbors array<long>").parquet(
        stage_path("graph")
    )

    def load_round_labels(n: int) -> DataFrame:
        if n == 0:
            return activate_all_vertices(seed_labels(adjacency))
        reader = spark.read.schema("vertex_id long, label long, active boolean")
        return reader.parquet(stage_path(f"labels-{n}"))

    completed_rounds = (
        n
        for n in range(rounds, 0, -1)
        if is_finished(spark, stage_path(f"labels-{n}"), fingerprint)
    )
    pending_rounds = range(next(completed_rounds, 0) + 1, rounds + 1)
    if pending_rounds:
        with cache_adjacency_lists(adjacency) as cached_adjacency:
            for n in pending_rounds:
                labels = label_round(cached_adjacency, load_round_labels(n - 1))
                run_stage(
                    spark,
                    stage_path(f"labels-{n}"),
                    fingerprint,
                    partial(stage_table, labels),
                )

    sizes = component_sizes(load_round_labels(rounds))
    write_delimited(sort_by_key(sizes, "label"), output_folder, sep="\t")
    return read_delimited(spark, output_folder, "label long, size long", sep="\t")


def run_declared(
    spark: SparkSession,
    input_path: str,
    output_folder: str | None = None,
    strict: bool = False,
    rejects_folder: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Compute component sizes, counting only vertices that have their own adjacency line.

    The report contains ``(label,size)`` lines sorted by label. The report and the rejected lines
    are written to new shared folders by default.
    """
    adjacency, report_folder = _prepare_job(
        spark, input_path, output_folder, strict, rejects_folder
    )
    return _write_size_report(
        fixed_round_labels(adjacency, rounds, undeclared="drop"), report_folder
    )


def run_early_stop(
    spark: SparkSession,
    input_path: str,
    output_folder: str | None = None,
    strict: bool = False,
    rejects_folder: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
    default_label: int = DEFAULT_LABEL,
) -> DataFrame:
    """Compute component sizes, propagating only label decreases and stopping on convergence.

    Undeclared vertices start with ``default_label``. The report contains ``(label,size)`` lines
    sorted by label. The report and the rejected lines are written to new shared folders by default.
    """
    adjacency, report_folder = _prepare_job(
        spark, input_path, output_folder, strict, rejects_folder
    )
    return _write_size_report(
        early_stop_labels(adjacency, rounds, default_label), report_folder
    )


def _prepare_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str | None,
    strict: bool,
    rejects_folder: str | None,
) -> tuple[DataFrame, str]:
    output_folder = output_folder or new_shared_path(spark, "report")
    rejects_folder = rejects_folder or new_shared_path(spark, "rejected")
    folders.require_disjoint_paths(spark, input_path, output_folder, rejects_folder)
    return (
        read_adjacency_chunked(spark, input_path, strict, rejects_folder),
        output_folder,
    )


def _write_size_report(labels: DataFrame, folder: str) -> DataFrame:
    sizes = sort_by_key(component_sizes(labels), "label")
    write_lines(sizes.select(F.format_string("(%d,%d)", "label", "size")), folder)
    logger.info("wrote the group sizes to %s", folder)
    fields = split_fields(
        F.btrim("line_text", F.lit("()")), {"label": to_long, "size": to_long}
    )
    return expand_struct(read_lines(labels.sparkSession, folder), fields).select(
        "label", "size"
    )
