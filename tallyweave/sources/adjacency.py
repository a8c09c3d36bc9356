"""Read and write adjacency lists as ``id,neighbor,...`` lines. An ID may have several lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.numbers import div
from tallyweave.functions.parsing import head_tail, is_blank, split_ids
from tallyweave.plans.frames import expand_struct
from tallyweave.plans.ordering import add_running_sums
from tallyweave.plans.scratch import materialize, save
from tallyweave.plans.sizing import get_shuffle_partitions
from tallyweave.plans.skew import lookup_join
from tallyweave.sources.rejects import nullify_on_valid_rows, quarantine_rejects
from tallyweave.sources.text import read_lines, write_lines

NEIGHBORS_PER_LINE = 100_000


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Add ``vertex_id``, ``neighbors`` and ``reason`` columns. Any invalid field rejects a line."""
    line = F.col("line_text")
    ids = head_tail(F.col("ids"))
    reject_reason = (
        F.when(is_blank(line), "blank")
        .when(F.isnull("vertex_id"), "bad_id")
        .when(F.exists("neighbors", F.isnull), "bad_neighbor")
    )
    return (
        expand_struct(lines, F.struct(split_ids(line).alias("ids")))
        .select(
            *lines.columns,
            ids["head"].alias("vertex_id"),
            ids["tail"].alias("neighbors"),
        )
        .withColumn("reason", reject_reason)
    )


def read_adjacency(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    rejects_folder: str | None = None,
) -> DataFrame:
    """Read graph files as one materialized ``(vertex_id, neighbors)`` row per line of any length.

    Malformed lines are dropped and, if ``rejects_folder`` is set, quarantined there. With
    ``strict``, they fail the job.
    """
    parsed = parse_adjacency(read_lines(spark, path).drop("split_start"))
    return quarantine_rejects(parsed, rejects_folder, strict).select(
        "vertex_id", "neighbors"
    )


def read_adjacency_chunked(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    rejects_folder: str | None = None,
) -> DataFrame:
    """Like :func:`read_adjacency`, but split long lines into multiple rows for edge-level jobs."""
    return load_adjacency_chunked(
        read_lines(spark, path).drop("split_start"), strict, rejects_folder
    )


def load_adjacency_chunked(
    lines: DataFrame, strict: bool = False, rejects_folder: str | None = None
) -> DataFrame:
    """Like :func:`read_adjacency_chunked`, but load from a DataFrame's ``line_text`` column."""
    valid_rows = quarantine_rejects(
        parse_adjacency(lines), rejects_folder, strict, store=save_in_pieces
    )
    return valid_rows.select("vertex_id", "neighbors")


def save_in_pieces(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines, splitting long neighbor lists into extra rows marked ``continued``.

    A line must be read by a single task, so the extra rows are repartitioned to parallelize
    downstream work on its edges.
    """
    last_index = F.greatest(F.array_size("neighbors"), F.lit(1))
    chunk_starts = F.sequence(F.lit(1), last_index, F.lit(NEIGHBORS_PER_LINE))
    slices = F.transform(
        chunk_starts, lambda start: F.slice("neighbors", start, NEIGHBORS_PER_LINE)
    )
    chunks = parsed.select(
        *parsed.drop("neighbors").columns,
        F.posexplode_outer(F.when(F.isnull("reason"), slices)).alias(
            "piece", "neighbors"
        ),
    ).withColumn("continued", F.zeroifnull("piece") > 0)

    saved = save(
        nullify_on_valid_rows(chunks, "file_name"), n_continued=F.count_if("continued")
    )
    if not saved.metrics["n_continued"]:
        return saved.rows
    num_partitions = min(
        saved.metrics["n_continued"], get_shuffle_partitions(parsed.sparkSession)
    )
    repartitioned = materialize(
        saved.rows.filter("continued").repartition(num_partitions, "vertex_id", "piece")
    )
    return saved.rows.filter(~F.col("continued")).unionByName(repartitioned)


def write_adjacency(
    vertices: DataFrame,
    edges: DataFrame,
    output_dir: str,
    neighbors_per_line: int = NEIGHBORS_PER_LINE,
    folder_per: str | None = None,
) -> None:
    """Write distinct vertices and edges, with an ID-only line for a vertex without outgoing edges.

    A hub's neighbors are split across lines with the same ID, so no single task holds them all.
    ``folder_per`` names a vertex column to partition the output by, one subdirectory per value.
    """
    is_hub = F.col("count") > neighbors_per_line
    out_degrees = save(edges.groupBy("src").count(), n_hubs=F.count_if(is_hub))
    chunked_edges = edges.select("src", "dst", F.lit(0).alias("line"))
    if out_degrees.metrics["n_hubs"]:
        hubs = materialize(out_degrees.rows.filter(is_hub))
        hub_edges = lookup_join(chunked_edges, hubs, "src", how="left_semi")
        numbered_edges = add_running_sums(hub_edges, ["src"], ["dst"], nth=F.lit(1))
        chunked_edges = lookup_join(chunked_edges, hubs, "src", how="left_anti").union(
            numbered_edges.select(
                "src", "dst", div(F.col("nth") - 1, neighbors_per_line)
            )
        )
    if folder_per:
        chunked_edges = lookup_join(
            chunked_edges,
            vertices.select(F.col("vertex_id").alias("src"), folder_per),
            "src",
        )
    partition_cols = [folder_per] if folder_per else []
    neighbor_lines = (
        chunked_edges.groupBy(*partition_cols, "src", "line")
        .agg(
            F.sort_array(F.collect_list("dst")).cast("array<string>").alias("neighbors")
        )
        .select(
            *partition_cols, F.concat_ws(",", F.col("src").cast("string"), "neighbors")
        )
    )
    sink_vertices = vertices.join(
        out_degrees.rows.toDF("vertex_id", "count"), "vertex_id", "left_anti"
    )
    lines = neighbor_lines.union(
        sink_vertices.select(*partition_cols, F.col("vertex_id").cast("string"))
    )
    write_lines(lines, output_dir, folder_per)
