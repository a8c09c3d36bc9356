"""Queries that run individual steps of the component jobs on the text graph for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions import labels as label_functions
from tallyweave.functions import parsing
from tallyweave.operators.graphs import adjacency_labels, graph, labels, propagation
from tallyweave.plans.scratch import materialize, new_scratch_path
from tallyweave.queries import inputs
from tallyweave.sources import adjacency, tables


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vertex id and neighbors from each well-formed line of the graph files."""
    return _stringify_neighbors(
        adjacency.read_adjacency(spark, inputs.prepare_graph_files(spark, data_dir))
    )


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line's ids into head and tail, rendering invalid tail ids as '?'."""
    ids = parsing.head_tail(F.col("ids"))
    tail = F.array_join(ids["tail"].cast("array<string>"), ",", "?")
    return (
        tables.load_table(spark, data_dir, "graph_lines")
        .withColumn("ids", parsing.split_ids(F.col("line_text")))
        .select("line_id", ids["head"].alias("head"), tail.alias("tail"))
    )


def to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the adjacency lists into one edge per neighbor, keeping duplicates."""
    return graph.to_edges(inputs.load_neighbor_lists(spark, data_dir))


def seed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each declared vertex with its own id."""
    return labels.seed_labels(inputs.adjacency(spark, data_dir))


def complete_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's initial label, defaulting to 0 for undeclared vertices."""
    return labels.add_missing_vertices(*_load_seeds_and_edges(spark, data_dir))


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's first-round candidate labels: its own and its predecessors' ids."""
    return labels.label_candidates(*_load_seeds_and_edges(spark, data_dir))


def min_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's label after one round of minimum-label propagation."""
    return labels.min_labels(label_candidates(spark, data_dir))


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct edge with the initial labels of its source and destination."""
    seeds, edges = _load_seeds_and_edges(spark, data_dir)
    triplets = propagation.edge_triplets(
        labels.add_missing_vertices(seeds, edges), edges
    )
    return triplets.select("src", "dst", "src_label", "dst_label")


def improving_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-round messages that would lower the destination vertex's label."""
    return labels.improving_messages(edge_triplets(spark, data_dir))


def merge_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source label into the destination label independently for each distinct edge."""
    merged = label_functions.merge_label(F.col("dst_label"), F.col("src_label"))
    return edge_triplets(spark, data_dir).select("src", "dst", merged.alias("label"))


def fixed_round_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vertex labels after five rounds. Undeclared vertices adopt a propagated label."""
    return adjacency_labels.fixed_round_labels(
        inputs.load_neighbor_lists(spark, data_dir)
    )


def connected_components_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vertex labels after at most five rounds. Undeclared vertices start with label 0."""
    return adjacency_labels.early_stop_labels(
        inputs.load_neighbor_lists(spark, data_dir)
    )


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices per label after five rounds."""
    return labels.component_sizes(fixed_round_labels(spark, data_dir))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each well-formed line with its vertex's label after five rounds."""
    lines = materialize(inputs.adjacency(spark, data_dir))
    return _stringify_neighbors(
        labels.attach_labels(fixed_round_labels(spark, data_dir), lines)
    )


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the well-formed adjacency lists to a staging table and read them back."""
    staging_path = new_scratch_path(spark, "graph")
    return _stringify_neighbors(
        tables.stage_table(inputs.adjacency(spark, data_dir), staging_path)
    )


def propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum id that reaches each vertex within five hops, using custom propagation."""
    text_graph = graph.Graph.from_adjacency(inputs.load_neighbor_lists(spark, data_dir))
    return propagation.propagate(
        text_graph.vertices.withColumn("state", F.col("vertex_id")),
        text_graph.edges,
        send=lambda src, dst: F.when(src > dst, src),
        merge=F.max,
        update=F.greatest,
        max_rounds=labels.DEFAULT_ROUNDS,
    ).withColumnRenamed("state", "greatest_id")


def _load_seeds_and_edges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    neighbor_lists = inputs.load_neighbor_lists(spark, data_dir)
    return labels.seed_labels(neighbor_lists), graph.to_edges(neighbor_lists).distinct()


def _stringify_neighbors(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "neighbors", F.array_join(F.col("neighbors").cast("array<string>"), ",")
    )
