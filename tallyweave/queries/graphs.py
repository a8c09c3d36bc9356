"""Graph queries over adjacency-list text, edge and vertex tables, and edge updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.jobs import component_sizes, exports
from tallyweave.jobs.graph_stores import EdgeStore, LabelStore
from tallyweave.jobs.ingest import ingest_graph
from tallyweave.operators.graphs import (
    adjacency_labels,
    cohesion,
    components,
    convergence,
    degrees,
    forests,
    labels,
    paths,
    ranking,
    smoothing,
    strong_components,
)
from tallyweave.operators.graphs.audit import audit_adjacency
from tallyweave.operators.graphs.graph import Graph
from tallyweave.operators.graphs.link_prediction import suggest_links
from tallyweave.plans.scratch import materialize, new_shared_path, new_scratch_path
from tallyweave.queries import inputs
from tallyweave.sources.adjacency import load_adjacency_chunked
from tallyweave.sources.tables import load_table, stage_table
from tallyweave.streaming.graphs import ConnectedComponentsJob, VertexDegreesJob


def component_sizes_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute component sizes after five staged rounds. Undeclared vertices adopt a label."""
    staging_path = new_scratch_path(spark, "stage")
    output_path = new_shared_path(spark, "sizes")
    return component_sizes.run_staged(
        spark, inputs.prepare_graph_files(spark, data_dir), staging_path, output_path
    )


def component_sizes_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute component sizes after five rounds, counting only declared vertices."""
    return component_sizes.run_declared(
        spark, inputs.prepare_graph_files(spark, data_dir)
    )


def component_sizes_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute component sizes after at most five rounds. Undeclared vertices start with label 0."""
    return component_sizes.run_early_stop(
        spark, inputs.prepare_graph_files(spark, data_dir)
    )


def component_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare component sizes under the three jobs' policies for undeclared vertices."""
    lines = load_table(spark, data_dir, "graph_lines")
    return adjacency_labels.compare_undeclared_policies(load_adjacency_chunked(lines))


def graph_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines, duplicate ids, undeclared vertices, one-way edges and more."""
    return audit_adjacency(load_table(spark, data_dir, "graph_lines"))


def graph_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text graph into typed tables and return its edges."""
    return ingest_graph(
        load_table(spark, data_dir, "graph_lines"), new_shared_path(spark, "graph")
    )


def graph_symmetrize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a symmetrized copy of the text graph without self-loops and return its edges."""
    lines = load_table(spark, data_dir, "graph_lines")
    return exports.repair_adjacency(lines, new_shared_path(spark, "repaired"))


def min_label_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate labels along directed edges until convergence. Undeclared vertices start with 0."""
    graph = inputs.graph(spark, data_dir)
    edges = materialize(graph.edges)
    seeds = labels.add_missing_vertices(labels.seed_labels(graph.declared), edges)
    return labels.propagate_labels(seeds, edges)


def custom_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vertex's highest out-degree ancestor within five hops, including itself."""
    return paths.find_max_degree_ancestors(inputs.graph(spark, data_dir))


def propagation_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the convergence of minimum-label propagation to help choose a round limit."""
    return convergence.trace_propagation(inputs.graph(spark, data_dir))


def five_round_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure labeling errors per connected component after five rounds of directed propagation."""
    return convergence.measure_round_limit_errors(inputs.graph(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's exact connected component and its size, and write them to a table."""
    component_labels = components.connected_components(inputs.graph(spark, data_dir))
    return stage_table(component_labels, new_shared_path(spark, "labels"))


def component_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each component's size, edge count and hub to distinguish trees from dense clusters."""
    return components.component_profiles(inputs.graph(spark, data_dir))


def largest_component_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the largest component as adjacency-list text and return its edges."""
    graph = inputs.graph(spark, data_dir)
    return exports.export_largest_component(graph, new_shared_path(spark, "component"))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the directed graph."""
    return strong_components.strongly_connected_components(
        inputs.graph(spark, data_dir)
    )


def graph_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bridges (edges whose removal splits a component) and the vertices on each side."""
    return forests.find_bridges(Graph(load_table(spark, data_dir, "graph_edges")))


def graph_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition vertices into eight balanced shards with few cut edges and export them as text."""
    return exports.export_shards(
        inputs.graph(spark, data_dir), 8, new_shared_path(spark, "shards")
    )


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by in-degree and by out-degree to show the graph's skew."""
    return degrees.degree_histogram(inputs.graph(spark, data_dir))


def graph_laplacian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph Laplacian with contiguous indices and export it as coordinate text."""
    return exports.export_laplacian(
        inputs.graph(spark, data_dir), new_shared_path(spark, "laplacian")
    )


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's triangle count and clustering coefficient."""
    return cohesion.count_triangles(inputs.graph(spark, data_dir))


def k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-core, the maximal subgraph where every vertex has at least five neighbors."""
    return cohesion.k_core(inputs.graph(spark, data_dir), k=5)


def majority_label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with five rounds of majority-vote label propagation."""
    return cohesion.detect_majority_communities(inputs.graph(spark, data_dir))


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's BFS distance and predecessor from the highest out-degree vertex."""
    graph = inputs.graph(spark, data_dir)
    return paths.hop_distances(graph, degrees.find_max_out_degree_vertex(graph))


def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many vertices can reach each vertex within five hops."""
    return paths.estimate_ancestor_counts(inputs.graph(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's PageRank score after ten iterations."""
    return ranking.pagerank(inputs.graph(spark, data_dir))


def vertex_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and any known category for each vertex outside the training set.

    Categories of vertices whose id is divisible by 5 are held out for evaluation.
    """
    labeled_vertices = load_table(spark, data_dir, "graph_vertices").dropna().distinct()
    is_held_out = F.col("vertex_id") % 5 == 0
    graph = inputs.graph(spark, data_dir)
    return (
        smoothing.predict_categories(graph, labeled_vertices.filter(~is_held_out))
        .join(labeled_vertices, "vertex_id", "left")
        .filter(F.isnull("category") | is_held_out)
        .select("vertex_id", "category", "predicted")
    )


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top five new links per vertex. ``hit`` flags those added by a later update."""
    updates = load_table(spark, data_dir, "edge_updates")
    added_edges = (
        updates.filter(F.col("edit_kind") == "add").select("src", "dst").distinct()
    )
    return (
        suggest_links(inputs.graph(spark, data_dir))
        .join(added_edges.withColumn("hit", F.lit(True)), ["src", "dst"], "left")
        .select("src", "place", "dst", F.isnotnull("hit").alias("hit"))
    )


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each vertex as a 16-dimensional unit vector and export the result as matrix cells."""
    embeddings = smoothing.embed_vertices(inputs.graph(spark, data_dir))
    return exports.export_embeddings(embeddings, new_shared_path(spark, "embeddings"))


def graph_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates into an edge store in four batches and return the resulting edges."""
    store = EdgeStore(spark, new_scratch_path(spark, "edges"))
    store.initialize(inputs.graph(spark, data_dir))
    return store.catch_up(load_table(spark, data_dir, "edge_updates"))


def components_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply edge updates to stored component labels and return new or relabeled vertices."""
    graph = inputs.graph(spark, data_dir)
    store = LabelStore(spark, new_scratch_path(spark, "labels"))
    store.initialize(graph)
    store.edit("updates", graph, load_table(spark, data_dir, "edge_updates"))
    return store.changes("updates")


def stream_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update vertex degrees from a stream of edge additions and removals."""
    job = VertexDegreesJob(spark, new_scratch_path(spark, "degrees"))
    job.tables.initialize(inputs.graph(spark, data_dir))
    return job.backfill(load_table(spark, data_dir, "edge_updates"))


def stream_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update component sizes from a stream of edge additions, ignoring removals."""
    job = ConnectedComponentsJob(spark, new_scratch_path(spark, "groups"))
    job.tables.initialize(inputs.graph(spark, data_dir))
    return job.backfill(load_table(spark, data_dir, "edge_updates"))
