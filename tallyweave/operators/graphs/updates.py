"""Incremental updates to connected component labels after edge additions and removals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.components import (
    connected_components,
    contract_edges,
    relabel,
)
from tallyweave.operators.graphs.graph import Graph, edge_endpoints
from tallyweave.operators.graphs.labels import min_labels, seed_labels
from tallyweave.plans.frames import drop_null_rows
from tallyweave.plans.ordering import get_latest_per_key
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join

EDGE_KEY = ["src", "dst"]


def filter_valid_edits(updates: DataFrame) -> DataFrame:
    """Return the 'add' and 'remove' updates without nulls. ``present`` is true for additions."""
    valid_updates = drop_null_rows(updates).filter(
        F.col("edit_kind").isin("add", "remove")
    )
    is_add = F.col("edit_kind") == "add"
    return valid_updates.select(
        *EDGE_KEY, is_add.alias("present"), "changed_at", "update_id"
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each edge, ordered by ``changed_at`` and then ``update_id``."""
    return get_latest_per_key(edits, EDGE_KEY, ["changed_at", "update_id"])


def update_labels_for_links(labels: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the vertices added or relabeled by new edges, with ``label`` and ``old_label``.

    Connected components runs only on the contracted graph of the affected labels. Both inputs are
    scanned more than once.
    """
    endpoints = seed_labels(edge_endpoints(new_edges))
    affected = materialize(
        endpoints.join(
            labels.withColumnRenamed("label", "known"), "vertex_id", "left"
        ).select(
            "vertex_id",
            F.coalesce("known", "label").alias("label"),
            F.isnull("known").alias("new"),
        )
    )
    new_vertices = affected.filter("new").select("vertex_id")
    merged = connected_components(
        Graph(contract_edges(new_edges, affected), new_vertices)
    ).drop("size")
    label_mapping = merged.filter(F.col("vertex_id") != F.col("label")).toDF(
        "label", "new_label"
    )
    relabeled = lookup_join(labels, label_mapping, "label").select(
        "vertex_id", "new_label", "label"
    )
    return (
        merged.join(new_vertices, "vertex_id")
        .withColumn("old_label", F.lit(None))
        .union(relabeled)
    )


def update_labels_for_edits(
    labels: DataFrame, edges: DataFrame, latest_edits: DataFrame
) -> DataFrame:
    """Return the vertices added or relabeled by the latest edits, with ``label`` and ``old_label``.

    Removing an edge may split a component, so components with a removed edge are recomputed from
    their edges. Every other component is contracted to a single vertex.
    """
    edges = materialize(edges)
    latest_edits = materialize(latest_edits)
    added = latest_edits.filter("present").select(*EDGE_KEY)
    removed = latest_edits.filter(~F.col("present")).select(*EDGE_KEY)

    removed_sources = (
        edges.join(removed, EDGE_KEY).select(F.col("src").alias("vertex_id")).distinct()
    )
    stale_labels = labels.join(removed_sources, "vertex_id").select(
        "label", F.lit(True).alias("broken")
    )
    old_labels = materialize(
        lookup_join(labels, stale_labels.distinct(), "label", how="left")
    )

    contracted_id = F.when(F.col("broken"), F.col("vertex_id")).otherwise(
        F.col("label")
    )
    vertex_mapping = old_labels.select("vertex_id", contracted_id.alias("label"))
    vertex_mapping = materialize(
        min_labels(vertex_mapping.unionByName(seed_labels(edge_endpoints(added))))
    )

    stale_vertices = old_labels.filter("broken").select(F.col("vertex_id").alias("src"))
    retained_edges = lookup_join(edges, stale_vertices, "src", how="left_semi").join(
        removed, EDGE_KEY, "left_anti"
    )
    contracted_edges = contract_edges(
        materialize(retained_edges.unionByName(added)), vertex_mapping
    )
    new_labels = relabel(vertex_mapping, connected_components(Graph(contracted_edges)))

    return (
        labels.withColumnRenamed("label", "old_label")
        .join(new_labels, "vertex_id", "right")
        .filter(~F.col("label").eqNullSafe(F.col("old_label")))
    )
