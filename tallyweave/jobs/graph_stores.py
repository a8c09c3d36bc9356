"""Graph tables maintained incrementally from batches of edge updates.

Batches are identified by name, and applying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave import folders
from tallyweave.operators.graphs.components import connected_components
from tallyweave.operators.graphs.degrees import degree_contributions, sum_degrees
from tallyweave.operators.graphs.graph import Graph
from tallyweave.operators.graphs.updates import (
    EDGE_KEY,
    get_latest_edits,
    update_labels_for_edits,
    update_labels_for_links,
    filter_valid_edits,
)
from tallyweave.plans.batches import split_new_batches_by_id_range
from tallyweave.plans.scratch import materialize, scratch_scope
from tallyweave.sources.keyed_table import INITIAL_BATCH, KeyedTable
from tallyweave.sources.tables import read_table


class EdgeStore:
    """Edge table with last-write-wins semantics that tolerates out-of-order updates.

    Deleted edges are kept as tombstones so that an older, late-arriving insert cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "src long, dst long, present boolean, changed_at timestamp_ntz, update_id long, "
            "was_present boolean"
        )
        self.table = KeyedTable(spark, folder, schema, EDGE_KEY)

    def initialize(self, graph: Graph) -> None:
        """Seed the store with a graph's edges. Does nothing if already initialized."""
        initial_columns = {
            "present": F.lit(True),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("long"),
            "was_present": F.lit(False),
        }
        self.table.upsert(INITIAL_BATCH, graph.edges.withColumns(initial_columns))

    def apply(self, batch: str, updates: DataFrame) -> None:
        """Upsert a batch of edge updates, skipping any that are not newer than the stored row."""
        edits = get_latest_edits(filter_valid_edits(updates))
        version = F.struct("changed_at", "update_id")
        stored_edges = self.table.read_keys(edits).select(
            *EDGE_KEY, version.alias("decided"), F.col("present").alias("was_present")
        )
        newer_edits = edits.join(stored_edges, EDGE_KEY, "left").filter(
            F.isnull("decided") | (version > F.col("decided"))
        )
        self.table.upsert(batch, newer_edits.fillna(False, "was_present"))

    def catch_up(self, updates: DataFrame, n_batches: int = 4) -> DataFrame:
        """Apply unprocessed updates in evenly sized batches and return the current edges.

        An interruption loses only the batch in progress.
        """
        for batch in split_new_batches_by_id_range(
            updates, "update_id", self.table.batches(), n_batches
        ):
            self.apply(*batch)
        return self.read()

    def read(self) -> DataFrame:
        """Return the current edges, each with the ID of its latest update, if any."""
        current_edges = self.table.read().filter("present")
        return current_edges.select(
            *EDGE_KEY, F.col("update_id").alias("last_update_id")
        )

    def changes(self, batch: str) -> DataFrame:
        """Return a batch's net edge changes, with ``change`` 1 for inserts and -1 for deletes."""
        change = F.col("present").cast("int") - F.col("was_present").cast("int")
        changed_edges = self.table.read_batch(batch).filter(change != 0)
        return changed_edges.select(*EDGE_KEY, change.alias("change"))


class DegreeStore:
    """Vertex in- and out-degrees, updated incrementally from each batch's net edge changes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.edges = EdgeStore(spark, folders.join(folder, "edges"))
        schema = "vertex_id long, out_degree long, in_degree long"
        self.table = KeyedTable(
            spark, folders.join(folder, "degrees"), schema, ["vertex_id"]
        )

    def initialize(self, graph: Graph) -> None:
        """Seed the store with a graph's edges. Does nothing if already initialized."""
        self.edges.initialize(graph)
        self._follow(INITIAL_BATCH)

    def apply(self, batch: str, updates: DataFrame) -> None:
        """Apply a batch of edge updates to the edge and degree tables."""
        self.edges.apply(batch, updates)
        self._follow(batch)

    def read(self) -> DataFrame:
        """Return the degrees of all vertices with at least one edge."""
        return self.table.read().filter(F.greatest("out_degree", "in_degree") > 0)

    def _follow(self, batch: str) -> None:
        # Deltas come from the committed edge batch, so a crash between the two writes is safe.
        degree_deltas = degree_contributions(self.edges.changes(batch), F.col("change"))
        self.table.merge(batch, degree_deltas, sum_degrees)


class LabelStore:
    """Connected component labels for all vertices. Each batch writes only the changed labels."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "vertex_id long, label long, old_label long"
        self.table = KeyedTable(spark, folder, schema, ["vertex_id"])

    def initialize(self, graph: Graph) -> None:
        """Seed the store with a graph's components. Does nothing if already initialized."""
        if not self.table.has_batch(INITIAL_BATCH):
            with scratch_scope():
                labels = connected_components(graph)
                null_label = F.lit(None).cast("long")
                self.table.upsert(
                    INITIAL_BATCH, labels.withColumn("old_label", null_label)
                )

    def link(self, batch: str, updates: DataFrame) -> None:
        """Merge the components connected by a batch's edge inserts. Deletes are ignored."""
        if not self.table.has_batch(batch):
            with scratch_scope():
                inserts = filter_valid_edits(updates).filter("present")
                added_edges = materialize(inserts.select(*EDGE_KEY).distinct())
                self.table.upsert(
                    batch, update_labels_for_links(self.read(), added_edges)
                )

    def edit(self, batch: str, graph: Graph, updates: DataFrame) -> None:
        """Update labels for edge inserts and deletes. ``graph`` must match the stored labels."""
        if not self.table.has_batch(batch):
            with scratch_scope():
                edits = get_latest_edits(filter_valid_edits(updates))
                self.table.upsert(
                    batch, update_labels_for_edits(self.read(), graph.edges, edits)
                )

    def read(self) -> DataFrame:
        """Return the current ``(vertex_id, label)`` rows."""
        return self.table.read().drop("old_label")

    def changes(self, batch: str) -> DataFrame:
        """Return the vertices a batch relabeled or added. New ones have a null ``old_label``."""
        changed_labels = self.table.read_batch(batch)
        return changed_labels.select(
            "vertex_id", "old_label", F.col("label").alias("new_label")
        )


def run_edges(
    spark: SparkSession, edges_path: str, updates_path: str, store_folder: str
) -> DataFrame:
    """Merge edge inserts and deletes into a stored edge table seeded from the given edges."""
    folders.require_disjoint_paths(spark, edges_path, updates_path, store_folder)
    store = EdgeStore(spark, store_folder)
    store.initialize(Graph(read_table(spark, edges_path, "graph_edges")))
    return store.catch_up(read_table(spark, updates_path, "edge_updates"))
