"""Partition potentially similar shingle sets into bounded-size cells for a similarity join.

Each set has ``set_id``, ``size``, ``copies`` and its ``shared`` shingles, rarest first. Tasks
compare pairs of cells, so candidate set pairs are never materialized.

A *dense cluster* (the ``crowd`` column) is a group of sets that is too large for one cell and is
already known to be connected. Its members are compared only with sets outside the cluster, which
keeps the cost of a group of near-duplicates linear in its size.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.order_filter import LINKS_SCHEMA, compare_cells
from tallyweave.llm.tables import save_step
from tallyweave.operators.graphs.components import connected_components
from tallyweave.operators.graphs.graph import Graph
from tallyweave.plans.sizing import get_rows_per_task, get_shuffle_partitions
from tallyweave.plans.skew import lookup_join

_MAX_SETS_PER_CELL = 256
_MAX_SHINGLES_PER_CELL = 1 << 17
# With fewer sets per cell, the cells of a large cluster would not form one connected component.
_MIN_SETS_PER_CELL = 6


def find_dense_clusters(sets: DataFrame, threshold: Fraction) -> DataFrame | None:
    """Find dense clusters in one linear pass and return each member's ``set_id`` and ``crowd``.

    Near-duplicates usually have the same minimum and maximum shingle hash. Sets with a hot key are
    salted across cells, once for each of the two hashes, so that the cells overlap and form a
    connected component. Returns None if there are no hot keys.
    """
    capacity = _get_cell_capacity(sets)
    anchor_shingles = F.posexplode(
        F.array(F.array_min("shared"), F.array_max("shared"))
    )
    anchored = sets.select(
        "*", anchor_shingles.alias("order", "first"), _null_cluster_id()
    )
    loads = _compute_anchor_loads(anchored, "order", "first").filter(
        F.col("n_sets") > capacity
    )
    hot_keys = save_step(loads, n=F.count("*"))
    if not hot_keys.metrics["n"]:
        return None
    hot_sets = lookup_join(anchored, hot_keys.rows, "order", "first")
    cells = _group_sets_by_cell(
        hot_sets.withColumn("cell", _salted_cell_id("order", "first"))
    )
    null_cell = F.lit(None).cast(cells.schema["sets"].dataType)
    links = _compare_cell_pairs(
        cells.select(F.col("sets").alias("left"), null_cell.alias("right")), threshold
    )
    components = connected_components(
        Graph(links.select("set_id", "root").toDF("src", "dst"))
    )
    return (
        components.filter(F.col("size") > capacity).drop("size").toDF("set_id", "crowd")
    )


def narrow_to_cliques(
    sets: DataFrame, clusters: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter each cluster to the members that are guaranteed to be pairwise similar.

    A cluster's core is the ``c`` shingles that occur in a majority of its members. Two sets with
    ``a`` and ``b`` core shingles overlap by at least ``a + b - c``. Checking that bound against the
    threshold reduces to an independent condition on each set.
    """
    members = save_step(sets.join(clusters, "set_id")).rows
    member_shingles = members.select(
        "crowd", "set_id", "size", F.explode("shared").alias("shingle")
    )
    shingle_counts = lookup_join(
        member_shingles.groupBy("crowd", "shingle").count(),
        clusters.groupBy("crowd").agg(F.count("*").alias("n_members")),
        "crowd",
        like=clusters.select("crowd"),
    )
    cores = save_step(
        shingle_counts.filter(2 * F.col("count") > F.col("n_members"))
    ).rows
    core_overlaps = (
        lookup_join(
            member_shingles,
            cores.select("crowd", "shingle"),
            "crowd",
            "shingle",
            how="left_semi",
        )
        .groupBy("crowd", "set_id", "size")
        .agg(F.count("*").alias("n_held"))
    )
    core_sizes = cores.groupBy("crowd").agg(F.count("*").alias("n_core"))
    min_overlap = 2 * F.col("n_held") - F.col("n_core")
    member_stats = lookup_join(save_step(core_overlaps).rows, core_sizes, "crowd")
    return member_stats.filter(
        _max_partner_size(min_overlap, threshold) >= F.col("size")
    ).select("set_id", "crowd")


def find_set_links(
    sets: DataFrame, clusters: DataFrame | None, threshold: Fraction
) -> DataFrame:
    """Find all links between similar sets, except those within a dense cluster.

    ``clusters`` has each member's ``set_id``, ``crowd`` and ``crowd_size``. Returns rows of
    ``set_id``, ``root`` and a partial ``n_links`` count.
    """
    if clusters is None:
        sets = sets.select("*", _null_cluster_id(), F.lit(0).alias("crowd_size"))
    else:
        sets = save_step(sets.join(clusters, "set_id", "left")).rows
    postings = _build_candidate_postings(sets, threshold)

    # Sets in the same long posting list usually get the same pivot, so they occupy few cells.
    pivots = save_step(
        postings.groupBy("set_id", "size", "crowd").agg(_least("pivot"))
    ).rows
    pivots = pivots.withColumn("anchor", F.xxhash64("pivot", "crowd"))
    pivots_with_loads = lookup_join(
        pivots, _compute_anchor_loads(pivots, "anchor"), "anchor"
    )
    assignments = save_step(
        pivots_with_loads.select("set_id", _salted_cell_id("anchor").alias("cell"))
    ).rows

    pairs = save_step(
        _find_candidate_cell_pairs(lookup_join(postings, assignments, "set_id"))
    ).rows
    cells = save_step(_group_sets_by_cell(sets.join(assignments, "set_id"))).rows
    with_left = lookup_join(pairs, cells.toDF("one", "left"), "one")
    cell_pairs = lookup_join(
        with_left, cells.toDF("other", "right"), "other", how="left", like=pairs
    )
    cell_pairs = cell_pairs.repartition(
        get_shuffle_partitions(sets.sparkSession), "one", "other"
    )
    return _compare_cell_pairs(cell_pairs.select("left", "right"), threshold)


def _build_candidate_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a row per set and prefix shingle that could yield a match outside the set's cluster.

    A posting's ``reach`` is the maximum size of a matching set if this is their first common
    shingle.
    """
    size = F.col("size")
    reach = F.col("reach")
    n_shared = F.size("shared").cast("long")
    max_misses = F.floor(
        n_shared - size * threshold.numerator / threshold.denominator
    ).cast("int")
    postings = sets.select(
        *("set_id", "size", "crowd", "crowd_size"),
        n_shared.alias("n_shared"),
        F.posexplode(F.slice("shared", 1, max_misses + 1)).alias("place", "shingle"),
    ).withColumn(
        "reach", _max_partner_size(F.col("n_shared") - F.col("place"), threshold)
    )
    group_id = F.coalesce("crowd", -F.col("set_id") - 1)
    shingle_stats = postings.groupBy("shingle").agg(
        (F.min(group_id) < F.max(group_id)).alias("is_contested"),
        F.min("set_id").alias("pivot"),
        F.min(size).alias("least_size"),
        F.max(reach).alias("most_reach"),
        F.max_by("crowd", "crowd_size").alias("main_crowd"),
    )
    cross_group = lookup_join(
        postings, save_step(shingle_stats.filter("is_contested")).rows, "shingle"
    )
    size_filtered = cross_group.filter(
        (reach >= F.col("least_size")) & (size <= F.col("most_reach"))
    )
    in_largest_cluster = (
        (F.col("crowd") == F.col("main_crowd")).eqNullSafe(True).alias("is_main")
    )
    candidates = size_filtered.select(
        "shingle", "set_id", "size", "reach", "crowd", "pivot", in_largest_cluster
    )
    return save_step(candidates).rows


def _find_candidate_cell_pairs(postings: DataFrame) -> DataFrame:
    """Return the cell pairs ``(one, other)`` that share a prefix shingle.

    ``other`` is null when a cell is paired with itself. The smaller of two matching sets always has
    ``reach >= size``, so only cells with such a posting are on the probe side of the join. Postings
    in a shingle's largest cluster probe only the postings outside that cluster.
    """
    cell_postings = postings.groupBy("shingle", "cell", "is_main").agg(
        _least("size"),
        F.max("reach").alias("reach"),
        F.bool_or(F.col("reach") >= F.col("size")).alias("is_seeking"),
    )
    probe_flags = F.when(F.col("is_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    indexed = cell_postings.withColumn("is_main", F.explode(probe_flags)).alias("b")
    joined = (
        cell_postings.filter("is_seeking")
        .alias("a")
        .join(indexed, ["shingle", "is_main"])
    )
    min_cell = F.least("a.cell", "b.cell")
    max_cell = F.greatest("a.cell", "b.cell")
    return (
        joined.filter(
            (F.col("a.reach") >= F.col("b.size"))
            & (F.col("b.reach") >= F.col("a.size"))
        )
        .select(min_cell.alias("one"), F.nullif(max_cell, min_cell).alias("other"))
        .distinct()
    )


def _max_partner_size(overlap: Column, threshold: Fraction) -> Column:
    """Return the maximum size of a set that meets the Jaccard threshold with this overlap."""
    return (
        F.floor(overlap * threshold.denominator / threshold.numerator)
        + overlap
        - F.col("size")
    )


def _compute_anchor_loads(sets: DataFrame, *anchor_cols: str) -> DataFrame:
    """Count the sets per anchor key (``n_sets``) and the cells they need (``n_cells``)."""
    n_sets = F.count("*")
    n_cells_by_size = F.least(
        F.sum("size") / _MAX_SHINGLES_PER_CELL, n_sets / _MIN_SETS_PER_CELL
    )
    n_cells = F.ceil(F.greatest(n_sets / _get_cell_capacity(sets), n_cells_by_size))
    return sets.groupBy(*anchor_cols).agg(
        n_sets.alias("n_sets"), n_cells.alias("n_cells")
    )


def _salted_cell_id(*anchor_cols: str) -> Column:
    return F.xxhash64(
        *anchor_cols, F.pmod(F.xxhash64("set_id", *anchor_cols), "n_cells")
    )


def _group_sets_by_cell(sets: DataFrame) -> DataFrame:
    set_struct = F.struct("set_id", "size", "copies", "crowd", "shared")
    return sets.groupBy("cell").agg(F.collect_list(set_struct).alias("sets"))


def _compare_cell_pairs(cell_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    return save_step(
        cell_pairs.mapInArrow(partial(compare_cells, threshold=threshold), LINKS_SCHEMA)
    ).rows


def _get_cell_capacity(sets: DataFrame) -> int:
    return min(_MAX_SETS_PER_CELL, get_rows_per_task(sets.sparkSession))


def _least(col_name: str) -> Column:
    return F.min(col_name).alias(col_name)


def _null_cluster_id() -> Column:
    return F.lit(None).cast("long").alias("crowd")
