"""Shortcut edges that let values propagate across long chains in a few rounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.graph import drop_self_loops
from tallyweave.plans.frames import union_all
from tallyweave.plans.scratch import save


def add_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Add edges spanning 2, 4, 8, ... hops along chains and cycles by path doubling.

    A shortcut sums the ``length`` of its edges, if present, and combines only edges that match on
    all other attributes, so reachability and distances are preserved. Each doubling adds at most
    four edges per vertex and attribute combination.
    """
    levels = [edges]
    current_edges = (
        edges if "length" in edges.columns else edges.withColumn("length", F.lit(0))
    )
    for _ in range(edges.count().bit_length()):
        shortcuts = save(
            _build_two_hop_edges(drop_self_loops(current_edges)), n_edges=F.count("*")
        )
        if not shortcuts.metrics["n_edges"]:
            break
        current_edges = shortcuts.rows
        levels.append(current_edges.select(*edges.columns))
    return union_all(levels)


def _build_two_hop_edges(edges: DataFrame) -> DataFrame:
    """Build two-hop edges through vertices whose in-degree and out-degree are both at most two."""
    attribute_cols = [
        name for name in edges.columns if name not in ("src", "dst", "length")
    ]
    incoming = _filter_low_degree_edges(edges, "dst", attribute_cols).toDF(
        "middle", *attribute_cols, "src", "first"
    )
    outgoing = _filter_low_degree_edges(edges, "src", attribute_cols).toDF(
        "middle", *attribute_cols, "dst", "second"
    )
    return (
        drop_self_loops(incoming.join(outgoing, ["middle", *attribute_cols]))
        .groupBy("src", "dst", *attribute_cols)
        .agg(F.min(F.col("first") + F.col("second")).alias("length"))
    )


def _filter_low_degree_edges(
    edges: DataFrame, endpoint: str, attribute_cols: list[str]
) -> DataFrame:
    """Keep edges that share ``endpoint`` with at most one other, without collecting a hub's edges."""
    edge_struct = F.struct("src" if endpoint == "dst" else "dst", "length")
    return (
        edges.groupBy(endpoint, *attribute_cols)
        .agg(
            F.count("*").alias("n_edges"),
            F.array(F.min(edge_struct), F.max(edge_struct)).alias("both"),
        )
        .filter(F.col("n_edges") <= 2)
        .select(endpoint, *attribute_cols, F.inline(F.array_distinct("both")))
    )
