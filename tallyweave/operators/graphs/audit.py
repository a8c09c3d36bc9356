"""Data quality checks for adjacency-list text input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.graph import to_edges
from tallyweave.sources.adjacency import parse_adjacency, save_in_pieces
from tallyweave.sources.rejects import filter_valid


def audit_adjacency(lines: DataFrame) -> DataFrame:
    """Return one row counting the input issues that make the component jobs disagree or fail."""
    parsed = save_in_pieces(
        parse_adjacency(lines).select("vertex_id", "neighbors", "reason")
    )
    adjacency = filter_valid(parsed)
    is_line_start = ~F.col("continued")
    edges = to_edges(adjacency)

    declarations = adjacency.filter(is_line_start).select(
        "vertex_id",
        F.lit(1).alias("lines"),
        (F.array_size("neighbors") > 0).alias("linked"),
    )
    vertex_stats = (
        declarations.union(edges.select("dst", F.lit(0), F.lit(True)))
        .groupBy("vertex_id")
        .agg(F.sum("lines").alias("lines"), F.bool_or("linked").alias("linked"))
    )
    # Group each edge with its reverse to avoid a self-join.
    src, dst = F.col("src"), F.col("dst")
    pair_counts = edges.groupBy(F.least(src, dst), F.greatest(src, dst)).agg(
        F.count_if(src < dst).alias("up"),
        F.count_if(src > dst).alias("down"),
        F.count_if(src == dst).alias("loop"),
    )

    def count_edges_exceeding(occurrences: int) -> Column:
        return sum(
            F.count_if(F.col(direction) > occurrences)
            for direction in ("up", "down", "loop")
        )

    combined_stats = (
        parsed.filter(is_line_start)
        .select(F.isnotnull("reason").alias("rejected"))
        .unionByName(vertex_stats, allowMissingColumns=True)
        .unionByName(pair_counts.select("up", "down", "loop"), allowMissingColumns=True)
    )
    return combined_stats.agg(
        F.count("rejected").alias("n_lines"),
        F.count_if("rejected").alias("n_rejected"),
        F.count_if(F.col("lines") > 0).alias("n_declared"),
        F.count_if(F.col("lines") > 1).alias("n_repeated_ids"),
        F.count_if(F.col("lines") == 0).alias("n_undeclared"),
        count_edges_exceeding(0).alias("n_edges"),
        count_edges_exceeding(1).alias("n_repeated_edges"),
        F.count_if(F.col("loop") > 0).alias("n_self_loops"),
        F.count_if((F.col("up") > 0) != (F.col("down") > 0)).alias("n_one_way"),
        F.count_if(~F.col("linked")).alias("n_isolated"),
    )
