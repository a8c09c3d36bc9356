"""Exact Jaccard similarity between movies, based on the users who rated them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.components import connected_components
from tallyweave.operators.graphs.graph import (
    Graph,
    add_reverse_edges,
    find_reciprocal_edges,
)
from tallyweave.operators.matrices.products import compute_gram_matrix
from tallyweave.plans.ordering import top_k_per_group
from tallyweave.plans.scratch import materialize, save
from tallyweave.plans.sizing import repartition_by_work
from tallyweave.plans.skew import lookup_join_each

# Approximate cost of ranking a pair, in ordinary rows. Pairs are small on disk but sorted twice.
_RANKING_COST = 4


def find_similar_movies(
    interactions: DataFrame, k: int = 10, min_shared: int = 3
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours by Jaccard similarity.

    ``interactions`` holds distinct ``(user_id, movie_id)`` pairs. Co-occurrence counts come from
    the Gram matrix of the binary user-by-movie matrix. Each task computes partial sums, which
    avoids shuffling one row per user and movie pair.
    """
    return _rank_similar_movies(materialize(interactions), k, min_shared).select(
        F.col("src").alias("movie_id"),
        "place",
        F.col("dst").alias("other_movie_id"),
        "n_shared",
        "similarity",
    )


def cluster_movies(
    interactions: DataFrame, k: int = 3, min_shared: int = 3
) -> DataFrame:
    """Cluster movies by the connected components of their mutual k-nearest-neighbour graph."""
    interactions = materialize(interactions)
    movies = interactions.select(F.col("movie_id").alias("vertex_id")).distinct()
    graph = Graph(
        find_reciprocal_edges(_rank_similar_movies(interactions, k, min_shared)), movies
    )
    return connected_components(graph).withColumnRenamed("vertex_id", "movie_id")


def _rank_similar_movies(interactions: DataFrame, k: int, min_shared: int) -> DataFrame:
    cells = interactions.select("user_id", "movie_id", F.lit(1.0)).toDF("i", "j", "v")
    candidates = save(
        compute_gram_matrix(cells)
        .filter((F.col("j1") < F.col("j2")) & (F.col("v") >= min_shared))
        .select("j1", "j2", F.col("v").cast("long"))
        .toDF("src", "dst", "n_shared"),
        n_pairs=F.count("*"),
    )
    estimated_cost = candidates.metrics["n_pairs"] * _RANKING_COST
    pairs = repartition_by_work(candidates.rows, estimated_cost, "src", "dst")
    user_counts = materialize(interactions.groupBy("movie_id").count())
    union_size = F.col("n_src") + F.col("n_dst") - F.col("n_shared")
    scored = lookup_join_each(
        pairs,
        src=user_counts.toDF("src", "n_src"),
        dst=user_counts.toDF("dst", "n_dst"),
    ).select(
        "src", "dst", "n_shared", (F.col("n_shared") / union_size).alias("similarity")
    )
    return top_k_per_group(
        add_reverse_edges(scored), ["src"], [F.desc("similarity"), "dst"], k
    )
