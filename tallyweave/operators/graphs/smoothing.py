"""Vertex classification and embeddings based on neighbourhood averaging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graphs.degrees import to_undirected
from tallyweave.operators.graphs.graph import Graph, add_reverse_edges
from tallyweave.operators.graphs.propagation import edge_triplets
from tallyweave.plans.iteration import iterate
from tallyweave.plans.ordering import add_row_numbers
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join, pinned

# Number of category scores packed into the columns of one row and propagated together.
_CATEGORIES_PER_ROW = 8


def predict_categories(graph: Graph, labels: DataFrame, rounds: int = 4) -> DataFrame:
    """Assign each vertex a ``predicted`` category, given distinct ``(vertex_id, category)`` rows.

    Known categories diffuse over the links, and each vertex takes the highest-scoring one.
    Unreached vertices default to the most frequent category. The cost scales with the number of
    links times the number of categories.
    """
    labels = materialize(labels)
    by_frequency = [F.desc("count"), "category"]
    categories = add_row_numbers(
        labels.groupBy("category").count(), by_frequency, "code"
    ).drop("count")
    score_cols = [f"score_{k}" for k in range(_CATEGORIES_PER_ROW)]
    seeds = lookup_join(labels, categories, "category").select(
        "vertex_id",
        (F.col("code") - F.col("code") % len(score_cols)).alias("first_code"),
        *(
            (F.col("code") % len(score_cols) == k).cast("double").alias(name)
            for k, name in enumerate(score_cols)
        ),
    )

    vertices, weights = _compute_averaging_weights(graph)
    top_score = F.greatest(*score_cols)
    top_code = (
        F.col("first_code") + F.array_position(F.array(*score_cols), top_score) - 1
    )
    predictions = (
        _diffuse(seeds, weights, score_cols, rounds)
        .groupBy("vertex_id")
        .agg(F.min(F.struct(-top_score, top_code.alias("code")))["code"].alias("code"))
    )
    vertex_codes = materialize(
        vertices.join(predictions, "vertex_id", "left").fillna(0, "code")
    )
    return lookup_join(
        vertex_codes, categories.toDF("predicted", "code"), "code", how="left"
    ).drop("code")


def embed_vertices(
    graph: Graph, dimensions: int = 16, rounds: int = 4, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` per vertex, similar for closely connected vertices.

    Random vectors are averaged over the links, projecting each vertex's neighbourhood into a
    low-dimensional space while approximately preserving angles (FastRP; Chen et al., 2019).
    """
    vector_cols = [f"x{k}" for k in range(dimensions)]
    random_values = {
        name: F.xxhash64(F.lit(seed), F.lit(name), "vertex_id") / 2.0**63
        for name in vector_cols
    }
    vertices, weights = _compute_averaging_weights(graph)
    vectors = _diffuse(
        vertices.withColumns(random_values), weights, vector_cols, rounds
    )
    norm = F.sqrt(sum(F.col(name) * F.col(name) for name in vector_cols))
    unit_vector = F.array(*(F.try_divide(name, "length") for name in vector_cols))
    return vectors.withColumn("length", norm).select(
        "vertex_id", unit_vector.alias("embedding")
    )


def _diffuse(
    values: DataFrame, weights: DataFrame, value_cols: list[str], rounds: int
) -> DataFrame:
    """Repeatedly replace ``value_cols`` with their weighted sums over each neighbourhood."""
    group_cols = [
        name for name in values.columns if name not in ("vertex_id", *value_cols)
    ]
    weighted_sums = [
        F.sum(F.col(name) * F.col("weight")).alias(name) for name in value_cols
    ]
    with pinned(weights, "src") as edges_by_src:

        def step(current: DataFrame) -> DataFrame:
            messages = edges_by_src.join(current.withColumnRenamed("vertex_id", "src"))
            return messages.groupBy(F.col("dst").alias("vertex_id"), *group_cols).agg(
                *weighted_sums
            )

        return iterate(values, step, rounds)


def _compute_averaging_weights(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Return vertices and weighted edges with self-loops, degree-normalized to limit hub influence."""
    links, degrees = to_undirected(graph)
    weight = 1 / F.sqrt((F.col("src_degree") + 1.0) * (F.col("dst_degree") + 1.0))
    weighted_edges = edge_triplets(degrees, links).select(
        "src", "dst", weight.alias("weight")
    )
    loops = degrees.select("vertex_id", "vertex_id", 1 / (F.col("degree") + 1))
    return degrees.select("vertex_id"), add_reverse_edges(weighted_edges).union(loops)
