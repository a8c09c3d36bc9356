"""Iterative methods on large sparse matrices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.matrices.cells import drop_zeros
from tallyweave.operators.matrices.products import multiply_vector
from tallyweave.plans.iteration import RollingCheckpoint, iterate
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import pinned


def power_iteration(matrix: DataFrame, rounds: int = 10) -> DataFrame:
    """Approximate the dominant eigenvector, starting from ones and rescaling to unit max norm.

    Returns ``(i, v, growth)`` for every row or column index. ``growth``, the last scale factor,
    estimates the magnitude of the eigenvalue.
    """
    checkpoint = RollingCheckpoint()
    scale_factor = 1.0
    with pinned(matrix, "j") as by_column:
        all_indices = by_column.rows.select(F.explode(F.array("i", "j")).alias("i"))
        indices = materialize(all_indices.distinct())
        vector = indices.withColumn("v", F.lit(1.0))
        for _ in range(rounds):
            product = checkpoint(
                multiply_vector(by_column, vector), growth=F.max(F.abs("v"))
            )
            scale_factor = product.metrics["growth"] or 0.0
            vector = product.rows.withColumn("v", F.col("v") / (scale_factor or 1.0))
    return indices.join(vector, "i", "left").select(
        "i", F.zeroifnull("v").alias("v"), F.lit(scale_factor).alias("growth")
    )


def jacobi_solve(
    matrix: DataFrame, rhs: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Approximate the ``(i, v)`` solution of ``matrix @ x = rhs`` by Jacobi iteration from zero.

    The unknowns are the indices with a non-zero diagonal cell. All others are fixed at 0 and
    omitted from the result.
    """
    on_diagonal = F.col("i") == F.col("j")
    # Attach the right-hand side to the diagonal so each iteration is one join and one aggregation.
    rhs_cells = rhs.select("i", F.col("i").alias("j"), F.col("v").alias("goal"))
    terms = drop_zeros(matrix).join(rhs_cells, ["i", "j"], "left")

    off_diagonal_sum = F.sum(
        F.when(on_diagonal, 0.0).otherwise(F.col("v") * F.col("z"))
    )
    next_value = (F.zeroifnull(F.max("goal")) - off_diagonal_sum) / F.max(
        F.when(on_diagonal, F.col("v"))
    )

    with pinned(terms, "j") as by_column:

        def update_estimate(estimate: DataFrame) -> DataFrame:
            updated = by_column.join(estimate).groupBy("i").agg(next_value)
            return updated.toDF("j", "z").filter(F.isnotnull("z"))

        initial_estimate = by_column.rows.filter(on_diagonal).select(
            "j", F.lit(0.0).alias("z")
        )
        return iterate(initial_estimate, update_estimate, n_iterations).toDF("i", "v")
