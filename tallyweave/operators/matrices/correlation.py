"""Pairwise covariance and Pearson correlation of matrix columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.matrices.products import compute_gram_matrix
from tallyweave.plans.ordering import add_row_numbers
from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizing import compute_task_count
from tallyweave.plans.skew import lookup_join


def compute_column_correlations(cells: DataFrame) -> DataFrame:
    """Compute the ``dot`` product, sample ``covariance`` and ``correlation`` of column pairs.

    Returns one row per pair ``j1 <= j2``. Each matrix row with at least one cell is an observation,
    and its missing cells count as 0. The correlation is null if either column is constant.
    """
    cells = materialize(cells)
    n_rows, n_columns = cells.agg(F.count_distinct("i"), F.count_distinct("j")).first()

    # Computing variance from sums of squares suffers catastrophic cancellation for values far
    # from 0, so shift each column until its range includes 0. A column with missing cells already
    # includes 0, so it stays sparse.
    nearest_to_zero = F.least(F.greatest(F.min("v"), F.lit(0.0)), F.max("v"))
    shift = F.when(F.count("*") == n_rows, nearest_to_zero).otherwise(0.0)
    shifts = materialize(cells.groupBy("j").agg(shift.alias("shift")))
    shifted = lookup_join(cells, shifts, "j").withColumn(
        "v", F.col("v") - F.col("shift")
    )

    moments = F.struct(
        F.first("shift").alias("shift"),
        F.sum("v").alias("total"),
        F.sum(F.col("v") * F.col("v")).alias("squares"),
    )
    column_stats = add_row_numbers(
        shifted.groupBy("j").agg(moments.alias("moments")), ["j"], "index"
    )
    pairs = _build_column_pairs(column_stats, n_columns).join(
        compute_gram_matrix(shifted), ["j1", "j2"], "left"
    )

    def center_product(product: Column, x: Column, y: Column) -> Column:
        return product - x["total"] * y["total"] / n_rows

    a = F.col("a")
    b = F.col("b")
    product = F.zeroifnull("v")
    shift_correction = (
        a["shift"] * b["total"]
        + b["shift"] * a["total"]
        + a["shift"] * b["shift"] * n_rows
    )
    norms = F.sqrt(center_product(a["squares"], a, a)) * F.sqrt(
        center_product(b["squares"], b, b)
    )
    correlation = F.when(F.col("j1") == F.col("j2"), 1.0).otherwise(
        center_product(product, a, b) / norms
    )
    return pairs.select(
        "j1",
        "j2",
        (product + shift_correction).alias("dot"),
        F.try_divide(center_product(product, a, b), F.lit(n_rows - 1)).alias(
            "covariance"
        ),
        F.when(norms > 0, correlation).alias("correlation"),
    )


def _build_column_pairs(column_stats: DataFrame, n_columns: int) -> DataFrame:
    """Return one row per column pair ``j1 <= j2``, with their moments as ``a`` and ``b``."""
    n_partitions = compute_task_count(column_stats.sparkSession, n_columns**2 / 2)
    right_index = F.explode(F.sequence("index", F.lit(n_columns - 1).cast("long")))
    pairs = (
        column_stats.repartition(n_partitions, "j")
        .select("j", "moments", right_index)
        .toDF("j1", "a", "index")
    )
    return pairs.join(column_stats.toDF("j2", "b", "index"), "index")
