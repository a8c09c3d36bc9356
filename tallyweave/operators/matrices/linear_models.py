"""Ridge regression and truncated SVD of a feature matrix.

Matrices with few columns use a direct, single-pass solver. Wider matrices use an iterative solver
that converges to the same result.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.matrices import tall, wide
from tallyweave.plans.frames import create_local_dataframe
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join

INTERCEPT_INDEX = -1

# Loadings whose magnitudes match to this many decimal places are treated as tied.
_TIE_DECIMALS = 7


def fit_ridge_regression(
    features: DataFrame, labels: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression to ``(i, v)`` labels and return ``(j, weight)`` rows.

    Unlabeled rows are ignored and features are not scaled. The intercept is returned as ``j = -1``
    and is not penalized.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, not {penalty}")
    features = materialize(features)
    columns = tall.collect_columns_if_narrow(features)
    if columns is None and not labels.isEmpty():
        return _fit_wide_ridge(features, materialize(labels), penalty)
    weights = tall.fit_ridge_weights(features, columns or [], labels, penalty)
    rows = zip([INTERCEPT_INDEX, *(columns or [])], weights)
    return create_local_dataframe(features.sparkSession, rows, "j long, weight double")


def compute_truncated_svd(features: DataFrame, k: int = 3) -> DataFrame:
    """Compute the top ``k`` singular values and right singular vectors, fewer if the rank is lower.

    Returns ``(component, j, singular_value, loading)``. Each vector's sign is chosen so that its
    largest-magnitude entry is positive, with ties broken by lowest ``j``. ``features`` is scanned
    more than once.
    """
    columns = tall.collect_columns_if_narrow(features)
    if columns is None:
        vectors = wide.singular_vectors(features, k)
    else:
        vectors = tall.compute_singular_vectors(features, columns, k)
    dominant_loading = F.min_by(
        "loading", F.struct(-F.round(F.abs("loading"), _TIE_DECIMALS), "j")
    )
    signs = vectors.groupBy("component").agg(F.signum(dominant_loading).alias("sign"))
    with_signs = vectors.join(F.broadcast(signs), "component")
    return with_signs.withColumn("loading", F.col("loading") * F.col("sign")).drop(
        "sign"
    )


def project(features: DataFrame, components: DataFrame) -> DataFrame:
    """Project each row onto the components, returning cells with ``j = component - 1``."""
    terms = lookup_join(features, components, "j").select(
        "i",
        (F.col("component") - 1).cast("long").alias("j"),
        (F.col("v") * F.col("loading")).alias("v"),
    )
    return terms.groupBy("i", "j").agg(F.sum("v").alias("v"))


def _fit_wide_ridge(
    features: DataFrame, labels: DataFrame, penalty: float
) -> DataFrame:
    intercept = labels.select(
        "i", F.lit(INTERCEPT_INDEX).alias("j"), F.lit(1.0).alias("v")
    )
    # Add one L2 penalty row per column, with a negative index to avoid colliding with observations.
    penalty_rows = features.select(
        F.bitwise_not("j"), "j", F.lit(math.sqrt(penalty))
    ).distinct()
    labeled = lookup_join(features, labels, "i", how="left_semi").select("i", "j", "v")
    return wide.solve_least_squares(
        materialize(labeled.union(intercept).union(penalty_rows)), labels
    )
