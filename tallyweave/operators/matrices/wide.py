"""Least squares and singular vectors of matrices with too many columns for a direct method.

Both solvers only multiply by the matrix or its transpose. Neither forms the Gram matrix, which
would lose the small singular values. All vectors stay distributed. The solvers run until they
converge to the accuracy that round-off allows, with no iteration limit.
"""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.matrices import tall
from tallyweave.plans.iteration import RollingCheckpoint
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import SpreadRows, pinned

_OVERSAMPLING = 3
_RESTART_BLOCKS = 3
_GRADIENT_TOLERANCE = 1e-13
_VECTOR_TOLERANCE = 1e-10
_ROUNDOFF_TOLERANCE = 1e-14


class _LinearOperator(NamedTuple):
    """Applies a matrix to ``(at, x)`` rows, where ``x`` is a scalar or a ``width``-length array."""

    by_column: SpreadRows
    by_row: SpreadRows

    def times(self, vectors: DataFrame, width: int | None = None) -> DataFrame:
        return _sum_products(self.by_column.join(vectors.toDF("j", "x")), "i", width)

    def transpose_times(
        self, vectors: DataFrame, width: int | None = None
    ) -> DataFrame:
        return _sum_products(self.by_row.join(vectors.toDF("i", "x")), "j", width)


def solve_least_squares(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the least-squares solution for ``(i, v)`` targets as ``(j, weight)`` rows.

    Uses LSQR (Paige and Saunders, 1982), right-preconditioned with :func:`_build_preconditioner`.
    Scalar names follow the paper. The matrix columns must be linearly independent. ``cells`` is
    scanned more than once.
    """
    x = F.col("x")
    step = F.col("step")
    solution = F.col("solution")
    norm = F.sqrt(F.zeroifnull(F.sum(x * x)))
    checkpoint_left = RollingCheckpoint()
    checkpoint_right = RollingCheckpoint()
    with _pin_matrix(cells) as matrix, _pin_matrix(
        _build_preconditioner(cells)
    ) as preconditioner:

        def apply_adjoint(left: DataFrame, left_norm: float) -> DataFrame:
            normalized = left.select("at", x / (left_norm or 1))
            return preconditioner.transpose_times(matrix.transpose_times(normalized))

        padded_targets = (
            targets.union(cells.select("i", F.lit(0.0))).groupBy("i").sum("v")
        )
        left = checkpoint_left(padded_targets.toDF("at", "x"), norm=norm)
        beta = phi_bar = left.metrics["norm"]
        initial_state = dict.fromkeys(["step", "solution"], F.lit(0.0))
        right = checkpoint_right(
            apply_adjoint(left.rows, beta).withColumns(initial_state), norm=norm
        )
        alpha = rho_bar = right.metrics["norm"]
        tolerance, step_coeff = _GRADIENT_TOLERANCE * alpha * beta, 0.0
        while phi_bar * abs(rho_bar) > tolerance:
            product = matrix.times(
                preconditioner.times(right.rows.select("at", x / alpha))
            )
            terms = product.union(left.rows.select("at", -alpha / beta * x))
            left = checkpoint_left(
                terms.groupBy("at").agg(F.sum(x).alias("x")), norm=norm
            )
            beta = left.metrics["norm"]
            rho = math.hypot(rho_bar, beta)
            cosine, sine = rho_bar / rho, beta / rho
            new_step = x / alpha - step_coeff * step
            updated = right.rows.join(
                apply_adjoint(left.rows, beta).toDF("at", "pulled"), "at"
            ).select(
                "at",
                (F.col("pulled") - beta / alpha * x).alias("x"),
                new_step.alias("step"),
                (solution + cosine * phi_bar / rho * new_step).alias("solution"),
            )
            right = checkpoint_right(updated, norm=norm)
            alpha = right.metrics["norm"]
            phi_bar, rho_bar, step_coeff = (
                sine * phi_bar,
                -cosine * alpha,
                sine * alpha / rho,
            )
        return materialize(
            preconditioner.times(right.rows.select("at", solution)).toDF("j", "weight")
        )


def singular_vectors(cells: DataFrame, k: int) -> DataFrame:
    """Compute the top ``k`` right singular vectors, up to sign, with a block Krylov method.

    Each iteration computes the Ritz vectors of the current basis, keeps the leading ones, and
    extends the basis with their residuals. This separates clustered singular values much faster
    than power iteration.
    """
    block_size = width = k + _OVERSAMPLING
    random_init = F.array(
        *(F.xxhash64(F.lit(n), "j") / 2.0**63 for n in range(block_size))
    )
    checkpoint_basis = RollingCheckpoint()
    checkpoint_products = RollingCheckpoint()
    basis = checkpoint_basis(
        cells.select("j").distinct().select("j", random_init).toDF("at", "x")
    ).rows
    values, min_error = np.empty(0), math.inf

    with _pin_matrix(cells) as matrix:
        while True:
            # The basis holds one Ritz vector per singular value, followed by the candidate vectors.
            r_factor, n_retained = _compute_padded_r_factor(basis, width), len(values)
            r_factor[:, n_retained:] /= values[:block_size] if n_retained else 1
            if n_retained:
                top_values = values[: min(k, tall.rank(values))]
                errors = np.linalg.norm(
                    r_factor[n_retained:, n_retained:][:, : len(top_values)], axis=0
                )
                is_roundoff = (
                    errors * top_values
                ).max() <= tall.RANK_TOLERANCE * top_values[0]
                if (
                    errors.max() <= _VECTOR_TOLERANCE
                    or is_roundoff
                    and errors.max() >= min_error
                ):
                    return _to_loadings(basis, top_values)
                min_error = min(min_error, errors.max())
            extension = _compute_extension_coefficients(r_factor, n_retained)
            extension[n_retained:] /= values[:block_size, None] if n_retained else 1
            basis, width = _combine_vectors(basis, extension), extension.shape[1]

            products = checkpoint_products(matrix.times(basis, width)).rows
            r_inverse = np.linalg.inv(_compute_padded_r_factor(basis, width))
            _, values, rotation = np.linalg.svd(
                _compute_padded_r_factor(products, width) @ r_inverse
            )
            values = values[values > _ROUNDOFF_TOLERANCE * values[0]][
                : _RESTART_BLOCKS * block_size
            ]
            if not len(values):
                return _to_loadings(basis, values)
            ritz_coeffs, n_new = r_inverse @ rotation[: len(values)].T, min(
                block_size, len(values)
            )
            left = _combine_vectors(
                products, ritz_coeffs[:, :block_size] / values[:block_size]
            )
            candidates = matrix.transpose_times(left, n_new).toDF("at", "new")
            joined = _combine_vectors(basis, ritz_coeffs).join(candidates, "at")
            basis = checkpoint_basis(
                joined.select("at", F.concat("x", "new").alias("x"))
            ).rows
            width = len(values) + n_new


@contextmanager
def _pin_matrix(cells: DataFrame) -> Iterator[_LinearOperator]:
    with pinned(cells, "j") as by_column, pinned(cells, "i") as by_row:
        yield _LinearOperator(by_column, by_row)


def _sum_products(terms: DataFrame, key: str, width: int | None) -> DataFrame:
    v, x = F.col("v"), F.col("x")
    total = (
        F.sum(v * x)
        if width is None
        else F.array(*(F.sum(v * x[n]) for n in range(width)))
    )
    return terms.groupBy(key).agg(total).toDF("at", "x")


def _build_preconditioner(cells: DataFrame) -> DataFrame:
    """Build a matrix that orthonormalises the largest-norm columns and normalises the rest.

    Up to ``tall.MAX_COLUMNS`` columns, the direct method's limit, are orthonormalised, so their
    scales and correlations no longer slow convergence.
    """
    norm = F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length")
    column_norms = materialize(cells.groupBy("j").agg(norm))
    top_columns = column_norms.orderBy(F.desc("length"), "j").take(tall.MAX_COLUMNS)
    top_indices = np.array([column.j for column in top_columns], np.int64)
    remaining_columns = column_norms.filter(
        ~F.array_contains(F.lit(top_indices), F.col("j"))
    )
    r_inverse = np.linalg.inv(
        tall.compute_r_factor_of_columns(cells, top_indices.tolist())
    )
    i, j = np.triu_indices(len(top_indices))
    dense_block = pa.table(
        {"i": top_indices[i], "j": top_indices[j], "v": r_inverse[i, j]}
    )
    diagonal = remaining_columns.select("j", "j", 1 / F.col("length"))
    return cells.sparkSession.createDataFrame(dense_block).union(diagonal)


def _compute_padded_r_factor(vectors: DataFrame, width: int) -> np.ndarray:
    r_factor = tall.compute_r_factor(
        vectors.select(F.col("x").alias("row_values")), width
    )
    return np.pad(r_factor, [(0, width - len(r_factor)), (0, 0)])


def _compute_extension_coefficients(
    r_factor: np.ndarray, n_retained: int
) -> np.ndarray:
    """Return coefficients that extend the first ``n_retained`` vectors with new directions.

    The other vectors are orthonormalised against them, dropping numerically dependent directions.
    """
    _, singular_values, vt = np.linalg.svd(r_factor[n_retained:, n_retained:])
    full_norms = np.linalg.norm(r_factor[:, n_retained:] @ vt.T, axis=0)
    is_independent = singular_values > 10 * _ROUNDOFF_TOLERANCE * full_norms.clip(min=1)
    coeffs = vt[is_independent].T / singular_values[is_independent]
    projections = np.linalg.solve(
        r_factor[:n_retained, :n_retained], r_factor[:n_retained, n_retained:] @ coeffs
    )
    return np.hstack(
        [np.eye(len(r_factor), n_retained), np.vstack([-projections, coeffs])]
    )


def _combine_vectors(vectors: DataFrame, coeffs: np.ndarray) -> DataFrame:
    """Right-multiply the distributed vectors by a small coefficient matrix."""

    def weighted_sum(weights: Column) -> Column:
        terms = F.zip_with("x", weights, lambda value, weight: value * weight)
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    columns = F.from_json(F.lit(json.dumps(coeffs.T.tolist())), "array<array<double>>")
    return vectors.select("at", F.transform(columns, weighted_sum).alias("x"))


def _to_loadings(basis: DataFrame, singular_values: np.ndarray) -> DataFrame:
    return basis.select("*", F.posexplode(F.lit(singular_values))).select(
        (F.col("pos") + 1).alias("component"),
        F.col("at").alias("j"),
        F.col("col").alias("singular_value"),
        F.col("x")[F.col("pos")].alias("loading"),
    )
