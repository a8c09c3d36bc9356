"""Tests for matrix operators against dense NumPy references."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tallyweave.functions.tiles import TileShape
from tallyweave.operators import kernels
from tallyweave.operators.matrices import (
    cells,
    linear_models,
    products,
    solvers,
    tall,
    tiles,
)
from tallyweave.operators.matrices.correlation import compute_column_correlations
from tallyweave.session import overriding
from tests.helpers import collect_as_dict, get_physical_plan, rows, table

CELL_SCHEMA = "i long, j long, v double"


def make_sparse_matrix(shape, seed, density=0.3):
    """Generate a random sparse matrix with a dense first row and column.

    Values are multiples of 1/8 so that floating-point sums are exact.
    """
    rng = np.random.default_rng(seed)
    mask = rng.random(shape) < density
    mask[0, :] = mask[:, 0] = True
    return rng.choice([*range(-20, 0), *range(1, 21)], shape) * mask / 8


def to_cells_df(spark, matrix):
    return table(
        spark, CELL_SCHEMA, [(i, j, matrix[i, j]) for i, j in np.argwhere(matrix)]
    )


def to_dense_matrix(df, shape):
    matrix = np.zeros(shape)
    for i, j, v in rows(df):
        matrix[i, j] += v
    return matrix


def test_deduplicate_cells_keeps_one_value_instead_of_summing(spark):
    duplicates = table(
        spark, f"{CELL_SCHEMA}, n long", [(0, 0, 5.0, 1), (0, 0, 2.0, 2)]
    )
    assert rows(cells.deduplicate_cells(duplicates, order_by="n")) == [(0, 0, 2)]
    assert rows(cells.deduplicate_cells(duplicates)) == [(0, 0, 5)]


@pytest.mark.parametrize(("order_by", "winner"), [("n", 1), ("v", 2)])
def test_tiling_and_addition_deduplicate_cells(spark, order_by, winner):
    duplicates = table(
        spark,
        f"{CELL_SCHEMA}, n long",
        [(0, 0, 2.0, 1), (0, 0, 1.0, 2), (1, 1, 7.0, 3)],
    )
    assert rows(tiles.to_blocks(duplicates, TileShape(2, 2), order_by)) == [
        (0, 0, [winner, 0, 0, 7])
    ]
    doubled = cells.matrix_add(duplicates, duplicates, order_by=order_by)
    assert rows(doubled) == [(0, 0, 2 * winner), (1, 1, 14)]
    with pytest.raises(PySparkException, match=r"cell \(0, -1\) has a negative index"):
        cells.matrix_add(duplicates, table(spark, CELL_SCHEMA, [(0, -1, 1.0)])).count()


def test_tile_boundaries_and_negative_indices(spark):
    blocks = tiles.to_blocks(
        table(spark, CELL_SCHEMA, [(99, 99, 1.0), (100, 100, 2.0)])
    )
    assert rows(cells.drop_zeros(tiles.tile_entries(blocks))) == [
        (0, 0, 9999, 1),
        (1, 1, 0, 2),
    ]
    with pytest.raises(PySparkException, match="negative index"):
        tiles.to_blocks(table(spark, CELL_SCHEMA, [(-1, 0, 1.0)])).collect()


@pytest.mark.parametrize("how", ["outer", "inner"])
def test_cell_addition_matches_tile_addition(spark, how):
    shape = TileShape(2, 3)
    a, b = (
        to_cells_df(spark, make_sparse_matrix((11, 13), seed, density=0.1))
        for seed in (1, 2)
    )
    cell_sum = tiles.to_blocks(cells.matrix_add(a, b, how, shape), shape)
    tile_sum = tiles.add_blocks(
        tiles.to_blocks(b, shape), tiles.to_blocks(a, shape), how
    )
    assert rows(cell_sum) == rows(tile_sum.drop("in_left", "in_right"))
    assert "Broadcast" not in get_physical_plan(tile_sum)


def test_transpose_with_non_square_tiles(spark):
    matrix = make_sparse_matrix((7, 10), 3)
    shape = TileShape(2, 3)
    transposed = tiles.transpose_blocks(
        tiles.to_blocks(to_cells_df(spark, matrix), shape), shape
    )
    assert np.array_equal(
        to_dense_matrix(tiles.to_cells(transposed, TileShape(3, 2)), (10, 7)), matrix.T
    )


def test_products_with_skewed_row_and_column(crowded):
    a = make_sparse_matrix((20, 15), 4)
    b = make_sparse_matrix((15, 18), 5)
    left = to_cells_df(crowded, a)
    right = to_cells_df(crowded, b)
    assert np.array_equal(
        to_dense_matrix(products.multiply(left, right), (20, 18)), a @ b
    )

    vector = products.multiply_vector(left, cells.get_column_vector(right, 1))
    assert collect_as_dict(vector) == dict(enumerate(a @ b[:, 1]))

    shapes = TileShape(2, 4), TileShape(4, 3)
    blocks = products.multiply_blocks(
        *map(tiles.to_blocks, (left, right), shapes), *shapes
    )
    assert np.array_equal(
        to_dense_matrix(tiles.to_cells(blocks, TileShape(2, 3)), (20, 18)), a @ b
    )


@pytest.mark.parametrize("cells_per_strip", [4, 100])
def test_gram_matrix_with_and_without_row_splitting(crowded, cells_per_strip):
    matrix = make_sparse_matrix((25, 30), 6)
    result = products.compute_gram_matrix(to_cells_df(crowded, matrix), cells_per_strip)
    assert np.array_equal(to_dense_matrix(result, (30, 30)), np.triu(matrix.T @ matrix))


def test_sum_outer_products_with_chunks_too_small_for_dense_accumulation(monkeypatch):
    monkeypatch.setattr(kernels, "PIECE", 64)
    matrix = make_sparse_matrix((25, 30), 7)
    sparse_rows = [
        [{"j": j, "v": row[j]} for j in np.flatnonzero(row)] for row in matrix
    ]
    total = np.zeros((30, 30))
    pairs = pa.table({"left": sparse_rows, "right": sparse_rows})
    for batch in kernels.sum_outer_products(pairs.to_batches(3)):
        np.add.at(
            total,
            (batch["j1"].to_numpy(), batch["j2"].to_numpy()),
            batch["v"].to_numpy(),
        )
    assert np.array_equal(total, np.triu(matrix.T @ matrix))


def test_sum_tiles_accumulates_across_batches():
    keys = [n // 3 for n in range(600)]
    partial_tiles = pa.table(
        {"block_row": keys, "block_col": keys, "tile_values": [[1.0, 2.0]] * 600}
    )
    sums = pa.Table.from_batches(kernels.sum_tiles(partial_tiles.to_batches(7)))
    assert sums["block_row"].to_pylist() == list(range(200))
    assert sums["tile_values"].to_pylist() == [[3, 6]] * 200


def test_power_iteration_converges_to_zero_for_nilpotent_matrix(spark):
    matrix = table(spark, CELL_SCHEMA, [(0, 1, -4.0), (1, 2, 2.0)])
    assert rows(solvers.power_iteration(matrix, rounds=1)) == [
        (0, -1, 4),
        (1, 0.5, 4),
        (2, 0, 4),
    ]
    assert rows(solvers.power_iteration(matrix, rounds=4)) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
    ]


def test_jacobi_skips_rows_with_missing_diagonal(crowded):
    matrix = make_sparse_matrix((12, 12), 8) + 200 * np.eye(12)
    rhs = make_sparse_matrix((12, 1), 9)
    matrix[5, 5] = rhs[7] = 0
    vector = cells.get_column_vector(to_cells_df(crowded, rhs))
    result = solvers.jacobi_solve(to_cells_df(crowded, matrix), vector)
    unknowns = [i for i in range(12) if i != 5]
    expected = np.linalg.solve(matrix[np.ix_(unknowns, unknowns)], rhs[unknowns, 0])
    assert collect_as_dict(result) == pytest.approx(dict(zip(unknowns, expected)))


def test_correlations_of_sparse_constant_and_large_offset_columns(spark):
    matrix = make_sparse_matrix((30, 5), 10)
    matrix[:, 3], matrix[:, 4] = 0.1, 1e9 + matrix[:, 0] / 3
    covariance = np.cov(matrix.T)
    result = rows(compute_column_correlations(to_cells_df(spark, matrix)))
    assert len(result) == 15
    for a, b, dot, cov, correlation in result:
        assert dot == pytest.approx(matrix[:, a] @ matrix[:, b])
        assert cov == pytest.approx(covariance[a, b], abs=1e-9)
        expected = (
            None if 3 in (a, b) else np.corrcoef(matrix[:, a], matrix[:, b])[0, 1]
        )
        assert correlation == pytest.approx(expected)


def test_covariance_is_null_for_single_observation(spark):
    result = compute_column_correlations(table(spark, CELL_SCHEMA, [(4, 2, 3.0)]))
    assert rows(result) == [(2, 2, 9, None, None)]


@pytest.fixture(params=["direct", "iterative"])
def either_method(request, monkeypatch):
    if request.param == "iterative":
        monkeypatch.setattr(tall, "MAX_COLUMNS", 0)


def test_ridge_regression_matches_normal_equations(spark, either_method):
    features = make_sparse_matrix((60, 5), 11)
    labels = make_sparse_matrix((60, 1), 12)
    features[:50, 4] = features[3] = labels[50:] = 0
    features[55, 4] = 1
    design = np.column_stack([np.ones(50), features[:50]])
    expected = np.linalg.solve(
        design.T @ design + np.diag([0, 1, 1, 1, 1, 1]), design.T @ labels[:50]
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.enabled": "false",
    }
    with overriding(spark, shuffle_conf):
        vector = cells.get_column_vector(to_cells_df(spark, labels))
        result = linear_models.fit_ridge_regression(
            to_cells_df(spark, features), vector
        )
    assert collect_as_dict(result) == pytest.approx(dict(enumerate(expected[:, 0], -1)))


def test_truncated_svd_matches_numpy(spark, either_method):
    matrix = make_sparse_matrix((40, 8), 13) / np.arange(1, 9)
    features = to_cells_df(spark, matrix)
    components = linear_models.compute_truncated_svd(features)
    result = np.array(rows(components)).reshape(3, 8, 4)
    _, values, vectors = np.linalg.svd(matrix)
    vectors = np.array([v * np.sign(v[np.abs(v).argmax()]) for v in vectors[:3]])
    assert result[:, 0, 2] == pytest.approx(values[:3])
    assert result[:, :, 3] == pytest.approx(vectors)
    projections = linear_models.project(features, components)
    assert to_dense_matrix(projections, (40, 3)) == pytest.approx(matrix @ vectors.T)


def test_rank_one_svd_returns_one_component_with_first_max_loading_positive(
    spark, either_method
):
    result = linear_models.compute_truncated_svd(
        to_cells_df(spark, np.outer([1, 2, 2], [-2.0, 1, 2]))
    )
    assert rows(result, "component") == [(1,)] * 3
    assert collect_as_dict(result, "j", "loading") == pytest.approx(
        {0: 2 / 3, 1: -1 / 3, 2: -2 / 3}
    )
    assert linear_models.compute_truncated_svd(
        table(spark, CELL_SCHEMA, [(0, 0, 0.0)])
    ).isEmpty()


def make_matrix_with_singular_values(values, n_rows, n_cols):
    """Return a matrix with the given singular values, along with its right singular vectors."""
    rng = np.random.default_rng(0)
    left, right = (
        np.linalg.qr(rng.normal(size=(n, len(values))))[0] for n in (n_rows, n_cols)
    )
    return left * values @ right.T, right.T


@pytest.mark.parametrize(
    ("values", "n_cols"),
    [
        *(([1e8, 5, 2], n_cols) for n_cols in (12, 1024, 1025)),
        ([1 - n / 10_000 for n in range(12)], 1025),
    ],
)
def test_svd_handles_ill_conditioned_and_clustered_spectra_across_widths(
    spark, values, n_cols
):
    matrix, vectors = make_matrix_with_singular_values(values, 14, n_cols)
    result = np.array(
        rows(linear_models.compute_truncated_svd(to_cells_df(spark, matrix)))
    )
    assert result[::n_cols, 2] == pytest.approx(values[:3])
    assert np.abs(result[:, 3]) == pytest.approx(np.abs(vectors[:3]).ravel(), abs=1e-7)


def test_ridge_regression_on_wide_matrix_with_badly_scaled_collinear_columns(spark):
    features = make_sparse_matrix((40, 1026), 14) * np.logspace(-5, 5, 1026)
    labels = make_sparse_matrix((40, 1), 15)
    system = np.vstack([np.column_stack([np.ones(40), features]), np.eye(1027)[1:]])
    expected = np.linalg.lstsq(system, np.append(labels, np.zeros(1026)))[0]
    vector = cells.get_column_vector(to_cells_df(spark, labels))
    result = linear_models.fit_ridge_regression(to_cells_df(spark, features), vector)
    assert collect_as_dict(result) == pytest.approx(
        dict(enumerate(expected, -1)), rel=1e-6, abs=1e-11
    )
