"""Column expressions for dense tiles, stored as flat row-major arrays of doubles."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TILE_KEY = ["block_row", "block_col"]


@dataclass(frozen=True)
class TileShape:
    """The number of rows and columns in every tile of a block matrix."""

    rows: int
    cols: int

    def __post_init__(self) -> None:
        if self.rows < 1 or self.cols < 1:
            raise ValueError(
                f"a tile needs at least one row and one column, not {self}"
            )

    @property
    def size(self) -> int:
        return self.rows * self.cols


DEFAULT_TILE_SHAPE = TileShape(100, 100)


def is_complete_tile(values: Column, shape: TileShape = DEFAULT_TILE_SHAPE) -> Column:
    """Return whether the array has exactly ``shape.size`` values, all non-null and finite."""
    # array_contains returns null rather than false if the array has a null element but no NaN.
    is_complete = (
        (F.array_size(values) == shape.size)
        & ~F.array_contains(values, math.nan)
        & (F.array_min(values) > -math.inf)
        & (F.array_max(values) < math.inf)
    )
    return F.coalesce(is_complete, F.lit(False))


def densify(
    entries: Column, size: int, fill: float | None = 0.0, field: str = "v"
) -> Column:
    """Expand sparse entries into a dense array of ``field`` values with length ``size``.

    ``entries`` must be structs sorted by unique ``pos``. Each value is left-padded with ``fill`` to
    cover the gap since the previous entry. This takes a single pass, whereas a map lookup per
    position would be quadratic. ``entries`` is evaluated once per value, so it should be a plain
    column reference.
    """
    fill_value = F.lit(fill)

    def pad_entry(entry: Column, index: Column) -> Column:
        prev_pos = F.coalesce(F.get(entries, index - 1)["pos"], F.lit(-1))
        return F.concat(
            F.array_repeat(fill_value, entry["pos"] - prev_pos - 1),
            F.array(entry[field]),
        )

    trailing_padding = F.array_repeat(
        fill_value, size - 1 - F.element_at(entries, -1)["pos"]
    )
    dense_values = F.concat(
        F.flatten(F.transform(entries, pad_entry)), trailing_padding
    )
    return F.when(F.array_size(entries) == size, entries[field]).otherwise(dense_values)


def add_arrays(left: Column, right: Column) -> Column:
    """Return the element-wise sum of two tiles, or null if either is null."""
    return F.zip_with(left, right, lambda x, y: x + y)


def transpose_array(values: Column, shape: TileShape = DEFAULT_TILE_SHAPE) -> Column:
    """Transpose a tile of the given shape, returning the result in row-major order."""

    def get_column(tile: Column, col: Column) -> Column:
        return F.transform(
            _index_range(shape.rows), lambda row: tile[row * shape.cols + col]
        )

    return F.flatten(_tabulate_array(values, shape.cols, get_column))


def format_block(values: Column, shape: TileShape = DEFAULT_TILE_SHAPE) -> Column:
    """Format a tile as a text grid with a leading newline and one line per row.

    Each value is prefixed with a tab and rounded to three decimal places, ties away from zero.
    """

    def format_cell(value: Column) -> Column:
        # Most tile values are zero, so skip the formatter for them. This also keeps -0.0 unsigned.
        return F.when(value == 0, "\t0.000").otherwise(F.format_string("\t%.3f", value))

    def format_row(tile: Column, row: Column) -> Column:
        # Avoid slice: inside a lambda it would copy the whole tile for every row.
        cells = F.transform(
            _index_range(shape.cols),
            lambda col: format_cell(tile[row * shape.cols + col]),
        )
        return F.concat_ws("", cells, F.lit("\n"))

    return F.concat_ws("", F.lit("\n"), _tabulate_array(values, shape.rows, format_row))


def _tabulate_array(
    values: Column, count: int, element_fn: Callable[[Column, Column], Column]
) -> Column:
    """Build an array of ``element_fn(values, i)`` for each ``i`` in ``range(count)``.

    The outer lambda binds ``values`` to a variable. Without it, the optimizer would inline the
    tile expression into the loop and re-evaluate it for every index.
    """
    return F.transform(
        F.array(values),
        lambda tile: F.transform(_index_range(count), lambda i: element_fn(tile, i)),
    )[0]


def _index_range(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))
