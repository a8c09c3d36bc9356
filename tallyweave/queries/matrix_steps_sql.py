"""DuckDB reference SQL for the individual steps of the matrix addition jobs."""

from tallyweave.queries.inputs_sql import TEXT_CELLS
from tallyweave.queries.matrices_sql import STORED_TILES_ADD, text_grids_cte


def _tile_values_sql(cells_sql: str) -> str:
    return f"""
SELECT i // 100 AS block_row, j // 100 AS block_col, (i % 100 * 100 + j % 100)::INT AS pos, v
FROM ({cells_sql}) WHERE v <> 0"""


BLOCK_COORDINATES = f"""
WITH {TEXT_CELLS} SELECT * EXCLUDE (matrix_name, n_lines) FROM text_cells WHERE matrix_name = 'M'"""

READ_CELLS = f"SELECT i, j, v FROM ({BLOCK_COORDINATES})"

TO_BLOCKS = _tile_values_sql(READ_CELLS)

UNION_MATRICES = f"""
WITH {TEXT_CELLS}
SELECT i, j, v, matrix_name = 'M' AS is_left FROM text_cells WHERE matrix_name IN ('M', 'N')"""

MATRIX_ADD = f"SELECT i, j, sum(v) AS v FROM ({UNION_MATRICES}) GROUP BY i, j"

MATRIX_ADD_SHARED_TILES = f"""
SELECT i, j, sum(v) AS v FROM (
    FROM ({UNION_MATRICES})
    QUALIFY count(DISTINCT is_left) OVER (PARTITION BY i // 100, j // 100) = 2)
GROUP BY i, j"""

ADD_BLOCKS_OUTER = _tile_values_sql(MATRIX_ADD)

ADD_BLOCKS_INNER = _tile_values_sql(MATRIX_ADD_SHARED_TILES)

ADD_ARRAYS = (
    f"SELECT * EXCLUDE (found_in) FROM ({STORED_TILES_ADD}) WHERE found_in = 'both'"
)

FORMAT_BLOCK = f"""WITH {text_grids_cte("'M'")} SELECT * FROM grids"""

WRITE_BLOCKS = f"""
WITH {text_grids_cte("'N'")}
SELECT block_row, block_col, printf('((%d,%d),%s)', block_row, block_col, grid) AS record
FROM grids"""
