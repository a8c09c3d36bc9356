"""DuckDB reference SQL giving the exact expected results of the matrix queries."""

from tallyweave.queries.inputs_sql import CELLS, TEXT_CELLS, TILES, converged_labels_cte


def text_grids_cte(matrix_names: str, min_matrices: int = 1) -> str:
    """Build the ``grids`` CTE, which sums the named text matrices and formats each tile as text."""
    return f"""
{TEXT_CELLS},
chosen AS (SELECT * FROM text_cells WHERE matrix_name IN ({matrix_names})),
tile_keys AS (
    SELECT block_row, block_col FROM chosen
    GROUP BY ALL HAVING count(DISTINCT matrix_name) >= {min_matrices}),
sums AS (SELECT block_row, block_col, row_offset, col_offset, sum(v) AS v FROM chosen GROUP BY ALL),
grid_rows AS (
    SELECT block_row, block_col, row_offset,
           string_agg(chr(9) || coalesce(v, 0)::DECIMAL(30, 3), '' ORDER BY col_offset) AS line
    FROM (FROM tile_keys, range(100) r(row_offset), range(100) c(col_offset))
    LEFT JOIN sums USING (block_row, block_col, row_offset, col_offset) GROUP BY ALL),
grids AS (
    SELECT block_row, block_col,
           chr(10) || string_agg(line || chr(10), '' ORDER BY row_offset) AS grid
    FROM grid_rows GROUP BY block_row, block_col)"""


MATRIX_ADD_OUTER = f"""
WITH {text_grids_cte("'M', 'N'")}
SELECT block_row, block_col, block_row || chr(9) || block_col || chr(9) || grid AS record
FROM grids"""

MATRIX_ADD_INNER = f"""
WITH {text_grids_cte("'M', 'N'", min_matrices=2)}
SELECT block_row, block_col, printf('((%d,%d),%s)', block_row, block_col, grid) AS record
FROM grids"""

MATRIX_TEXT_INGEST = f"WITH {TEXT_CELLS} SELECT * FROM text_cells"

MATRIX_TILE_COMPARISON = f"""
WITH {TEXT_CELLS},
aligned AS (
    SELECT block_row, block_col,
           max(v) FILTER (matrix_name = 'M') AS m, max(v) FILTER (matrix_name = 'N') AS n
    FROM text_cells WHERE matrix_name IN ('M', 'N') GROUP BY block_row, block_col, i, j)
SELECT block_row, block_col, count(m) AS m_cells, count(n) AS n_cells,
       count(m + n) AS shared_cells, max(abs(coalesce(m, 0) - coalesce(n, 0))) AS max_gap,
       m_cells = 0 OR n_cells = 0 AS lost_by_inner
FROM aligned GROUP BY block_row, block_col"""

MATRIX_PROFILE = f"""
WITH {CELLS}
SELECT matrix_name, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, count(*) AS n_cells,
       count(*) FILTER (v <> 0) AS n_nonzero, count(DISTINCT (i // 100, j // 100)) AS n_tiles,
       min(v) AS min_v, max(v) AS max_v, sqrt(sum(v * v)) AS frobenius
FROM cells GROUP BY matrix_name"""

MATRIX_INDEPENDENT_BLOCKS = f"""
WITH RECURSIVE {CELLS},
filled AS (SELECT * FROM b WHERE v <> 0),
share_a_column AS (SELECT DISTINCT p.i AS src, q.i AS dst FROM filled p JOIN filled q USING (j)),
{converged_labels_cte("blocks", "SELECT DISTINCT i, i FROM filled", "share_a_column")}
SELECT label AS first_row, count(DISTINCT i) AS n_rows, count(DISTINCT j) AS n_cols,
       count(*) AS n_cells
FROM filled JOIN blocks ON vertex_id = i GROUP BY label"""

STREAM_MATRIX_SUM = f"""
WITH {CELLS}
SELECT i, j, sum(v) AS v, max(write_id) AS last_write_id
FROM cells WHERE matrix_name IN ('A', 'B') GROUP BY i, j"""

SPARSE_MATRIX_ADD = f"SELECT i, j, v FROM ({STREAM_MATRIX_SUM})"

SPARSE_MATRIX_MULTIPLY = f"""
WITH {CELLS}
SELECT a.i, b.j, sum(a.v * b.v) AS v
FROM a JOIN b ON a.j = b.i WHERE a.v <> 0 AND b.v <> 0 GROUP BY a.i, b.j"""

MATRIX_VECTOR_PRODUCT = f"""
WITH {CELLS}
SELECT a.i, sum(a.v * coalesce(x.v, 0)) AS v FROM a LEFT JOIN x ON x.i = a.j GROUP BY a.i"""

MATRIX_ROW_NORMALIZE = f"""
WITH {CELLS} SELECT i, j, v / sum(abs(v)) OVER (PARTITION BY i) AS v FROM a WHERE v <> 0"""

MATRIX_SORTED_EXPORT = f"""
WITH {CELLS}
SELECT i, j, v, row_number() OVER (ORDER BY i, j) - 1 AS entry_no,
       rank() OVER (ORDER BY i) - 1 AS row_start
FROM a WHERE v <> 0"""

_POWER_STEPS = ",".join(f"""
w_{n + 1} AS MATERIALIZED (
    SELECT d.i, coalesce(sum(a.v * z.v), 0) AS v
    FROM indices d LEFT JOIN a ON a.i = d.i LEFT JOIN z_{n} z ON z.i = a.j GROUP BY d.i),
z_{n + 1} AS MATERIALIZED (
    SELECT i, coalesce(v / nullif(max(abs(v)) OVER (), 0), 0) AS v, max(abs(v)) OVER () AS growth
    FROM w_{n + 1})""" for n in range(10))

POWER_ITERATION = f"""
WITH {CELLS},
indices AS (SELECT i FROM a UNION SELECT j FROM a),
z_0 AS (SELECT i, 1::DOUBLE AS v FROM indices), {_POWER_STEPS}
SELECT * FROM z_10"""

_JACOBI_SWEEPS = ",".join(f"""
z_{n + 1} AS MATERIALIZED (
    SELECT d.i, (d.goal - coalesce(sum(b.v * z.v), 0)) / d.v AS v
    FROM diagonal d LEFT JOIN b ON b.i = d.i AND b.j <> b.i LEFT JOIN z_{n} z ON z.i = b.j
    GROUP BY d.i, d.goal, d.v)""" for n in range(10))

JACOBI_SOLVE = f"""
WITH {CELLS},
diagonal AS (
    SELECT b.i, b.v, coalesce(x.v, 0) AS goal
    FROM b LEFT JOIN x ON x.i = b.i WHERE b.i = b.j AND b.v <> 0),
z_0 AS (SELECT i, 0::DOUBLE AS v FROM diagonal), {_JACOBI_SWEEPS}
SELECT * FROM z_10"""

WEIGHTED_SHORTEST_PATHS = f"""
WITH RECURSIVE {CELLS},
roads AS (SELECT * FROM a WHERE v > 0 AND i <> j),
routes(vertex_id, distance) USING KEY (vertex_id) AS (
    (SELECT i, 0::DOUBLE FROM roads GROUP BY i ORDER BY count(*) DESC, i LIMIT 1)
    UNION ALL
    SELECT j, min(news.distance + v)
    FROM routes news JOIN roads ON i = news.vertex_id
    LEFT JOIN recurring.routes held ON held.vertex_id = j
    WHERE held.distance IS NULL OR news.distance + v < held.distance GROUP BY j)
SELECT * FROM routes"""

COLUMN_CORRELATIONS = f"""
WITH {CELLS},
dense AS (
    SELECT i, j, coalesce(v, 0) AS v
    FROM (FROM (SELECT DISTINCT i FROM f), (SELECT DISTINCT j FROM f)) LEFT JOIN f USING (i, j))
SELECT p.j AS j1, q.j AS j2, sum(p.v * q.v) AS dot, covar_samp(p.v, q.v) AS covariance,
       CASE WHEN min(p.v) < max(p.v) AND min(q.v) < max(q.v) THEN corr(p.v, q.v) END AS correlation
FROM dense p JOIN dense q ON p.i = q.i AND p.j <= q.j GROUP BY p.j, q.j"""

MATRIX_TO_TILES = f"""
WITH {CELLS},
placed AS (SELECT i // 50 AS block_row, j // 8 AS block_col, i % 50 * 8 + j % 8 AS pos, v FROM f)
SELECT block_row, block_col, pos::INT AS pos, coalesce(v, 0) AS v
FROM (FROM (SELECT DISTINCT block_row, block_col FROM placed), range(400) p(pos))
LEFT JOIN placed USING (block_row, block_col, pos)"""

TILES_TO_CELLS = f"""
WITH {TILES}
SELECT matrix_name, 100 * block_row + pos // 100 AS i, 100 * block_col + pos % 100 AS j, v
FROM tile_entries WHERE v <> 0"""

STORED_TILES_ADD = f"""
WITH {TILES}
SELECT block_row, block_col, pos, sum(v) AS v,
       CASE WHEN count(*) = 2 THEN 'both' ELSE min(matrix_name) END AS found_in
FROM tile_entries WHERE matrix_name IN ('P', 'Q')
GROUP BY block_row, block_col, pos HAVING sum(v) <> 0"""

STORED_TILES_TRANSPOSE = f"""
WITH {TILES}
SELECT t.block_col AS block_row, t.block_row AS block_col, pos % 100 * 100 + pos // 100 AS pos, v
FROM tile_entries t WHERE matrix_name = 'P' AND v <> 0"""

STORED_TILES_MULTIPLY = f"""
WITH {TILES},
sparse AS (SELECT *, pos // 100 AS r, pos % 100 AS c FROM tile_entries WHERE v <> 0)
SELECT p.block_row, q.block_col, p.r * 100 + q.c AS pos, sum(p.v * q.v) AS v
FROM sparse p JOIN sparse q ON p.block_col = q.block_row AND p.c = q.r
WHERE p.matrix_name = 'P' AND q.matrix_name = 'Q'
GROUP BY p.block_row, q.block_col, p.r, q.c HAVING sum(p.v * q.v) <> 0"""

TILE_STORE_UPSERT = f"""
WITH {CELLS}, {TILES},
written AS (
    SELECT i // 100 AS block_row, j // 100 AS block_col, (i % 100 * 100 + j % 100)::INT AS pos, v
    FROM cells WHERE matrix_name = 'P')
SELECT block_row, block_col, pos, coalesce(w.v, t.v) AS v
FROM written w FULL JOIN (FROM tile_entries WHERE matrix_name = 'P') t
USING (block_row, block_col, pos) WHERE coalesce(w.v, t.v) <> 0"""
