"""Shared DuckDB expressions and common table expressions (CTEs) for the cleaned inputs."""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def parse_decimal_sql(expr: str, padding: str = " *") -> str:
    """Build SQL that parses a string expression as a finite double, or null if invalid."""
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    is_well_formed = f"regexp_full_match({expr}, '{padding}{_NUMBER_PATTERN}{padding}')"
    return f"CASE WHEN {is_well_formed} AND isfinite({value}) THEN {value} END"


BUCKET = "floor(sum(rating) / count(*) * 10)::BIGINT"

LOG_LINES = f"""
log_fields AS (SELECT *, string_split(line_text, ',') AS f FROM rating_lines),
log_lines AS (
    SELECT line_id, file_name, line_text,
           {parse_integer_sql("f[1]")} AS user_id, {parse_decimal_sql("f[1]")} AS decimal_user,
           {parse_decimal_sql("f[2]")} AS rating, {parse_integer_sql("f[2]")} AS integer_rating,
           CASE WHEN regexp_matches(f[3], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND f[3] NOT LIKE '0000%'
                THEN try_cast(left(f[3], 10) AS DATE) END AS rated_on
    FROM log_fields),
log_ratings AS (SELECT * FROM log_lines WHERE user_id IS NOT NULL AND rating IS NOT NULL)"""

VALID_RATINGS = """
valid AS (
    SELECT DISTINCT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
      AND rating BETWEEN 1 AND 5),
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) = 1)"""

TEXT_CELLS = f"""
cell_fields AS (SELECT *, string_split(line_text, ',') AS f FROM matrix_lines),
cell_lines AS (
    SELECT line_id, matrix_name, {parse_integer_sql("f[1]")} AS i, {parse_integer_sql("f[2]")} AS j,
           {parse_decimal_sql("f[3]", padding="")} AS v
    FROM cell_fields),
text_cells AS (
    SELECT matrix_name, i, j, arg_max(v, line_id) AS v, count(*) AS n_lines,
           i // 100 AS block_row, j // 100 AS block_col,
           (i % 100)::INT AS row_offset, (j % 100)::INT AS col_offset
    FROM cell_lines WHERE i >= 0 AND j >= 0 AND v IS NOT NULL GROUP BY matrix_name, i, j)"""

CELLS = """
cells AS (
    SELECT matrix_name, i, j, arg_max(v, write_id) AS v, max(write_id) AS write_id
    FROM matrix_cells WHERE i >= 0 AND j >= 0 AND isfinite(v) GROUP BY matrix_name, i, j),
a AS (SELECT i, j, v FROM cells WHERE matrix_name = 'A'),
b AS (SELECT i, j, v FROM cells WHERE matrix_name = 'B'),
f AS (SELECT i, j, v FROM cells WHERE matrix_name = 'F'),
x AS (SELECT i, v FROM cells WHERE matrix_name = 'X' AND j = 0)"""

TILES = """
tiles AS (
    SELECT DISTINCT * FROM matrix_tiles
    WHERE len(tile_values) = 10000
      AND len(list_filter(tile_values, lambda v: isfinite(v))) = 10000),
tile_entries AS (
    SELECT matrix_name, block_row, block_col,
           unnest(range(10000))::INT AS pos, unnest(tile_values) AS v
    FROM tiles)"""

TEXT_GRAPH = f"""
line_ids AS (
    SELECT line_id,
           list_transform(string_split(rtrim(line_text, ','), ','), lambda x: {parse_integer_sql("x")}) AS ids
    FROM graph_lines),
adjacency AS (
    SELECT line_id, ids[1] AS vertex_id, ids[2:] AS neighbors
    FROM line_ids WHERE list_count(ids) = len(ids)),
listed AS (SELECT vertex_id AS src, unnest(neighbors) AS dst FROM adjacency),
edges AS (SELECT DISTINCT * FROM listed),
declared AS (SELECT DISTINCT vertex_id FROM adjacency),
vertices AS (SELECT vertex_id FROM declared UNION SELECT dst FROM edges)"""

GRAPH = """
edges AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
declared AS (SELECT DISTINCT vertex_id FROM graph_vertices),
vertices AS (
    SELECT vertex_id FROM declared UNION SELECT src FROM edges UNION SELECT dst FROM edges),
links AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
degrees AS (
    SELECT vertex_id, count(dst) AS degree
    FROM vertices LEFT JOIN links ON src = vertex_id GROUP BY vertex_id),
out_degrees AS (
    SELECT vertex_id, count(dst) AS degree
    FROM vertices LEFT JOIN edges ON src = vertex_id GROUP BY vertex_id)"""

OWN_LABELS = "SELECT vertex_id, vertex_id AS label FROM vertices"
DECLARED_LABELS = "SELECT vertex_id, vertex_id AS label FROM declared"
DEFAULTED_LABELS = """
    SELECT v.vertex_id, coalesce(d.vertex_id, 0) AS label
    FROM vertices v LEFT JOIN declared d ON d.vertex_id = v.vertex_id"""


def propagated_labels_cte(rounds: int, seeds_sql: str, best: str = "min") -> str:
    """Build a ``labels`` CTE that propagates seed labels along ``edges`` for ``rounds`` rounds."""
    ctes = [f"labels_0 AS ({seeds_sql})"]
    ctes += [f"""labels_{n + 1} AS MATERIALIZED (
            SELECT vertex_id, {best}(label) AS label FROM (
                SELECT vertex_id, label FROM labels_{n}
                UNION ALL SELECT dst, label FROM edges JOIN labels_{n} ON vertex_id = src)
            GROUP BY vertex_id)""" for n in range(rounds)]
    return ",\n".join([*ctes, f"labels AS (SELECT * FROM labels_{rounds})"])


def converged_labels_cte(cte_name: str, seeds_sql: str, edges_table: str) -> str:
    """Build a recursive CTE that computes the minimum seed label reaching each vertex."""
    return f"""
{cte_name}(vertex_id, label) USING KEY (vertex_id) AS (
    ({seeds_sql})
    UNION ALL
    SELECT e.dst, min(news.label)
    FROM {cte_name} news
    JOIN {edges_table} e ON e.src = news.vertex_id
    JOIN recurring.{cte_name} held ON held.vertex_id = e.dst
    WHERE news.label < held.label GROUP BY e.dst)"""
