"""Small standard tables full of edge cases. All values, including the corrupt ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweave.sources.tables import SCHEMAS

LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)

_BAD_INTEGERS = [
    "",
    " 7",
    "7 ",
    "7.0",
    "1e1",
    "u7",
    '"7"',
    "\t7",
    "٧",
    "+",
    str(LONG_MAX + 1),
]
_BAD_DECIMALS = [
    "",
    "NaN",
    "inf",
    "Infinity",
    "1e999",
    "4d",
    "0x1p2",
    "\t4",
    ".",
    "1.2.3",
    "4e",
]


def write_tables(output_dir, tables):
    """Write every standard table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    vertices = [LONG_MIN, LONG_MAX, *range(-15, 45)]
    tables = {
        "rating_lines": _generate_rating_lines(rng),
        "ratings": _generate_ratings(rng),
        "movies": [
            (
                movie_id,
                rng.choice([None, -5, 1999, 2000, 2009]),
                rng.choice([None, "", " Été ", "Z"]),
            )
            for movie_id in range(2, 30)
        ],
        "matrix_lines": _generate_matrix_lines(rng),
        "matrix_cells": _generate_matrix_cells(rng),
        "matrix_tiles": _generate_matrix_tiles(rng),
        "graph_lines": _generate_graph_lines(rng, vertices),
        "graph_vertices": _add_duplicates(
            rng,
            [
                (v, rng.choice([None, "a", "A", "é", ""]))
                for v in rng.sample(vertices, 50)
            ],
        ),
        "graph_edges": _generate_graph_edges(rng, vertices),
    }
    tables["edge_updates"] = _generate_edge_updates(
        rng, vertices, tables["graph_edges"]
    )
    for records in tables.values():
        rng.shuffle(records)
    return tables


def _maybe_use_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _add_duplicates(rng, records):
    return records + rng.sample(records, len(records) // 8)


def _format_fuzzed_integer(rng, number):
    formatted = f"{number:+05d}" if rng.random() < 0.1 else str(number)
    return _maybe_use_edge_case(rng, formatted, *_BAD_INTEGERS)


def _generate_rating_lines(rng):
    def generate_line():
        if rng.random() < 0.15:
            return _format_fuzzed_integer(
                rng, rng.randrange(-2, 9)
            ) + _maybe_use_edge_case(rng, ":", "::", ": ", ",:")
        user_id = _format_fuzzed_integer(
            rng, rng.choice([LONG_MAX, LONG_MAX - 1, 0, *range(-5, 40)])
        )
        rating = rng.choice(
            ["1", "2", "+3", "04", "5", "-2", "-7", " 4.5 ", "5.", ".5", "25e-1"]
        )
        date = _maybe_use_edge_case(
            rng, "2020-02-29", "2021-02-29", "2020-2-9", "2020-02-29 10:30", ""
        )
        rating = _maybe_use_edge_case(rng, rating, *_BAD_DECIMALS)
        fields = [_maybe_use_edge_case(rng, user_id, "-0", "-0.0"), rating, date]
        return _maybe_use_edge_case(
            rng, ",".join(fields), "", "  ", "\t", "7", "7,3", "7,3,1500-01-01,a:b"
        )

    file_names = ["b.txt", "007", "_odd name/=%.txt"]
    return [
        (n * 10**15 - 10**17, rng.choice(file_names), generate_line())
        for n in range(500)
    ]


def _generate_ratings(rng):
    start_times = [
        datetime(2021, 12, 31, 23),
        datetime(2023, 3, 12, 1),
        datetime(2024, 11, 3),
    ]
    delays = [timedelta(hours=h) for h in (-1, 0, 24, 25, 2400)] + [timedelta(1, 0, 1)]
    records = []
    for rating_id in range(-50, 550):
        rated_at = rng.choice(start_times) + timedelta(
            minutes=30 * rng.randrange(8), microseconds=rng.choice([0, 0, 0, 1])
        )
        user_id = (
            7
            if rng.random() < 0.3
            else rng.choice([LONG_MIN, LONG_MAX, *range(-3, 20)])
        )
        records.append(
            (
                rating_id,
                _maybe_use_edge_case(rng, user_id, None),
                _maybe_use_edge_case(
                    rng, rng.choice([LONG_MAX, *range(-2, 18)]), None, rating_id + 100
                ),
                _maybe_use_edge_case(
                    rng, rng.choice([1, 2, 3.5, 4.25, 5]), None, math.nan, math.inf, 0.5
                ),
                _maybe_use_edge_case(rng, rated_at, None),
                rated_at + rng.choice(delays),
            )
        )
    for user_id, n_movies in [(90, 10), (91, 10), (92, 12), (93, 15)]:
        records += [
            (user_id * 100 + m, user_id, m**6, 3, start_times[0], start_times[0])
            for m in range(n_movies)
        ]
    return _add_duplicates(rng, records)


def _generate_matrix_lines(rng):
    def generate_line():
        i = _format_fuzzed_integer(
            rng,
            _maybe_use_edge_case(
                rng, rng.choice([0, 1, 99, 100]), -1, LONG_MAX, 700, 800
            ),
        )
        j = _format_fuzzed_integer(rng, rng.choice([0, 2, 99, 100]))
        v = rng.choice(
            ["0", "-0.000", "1.5", "-1.5", "0.0625", "-2.0625", "4.2e+01", "7.", ".25"]
        )
        cell = f"{i},{j},{_maybe_use_edge_case(rng, v, ' 1', *_BAD_DECIMALS)}"
        return _maybe_use_edge_case(
            rng, cell, "", "i,j,v", "1,2", "1\t2\t3", cell + ",", cell + ",note"
        )

    return [(n * 7 - 100, rng.choice("MMMNNNm"), generate_line()) for n in range(200)]


def _generate_matrix_cells(rng):
    def generate_coordinates(name):
        i = rng.randrange(25)
        if name in "XY":
            return i, _maybe_use_edge_case(rng, 0, 1)
        if name == "F":
            return i * 11, rng.choice([0, 3, 8, 10**12])
        if name == "P":
            return rng.choice([0, 99, 100, 950]), rng.choice([0, 1, 199])
        return i, rng.choice([i, i, i + 1, 0 if name == "A" else i])

    records = []
    for write_id in range(-20, 400):
        name = rng.choice("AAABBFFFXYP")
        i, j = generate_coordinates(name)
        value = _maybe_use_edge_case(
            rng, rng.randrange(-12, 40) / 8, 0.0, -0.0, None, math.nan, -math.inf
        )
        records.append(
            (write_id, name, _maybe_use_edge_case(rng, i, None, -1), j, value)
        )
    records += [(1000 + i, "F", i * 11, 5, 0.1) for i in range(25)]
    return _add_duplicates(rng, records)


def _generate_matrix_tiles(rng):
    def generate_tile(injected_value=0.0):
        tile = [0.0] * 10_000
        for _ in range(30):
            tile[rng.choice([0, 1, 50, 99]) * 100 + rng.choice([0, 1, 50, 99])] = (
                rng.randint(-2, 2)
            )
        tile[1234] = injected_value
        return tile

    tile_keys = [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (-1, 0), (0, 10**13)]
    records = [
        (name, *key, generate_tile())
        for name in "PQR"
        for key in rng.sample(tile_keys, 5)
    ]
    invalid_tiles = [
        None,
        [],
        [1.0] * 9_999,
        generate_tile(math.nan),
        generate_tile(-math.inf),
        generate_tile(None),
    ]
    records += [("P", 5, n, tile) for n, tile in enumerate(invalid_tiles)]
    records += [
        ("Q", 5, 3, generate_tile()),
        ("P", 6, 0, [-0.0] * 10_000),
        ("Q", 6, 0, generate_tile()),
    ]
    return _add_duplicates(rng, records)


def _generate_graph_lines(rng, vertices):
    def generate_line():
        ids = rng.choices(vertices, k=rng.choice([1, 2, 2, 3]))
        line = ",".join(_format_fuzzed_integer(rng, vertex) for vertex in ids)
        return _maybe_use_edge_case(
            rng, line, "", ",", " ", "# note", line + ",,", "," + line
        )

    chain = [f"{v},{v + 1},{v + 1},{v}" for v in range(100, 109)]
    return list(
        enumerate([generate_line() for _ in range(70)] + chain + ["200", "201,"], -3)
    )


def _generate_graph_edges(rng, vertices):
    sparse_edges = [
        (_maybe_use_edge_case(rng, rng.choice(vertices), None), v)
        for v in rng.sample(vertices, 40)
    ]
    dense_edges = [(a, b) for a in range(9) for b in range(9) if rng.random() < 0.6]
    cycle_edges = [(100 + n, 100 + (n + 1) % 8) for n in range(8)]
    return _add_duplicates(
        rng,
        sparse_edges + dense_edges + cycle_edges + [(300, 300), (301, None), (107, 3)],
    )


def _generate_edge_updates(rng, vertices, edges):
    candidate_edges = rng.sample(edges, 30) + [
        (rng.choice(vertices), v) for v in range(395, 405)
    ]
    candidate_edges += [(500, 500), (-500, 501), (-400, 104)]
    return _add_duplicates(
        rng,
        [
            (
                update_id,
                *rng.choice(candidate_edges),
                _maybe_use_edge_case(
                    rng, rng.choice(["add", "remove"]), None, "ADD", "remove ", "touch"
                ),
                _maybe_use_edge_case(
                    rng, datetime(rng.choice([1960, 2023]), 1, rng.randint(1, 2)), None
                ),
            )
            for update_id in range(-10, 110)
        ],
    )
