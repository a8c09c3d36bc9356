"""Test queries against hand-computed results on small tables."""

from datetime import date, datetime
from itertools import pairwise
from math import sqrt

import pytest

from tallyweave.queries.catalog import QUERIES
from tests.awkward_tables import write_tables
from tests.helpers import rows

# User ID -> (movie ID, rating, year) tuples, oldest first.
RATINGS = {
    1: [(10, 5, 2023), (20, 4, 2023), (30, 3, 2024), (40, 3, 2024), (50, 5, 2024)],
    2: [(10, 4, 2023), (20, 4, 2024), (30, 4, 2024)],
    3: [(10, 1, 2022), (20, 2, 2024), (30, 2, 2024)],
    4: [(10, 2, 2023), (20, 5, 2023), (30, 9, 2023)],
    5: [(10, 3, 2023), (20, 5, 2023)],
}
CELL_WRITES = [
    *[("A", 0, 0, 9), ("A", 0, 0, 3), ("A", 0, 150, -1), ("A", 2, 2, 0)],
    *[("B", 0, 0, 1), ("B", 1, 0, 2), ("B", 2, 1, 2), ("B", 3, 3, 0)],
]
MATRIX_LINES = [
    ("M", "0,0,9"),
    ("M", "0,0,1"),
    ("M", "0,1,2"),
    ("M", "100,0,4"),
    ("N", "0,0,6"),
]
PATH_AND_TRIANGLE = [*pairwise(range(1, 8)), (10, 11), (11, 12), (12, 10), (12, 10)]

# Only user 1 has five ratings, so the holdout set contains only their latest rating.
GLOBAL_MEAN_RATING = 47 / 14
MOVIE_OFFSETS = [
    (15 - 5 * GLOBAL_MEAN_RATING) / 10,
    (20 - 5 * GLOBAL_MEAN_RATING) / 10,
    (9 - 3 * GLOBAL_MEAN_RATING) / 8,
    (3 - GLOBAL_MEAN_RATING) / 6,
]

EXPECTED = {
    "rating_histogram_by_activity": [
        *[(2, 1.6, 1, 0.25, 0.25), (2, 3.5, 1, 0.25, 0.5), (2, 4.0, 2, 0.5, 1)],
        (4, 4.0, 1, 1, 1),
    ],
    "user_bucket_transitions": [(2023, 4.0, 4.0, 1), (2023, 4.5, 3.6, 1)],
    "user_mean_ranks": [
        *[(1, 4, 1, 1), (2, 4, 1, 1), (3, 5 / 3, 5, 0.2)],
        *[(4, 3.5, 4, 0.4), (5, 4, 1, 1)],
    ],
    "user_cohort_retention": [
        *[(date(2022, 1, 1), 0, 1, 1, 1, 1), (date(2022, 1, 1), 24, 1, 1, 2, 2)],
        *[(date(2023, 1, 1), 0, 4, 1, 7, 4), (date(2023, 1, 1), 12, 2, 0.5, 5, 3.8)],
    ],
    "movie_rating_stats": [
        *[(10, "A", 5, 5, 3, 3, sqrt(2.5)), (20, "B", 5, 5, 4, 4, sqrt(1.5))],
        *[
            (30, None, 3, 3, 3, 3, 1),
            (40, None, 1, 1, 3, 3, None),
            (50, None, 1, 1, 5, 5, None),
        ],
        (60, "Unrated", 0, 0, None, None, None),
    ],
    "top_movies_by_decade": [(1990, 1, 20, "B", 5, 4), (1990, 2, 10, "A", 5, 3)],
    "similar_movies": [
        *[
            (10, 1, 20, 5, 1),
            (10, 2, 30, 3, 0.6),
            (20, 1, 10, 5, 1),
            (20, 2, 30, 3, 0.6),
        ],
        *[(30, 1, 10, 3, 0.6), (30, 2, 20, 3, 0.6)],
    ],
    "movie_clusters": [(10, 10, 3), (20, 10, 3), (30, 10, 3), (40, 40, 1), (50, 50, 1)],
    "rating_bias_model": [
        (
            1,
            50,
            5,
            GLOBAL_MEAN_RATING + (15 - 4 * GLOBAL_MEAN_RATING - sum(MOVIE_OFFSETS)) / 9,
        )
    ],
    "matrix_profile": [
        ("A", 3, 151, 3, 2, 2, -1, 3, sqrt(10)),
        ("B", 4, 4, 4, 3, 1, 0, 2, 3),
    ],
    "matrix_independent_blocks": [(0, 2, 1, 2), (2, 1, 1, 1)],
    "matrix_row_normalize": [(0, 0, 0.75), (0, 150, -0.25)],
    "matrix_tile_comparison": [(0, 0, 2, 1, 1, 5, False), (1, 0, 1, 0, 0, 4, True)],
    "union_matrices": [
        (0, 0, 1, True),
        (0, 0, 6, False),
        (0, 1, 2, True),
        (100, 0, 4, True),
    ],
    "component_profiles": [
        (1, 7, 6, 2, 2, True),
        (10, 3, 3, 10, 2, False),
        (20, 1, 0, 20, 0, True),
    ],
    "five_round_label_check": [(1, 7, 2, 1), (10, 3, 1, 0), (20, 1, 1, 0)],
    "degree_histogram": [("in", 0, 2), ("in", 1, 9), ("out", 0, 2), ("out", 1, 9)],
    "majority_label_communities": [
        *[(vertex, 1, 6) for vertex in range(1, 7)],
        *[(7, 2, 1), (10, 10, 3), (11, 10, 3), (12, 10, 3), (20, 20, 1)],
    ],
    "graph_bridges": [(n, n + 1, 1, n, 7 - n) for n in range(1, 7)],
    "component_rule_comparison": [(0, 0, 0, 1, False), (3, 3, 2, 2, False)],
    "label_candidates": [(3, 3), (3, 5), (5, 3), (5, 5), (9, 3)],
    "improving_messages": [(5, 3)],
    "attach_labels": [(3, 0, "5,9", 3), (5, 1, "3", 3)],
}


@pytest.fixture(scope="module")
def tiny_dir(session, tmp_path_factory):
    flat_ratings = [
        (user_id, *rating)
        for user_id, user_ratings in RATINGS.items()
        for rating in user_ratings
    ]
    ratings = [
        (n, user_id, movie_id, rating, datetime(year, 1, 1 + n), datetime(2025, 1, 1))
        for n, (user_id, movie_id, rating, year) in enumerate(flat_ratings)
    ]
    tables = {
        "ratings": ratings + ratings[:1],
        "movies": [(10, 1999, "A"), (20, 1990, "B"), (60, 2001, "Unrated")],
        "matrix_cells": [(n, *write) for n, write in enumerate(CELL_WRITES)],
        "matrix_lines": [(n, *line) for n, line in enumerate(MATRIX_LINES)],
        "graph_edges": PATH_AND_TRIANGLE,
        "graph_vertices": [(20, None)],
        "graph_lines": [(0, "3,5,9"), (1, "5,3")],
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tiny_dir, name):
    assert rows(QUERIES[name](spark, tiny_dir)) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[name]
    ]
