"""Tests comparing sampling and sketch estimates with exact results."""

import math
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from tallyweave.operators.graphs.paths import estimate_ancestor_counts
from tallyweave.operators.ratings import sketches
from tallyweave.operators.ratings.feed import get_valid_ratings
from tallyweave.operators.ratings.similar_users import similar_users
from tallyweave.plans import sizing
from tallyweave.plans.skew import drop_singleton_keys, grid_join
from tallyweave.queries import graphs, matrices, ratings
from tallyweave.queries.inputs_sql import CELLS, GRAPH, VALID_RATINGS
from tallyweave.queries.ratings_sql import RATING_HISTOGRAM
from tallyweave.session import overriding
from tests.helpers import (
    get_max_partition_rows,
    make_graph,
    collect_as_dict,
    rows,
    fetch_sql_rows,
    table,
)


def test_sampled_histogram(spark, sample_dir):
    exact = dict(fetch_sql_rows(sample_dir, RATING_HISTOGRAM))
    actual = rows(ratings.sampled_rating_histogram(spark, sample_dir))
    sampled = {bucket: n for bucket, n, estimate in actual if estimate == 10 * n}
    assert len(sampled) == len(actual) and sampled.keys() <= exact.keys()
    for bucket, n in exact.items():
        assert sampled.get(bucket, 0) <= n
        assert abs(sampled.get(bucket, 0) - n / 10) <= 1.5 * math.sqrt(n) + 2


def test_sample_includes_all_valid_ratings_of_sampled_users(spark):
    day = datetime(2024, 1, 1)
    user_ratings = [(0, 1.0), (1, 4.0), (1, 4.0), (2, math.nan)]
    records = [
        (user * 3 + n, user, 1, rating, day, day)
        for user in range(300)
        for n, rating in user_ratings
    ]
    [(bucket, n_sampled, _)] = rows(
        sketches.estimate_histogram(table(spark, "ratings", records))
    )
    assert bucket == 2.5 and 15 <= n_sampled <= 45


def test_distinct_raters(spark, sample_dir):
    exact = fetch_sql_rows(
        sample_dir,
        f"""WITH {VALID_RATINGS}
        SELECT movie_id, coalesce(year(rated_at)::VARCHAR, 'all'), count(*), count(DISTINCT user_id)
        FROM valid GROUP BY movie_id, ROLLUP (year(rated_at)) ORDER BY 1, 2""",
    )
    actual = rows(ratings.approx_distinct_raters(spark, sample_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert all(
        abs(row[3] - exact_row[3]) <= 0.05 * exact_row[3] + 2
        for row, exact_row in zip(actual, exact)
    )


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    days = [datetime(2023, 12, 31), datetime(2024, 1, 1)]
    records = [
        (n, n % 30_000, 1, 3.0, days[n // 20_000], days[1]) for n in range(40_000)
    ]
    records += [records[0], (-1, None, 1, 3.0, days[0], days[0])]
    yearly_sketches = sketches.rater_sketches(
        get_valid_ratings(table(spark, "ratings", records))
    )
    assert all(len(row.raters) <= 8300 for row in yearly_sketches.collect())
    estimates = collect_as_dict(
        sketches.estimate_distinct_raters(yearly_sketches), "period", "est_users"
    )
    assert estimates == pytest.approx(
        {"2023": 20_000, "2024": 20_000, "all": 30_000}, rel=0.05
    )


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert estimates.keys() >= {
        key for key, n in exact_counts.items() if n > 0.001 * total
    }
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.0005 * total
        assert abs(estimate - exact_counts[key]) <= 0.0005 * total + 1


def test_heavy_hitters(spark, sample_dir):
    actual = rows(ratings.approx_heavy_keys(spark, sample_dir))
    for kind in ("user", "movie"):
        sql = f"SELECT {kind}_id, count(*) FROM ratings WHERE {kind}_id IS NOT NULL GROUP BY 1"
        assert_heavy_hitters(
            {key: n for k, key, n in actual if k == kind},
            dict(fetch_sql_rows(sample_dir, sql)),
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 3)
    counts = (
        dict.fromkeys(range(200_000), 1)
        | {-1: 100_000}
        | {-n: n for n in range(100, 400, 5)}
    )
    keys = [(key,) for key, n in counts.items() for _ in range(n)] + [(None,)] * 5000
    df = table(spark, "id long", keys).repartition(8)
    assert_heavy_hitters(
        collect_as_dict(
            sketches.find_heavy_hitters(df, {"id": "id"}), "key_id", "est_rows"
        ),
        counts,
    )


def test_cell_quantiles(spark, any_dir):
    sql = f"WITH {CELLS} SELECT matrix_name, list(v) FROM cells GROUP BY 1"
    values = dict(fetch_sql_rows(any_dir, sql))
    actual = rows(matrices.approx_cell_quantiles(spark, any_dir))
    assert len(actual) == 7 * len(values)
    for name, percentile, v in actual:
        cells = np.array(values[name])
        assert v in cells
        assert (cells < v).sum() <= (percentile / 100 + 0.001) * len(cells) + 1
        assert (cells <= v).sum() >= (percentile / 100 - 0.001) * len(cells) - 1


def test_similar_users(spark, any_dir):
    exact = fetch_sql_rows(
        any_dir,
        f"""WITH {VALID_RATINGS},
        sets AS (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS n
            FROM (SELECT DISTINCT user_id, movie_id FROM valid) QUALIFY n >= 10)
        SELECT a.user_id, b.user_id, count(*), count(*) / (a.n + b.n - count(*)) AS similarity
        FROM sets a JOIN sets b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.n, b.n HAVING similarity >= 0.7""",
    )
    actual = rows(ratings.approx_similar_users(spark, any_dir))
    assert exact and set(actual) <= set(exact)
    assert len(set(actual)) == len(actual) >= 0.9 * len(exact)


def test_finds_all_pairs_among_many_duplicate_accounts(crowded):
    movies_by_user = dict.fromkeys(range(20), range(12)) | dict.fromkeys(
        [-1, 50], range(13)
    )
    movies_by_user |= {60: range(9), 61: range(9), 62: range(100, 112)}
    interactions = [
        (user, movie) for user, movies in movies_by_user.items() for movie in movies
    ]
    pairs_df = similar_users(
        table(crowded, "user_id long, movie_id long", interactions)
    )
    assert rows(pairs_df, "user_a", "user_b") == list(
        combinations([-1, *range(20), 50], 2)
    )


def test_finds_all_similar_pairs_when_users_share_popular_movies(spark):
    movies_by_user = {
        user: [*range(14), *range(100 + user, 104 + user)] for user in range(400)
    }
    interactions = [
        (user, movie) for user, movies in movies_by_user.items() for movie in movies
    ]
    pairs_df = similar_users(
        table(spark, "user_id long, movie_id long", interactions), miss_rate=1e-6
    )
    expected = [
        (a, b)
        for a in movies_by_user
        for b in range(a + 1, a + 4)
        if b in movies_by_user
    ]
    assert rows(pairs_df, "user_a", "user_b") == expected


def test_candidate_join_excludes_sets_without_shared_buckets(spark, monkeypatch):
    joined_set_ids = set()

    def grid_join_spy(left, right, key):
        if key == "bucket":
            joined_set_ids.update(rows(left, "set_a"))
        return grid_join(left, right, key)

    monkeypatch.setattr(
        "tallyweave.operators.ratings.similar_users.grid_join", grid_join_spy
    )
    movies_by_user = {
        user: range(100 * user, 100 * user + 12) for user in range(30)
    } | {30: range(13)}
    interactions = [
        (user, movie << 14)
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    pairs_df = similar_users(table(spark, "user_id long, movie_id long", interactions))
    assert rows(pairs_df) == [(0, 30, 12, 12 / 13)]
    assert joined_set_ids == {(0,), (30,)}


def test_drop_singleton_keys_bounds_partition_size_with_few_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "HELD_ROWS_PER_TASK", 200)
    buckets = table(
        spark, "bucket long, set_id long", [(n // 2, n) for n in range(2000)]
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            get_max_partition_rows(drop_singleton_keys(buckets, "bucket", 2000)) <= 300
        )


def test_drop_singleton_keys_keeps_all_hot_key_rows(crowded):
    shared_key_rows = [(-2, 0), (-2, 1), *((-1, n) for n in range(40))]
    buckets = table(
        crowded,
        "bucket long, set_id long",
        [*shared_key_rows, *((n, n) for n in range(20))],
    )
    assert rows(drop_singleton_keys(buckets, "bucket", 62)) == shared_key_rows


def test_reach_counts(spark, any_dir):
    exact = fetch_sql_rows(
        any_dir,
        f"""WITH RECURSIVE {GRAPH},
        walks(origin, vertex_id, hops) AS (
            SELECT vertex_id, vertex_id, 0 FROM vertices
            UNION
            SELECT origin, dst, hops + 1 FROM walks JOIN edges ON src = vertex_id WHERE hops < 5)
        SELECT vertex_id, count(DISTINCT origin) FROM walks GROUP BY 1 ORDER BY 1""",
    )
    actual = rows(graphs.approx_reach_counts(spark, any_dir))
    assert [vertex for vertex, _ in actual] == [vertex for vertex, _ in exact]
    for (_, estimate), (_, n) in zip(actual, exact):
        assert abs(estimate - n) <= 0.2 * n


def test_reach_estimates_are_independent_of_partitioning(spark):
    edges = [(v, v % 40) for v in range(3000)] + [(v, v // 2) for v in range(40)]
    baseline = rows(estimate_ancestor_counts(make_graph(spark, edges), rounds=3))
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with overriding(spark, shuffle_conf):
        assert (
            rows(estimate_ancestor_counts(make_graph(spark, edges[::-1]), rounds=3))
            == baseline
        )
