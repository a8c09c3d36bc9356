"""Test trained models against simple baselines on held-out data and against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from tallyweave.jobs.rating_model import load_model, save_model
from tallyweave.operators.graphs.link_prediction import suggest_links
from tallyweave.operators.graphs.smoothing import predict_categories
from tallyweave.operators.ratings.factors import Factors, fit_factors
from tallyweave.operators.ratings.prediction import RatingModel, hold_out_latest
from tallyweave.operators.ratings.recommendations import (
    get_top_k_unseen,
    replicate_per_block,
)
from tallyweave.operators.ratings.styles import cluster_rating_styles
from tallyweave.plans.sizing import ROWS_PER_TASK_SETTING
from tallyweave.queries import graphs, ratings
from tallyweave.queries.inputs_sql import GRAPH, VALID_RATINGS
from tallyweave.queries.ratings_sql import HELD_OUT_SPLIT
from tallyweave.session import overriding
from tests.helpers import (
    get_max_partition_rows,
    make_graph,
    collect_as_dict,
    recording_plans,
    rows,
    fetch_sql_rows,
    table,
)


def split_ratings(data_dir):
    """Return the training and held-out ratings, each as ``{user: {movie: rating}}``."""
    splits = defaultdict(dict), defaultdict(dict)
    for user, movie, rating, is_held_out in fetch_sql_rows(data_dir, HELD_OUT_SPLIT):
        splits[is_held_out][user][movie] = rating
    return splits


def load_neighbors(data_dir):
    sql = f"""WITH {GRAPH}
        SELECT vertex_id, list(dst) FROM vertices LEFT JOIN links ON src = vertex_id GROUP BY 1"""
    return {
        vertex: set(neighbors) - {None}
        for vertex, neighbors in fetch_sql_rows(data_dir, sql)
    }


def collect_ranked_lists(df):
    ranked_lists = defaultdict(list)
    for key, rank, item, *_ in rows(df):
        ranked_lists[key].append(item)
        assert rank == len(ranked_lists[key]) == len(set(ranked_lists[key]))
    return ranked_lists


def sort_by_frequency(items):
    counts = Counter(items)
    return sorted(counts, key=lambda item: (-counts[item], item))


def test_factor_model_outperforms_user_mean_baseline(spark, sample_dir):
    training, held_out = split_ratings(sample_dir)
    predictions = rows(ratings.rating_factor_model(spark, sample_dir))
    assert len(predictions) == sum(map(len, held_out.values()))
    user_means = {
        user: np.mean(list(rated.values())) for user, rated in training.items()
    }
    model_error = math.hypot(
        *(rating - predicted for _, _, rating, predicted in predictions)
    )
    baseline_error = math.hypot(
        *(rating - user_means[user] for user, _, rating, _ in predictions)
    )
    assert model_error <= 0.9 * baseline_error


def test_factor_model_predicts_all_held_out_ratings_on_edge_case_data(
    spark, awkward_dir
):
    _, held_out = split_ratings(awkward_dir)
    predictions = rows(ratings.rating_factor_model(spark, awkward_dir))
    expected = [(user, *rated) for user in held_out for rated in held_out[user].items()]
    assert [row[:3] for row in predictions] == sorted(expected)
    assert all(1 <= row[3] <= 5 for row in predictions)


def test_fit_factors_merges_hot_key_factors_across_slots(crowded):
    values = [(u * 2**40, m, (-1.0) ** (u + m)) for u in range(30) for m in range(12)]
    observations = table(crowded, "user_id long, movie_id long, value double", values)
    factors = fit_factors(observations, rank=2, regularization=0.05, iterations=12)
    users = collect_as_dict(factors.users)
    movies = collect_as_dict(factors.movies)
    assert all(abs(np.dot(users[u], movies[m]) - value) < 0.2 for u, m, value in values)


def test_extra_shuffle_partitions_do_not_increase_user_factor_replication(
    spark, monkeypatch
):
    block_counts = []
    original_fit = ALS.fit
    cores = spark.sparkContext.defaultParallelism

    def spy_fit(als, df):
        block_counts.append((als.getNumUserBlocks(), als.getNumItemBlocks()))
        return original_fit(als, df)

    monkeypatch.setattr(ALS, "fit", spy_fit)
    values = [(n // 5, n % 20, 1.0) for n in range(50 * cores)]
    observations = table(spark, "user_id long, movie_id long, value double", values)
    conf = {"spark.sql.shuffle.partitions": str(2 * cores), ROWS_PER_TASK_SETTING: "50"}
    with overriding(spark, conf):
        factors = fit_factors(observations, rank=2, regularization=0.05, iterations=1)
    assert block_counts == [(2 * cores, cores)]
    assert (factors.users.count(), factors.movies.count()) == (10 * cores, 20)


@pytest.mark.parametrize("per_task", [12, 100])
def test_hold_out_latest_range_partitions_only_skewed_users(spark, per_task):
    counts = {1: 4, 2: 5, 3: 12, 4: 13, 5: 41}
    records = [
        (user, n, 100 * user + n, 3.0, n // 3)
        for user in counts
        for n in range(counts[user])
    ]
    schema = "user_id long, movie_id long, rating_id long, rating double, rated_at long"
    with overriding(
        spark, {ROWS_PER_TASK_SETTING: str(per_task)}
    ), recording_plans() as plans:
        training, held_out = hold_out_latest(table(spark, schema, records))
    latest = [
        (user, n)
        for user, count in counts.items()
        for n in range(count - count // 5, count)
    ]
    assert rows(held_out, "user_id", "movie_id") == latest
    assert rows(training, "user_id", "movie_id") == [
        r[:2] for r in records if r[:2] not in latest
    ]
    assert ("rangepartitioning" in "".join(plans)) == (per_task < max(counts.values()))


def test_saved_model_predicts_known_and_cold_start_pairs(spark, tmp_path):
    users = table(
        spark, "user_id long, offset double, factors array<double>", [(1, 0.5, [1, 2])]
    )
    movies = table(
        spark,
        "movie_id long, offset double, factors array<double>",
        [(1, -1.0, [0.25, 0.25]), (2, 0.0, [9, 9])],
    )
    save_model(RatingModel(3.0, users, movies), str(tmp_path))
    pairs = table(
        spark, "user_id long, movie_id long", [(1, 1), (1, 2), (1, 3), (2, 1)]
    )
    predictions = load_model(spark, str(tmp_path)).predict(pairs)
    assert rows(predictions) == [(1, 1, 3.25), (1, 2, 5), (1, 3, 3.5), (2, 1, 2)]


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    training, held_out = split_ratings(sample_dir)
    popular = sort_by_frequency(movie for rated in training.values() for movie in rated)
    recommendations = collect_ranked_lists(
        ratings.movie_recommendations(spark, sample_dir)
    )
    model_hits = baseline_hits = 0
    for user, rated in training.items():
        assert len(recommendations[user]) == 10 and rated.keys().isdisjoint(
            recommendations[user]
        )
        model_hits += len(held_out[user].keys() & recommendations[user])
        baseline_hits += len(
            held_out[user].keys() & islice((m for m in popular if m not in rated), 10)
        )
    assert model_hits >= 1.3 * baseline_hits


def test_recommends_all_unseen_movies_when_fewer_than_k(spark, awkward_dir):
    training, _ = split_ratings(awkward_dir)
    all_movies = {movie for rated in training.values() for movie in rated}
    recommendations = collect_ranked_lists(
        ratings.movie_recommendations(spark, awkward_dir)
    )
    for user, rated in training.items():
        unseen = all_movies - rated.keys()
        assert set(recommendations[user]) <= unseen and len(
            recommendations[user]
        ) == min(10, len(unseen))


@pytest.mark.parametrize(
    ("movies_per_slice", "users_per_block"), [(4, 6), (4, 2), (1, 1)]
)
def test_blocked_top_k_scoring_matches_brute_force(
    spark, movies_per_slice, users_per_block
):
    rng = np.random.default_rng(1)
    users = rng.normal(size=(6, 3))
    movies = rng.normal(size=(11, 3))
    seen = {
        (user, movie)
        for user in range(6)
        for movie in range(11)
        if movie < user * 3 - 3
    }
    factors = Factors(
        table(spark, "user_id long, factors array<double>", enumerate(users.tolist())),
        table(
            spark, "movie_id long, factors array<double>", enumerate(movies.tolist())
        ),
    )
    seen_df = table(spark, "user_id long, movie_id long", seen)
    actual = collect_ranked_lists(
        get_top_k_unseen(factors, seen_df, 3, movies_per_slice, users_per_block)
    )
    for user, scores in enumerate(users @ movies.T):
        assert (
            actual[user]
            == [m for m in np.argsort(-scores) if (user, m) not in seen][:3]
        )


def test_rating_style_clusters_meet_explained_variance_threshold(spark, any_dir):
    share_exprs = ", ".join(
        f"avg((floor(rating) = {star})::INT)" for star in range(1, 6)
    )
    sql = f"WITH {VALID_RATINGS} SELECT {share_exprs} FROM valid GROUP BY user_id ORDER BY user_id"
    profiles = np.array(fetch_sql_rows(any_dir, sql))
    clusters = np.array(
        [row[2] for row in rows(ratings.user_rating_styles(spark, any_dir))]
    )
    assert set(clusters) == set(range(5))
    centroids = np.array([profiles[clusters == k].mean(axis=0) for k in range(5)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.9
    inertia = ((profiles - centroids[clusters]) ** 2).sum()
    assert inertia <= 0.55 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_rating_styles_separate_distributions_with_equal_means(spark):
    records = [(1, 3.0), (2, 3.5), (2, 3.0), (3, 1.0), (3, 5.0), (4, 5.0), (4, 1.0)]
    styles = cluster_rating_styles(table(spark, "user_id long, rating double", records))
    cluster_by_user = collect_as_dict(styles, "user_id", "cluster")
    assert (
        cluster_by_user[1]
        == cluster_by_user[2]
        != cluster_by_user[3]
        == cluster_by_user[4]
    )


def test_category_prediction_outperforms_neighbor_majority_vote(spark, sample_dir):
    neighbors = load_neighbors(sample_dir)
    labels = dict(
        fetch_sql_rows(sample_dir, "FROM graph_vertices WHERE category IS NOT NULL")
    )
    training = {vertex: category for vertex, category in labels.items() if vertex % 5}
    predictions = rows(graphs.vertex_category_prediction(spark, sample_dir))
    target_vertices = sorted(neighbors.keys() - training.keys())
    assert [row[:2] for row in predictions] == [
        (vertex, labels.get(vertex)) for vertex in target_vertices
    ]
    global_ranking = sort_by_frequency(training.values())
    model_correct = baseline_correct = 0
    for vertex, category, predicted in predictions:
        votes = (
            sort_by_frequency(training[v] for v in neighbors[vertex] if v in training)
            or global_ranking
        )
        model_correct += predicted == category
        baseline_correct += votes[0] == category
    assert model_correct > baseline_correct


def test_many_categories_propagate_within_connected_components(spark):
    labels = [(10 * n, f"kind {n}") for n in range(20)] + [(500, "kind 7")]
    graph = make_graph(spark, [(10 * n + 1, 10 * n) for n in range(20)], [500, 600])
    predictions = collect_as_dict(
        predict_categories(graph, table(spark, "graph_vertices", labels))
    )
    assert predictions == dict(labels) | {
        10 * n + 1: f"kind {n}" for n in range(20)
    } | {600: "kind 7"}
    untrained = collect_as_dict(
        predict_categories(graph, table(spark, "graph_vertices", []))
    )
    assert untrained == dict.fromkeys(predictions)


def test_link_prediction_outperforms_highest_degree_baseline(spark, sample_dir):
    neighbors = load_neighbors(sample_dir)
    added_edges = set(
        fetch_sql_rows(
            sample_dir, "SELECT src, dst FROM edge_updates WHERE edit_kind = 'add'"
        )
    )
    vertices_by_degree = sorted(
        neighbors, key=lambda vertex: (-len(neighbors[vertex]), vertex)
    )
    baseline_hits = sum(
        (src, dst) in added_edges
        for src, adjacent in neighbors.items()
        for dst in islice(
            (v for v in vertices_by_degree if v != src and v not in adjacent), 5
        )
    )
    predictions = rows(graphs.link_prediction(spark, sample_dir))
    assert len(predictions) == 5 * len(neighbors)
    assert all(hit == ((src, dst) in added_edges) for src, _, dst, hit in predictions)
    assert sum(hit for *_, hit in predictions) >= 2 * baseline_hits


def test_link_suggestions_match_brute_force_ranking(crowded):
    rng = random.Random(5)
    edges = [(0, v) for v in range(28)] + [
        rng.choices(range(28), k=2) for _ in range(50)
    ]
    neighbors = {
        v: {a + b - v for a, b in edges if v in (a, b)} - {v} for v in range(30)
    }

    def similarity(a, b):
        norm = math.sqrt((len(neighbors[a]) + 1) * (len(neighbors[b]) + 1))
        return (len(neighbors[a] & neighbors[b]) + 1) / norm

    def sort_key(src, dst):
        path_scores = [
            similarity(src, via) * similarity(via, dst)
            for via in neighbors[src] & neighbors[dst]
        ]
        return (
            (-max(path_scores), 0, dst)
            if path_scores
            else (0, -len(neighbors[dst]), dst)
        )

    actual = collect_ranked_lists(suggest_links(make_graph(crowded, edges, range(30))))
    for src in neighbors:
        candidates = neighbors.keys() - neighbors[src] - {src}
        top_by_degree = min(candidates, key=lambda v: (-len(neighbors[v]), v))
        remaining = sorted(sort_key(src, dst) for dst in candidates - {top_by_degree})
        assert actual[src] == [top_by_degree, *(dst for *_, dst in remaining[:4])]


def test_neighbor_embeddings_are_more_similar_than_random_pairs(spark, any_dir):
    neighbors = load_neighbors(any_dir)
    embeddings = defaultdict(list)
    for vertex, _, _, value in rows(graphs.vertex_embeddings(spark, any_dir)):
        embeddings[vertex].append(value)
    assert embeddings.keys() == neighbors.keys()
    assert np.linalg.norm(list(embeddings.values()), axis=1) == pytest.approx(1)
    rng = random.Random(6)
    vertices = sorted(embeddings)
    neighbor_is_closer = [
        np.dot(embeddings[a], embeddings[b])
        > np.dot(embeddings[a], embeddings[rng.choice(vertices)])
        for a in vertices
        for b in sorted(neighbors[a])
    ]
    assert np.mean(neighbor_is_closer) > 0.85


def test_replicate_per_block_distributes_rows_across_partitions(crowded):
    movies = crowded.range(30, numPartitions=1).withColumn("slice", F.col("id") % 1)
    replicated = replicate_per_block(movies, n_blocks=200, n_slices=1)
    assert replicated.distinct().count() == replicated.count() == 30 * 200
    assert get_max_partition_rows(replicated) < 30 * 200 / 3
