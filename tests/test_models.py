"""Tests for ALS matrix factorization: convergence and optimality of the least-squares updates."""

from collections import Counter

import numpy as np
import pytest

from cotaste.operators import als, factors
from cotaste.operators.factors import MODEL_SCHEMA, AlsSettings
from cotaste.operators.rating_blocks import rating_blocks
from cotaste.plans.inputs import load_split
from cotaste.sources.outputs import Table
from cotaste.sources.tables import read_table
from cotaste.workspace import run_concurrently, session_settings
from tests import brute_force
from tests.support import (
    PAIR_SCHEMA,
    RATING_SCHEMA,
    assert_close,
    make_df,
    keyed,
    tuples,
)

LARGE_ID_OFFSET = 2**62


def low_rank_split() -> tuple[list, list]:
    """Return training and held-out ratings from a rank-3 matrix, with IDs that exceed 32 bits."""
    ratings = [
        (
            LARGE_ID_OFFSET + u,
            -LARGE_ID_OFFSET + m,
            (6 + (u % 3 - 1) * (m % 5 - 2) + (u % 5 - 2) * (m % 3 - 1)) / 2,
        )
        for u in range(60)
        for m in range(40)
    ]
    return [rating for i, rating in enumerate(ratings) if i % 7], ratings[::7]


def collect_factors(model) -> dict:
    return {(row.side, row.id): np.array(row.factors) for row in model.collect()}


def errors(vectors: dict, ratings) -> np.ndarray:
    return np.array(
        [rating - vectors["user", u] @ vectors["movie", m] for u, m, rating in ratings]
    )


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def assert_users_are_optimal(vectors: dict, ratings, tolerance: float) -> None:
    for user, user_ratings in brute_force.profiles(ratings).items():
        movie_factors = np.array([vectors["movie", movie] for movie in user_ratings])
        ridge = 0.01 * len(user_ratings) * np.eye(5)
        expected = np.linalg.solve(
            movie_factors.T @ movie_factors + ridge,
            movie_factors.T @ list(user_ratings.values()),
        )
        np.testing.assert_allclose(vectors["user", user], expected, atol=tolerance)


@pytest.fixture(scope="module")
def sample_split(spark, sample_dir):
    return tuple(map(tuples, load_split(spark, sample_dir)))


@pytest.mark.parametrize("n_rows, iterations", [(0, 12), (20_500, 12), (20_501, 20)])
def test_iteration_count_depends_on_test_row_count(spark, n_rows, iterations):
    pairs = spark.range(n_rows).selectExpr("1L AS user_id", "2L AS movie_id")
    assert (
        als.choose_settings(
            pairs.union(make_df(spark, [(1, None)], PAIR_SCHEMA))
        ).iterations
        == iterations
    )


def test_model_is_invariant_to_salting_and_partitioning(spark, request):
    ratings = make_df(
        spark, brute_force.random_ratings(4, 80, 30, n_hubs=2), RATING_SCHEMA
    )
    baseline = collect_factors(als.fit(ratings, AlsSettings(iterations=4)))
    request.getfixturevalue("tight_limits")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        salted = collect_factors(
            als.fit(ratings.repartition(7), AlsSettings(iterations=4))
        )
    assert_close(salted, baseline, 1e-8)


def dense_fit(ratings, initial_user_factors: dict, settings: AlsSettings) -> dict:
    """Fit a reference ALS model on the dense matrix, starting from ``initial_user_factors``."""
    ids = {
        side: sorted({row[i] for row in ratings})
        for i, side in enumerate(("user", "movie"))
    }
    rating_matrix = np.zeros((len(ids["user"]), len(ids["movie"])))
    for user, movie, rating in ratings:
        rating_matrix[ids["user"].index(user), ids["movie"].index(movie)] = rating

    def solve_ridge(row: np.ndarray, fixed: np.ndarray) -> np.ndarray:
        weights, targets = row > 0, row
        if settings.confidence is not None:
            weights = 1 + settings.confidence * row
            targets = row > 0
        ridge = settings.regularization * np.count_nonzero(row) * np.eye(settings.rank)
        return np.linalg.solve(
            fixed.T * weights @ fixed + ridge, fixed.T * weights @ targets
        )

    vectors = {"user": np.array([initial_user_factors[user] for user in ids["user"]])}
    for _ in range(settings.iterations):
        vectors["movie"] = np.array(
            [solve_ridge(column, vectors["user"]) for column in rating_matrix.T]
        )
        vectors["user"] = np.array(
            [solve_ridge(row, vectors["movie"]) for row in rating_matrix]
        )
    return {
        (side, id_): vector
        for side in ids
        for id_, vector in zip(ids[side], vectors[side])
    }


@pytest.mark.parametrize("confidence", [None, 20.0])
@pytest.mark.parametrize("n_by_one_user", [20, 90])
def test_blocked_als_matches_dense_als(spark, tight_limits, n_by_one_user, confidence):
    rows = [
        (u, m, 1 + (u * m + u) % 9 / 2)
        for u in range(70)
        for m in {0, u % 7, u % 11, u % 23}
    ]
    rows += [
        (-LARGE_ID_OFFSET, movie, 1.0 + movie % 5) for movie in range(n_by_one_user)
    ]
    ratings = make_df(spark, rows, RATING_SCHEMA)
    settings = AlsSettings(3, 5, 0.05, confidence)
    initial_user_factors = dict(
        ratings.select("user_id", factors.initial_vector("user_id", settings)).collect()
    )
    with rating_blocks(ratings) as blocked_ratings:
        block_sizes = [len(block.ratings) for block in blocked_ratings.blocks.collect()]
        assert blocked_ratings.splits_users == (n_by_one_user > 25)
        assert sum(block_sizes) == len(rows) and max(block_sizes) < 90
        model = blocked_ratings.fit(settings)
    assert_close(
        collect_factors(model), dense_fit(rows, initial_user_factors, settings), 1e-8
    )
    expected_counts = Counter(
        key for user, movie, _ in rows for key in (("user", user), ("movie", movie))
    )
    assert {
        (row.side, row.id): row.n_ratings for row in model.collect()
    } == expected_counts


def test_als_recovers_low_rank_matrix(spark):
    train, held_out = low_rank_split()
    model = als.fit(make_df(spark, train, RATING_SCHEMA), AlsSettings(iterations=8))
    vectors = collect_factors(model)
    assert len(vectors) == 100 and rms(errors(vectors, held_out)) < 0.1
    assert_users_are_optimal(vectors, train, 1e-4)

    pairs = [rating[:2] for rating in held_out]
    predictions = keyed(
        factors.predict(
            model,
            make_df(
                spark,
                [*pairs, (0, -LARGE_ID_OFFSET), (LARGE_ID_OFFSET, 0)],
                PAIR_SCHEMA,
            ),
        ),
        2,
    )
    assert_close(
        predictions,
        {(u, m): vectors["user", u] @ vectors["movie", m] for u, m in pairs},
    )


def test_implicit_user_factors_match_closed_form_solution(spark):
    interactions = [
        (user, movie, 1.0) for user, movie, _ in brute_force.random_ratings(1, 50, 40)
    ]
    settings = AlsSettings(iterations=2, regularization=0.05, confidence=20.0)
    vectors = collect_factors(
        als.fit(make_df(spark, interactions, RATING_SCHEMA), settings)
    )
    movie_ids = sorted({movie for _, movie, _ in interactions})
    movie_factors = np.array([vectors["movie", movie] for movie in movie_ids])
    for user, watched in brute_force.profiles(interactions).items():
        preferences = np.isin(movie_ids, list(watched))
        weighted = movie_factors.T * (1 + 20 * preferences)
        expected = np.linalg.solve(
            weighted @ movie_factors + 0.05 * len(watched) * np.eye(5),
            weighted @ preferences,
        )
        np.testing.assert_allclose(vectors["user", user], expected, atol=1e-9)


def random_model(spark, n_users: int, n_movies: int):
    """Build a random model with widely varying norms, including zero and duplicate vectors."""
    rng = np.random.default_rng(3)
    user_factors, movie_factors = (
        rng.normal(size=(n, 5)) * rng.lognormal(size=(n, 1))
        for n in (n_users, n_movies)
    )
    user_factors[:1], movie_factors[:1], movie_factors[2:9] = 0, 0, movie_factors[1:2]
    rows = [
        (side, id_, 1, vector.tolist())
        for side, matrix in (("user", user_factors), ("movie", movie_factors))
        for id_, vector in enumerate(matrix)
    ]
    return make_df(spark, rows, MODEL_SCHEMA), user_factors, movie_factors


def warm_start_ratings(sample_split) -> list:
    train, held_out = sample_split
    users, movies, _ = map(set, zip(*train))
    return [rating for rating in held_out if rating[0] in users and rating[1] in movies]


def global_mean_rmse(sample_split) -> float:
    mean = np.mean([rating for *_, rating in sample_split[0]])
    return rms([rating - mean for *_, rating in warm_start_ratings(sample_split)])
