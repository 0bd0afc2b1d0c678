"""Test correlations and neighborhood predictions against hand-computed and brute-force results."""

import math
import random

import pytest

from cotaste.operators import evaluation, holdout, neighborhood, overlap, pearson
from cotaste.operators.overlap import TILE_MATCHES_SETTING
from cotaste.operators.skew import HOT_ROWS_SETTING
from cotaste.plans import neighbors
from cotaste.plans.inputs import load_train
from tests import brute_force
from tests.support import (
    PAIR_SCHEMA,
    RATING_SCHEMA,
    assert_close,
    make_df,
    keyed,
    tuples,
)

SMALL_RATINGS = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (1, 30, 4.0),
    (1, 40, 4.0),
    (2, 10, 3.0),
    (2, 20, 1.0),
    (2, 30, 2.0),
    (2, 40, 5.0),
    (2, 60, 0.5),
    (3, 10, 1.0),
    (3, 20, 3.0),
    (3, 30, 5.0),
    (3, 40, 1.0),
    (4, 10, 3.0),
    (4, 20, 3.0),
    (4, 30, 3.5),
    (4, 40, 1.5),
    (5, 10, 1.0),
    (5, 50, 5.0),
    (6, 10, 2.0),
]
HELD_OUT = [(1, 40), (2, 60), (3, 50), (4, 30), (5, 10), (6, 10)]


@pytest.fixture
def small_train(spark):
    return holdout.exclude_test_pairs(
        make_df(spark, SMALL_RATINGS, RATING_SCHEMA),
        make_df(spark, HELD_OUT, PAIR_SCHEMA),
    )


def test_weights_and_means_use_only_co_rated_movies(small_train):
    expected = {
        (1, 2): (3, 1, 4, 2),
        (1, 3): (3, -0.5, 4, 3),
        (1, 4): (2, 0, 4, 3),
        (2, 3): (4, -0.662541, 2.75, 2.5),
        (2, 4): (3, -0.866025, 3, 2.5),
        (3, 4): (3, 0.5, 1.666667, 2.5),
    }
    assert_close(keyed(pearson.user_correlations(small_train), 2), expected, 1e-6)


def test_predictions_and_metrics_match_hand_computed_values(spark, small_train):
    predictions = neighborhood.predict(
        small_train, make_df(spark, HELD_OUT, PAIR_SCHEMA)
    )
    expected = {
        (1, 40): (2, 6.666667),
        (2, 60): (0, 2.75),
        (3, 50): (0, 2.5),
        (4, 30): (2, 4.354059),
        (5, 10): (0, 5),
    }
    assert_close(keyed(predictions, 2), expected, 1e-6)
    summary = evaluation.summarize(
        evaluation.join_actuals(
            predictions, make_df(spark, SMALL_RATINGS, RATING_SCHEMA)
        )
    )
    assert tuple(summary.first()) == pytest.approx((4, 1, 0, 2, 0, 1, 2.688077))


def test_co_ratings_returns_movies_rated_by_both_users(spark, small_train):
    pairs = make_df(spark, [(1, 4), (1, 5)], "user_a bigint, user_b bigint")
    assert tuples(pearson.co_ratings(pairs, small_train)) == [
        (1, 4, 10, 5, 3),
        (1, 4, 20, 3, 3),
    ]


def test_weight_is_exactly_zero_without_variance_or_covariance(spark):
    ratings_by_user = {
        1: [0.1] * 3,
        2: [0.1, 0.2, 0.3],
        3: [0.7, 3.3, 0.7],
        4: [1e9, 1e9 + 1, 1e9 + 2],
    }
    ratings = [
        (user, *movie_rating)
        for user, values in ratings_by_user.items()
        for movie_rating in enumerate(values)
    ]
    correlations = keyed(
        pearson.user_correlations(make_df(spark, ratings, RATING_SCHEMA)), 2
    )
    weights = {pair: stats[1] for pair, stats in correlations.items()}
    assert weights.pop((2, 4)) == pytest.approx(1)
    assert list(weights.values()) == [0.0] * 5


@pytest.mark.parametrize("n_hubs, min_shared", [(0, 2), (1, 2), (3, 2), (3, 5)])
def test_correlations_match_brute_force(spark, tight_limits, n_hubs, min_shared):
    ratings = brute_force.random_ratings(n_hubs, 60, 40, n_hubs)
    actual = pearson.user_correlations(
        make_df(spark, ratings, RATING_SCHEMA), min_shared
    )
    assert_close(keyed(actual, 2), brute_force.correlations(ratings, min_shared))


@pytest.mark.parametrize("n_hubs", [1, 2, 4])
@pytest.mark.parametrize("held_out", [True, False])
def test_predictions_match_brute_force(spark, tight_limits, n_hubs, held_out):
    train = brute_force.random_ratings(n_hubs, 60, 40, n_hubs)
    pairs = {rating[:2] for rating in random.Random(1).sample(train, 70)} | {
        (0, 99),
        (99, 0),
    }
    if held_out:
        train = [rating for rating in train if rating[:2] not in pairs]
    actual = neighborhood.predict(
        make_df(spark, train, RATING_SCHEMA),
        make_df(spark, pairs, PAIR_SCHEMA),
        held_out,
    )
    assert_close(keyed(actual, 2), brute_force.predictions(train, pairs))


def test_hot_user_split_across_tiles_matches_brute_force(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(overlap, "PAGE_ENTRIES", 3)
    monkeypatch.setattr(overlap, "MAX_TASKS", 4)
    spark.conf.set(TILE_MATCHES_SETTING, "120")
    hot_user_ratings = [(100, movie, movie % 7 / 2) for movie in range(0, 36)]
    train = brute_force.random_ratings(5, 40, 40, n_hubs=1) + hot_user_ratings
    pairs = [(user, movie) for user in (1, 2, 3, 100) for movie in (0, 9, 37, 38, 39)]
    actual = neighborhood.predict(
        make_df(spark, train, RATING_SCHEMA), make_df(spark, pairs, PAIR_SCHEMA)
    )
    assert_close(keyed(actual, 2), brute_force.predictions(train, pairs))


def test_movie_rated_by_all_users_does_not_cause_join_explosion(spark):
    """A naive self-join of these ratings would produce twenty billion pairs."""
    hot_movie_ratings = spark.range(200_000).selectExpr(
        "id AS user_id", "-1L AS movie_id", "1D AS rating"
    )
    other_ratings = make_df(
        spark, [(1, 7, 2.0), (2, 7, 5.0), (3, 8, 4.0)], RATING_SCHEMA
    )
    assert tuples(
        pearson.user_correlations(hot_movie_ratings.union(other_ratings))
    ) == [(1, 2, 2, 1.0, 1.5, 3.0)]


@pytest.fixture
def planned_matches(monkeypatch) -> list[float]:
    """Record the planned match count of each tiled matrix product."""
    match_counts = []
    original_join_pages = overlap._join_pages

    def record_and_join(groups, right, load):
        match_counts.append(load.totals["matches"])
        return original_join_pages(groups, right, load)

    monkeypatch.setattr(overlap, "_join_pages", record_and_join)
    return match_counts


def ratings_with_three_hot_movies(n_users: int) -> list[tuple]:
    """Generate each user's ratings for three hot movies and one movie with a single co-rater."""
    rng = random.Random(n_users)
    pairs = [
        (user, movie) for user in range(n_users) for movie in (-1, -2, -3, user // 2)
    ]
    return [(*pair, rng.randint(1, 10) / 2) for pair in pairs]


@pytest.mark.parametrize("held_out", [True, False])
def test_long_tail_predictions_compare_only_raters_of_target_movie(
    spark, planned_matches, held_out
):
    for n_users in (400, 1600):
        train = ratings_with_three_hot_movies(n_users)
        pairs = [(user, user // 2 + 1) for user in range(n_users)]
        inputs = make_df(spark, train, RATING_SCHEMA), make_df(
            spark, pairs, PAIR_SCHEMA
        )
        actual = neighborhood.predict(*inputs, held_out)
        assert planned_matches[-1] <= 4 * n_users
    assert_close(keyed(actual, 2), brute_force.predictions(train, pairs))


def test_rater_sampling_reduces_matches_and_is_invariant_to_tile_size(
    spark, planned_matches, tight_limits
):
    spark.conf.unset(HOT_ROWS_SETTING)
    pairs = {(user, -1) for user in range(0, 600, 3)}
    train = [
        rating
        for rating in ratings_with_three_hot_movies(600)
        if rating[:2] not in pairs
    ]
    inputs = (
        make_df(spark, train, RATING_SCHEMA),
        make_df(spark, pairs, PAIR_SCHEMA),
        True,
    )
    estimates = []
    for tile_matches in ("100000", "900"):
        spark.conf.set(TILE_MATCHES_SETTING, tile_matches)
        estimates.append(keyed(neighborhood.predict(*inputs, max_raters=40), 2))
    assert_close(*estimates)
    neighborhood.predict(*inputs)
    assert planned_matches[0] < planned_matches[-1] / 5


def test_rater_sampling_has_low_error_and_is_exact_for_long_tail_movies(
    spark, larger_dir
):
    exact = keyed(neighbors.user_cf_predict(spark, larger_dir), 2)
    estimates = keyed(neighbors.approx_user_cf_predict(spark, larger_dir), 2)
    n_raters = dict(load_train(spark, larger_dir).groupBy("movie_id").count().collect())
    assert estimates.keys() == exact.keys()
    errors = {pair: abs(estimates[pair][0] - exact[pair][1]) for pair in exact}
    assert (
        1e-6
        < math.sqrt(sum(error**2 for error in errors.values()) / len(errors))
        < 0.02
    )
    assert all(
        error < 1e-9
        for (_, movie), error in errors.items()
        if n_raters.get(movie, 0) <= 100
    )
