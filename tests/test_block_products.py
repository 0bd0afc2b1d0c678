"""Test that block-partitioned products find every pair without replicating lists to tiles."""

import random

import pytest

from cotaste.operators import neighborhood, overlap, pearson
from cotaste.plans import (
    accuracy,
    accuracy_sql,
    neighbors,
    neighbors_sql,
    similarity,
    similarity_sql,
)
from tests import brute_force
from tests.support import (
    PAIR_SCHEMA,
    RATING_SCHEMA,
    assert_close,
    assert_matches_sql,
    configured,
    make_df,
    keyed,
)


@pytest.fixture(autouse=True)
def only_blocks(spark, tight_limits, monkeypatch):
    monkeypatch.delattr(overlap, "_join_pages")
    monkeypatch.setattr(overlap, "_READS_PER_COPY", 1000)
    with configured(spark, {overlap.BLOCK_VALUES_SETTING: "700"}):
        yield


@pytest.mark.parametrize("n_hubs, min_shared", [(0, 2), (1, 2), (3, 2), (3, 5)])
def test_correlations_match_brute_force(spark, n_hubs, min_shared):
    hot_user_ratings = [
        (user, m, (user * m) % 7 / 2) for user in (-1, -2) for m in range(60)
    ]
    ratings = brute_force.random_ratings(n_hubs, 120, 60, n_hubs) + hot_user_ratings
    actual_df = pearson.user_correlations(
        make_df(spark, ratings, RATING_SCHEMA), min_shared
    )
    assert_close(keyed(actual_df, 2), brute_force.correlations(ratings, min_shared))


def test_predictions_match_brute_force(spark):
    ratings = brute_force.random_ratings(2, 120, 60, n_hubs=2)
    pairs = {rating[:2] for rating in random.Random(1).sample(ratings, 150)} | {
        (0, 999),
        (999, 0),
    }
    train = [rating for rating in ratings if rating[:2] not in pairs]
    actual_df = neighborhood.predict(
        make_df(spark, train, RATING_SCHEMA), make_df(spark, pairs, PAIR_SCHEMA), True
    )
    assert_close(keyed(actual_df, 2), brute_force.predictions(train, pairs))


@pytest.mark.parametrize(
    "report, sql",
    [
        (neighbors.user_cf_recommend, neighbors_sql.USER_CF_RECOMMEND),
        (similarity.movie_top_neighbors, similarity_sql.MOVIE_TOP_NEIGHBORS),
        (similarity.similar_movie_predict, similarity_sql.SIMILAR_MOVIE_PREDICT),
        (accuracy.user_cf_cross_validation, accuracy_sql.USER_CF_CROSS_VALIDATION),
    ],
    ids=["recommendations", "nearest_movies", "audience_predictions", "folds"],
)
def test_reports_match_reference_sql(spark, odd_dir, report, sql):
    assert_matches_sql(report(spark, odd_dir), sql, odd_dir)
