"""Test that computing co-ratings does not replicate a hot user's history for each user pair."""

from cotaste.operators import pearson
from tests.support import (
    RATING_SCHEMA,
    configured,
    make_df,
    measure_shuffle_bytes,
    tuples,
)


def test_shuffle_size_grows_sublinearly_with_hot_user_pairs(spark):
    rows = [(0, movie, 5.0) for movie in range(3000)]
    rows += [(user, movie, 2.0) for user in range(1, 201) for movie in (user, -user)]
    ratings_df = make_df(spark, rows, RATING_SCHEMA)

    def check_co_ratings(n_neighbors: int) -> None:
        neighbors = range(1, n_neighbors + 1)
        pairs = [(0, user) for user in neighbors] + [(1, 0), (0, 999), (None, 0)]
        actual_df = pearson.co_ratings(
            make_df(spark, pairs, "user_a bigint, user_b bigint"), ratings_df
        )
        assert tuples(actual_df) == [(0, n, n, 5.0, 2.0) for n in neighbors] + [
            (1, 0, 1, 2.0, 5.0)
        ]

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_bytes = measure_shuffle_bytes(spark, lambda: check_co_ratings(10))
        scaled_bytes = measure_shuffle_bytes(spark, lambda: check_co_ratings(200))
    assert scaled_bytes < 2 * baseline_bytes
