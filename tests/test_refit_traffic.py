"""Test that a large refit shuffles factor vectors instead of per-rating partial sums."""

import numpy as np

from cotaste.operators import factors
from cotaste.operators.skew import HOT_ROWS_SETTING
from tests.support import (
    RATING_SCHEMA,
    assert_close,
    configured,
    make_df,
    keyed,
    measure_shuffle_bytes,
)


def test_large_refit_reduces_shuffle_bytes_without_changing_factors(spark):
    rng = np.random.default_rng(1)
    rows = [
        (user, movie, 1.0 + user * movie % 5)
        for user in range(400)
        for movie in rng.permutation(500)[:30].tolist()
    ]
    rows += [(user, -1, 3.0) for user in range(2500)]
    user_factors = [
        ("user", user, 1, vector)
        for user, vector in enumerate(rng.normal(size=(390, 5)).tolist())
    ]
    ratings = make_df(spark, rows, RATING_SCHEMA)
    model = make_df(spark, user_factors, factors.MODEL_SCHEMA)
    results = []

    def refit() -> None:
        movie_factors = factors.solve_side(ratings, "movie", model)
        results.append(keyed(movie_factors.select("id", "n_ratings", "factors"), 2))

    high_parallelism_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with configured(spark, high_parallelism_config):
        small_strategy_bytes = measure_shuffle_bytes(spark, refit)
        with configured(spark, {HOT_ROWS_SETTING: "2000"}):
            large_strategy_bytes = measure_shuffle_bytes(spark, refit)
    assert_close(*results)
    assert large_strategy_bytes < 0.7 * small_strategy_bytes
