"""Grid search computes explicit ALS training error without joining ratings to factor vectors."""

from unittest.mock import patch

import pytest

from cotaste.operators import als, evaluation, factors
from cotaste.operators.factors import AlsSettings
from tests import brute_force
from tests.support import RATING_SCHEMA, make_df


@pytest.mark.parametrize("confidence", [None, 2.0], ids=["explicit", "implicit"])
def test_grid_search_rmse_matches_prediction_rmse(spark, tight_limits, confidence):
    rows = brute_force.random_ratings(3, 150, 40, n_hubs=1)
    rows += [(-1, movie, 1.0 + movie % 5) for movie in range(40)]
    train_df = make_df(
        spark, [row for i, row in enumerate(rows) if i % 10], RATING_SCHEMA
    )
    val_df = make_df(spark, rows[::10], RATING_SCHEMA)
    with patch.object(factors, "predict", wraps=factors.predict) as predict_spy:
        results, _, model = als.grid_search(
            train_df, val_df, [AlsSettings(3, 1, 0.1, confidence)]
        )
    n_joined_rows = sum(call.args[1].count() for call in predict_spy.call_args_list)
    assert n_joined_rows == len(rows if confidence else rows[::10])
    metrics = results.first()
    for name, ratings_df in (("fit", train_df), ("valid", val_df)):
        predictions_df = factors.predict(
            model, ratings_df.withColumnRenamed("rating", "actual")
        )
        n, rmse = evaluation.rmse(predictions_df).first()
        assert (metrics[f"n_{name}"], metrics[f"{name}_rmse"]) == (
            n,
            pytest.approx(rmse, abs=1e-10),
        )
