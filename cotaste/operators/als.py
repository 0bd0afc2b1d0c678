"""Alternating least squares (ALS) training from scratch, and hyperparameter tuning."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    when,
)

from cotaste.operators import evaluation, factors
from cotaste.operators.factors import DEFAULT_SETTINGS, AlsSettings
from cotaste.operators.rating_blocks import rating_blocks
from cotaste.operators.ratings import has_ids
from cotaste.workspace import mark_materialized, materialize, run_concurrently

# Runs with a small test set get fewer iterations.
SMALL_TEST_ROWS = 20_500
SMALL_RUN_ITERATIONS = 12
LARGE_RUN_ITERATIONS = 20

IMPLICIT_SETTINGS = AlsSettings(iterations=10, regularization=0.05, confidence=20.0)


def choose_iterations(n_test_rows: Column) -> Column:
    """Return the number of iterations for the given test set size."""
    is_small = n_test_rows <= SMALL_TEST_ROWS
    return when(is_small, SMALL_RUN_ITERATIONS).otherwise(LARGE_RUN_ITERATIONS)


def choose_settings(test_rows: DataFrame) -> AlsSettings:
    """Choose settings from the number of test rows with both ids, including duplicates."""
    n_iterations = (
        test_rows.where(has_ids()).agg(choose_iterations(count("*"))).first()[0]
    )
    return AlsSettings(iterations=n_iterations)


def fit(ratings: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Train a model on ``user_id, movie_id, rating``, with one row per user-movie pair."""
    with rating_blocks(ratings) as blocks:
        return blocks.fit(settings)


def grid_search(
    train: DataFrame, validation: DataFrame, grid: Sequence[AlsSettings]
) -> tuple[DataFrame, AlsSettings, DataFrame]:
    """Fit each setting in ``grid``; return metrics per setting, the best setting and its model.

    The best has the lowest validation RMSE; ties go to the earlier setting. For explicit feedback,
    training error is aggregated in the rating blocks, so only ``validation`` is joined to factors.
    """
    train = materialize(train)
    train_rows, validation_rows = (
        df.withColumn("validates", lit(flag)).withColumnRenamed("rating", "actual")
        for df, flag in ((train, False), (materialize(validation), True))
    )
    is_validation = col("validates")

    def run_trial(
        trial_number: int, settings: AlsSettings
    ) -> tuple[DataFrame, DataFrame]:
        model = blocks.fit(settings)
        if settings.confidence is None:
            eval_rows = validation_rows
            train_mse = lit(blocks.mean_squared_error(model, settings))
        else:
            eval_rows = train_rows.unionByName(validation_rows)
            train_mse = avg(when(~is_validation, col("squared_error")))
        metrics = evaluation.with_errors(
            factors.predict(model, mark_materialized(eval_rows))
        ).agg(
            lit(trial_number).alias("setting"),
            lit(settings.rank).alias("n_factors"),
            lit(settings.iterations).alias("n_iterations"),
            lit(float(settings.regularization)).alias("regularization"),
            lit(blocks.n_ratings).cast("bigint").alias("n_fit"),
            count_if(is_validation).alias("n_valid"),
            sqrt(train_mse).alias("fit_rmse"),
            sqrt(avg(when(is_validation, col("squared_error")))).alias("valid_rmse"),
        )
        return model, materialize(metrics)

    trials = [partial(run_trial, *trial_args) for trial_args in enumerate(grid, 1)]
    with rating_blocks(train) as blocks:
        models, trial_metrics = zip(*run_concurrently(train.sparkSession, trials))
    results = reduce(DataFrame.unionByName, trial_metrics)
    best = results.orderBy(asc_nulls_last("valid_rmse"), "setting").first()["setting"]
    return (
        results.withColumn("is_best", col("setting") == best),
        grid[best - 1],
        models[best - 1],
    )
