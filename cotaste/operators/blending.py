"""Linear blending of the ALS and neighborhood predictors, whose errors are partly independent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, xxhash64

from cotaste.operators import als, factors, neighborhood
from cotaste.operators.factors import DEFAULT_SETTINGS, AlsSettings
from cotaste.operators.ratings import RATING_KEY
from cotaste.workspace import materialize, materialize_split, run_concurrently


def predict_cf_and_als(
    train: DataFrame, pairs: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``cf_prediction`` and ``als_prediction`` to the held-out pairs both models can score."""
    train, pairs = materialize(train), materialize(pairs)

    def predict_cf() -> DataFrame:
        scored = neighborhood.predict(train, pairs, held_out=True)
        prediction = col("prediction").alias("cf_prediction")
        return materialize(scored.select(*pairs.columns, prediction))

    scored, model = run_concurrently(
        train.sparkSession, [predict_cf, lambda: als.fit(train, settings)]
    )
    return factors.predict(model, scored).withColumnRenamed(
        "prediction", "als_prediction"
    )


def learn_alpha(
    train: DataFrame,
    settings: AlsSettings = DEFAULT_SETTINGS,
    holdout_modulus: int = 10,
) -> float:
    """Return the ALS weight, from 0 to 1, that minimizes the blend's squared error.

    The weight is fit on about ``1 / holdout_modulus`` of the training ratings, held out from both
    predictors. Defaults to 0.5 if it can't be estimated.
    """
    is_validation = xxhash64(lit(settings.seed), *RATING_KEY) % holdout_modulus == 0
    validation, train_split = materialize_split(
        train.withColumn("validates", is_validation), "validates"
    )
    prediction_diff = col("als_prediction") - col("cf_prediction")
    cf_residual = col("rating") - col("cf_prediction")
    optimal_alpha = try_divide(
        F.sum(prediction_diff * cf_residual), F.sum(prediction_diff * prediction_diff)
    )
    alpha = (
        predict_cf_and_als(train_split, validation, settings)
        .agg(optimal_alpha)
        .first()[0]
    )
    return 0.5 if alpha is None else min(max(alpha, 0.0), 1.0)


def predict(
    train: DataFrame, pairs: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the learned ``alpha`` and weighted ``blend`` to the output of ``predict_cf_and_als``."""
    train = materialize(train)
    alpha, predictions = run_concurrently(
        train.sparkSession,
        [
            lambda: learn_alpha(train, settings),
            lambda: predict_cf_and_als(train, pairs, settings),
        ],
    )
    blend = alpha * col("als_prediction") + (1 - alpha) * col("cf_prediction")
    return predictions.withColumns({"alpha": lit(alpha), "blend": blend})
