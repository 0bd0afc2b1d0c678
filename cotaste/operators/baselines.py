"""Baseline predictors that use only means and biases, for benchmarking other models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cotaste.operators.matrix import global_mean, with_mean
from cotaste.operators.ratings import RATING_KEY
from cotaste.operators.skew import join_lookup_tables, repeated_joins
from cotaste.workspace import materialize


def predict_mean(
    train: DataFrame, pairs: DataFrame, key: str | None = None
) -> DataFrame:
    """Add ``prediction``: the training mean per ``key``, or the global mean if no key is given.

    Pairs with no such mean are dropped.
    """
    if key is None:
        mean = lit(global_mean(train)).cast("double")
        return pairs.withColumn("prediction", mean).where(mean.isNotNull())
    return with_mean(materialize(pairs), train, key).withColumnRenamed(
        "mean_rating", "prediction"
    )


def predict_with_biases(
    train: DataFrame, pairs: DataFrame, n_iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Add ``user_bias``, ``movie_bias`` and ``prediction``, the global mean plus both biases.

    Each iteration updates all movie biases, then all user biases, to
    ``sum(residuals) / (count + damping)``. Users and movies missing from ``train`` get a bias of 0.
    """
    if n_iterations < 1:
        raise ValueError("Fitting biases takes at least one sweep")
    train = materialize(train)
    mean = lit(global_mean(train)).cast("double")

    def fit_biases(ratings: DataFrame, key: str) -> DataFrame:
        residual = col("rating") - mean - col("bias")
        return ratings.groupBy(key).agg(
            (F.sum(residual) / (count("*") + damping)).alias("bias")
        )

    with repeated_joins(train, *RATING_KEY) as join_on:
        with_user_bias = train.withColumn("bias", lit(0.0))
        for _ in range(n_iterations):
            movie_biases = materialize(fit_biases(with_user_bias, "movie_id"))
            user_biases = fit_biases(join_on["movie_id"](movie_biases), "user_id")
            with_user_bias = join_on["user_id"](user_biases)
        user_biases = materialize(user_biases)

    biases = {
        "user_id": user_biases.withColumnRenamed("bias", "user_bias"),
        "movie_id": movie_biases.withColumnRenamed("bias", "movie_bias"),
    }
    with_biases = join_lookup_tables(pairs, biases, "left").fillna(
        0.0, ["user_bias", "movie_bias"]
    )
    return with_biases.withColumn(
        "prediction", mean + col("user_bias") + col("movie_bias")
    )
