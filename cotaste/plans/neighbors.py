"""Neighborhood collaborative filtering (CF): correlations, predictions and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least

from cotaste.operators import baselines, neighborhood, pearson
from cotaste.operators.ratings import RATING_KEY
from cotaste.plans.inputs import load_test_pairs, load_ratings, load_train
from cotaste.workspace import materialize

# At this sample size, estimates are typically within 0.05 stars of the exact prediction.
SAMPLED_RATERS = 300


def user_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations for user pairs with at least two co-rated training movies."""
    return pearson.user_correlations(load_train(spark, data_dir))


def user_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 20 most correlated neighbors with at least five co-rated movies."""
    return pearson.top_neighbors(load_train(spark, data_dir)).drop("neighbor_mean")


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ratings of every movie co-rated by a user and their nearest neighbor."""
    train = materialize(load_train(spark, data_dir))
    nearest_pairs = pearson.top_neighbors(train, k=1).select(
        least("user_id", "neighbor_id").alias("user_a"),
        greatest("user_id", "neighbor_id").alias("user_b"),
    )
    return pearson.co_ratings(nearest_pairs.distinct(), train)


def user_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair, rated or not, from all correlated raters of its movie."""
    train = load_train(spark, data_dir)
    test_pairs = load_test_pairs(spark, data_dir)
    return neighborhood.predict(train, test_pairs, held_out=True)


def approx_user_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each test pair's prediction by sampling the raters of popular movies."""
    train = load_train(spark, data_dir)
    test_pairs = load_test_pairs(spark, data_dir)
    estimates = neighborhood.predict(
        train, test_pairs, held_out=True, max_raters=SAMPLED_RATERS
    )
    return estimates.select(*RATING_KEY, col("prediction").alias("estimate"))


def user_knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair from the 20 most correlated raters of its movie."""
    train = load_train(spark, data_dir)
    test_pairs = load_test_pairs(spark, data_dir)
    return neighborhood.predict_from_nearest(train, test_pairs, held_out=True)


def movie_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair from the user's ratings of correlated movies (item-based CF)."""
    train = load_train(spark, data_dir)
    test_pairs = load_test_pairs(spark, data_dir)
    return neighborhood.predict_from_movies(train, test_pairs, held_out=True)


def neighbor_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five neighbors with the largest absolute contribution to each test prediction."""
    train = load_train(spark, data_dir)
    test_pairs = load_test_pairs(spark, data_dir)
    return neighborhood.strongest_contributions(train, test_pairs, held_out=True)


def user_cf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unrated movies per user from their nearest neighbors' ratings."""
    return neighborhood.recommend(load_ratings(spark, data_dir))


def bias_baseline_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair from user and movie biases, including cold-start pairs."""
    return baselines.predict_with_biases(
        load_train(spark, data_dir), load_test_pairs(spark, data_dir)
    )
