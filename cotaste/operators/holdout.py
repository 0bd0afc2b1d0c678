"""Splitting ratings into a training set and held-out pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from cotaste.functions.numeric import total
from cotaste.operators.ordering import number_within_groups
from cotaste.operators.ratings import RATING_KEY, distinct_rating_keys, has_ids
from cotaste.operators.skew import join_lookup_tables
from cotaste.workspace import mark_materialized, materialize_split


def exclude_test_pairs(ratings: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Return the ratings whose user-movie pair is not in ``test_pairs``."""
    return ratings.join(distinct_rating_keys(test_pairs), RATING_KEY, "left_anti")


def split(ratings: DataFrame, test_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized training set and rated test pairs (``user_id, movie_id, actual``)."""
    test_keys = distinct_rating_keys(test_pairs).withColumn("_held", lit(True))
    test, train = materialize_split(
        ratings.join(test_keys, RATING_KEY, "left"), "_held"
    )
    return train, mark_materialized(
        test.select(*RATING_KEY, col("rating").alias("actual"))
    )


def summarize_coverage(ratings: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Return one row with the test row count and distinct pair counts by coverage category.

    Each pair counts in the first matching category: unrated, cold user, cold movie or warm. A user
    or movie is cold if it has no training ratings.
    """
    test_keys = test_pairs.where(has_ids()).select(*RATING_KEY, lit(1).alias("asked"))
    rating_keys = ratings.select(*RATING_KEY, lit(0).alias("asked"))
    pair_stats = (
        test_keys.unionByName(rating_keys)
        .groupBy(RATING_KEY)
        .agg(
            F.sum("asked").alias("n_rows"),
            (F.min("asked") == 0).alias("rated"),
            (F.max("asked") == 1).alias("tested"),
        )
    )
    test, train = materialize_split(pair_stats, "tested")
    warm_lookups = {
        key: train.select(key, lit(True).alias(f"warm_{key}")).distinct()
        for key in RATING_KEY
    }
    category = (
        when(~col("rated"), "unrated")
        .when(isnull("warm_user_id"), "cold_user")
        .when(isnull("warm_movie_id"), "cold_movie")
        .otherwise("warm")
    )
    return join_lookup_tables(test, warm_lookups, "left").agg(
        total(col("n_rows")).alias("n_test_rows"),
        count("*").alias("n_pairs"),
        *(
            count_if(category == name).alias(f"n_{name}")
            for name in ("unrated", "cold_user", "cold_movie", "warm")
        ),
    )


def random_split(
    ratings: DataFrame, test_divisor: int = 5, seed: int = 42
) -> DataFrame:
    """Add each user's ``n_ratings`` and flag ``n_ratings // test_divisor`` ratings as ``is_test``.

    Ratings are selected by a hash of the seed, user id and movie id, so the split is deterministic.
    """
    sort_hash = xxhash64(lit(seed), *RATING_KEY)
    numbered = number_within_groups(ratings, "user_id", [sort_hash, "movie_id"])
    return numbered.select(
        *ratings.columns,
        col("group_size").alias("n_ratings"),
        ((col("position") + 1) * test_divisor <= col("group_size")).alias("is_test"),
    )


def leave_last_out(ratings: DataFrame) -> DataFrame:
    """Return the latest rating and remaining training count for users with at least two ratings.

    ``ratings`` must have ``rated_at`` and ``rating_id``. Null timestamps are treated as oldest.
    """
    user_stats = ratings.groupBy("user_id").agg(
        F.max(struct("rated_at", "rating_id", "movie_id", "rating")).alias("last"),
        (count("*") - 1).alias("n_train"),
    )
    return user_stats.where("n_train > 0").select(
        "user_id", "last.movie_id", "last.rating", "last.rated_at", "n_train"
    )
