"""Views of the sparse user-movie matrix: indexes, lists, profiles and means."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    avg,
    col,
    collect_list,
    count,
    flatten,
    floor,
    sort_array,
    struct,
    transform,
)

from cotaste.operators.ordering import number_rows, number_within_groups
from cotaste.operators.ratings import RATING_KEY, distinct_rating_keys, has_ids
from cotaste.operators.skew import HotKeys, salted_join


def movie_index(interactions: DataFrame) -> DataFrame:
    """Assign each rated movie a zero-based ``movie_index``, ordered by ``movie_id``."""
    movies = interactions.where(has_ids()).select("movie_id").distinct()
    return number_rows(movies, ["movie_id"], "movie_index")


def characteristic_matrix(interactions: DataFrame) -> DataFrame:
    """Return the nonzero entries of the binary user-movie matrix as ``user_id, movie_index``."""
    hot_keys = HotKeys.find(interactions, "movie_id")
    entries = hot_keys.join(
        distinct_rating_keys(interactions), movie_index(interactions), "movie_id"
    )
    return entries.select("user_id", "movie_index")


def user_movie_lists(interactions: DataFrame) -> DataFrame:
    """Return each user's sorted ``movie_ids``, including duplicates, and distinct movie count.

    Duplicates are shuffled as counts and expanded only in the final array.
    """
    pair_counts = (
        interactions.where(has_ids())
        .groupBy(RATING_KEY)
        .agg(count("*").cast("int").alias("n"))
    )
    user_movies = pair_counts.groupBy("user_id").agg(
        sort_array(collect_list(struct("movie_id", "n"))).alias("cells")
    )
    repeated_ids = transform(
        "cells", lambda entry: array_repeat(entry["movie_id"], entry["n"])
    )
    return user_movies.select(
        "user_id",
        flatten(repeated_ids).alias("movie_ids"),
        array_size("cells").cast("bigint").alias("n_movies"),
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into a ``profile`` array, sorted by movie id.

    A profile can contain every movie in the catalog. If that is too large for one row, use
    ``paged_profiles``.
    """
    return ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        sort_array(collect_list(struct("movie_id", "rating"))).alias("profile"),
    )


def paged_profiles(
    ratings: DataFrame, group_col: str, member_col: str, page_size: int
) -> DataFrame:
    """Paginate each group's ratings by ``member_col`` as ``group_col, page_no, n_ratings, page``."""
    page_no = floor(col("position") / page_size).cast("int").alias("page_no")
    return (
        number_within_groups(ratings, group_col, [member_col])
        .groupBy(group_col, page_no, col("group_size").alias("n_ratings"))
        .agg(sort_array(collect_list(struct(member_col, "rating"))).alias("page"))
    )


def movie_profiles(ratings: DataFrame, page_size: int = 1000) -> DataFrame:
    """Build an inverted index from each movie to its ``raters``, paginated to bound row size."""
    pages = paged_profiles(ratings, "movie_id", "user_id", page_size)
    return pages.withColumnsRenamed({"n_ratings": "n_raters", "page": "raters"})


def mean_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Compute ``n_ratings``, ``mean_rating`` and ``is_constant`` (all ratings equal) per ``key``."""
    return ratings.groupBy(key).agg(
        count("*").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        (F.min("rating") == F.max("rating")).alias("is_constant"),
    )


def with_mean(df: DataFrame, ratings: DataFrame, key: str) -> DataFrame:
    """Join the ``mean_rating`` per ``key`` to a materialized DataFrame, dropping unmatched rows."""
    means = mean_ratings(ratings, key).select(key, "mean_rating")
    return salted_join(df, means, key).select(*df.columns, "mean_rating")


def global_mean(ratings: DataFrame) -> float | None:
    """Return the mean of all ratings, or None if there are no ratings."""
    return ratings.agg(avg("rating")).first()[0]
