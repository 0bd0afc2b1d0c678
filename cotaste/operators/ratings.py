"""Validate and deduplicate the raw rating log and change feed to one rating per user and movie."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from cotaste.functions.numeric import is_finite

RATING_KEY = ["user_id", "movie_id"]


def has_ids() -> Column:
    """Check that ``user_id`` and ``movie_id`` are both non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def is_valid_rating() -> Column:
    """Check that a row has both ids and a finite rating. No range is enforced."""
    return has_ids() & is_finite(col("rating"))


def is_valid_change() -> Column:
    """Check that a change has both ids and is either a delete or an upsert of a finite rating."""
    return has_ids() & (col("is_delete") | is_finite(col("rating")))


def get_invalid_rows(df: DataFrame, is_valid: Column) -> DataFrame:
    """Return the ratings or changes that fail ``is_valid``, each with a rejection ``reason``."""
    reason = (
        when(isnull("user_id"), "no_user")
        .when(isnull("movie_id"), "no_movie")
        .when(isnull("rating"), "no_rating")
        .otherwise("rating_not_finite")
    )
    return df.where(~is_valid).withColumn("reason", reason)


def distinct_rating_keys(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id, movie_id`` keys, ignoring all other columns."""
    return df.where(has_ids()).select(RATING_KEY).distinct()


def latest_per_rating_key(df: DataFrame, order: str, *extra_aggs: Column) -> DataFrame:
    """Return the row with the highest ``order`` for each user and movie, plus ``extra_aggs``."""
    value_cols = [name for name in df.columns if name not in (*RATING_KEY, order)]
    return df.groupBy(RATING_KEY).agg(
        F.max(order).alias(order),
        *(max_by(name, order).alias(name) for name in value_cols),
        *extra_aggs
    )


def current_ratings(rating_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``user_id, movie_id, rating`` and ``extra_cols`` from each key's latest valid row.

    Rows are ordered by arrival (``rating_id``). A later invalid row never overwrites a valid one.
    """
    return latest_per_rating_key(
        rating_log.where(is_valid_rating()), "rating_id"
    ).select(*RATING_KEY, "rating", *extra_cols)


def change_order() -> Column:
    """Return the sort key for changes to one rating: event time, then arrival order."""
    return struct("changed_at", "change_id")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each rating key. ``rating`` is null for deletes."""
    rating = when(~col("is_delete"), col("rating")).alias("rating")
    change = struct("change_id", "changed_at", "is_delete", rating)
    latest_df = (
        changes.where(has_ids())
        .groupBy(RATING_KEY)
        .agg(max_by(change, change_order()).alias("c"))
    )
    return latest_df.select(*RATING_KEY, "c.*")


def add_default_change_columns(df: DataFrame) -> DataFrame:
    """Add the change-tracking columns with their defaults for rows that have never changed."""
    return df.withColumns(
        {
            "change_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp"),
            "is_delete": lit(False),
        }
    )


def filter_newer_changes(
    changes: DataFrame, target: DataFrame, *extra_cols: str
) -> DataFrame:
    """Keep the ``latest_changes`` rows newer than the change recorded in ``target`` for their key.

    ``growth`` is the row count delta: 1 if the change adds a rating, -1 if it removes one, else 0.
    ``extra_cols`` are copied from the matching target row, and are null if there is no match.
    """
    existing_version = when(col("change_id").isNotNull(), change_order()).alias(
        "_recorded"
    )
    is_active = (~col("is_delete")).cast("bigint")
    existing_df = target.select(
        *RATING_KEY, existing_version, is_active.alias("_present"), *extra_cols
    )
    is_newer = isnull("_recorded") | (change_order() > col("_recorded"))
    newer_df = changes.join(existing_df, RATING_KEY, "left").where(is_newer)
    count_delta = is_active - coalesce("_present", lit(0))
    return newer_df.withColumn("growth", count_delta).drop("_recorded", "_present")
