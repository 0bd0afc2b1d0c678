"""Data quality metrics for the raw rating log."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
)

from cotaste.functions.numeric import is_finite, total
from cotaste.operators.ratings import RATING_KEY, has_ids
from cotaste.workspace import materialize

STAR_SCALE = [half_stars / 2 for half_stars in range(1, 11)]

_COUNT_COLUMNS = (
    "n_rows",
    "n_redelivered",
    "n_null_id",
    "n_no_rating",
    "n_off_scale",
    "n_unknown_movie",
    "n_users",
    "n_movies",
    "n_cells",
    "n_repeated_cells",
)


def audit_ratings(rating_log: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with data quality counts and the rating matrix's size and density.

    Except in ``n_rows`` and ``n_redelivered``, each ``rating_id`` counts once. The log is first
    aggregated to one row per user and movie, and all metrics come from that smaller table.
    """
    has_finite_rating = is_finite(col("rating"))
    deduped = rating_log.groupBy(
        "rating_id",
        *RATING_KEY,
        (~has_finite_rating).alias("no_rating"),
        (has_finite_rating & ~col("rating").isin(STAR_SCALE)).alias("off_scale"),
    ).count()
    cells = materialize(
        deduped.groupBy(RATING_KEY).agg(
            F.sum("count").alias("deliveries"),
            count("*").alias("entries"),
            count_if("no_rating").alias("no_rating"),
            count_if("off_scale").alias("off_scale"),
        )
    )
    cell_metrics = cells.agg(
        F.sum("deliveries").alias("n_rows"),
        F.sum(col("deliveries") - col("entries")).alias("n_redelivered"),
        F.sum(when(~has_ids(), col("entries"))).alias("n_null_id"),
        F.sum("no_rating").alias("n_no_rating"),
        F.sum("off_scale").alias("n_off_scale"),
        count_if(has_ids()).alias("n_cells"),
        count_if(has_ids() & (col("entries") > 1)).alias("n_repeated_cells"),
    )
    user_metrics = cells.where(has_ids()).agg(
        count_distinct("user_id").alias("n_users")
    )
    movie_metrics = (
        cells.where(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.sum("entries").alias("entries"), count("user_id").alias("users"))
        .join(movies.select("movie_id", lit(True).alias("listed")), "movie_id", "left")
        .agg(
            F.sum(when(isnull("listed"), col("entries"))).alias("n_unknown_movie"),
            count_if(col("users") > 0).alias("n_movies"),
        )
    )
    all_metrics = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [cell_metrics, user_metrics, movie_metrics],
    )
    matrix_size = col("n_users").cast("double") * col("n_movies")
    counts = all_metrics.agg(*(total(col(name)).alias(name) for name in _COUNT_COLUMNS))
    return counts.withColumn("density", try_divide("n_cells", matrix_size))
