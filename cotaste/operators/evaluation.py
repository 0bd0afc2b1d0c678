"""Evaluation metrics that compare predictions with actual ratings.

In this module, ``scored`` is a DataFrame with ``user_id, movie_id, actual, prediction``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    percentile_approx,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from cotaste.functions.fields import NO_GENRE, parse_genres
from cotaste.functions.numeric import root_mean_square, round_score
from cotaste.operators.ordering import global_top_k, top_per_group
from cotaste.operators.ratings import RATING_KEY
from cotaste.operators.skew import join_lookup_tables
from cotaste.workspace import materialize

# Report line labels: one per absolute error bucket, followed by the RMSE.
BUCKET_LABELS = (">=0 and < 1", ">=1 and < 2", ">=2 and < 3", ">=3 and < 4", ">=4")
RMSE_LABEL = "RMSE"

SUPPORT_LEVELS = (0, 1, 5, 20, 100)

_BUCKETS = range(len(BUCKET_LABELS))


def prediction_error(prediction: Column | str = "prediction") -> Column:
    """Return the actual rating minus the predicted rating."""
    return col("actual") - (
        col(prediction) if isinstance(prediction, str) else prediction
    )


def join_actuals(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each prediction to its ``actual`` rating, dropping unmatched predictions."""
    return ratings.select(*RATING_KEY, col("rating").alias("actual")).join(
        predictions, RATING_KEY
    )


def with_errors(scored: DataFrame) -> DataFrame:
    """Add ``error``, ``abs_error`` and ``squared_error``."""
    return scored.withColumns(
        {
            "error": prediction_error(),
            "abs_error": F.abs(prediction_error()),
            "squared_error": prediction_error() * prediction_error(),
        }
    )


def summary_columns(errors: Column) -> list[Column]:
    """Build aggregates over non-null errors: ``n``, bucket counts ``n_0`` to ``n_4`` and ``rmse``.

    Buckets include their lower bound. NaN sorts above all numbers, so it falls in the last bucket.
    """
    last_bucket = _BUCKETS[-1]
    abs_error = round_score(F.abs(errors))
    bucket = when(abs_error >= last_bucket, last_bucket).otherwise(floor(abs_error))
    return [
        count(errors).alias("n"),
        *(count_if(bucket == index).alias(f"n_{index}") for index in _BUCKETS),
        root_mean_square(errors).alias("rmse"),
    ]


def summarize(scored: DataFrame) -> DataFrame:
    """Return one row of ``summary_columns``. Empty input gives zero counts and a null ``rmse``."""
    return scored.agg(*summary_columns(prediction_error()))


def rmse(scored: DataFrame) -> DataFrame:
    """Return a single row with ``n`` and ``rmse``."""
    return summarize(scored).select("n", "rmse")


def error_histogram(scored: DataFrame) -> DataFrame:
    """Return ``bucket, n`` for each of the five absolute error buckets, including empty ones."""
    counts = array(*(f"n_{index}" for index in _BUCKETS))
    return summarize(scored).select(posexplode(counts).alias("bucket", "n"))


def report(scored: DataFrame) -> DataFrame:
    """Build the six-row error report with ``line_no, label, figure`` and the formatted ``line``."""

    def build_row(line_no: int, label: str, metric_col: str) -> Column:
        text = coalesce(col(metric_col).cast("string"), lit("n/a"))
        return struct(
            lit(line_no).alias("line_no"),
            lit(label).alias("label"),
            col(metric_col).cast("double").alias("figure"),
            concat(lit(f"{label}: "), text).alias("line"),
        )

    metrics = [*((BUCKET_LABELS[n], f"n_{n}") for n in _BUCKETS), (RMSE_LABEL, "rmse")]
    rows = [build_row(line_no, *metric) for line_no, metric in enumerate(metrics, 1)]
    return summarize(scored).select(inline(array(*rows)))


def worst_errors(scored: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` rows by absolute error, ranked in ``place``. Lower ids break ties."""
    errors = with_errors(scored.select(*RATING_KEY, "actual", "prediction"))
    order = [-round_score(col("abs_error")), *map(col, RATING_KEY)]
    return global_top_k(errors, order, k).drop("abs_error")


def errors_by_support(
    scored: DataFrame, train: DataFrame, levels: Sequence[int] = SUPPORT_LEVELS
) -> DataFrame:
    """Compute ``n``, ``mae`` and ``rmse`` by user and movie support (training rating count).

    Each count is rounded down to the nearest value in ``levels``.
    """
    support_level = array_max(array(*(when(count("*") >= n, n) for n in levels)))
    support = {
        "user_id": train.groupBy("user_id").agg(support_level.alias("user_support")),
        "movie_id": train.groupBy("movie_id").agg(support_level.alias("movie_support")),
    }
    errors = join_lookup_tables(
        scored.select(*RATING_KEY, prediction_error().alias("error")), support, "left"
    )
    errors = errors.fillna(0, ["user_support", "movie_support"])
    return errors.groupBy("user_support", "movie_support").agg(
        count("*").alias("n"),
        avg(F.abs("error")).alias("mae"),
        root_mean_square(col("error")).alias("rmse"),
    )


def errors_by_genre(scored: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``genre, n, rmse``. A pair counts toward each genre of its movie, or ``NO_GENRE``."""
    movie_errors = scored.groupBy("movie_id").agg(
        count("*").alias("n"),
        F.sum(prediction_error() * prediction_error()).alias("squared_error"),
    )
    movie_genres = movies.select(
        "movie_id", parse_genres(col("genres")).alias("genres")
    )
    genre = explode(coalesce("genres", array(lit(NO_GENRE))))
    genre_errors = movie_errors.join(movie_genres, "movie_id", "left").withColumn(
        "genre", genre
    )
    return genre_errors.groupBy("genre").agg(
        F.sum("n").alias("n"), sqrt(F.sum("squared_error") / F.sum("n")).alias("rmse")
    )


def ranking_quality(scored: DataFrame, k: int = 10) -> DataFrame:
    """Compute NDCG@k as ``user_id, n, ranked, ndcg`` for users with at least two scored pairs.

    ``ranked`` lists the ``movie_id, rating, prediction`` of the top ``k`` predictions. Negative
    ratings have zero gain, and ``ndcg`` is null when the user's ideal DCG is zero.
    """
    scored = materialize(
        scored.select(*RATING_KEY, col("actual").alias("rating"), "prediction")
    )

    def compute_dcg(
        order: Sequence[Column | str], output_col: str, *extra_aggs: Column
    ) -> DataFrame:
        discounted_gain = greatest("rating", lit(0.0)) / log2(col("place") + 1)
        top_k = top_per_group(scored, ["user_id"], order, k)
        return top_k.groupBy("user_id").agg(
            F.sum(discounted_gain).alias(output_col), *extra_aggs
        )

    entry = struct("movie_id", "rating", "prediction").alias("entry")
    ranked = sort_array(collect_list(struct("place", entry)))["entry"].alias("ranked")
    predicted_dcg = compute_dcg(
        [round_score(col("prediction")).desc(), "movie_id"], "gain", ranked
    )
    eligible_users = (
        scored.groupBy("user_id").agg(count("*").alias("n")).where("n >= 2")
    )
    return (
        eligible_users.join(predicted_dcg, "user_id")
        .join(compute_dcg([desc("rating")], "ideal"), "user_id")
        .select("user_id", "n", "ranked", try_divide("gain", "ideal").alias("ndcg"))
    )


def error_quantiles(
    scored: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``pct, n, abs_error`` from a quantile sketch with rank error up to ``n / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = scored.agg(
        count("*").alias("n"),
        percentile_approx(F.abs(prediction_error()), fractions, accuracy).alias(
            "quantiles"
        ),
    )
    exploded = summary.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "pct")
    )
    return exploded.select(
        "pct", "n", get("quantiles", col("index")).alias("abs_error")
    )
