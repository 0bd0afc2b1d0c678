"""File-based batch jobs: movie similarity, ALS and user-based collaborative filtering (CF).

Each job reads comma-separated text and commits its outputs under ``output_dir``. Malformed lines
are quarantined in ``rejected_ratings`` and ``rejected_tests``; with ``strict`` they fail the job
before any result is written. A rerun replaces the results, and an interrupted run leaves the
previous results intact.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cotaste.functions.minhash import DEFAULT_BANDING, Banding
from cotaste.operators import als, evaluation, factors, holdout, lsh, neighborhood
from cotaste.operators.audiences import MOVIE_PAIR, as_movie_pairs, audience_members
from cotaste.operators.ratings import RATING_KEY, latest_per_rating_key
from cotaste.operators.sets import DEFAULT_THRESHOLD, SetFamily
from cotaste.sources import sinks, text
from cotaste.sources.outputs import Table
from cotaste.workspace import materialize, run_concurrently


def find_similar_movies(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    strict: bool = False,
    threshold: float = DEFAULT_THRESHOLD,
    banding: Banding | None = DEFAULT_BANDING,
) -> DataFrame:
    """Find movie pairs with similar sets of raters and write them to ``similar_movies``.

    Candidates come from MinHash LSH with ``banding``, so pairs near the threshold may be missed.
    Pass ``banding=None`` for an exact search. Jaccard scores are always exact.

    Returns ``movie_a < movie_b, jaccard``.
    """
    quarantine = Table(spark, f"{output_dir}/rejected_ratings")
    lines = text.read_lines(spark, ratings_path)
    members = audience_members(
        text.ingest_lines(lines, text.PAIR_FIELDS, quarantine, strict)
    )
    if banding is None:
        pairs = SetFamily.of(members).similar_pairs(threshold)
    else:
        pairs = lsh.similar_pairs(
            lsh.build_minhash_family(members, banding.n_hashes), threshold, banding
        )
    pairs = materialize(as_movie_pairs(pairs).select(*MOVIE_PAIR, "jaccard"))
    sinks.write_similar_movies(pairs, f"{output_dir}/similar_movies")
    return pairs


def predict_with_als(
    spark: SparkSession,
    ratings_path: str,
    test_path: str,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Predict the held-out ratings with ALS and write ``predictions`` and ``report``.

    Returns ``user_id, movie_id, actual, prediction`` for each rated test pair whose user and
    movie both appear in the training set.
    """

    def predict(
        train: DataFrame, actuals: DataFrame, test_rows: DataFrame
    ) -> DataFrame:
        return factors.predict(als.fit(train, als.choose_settings(test_rows)), actuals)

    return _run_prediction(spark, ratings_path, test_path, output_dir, strict, predict)


def predict_with_user_cf(
    spark: SparkSession,
    ratings_path: str,
    test_path: str,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Predict the held-out ratings with user-based CF and write ``predictions`` and ``report``.

    Returns ``user_id, movie_id, actual, prediction`` for each rated test pair whose user appears
    in the training set.
    """

    def predict(train: DataFrame, actuals: DataFrame, _: DataFrame) -> DataFrame:
        return neighborhood.predict(train, actuals, held_out=True)

    return _run_prediction(spark, ratings_path, test_path, output_dir, strict, predict)


def _run_prediction(
    spark: SparkSession,
    ratings_path: str,
    test_path: str,
    output_dir: str,
    strict: bool,
    predict_fn: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    def make_ingest_task(
        path: str, fields: tuple[str, ...], quarantine_name: str
    ) -> Callable[[], DataFrame]:
        quarantine = Table(spark, f"{output_dir}/{quarantine_name}")
        return lambda: text.ingest_lines(
            text.read_lines(spark, path), fields, quarantine, strict
        )

    rating_rows, test_rows = run_concurrently(
        spark,
        [
            make_ingest_task(ratings_path, text.RATING_FIELDS, "rejected_ratings"),
            make_ingest_task(test_path, text.PAIR_FIELDS, "rejected_tests"),
        ],
    )
    ratings = latest_per_rating_key(rating_rows, "line_id").select(
        *RATING_KEY, "rating"
    )
    train, actuals = holdout.split(ratings, test_rows)
    predictions = materialize(
        predict_fn(train, actuals, test_rows).select(
            *RATING_KEY, "actual", "prediction"
        )
    )
    sinks.write_predictions(predictions, f"{output_dir}/predictions")
    sinks.write_report(evaluation.report(predictions), f"{output_dir}/report")
    return predictions
