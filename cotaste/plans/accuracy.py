"""Accuracy metrics and error analysis for the predictors on held-out ratings."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, explode, lit, pmod

from cotaste.functions.numeric import root_mean_square
from cotaste.operators import baselines, evaluation, neighborhood
from cotaste.operators.evaluation import prediction_error
from cotaste.operators.ratings import RATING_KEY
from cotaste.plans.inputs import load_ratings, load_split
from cotaste.plans.neighbors import user_cf_predict
from cotaste.sources import sinks
from cotaste.sources.tables import read_table
from cotaste.workspace import materialize, output_path, run_concurrently

MEAN_MODELS = {"global_mean": None, "user_mean": "user_id", "movie_mean": "movie_id"}
OVERLAP_LEVELS = (2, 3, 5, 10, 20)
N_FOLDS = 5


def _score_user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhood.predict(*load_split(spark, data_dir), held_out=True)


def baseline_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the global, user and movie mean baselines and write a ``<model>_report`` each."""
    train, actuals = load_split(spark, data_dir)

    def evaluate_model(model: str, key: str | None) -> DataFrame:
        report = materialize(
            evaluation.report(baselines.predict_mean(train, actuals, key))
        )
        sinks.write_report(report, output_path(spark, output_dir, f"{model}_report"))
        return report.select(lit(model).alias("model"), "line_no", "label", "figure")

    reports = run_concurrently(
        spark, [partial(evaluate_model, *model) for model in MEAN_MODELS.items()]
    )
    return reduce(DataFrame.unionByName, reports)


def bias_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the user and movie bias baseline, which scores every rated test pair."""
    return evaluation.rmse(baselines.predict_with_biases(*load_split(spark, data_dir)))


def movie_cf_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-bucket error histogram for the movie-based neighborhood predictor."""
    scored = neighborhood.predict_from_movies(
        *load_split(spark, data_dir), held_out=True
    )
    return evaluation.error_histogram(scored)


def user_cf_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five error bucket counts and the RMSE for the neighborhood predictor."""
    return evaluation.summarize(_score_user_cf(spark, data_dir))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join neighborhood predictions to actual ratings; add signed, absolute and squared errors."""
    predictions = user_cf_predict(spark, data_dir).select(*RATING_KEY, "prediction")
    scored = evaluation.join_actuals(predictions, load_ratings(spark, data_dir))
    return evaluation.with_errors(scored)


def user_cf_worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhood predictor's 100 largest absolute errors on held-out ratings."""
    return evaluation.worst_errors(_score_user_cf(spark, data_dir))


def user_cf_errors_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the neighborhood predictor's error by user and movie training rating counts."""
    train, actuals = load_split(spark, data_dir)
    return evaluation.errors_by_support(
        neighborhood.predict(train, actuals, held_out=True), train
    )


def user_cf_errors_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the neighborhood predictor's error by genre."""
    movies = read_table(spark, data_dir, "movies")
    return evaluation.errors_by_genre(_score_user_cf(spark, data_dir), movies)


def user_cf_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 per user for the predicted ranking of held-out movies."""
    return evaluation.ranking_quality(_score_user_cf(spark, data_dir)).drop("ranked")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the neighborhood predictor's absolute error."""
    return evaluation.error_quantiles(_score_user_cf(spark, data_dir))


def user_cf_overlap_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE across thresholds for the number of co-rated movies a correlation requires."""
    train, actuals = load_split(spark, data_dir)
    scored = neighborhood.predict_by_min_shared(
        train, actuals, OVERLAP_LEVELS, held_out=True
    )
    return (
        _pad_missing_groups(scored, "min_shared", OVERLAP_LEVELS)
        .groupBy("min_shared")
        .agg(
            count("actual").alias("n"),
            count_if("is_fallback").alias("n_fallback"),
            root_mean_square(prediction_error()).alias("rmse"),
        )
    )


def user_cf_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the neighborhood predictor over five folds, assigned by ``rating_id``."""
    fold = pmod("rating_id", lit(N_FOLDS)).cast("int").alias("fold")
    ratings = load_ratings(spark, data_dir, "rating_id").select(
        *RATING_KEY, "rating", fold
    )
    predictions = neighborhood.predict_across_folds(ratings, N_FOLDS)
    scored = predictions.withColumnRenamed("rating", "actual")
    return (
        _pad_missing_groups(scored, "fold", tuple(range(N_FOLDS)))
        .groupBy("fold")
        .agg(
            count("actual").alias("n_held"),
            count("prediction").alias("n"),
            root_mean_square(prediction_error()).alias("rmse"),
        )
    )


def _pad_missing_groups(
    rows: DataFrame, column: str, values: tuple[int, ...]
) -> DataFrame:
    """Add a null-filled placeholder row for each value so that every group appears in a report."""
    placeholders = rows.sparkSession.range(1).select(
        explode(lit(list(values))).alias(column)
    )
    return rows.unionByName(placeholders, allowMissingColumns=True)
