"""Data preparation for rating models: holdout splits, indexes and profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cotaste.operators import als, holdout, matrix
from cotaste.operators.factors import DEFAULT_SETTINGS
from cotaste.plans.inputs import load_ratings, load_train
from cotaste.sources import sinks
from cotaste.sources.outputs import Table
from cotaste.sources.tables import read_table
from cotaste.workspace import materialize, output_path


def holdout_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ratings, excluding all test pairs, to the ``train`` table."""
    table = Table(spark, output_path(spark, output_dir, "train"))
    return table.replace(load_train(spark, data_dir))


def holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test pairs that each predictor can score and report the ALS hyperparameters."""
    test_pairs = read_table(spark, data_dir, "test_pairs")
    return holdout.summarize_coverage(
        load_ratings(spark, data_dir), test_pairs
    ).withColumns(
        {
            "n_factors": lit(DEFAULT_SETTINGS.rank),
            "n_iterations": als.choose_iterations(col("n_test_rows")),
        }
    )


def sample_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag a reproducible 20% sample of each user's ratings and write it to ``sampled_tests``."""
    split_ratings = materialize(holdout.random_split(load_ratings(spark, data_dir)))
    sinks.write_test_pairs(
        split_ratings.where("is_test"), output_path(spark, output_dir, "sampled_tests")
    )
    return split_ratings


def temporal_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out each user's most recent rating, and write the pairs to ``latest_tests``."""
    ratings = load_ratings(spark, data_dir, "rating_id", "rated_at")
    latest_ratings = materialize(holdout.leave_last_out(ratings))
    sinks.write_test_pairs(
        latest_ratings, output_path(spark, output_dir, "latest_tests")
    )
    return latest_ratings


def movie_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indexes to the rated movies, ordered by ID."""
    return matrix.movie_index(read_table(spark, data_dir, "ratings"))


def characteristic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nonzero entries of the binary user-movie matrix, with contiguous movie indexes."""
    return matrix.characteristic_matrix(read_table(spark, data_dir, "ratings"))


def user_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated movie IDs into a sorted list, keeping duplicates."""
    return matrix.user_movie_lists(read_table(spark, data_dir, "ratings"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's training ratings into one profile."""
    return matrix.user_profiles(load_train(spark, data_dir))


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each movie to its training raters, in pages of 1,000."""
    return matrix.movie_profiles(load_train(spark, data_dir))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean training rating and flag users with constant ratings."""
    return matrix.mean_ratings(load_train(spark, data_dir), "user_id")
