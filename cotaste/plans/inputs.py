"""Input loaders shared by most reports."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.operators import holdout
from cotaste.operators.audiences import audience_members
from cotaste.operators.ratings import current_ratings, distinct_rating_keys
from cotaste.sources.tables import read_table


def load_ratings(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the current rating per user and movie, with ``extra_columns`` from its source row."""
    return current_ratings(read_table(spark, data_dir, "ratings"), *extra_columns)


def load_train(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the training ratings, excluding held-out test pairs."""
    test_pairs = read_table(spark, data_dir, "test_pairs")
    return holdout.exclude_test_pairs(
        load_ratings(spark, data_dir, *extra_columns), test_pairs
    )


def load_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct test pairs, including unrated ones."""
    return distinct_rating_keys(read_table(spark, data_dir, "test_pairs"))


def load_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the training ratings and the rated test pairs with their ``actual`` rating."""
    return holdout.split(
        load_ratings(spark, data_dir), read_table(spark, data_dir, "test_pairs")
    )


def load_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each movie's distinct users as ``set_id, member``, regardless of rating value."""
    return audience_members(read_table(spark, data_dir, "ratings"))
