"""Schemas and readers for the rating site's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "ratings": (
        "rating_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp"
    ),
    "test_pairs": "user_id bigint, movie_id bigint",
    "rating_changes": (
        "change_id bigint, user_id bigint, movie_id bigint, rating double, is_delete boolean, "
        "changed_at timestamp, received_at timestamp"
    ),
    "movies": "movie_id bigint, title string, genres string",
    "pair_requests": "request_id bigint, movie_a bigint, movie_b bigint",
    "rating_lines": LINE_SCHEMA,
    "test_lines": LINE_SCHEMA,
}


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of table ``name``."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(folder)
