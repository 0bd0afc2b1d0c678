"""Text sinks. Each writer commits a new version of the output and returns its directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from cotaste.sources.outputs import Output
from cotaste.workspace import materialize

FIELD_SEPARATOR = ", "


def write_sorted(
    df: DataFrame, key_cols: Sequence[str], value_col: str, path: str
) -> str:
    """Write ``key_cols`` and ``value_col`` as headerless delimited text, in ascending key order.

    The sort is range-partitioned, so the files are written in parallel and are globally sorted
    when read in filename order. Numbers keep their full precision.
    """
    line_expr = concat_ws(
        FIELD_SEPARATOR, *(col(name).cast("string") for name in [*key_cols, value_col])
    )
    # Materialize because the sort scans its input twice: to sample range bounds, then to shuffle.
    lines = materialize(df).orderBy(*key_cols).select(line_expr)
    return Output(df.sparkSession, path).commit(lines.write.text)


def write_similar_movies(pairs: DataFrame, path: str) -> str:
    """Write sorted ``movie_a, movie_b, jaccard`` lines."""
    return write_sorted(pairs, ["movie_a", "movie_b"], "jaccard", path)


def write_predictions(predictions: DataFrame, path: str) -> str:
    """Write sorted ``user, movie, prediction`` lines."""
    return write_sorted(predictions, ["user_id", "movie_id"], "prediction", path)


def write_test_pairs(pairs: DataFrame, path: str) -> str:
    """Write ``user,movie`` CSV files with headers, in the format the prediction jobs expect."""
    renamed_pairs = pairs.select(
        col("user_id").alias("user"), col("movie_id").alias("movie")
    )
    return Output(pairs.sparkSession, path).commit(
        renamed_pairs.write.option("header", True).csv
    )


def write_report(report: DataFrame, path: str) -> str:
    """Write the six rows of an evaluation report as ``label: value`` lines in one file."""
    lines = report.repartition(1).sortWithinPartitions("line_no").select("line")
    return Output(report.sparkSession, path).commit(lines.write.text)
