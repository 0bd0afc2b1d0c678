"""Jobs that parse, validate, store and export ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from cotaste.operators.audit import audit_ratings
from cotaste.operators.ratings import (
    RATING_KEY,
    is_valid_rating,
    latest_per_rating_key,
    get_invalid_rows,
)
from cotaste.plans.inputs import load_ratings
from cotaste.sources import sinks, text
from cotaste.sources.outputs import Table
from cotaste.sources.tables import read_table
from cotaste.workspace import output_path


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparsed rating lines without each file's header (first line) or its repeats."""
    return text.drop_header_rows(read_table(spark, data_dir, "rating_lines"))


def read_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the raw rating lines into the ``typed_ratings`` table, keeping duplicates.

    Malformed lines are quarantined in ``rejected_ratings`` and fail the run if ``strict`` is set.
    """
    quarantine = Table(spark, output_path(spark, output_dir, "rejected_ratings"))
    lines = read_table(spark, data_dir, "rating_lines")
    ratings = text.ingest_lines(lines, text.RATING_FIELDS, quarantine, strict).drop(
        "file_name"
    )
    return Table(spark, output_path(spark, output_dir, "typed_ratings")).replace(
        ratings
    )


def read_test_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the raw test lines into distinct pairs, each with its line count and first line id.

    Malformed lines are quarantined in ``rejected_tests`` and fail the run if ``strict`` is set.
    """
    quarantine = Table(spark, output_path(spark, output_dir, "rejected_tests"))
    lines = read_table(spark, data_dir, "test_lines")
    return (
        text.ingest_lines(lines, text.PAIR_FIELDS, quarantine, strict)
        .groupBy(RATING_KEY)
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def validate_input_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the lines that a job would accept, drop or reject in each rating and test file.

    Rejected lines are written to ``quarantine`` with their rejection reason.
    """

    def validate_source(source: str, fields: tuple[str, ...]) -> list[DataFrame]:
        results = text.validate_files(read_table(spark, data_dir, source), fields)
        return [df.select(lit(source).alias("source"), "*") for df in results]

    rating_counts, rejected_ratings = validate_source(
        "rating_lines", text.RATING_FIELDS
    )
    test_counts, rejected_tests = validate_source("test_lines", text.PAIR_FIELDS)
    quarantine = Table(spark, output_path(spark, output_dir, "quarantine"))
    quarantine.replace(rejected_ratings.unionByName(rejected_tests))
    return rating_counts.unionByName(test_counts)


def load_current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest valid rating per user and movie to the ``current_ratings`` table.

    ``n_versions`` counts a pair's valid ratings. Invalid rows are written to ``unusable_ratings``.
    """
    rating_log = read_table(spark, data_dir, "ratings")
    quarantine = Table(spark, output_path(spark, output_dir, "unusable_ratings"))
    quarantine.replace(get_invalid_rows(rating_log, is_valid_rating()))
    n_versions = count_distinct("rating_id").alias("n_versions")
    latest_ratings = latest_per_rating_key(
        rating_log.where(is_valid_rating()), "rating_id", n_versions
    )
    return Table(spark, output_path(spark, output_dir, "current_ratings")).replace(
        latest_ratings
    )


def sorted_ratings_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all current ratings to ``ratings_export`` as sorted text, and read them back.

    ``line_no`` is the 1-based line number across all files, ordered by file name.
    """
    path = output_path(spark, output_dir, "ratings_export")
    export_dir = sinks.write_sorted(
        load_ratings(spark, data_dir), RATING_KEY, "rating", path
    )
    lines = text.parse_lines(text.read_lines(spark, export_dir), text.RATING_FIELDS)
    numbered = text.number_lines(lines.select("line_id", *text.RATING_FIELDS))
    return numbered.withColumnRenamed("line_id", "line_no")


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing values, off-scale ratings, unknown movies and matrix size."""
    rating_log = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return audit_ratings(rating_log, movies)
