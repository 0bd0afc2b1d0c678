"""Parsing and validation of comma-separated rating and test files.

Fields are positional: user, movie and, in rating files, the rating. Extra fields are ignored and
quoting is not supported. A file's first line, and any repeat of it, is treated as a header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count_if,
    get,
    isnull,
    min_by,
    monotonically_increasing_id,
    split,
    struct,
    when,
    xxhash64,
)

from cotaste.functions.fields import parse_id, parse_rating
from cotaste.operators.ordering import with_prefix_sum
from cotaste.operators.skew import HotKeys
from cotaste.sources.outputs import Table
from cotaste.workspace import materialize

PAIR_FIELDS = ("user_id", "movie_id")
RATING_FIELDS = ("user_id", "movie_id", "rating")

# Reasons for rejecting a line, in the order they are checked.
REJECTION_REASONS = ("short", "bad_id", "bad_rating")

_PARSERS = {"user_id": parse_id, "movie_id": parse_id, "rating": parse_rating}


class MalformedInputError(ValueError):
    """Raised when malformed lines are found in strict mode."""


def assign_line_ids(text_df: DataFrame) -> DataFrame:
    """Convert the output of ``with_file_metadata`` to ``line_id, file_name, line``.

    The input must still be in read order. ``line_id`` is a struct of file name, block offset and
    an increasing position, so it orders lines across files by name without counting them.
    """
    position = monotonically_increasing_id().alias("position")
    line_id = struct("file_name", "block_start", position).alias("line_id")
    return text_df.select(line_id, "file_name", "line")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and block offset."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, folder or glob and assign line IDs. Large files are read in parallel."""
    return assign_line_ids(with_file_metadata(spark.read.text(path)))


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace the ``line_id`` from ``assign_line_ids`` with a 1-based number across all files."""
    block_keys = ["file_name", "block_start"]
    other_cols = lines.drop("line_id").columns
    flattened = materialize(
        lines.drop("file_name").select("line_id.*", "*").drop("line_id")
    )
    blocks = flattened.groupBy(block_keys).agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    blocks = materialize(with_prefix_sum(blocks, block_keys, "n", "n_before"))
    line_number = col("n_before") + col("position") - col("first") + 1
    return flattened.join(blocks, block_keys).select(
        line_number.alias("line_id"), *other_cols
    )


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header``: whether the line equals the first line of its file."""
    file_stats = materialize(
        lines.groupBy("file_name").agg(
            min_by("line", "line_id").alias("header"), F.count("*").alias("n_lines")
        )
    )
    hot_keys = HotKeys.from_counts(file_stats, "file_name", "n_lines")
    joined = hot_keys.join(lines, file_stats.drop("n_lines"), "file_name")
    return joined.select(
        *lines.columns, (col("line") == col("header")).alias("is_header")
    )


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Drop every line that equals the first line of its file."""
    return mark_headers(lines).where(~col("is_header")).drop("is_header")


def parse_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the typed ``fields``, and a ``reason`` that is null unless the line is malformed."""
    parts = split("line", ",", len(fields) + 1)
    parsed = lines.withColumn("_parts", parts).withColumns(
        {
            name: _PARSERS[name](get("_parts", index))
            for index, name in enumerate(fields)
        }
    )
    reason = when(array_size("_parts") < len(fields), "short")
    for name in fields:
        reason = reason.when(
            isnull(name), "bad_rating" if name == "rating" else "bad_id"
        )
    return parsed.withColumn("reason", reason).drop("_parts")


def ingest_lines(
    lines: DataFrame,
    fields: Sequence[str],
    quarantine: Table,
    strict: bool = False,
    version: int | None = None,
) -> DataFrame:
    """Parse ``lines`` into ``line_id, file_name`` and the typed ``fields``.

    Headers are dropped. Malformed lines overwrite ``quarantine``, or are appended to it if a
    ``version`` is given. With ``strict``, any malformed line raises ``MalformedInputError``.
    """
    is_malformed = col("reason").isNotNull()
    # Scan the input once. Keep raw text only for malformed lines; compare the rest by hash.
    parsed = materialize(
        parse_lines(lines, fields).withColumns(
            {
                "line": when(is_malformed, col("line")),
                "line_hash": xxhash64("file_name", "line"),
            }
        )
    )
    first_line = F.min(struct("line_id", "line_hash", "reason")).alias("first")
    headers = parsed.groupBy("file_name").agg(first_line)
    headers = materialize(
        headers.select("file_name", "first.line_hash", "first.reason")
    )

    def filter_data_rows(condition: Column) -> DataFrame:
        # Filter both sides: most lines are valid but few headers are, so that anti join is cheap.
        return parsed.where(condition).join(
            headers.where(condition), ["file_name", "line_hash"], "left_anti"
        )

    rejected = filter_data_rows(is_malformed).select(
        "file_name", "line_id", "line", "reason"
    )
    if version is None:
        rejected = quarantine.replace(rejected)
    else:
        rejected = quarantine.append(rejected, version)
    if strict and (count := rejected.count()):
        raise MalformedInputError(
            f"{count} malformed lines; see {quarantine.current_folder()}"
        )
    return filter_data_rows(~is_malformed).select("line_id", "file_name", *fields)


def validate_files(
    lines: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return per-file line counts by validation outcome, and the lines ingestion would reject.

    ``header_is_data`` flags a file whose first line parses as a valid record. Such a file is
    probably missing its header, and ingestion would drop that record.
    """
    is_header = col("is_header")
    reason = col("reason")
    parsed = parse_lines(mark_headers(lines), fields)
    malformed_line = when(reason.isNotNull(), col("line")).alias("line")
    validated = materialize(
        parsed.select("file_name", "line_id", malformed_line, "reason", "is_header")
    )
    counts = validated.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        count_if(is_header).alias("n_header"),
        *(
            count_if(~is_header & (reason == name)).alias(f"n_{name}")
            for name in REJECTION_REASONS
        ),
        count_if(~is_header & reason.isNull()).alias("n_accepted"),
        bool_or(is_header & reason.isNull()).alias("header_is_data"),
    )
    return counts, validated.where(~is_header & reason.isNotNull()).drop("is_header")
