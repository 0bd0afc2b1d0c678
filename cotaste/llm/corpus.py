"""Shared utilities for corpus operators: input rules, per-text mapping and scratch tables.

- Null text is treated as an empty string. Texts are never truncated.
- Operators that process texts independently return one row per input row, regardless of ``doc_id``.
- Operators that compare documents with each other first apply ``deduplicate_by_doc_id``.
- Results contain only their documented columns, and filters preserve the input schema, so extra
  input columns cannot collide with computed ones.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cotaste.llm.kernels.words import chunk_texts
from cotaste.operators.skew import HotKeys
from cotaste.workspace import (
    mark_materialized,
    new_scratch_path,
    scratch_scope,
    session_settings,
)

# Bytes of text that a Python worker processes per chunk.
CHUNK_BYTES = 2 << 20

# Some scratch tables hold multi-megabyte values, so page size checks start at the first row.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "lz4_raw",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_fold(n_folds: int) -> Column:
    """Assign each row a deterministic fold from the CRC-32 of its ``doc_id`` cast to string."""
    return crc32(col("doc_id").cast("string")) % n_folds


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and malformed UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a bigint, the ``sanitized_text`` and any extra columns."""
    return documents.select(col("doc_id").cast("bigint"), sanitized_text(), *extra_cols)


def map_chunks(
    texts: DataFrame,
    transform: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each chunk of ``texts``, matching its output to ``schema`` by name.

    Schema columns that it doesn't return are passed through from the input chunk.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_texts(batches, chunk_bytes):
            columns = dict(zip(chunk.column_names, chunk.columns)) | transform(chunk)
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

    return texts.mapInArrow(process_batches, schema)


def write_scratch_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table, clean up its shuffle files, and read the table back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
    return mark_materialized(spark.read.schema(df.schema).parquet(path))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``compute`` to a scratch table and delete its intermediate tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return write_scratch_table(compute(), path)


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped because results can't reference them. Among duplicates, the row
    whose text sorts last is kept. If the ids are already unique, only the id column is scanned.
    """
    valid_docs = documents.where(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    row = struct("*")
    ranked = valid_docs.select(
        "doc_id", row.alias("row"), struct(sanitized_text(), row.cast("string"))
    )
    grouped = ranked.toDF("doc_id", "row", "rank").groupBy("doc_id")
    return grouped.agg(max_by("row", "rank").alias("row")).select("row.*")


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded`` on ``doc_id``, preserving column order."""
    excluded_ids = write_scratch_table(excluded.select("doc_id"))
    return documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a materialized table of each duplicated ``key`` and its row count, ``group_size``."""
    return write_scratch_table(
        df.groupBy(key).agg(count("*").alias("group_size")).where("group_size > 1")
    )


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a materialized ``df`` with a duplicated ``key``, adding ``group_size``."""
    key_counts = count_duplicate_keys(df, key)
    return HotKeys.from_counts(key_counts, key, "group_size").join(df, key_counts, key)


def balanced_sample(df: DataFrame, label: str, n_rows: int) -> DataFrame:
    """Deterministically sample up to ``n_rows`` of ``doc_id, <label>``, roughly balanced by label.

    Each row includes ``label_size``, the number of input rows with its label.
    """
    df = df.select(col("doc_id").cast("bigint"), label).dropna()
    counts = write_scratch_table(df.groupBy(label).agg(count("*").alias("label_size")))
    with_counts = HotKeys.from_counts(counts, label, "label_size").join(
        df, counts, label
    )
    # Approximate the row's rank within its label under a random ordering.
    rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("label_size")
    return write_scratch_table(
        with_counts.where(rank <= n_rows).orderBy(rank, "doc_id", label).limit(n_rows)
    )


def join_sample_texts(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``texts`` to a ``balanced_sample``, which is small enough to broadcast."""
    return deduplicate_by_doc_id(texts.join(broadcast(sample), "doc_id"))
