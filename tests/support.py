"""Helpers for building small tables and comparing results."""

import time
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cotaste.operators.overlap import TILE_MATCHES_SETTING
from cotaste.operators.skew import HOT_ROWS_SETTING
from cotaste.sources import filesystem
from cotaste.sources.tables import SCHEMAS

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"
PAIR_SCHEMA = "user_id bigint, movie_id bigint"

# Treat keys with a few dozen rows as hot, so small tables exercise the large-scale code paths.
LOW_THRESHOLD_CONFIG = {
    HOT_ROWS_SETTING: "25",
    TILE_MATCHES_SETTING: "1000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def tuples(rows: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def keyed(rows: DataFrame, n_keys: int) -> dict:
    """Map the first ``n_keys`` columns, which must form a unique key, to the remaining columns."""
    collected = rows.collect()
    by_key = {tuple(row[:n_keys]): tuple(row[n_keys:]) for row in collected}
    assert len(by_key) == len(collected), "repeated keys"
    return by_key


def assert_close(actual: dict, expected: dict, tolerance: float = 1e-9) -> None:
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        np.testing.assert_allclose(
            actual[key], values, rtol=0, atol=tolerance, err_msg=str(key)
        )


def read_text_lines(folder: str) -> list[str]:
    part_files = sorted(Path(folder.removeprefix("file:")).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes it writes."""
    sc = spark._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


@contextmanager
def leaves_no_shuffle_files(spark: SparkSession):
    """Assert that shuffle files written in the block are deleted shortly after it exits."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    yield
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


@contextmanager
def stop_before_commit(version_folder: str, error: type[Exception] = InterruptedError):
    """Inject a failure between the version's write and commit, and expect the block to raise."""
    original_touch = filesystem.touch

    def touch_or_fail(spark: SparkSession, path: str) -> None:
        if version_folder in path:
            raise InterruptedError("stopped by the test")
        original_touch(spark, path)

    with patch.object(filesystem, "touch", touch_or_fail), pytest.raises(
        error, match="stopped by"
    ):
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and rounding error."""
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_nested(actual_col.type) or pa.types.is_timestamp(
            actual_col.type
        ):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
        elif pa.types.is_floating(actual_col.type):
            assert actual_col.type == expected_col.type and actual_col.is_null().equals(
                expected_col.is_null()
            ), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.type == expected_col.type, name
            assert actual_col.equals(expected_col), name
