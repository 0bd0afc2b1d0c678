"""Tests for versioned outputs and scratch storage."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from cotaste import workspace
from cotaste.sources.outputs import Table
from cotaste.stores.keyed import BUCKET_BYTES_SETTING, KeyedTable
from tests.support import configured, make_df, tuples

SCHEMA = "key bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, records, SCHEMA)


def test_failed_write_preserves_previous_version(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, "old")))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(3).select("id", raise_error("stopped").cast("string"))
        )
    assert tuples(table.read()) == [(1, "old")]
    table.replace(rows((2, "new")))
    assert tuples(table.read()) == [(2, "new")]
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_retried_append_overwrites_same_version(spark, rows, tmp_path):
    log = Table(spark, str(tmp_path))
    log.append(rows((1, "a")), version=1)
    log.append(rows((2, "first attempt")), version=2)
    log.append(rows((2, "b")), version=2)
    assert tuples(log.read()) == [(1, "a"), (2, "b")]
    assert tuples(log.read(before=2)) == [(1, "a")]


def test_compaction_preserves_upserts_and_deletes(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_deltas=2)
    assert tuples(table.read()) == []
    batches = [
        ({1: "a", 2: "b", 3: "c"}, []),
        ({2: None}, [1, 9]),
        ({1: "back", 3: "both"}, [3]),
        ({4: "d"}, [2]),
        ({}, [4]),
        ({5: "e"}, []),
        ({5: "f"}, [1]),
    ]
    expected = {}
    for version, (upserts, deletes) in enumerate(batches):
        previous_snapshot = sorted(expected.items())
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        table.upsert(rows(*upserts.items()), rows(*((key, None) for key in deletes)))
        assert tuples(table.read()) == sorted(expected.items())
        assert tuples(table.read(before=version)) == previous_snapshot
    assert sorted(folder.name[7:] for folder in tmp_path.iterdir()) == [
        "3-1-full",
        "4-1-delta",
        "5-1-delta",
        "6-1-full",
    ]
    assert tuples(table.read(matching=rows((3, None), (4, None)).select("key"))) == [
        (3, "both")
    ]


@pytest.mark.parametrize("bucket_bytes", ["400000", "100000000"])
def test_small_deltas_are_merged_without_full_rewrite(
    spark, rows, tmp_path, bucket_bytes
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_deltas=2)
    with configured(spark, {BUCKET_BYTES_SETTING: bucket_bytes}):
        table.replace(
            spark.range(50_000).selectExpr("id AS key", "md5(string(id)) AS value")
        )
    for key in range(1, 6):
        table.upsert(rows((key, "new"), (0, f"set by {key}")), rows((key + 5, None)))
    assert sorted(folder.name[7:] for folder in tmp_path.iterdir()) == [
        "0-1-full",
        "3-1-delta-from-1",
        "4-1-delta",
        "5-1-delta-from-1",
    ]
    assert table.read().count() == 49_995 == table.read(before=5).count() - 1
    actual = table.read(matching=spark.range(11).toDF("key"))
    assert tuples(actual) == [(0, "set by 5"), *((key, "new") for key in range(1, 6))]


def test_compaction_retains_versions_from_other_runs(spark, rows, tmp_path):
    for key in range(5):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_deltas=1).upsert(
            rows((key, "a"))
        )
    assert len(list(tmp_path.iterdir())) == 5


def test_scratch_scope_removes_only_its_own_tables(spark, rows):
    def write_scratch_table() -> Path:
        return Path(
            urlparse(workspace.materialize(rows((1, "a"))).inputFiles()[0]).path
        )

    unscoped_path = write_scratch_table()
    with workspace.scratch_scope(spark):
        scoped_paths = [
            write_scratch_table(),
            *workspace.run_concurrently(spark, [write_scratch_table]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_scratch_tables_are_written_to_checkpoint_dir(spark, rows):
    materialized = workspace.materialize(rows((1, "a")))
    assert workspace.materialize(materialized) is materialized
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        path.startswith(Path(checkpoint_dir).as_uri())
        for path in materialized.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(cluster_session)
