"""Test that a keyed table's merge-on-read result can be joined like any other table."""

import pytest

from cotaste.operators import skew
from cotaste.stores.keyed import KeyedTable
from tests.support import configured, get_physical_plan, tuples

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def cells(spark, start: int, stop: int):
    return spark.range(start, stop).selectExpr("id % 100 AS set_id", "id AS member")


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "set_id bigint, member bigint", ["member", "set_id"]
    )
    table.replace(cells(spark, 0, 3000))
    table.upsert(cells(spark, 2000, 5000), deletes=cells(spark, 0, 1000))
    return table


def test_merge_on_read_supports_join_on_table_keys(spark, table, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 100)
    with configured(spark, NO_BROADCASTS):
        merged_df = table.read(matching=spark.range(100).toDF("set_id"))
        joined_df = (
            cells(spark, 0, 6000)
            .join(merged_df, table.keys, "left_semi")
            .select(table.columns)
        )
        assert tuples(joined_df) == tuples(cells(spark, 1000, 5000))
    # A union of shuffled inputs can have twice the partitions a downstream join was planned for.
    assert "Union" not in get_physical_plan(joined_df)


def test_merge_parallelism_scales_with_stored_bytes(spark, table, monkeypatch):
    monkeypatch.setattr("cotaste.stores.keyed._MERGED_BYTES_PER_TASK", 2000)
    merged_df = table.read(matching=spark.range(100).toDF("set_id"))
    partition_ids_df = merged_df.selectExpr("spark_partition_id() AS task")
    partition_sizes = dict(partition_ids_df.groupBy("task").count().collect())
    assert sum(partition_sizes.values()) == 4000 and max(partition_sizes.values()) < 500
