"""Tests for limiting temporary disk usage when building a store."""

from pathlib import Path
from cotaste.stores.keyed import BUCKET_BYTES_SETTING, KeyedTable
from cotaste.workspace import scratch_scope
from tests.support import configured, keyed


def test_large_table_is_shuffled_in_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, twice bigint", ["id"])
    with configured(spark, {BUCKET_BYTES_SETTING: "1000"}):
        table.replace(spark.range(3000).selectExpr("id", "2 * id AS twice"))
    # Part file names contain the write job's ID after the task number.
    write_ids = {file.name.split("-")[2] for file in tmp_path.rglob("part-*.parquet")}
    assert len(write_ids) == 4
    assert keyed(table.read(), 1) == {(n,): (2 * n,) for n in range(3000)}
    assert keyed(table.read(matching=spark.range(9)), 1) == {
        (n,): (2 * n,) for n in range(9)
    }
