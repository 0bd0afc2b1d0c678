"""A merge-on-read table with one row per key, where update cost scales with update size."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, pmod, xxhash64
from pyspark.sql.types import StructType

from cotaste.operators.skew import MAX_BROADCAST_KEYS, semi_join
from cotaste.sources import filesystem
from cotaste.sources.outputs import Commit, Output
from cotaste.sources.tables import empty_dataframe
from cotaste.workspace import materialize, short_lived_shuffles

BUCKET_BYTES_SETTING = "spark.cotaste.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 << 20

# A read that needs more buckets than this skips bucket pruning and scans the whole version.
_MAX_PUSHDOWN_BUCKETS = 50_000

# Compact an older version only if it is at most this many times the total size of the newer ones.
_COMPACTION_RATIO = 4

# On-disk bytes merged per task. Rows are roughly 20x larger in memory.
_MERGED_BYTES_PER_TASK = 8 << 20

# Shuffle data is larger than the stored Parquet, so buckets are written in up to this many passes.
_MAX_WRITE_PASSES = 4


class KeyedTable(Output):
    """A Parquet table that supports upserts, deletes and lookups by key.

    An upsert writes a delta of changed rows, which readers merge with the last full snapshot.
    Large versions are hash-partitioned, with one copy per column in ``lookups``, so a lookup reads
    only the relevant buckets. After ``max_deltas`` upserts, the newest versions of similar size
    are compacted; the whole table is rewritten only when the deltas approach its size. Compaction
    also deletes obsolete versions written by this instance, so a stream doesn't fill the disk.

    Args:
        lookups: The key columns used for lookups. Defaults to the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        lookups: Sequence[str] = (),
        max_deltas: int = 16,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.lookups = list(lookups or keys[:1])
        self.max_deltas = max_deltas

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self.commit(partial(self._write, df.select(self.columns)), version)

    def upsert(
        self,
        df: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Delete the keys in ``deletes``, then insert or update the rows in ``df``."""
        version = self.next_version() if version is None else version
        commits = self._live_commits(version)
        if not commits:
            self.replace(df, version)
            return
        # The highest stamp per key wins. Even stamps are tombstones; odd stamps are upserts.
        stamp = lit(2 * version).cast("bigint")
        delta = df.select(*self.columns, (stamp + 1).alias("_stamp"))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, stamp.alias("_stamp"))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        if len(commits) <= self.max_deltas:
            self.commit(partial(self._write, delta), version, full=False)
            return
        to_compact = self._of_like_size(commits)
        latest = self._latest(to_compact, newer=delta)
        if to_compact[0].is_full:
            self.replace(self._remaining(latest), version)
        else:
            write = partial(self._write, latest)
            self.commit(
                write, version, full=False, first_version=to_compact[0].first_version
            )
        self._remove_own_versions(before=version)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``matching`` filters rows by the values of one or more key columns. The filter is applied
        before versions are merged. A table with no commits is read as empty.
        """
        commits = self._live_commits(before)
        if commits and matching is not None:
            matching = materialize(matching)
        if len(commits) <= 1:
            return self._load(self._locate_all(commits, matching), matching).select(
                self.columns
            )
        if matching is None:
            base, deltas = map(
                self._load, map(self._locate_all, (commits[:1], commits[1:]))
            )
            if deltas.count() <= MAX_BROADCAST_KEYS:
                # Don't shuffle the base. Spark treats a union of two inputs shuffled by key as
                # partitioned by key, and a join on that union fails if either input is coalesced.
                unchanged = base.join(broadcast(deltas), self.keys, "left_anti")
                changed = self._remaining(self._latest(commits[1:]))
                return unchanged.select(self.columns).union(changed)
        return self._remaining(self._latest(commits, matching))

    def one_bucket(self) -> DataFrame:
        """Sample the last full snapshot cheaply by reading one bucket of the first lookup key."""
        sample_key = self.spark.range(1).toDF(self.lookups[0])
        return self._load(
            self._locate_all(self._live_commits()[:1], sample_key)
        ).select(self.columns)

    def _write(self, df: DataFrame, folder: str) -> None:
        unbucketed_path = f"{folder}/rows"
        with short_lived_shuffles(df.sparkSession):
            df.write.parquet(unbucketed_path)
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        n_buckets = math.ceil(
            filesystem.get_size_bytes(self.spark, unbucketed_path) / bucket_bytes
        )
        if n_buckets <= 1:
            return
        staged = self.spark.read.schema(df.schema).parquet(unbucketed_path)
        n_waves = math.ceil(n_buckets / self.spark.sparkContext.defaultParallelism)
        n_passes = min(n_waves, _MAX_WRITE_PASSES)
        for key, pass_index in product(self.lookups, range(n_passes)):
            bucketed = staged.withColumn("bucket", _bucket_id(key, n_buckets))
            pass_df = bucketed.where(col("bucket") % n_passes == pass_index)
            # Rebalancing co-locates each bucket's rows and splits skewed buckets across tasks.
            sorted_df = pass_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", key
            )
            with short_lived_shuffles(self.spark):
                writer = sorted_df.write.mode("append").partitionBy("bucket")
                writer.parquet(f"{folder}/by-{key}-{n_buckets}")
        filesystem.remove(self.spark, unbucketed_path)

    def _load(
        self, folders: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the ``matching`` rows from ``folders``. Only delta rows have a ``_stamp`` value."""
        schema = f"{self.schema}, _stamp bigint"
        if not folders:
            return empty_dataframe(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
        return df if matching is None else semi_join(df, matching)

    def _locate_all(
        self, commits: Sequence[Commit], matching: DataFrame | None = None
    ) -> list[str]:
        return [
            folder
            for commit in commits
            for folder in self._locate(commit.path, matching)
        ]

    def _locate(self, version: str, matching: DataFrame | None) -> list[str]:
        """Return the folders under the ``version`` path that may contain ``matching`` rows."""
        pruning_keys = [
            key
            for key in self.lookups
            if matching is not None and key in matching.columns
        ]
        key = (pruning_keys or self.lookups)[0]
        bucketed_copies = filesystem.list_names(self.spark, f"{version}/by-{key}-*")
        data_path = f"{version}/{bucketed_copies[0] if bucketed_copies else 'rows'}"
        if not bucketed_copies or not pruning_keys:
            return [data_path]
        bucket_ids = matching.select(
            _bucket_id(key, int(data_path.rpartition("-")[2]))
        ).distinct()
        buckets = bucket_ids.limit(_MAX_PUSHDOWN_BUCKETS + 1).collect()
        if len(buckets) > _MAX_PUSHDOWN_BUCKETS:
            return [data_path]
        folders = (f"{data_path}/bucket={bucket}" for (bucket,) in buckets)
        return [folder for folder in folders if filesystem.exists(self.spark, folder)]

    def _of_like_size(self, commits: Sequence[Commit]) -> list[Commit]:
        """Select the newest commits to compact, stopping before one that exceeds the size ratio."""
        selected, n_bytes = [], 0
        for commit in reversed(commits):
            size = filesystem.get_size_bytes(self.spark, commit.path)
            if selected and size > _COMPACTION_RATIO * n_bytes:
                break
            selected.insert(0, commit)
            n_bytes += size
        return selected

    def _latest(
        self,
        commits: Sequence[Commit],
        matching: DataFrame | None = None,
        newer: DataFrame | None = None,
    ) -> DataFrame:
        """Return the row with the highest ``_stamp`` per key across ``commits`` and ``newer``."""
        folders = self._locate_all(commits, matching)
        df = self._load(folders, matching).withColumn(
            "_stamp", coalesce("_stamp", lit(1))
        )
        df = df if newer is None else newer.unionByName(df)
        n_bytes = sum(
            filesystem.get_size_bytes(self.spark, folder) for folder in folders
        )
        n_tasks = math.ceil(n_bytes / _MERGED_BYTES_PER_TASK)
        if newer is None and n_tasks > 1:
            n_cores = self.spark.sparkContext.defaultParallelism
            df = df.repartition(max(n_tasks, n_cores), *self.keys)
        value_cols = [name for name in self.columns if name not in self.keys]
        return df.groupBy(self.keys).agg(
            F.max("_stamp").alias("_stamp"),
            *(max_by(c, "_stamp").alias(c) for c in value_cols),
        )

    def _remaining(self, latest: DataFrame) -> DataFrame:
        return latest.where("_stamp % 2 = 1").select(self.columns)


def _bucket_id(key: str, n_buckets: int) -> Column:
    """Return the bucket ID. Keys are hashed as strings so equal IDs match across integer types."""
    return pmod(xxhash64(col(key).cast("string")), lit(n_buckets))
