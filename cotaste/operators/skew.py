"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cotaste.workspace import materialize, get_materialized_count

HOT_ROWS_SETTING = "spark.cotaste.hotKeyRows"
DEFAULT_HOT_ROWS = 500_000

# Key-only tables are broadcast up to this many rows. Larger ones use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000

SLICE = "_slice"
N_SLICES = "_n_slices"

JoinFunction = Callable[[DataFrame], DataFrame]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all cores before a step with high fan-out.

    Adaptive query execution sizes tasks by their input, so it would otherwise assign a small
    input with a large output to a single task.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


@dataclass(frozen=True)
class HotKeys:
    """Join key values with too many rows for one task. Supports any number of hot keys.

    Attributes:
        most_rows: An upper bound on the row count of any key, hot or not.
        slices: A materialized table of salt bucket counts per hot key, or None if no key is hot.
        hottest: The hot keys used to salt the join with ``slices`` if it is too large to broadcast.
    """

    most_rows: int
    slices: DataFrame | None = None
    hottest: "HotKeys | None" = None

    @classmethod
    def find(cls, rows: DataFrame, key: str, n_rows: int | None = None) -> "HotKeys":
        """Detect hot values of ``key``. This runs a Spark job, so ``rows`` should be cheap to read.

        Skips the scan if ``n_rows`` or the materialized row count is too small for a hot key.
        """
        threshold = get_hot_key_threshold(rows.sparkSession)
        n_rows = get_materialized_count(rows) if n_rows is None else n_rows
        if n_rows is not None and n_rows <= threshold:
            return cls(n_rows)
        # Counts far below the threshold aren't worth materializing.
        count_cutoff = threshold // 1000
        counts = rows.groupBy(key).count().where(col("count") > count_cutoff)
        hot_keys = cls.from_counts(materialize(counts), key, "count")
        return hot_keys if hot_keys.most_rows else cls(count_cutoff)

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        key: str,
        count_column: str,
        rows_per_bucket: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys from a table of per-key row counts, which should be cheap to read."""
        threshold = rows_per_bucket or get_hot_key_threshold(counts.sparkSession)
        non_null_counts = counts.where(col(key).isNotNull())
        is_hot = col(count_column) > threshold
        max_rows, n_hot, n_rows = non_null_counts.agg(
            F.max(count_column), count_if(is_hot), F.sum(count_column)
        ).first()
        if not n_hot:
            return cls(max_rows or 0)
        n_buckets = ceil(col(count_column) / threshold).alias(N_SLICES)
        bucket_counts = materialize(
            non_null_counts.where(is_hot).select(key, n_buckets)
        )
        if n_hot <= MAX_BROADCAST_KEYS:
            return cls(max_rows, bucket_counts)
        hottest_threshold = math.ceil(n_rows / MAX_BROADCAST_KEYS)
        return cls(
            max_rows,
            bucket_counts,
            cls.from_counts(counts, key, count_column, hottest_threshold),
        )

    def __bool__(self) -> bool:
        return self.slices is not None

    def marked(self, rows: DataFrame, key: str) -> DataFrame:
        """Add ``N_SLICES``, the salt bucket count for each row's ``key`` (1 unless it is hot)."""
        if not self:
            return rows.withColumn(N_SLICES, lit(1))
        if self.hottest is None:
            joined = rows.join(broadcast(self.slices.toDF(key, N_SLICES)), key, "left")
        else:
            joined = self.hottest.join(
                rows, self.slices.toDF(key, "_listed"), key, "left"
            )
            joined = joined.withColumnRenamed("_listed", N_SLICES)
        return joined.select(*rows.columns, coalesce(N_SLICES, lit(1)).alias(N_SLICES))

    def sliced(self, rows: DataFrame, key: str, *by: str) -> DataFrame:
        """Add the salt column ``SLICE`` by hashing the ``by`` columns (all columns by default)."""
        salt = pmod(xxhash64(*(by or rows.columns)), N_SLICES)
        return self.marked(rows, key).withColumn(SLICE, salt).drop(N_SLICES)

    def copied(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per salt value (``SLICE``) of its key."""
        all_salts = explode(sequence(lit(0).cast("bigint"), col(N_SLICES) - 1))
        return self.marked(rows, key).withColumn(SLICE, all_salts).drop(N_SLICES)

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        key: str,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join on ``key``, salting ``rows`` and replicating ``other`` to each salt bucket.

        Args:
            how: The join type: inner or any kind of left join.
            also_on: Additional equi-join columns.
        """
        keys = [*self._join_keys(key), *also_on]
        return (
            self._sliced(rows, key)
            .join(self._copied(other, key), keys, how)
            .drop(SLICE)
        )

    def multiplying_join(
        self, rows: DataFrame, other: DataFrame, key: str
    ) -> DataFrame:
        """Run a many-to-many inner join, salted and repartitioned for fan-out if any key is hot."""
        if not self:
            return rows.join(other, key)
        keys = self._join_keys(key)
        salted = self.sliced(rows, key)
        replicated = self.copied(other, key)
        return (
            repartition_for_fanout(salted, *keys)
            .join(repartition_for_fanout(replicated, *keys), keys)
            .drop(SLICE)
        )

    def _join_keys(self, key: str) -> list[str]:
        return [key, SLICE] if self else [key]

    def _sliced(self, rows: DataFrame, key: str) -> DataFrame:
        return self.sliced(rows, key) if self else rows

    def _copied(self, other: DataFrame, key: str) -> DataFrame:
        return self.copied(other, key) if self else other

    @contextmanager
    def repeated_join(self, rows: DataFrame, key: str) -> Iterator[JoinFunction]:
        """Yield a function that left-joins ``rows`` to its argument without reshuffling ``rows``.

        For use in loops: the rows are salted, shuffled and sorted once, then cached until exit.
        """
        keys = self._join_keys(key)
        cached = (
            repartition_for_fanout(self._sliced(rows, key), *keys)
            .sortWithinPartitions(keys)
            .persist()
        )
        try:
            # Populate the cache first, or the planner won't see its partitioning.
            cached.count()
            yield lambda other: cached.join(
                self._copied(other, key), keys, "left"
            ).drop(SLICE)
        finally:
            cached.unpersist()


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Detect and salt the hot keys of ``rows``, then join. ``rows`` must be cheap to read twice."""
    return HotKeys.find(rows, key).join(rows, other, key, how)


def grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join two tables that may both be skewed on ``key``. Both should be cheap to read.

    Keys that produce too many pairs for one task are salted on both sides, so each combination of
    left and right salt buckets can be joined in a separate task.
    """
    threshold = get_hot_key_threshold(left.sparkSession)
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    counts = tagged_keys.groupBy(key).agg(
        count_if("is_left").alias("n_left"), count_if(~col("is_left")).alias("n_right")
    )
    hot_counts = materialize(
        counts.where(col("n_left").cast("double") * col("n_right") > threshold)
    )
    if not get_materialized_count(hot_counts):
        return repartition_for_fanout(left, key).join(right, key)
    left_hot_keys, right_hot_keys = (
        HotKeys.from_counts(hot_counts, key, count_column, math.isqrt(threshold))
        for count_column in ("n_left", "n_right")
    )
    left = right_hot_keys.copied(
        left_hot_keys.sliced(left, key).withColumnRenamed(SLICE, "_row"), key
    )
    right = right_hot_keys.sliced(
        left_hot_keys.copied(right, key).withColumnRenamed(SLICE, "_row"), key
    )
    join_keys = [key, "_row", SLICE]
    return (
        repartition_for_fanout(left, *join_keys)
        .join(repartition_for_fanout(right, *join_keys), join_keys)
        .drop("_row", SLICE)
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows``, which should be cheap to read, on all columns of materialized ``keys``.

    Small key tables are broadcast. Otherwise, single-column joins are salted.
    """
    if get_materialized_count(keys) <= MAX_BROADCAST_KEYS:
        matched = rows.join(broadcast(keys), keys.columns, "left_semi")
    elif len(keys.columns) == 1:
        matched = salted_join(rows, keys, keys.columns[0], "left_semi")
    else:
        matched = rows.join(keys, keys.columns, "left_semi")
    return matched.select(rows.columns)


def join_lookup_tables(
    rows: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Materialize ``rows`` and run a salted join for each ``join key: table`` in ``tables``."""
    joined = rows = materialize(rows)
    for key, table in tables.items():
        joined = HotKeys.find(rows, key).join(joined, table, key, how)
    return joined.select(
        *rows.columns, *(c for c in joined.columns if c not in rows.columns)
    )


@contextmanager
def repeated_joins(rows: DataFrame, *keys: str) -> Iterator[dict[str, JoinFunction]]:
    """Yield a ``HotKeys.repeated_join`` function over materialized ``rows`` for each join key."""
    with ExitStack() as stack:
        yield {
            key: stack.enter_context(HotKeys.find(rows, key).repeated_join(rows, key))
            for key in keys
        }
