"""Blocked ALS training over ratings that are partitioned once and never reshuffled.

Users and movies are hashed to partitions (``address``), which store their ratings in blocks of
bounded size. In each half-step, a partition solves for its ids on one side and sends each factor
vector once, in a message (``parcel``), to every partition with a rating for that id. An iteration
therefore takes two shuffles of vectors, which are far smaller than the normal equations they feed.

With dozens of partitions, vector replication approaches one copy per rating. Partitions are then
combined into groups (``district``) of bounded size. A vector is written once per group that needs
it, to a temporary per-step table, and each partition scans its group's messages for the vectors it
needs. A vector needed by every group is written only once and shared.

The ratings of a hot id (one with too many for a single block) stay in the other side's blocks and
are partially aggregated there, so a movie that everyone rated costs one partial sum per block.
Initialization depends only on the seed and the ids, so the model is the same, up to rounding, for
any block layout and on any cluster.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cotaste.kernels.bundles import unpack_bundles
from cotaste.kernels.least_squares import (
    BLOCK_SCHEMA,
    EVERY_DISTRICT,
    PARCEL_SCHEMA,
    SOLUTION_SCHEMA,
    AlsHalfStep,
    pack_blocks,
    post_model,
    post_solved,
    read_shared,
    solution_rows,
)
from cotaste.operators import factors
from cotaste.operators.bundling import bundle_by_target
from cotaste.operators.factors import (
    MODEL_COLUMNS,
    MODEL_SCHEMA,
    OTHER_SIDE,
    SIDES,
    AlsSettings,
)
from cotaste.operators.skew import N_SLICES, HotKeys, get_hot_key_threshold
from cotaste.sources.tables import empty_dataframe
from cotaste.workspace import (
    materialize,
    release,
    run_concurrently,
    get_materialized_count,
)

# Checkpoint interval. Truncating lineage bounds the plan size, the shuffle files on disk at any
# time, and the recomputation after an executor is lost.
ITERATIONS_PER_TABLE = 4

# Blocks in a partition share the vectors sent to it, and a single task holds them all.
_BLOCKS_PER_ADDRESS = 8

# Partitions shrink so that every core gets one, but not below this many ratings.
_LEAST_ADDRESS_RATINGS = 100_000

# Every partition reads all of its group's messages, so this bounds read amplification.
_MOST_DISTRICT_ADDRESSES = 32

# Smaller groups, or more of them, would save too little replication to justify a table per step.
_LEAST_DISTRICT_ADDRESSES = 3
_MOST_DISTRICTS = 16


@dataclass(frozen=True)
class _Layout:
    """Equal-sized groups of consecutive partitions. Group size is 1 if messages are not shared."""

    n_districts: int
    district_size: int

    @classmethod
    def of(cls, n_partitions: int) -> "_Layout":
        """Create a layout with at least ``n_partitions`` partitions."""
        n_groups = max(math.ceil(n_partitions / _MOST_DISTRICT_ADDRESSES), 2)
        if (
            n_groups > _MOST_DISTRICTS
            or n_partitions < n_groups * _LEAST_DISTRICT_ADDRESSES
        ):
            return cls(n_partitions, 1)
        return cls(n_groups, math.ceil(n_partitions / n_groups))

    @property
    def n_addresses(self) -> int:
        """Total number of partitions across all groups."""
        return self.n_districts * self.district_size

    @property
    def is_shared(self) -> bool:
        """Whether each message is read by multiple partitions."""
        return self.district_size > 1

    def divide(self, rows: DataFrame) -> list[DataFrame]:
        """Split ``rows`` by ``address`` into one DataFrame per group, if messages are shared."""
        if not self.is_shared:
            return [rows]
        group_id = floor(col("address") / self.district_size)
        return [rows.where(group_id == i) for i in range(self.n_districts)]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition a DataFrame returned by ``divide`` into one partition per ``address``."""
        n_partitions = self.district_size if self.is_shared else self.n_addresses
        return rows.repartitionById(n_partitions, "address")


@dataclass(frozen=True)
class RatingBlocks:
    """Pre-partitioned rating blocks that can be reused across fits."""

    placed: Mapping[str, list[DataFrame]]
    layout: _Layout
    n_ratings: int
    splits_users: bool

    @property
    def blocks(self) -> DataFrame:
        """``address, ratings`` that each block aggregates in a user half-step, each rating once."""
        hot_user_ratings = transform("pooled", lambda idx: col("ratings")[idx])
        regular_df = _union_all(self.placed["user"]).select("address", "ratings")
        return regular_df.union(
            _union_all(self.placed["movie"]).select("address", hot_user_ratings)
        )

    def fit(self, settings: AlsSettings) -> DataFrame:
        """Train from scratch and return the materialized model.

        Users are solved last, so their factors are optimal for the final movie factors.
        """
        users_df = self._starting_users(settings)
        if not self.n_ratings:
            return empty_dataframe(users_df.sparkSession, MODEL_SCHEMA)
        messages = self._post("user", users_df, settings)
        checkpoints = []
        checkpoint_interval = (
            settings.iterations if self.layout.is_shared else ITERATIONS_PER_TABLE
        )
        for n_completed in range(0, settings.iterations, checkpoint_interval):
            n_iterations = min(checkpoint_interval, settings.iterations - n_completed)
            for side in ["user"] * bool(n_completed) + ["movie", "user"] * (
                n_iterations - 1
            ):
                with self._last_use(messages):
                    next_messages = self._receive(
                        side, messages, settings, post_solved, PARCEL_SCHEMA
                    )
                    messages = self._send(next_messages)
            with self._last_use(messages):
                movies_df = _stored(self._solve("movie", messages, settings))
            release(*checkpoints)
            messages = self._post("movie", movies_df, settings)
            checkpoints = [movies_df]
        with self._last_use(messages):
            users_df = self._solve("user", messages, settings).select(MODEL_COLUMNS)
            model = _stored(users_df.union(movies_df))
        release(movies_df)
        return model

    def mean_squared_error(
        self, model: DataFrame, settings: AlsSettings
    ) -> float | None:
        """Compute the training MSE of an explicit-feedback model without shuffling the ratings.

        Returns None if there are no ratings.
        """
        if not self.n_ratings:
            return None
        messages = self._post("movie", model.where(col("side") == "movie"), settings)
        with self._last_use(messages):
            users_df = self._solve("user", messages, settings)
            total_df = materialize(
                users_df.agg(F.sum("squared_error").alias("squared_error"))
            )
        return total_df.first()[0] / self.n_ratings

    def users_from(self, model: DataFrame, settings: AlsSettings) -> DataFrame:
        """Return each user's ``id, factors`` from ``model``, defaulting to the initial vector."""
        existing_df = factors.vectors(model, "user").withColumnRenamed("user_id", "id")
        users_df = self._starting_users(settings).join(existing_df, "id", "left")
        return users_df.select(
            "id", coalesce("user_factors", "factors").alias("factors")
        )

    def iterate(self, user_factors: DataFrame, settings: AlsSettings) -> DataFrame:
        """Run one explicit-feedback iteration (movies, then users) from user ``id, factors``.

        Each user row also includes the ``squared_error`` of their ratings and the regularization
        ``penalty`` on both vectors of each rating. Both are derived from the normal equations,
        so no extra pass is needed.
        """
        movies_df = _stored(
            self._solve("movie", self._post("user", user_factors, settings), settings)
        )
        users_df = self._solve(
            "user", self._post("movie", movies_df, settings), settings
        )
        return users_df.unionByName(movies_df, allowMissingColumns=True)

    def _starting_users(self, settings: AlsSettings) -> DataFrame:
        users_df = _union_all(self.placed["user"]).select(explode("ids").alias("id"))
        return users_df.withColumn("factors", factors.initial_vector("id", settings))

    def _post(self, side: str, vectors: DataFrame, settings: AlsSettings) -> DataFrame:
        """Build the messages that send the ``id, factors`` of ``side`` to the other side."""
        partition_id = _hash_partition_id("id", self.layout.n_addresses).alias(
            "address"
        )
        rows = vectors.select(partition_id, "id", "factors")
        return self._send(self._meet(side, rows, settings, post_model, PARCEL_SCHEMA))

    def _send(self, messages: DataFrame) -> DataFrame:
        """Materialize shared ``messages`` by group; leave unshared ones to be shuffled later."""
        return (
            materialize(messages, split_by="district")
            if self.layout.is_shared
            else messages
        )

    @contextmanager
    def _last_use(self, messages: DataFrame) -> Iterator[None]:
        """Release anything ``_send`` materialized for ``messages`` after the ``with`` block."""
        yield
        if self.layout.is_shared:
            release(messages)

    def _solve(
        self, side: str, messages: DataFrame, settings: AlsSettings
    ) -> DataFrame:
        solution_df = self._receive(
            side, messages, settings, solution_rows, SOLUTION_SCHEMA
        )
        return solution_df.select(lit(side).alias("side"), "*")

    def _step(self, settings: AlsSettings) -> AlsHalfStep:
        n_groups = self.layout.n_districts
        return AlsHalfStep(
            settings.rank, settings.regularization, settings.confidence, n_groups
        )

    def _receive(
        self,
        side: str,
        messages: DataFrame,
        settings: AlsSettings,
        kernel: Callable,
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``kernel`` to each partition's blocks for ``side`` and its group's messages."""
        if not self.layout.is_shared:
            rows = messages.withColumnRenamed("district", "address")
            return self._meet(side, rows, settings, kernel, schema)
        joined_df = _union_all(
            [
                _replicate_to_partitions(
                    messages.where(col("district").isin(group_id, EVERY_DISTRICT)),
                    blocks_df,
                )
                for group_id, blocks_df in enumerate(self.placed[side])
            ]
        )
        apply_kernel = partial(read_shared, kernel, self._step(settings))
        return joined_df.mapInArrow(apply_kernel, from_arrow_schema(schema))

    def _meet(
        self,
        side: str,
        rows: DataFrame,
        settings: AlsSettings,
        kernel: Callable,
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup the blocks of ``side`` with ``rows`` by ``address`` and apply ``kernel``."""
        step = self._step(settings)

        def apply_kernel(blocks: pa.Table, incoming: pa.Table) -> pa.Table:
            return kernel(blocks, incoming, step)

        def cogroup_and_apply(
            blocks_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            grouped = self.layout.deal(incoming_df).groupBy("address")
            # The rows share lineage with the blocks, so re-alias to avoid an ambiguous cogroup.
            cogrouped = (
                blocks_df.toDF(*blocks_df.columns).groupBy("address").cogroup(grouped)
            )
            return cogrouped.applyInArrow(apply_kernel, from_arrow_schema(schema))

        return _union_all(
            list(map(cogroup_and_apply, self.placed[side], self.layout.divide(rows)))
        )


def _union_all(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)


def _replicate_to_partitions(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate a group's messages so each partition has its blocks and every message once.

    Blocks join to the first message only, and all messages join to one null placeholder row per
    partition. Returns ``block, parcel``.
    """
    flagged_df = messages.coalesce(1).select(
        struct("*").alias("parcel"),
        (monotonically_increasing_id() == 0).alias("is_first"),
    )
    block = struct(*blocks.columns)
    is_placeholder = isnull("block")
    block_array = when(size("wanted_sizes") > 0, array(block, lit(None))).otherwise(
        array(block)
    )
    padded_df = blocks.select(explode(block_array).alias("block")).hint(
        "shuffle_replicate_nl"
    )
    joined_df = flagged_df.join(padded_df, col("is_first") | is_placeholder)
    return joined_df.select(
        "block", when(is_placeholder, col("parcel")).alias("parcel")
    )


def _stored(model: DataFrame) -> DataFrame:
    return materialize(model.select(MODEL_COLUMNS))


def _hash_partition_id(id_col: str, n_partitions: int) -> Column:
    return pmod(xxhash64(id_col), lit(n_partitions)).cast("int")


def _place(
    ratings: DataFrame, side: str, hot_keys: Mapping[str, HotKeys], layout: _Layout
) -> list[DataFrame]:
    """Build the partitioned rating blocks for one side.

    A rating whose user and movie are both hot is stored on both sides, like a regular rating.
    """
    other_side = OTHER_SIDE[side]
    block_size = get_hot_key_threshold(ratings.sparkSession)
    n_partitions = layout.n_addresses
    group_size = layout.district_size
    rows = ratings.select(
        col(f"{side}_id").cast("bigint").alias("id"),
        col(f"{other_side}_id").cast("bigint").alias("other_id"),
        col("rating").cast("double"),
    )
    for name, key, flag in (
        (side, "id", "is_hot"),
        (other_side, "other_id", "other_is_hot"),
    ):
        rows = (
            hot_keys[name]
            .marked(rows, key)
            .withColumn(flag, col(N_SLICES) > 1)
            .drop(N_SLICES)
        )
    rows = rows.withColumn(
        "other_address", _hash_partition_id("other_id", n_partitions)
    )
    is_remote = col("is_hot") & ~col("other_is_hot")
    local_df = rows.where(~is_remote).withColumn(
        "is_pooled", col("other_is_hot") & ~col("is_hot")
    )
    local_df = local_df.drop("is_hot", "other_is_hot")
    if hot_keys[side]:
        routing_df = rows.where(is_remote).select(
            "id", "other_address", lit(False).alias("is_pooled")
        )
        local_df = local_df.unionByName(routing_df.distinct(), allowMissingColumns=True)

    def pack_partition(bundles: pa.Table) -> pa.Table:
        partition_rows = pa.Table.from_batches(unpack_bundles(bundles.to_batches()))
        return pack_blocks(partition_rows, block_size, n_partitions, group_size)

    def build_blocks(group_df: DataFrame) -> DataFrame:
        by_partition = layout.deal(bundle_by_target(group_df, "address", "id")).groupBy(
            "address"
        )
        blocks_df = by_partition.applyInArrow(
            pack_partition, from_arrow_schema(BLOCK_SCHEMA)
        )
        return layout.deal(blocks_df).sortWithinPartitions("address")

    keyed_df = local_df.withColumn("address", _hash_partition_id("id", n_partitions))
    return [build_blocks(group_df) for group_df in layout.divide(keyed_df)]


@contextmanager
def rating_blocks(ratings: DataFrame) -> Iterator[RatingBlocks]:
    """Cache ``user_id, movie_id, rating`` (one row per pair) as blocks until the context exits."""
    spark, ratings = ratings.sparkSession, materialize(ratings)
    n_ratings = get_materialized_count(ratings)
    hot_keys = {side: HotKeys.find(ratings, f"{side}_id") for side in SIDES}
    min_partitions = min(
        n_ratings / _LEAST_ADDRESS_RATINGS, spark.sparkContext.defaultParallelism
    )
    n_partitions = math.ceil(
        max(
            n_ratings / get_hot_key_threshold(spark) / _BLOCKS_PER_ADDRESS,
            min_partitions,
        )
    )
    layout = _Layout.of(max(n_partitions, 1))
    with ExitStack() as stack:
        blocks_by_side = {
            side: _place(ratings, side, hot_keys, layout) for side in SIDES
        }
        for tables in blocks_by_side.values():
            for blocks_df in tables:
                stack.callback(blocks_df.persist().unpersist)
            # The planner only sees a cache's partitioning once the cache is populated.
            run_concurrently(spark, [blocks_df.count for blocks_df in tables])
        yield RatingBlocks(blocks_by_side, layout, n_ratings, bool(hot_keys["user"]))
