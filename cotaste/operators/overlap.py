"""Sparse matrix product used by all neighborhood computations to find ids that share keys.

Correlating users means self-joining the ratings on movie and grouping by user pair. A naive join
shuffles one row per match, and a movie that most users have rated produces nearly a cross join
of users. ``reduce_overlaps`` returns the same result while avoiding both costs:

* **Hubs (hot keys).** The few keys that would dominate the join are excluded from it. Each id's
  hub values are pivoted into extra columns, so they remain available to pairs that match on any
  other key. Pairs that share only hubs are searched for only among ids with enough hubs to
  qualify.
* **Tiles.** Left ids are hash-partitioned into tiles of bounded work. A tile receives each key's
  list of right entries once, regardless of how many of its ids have that key, and a task reduces
  the tile to at most one row per pair. Matches are never shuffled.
* **Pages and wide ids.** Long lists are split into pages. A wide id (a left id with too many
  matches for one tile) is distributed across all tiles by right id.
* **Blocks.** With many tiles, few ids in a tile share a key, so replicating the lists approaches
  one entry per match. Both sides are then hash-partitioned by id into compressed blocks, which
  are written once. A task reads one left block and a strip of right blocks and joins them pairwise.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from cotaste.kernels.overlap_blocks import BLOCK_SCHEMA, pack_block, reduce_blocks
from cotaste.kernels.overlaps import (
    ANY,
    DIFFERENT,
    Columns,
    Overlaps,
    hub_column_name,
    reduce_tiles,
)
from cotaste.operators.bundling import bundle_by_target
from cotaste.operators.ordering import top_per_group
from cotaste.operators.skew import SLICE, HotKeys
from cotaste.workspace import materialize, get_materialized_count

TILE_MATCHES_SETTING = "spark.cotaste.tileMatches"
DEFAULT_TILE_MATCHES = 8_000_000

BLOCK_VALUES_SETTING = "spark.cotaste.blockValues"
DEFAULT_BLOCK_VALUES = 8_000_000

MAX_HUBS = 64
PAGE_ENTRIES = 8192

# Above this many tiles, each task processes several tiles sequentially.
MAX_TASKS = 100_000

# Each hub adds columns to every row, so a key qualifies only if its match count exceeds these
# fractions of the total for all smaller keys and of one tile's budget, respectively.
_HUB_SHARE_OF_REST = 0.25
_HUB_SHARE_OF_TILE = 0.01

# Maximum number of right blocks read by one task.
_STRIP_BLOCKS = 32

# Ids that would fill more than this fraction of a block are excluded from the blocks.
_LARGE_SHARE_OF_BLOCK = 1 / 8

# Every block pair is read, however few matches it has. Reading an entry from a block is assumed
# to be this many times cheaper than copying it to a tile; sparser products use tiles instead.
_READS_PER_COPY = 16

# A match that shares neither entry with another uses the tile capacity of about this many matches.
_SINGLE_MATCH_WEIGHT = 16


@dataclass(frozen=True)
class _Load:
    """Join size statistics: per key, in total, and for the keys with the most matches."""

    keys: DataFrame
    totals: dict[str, float]
    busiest: list[Row]
    tile_matches: int

    @classmethod
    def measure(cls, left: DataFrame, right: DataFrame) -> "_Load":
        """Count each side's entries per key. ``n_matched`` counts right entries with a match."""
        spark = left.sparkSession
        tile_matches = int(
            spark.conf.get(TILE_MATCHES_SETTING, str(DEFAULT_TILE_MATCHES))
        )
        n_left = count_if("is_left")
        n_right = count_if(~col("is_left"))
        n_matches = n_left.cast("double") * n_right
        n_pages = ceil(greatest(n_right / PAGE_ENTRIES, n_matches / tile_matches))
        n_matched = when(n_left > 0, n_right).otherwise(0)
        metrics = {
            "n_left": n_left,
            "n_right": n_right,
            "n_matched": n_matched,
            "n_matched_squared": F.pow(n_matched, 2),
            "matches": n_matches,
            "extra_pages": greatest(least(n_pages, n_right) - 1, lit(0)),
        }
        stats_df = materialize(
            left.select("key", lit(True).alias("is_left"))
            .union(right.select("key", lit(False)))
            .groupBy("key")
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
        )
        totals = (
            stats_df.agg(*(F.sum(name).alias(name) for name in metrics))
            .fillna(0)
            .first()
            .asDict()
        )
        top_keys = stats_df.orderBy(desc("matches"), "key").limit(MAX_HUBS).collect()
        return cls(stats_df, totals, top_keys, tile_matches)

    def choose_hubs(self) -> list[int]:
        """Return the top keys by match count, through the last one above both hub thresholds."""
        n_hubs, remaining = 0, self.totals["matches"]
        for rank, row in enumerate(self.busiest, 1):
            remaining -= row.matches
            if row.matches > max(
                _HUB_SHARE_OF_REST * remaining, _HUB_SHARE_OF_TILE * self.tile_matches
            ):
                n_hubs = rank
        return [row.key for row in self.busiest[:n_hubs]]

    def without(self, hubs: Sequence[int]) -> "_Load":
        """Return the statistics excluding ``hubs``, which must be the result of ``choose_hubs``."""
        hub_rows = self.busiest[: len(hubs)]
        other_rows = self.busiest[len(hubs) :]
        totals = {
            name: n - sum(row[name] for row in hub_rows)
            for name, n in self.totals.items()
        }
        stats_df = self.keys.where(~col("key").isin(hubs))
        return replace(self, keys=stats_df, totals=totals, busiest=other_rows)

    @property
    def n_tiles(self) -> int:
        """Tile count that meets the per-tile budget, rounded up to a multiple of the core count."""
        n_cores = self.keys.sparkSession.sparkContext.defaultParallelism
        n_waves = max(
            math.ceil(self.totals["matches"] / self.tile_matches / n_cores), 1
        )
        return n_waves * n_cores

    @property
    def wide_above(self) -> int:
        """Match count above which a left id is too large for a single tile."""
        return self.tile_matches // 2

    def most_matches(self, n_keys: int) -> float:
        """Return a Cauchy-Schwarz upper bound on the matches of a left id with ``n_keys`` keys."""
        sum_of_squares = max(self.totals["n_matched_squared"], 0)
        return min(self.totals["n_matched"], math.sqrt(n_keys * sum_of_squares))


@dataclass(frozen=True)
class _Grid:
    """Block partitioning of a product, with the right blocks grouped into strips."""

    block_entries: int
    n_left: int
    n_right: int
    n_strips: int

    @classmethod
    def if_cheaper(cls, load: _Load, n_columns: int) -> "_Grid | None":
        """Return a block grid for entries of ``n_columns`` values, or None if tiles are cheaper."""
        spark = load.keys.sparkSession
        totals = load.totals
        block_values = int(
            spark.conf.get(BLOCK_VALUES_SETTING, str(DEFAULT_BLOCK_VALUES))
        )
        block_entries = math.ceil(block_values / n_columns)
        n_strips = max(math.ceil(totals["n_right"] / block_entries / _STRIP_BLOCKS), 2)
        blocks_per_wave = math.ceil(spark.sparkContext.defaultParallelism / n_strips)
        n_left = (
            math.ceil(totals["n_left"] / block_entries / blocks_per_wave)
            * blocks_per_wave
        )
        n_right = math.ceil(totals["n_right"] / block_entries / n_strips) * n_strips
        n_read = totals["n_left"] * n_right + totals["n_right"] * n_left
        n_copied = min(totals["matches"], totals["n_matched"] * load.n_tiles)
        if n_copied <= max(block_values, n_read / _READS_PER_COPY):
            return None
        return cls(block_entries, n_left, n_right, n_strips)

    def set_apart(self, side: DataFrame, hot_ids: HotKeys) -> DataFrame | None:
        """Materialize the ids too large for a block (at most a few per block), or return None."""
        max_entries = self.block_entries * _LARGE_SHARE_OF_BLOCK
        if hot_ids.most_rows <= max_entries:
            return None
        large_ids = materialize(
            side.groupBy("id").count().where(col("count") > max_entries).select("id")
        )
        return large_ids if get_materialized_count(large_ids) else None

    def meetings(
        self, left: DataFrame, right: DataFrame, hubs: Sequence[int]
    ) -> DataFrame:
        """Return ``block, left, right`` for every block pair. Blocks include their hub entries."""

        def build_blocks(
            side: DataFrame, n_blocks: int, n_partitions: int
        ) -> DataFrame:
            entries_df = side.withColumn(
                "block", _assign_tile(n_blocks, "id").cast("int")
            )
            partitioned_df = bundle_by_target(
                entries_df, "block", "id"
            ).repartitionById(n_blocks, "block")
            blocks_df = partitioned_df.mapInArrow(
                partial(pack_block, hubs), BLOCK_SCHEMA
            )
            return blocks_df.repartitionById(n_partitions, col("block") % n_partitions)

        left_blocks_df = build_blocks(left, self.n_left, self.n_left).toDF(
            "block", "left"
        )
        strips_df = build_blocks(right, self.n_right, self.n_strips).select(
            col("entries").alias("right")
        )
        return strips_df.crossJoin(left_blocks_df.hint("shuffle_replicate_nl"))


def to_matrix_entries(
    rows: DataFrame, id_col: str, key_col: str, *values: str
) -> DataFrame:
    """Convert ``rows`` to sparse matrix entries: ``id``, ``key`` and the numeric ``values``."""
    return rows.select(
        col(id_col).cast("bigint").alias("id"),
        col(key_col).cast("bigint").alias("key"),
        *(col(value).cast("double") for value in values),
    )


def reduce_overlaps(
    left: DataFrame,
    right: DataFrame,
    reducer: Callable[[Overlaps], Columns],
    fields: Mapping[str, str],
    min_keys: int = 1,
    stand_ins: int | None = None,
    marks: Sequence[str] = (),
    pairing: str = DIFFERENT,
    condense: Callable[[Columns], Columns] | None = None,
) -> DataFrame:
    """Apply ``reducer`` to each (left id, right id) pair sharing at least ``min_keys`` keys.

    Args:
        left, right: Output of ``to_matrix_entries``, with at least one non-null value per row.
            Both are read more than once, so they should come from materialized tables.
        reducer: Called on batches of complete pairs, each pair once. It may also receive pairs
            with fewer than ``min_keys`` keys.
        fields: Maps each reducer column to its output name and type, e.g. ``"a bigint"``.
        min_keys: Minimum number of shared keys. Higher values mean fewer candidate pairs on hubs.
        stand_ins: Candidate limit for top-k searches. Among right ids with the same hubs, only
            this many (lowest values, then lowest ids) form pairs that share only hubs.
        marks: Value columns from either side. A pair is needed only if it shares a key where all
            of these are non-null, so ids with such a column null at every hub skip the hub search.
        pairing: Which id pairs to include. Use ``ANY`` when the sides identify different entities.
        condense: Combiner for top-k searches. It may receive several concatenated ``reducer``
            results, and drops the outranked rows.
    """
    load = _Load.measure(left, right)
    hot_left_ids = HotKeys.find(left, "id", load.totals["n_left"])
    hot_right_ids = HotKeys.find(right, "id", load.totals["n_right"])
    hubs = load.choose_hubs() if min_keys > 1 or stand_ins else []
    # A block contains all entries of its ids, so their hub values are available without a join.
    block_left_df = left
    block_right_df = right
    unpivoted_hubs = hubs
    if hubs:
        left = _pivot_hot_keys(left, hot_left_ids, hubs, min_keys, marks)
        right = _pivot_hot_keys(right, hot_right_ids, hubs, min_keys, marks, stand_ins)
        if len(hubs) < min_keys:
            load = load.without(hubs)
        else:
            left, right = materialize(left), materialize(right)
            load = _Load.measure(left, right)
            block_left_df = left
            block_right_df = right
            unpivoted_hubs = []
    schema = StructType.fromDDL(", ".join(fields.values()))
    reducer_schema = StructType(
        [StructField(name, f.dataType) for name, f in zip(fields, schema)]
    )
    kernel_args = (reducer, list(fields), hubs, min_keys, pairing)

    def partition_by_tile(rows: DataFrame, n_tiles: int) -> DataFrame:
        n_tasks = min(n_tiles, MAX_TASKS)
        rows = rows.select("tile", "key", "left", "right")
        tiles_df = rows.repartitionById(n_tasks, (col("tile") % n_tasks).cast("int"))
        return tiles_df.sortWithinPartitions("tile") if n_tiles > n_tasks else tiles_df

    def apply_kernel(rows: DataFrame, kernel: Callable, *extra_args) -> DataFrame:
        return rows.mapInArrow(
            partial(kernel, *kernel_args, *extra_args), reducer_schema
        ).toDF(*schema.names)

    grid = _Grid.if_cheaper(load, max(len(left.columns), len(right.columns)))
    if grid is None:
        if load.most_matches(hot_left_ids.most_rows) <= load.wide_above:
            joined_df = _join_pages(_group_by_tile(left, load.n_tiles), right, load)
        else:
            joined_df = _distribute_wide_ids(
                left, hot_left_ids, right, load, load.n_tiles, pairing
            )
        return apply_kernel(partition_by_tile(joined_df, load.n_tiles), reduce_tiles)

    large_ids = grid.set_apart(block_left_df, hot_left_ids), grid.set_apart(
        block_right_df, hot_right_ids
    )
    block_pairs_df = grid.meetings(
        *map(_exclude_ids, (block_left_df, block_right_df), large_ids), unpivoted_hubs
    )
    result_df = apply_kernel(block_pairs_df, reduce_blocks, condense)
    if all(ids is None for ids in large_ids):
        return result_df
    tiles_df = partition_by_tile(
        *_expand_large_id_matches(left, right, *large_ids, load, pairing)
    )
    list_columns = {
        name: struct(
            *(array(col(name)[f]).alias(f) for f in side.columns if f != "key")
        )
        for name, side in (("left", left), ("right", right))
    }
    return result_df.union(
        apply_kernel(tiles_df.withColumns(list_columns), reduce_tiles)
    )


def _exclude_ids(side: DataFrame, ids: DataFrame | None) -> DataFrame:
    return side if ids is None else side.join(broadcast(ids), "id", "left_anti")


def _expand_large_id_matches(
    left: DataFrame,
    right: DataFrame,
    large_left_ids: DataFrame | None,
    large_right_ids: DataFrame | None,
    load: _Load,
    pairing: str,
) -> tuple[DataFrame, int]:
    """Return one row per match of a large id, with ``tile`` hashed by pair, and the tile count.

    A large id matches each entry of the other side at most once.
    """

    def nest_entries(side: DataFrame, name: str) -> DataFrame:
        return side.select("key", struct(*side.drop("key").columns).alias(name))

    match_dfs, max_matches = [], 0
    for ids, side, name, other_side, other_name in (
        (large_left_ids, left, "left", right, "right"),
        (large_right_ids, right, "right", _exclude_ids(left, large_left_ids), "left"),
    ):
        if ids is not None:
            large_id_entries_df = nest_entries(
                side.join(broadcast(ids), "id", "left_semi"), name
            )
            hot_keys = HotKeys.from_counts(load.keys, "key", f"n_{other_name}")
            match_dfs.append(
                hot_keys.join(
                    nest_entries(other_side, other_name),
                    large_id_entries_df.hint("merge"),
                    "key",
                )
            )
            max_matches += get_materialized_count(ids) * load.totals[f"n_{other_name}"]
    matches_df = reduce(DataFrame.unionByName, match_dfs)
    if pairing != ANY:
        matches_df = matches_df.where(col("left.id") != col("right.id"))
    required_capacity = min(max_matches, load.totals["matches"]) * _SINGLE_MATCH_WEIGHT
    n_tiles = math.ceil(required_capacity / load.tile_matches)
    return (
        matches_df.withColumn("tile", _assign_tile(n_tiles, "left.id", "right.id")),
        n_tiles,
    )


def _pivot_hot_keys(
    side: DataFrame,
    hot_ids: HotKeys,
    hubs: Sequence[int],
    min_keys: int,
    marks: Sequence[str],
    stand_ins: int | None = None,
) -> DataFrame:
    """Pivot each id's hub values from rows into columns on its remaining rows.

    Prefix filtering: two ids that share ``min_keys`` hubs must share one that is not among either
    id's ``min_keys - 1`` hottest. Each id therefore keeps a null-valued placeholder row for each
    of its remaining hubs, so the join still finds those pairs.
    """
    values = [name for name in side.columns if name not in ("id", "key")]
    is_hub = col("key").isin(hubs)
    pivoted_df = (
        side.where(is_hub)
        .groupBy("id")
        .agg(
            *(
                F.max(when(col("key") == hub, col(value))).alias(
                    hub_column_name(value, hub_idx)
                )
                for hub_idx, hub in enumerate(hubs)
                for value in values
            )
        )
    )
    non_hub_df = hot_ids.join(side.where(~is_hub), pivoted_df, "id", "left")
    if len(hubs) < min_keys:
        return non_hub_df

    def get_hub_if_present(hub_idx: int, hub: int) -> Column:
        any_value = coalesce(*(hub_column_name(value, hub_idx) for value in values))
        return when(any_value.isNotNull(), lit(hub).cast("bigint"))

    present_hubs = array_compact(
        array(*(get_hub_if_present(*hub) for hub in enumerate(hubs)))
    )
    candidates_df = pivoted_df.withColumn("held", present_hubs)
    for required_col in set(marks) & set(values):
        any_hub_value = coalesce(
            *(hub_column_name(required_col, hub_idx) for hub_idx in range(len(hubs)))
        )
        candidates_df = candidates_df.where(any_hub_value.isNotNull())
    if stand_ins is not None:
        candidates_df = top_per_group(
            candidates_df, ["held"], [*pivoted_df.columns[1:], "id"], stand_ins
        )
    join_key = explode(F.slice("held", min_keys, len(hubs))).alias("key")
    return non_hub_df.unionByName(
        candidates_df.select(*pivoted_df.columns, join_key), allowMissingColumns=True
    )


def _collect_as_lists(side: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Group on ``by`` and collect the other columns into a struct ``name`` of parallel lists.

    Parallel lists are smaller than a list of structs and faster to convert to Arrow.
    """
    fields = [column for column in side.columns if column not in by]
    grouped_df = side.groupBy(*by).agg(collect_list(struct(*fields)).alias(name))
    return grouped_df.withColumn(name, struct(*(col(name)[f].alias(f) for f in fields)))


def _assign_tile(n_tiles: int, *ids: Column | str) -> Column:
    return pmod(xxhash64(*ids), lit(n_tiles))


def _group_by_tile(left: DataFrame, n_tiles: int, *extra_keys: str) -> DataFrame:
    """Group the left entries by key and tile, returning ``key, tile, left``."""
    return _collect_as_lists(
        left.withColumn("tile", _assign_tile(n_tiles, "id")),
        ["key", "tile", *extra_keys],
        "left",
    )


def _distribute_wide_ids(
    left: DataFrame,
    hot_ids: HotKeys,
    right: DataFrame,
    load: _Load,
    n_tiles: int,
    pairing: str,
) -> DataFrame:
    """Build the input for all tiles, distributing the matches of wide ids by pair hash."""
    with_stats_df = HotKeys.from_counts(load.keys, "key", "n_left").join(
        left, load.keys, "key"
    )
    fanout_df = with_stats_df.groupBy("id").agg(F.sum("n_right").alias("reach"))
    wide_ids = fanout_df.where(col("reach") > load.wide_above).select(
        "id", col("id").alias("wide_id")
    )
    flagged_df = hot_ids.join(left, materialize(wide_ids), "id", "left")
    joined_df = _join_pages(_group_by_tile(flagged_df, n_tiles, "wide_id"), right, load)

    is_wide = col("wide_id").isNotNull()
    page = col("right")
    indices = when(is_wide, sequence(lit(0), array_size(page["id"]) - 1))
    exploded_df = joined_df.withColumn("place", explode_outer(indices))
    right_entry = {
        name: page[name][col("place")] for name in right.columns if name != "key"
    }
    if pairing != ANY:
        exploded_df = exploded_df.where(
            ~is_wide | (right_entry["id"] != col("wide_id"))
        )
    singleton_page = struct(
        *(array(value).alias(name) for name, value in right_entry.items())
    )
    pair_tile = _assign_tile(n_tiles, "wide_id", right_entry["id"])
    return exploded_df.withColumns(
        {
            "tile": when(is_wide, pair_tile).otherwise(col("tile")),
            "right": when(is_wide, singleton_page).otherwise(page),
        }
    )


def _join_pages(groups: DataFrame, right: DataFrame, load: _Load) -> DataFrame:
    """Join each group of left entries to every page of ``right`` entries with the same key."""
    join_keys, entries_df = ["key"], right
    if load.totals["n_matched"] < load.totals["n_right"] / 2:
        entries_df = entries_df.join(load.keys.where("matches > 0"), "key", "left_semi")
    if load.totals["extra_pages"] > 0:
        page_counts_df = load.keys.withColumn("n_pages", col("extra_pages") + 1)
        paged_keys = HotKeys.from_counts(page_counts_df, "key", "n_pages", 1)
        join_keys = ["key", SLICE]
        entries_df = paged_keys.sliced(entries_df, "key", "id")
        groups = paged_keys.copied(groups, "key")
    return groups.join(
        _collect_as_lists(entries_df.repartition(*join_keys), join_keys, "right"),
        join_keys,
    )
