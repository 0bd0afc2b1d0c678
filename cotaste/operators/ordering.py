"""Row numbering and ranking that never send an entire table or hot group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from cotaste.operators.skew import N_SLICES, HotKeys
from cotaste.workspace import materialize

SortKeys = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_POSITION_BITS = 33


def _range_partition_with_offsets(
    rows: DataFrame, order: SortKeys, weight: Column
) -> DataFrame:
    """Sort ``rows`` and add each row's partition id, row index and partition offset.

    These are ``_range``, ``_place`` and ``_before`` (the total ``weight`` of earlier partitions).
    Only one total per shuffle partition is collected to the driver.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    indexed_df = sorted_df.withColumns(
        {
            "_range": shiftright("_id", _POSITION_BITS).cast("int"),
            "_place": col("_id") % 2**_POSITION_BITS,
        }
    )
    totals = dict(indexed_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset_array = from_json(lit(str(list(offsets))), "array<bigint>")
    return indexed_df.withColumn("_before", offset_array[col("_range")])


def number_rows(
    rows: DataFrame, order: SortKeys, output_col: str, start: int = 0
) -> DataFrame:
    """Add a global row number using a distributed sort. ``order`` must have no ties."""
    position = col("_before") + col("_place") + start
    return _range_partition_with_offsets(rows, order, lit(1)).select(
        *rows.columns, position.alias(output_col)
    )


def with_prefix_sum(
    rows: DataFrame, order: SortKeys, count_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``count_col``. ``order`` must have no ties."""
    running_sum = F.sum(count_col).over(Window.partitionBy("_range").orderBy("_place"))
    prefix_sum = col("_before") + running_sum - col(count_col)
    return _range_partition_with_offsets(rows, order, col(count_col)).select(
        *rows.columns, prefix_sum.alias(output_col)
    )


def number_within_groups(rows: DataFrame, group: str, order: SortKeys) -> DataFrame:
    """Add ``position`` (0-based, sorted by ``order``) and ``group_size`` within each ``group``.

    Regular groups use a window function. Hot groups use a distributed sort to avoid skew.
    """
    rows = materialize(rows)
    hot_keys = HotKeys.find(rows, group)
    flagged_df = hot_keys.marked(rows, group)
    is_hot = col(N_SLICES) > 1
    window = Window.partitionBy(group).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_df = (
        flagged_df.where(~is_hot)
        .drop(N_SLICES)
        .withColumns(
            {
                "position": row_number().over(window).cast("bigint") - 1,
                "group_size": count("*").over(unbounded_window),
            }
        )
    )
    if not hot_keys:
        return regular_df
    numbered_df = number_rows(
        flagged_df.where(is_hot).drop(N_SLICES), [group, *order], "position"
    )
    group_stats_df = numbered_df.groupBy(group).agg(
        F.min("position").alias("_first"), count("*").alias("group_size")
    )
    hot_df = hot_keys.join(numbered_df, materialize(group_stats_df), group)
    hot_df = hot_df.withColumn("position", col("position") - col("_first")).drop(
        "_first"
    )
    return regular_df.unionByName(hot_df)


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: SortKeys, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark limits each group to ``k`` rows before the shuffle, so a hot group costs no more than any
    other.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", rank).where(col("place") <= k)


def global_top_k(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ascending ``order``, with their 1-based rank in ``place``."""
    keyed_df = rows.select(struct(*order).alias("rank"), struct("*").alias("row"))
    ranked_df = (
        keyed_df.orderBy("rank")
        .limit(k)
        .agg(sort_array(collect_list(struct("rank", "row"))).alias("ranked"))
    )
    return ranked_df.select(posexplode("ranked.row")).select(
        (col("pos") + 1).alias("place"), "col.*"
    )
