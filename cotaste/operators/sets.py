"""Exact Jaccard similarity over a family of sets.

Works for both movies as sets of users and users as sets of movies. Identical sets are
deduplicated before the search, so duplicates add no search cost.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cotaste.operators.skew import (
    N_SLICES,
    SLICE,
    HotKeys,
    grid_join,
    get_hot_key_threshold,
    join_lookup_tables,
    repartition_for_fanout,
)
from cotaste.workspace import materialize

DEFAULT_THRESHOLD = 0.5

PAIR_COLUMNS = ["set_a", "set_b"]

# Identical sets are detected by their size and a 128-bit digest of their members.
DIGEST_COLUMNS = ["size", "digest_0", "digest_1"]

# Parity bitmaps use independent hashes, so members that collide in one rarely collide in both.
_PARITY_COLUMNS = ["parity_0", "parity_1"]

# Cap on the number of prefix matches a pair needs before its exact overlap is computed.
_MAX_WITNESSES = 4

# Members of more than this many sets are common. Prefixes are never extended to include them.
COMMON_ABOVE = 2000

# Larger groups of identical sets are salted into buckets of about this size to pair in parallel.
_COPIES_PER_SLICE = 500

# Prevents floating-point error from rounding an integer bound up to the next integer.
_EPSILON = 1e-9


def to_memberships(df: DataFrame, set_column: str, member_column: str) -> DataFrame:
    """Return the distinct, non-null ``set_id, member`` pairs. Members may be of any atomic type."""
    renamed = df.select(
        col(set_column).alias("set_id"), col(member_column).alias("member")
    )
    return renamed.where("set_id IS NOT NULL AND member IS NOT NULL").distinct()


def digest_columns() -> list[Column]:
    """Return order-independent aggregates that compute ``DIGEST_COLUMNS`` over distinct members."""
    digests = [bit_xor(xxhash64(lit(seed), "member")) for seed in range(2)]
    return [
        column.alias(name)
        for column, name in zip([count("*"), *digests], DIGEST_COLUMNS)
    ]


def add_side_suffix(df: DataFrame, side: str, *exclude: str) -> DataFrame:
    """Suffix all columns not in ``exclude`` with ``_<side>``; ``set_id`` becomes ``set_<side>``."""
    return df.toDF(
        *(
            name if name in exclude else f"{name.removesuffix('_id')}_{side}"
            for name in df.columns
        )
    )


def validate_threshold(threshold: float) -> float:
    """Return ``threshold`` if it is in (0, 1]. Zero is invalid, as searches omit disjoint sets."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return threshold


def passes_size_filter(threshold: float) -> Column:
    """Check whether sets of ``size_a`` and ``size_b`` can reach the similarity ``threshold``."""
    return (
        least("size_a", "size_b") >= greatest("size_a", "size_b") * threshold - _EPSILON
    )


def _passes_parity_filter(min_overlap: Column) -> Column:
    """Check whether the parity bitmaps allow ``min_overlap`` shared members. Null bitmaps pass.

    Each member flips one bit per bitmap, so each differing bit implies an unshared member.
    """
    hamming_distance = greatest(
        *(expr(f"bit_count({name}_a ^ {name}_b)") for name in _PARITY_COLUMNS)
    )
    return coalesce(
        hamming_distance <= col("size_a") + col("size_b") - 2 * min_overlap, lit(True)
    )


def find_size_compatible_sets(
    set_sizes: DataFrame, threshold: float, *blocking_keys: str
) -> DataFrame:
    """Return each ``set_id`` whose ``size`` is close to another's with the same ``blocking_keys``.

    The remaining sets cannot reach ``threshold`` with any set in their block.
    """
    bucket_width = math.log(1 / validate_threshold(threshold)) + 0.01
    size_bucket = floor(log("size") / bucket_width)
    bucket_keys = array(
        *(xxhash64(*blocking_keys, size_bucket + offset) for offset in (0, 1))
    )
    bucketed = set_sizes.where("size > 0").select(
        "set_id", explode(bucket_keys).alias("size_class")
    )
    shared_buckets = materialize(
        bucketed.groupBy("size_class").count().where("count > 1")
    )
    hot_buckets = HotKeys.from_counts(shared_buckets, "size_class", "count")
    return (
        hot_buckets.join(bucketed, shared_buckets, "size_class", "left_semi")
        .select("set_id")
        .distinct()
    )


@dataclass(frozen=True)
class SetFamily:
    """A materialized collection of sets, with identical sets grouped together.

    Attributes:
        members: Distinct ``set_id, member`` rows.
        sets: One row per set, with its ``size``, the ``group_id`` (lowest id) and ``group_size``
            of its group of identical sets, and any extra columns from the source summary.
        hot_sets: The sets that are large enough to need salting.
    """

    members: DataFrame
    sets: DataFrame
    hot_sets: HotKeys

    @classmethod
    def of(cls, members: DataFrame) -> "SetFamily":
        """Build a family from the output of ``to_memberships``."""
        members = materialize(members)
        return cls.from_summary(
            members, members.groupBy("set_id").agg(*digest_columns())
        )

    @classmethod
    def from_summary(cls, members: DataFrame, summary: DataFrame) -> "SetFamily":
        """Build a family from materialized ``members`` and ``DIGEST_COLUMNS`` per ``set_id``."""
        summary = materialize(summary)
        groups = summary.groupBy(DIGEST_COLUMNS).agg(
            F.min("set_id").alias("group_id"), count("*").alias("group_size")
        )
        hot_digests = HotKeys.find(summary, "digest_0")
        sets = hot_digests.join(
            summary, groups, "digest_0", also_on=["size", "digest_1"]
        )
        sets = materialize(sets.drop("digest_0", "digest_1"))
        return cls(members, sets, HotKeys.from_counts(sets, "set_id", "size"))

    @property
    def leaders(self) -> DataFrame:
        """The representative (lowest id) row of ``sets`` for each group of identical sets."""
        return self.sets.where(col("set_id") == col("group_id"))

    def describe(
        self, pairs: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join the given columns of ``sets`` to both sides of each pair, suffixed by side."""
        lookup = self.sets.select("set_id", *columns)
        return join_lookup_tables(
            pairs, {f"set_{side}": add_side_suffix(lookup, side) for side in "ab"}, how
        )

    def measure(self, pairs: DataFrame) -> DataFrame:
        """Compute ``set_a, set_b, n_intersection, n_union, jaccard`` for distinct pairs with sizes.

        Members of the smaller set probe the larger one, so the cost per pair depends only on the
        smaller set. Disjoint pairs are omitted.
        """
        a_is_smaller = col("size_a") <= col("size_b")
        probes = materialize(
            pairs.select(
                when(a_is_smaller, col("set_a"))
                .otherwise(col("set_b"))
                .alias("set_id"),
                when(a_is_smaller, col("set_b"))
                .otherwise(col("set_a"))
                .alias("larger"),
                a_is_smaller.alias("a_is_smaller"),
                (col("size_a") + col("size_b")).alias("sizes"),
            )
        )
        probe_members = self.hot_sets.join(self.members, probes, "set_id")
        larger_ids = probes.select(col("larger").alias("set_id")).distinct()
        larger_members = self.hot_sets.join(
            self.members, larger_ids, "set_id", "left_semi"
        )
        shared_members = probe_members.join(
            larger_members.toDF("larger", "member"), ["larger", "member"], "left_semi"
        )
        n_union = col("sizes") - col("count")
        return (
            shared_members.groupBy(probes.columns)
            .count()
            .select(
                expr("if(a_is_smaller, set_id, larger)").alias("set_a"),
                expr("if(a_is_smaller, larger, set_id)").alias("set_b"),
                col("count").alias("n_intersection"),
                n_union.alias("n_union"),
                (col("count") / n_union).alias("jaccard"),
            )
        )

    def prefix_candidates(
        self, candidate_sets: DataFrame, threshold: float
    ) -> DataFrame:
        """Return a superset of the similar pairs in ``candidate_sets``.

        The input has ``set_id, size, in_focus``. Only pairs with a set in focus are returned.
        """
        matches = self.prefix_meetings(candidate_sets, threshold)
        match_counts = matches.groupBy(matches.columns).count()
        return match_counts.where("count >= n_witnesses").drop("count", "n_witnesses")

    def prefix_meetings(self, candidate_sets: DataFrame, threshold: float) -> DataFrame:
        """Return one row per pair and shared prefix member.

        Implements prefix filtering (Xiao et al., 2008; Wang et al., 2012). Each set's members are
        sorted by ascending frequency. If two sets share at least ``min_overlap`` members, their
        first ``k`` matches precede the last ``min_overlap - k`` members of either set, so only
        those prefixes are joined. A similar pair has at least ``n_witnesses`` matches. That
        requirement is capped at the overlap that common members cannot supply, so a common member
        only pairs sets that could be similar through common members alone. A bitmap filter
        (Sandes et al., 2020) prunes most false positives during the join.
        """
        validate_threshold(threshold)

        def get_min_overlap(size: Column, other_size: Column) -> Column:
            return ceil((size + other_size) * (threshold / (1 + threshold)) - _EPSILON)

        def get_required_matches(min_overlap: Column) -> Column:
            return least(ceil(min_overlap / 3), lit(_MAX_WITNESSES))

        def is_in_prefix(side: str, min_overlap: Column) -> Column:
            n_matches = when(col(f"is_common_{side}"), 1).otherwise(
                get_required_matches(min_overlap)
            )
            return (
                col(f"position_{side}") <= col(f"size_{side}") - min_overlap + n_matches
            )

        size_a, size_b = col("size_a"), col("size_b")
        ranked = self._rank_members(candidate_sets)
        max_prefixes = add_side_suffix(ranked, "b").where(
            is_in_prefix("b", get_min_overlap(size_b, size_b * threshold))
        )
        prefixes = materialize(max_prefixes.toDF(*ranked.columns))
        min_overlap = get_min_overlap(size_a, size_b)
        matches = _self_join_on_member(
            prefixes, is_in_prefix("a", get_min_overlap(size_a, size_a))
        ).where(
            ((size_a < size_b) | ((size_a == size_b) & (col("set_a") < col("set_b"))))
            & passes_size_filter(threshold)
            & (col("in_focus_a") | col("in_focus_b"))
            & is_in_prefix("a", min_overlap)
            & is_in_prefix("b", min_overlap)
            & _passes_parity_filter(min_overlap)
        )
        min_uncommon_overlap = min_overlap - least("n_common_a", "n_common_b")
        required_matches = least(
            get_required_matches(min_overlap), min_uncommon_overlap
        ).alias("n_witnesses")
        return matches.select(*PAIR_COLUMNS, "size_a", "size_b", required_matches)

    def _rank_members(self, candidate_sets: DataFrame) -> DataFrame:
        """Rank each candidate set's members by ascending frequency, as a 1-based ``position``.

        Members of only one set are dropped after ranking. ``is_common`` flags common members, and
        ``n_common`` is an upper bound on their count per set. ``is_busy`` flags members that may
        generate too many pairs for one task. Hot sets are ranked per salt bucket and have null
        parity bitmaps. This underestimates positions, which only lengthens their prefixes.
        """
        counts = materialize(self.members.groupBy("member").count().where("count > 1"))
        hot_members = HotKeys.from_counts(counts, "member", "count")
        rows = hot_members.join(self.members, counts, "member", "left")
        keys = ["set_id"]
        if self.hot_sets:
            rows = self.hot_sets.sliced(rows, "set_id", "member")
            keys = ["set_id", SLICE]
            candidate_sets = self.hot_sets.copied(candidate_sets, "set_id")
        # The join and the window use the same keys, so they share one shuffle.
        window = Window.partitionBy(keys).orderBy(asc_nulls_first("count"), "member")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_common = col("count") > COMMON_ABOVE
        is_hot = col(N_SLICES) > 1
        bit_masks = {
            p: expr(f"shiftleft(1L, int(xxhash64('{p}', member) & 63))")
            for p in _PARITY_COLUMNS
        }
        ranked = self.hot_sets.marked(
            rows.join(candidate_sets, keys), "set_id"
        ).withColumns(
            {
                "position": row_number().over(window),
                "is_common": is_common,
                "is_busy": col("count")
                > math.isqrt(get_hot_key_threshold(candidate_sets.sparkSession)),
                "n_common": when(is_hot, col("size")).otherwise(
                    count_if(is_common).over(full_window)
                ),
                **{
                    name: when(~is_hot, bit_xor(mask).over(full_window))
                    for name, mask in bit_masks.items()
                },
            }
        )
        return ranked.where(col("count").isNotNull()).drop("count", SLICE, N_SLICES)

    def similar_groups(
        self, threshold: float = DEFAULT_THRESHOLD, focus: DataFrame | None = None
    ) -> DataFrame:
        """Return ``measure`` results for unordered ``leaders`` pairs that reach ``threshold``."""
        candidate_sets = self.focus_on(focus).select("set_id", "size", "in_focus")
        return filter_similar(
            self.measure(self.prefix_candidates(candidate_sets, threshold)), threshold
        )

    def focus_on(self, focus: DataFrame | None) -> DataFrame:
        """Flag ``leaders`` as ``in_focus`` if their group has a set in ``focus`` (all if None)."""
        if focus is None:
            return self.leaders.withColumn("in_focus", lit(True))
        groups = (
            self.sets.join(focus, "set_id", "left_semi").select("group_id").distinct()
        )
        flagged = self.leaders.join(
            groups.withColumn("in_focus", lit(True)), "group_id", "left"
        )
        return flagged.fillna({"in_focus": False})

    def expand(
        self, group_pairs: DataFrame, focus: DataFrame | None = None
    ) -> DataFrame:
        """Expand scored pairs of group representatives into all set pairs, with ``set_a < set_b``.

        Also adds the pairs within each group of identical sets, for the groups in ``focus``.
        """
        intra_group_pairs = (
            self.focus_on(focus)
            .where("group_size > 1 AND in_focus")
            .select(
                col("set_id").alias("set_a"),
                col("set_id").alias("set_b"),
                col("size").alias("n_intersection"),
                col("size").alias("n_union"),
                lit(1.0).alias("jaccard"),
            )
        )
        pairs = group_pairs.unionByName(intra_group_pairs).withColumnsRenamed(
            {"set_a": "group_a", "set_b": "group_b"}
        )
        group_sets = self.sets.select("group_id", "set_id")
        hot_groups = HotKeys.from_counts(
            self.leaders, "group_id", "group_size", _COPIES_PER_SLICE
        )
        for side in "ab":
            pairs = hot_groups.multiplying_join(
                add_side_suffix(group_sets, side), pairs, f"group_{side}"
            )
        is_canonical_pair = (col("group_a") != col("group_b")) | (
            col("set_a") < col("set_b")
        )
        return pairs.where(is_canonical_pair).select(
            least(*PAIR_COLUMNS).alias("set_a"),
            greatest(*PAIR_COLUMNS).alias("set_b"),
            "n_intersection",
            "n_union",
            "jaccard",
        )

    def similar_pairs(
        self, threshold: float = DEFAULT_THRESHOLD, focus: DataFrame | None = None
    ) -> DataFrame:
        """Return ``measure`` results for all pairs (``set_a < set_b``) that reach ``threshold``.

        If ``focus`` (a table of ``set_id``) is given, pairs with neither set in it may be omitted.
        """
        return self.expand(self.similar_groups(threshold, focus), focus)

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Return ``measure`` results for all the distinct ``pairs``; unknown ids are empty sets."""
        pair_sizes = self.describe(pairs.select(PAIR_COLUMNS), "size", how="left")
        pair_sizes = materialize(pair_sizes.fillna({"size_a": 0, "size_b": 0}))
        is_self_pair = col("set_a") == col("set_b")
        overlaps = self.measure(pair_sizes.where(~is_self_pair)).select(
            *PAIR_COLUMNS, "n_intersection"
        )
        n_intersection = coalesce(
            when(is_self_pair, col("size_a")), "n_intersection", lit(0)
        )
        n_union = col("size_a") + col("size_b") - n_intersection
        return pair_sizes.join(overlaps, PAIR_COLUMNS, "left").select(
            *PAIR_COLUMNS,
            n_intersection.alias("n_intersection"),
            n_union.alias("n_union"),
            try_divide(n_intersection, n_union).alias("jaccard"),
        )


def _self_join_on_member(entries: DataFrame, side_a_filter: Column) -> DataFrame:
    """Self-join materialized ``entries`` on ``member``, keeping pairs that pass ``side_a_filter``.

    Output columns are suffixed ``_a`` and ``_b``. Members flagged ``is_busy`` use a grid join.
    Other members' entries are shuffled once and paired within their posting list.
    """
    hot_entries, regular_entries = (
        entries.where(condition).drop("is_busy")
        for condition in ("is_busy", "NOT is_busy")
    )
    hot_a, hot_b = (add_side_suffix(hot_entries, side, "member") for side in "ab")
    postings = (
        repartition_for_fanout(regular_entries, "member")
        .groupBy("member")
        .agg(
            collect_list(struct(*regular_entries.drop("member").columns)).alias(
                "entries"
            )
        )
    )
    for side_df in (hot_a, hot_b):
        postings = postings.select(
            "*", inline("entries").alias(*side_df.drop("member").columns)
        )
    hot_pairs = grid_join(hot_b, hot_a.where(side_a_filter), "member")
    return (
        postings.where(side_a_filter)
        .drop("member", "entries")
        .unionByName(hot_pairs.drop("member"))
    )


def filter_similar(pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Return the pairs whose ``jaccard`` is at least ``threshold``."""
    return pairs.where(col("jaccard") >= threshold)
