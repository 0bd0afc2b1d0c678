"""MinHash signatures and banded locality-sensitive hashing.

Two sets with Jaccard similarity ``s`` share a MinHash value with probability ``s``. Sets whose
signatures match in at least one band are candidate pairs, and only those pairs are compared.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    getbit,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cotaste.functions import minhash
from cotaste.functions.minhash import DEFAULT_BANDING, DEFAULT_SEED, Banding
from cotaste.functions.numeric import pair_count, total
from cotaste.operators.sets import (
    DEFAULT_THRESHOLD,
    PAIR_COLUMNS,
    SetFamily,
    validate_threshold,
    digest_columns,
    filter_similar,
    add_side_suffix,
    passes_size_filter,
)
from cotaste.operators.skew import HotKeys, repartition_for_fanout
from cotaste.workspace import materialize

BUCKET_KEY = ["band", "band_key"]

# Buckets with more sets than this are treated as hot and skip the direct self-join.
HOT_BUCKET_THRESHOLD = 256

# Maximum number of pairs that one task generates from a single bucket.
_PAIRS_PER_SLICE = 1_000_000


def hash_elements(
    elements: DataFrame, column: str, n_hashes: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``hash_index, hash_value`` per hash function and distinct non-null ``column`` value."""
    distinct = elements.select(column).where(col(column).isNotNull()).distinct()
    hashed = distinct.withColumn("code", minhash.element_hash(col(column)))
    hash_values = array(*minhash.hash_values(col("code"), n_hashes, seed))
    return hashed.select(
        column, posexplode(hash_values).alias("hash_index", "hash_value")
    )


def signatures(
    members: DataFrame, n_hashes: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the ``signature``, size and digest per ``set_id``. ``members`` may be streaming.

    Duplicate rows affect the size and digest, but not the signature.
    """
    hashed = members.withColumn("code", minhash.element_hash(col("member")))
    signature = minhash.signature_agg(col("code"), n_hashes, seed)
    return hashed.groupBy("set_id").agg(*digest_columns(), signature.alias("signature"))


def merge_signatures(partial_signatures: DataFrame, n_hashes: int) -> DataFrame:
    """Merge ``signatures`` computed on disjoint subsets into one row per set."""
    min_hashes = [F.min(col("signature")[k]) for k in range(n_hashes)]
    return partial_signatures.groupBy("set_id").agg(
        F.sum("size").alias("size"),
        bit_xor("digest_0").alias("digest_0"),
        bit_xor("digest_1").alias("digest_1"),
        array(*min_hashes).alias("signature"),
    )


def build_minhash_family(
    members: DataFrame, n_hashes: int = 10, seed: int = DEFAULT_SEED
) -> SetFamily:
    """Build a ``SetFamily`` whose ``sets`` include a MinHash ``signature`` column."""
    members = materialize(members)
    return SetFamily.from_summary(members, signatures(members, n_hashes, seed))


def bands(set_signatures: DataFrame, banding: Banding = DEFAULT_BANDING) -> DataFrame:
    """Explode each ``signature`` into one row per ``band``, with its ``band_key``."""
    band_keys = posexplode(banding.keys(col("signature"))).alias(*BUCKET_KEY)
    return set_signatures.select("*", band_keys).drop("signature")


def with_bucket_sizes(banded: DataFrame) -> DataFrame:
    """Add ``bucket_size``: the number of rows with the same band and key."""
    hashed = banded.withColumn("_bucket", xxhash64(*BUCKET_KEY))
    bucket_counts = materialize(
        hashed.groupBy("_bucket", *BUCKET_KEY).count().where("count > 1")
    )
    hot_keys = HotKeys.from_counts(bucket_counts, "_bucket", "count")
    return hot_keys.join(
        hashed, bucket_counts, "_bucket", "left", also_on=BUCKET_KEY
    ).select(*banded.columns, coalesce("count", lit(1)).alias("bucket_size"))


def _pairs_within_buckets(index: DataFrame) -> DataFrame:
    """Self-join each bucket to generate pairs with ``set_a < set_b``, salting large buckets."""
    size = col("bucket_size")
    n_slices = least(size, ceil(size / _PAIRS_PER_SLICE * size))
    collisions = index.where(size > 1)
    salted = collisions.withColumn("slice", pmod(xxhash64("set_id"), n_slices))
    replicated = collisions.withColumn("slice", explode(sequence(lit(0), n_slices - 1)))
    join_keys = [*BUCKET_KEY, "slice"]
    left = add_side_suffix(salted, "a", *join_keys)
    right = add_side_suffix(replicated, "b", *join_keys)
    return (
        repartition_for_fanout(left, *join_keys)
        .join(repartition_for_fanout(right, *join_keys), join_keys)
        .where("set_a < set_b")
    )


def find_candidates(
    set_signatures: DataFrame, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Return pairs (``set_a < set_b``) that match in any band, with the match count ``n_bands``."""
    index = with_bucket_sizes(
        bands(materialize(set_signatures.select("set_id", "signature")), banding)
    )
    return (
        _pairs_within_buckets(index)
        .groupBy(PAIR_COLUMNS)
        .agg(count("*").cast("int").alias("n_bands"))
    )


def similar_pairs(
    family: SetFamily,
    threshold: float = DEFAULT_THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
    focus: DataFrame | None = None,
    crowded_above: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return the LSH candidate pairs that meet ``threshold``, with exact similarity metrics.

    A very frequent member can supply the minimum hash of many signatures, creating a hot bucket of
    otherwise unrelated sets. Sets in buckets larger than ``crowded_above`` use exact prefix
    filtering instead of a self-join, which finds the same similar pairs.

    ``family`` must have signatures (see ``build_minhash_family``). See ``SetFamily.similar_pairs``
    for ``focus`` and the output columns.
    """
    validate_threshold(threshold)
    representatives = family.focus_on(focus).select(
        "set_id", "size", "in_focus", "signature"
    )
    index = materialize(
        with_bucket_sizes(bands(representatives, banding)).where("bucket_size > 1")
    )
    is_hot = col("bucket_size") > crowded_above
    bucket_pairs = _pairs_within_buckets(index.where(~is_hot))
    pairs = bucket_pairs.where(
        passes_size_filter(threshold) & (col("in_focus_a") | col("in_focus_b"))
    )
    pairs = pairs.select(*PAIR_COLUMNS, "size_a", "size_b")
    if not index.where(is_hot).isEmpty():
        hot_bucket_sets = (
            index.where(is_hot).select("set_id", "size", "in_focus").distinct()
        )
        prefix_pairs = family.prefix_candidates(hot_bucket_sets, threshold).select(
            least(*PAIR_COLUMNS).alias("set_a"), greatest(*PAIR_COLUMNS).alias("set_b")
        )
        prefix_pairs = family.describe(prefix_pairs, "size", "signature").where(
            _signatures_agree(banding)
        )
        pairs = pairs.unionByName(prefix_pairs.select(pairs.columns))
    return family.expand(
        filter_similar(family.measure(pairs.distinct()), threshold), focus
    )


def _signatures_agree(banding: Banding) -> Column:
    return banding.agree(col("signature_a"), col("signature_b"))


def _true_pairs(family: SetFamily, threshold: float) -> DataFrame:
    """Return grouped ground-truth pairs: ``jaccard``, both signatures and the count ``n_pairs``."""
    between_groups = family.describe(
        family.similar_groups(threshold), "group_size", "signature"
    ).select(
        "jaccard",
        "signature_a",
        "signature_b",
        (col("group_size_a") * col("group_size_b")).alias("n_pairs"),
    )
    within_groups = family.leaders.where("group_size > 1").select(
        lit(1.0), "signature", "signature", pair_count(col("group_size"))
    )
    return between_groups.union(within_groups)


def recall_by_similarity(
    family: SetFamily, banding: Banding = DEFAULT_BANDING, min_bin: int = 5
) -> DataFrame:
    """Compute observed and expected recall for each similarity bin (``tenth``) of width 0.1."""
    jaccard = col("jaccard")
    n_pairs = col("n_pairs")
    bins = range(min_bin, 11)
    similarity_bin = array_max(array(*(when(jaccard >= n / 10, n) for n in bins)))
    true_pairs = _true_pairs(family, min_bin / 10).select(
        similarity_bin.alias("tenth"),
        jaccard,
        n_pairs,
        _signatures_agree(banding).alias("is_found"),
    )
    all_bins = true_pairs.sparkSession.range(1).select(
        explode(lit(list(bins))).alias("tenth")
    )
    n_true = total(n_pairs)
    n_found = total(when(col("is_found"), n_pairs))
    n_expected = F.sum(n_pairs * banding.find_probability(jaccard))
    return (
        true_pairs.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("tenth")
        .agg(
            n_true.alias("n_true"),
            n_found.alias("n_found"),
            try_divide(n_found, n_true).alias("recall"),
            try_divide(n_expected, n_true).alias("expected_recall"),
        )
    )


def count_candidates(
    set_signatures: DataFrame,
    bandings: Sequence[Banding],
    crowded_above: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Count the pairs ``find_candidates`` would return per banding, as ``layout, n_candidates``.

    ``layout`` is the index in ``bandings``. Pairs that share a hot bucket are counted without
    being enumerated, using inclusion-exclusion over the subsets of each set's hot buckets.
    """

    def build_bucket_rows(layout: int, banding: Banding) -> DataFrame:
        return bands(distinct_signatures, banding).withColumns(
            {
                "layout": lit(layout),
                "band": col("band") * len(bandings) + layout,
            }
        )

    by_signature = set_signatures.groupBy("signature")
    distinct_signatures = materialize(
        by_signature.agg(F.min("set_id").alias("set_id"), count("*").alias("copies"))
    )
    banded = reduce(
        DataFrame.union, (build_bucket_rows(*layout) for layout in enumerate(bandings))
    )
    index = materialize(with_bucket_sizes(banded).where("bucket_size > 1"))
    is_hot = col("bucket_size") > crowded_above
    hot_buckets_by_set = (
        index.where(is_hot)
        .groupBy("layout", "set_id", "copies")
        .agg(sort_array(collect_list(struct(*BUCKET_KEY))).alias("crowds"))
    )

    small_buckets = index.where(~is_hot).join(
        hot_buckets_by_set, ["layout", "set_id", "copies"], "left"
    )
    shares_hot_bucket = coalesce(arrays_overlap("crowds_a", "crowds_b"), lit(False))
    small_bucket_counts = (
        _pairs_within_buckets(small_buckets)
        .where(~shares_hot_bucket)
        .select(
            "layout_a", (col("copies_a") * col("copies_b")).alias("n"), *PAIR_COLUMNS
        )
        .distinct()
        .drop(*PAIR_COLUMNS)
    )

    n_subsets = F.pow(2, array_size("crowds")).cast("bigint") - 1
    subset = F.filter("crowds", lambda _, i: getbit("mask", i) == 1)
    copies = col("copies")
    hot_bucket_counts = (
        hot_buckets_by_set.withColumn("mask", explode(sequence(lit(1), n_subsets)))
        .groupBy("layout", subset.alias("subset"))
        .agg((pair_count(F.sum(copies)) - F.sum(pair_count(copies))).alias("n"))
        .select("layout", col("n") * (array_size("subset") % 2 * 2 - 1))
    )

    all_layouts = explode(sequence(lit(0), lit(len(bandings) - 1))).alias("layout")
    same_signature_counts = distinct_signatures.agg(
        total(pair_count(copies)).alias("n")
    ).select(all_layouts, "n")
    partial_counts = same_signature_counts.union(small_bucket_counts).union(
        hot_bucket_counts
    )
    return partial_counts.groupBy("layout").agg(F.sum("n").alias("n_candidates"))


def compare_bandings(
    family: SetFamily, bandings: Sequence[Banding], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the candidate count, precision (``hit_rate``) and recall for each banding."""
    n_pairs = col("n_pairs")
    layout_aggs = [
        struct(
            lit(layout).alias("layout"),
            lit(banding.bands).alias("n_bands"),
            lit(banding.rows).alias("band_rows"),
            total(n_pairs).alias("n_true"),
            total(when(_signatures_agree(banding), n_pairs)).alias("n_found"),
        )
        for layout, banding in enumerate(bandings)
    ]
    match_counts = _true_pairs(family, threshold).agg(
        array(*layout_aggs).alias("layouts")
    )
    candidate_counts = count_candidates(family.sets, bandings)
    return (
        match_counts.select(inline("layouts"))
        .join(candidate_counts, "layout")
        .select(
            "n_bands",
            "band_rows",
            "n_candidates",
            "n_true",
            "n_found",
            try_divide("n_found", "n_candidates").alias("hit_rate"),
            try_divide("n_found", "n_true").alias("recall"),
        )
    )
