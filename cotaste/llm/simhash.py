"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component forms a group. The search finds every link. Fingerprints are deduplicated first, so exact
duplicates add no search cost.

The bits are split into more blocks than the maximum distance, so close fingerprints match on some
blocks and share a bucket. Many near duplicates can fill a bucket with slightly different
fingerprints, so an oversized bucket is split again in the same way, on the bits that vary in it.

Each bucket is partitioned into shards of bounded size, and each shard becomes a BK-tree whose
children are keyed by their Hamming distance to the parent. A tree is probed by its own shard and
broadcast to the other shards of its bucket; if the trees together exceed the broadcast limit, a
shuffle join is used instead. Tasks return a spanning forest of their matches, never all pairs.

A null or blank text has fingerprint zero and is linked like any other. A text shorter than a
shingle is treated as a single shingle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bit_get,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cotaste.llm.corpus import (
    deduplicate_by_doc_id,
    count_duplicate_keys,
    map_chunks,
    write_scratch_table,
    materialize_result,
    select_texts,
    without,
)
from cotaste.llm.kernels.arrays import slices_by_size
from cotaste.llm.kernels.hamming import (
    build_trees,
    build_split_masks,
    compute_fingerprints,
    find_spanning_edges,
)
from cotaste.operators.components import connected_components
from cotaste.operators.skew import HotKeys, repartition_for_fanout
from cotaste.workspace import get_materialized_count

_FINGERPRINTS_PER_SEARCH = 100_000


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting and matching settings. The last three don't affect results.

    Attributes:
        shingle_words: Number of consecutive words hashed together, after ASCII lowercasing.
        seed: XXH64 seed for hashing shingles.
        max_distance: Maximum Hamming distance between linked fingerprints.
        shard_size: Approximate maximum number of fingerprints per tree.
        crowded_shards: Number of shards above which a bucket is split again.
        max_broadcast_nodes: Maximum number of tree nodes (20 bytes each) to broadcast.
    """

    shingle_words: int = 3
    seed: int = 42
    max_distance: int = 3
    shard_size: int = 512
    crowded_shards: int = 32
    max_broadcast_nodes: int = 500_000

    def __post_init__(self):
        sizes = self.shingle_words, self.shard_size, self.crowded_shards
        if min(sizes) < 1 or not 0 <= self.max_distance < 32:
            raise ValueError(
                "Shingles and shards can't be empty, and the distance is 0 to 31"
            )


def find_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, its signed ``fingerprint`` and ``component_id``, its group's lowest id."""
    shingle_words = settings.shingle_words
    seed = settings.seed
    fingerprints = write_scratch_table(
        map_chunks(
            select_texts(deduplicate_by_doc_id(documents)),
            lambda chunk: {
                "fingerprint": compute_fingerprints(chunk["text"], shingle_words, seed)
            },
            "doc_id bigint, fingerprint bigint",
        )
    )
    nodes = write_scratch_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("n")
        )
    )
    components = materialize_result(
        documents.sparkSession,
        lambda: connected_components(find_near_duplicate_edges(nodes, settings)),
    )
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    hot_keys = HotKeys.from_counts(nodes, "fingerprint", "n")
    return hot_keys.join(fingerprints, labels, "fingerprint").select(
        *fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the lowest id in each group from ``find_near_duplicates``."""
    duplicates = find_near_duplicates(documents, settings).where(
        "doc_id != component_id"
    )
    return without(deduplicate_by_doc_id(documents), duplicates)


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges that connect all near-duplicate fingerprints.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint, node`` rows.
    """
    radius = settings.max_distance

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                batch["prints"].value_lengths().to_numpy(), _FINGERPRINTS_PER_SEARCH
            ):
                yield find_spanning_edges(batch[row_slice], radius)

    tree_probes = _join_trees_with_probes(
        write_scratch_table(_build_shard_trees(fingerprints, settings)), settings
    )
    return tree_probes.mapInArrow(search_trees, "high bigint, low bigint")


def bucket_masks(n_fingerprints: int, settings: SimHashSettings) -> list[int]:
    """Return bit masks such that any two close fingerprints match under at least one.

    Each mask omits ``max_distance`` blocks (Manku et al., 2007). More blocks give more masks but
    smaller buckets; the count is chosen so that a bucket of unrelated fingerprints fits one shard.
    """
    key_bits = math.log2(max(n_fingerprints / settings.shard_size, 1))
    n_key_blocks = max(math.ceil(settings.max_distance * key_bits / (64 - key_bits)), 1)
    n_blocks = n_key_blocks + settings.max_distance
    bounds = [1 << (64 * block // n_blocks) for block in range(n_blocks + 1)]
    return [
        sum(key_blocks)
        for key_blocks in combinations(
            [b - a for a, b in pairwise(bounds)], n_key_blocks
        )
    ]


def _assign_buckets(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return ``bucket, fingerprint, node, group_size``; every close pair shares a bucket."""
    masks = bucket_masks(get_materialized_count(fingerprints), settings)
    signed_masks = [lit(mask - (mask >> 63 << 64)).cast("bigint") for mask in masks]
    pending = fingerprints.withColumns(
        {"bucket": lit(0), "masks": array(*signed_masks)}
    )
    finalized = []
    sub_bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    split_threshold = settings.crowded_shards * settings.shard_size
    while True:
        masked = pending.withColumn("mask", explode("masks"))
        bucketed = masked.select(sub_bucket.alias("bucket"), "fingerprint", "node")
        bucket_sizes = count_duplicate_keys(bucketed, "bucket")
        hot_buckets = HotKeys.from_counts(bucket_sizes, "bucket", "group_size")
        with_sizes = hot_buckets.join(bucketed, bucket_sizes, "bucket")
        if hot_buckets.most_rows <= split_threshold:
            return reduce(DataFrame.unionByName, finalized, with_sizes)
        with_sizes = write_scratch_table(with_sizes)
        splits = _plan_bucket_splits(
            with_sizes.where(col("group_size") > split_threshold), settings
        )
        finalized.append(hot_buckets.join(with_sizes, splits, "bucket", "left_anti"))
        pending = hot_buckets.join(with_sizes, splits, "bucket")


def _plan_bucket_splits(
    oversized_buckets: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``bucket, masks`` for oversized buckets where splitting reduces candidate pairs."""
    n_blocks = settings.max_distance + 1

    @arrow_udf("array<bigint>")
    def split_masks_udf(bit_frequencies: pa.Array) -> pa.Array:
        return build_split_masks(bit_frequencies, n_blocks)

    bit_frequencies = array(
        *(avg(bit_get("fingerprint", lit(bit))) for bit in range(64))
    )
    bucket_stats = oversized_buckets.groupBy("bucket").agg(
        bit_frequencies.alias("shares")
    )
    splits = write_scratch_table(
        bucket_stats.select("bucket", split_masks_udf("shares").alias("masks"))
    )
    return splits.where(size("masks") > 0)


def _build_shard_trees(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return ``bucket, shard, n_shards`` and the ``prints, ids, edges`` of each shard's BK-tree."""
    n_shards = ceil(col("group_size") / settings.shard_size)
    shard = pmod(xxhash64("fingerprint"), n_shards)
    shards = (
        _assign_buckets(fingerprints, settings)
        .groupBy("bucket", shard.alias("shard"), n_shards.alias("n_shards"))
        .agg(sort_array(collect_list(struct("node", "fingerprint"))).alias("members"))
    )
    return shards.withColumns(
        {
            "prints": col("members.fingerprint"),
            "ids": col("members.node"),
            "edges": arrow_udf(build_trees, "array<int>")("members.fingerprint"),
        }
    ).drop("members")


def _join_trees_with_probes(trees: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Join each tree with the probes from its own shard and each later shard in its bucket."""
    tree_cols = ["prints", "ids", "edges"]
    probe_cols = [col("prints").alias("probe_prints"), col("ids").alias("probe_ids")]
    same_shard = trees.select(*tree_cols, *probe_cols)
    remote_trees = trees.where("shard < n_shards - 1")
    n_nodes = remote_trees.agg(F.sum(size("ids"))).first()[0]
    if not n_nodes:
        return same_shard
    probes = trees.where("shard > 0").select(
        "bucket", col("shard").alias("host"), *probe_cols
    )
    probes = repartition_for_fanout(probes, "bucket", "host")
    if n_nodes <= settings.max_broadcast_nodes:
        cross_shard = probes.join(broadcast(remote_trees), "bucket").where(
            "shard < host"
        )
    else:
        later_shard = explode(sequence(col("shard") + 1, col("n_shards") - 1))
        cross_shard = probes.join(
            remote_trees.withColumn("host", later_shard).hint("merge"),
            ["bucket", "host"],
        )
    return same_shard.union(cross_shard.select(same_shard.columns))
