"""Exact deduplication by a tree-merge of sorted digest runs, in built-in functions only.

Texts are equal if they are identical without their ASCII white space, so null, empty and blank
texts are all equal. Of equal texts the longest stays, and of those the one with the smallest id.

Documents are dealt to lanes, and the digests are cut into ranges of a few thousand documents.
Each lane holds one sorted run per range. The lanes then exchange runs along a binomial tree,
merging them and keeping one entry per text at every level. So a text with a billion copies has at
most one entry per lane, and no run outgrows its range. Two entries are merged only after their
SHA-256 digests are verified by two independent witnesses: the length and a second hash.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    flatten,
    floor,
    get,
    inline_outer,
    length,
    lit,
    octet_length,
    pmod,
    replace,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from cotaste.llm.corpus import (
    deduplicate_by_doc_id,
    write_scratch_table,
    select_texts,
    without,
)
from cotaste.operators.skew import HotKeys
from cotaste.workspace import get_materialized_count

WHITESPACE = " \t\n\x0b\x0c\r"

_DEDUP_KEY = ["digest", "n_bytes", "witness"]


def find_exact_duplicates(
    documents: DataFrame, n_lanes: int = 8, fan_in: int = 2, run_length: int = 2048
) -> DataFrame:
    """For each document: ``keep_id, group_size, kept`` and the ``digest`` of its bare text.

    Args:
        n_lanes: The leaves of the merge tree.
        fan_in: How many runs meet in one merge.
        run_length: The documents per digest range. None of the three changes the result.
    """
    if n_lanes < 1 or fan_in < 2 or run_length < 1:
        raise ValueError(
            "A merge tree needs a lane, a fan-in of two and a positive run length"
        )
    digests = write_scratch_table(_compute_digests(deduplicate_by_doc_id(documents)))
    runs = _build_leaf_runs(
        digests, n_lanes, math.ceil(get_materialized_count(digests) / run_length)
    )
    while n_lanes > 1:
        runs = _merge_round(runs, fan_in)
        n_lanes = math.ceil(n_lanes / fan_in)
    # For an inner generator the optimizer adds a filter, in which the last merge is quadratic.
    entries = runs.select(inline_outer("run")).where("group_size > 1")
    groups = write_scratch_table(
        entries.select("text.*", col("best.doc_id").alias("keep_id"), "group_size")
    )
    large = HotKeys.from_counts(groups, "witness", "group_size")
    keep_id = coalesce("keep_id", "doc_id")
    return large.join(
        digests, groups, "witness", "left", also_on=["digest", "n_bytes"]
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that ``exact_copies`` keeps."""
    return without(
        deduplicate_by_doc_id(documents),
        find_exact_duplicates(documents).where("NOT kept"),
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    bare = reduce(
        lambda text, space: replace(text, lit(space)), WHITESPACE, col("text")
    )
    stripped = select_texts(documents).select(
        "doc_id", length("text").alias("n_chars"), bare.cast("binary").alias("bare")
    )
    return stripped.select(
        "doc_id",
        "n_chars",
        unhex(sha2("bare", 256)).alias("digest"),
        octet_length("bare").alias("n_bytes"),
        xxhash64("bare").alias("witness"),
    )


def _build_leaf_runs(digests: DataFrame, n_lanes: int, n_ranges: int) -> DataFrame:
    """``digest_range, lane, run``; a run holds sorted entries of ``text, best, group_size``."""
    lane = pmod(xxhash64("doc_id"), lit(n_lanes)).alias("lane")
    best = F.min(struct((-col("n_chars")).alias("shortness"), "doc_id")).alias("best")
    entries = digests.groupBy(lane, *_DEDUP_KEY).agg(
        best, count("*").alias("group_size")
    )
    leading = conv(F.hex(substring("digest", 1, 6)), 16, 10).cast("bigint")
    digest_range = floor(leading / 2.0**48 * n_ranges).alias("digest_range")
    entry = struct(struct(*_DEDUP_KEY).alias("text"), "best", "group_size")
    run = sort_array(collect_list(entry)).alias("run")
    return entries.groupBy(digest_range, "lane").agg(run)


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge the runs of each ``fan_in`` neighboring lanes, keeping the best entry of each text."""
    merged, heads = col("merged"), col("heads")

    def starts_a_text(place: Column) -> Column:
        return ~merged[place]["text"].eqNullSafe(get(merged, place - 1)["text"])

    def survivor(head: Column, number: Column) -> Column:
        n_equal = coalesce(get(heads, number + 1), F.size(merged)) - head
        sizes = F.slice(merged, head + 1, n_equal)["group_size"]
        total = aggregate(
            sizes, lit(0).cast("bigint"), lambda so_far, size: so_far + size
        )
        return merged[head].withField("group_size", total)

    met = runs.groupBy("digest_range", floor(col("lane") / fan_in).alias("lane"))
    return (
        met.agg(sort_array(flatten(collect_list("run"))).alias("merged"))
        .withColumn(
            "heads", F.filter(sequence(lit(0), F.size(merged) - 1), starts_a_text)
        )
        .select("digest_range", "lane", transform(heads, survivor).alias("run"))
    )
