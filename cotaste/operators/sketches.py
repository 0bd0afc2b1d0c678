"""Sketches for estimating audience size and overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    collect_list,
    count,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from cotaste.operators.ordering import top_per_group
from cotaste.operators.ratings import has_ids
from cotaste.operators.sets import PAIR_COLUMNS, add_side_suffix
from cotaste.operators.skew import HotKeys
from cotaste.workspace import materialize

# The standard error of a Jaccard estimate is at most 0.5 / sqrt(256), about 0.03.
DEFAULT_SKETCH_SIZE = 256


def build_bottom_k_sketches(
    members: DataFrame, k: int = DEFAULT_SKETCH_SIZE
) -> DataFrame:
    """Return ``set_id, sketch``: the sorted ``k`` lowest hashes of each set's distinct members."""
    hashed = members.select("set_id", xxhash64("member").alias("hash"))
    return (
        top_per_group(hashed, ["set_id"], ["hash"], k)
        .groupBy("set_id")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
    )


def estimate_jaccard(
    pairs: DataFrame, sketches: DataFrame, k: int = DEFAULT_SKETCH_SIZE
) -> DataFrame:
    """Return ``set_a, set_b, estimate`` for pairs where both sets have a bottom-k sketch.

    The ``k`` smallest hashes of two sketches are a uniform sample of the sets' union. The estimate
    is the fraction of that sample found in both. It is exact for a union of up to ``k`` members.
    """
    joined = pairs = materialize(pairs)
    for side in "ab":
        key = f"set_{side}"
        joined = HotKeys.find(pairs, key).join(
            joined, add_side_suffix(sketches, side), key
        )
    sample = F.slice(sort_array(array_union("sketch_a", "sketch_b")), 1, k)
    intersection = array_intersect("sample", array_intersect("sketch_a", "sketch_b"))
    estimate = array_size(intersection) / array_size("sample")
    return joined.withColumn("sample", sample).select(
        *PAIR_COLUMNS, estimate.alias("estimate")
    )


def estimate_audience_sizes(
    interactions: DataFrame, log2_entries: int = 13
) -> DataFrame:
    """Compute ``movie_id, n_rows, approx_users`` in one pass, shuffling a theta sketch per movie.

    Counts are exact up to ``2 ** log2_entries`` users. Above that, the relative standard error is
    about ``1 / sqrt(2 ** log2_entries)``.
    """
    movie_sketches = (
        interactions.where(has_ids())
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("user_id", log2_entries).alias("sketch"),
        )
    )
    # A self-union trims the sketch to its nominal size, making it independent of row order.
    estimate = theta_sketch_estimate(theta_union("sketch", "sketch", log2_entries))
    return movie_sketches.select("movie_id", "n_rows", estimate.alias("approx_users"))
