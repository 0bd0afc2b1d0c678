"""User-user Pearson correlation graph.

Each edge weight is computed over co-rated movies, centred on each user's mean for those movies.
It is exactly 0 when variance or covariance is zero, so at least two shared movies are required.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from cotaste.functions.numeric import COMPARISON_DECIMALS, round_score
from cotaste.kernels import similarity
from cotaste.kernels.overlaps import ASCENDING
from cotaste.operators.ordering import top_per_group
from cotaste.operators.overlap import to_matrix_entries, reduce_overlaps
from cotaste.operators.skew import HotKeys, salted_join, grid_join, join_lookup_tables
from cotaste.workspace import materialize, get_materialized_count

MIN_SHARED = 2
EDGE = ["user_a", "user_b"]

_EDGE_FIELDS = {
    "left_id": "user_a bigint",
    "right_id": "user_b bigint",
    "n_shared": "n_shared bigint",
    "weight": "weight double",
    "left_mean": "mean_a double",
    "right_mean": "mean_b double",
}


def user_correlations(ratings: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Compute correlations for user pairs with at least ``min_shared`` co-rated movies.

    Returns ``user_a, user_b, n_shared, weight, mean_a, mean_b``, with ``user_a < user_b``.
    """
    entries_df = to_matrix_entries(
        materialize(ratings), "user_id", "movie_id", "rating"
    )
    reducer = partial(similarity.edges, min_shared=min_shared)
    return reduce_overlaps(
        entries_df, entries_df, reducer, _EDGE_FIELDS, min_shared, pairing=ASCENDING
    )


def top_neighbors(ratings: DataFrame, k: int = 20, min_shared: int = 5) -> DataFrame:
    """Find each user's top ``k`` positively correlated neighbors, breaking ties by lower id.

    Returns ``user_id, place, neighbor_id, n_shared, weight`` and ``neighbor_mean``, the
    neighbor's mean over the shared movies. Each pair is correlated in both directions, so a
    task sees many of a user's candidates at once and emits only ``k``.
    """
    entries_df = to_matrix_entries(
        materialize(ratings), "user_id", "movie_id", "rating"
    )
    top_k_options = {"k": k, "decimals": COMPARISON_DECIMALS}
    candidates_df = reduce_overlaps(
        entries_df,
        entries_df,
        partial(similarity.best_edges, min_shared=min_shared, **top_k_options),
        {
            "left_id": "user_id bigint",
            "right_id": "neighbor_id bigint",
            "n_shared": "n_shared bigint",
            "weight": "weight double",
            "right_mean": "neighbor_mean double",
        },
        min_keys=min_shared,
        condense=partial(similarity.best_rows, merit="weight", **top_k_options),
    )
    top_k_df = top_per_group(
        candidates_df,
        ["user_id"],
        [round_score(col("weight")).desc(), "neighbor_id"],
        k,
    )
    return top_k_df.select(
        "user_id", "place", "neighbor_id", "n_shared", "weight", "neighbor_mean"
    )


def co_ratings(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``user_a, user_b, movie_id, rating_a, rating_b`` for each pair's co-rated movies.

    The shorter rating history of each pair is looked up in the longer one, so a heavy user's
    ratings are not replicated for every pair they belong to.
    """

    def select_ratings(side: str) -> DataFrame:
        return ratings_df.select(
            col("user_id").alias(f"user_{side}"),
            "movie_id",
            col("rating").alias(f"rating_{side}"),
        )

    ratings_df = materialize(ratings)
    key_hash = xxhash64("user_b", "movie_id")
    counts_df = materialize(ratings_df.groupBy("user_id").count())
    with_counts_df = join_lookup_tables(
        pairs.select(EDGE), {user: counts_df.toDF(user, f"n_{user}") for user in EDGE}
    )
    flagged_df = with_counts_df.select(
        *EDGE, (col("n_user_a") > col("n_user_b")).alias("turned")
    )
    shorter_first_df = materialize(_swap_pair_columns(flagged_df, "user"))
    ratings_a_df = materialize(
        grid_join(select_ratings("a"), shorter_first_df, "user_a")
    )
    hot_keys = HotKeys.find(
        ratings_a_df.withColumn("cell", key_hash),
        "cell",
        get_materialized_count(ratings_a_df),
    )
    join_inputs = (
        df.withColumn("cell", key_hash) for df in (ratings_a_df, select_ratings("b"))
    )
    co_rated_df = hot_keys.join(*join_inputs, "cell", also_on=["user_b", "movie_id"])
    return _swap_pair_columns(co_rated_df, "user", "rating").select(
        *EDGE, "movie_id", "rating_a", "rating_b"
    )


def _swap_pair_columns(pairs: DataFrame, *prefixes: str) -> DataFrame:
    """Swap each ``<prefix>_a`` and ``<prefix>_b`` in rows where ``turned`` is true."""
    return pairs.withColumns(
        {
            f"{prefix}_{a}": when(col("turned"), col(f"{prefix}_{b}")).otherwise(
                col(f"{prefix}_{a}")
            )
            for prefix in prefixes
            for a, b in ("ab", "ba")
        }
    )


def changed_correlations(snapshots: DataFrame) -> DataFrame:
    """Recompute the edges whose shared ratings differ between two rating snapshots.

    ``snapshots`` has ``user_id, movie_id, before, after``, with null for a missing rating. Only
    users with changes drive the join, so the number of matches scales with the size of the change.

    Returns ``n_before`` and ``weight_before`` along with the columns of ``user_correlations``,
    which describe the ``after`` snapshot.
    """
    snapshots = materialize(snapshots)
    is_changed = ~col("before").eqNullSafe(col("after"))
    changed_users_df = (
        snapshots.where(is_changed)
        .select("user_id")
        .distinct()
        .withColumn("changed", lit(1.0))
    )
    flagged_df = materialize(
        salted_join(snapshots, changed_users_df, "user_id", "left")
    )
    edges_df = reduce_overlaps(
        to_matrix_entries(
            flagged_df.where("changed > 0"), "user_id", "movie_id", "before", "after"
        ),
        to_matrix_entries(
            flagged_df, "user_id", "movie_id", "before", "after", "changed"
        ),
        partial(similarity.changed_edges, min_shared=MIN_SHARED),
        {
            **_EDGE_FIELDS,
            "n_before": "n_before bigint",
            "weight_before": "weight_before double",
        },
        min_keys=MIN_SHARED,
    )
    is_ordered = col("user_a") < col("user_b")
    return edges_df.withColumns(
        {
            f"{prefix}_{a}": when(is_ordered, col(f"{prefix}_{a}")).otherwise(
                col(f"{prefix}_{b}")
            )
            for prefix in ("user", "mean")
            for a, b in ("ab", "ba")
        }
    )
