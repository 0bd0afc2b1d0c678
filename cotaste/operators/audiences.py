"""Jaccard similarity of movies by audience: the users who rated them, regardless of the rating."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    stack,
    struct,
)

from cotaste.functions.numeric import round_score
from cotaste.kernels import similarity
from cotaste.operators.components import connected_components
from cotaste.operators.matrix import with_mean
from cotaste.operators.neighborhood import with_query_rows
from cotaste.operators.ordering import top_per_group
from cotaste.operators.overlap import to_matrix_entries, reduce_overlaps
from cotaste.operators.ratings import RATING_KEY
from cotaste.operators.sets import (
    DEFAULT_THRESHOLD,
    PAIR_COLUMNS,
    SetFamily,
    to_memberships,
)
from cotaste.operators.skew import HotKeys, salted_join
from cotaste.workspace import mark_materialized, materialize

MOVIE_PAIR = ["movie_a", "movie_b"]


def audience_members(interactions: DataFrame) -> DataFrame:
    """Represent movies as sets of users, in the input format of ``SetFamily``."""
    return to_memberships(interactions, "movie_id", "user_id")


def as_movie_pairs(pairs: DataFrame) -> DataFrame:
    """Rename ``set_a, set_b`` to ``movie_a, movie_b``."""
    return pairs.withColumnsRenamed(dict(zip(PAIR_COLUMNS, MOVIE_PAIR)))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return materialized ``set_id, other_id, jaccard`` rows for both directions of each pair."""
    both_directions = stack(lit(2), "set_a", "set_b", "set_b", "set_a")
    return mark_materialized(
        materialize(pairs).select(
            both_directions.alias("set_id", "other_id"), "jaccard"
        )
    )


def _lowest_ids_per_group(family: SetFamily, k: int, output_col: str) -> DataFrame:
    """Return the ``k`` lowest movie ids (as ``output_col``) of each group (as ``other_id``)."""
    lowest_ids = top_per_group(
        family.sets.select("group_id", "set_id"), ["group_id"], ["set_id"], k
    )
    return lowest_ids.select(
        col("group_id").alias("other_id"), col("set_id").alias(output_col)
    )


def _expand_groups_to_movies(family: SetFamily, group_rows: DataFrame) -> DataFrame:
    """Replicate the rows of each ``group_id`` for every ``movie_id`` in the group."""
    movies = family.sets.select("group_id", col("set_id").alias("movie_id"))
    return HotKeys.find(family.sets, "group_id").join(movies, group_rows, "group_id")


def find_identical_groups(family: SetFamily) -> DataFrame:
    """Return ``movie_id, group_id, group_size, n_users`` for movies with identical audiences."""
    return family.sets.where("group_size > 1").select(
        col("set_id").alias("movie_id"),
        "group_id",
        "group_size",
        col("size").alias("n_users"),
    )


def top_neighbors(family: SetFamily, k: int = 10) -> DataFrame:
    """Return each movie's top ``k`` neighbors: ``movie_id, place, neighbor_id, n_shared, jaccard``.

    The result is exact, with ties broken by lower id. Among movies that overlap with a given movie
    only through some high-degree users, those with the smallest audiences are the most similar, so
    only those few are needed as candidates.
    """
    with_sizes = family.hot_sets.join(
        family.members, family.leaders.select("set_id", "size"), "set_id"
    )
    entries = materialize(to_matrix_entries(with_sizes, "set_id", "member", "size"))
    nearest = reduce_overlaps(
        entries,
        entries,
        partial(similarity.best_jaccard, k=k),
        {
            "left_id": "group_id bigint",
            "right_id": "other_id bigint",
            "n_shared": "n_shared bigint",
            "jaccard": "jaccard double",
        },
        min_keys=1,
        stand_ins=k + 1,
        condense=partial(similarity.best_rows, merit="jaccard", k=k),
    )
    duplicate_groups = family.leaders.where("group_size > 1")
    group_pairs = materialize(
        nearest.union(duplicate_groups.select("set_id", "set_id", "size", lit(1.0)))
    )
    order = [desc("jaccard"), "neighbor_id"]
    # Keep k + 1 candidates, since each movie is later excluded from its own neighbor list.
    candidates = salted_join(
        group_pairs, _lowest_ids_per_group(family, k + 1, "neighbor_id"), "other_id"
    )
    group_neighbors = top_per_group(candidates, ["group_id"], order, k + 1).drop(
        "place"
    )
    neighbors = _expand_groups_to_movies(family, group_neighbors).where(
        "movie_id != neighbor_id"
    )
    return top_per_group(neighbors, ["movie_id"], order, k).select(
        "movie_id", "place", "neighbor_id", "n_shared", "jaccard"
    )


def find_clusters(family: SetFamily, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Cluster movies by the connected components of their similarity graph.

    Returns ``movie_id, cluster_id, cluster_size, n_links``.
    """
    edges = materialize(family.similar_groups(threshold))
    components = connected_components(edges.select(PAIR_COLUMNS)).withColumnRenamed(
        "node", "set_id"
    )
    other_sizes = family.leaders.select(col("set_id").alias("other_id"), "group_size")
    external_degrees = (
        salted_join(_symmetrize_pairs(edges), other_sizes, "other_id")
        .groupBy("set_id")
        .agg(F.sum("group_size").alias("n_outside"))
    )
    groups = materialize(
        family.leaders.join(components, "set_id", "left")
        .join(external_degrees, "set_id", "left")
        .select(
            "group_id",
            "group_size",
            coalesce("component", "group_id").alias("cluster_id"),
            (col("group_size") - 1 + coalesce("n_outside", lit(0))).alias("n_links"),
        )
    )
    cluster_sizes = groups.groupBy("cluster_id").agg(
        F.sum("group_size").alias("cluster_size")
    )
    assignments = _expand_groups_to_movies(
        family, salted_join(groups, cluster_sizes, "cluster_id")
    )
    return assignments.select("movie_id", "cluster_id", "cluster_size", "n_links")


def recommend(
    family: SetFamily, k: int = 10, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Recommend each user's top ``k`` unseen movies, scored by similarity to their seen movies.

    Returns ``user_id, place, movie_id, score, because_of``, where ``because_of`` is the most
    similar seen movie. A user has seen either all or none of the movies in a group with identical
    audiences, so scores are computed per group.
    """
    edges = _symmetrize_pairs(family.similar_groups(threshold))
    edges = salted_join(edges, family.leaders.select("set_id", "group_size"), "set_id")
    candidates = family.hot_sets.join(family.members, edges, "set_id")
    scored = candidates.groupBy("member", "other_id").agg(
        F.sum(col("jaccard") * col("group_size")).alias("score"),
        F.min(struct(-col("jaccard"), "set_id"))["set_id"].alias("because_of"),
    )
    seen = family.members.withColumnRenamed("set_id", "other_id")
    unseen = scored.join(seen, ["member", "other_id"], "left_anti")
    score_desc = round_score(col("score")).desc()
    top_groups = materialize(
        top_per_group(unseen, ["member"], [score_desc, "other_id"], k).drop("place")
    )
    movies = salted_join(
        top_groups, _lowest_ids_per_group(family, k, "movie_id"), "other_id"
    )
    return top_per_group(movies, ["member"], [score_desc, "movie_id"], k).select(
        col("member").alias("user_id"), "place", "movie_id", "score", "because_of"
    )


def predict(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``n_neighbors`` and ``prediction`` to each pair whose user occurs in ``train``.

    The prediction is the mean of the user's ratings, weighted by each rated movie's Jaccard
    similarity to the target movie. It falls back to the unweighted mean if no audience overlaps.
    ``pairs`` must be distinct and absent from ``train``.
    """
    train = materialize(train)
    pairs = materialize(pairs)
    audience_sizes = materialize(
        train.groupBy("movie_id").agg(count("*").alias("size"))
    )
    with_sizes = materialize(salted_join(train, audience_sizes, "movie_id"))
    left = with_query_rows(with_sizes, pairs, "movie_id")
    neighbor_ratings = reduce_overlaps(
        to_matrix_entries(left, "movie_id", "user_id", "size", "asked"),
        to_matrix_entries(with_sizes, "movie_id", "user_id", "size", "rating"),
        similarity.jaccard_votes,
        {
            "key": "user_id bigint",
            "left_id": "movie_id bigint",
            "jaccard": "jaccard double",
            "rating": "rating double",
        },
        min_keys=2,
        marks=["asked"],
    )
    weighted_mean = F.sum(col("jaccard") * col("rating")) / F.sum("jaccard")
    # Clamp because floating-point error can push the mean of equal ratings outside their range.
    clamped_mean = least(greatest(weighted_mean, F.min("rating")), F.max("rating"))
    scores = neighbor_ratings.groupBy(RATING_KEY).agg(
        count("*").alias("n_votes"), clamped_mean.alias("weighted_mean")
    )
    return (
        with_mean(pairs, train, "user_id")
        .join(scores, RATING_KEY, "left")
        .select(
            *pairs.columns,
            coalesce("n_votes", lit(0)).alias("n_neighbors"),
            coalesce("weighted_mean", "mean_rating").alias("prediction"),
        )
    )
