"""Neighborhood-based collaborative filtering using Pearson correlation.

The prediction for user ``u`` and a movie is::

    mean(u) + sum(w(u, v) * deviation(v)) / sum(|w(u, v)|)

over the movie's other raters ``v``. ``mean(u)`` covers all of ``u``'s ratings, whereas
``deviation(v)`` is ``v``'s rating minus ``v``'s mean over the movies co-rated with ``u``. Negative
weights are included. Predictions are not clamped, and fall back to ``mean(u)`` if the total
absolute weight is zero.

In this module, ``train`` has one finite rating per user and movie, and ``pairs`` has distinct
user-movie pairs. Extra columns in ``pairs`` are passed through to the predictions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    posexplode,
    when,
    xxhash64,
)

from cotaste.functions.numeric import COMPARISON_DECIMALS, round_score
from cotaste.kernels import similarity
from cotaste.kernels.overlaps import ANY
from cotaste.operators.matrix import with_mean
from cotaste.operators.ordering import top_per_group
from cotaste.operators.overlap import to_matrix_entries, reduce_overlaps
from cotaste.operators.pearson import MIN_SHARED, top_neighbors
from cotaste.operators.ratings import RATING_KEY
from cotaste.operators.skew import HotKeys, salted_join
from cotaste.workspace import materialize

# Minimum fraction of a movie's raters to sample. A user correlates with few of a popular movie's
# raters, so a fixed-size sample would miss all of them as the number of raters grows.
MIN_DRAWN_SHARE = 0.05

_VOTE_FIELDS = {
    "left_id": "user_id bigint",
    "key": "movie_id bigint",
    "right_id": "neighbor_id bigint",
    "n_shared": "n_shared bigint",
    "weight": "weight double",
    "deviation": "deviation double",
}


def with_query_rows(train: DataFrame, pairs: DataFrame, owner: str) -> DataFrame:
    """Materialize the ratings of each ``owner`` in ``pairs``, plus an ``asked`` query row per pair."""
    owner_ratings = salted_join(
        train, pairs.select(owner).distinct(), owner, "left_semi"
    )
    query_rows = pairs.select(*RATING_KEY, lit(1.0).alias("asked"))
    return materialize(owner_ratings.unionByName(query_rows, allowMissingColumns=True))


def sample_voters(train: DataFrame, pairs: DataFrame, max_raters: int) -> DataFrame:
    """Sample raters for each movie in ``pairs`` and materialize all of their ratings.

    Movies with up to ``max_raters`` raters keep them all. Otherwise, the sample size is roughly
    the greater of ``max_raters`` and ``MIN_DRAWN_SHARE`` of the raters, with each rater weighted by
    how many other movies they rated. A user's hash is the same for every movie, so popular movies
    sample mostly the same users and the remaining users are dropped entirely. Sampled user-movie
    pairs are flagged as ``drawn``.
    """
    user_weights = train.groupBy("user_id").agg((count("*") - 1).alias("reach"))
    movie_ratings = salted_join(
        train, pairs.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    raters = materialize(
        HotKeys.find(train, "user_id").join(movie_ratings, user_weights, "user_id")
    )
    totals = raters.groupBy("movie_id").agg(
        count("*").alias("n"), F.sum("reach").alias("total")
    )
    uniform_hash = xxhash64("user_id") / 2.0**64 + 0.5
    sample_size = greatest(lit(max_raters), col("n") * MIN_DRAWN_SHARE)
    is_sampled = (col("n") <= max_raters) | (
        uniform_hash * col("total") < col("reach") * sample_size
    )
    sampled = salted_join(raters, totals, "movie_id").where(is_sampled)
    sampled = materialize(sampled.select(*RATING_KEY, lit(1.0).alias("drawn")))
    voter_ratings = salted_join(
        train, sampled.select("user_id").distinct(), "user_id", "left_semi"
    )
    return materialize(voter_ratings.join(sampled, RATING_KEY, "left"))


def neighbor_votes(
    train: DataFrame,
    pairs: DataFrame,
    held_out: bool = False,
    max_raters: int | None = None,
    strongest: int | None = None,
) -> DataFrame:
    """Compute one vote per pair from each rater of its movie who correlates with its user.

    Args:
        held_out: Assume that no pair is in ``train``. A voter must then share the pair's movie
            and two others with the user, which lets the search prune more candidates.
        max_raters: Use only the raters selected by ``sample_voters``. Defaults to all raters.
        strongest: Prune votes known to rank below this many others for the same pair. Adds a
            ``total_weight`` column that sums, per pair, to the absolute weight before pruning.

    Returns ``user_id, movie_id, neighbor_id, n_shared, weight, deviation``.
    """
    train = materialize(train)
    left = with_query_rows(train, pairs, "user_id")
    voter_ratings = train
    flag_cols = []
    reducer = similarity.votes
    if max_raters is not None:
        voter_ratings = sample_voters(train, pairs, max_raters)
        flag_cols = ["drawn"]
        reducer = similarity.drawn_votes
    fields, combiner = _VOTE_FIELDS, None
    if strongest is not None:
        top_k_kwargs = {"k": strongest, "decimals": COMPARISON_DECIMALS}
        reducer = partial(similarity.strongest_votes, voting=reducer, **top_k_kwargs)
        combiner = partial(similarity.drop_weak_votes, **top_k_kwargs)
        fields = {**fields, "total_weight": "total_weight double"}
    return reduce_overlaps(
        to_matrix_entries(left, "user_id", "movie_id", "rating", "asked"),
        to_matrix_entries(voter_ratings, "user_id", "movie_id", "rating", *flag_cols),
        reducer,
        fields,
        min_keys=MIN_SHARED + 1 if held_out else MIN_SHARED,
        marks=["asked", *flag_cols],
        condense=combiner,
    )


def _weighted_mean_deviation(counts: Column | None = None) -> Column:
    """Build the weighted mean deviation aggregate, optionally filtered by the ``counts`` predicate."""
    weight = col("weight") if counts is None else when(counts, col("weight"))
    return F.sum(weight * col("deviation")) / F.sum(F.abs(weight))


def _aggregate_votes(pairs: DataFrame, votes: DataFrame) -> DataFrame:
    """Aggregate votes per pair, replacing ``mean_rating`` with ``n_neighbors`` and ``prediction``."""
    vote_stats = votes.groupBy(RATING_KEY).agg(
        count("*").alias("n_votes"), _weighted_mean_deviation().alias("shift")
    )
    return pairs.join(vote_stats, RATING_KEY, "left").select(
        *(name for name in pairs.columns if name != "mean_rating"),
        coalesce("n_votes", lit(0)).alias("n_neighbors"),
        (col("mean_rating") + coalesce("shift", lit(0.0))).alias("prediction"),
    )


def predict(
    train: DataFrame,
    pairs: DataFrame,
    held_out: bool = False,
    max_raters: int | None = None,
) -> DataFrame:
    """Add ``n_neighbors`` and ``prediction`` to each pair whose user occurs in ``train``.

    See ``neighbor_votes`` for ``held_out`` and ``max_raters``.
    """
    train = materialize(train)
    pairs = materialize(pairs)
    votes = neighbor_votes(train, pairs, held_out, max_raters)
    return _aggregate_votes(with_mean(pairs, train, "user_id"), votes)


def predict_from_nearest(
    train: DataFrame, pairs: DataFrame, k: int = 20, held_out: bool = False
) -> DataFrame:
    """Predict as in ``predict``, using only the ``k`` raters with the highest positive weight.

    Ties are broken by most co-rated movies, then by lowest id.
    """
    train = materialize(train)
    pairs = materialize(pairs)
    votes = neighbor_votes(train, pairs, held_out).where(col("weight") > 0)
    order = [round_score(col("weight")).desc(), desc("n_shared"), "neighbor_id"]
    return _aggregate_votes(
        with_mean(pairs, train, "user_id"), top_per_group(votes, RATING_KEY, order, k)
    )


def predict_from_movies(
    train: DataFrame, pairs: DataFrame, held_out: bool = False
) -> DataFrame:
    """Compute item-based predictions by running ``predict`` with user and movie ids swapped."""

    def swap_ids(df: DataFrame) -> DataFrame:
        column_map = {"user_id": "movie_id", "movie_id": "user_id"}
        return df.select(
            *(col(column_map.get(name, name)).alias(name) for name in df.columns)
        )

    return swap_ids(predict(swap_ids(train), swap_ids(pairs), held_out))


def predict_by_min_shared(
    train: DataFrame,
    pairs: DataFrame,
    thresholds: Sequence[int],
    held_out: bool = False,
) -> DataFrame:
    """Predict once per ``min_shared`` threshold, ignoring raters with fewer co-rated movies.

    All thresholds are aggregated in a single pass over the votes.
    """
    train = materialize(train)
    pairs = materialize(pairs)
    deviations = (
        neighbor_votes(train, pairs, held_out)
        .groupBy(RATING_KEY)
        .agg(
            array(
                *(
                    _weighted_mean_deviation(col("n_shared") >= threshold)
                    for threshold in thresholds
                )
            ).alias("shifts")
        )
    )
    by_threshold = (
        with_mean(pairs, train, "user_id")
        .join(deviations, RATING_KEY, "left")
        .select("*", posexplode(lit(list(thresholds))).alias("level_no", "min_shared"))
    )
    deviation = get("shifts", col("level_no"))
    return by_threshold.select(
        *pairs.columns,
        "min_shared",
        deviation.isNull().alias("is_fallback"),
        (col("mean_rating") + coalesce(deviation, lit(0.0))).alias("prediction"),
    )


def predict_across_folds(ratings: DataFrame, n_folds: int) -> DataFrame:
    """Compute an out-of-fold prediction for each rating, using its zero-based ``fold`` column.

    All folds share one search for overlapping users. ``prediction`` is null where the user has
    no rating in another fold.
    """
    ratings = materialize(ratings)
    entries = to_matrix_entries(ratings, "user_id", "movie_id", "rating", "fold")
    reducer = partial(similarity.fold_votes, n_folds=n_folds)
    votes = reduce_overlaps(
        entries, entries, reducer, _VOTE_FIELDS, min_keys=MIN_SHARED + 1
    )
    out_of_fold_means = [
        avg(when(col("fold") != fold, col("rating"))) for fold in range(n_folds)
    ]
    user_means = ratings.groupBy("user_id").agg(
        array(*out_of_fold_means).alias("means")
    )
    mean = get("means", col("fold")).alias("mean_rating")
    return _aggregate_votes(
        salted_join(ratings, user_means, "user_id").select(*ratings.columns, mean),
        votes,
    )


def strongest_contributions(
    train: DataFrame, pairs: DataFrame, k: int = 5, held_out: bool = False
) -> DataFrame:
    """Return each pair's top ``k`` raters by absolute contribution, with its ``total_weight``."""
    contribution = (col("weight") * col("deviation")).alias("contribution")
    votes = neighbor_votes(train, pairs, held_out, strongest=k)
    votes = materialize(
        votes.select(*RATING_KEY, "neighbor_id", "weight", contribution, "total_weight")
    )
    totals = votes.groupBy(RATING_KEY).agg(F.sum("total_weight").alias("total_weight"))
    order = [round_score(F.abs("contribution")).desc(), "neighbor_id"]
    return (
        top_per_group(votes.drop("total_weight"), RATING_KEY, order, k)
        .join(totals, RATING_KEY)
        .select(
            *RATING_KEY,
            "place",
            "neighbor_id",
            "weight",
            "contribution",
            "total_weight",
        )
    )


def recommend(
    ratings: DataFrame, k: int = 10, n_neighbors: int = 20, min_shared: int = 5
) -> DataFrame:
    """Recommend the top ``k`` unrated movies for each user, scored from their ``top_neighbors``.

    Scoring is a second sparse matrix product, joining users to movies on the neighbor id. Each user
    is also added as their own zero-weight neighbor to flag the movies they have already rated.

    Returns ``user_id, place, movie_id, n_neighbors, score``.
    """
    ratings = materialize(ratings)
    neighbors = materialize(top_neighbors(ratings, n_neighbors, min_shared))
    offset = col("mean_rating") - col("neighbor_mean")
    neighbor_edges = with_mean(neighbors, ratings, "user_id").withColumn(
        "offset", offset
    )
    self_edges = neighbors.where("place = 1").select(
        "user_id", col("user_id").alias("neighbor_id"), lit(0.0).alias("weight")
    )
    left = neighbor_edges.unionByName(self_edges, allowMissingColumns=True)
    scored = reduce_overlaps(
        materialize(
            to_matrix_entries(left, "user_id", "neighbor_id", "weight", "offset")
        ),
        to_matrix_entries(ratings, "movie_id", "user_id", "rating"),
        partial(similarity.best_unrated, k=k, decimals=COMPARISON_DECIMALS),
        {
            "left_id": "user_id bigint",
            "right_id": "movie_id bigint",
            "n_votes": "n_neighbors bigint",
            "score": "score double",
        },
        pairing=ANY,
        condense=partial(
            similarity.best_rows, merit="score", k=k, decimals=COMPARISON_DECIMALS
        ),
    )
    top_k = top_per_group(
        scored, ["user_id"], [round_score(col("score")).desc(), "movie_id"], k
    )
    return top_k.select("user_id", "place", "movie_id", "n_neighbors", "score")
