"""Matrix factorization model and the alternating least squares (ALS) update for one side.

A model is a DataFrame of ``side`` (``"user"`` or ``"movie"``), ``id``, ``n_ratings`` and
``factors``. It predicts a rating as the dot product of the user's and the movie's factors.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from cotaste.functions.numeric import dot
from cotaste.kernels.vectors import solve_symmetric
from cotaste.operators.bundling import repartition_bundled
from cotaste.operators.matrix import global_mean
from cotaste.operators.skew import (
    SLICE,
    HotKeys,
    salted_join,
    get_hot_key_threshold,
    join_lookup_tables,
)
from cotaste.workspace import materialize, get_materialized_count

SIDES = ("user", "movie")
OTHER_SIDE = {"user": "movie", "movie": "user"}
MODEL_KEY = ["side", "id"]
MODEL_COLUMNS = [*MODEL_KEY, "n_ratings", "factors"]
MODEL_SCHEMA = "side string, id bigint, n_ratings bigint, factors array<double>"

# Target number of ratings per aggregation task, as a multiple of the hot key threshold.
_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class AlsSettings:
    """Settings for alternating least squares.

    The objective is the squared error plus, for each vector, ``regularization`` times its squared
    L2 norm times its rating count. Setting ``confidence`` enables implicit feedback: a row with
    value ``r`` is a preference of 1 with weight ``1 + confidence * r``, and every other pair is a
    preference of 0 with weight 1.
    """

    rank: int = 5
    iterations: int = 20
    regularization: float = 0.01
    confidence: float | None = None
    seed: int = 42

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError("Rank, iterations and regularization must be positive")


DEFAULT_SETTINGS = AlsSettings()


def vectors(model: DataFrame, side: str) -> DataFrame:
    """Return the factor vectors for one side of the model as ``<side>_id, <side>_factors``."""
    return model.where(col("side") == side).select(
        col("id").alias(f"{side}_id"), col("factors").alias(f"{side}_factors")
    )


def attach_vectors(pairs: DataFrame, model: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``user_factors`` and ``movie_factors`` to each pair."""
    return join_lookup_tables(
        pairs, {f"{side}_id": vectors(model, side) for side in SIDES}, how
    )


def model_score() -> Column:
    """Return the dot product of the user and movie factors added by ``attach_vectors``."""
    return dot(col("user_factors"), col("movie_factors"))


def predict(model: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the unclamped ``prediction`` to each pair whose user and movie are in the model."""
    return attach_vectors(pairs, model).select(
        *pairs.columns, model_score().alias("prediction")
    )


def predict_with_fallback(
    model: DataFrame, train: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add ``source``, ``fallback`` and ``prediction`` to every pair.

    ``fallback`` is the first available of the user, movie and global training means. It is used
    as the prediction when the user or the movie is missing from the model.
    """

    def build_lookup(side: str) -> DataFrame:
        means = train.groupBy(f"{side}_id").agg(avg("rating").alias(f"{side}_mean"))
        return means.join(vectors(model, side), f"{side}_id", "full")

    joined = join_lookup_tables(
        pairs, {f"{side}_id": build_lookup(side) for side in SIDES}, "left"
    )
    joined = joined.withColumn("model", model_score())
    sources = [
        when(isnotnull(name), name) for name in ("model", "user_mean", "movie_mean")
    ]
    fallback = coalesce("user_mean", "movie_mean", lit(global_mean(train)))
    return joined.select(
        *pairs.columns,
        coalesce(*sources, lit("global_mean")).alias("source"),
        fallback.alias("fallback"),
        coalesce("model", fallback).alias("prediction"),
    )


def initial_vector(id_col: str, settings: AlsSettings) -> Column:
    """Build deterministic initial factors: 1 for the first, which fits the mean, then small noise."""
    scale = 5 * 2.0**63
    noise = [
        f"xxhash64({settings.seed}, {k}, {id_col}) / {scale}D"
        for k in range(settings.rank)
    ]
    return expr(f"array({', '.join(['1D', *noise[1:]])})")


def background(side_factors: DataFrame, settings: AlsSettings) -> tuple[float, ...]:
    """Return the upper triangle of the Gram matrix term in the other side's normal equations.

    This term accounts for unrated pairs, so it is zero unless the feedback is implicit.
    """
    upper_indices = list(combinations_with_replacement(range(settings.rank), 2))
    if settings.confidence is None:
        return (0.0,) * len(upper_indices)
    sum_exprs = (
        f"coalesce(sum(factors[{i}] * factors[{j}]), 0)" for i, j in upper_indices
    )
    return tuple(side_factors.selectExpr(*sum_exprs).first())


def _normal_equations(
    joined: DataFrame, side: str, fixed_model: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Build normal equations per ``id``: ``n_ratings``, ``matrix`` (upper triangle), ``targets``."""
    other_side = OTHER_SIDE[side]
    vector = coalesce(
        f"{other_side}_factors", initial_vector(f"{other_side}_id", settings)
    )
    observations = joined.select(
        col(f"{side}_id").alias("id"), "rating", vector.alias("v")
    )

    upper_indices = list(combinations_with_replacement(range(settings.rank), 2))
    weight, target = "1", "rating"
    if settings.confidence is not None:
        weight = f"{settings.confidence}D * rating"
        target = f"(1 + {weight})"
    gram_matrix = background(fixed_model.where(col("side") == other_side), settings)
    ridge = f" + {settings.regularization}D * count(*)"
    matrix = [
        f"{gram_entry}D + sum({weight} * v[{i}] * v[{j}]){ridge if i == j else ''}"
        for (i, j), gram_entry in zip(upper_indices, gram_matrix)
    ]
    targets = [f"sum({target} * v[{i}])" for i in range(settings.rank)]
    return observations.groupBy("id").agg(
        count("*").alias("n_ratings"),
        expr(f"array({', '.join(matrix)}) AS matrix"),
        expr(f"array({', '.join(targets)}) AS targets"),
    )


def _solve(
    joined: DataFrame, side: str, fixed_model: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Return model rows and their equations, given ratings joined to the other side's factors."""
    solve_udf = arrow_udf(solve_symmetric, ArrayType(DoubleType()))
    return _normal_equations(joined, side, fixed_model, settings).withColumns(
        {"side": lit(side), "factors": solve_udf("matrix", "targets")}
    )


def solve_side(
    ratings: DataFrame,
    side: str,
    fixed_model: DataFrame,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Solve for the factors of each id of ``side`` in ``ratings``, given ``fixed_model``.

    Each id's normal equations are sums over its ratings, and every task holding one of those
    ratings shuffles a full set of partial sums. Large inputs are therefore repartitioned by id
    first, which shuffles the much smaller factor vectors instead; hot keys are salted to limit
    skew. Ids on the other side that are missing from ``fixed_model`` use their ``initial_vector``.
    """
    spark = ratings.sparkSession
    ratings = materialize(ratings)
    other_side = OTHER_SIDE[side]
    key, other_key = f"{side}_id", f"{other_side}_id"
    joined = salted_join(ratings, vectors(fixed_model, other_side), other_key, "left")
    n_slices = get_materialized_count(ratings) / get_hot_key_threshold(spark)
    if n_slices > 1:
        n_tasks = max(
            math.ceil(n_slices / _SLICES_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        projected = joined.select(key, other_key, "rating", f"{other_side}_factors")
        salted = HotKeys.find(ratings, key).sliced(projected, key, other_key)
        joined = repartition_bundled(salted, n_tasks, key, SLICE, by=other_key)
    return _solve(joined, side, fixed_model, settings).select(MODEL_COLUMNS)
