"""Tests for row numbering, salted joins, profiles and holdout splits."""

import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from cotaste.operators import holdout, matrix, ordering, skew
from cotaste.operators.ratings import RATING_KEY
from cotaste.operators.skew import SLICE, HotKeys, repeated_joins
from cotaste.plans import ingest, preparation
from cotaste.plans.inputs import load_ratings
from cotaste.sources import text
from cotaste.sources.outputs import Output, Table
from cotaste.workspace import materialize
from tests import brute_force
from tests.support import (
    PAIR_SCHEMA,
    RATING_SCHEMA,
    configured,
    make_df,
    keyed,
    get_physical_plan,
    tuples,
)


def test_rows_are_numbered_across_partitions(spark, tight_limits):
    values = random.Random(1).sample(range(-(10**15), 10**15), 500)
    numbered = ordering.number_rows(
        make_df(spark, zip(values), "value bigint"), ["value"], "n", 1
    )
    assert tuples(numbered) == [(value, n) for n, value in enumerate(sorted(values), 1)]


def test_hot_movie_profile_pages_are_consecutive(spark, tight_limits):
    ratings = brute_force.random_ratings(1, 90, 6, n_hubs=2)
    expected = {}
    for movie, raters in brute_force.profiles(
        (m, u, rating) for u, m, rating in ratings
    ).items():
        for page_no, start in enumerate(range(0, len(raters), 7)):
            expected[movie, page_no] = (
                len(raters),
                sorted(raters.items())[start : start + 7],
            )
    assert (
        keyed(
            matrix.movie_profiles(make_df(spark, ratings, RATING_SCHEMA), page_size=7),
            2,
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    skewed_df = make_df(
        spark, [(n, [1, 1, 2, n, None][n % 5]) for n in range(400)], PAIR_SCHEMA
    )
    lookup_df = make_df(
        spark,
        [(1, "a"), (1, "b"), (8, "c"), (None, "d")],
        "movie_id bigint, tag string",
    )
    hot_keys = HotKeys.find(skewed_df, "movie_id")
    assert hot_keys.most_rows == 160 and tuples(hot_keys.slices) == [(1, 7), (2, 4)]
    rows_per_salt = (
        hot_keys.sliced(skewed_df, "movie_id", "user_id")
        .where("movie_id = 1")
        .groupBy(SLICE)
        .count()
    )
    assert rows_per_salt.agg(F.max("count")).first()[0] < 50
    joined_df = hot_keys.join(skewed_df, lookup_df, "movie_id", how)
    assert tuples(joined_df) == tuples(skewed_df.join(lookup_df, "movie_id", how))


@pytest.mark.parametrize("max_broadcast", [1000, 20])
def test_all_hot_keys_are_salted_regardless_of_broadcast_limit(
    spark, tight_limits, monkeypatch, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_broadcast)
    skewed_df = materialize(
        spark.range(30_000).selectExpr("id", "if(id < 20000, id % 400, 0) AS key")
    )
    hot_keys = HotKeys.find(skewed_df, "key")
    lookup_df = materialize(spark.range(399).toDF("key"))
    assert bool(hot_keys.hottest) == (max_broadcast < 400)
    salts_per_key = (
        hot_keys.sliced(skewed_df, "key")
        .groupBy("key")
        .agg(count_distinct(SLICE).alias("n"))
    )
    assert salts_per_key.where("n > 1").count() == 400
    assert (
        hot_keys.join(skewed_df, lookup_df, "key").count()
        == skew.semi_join(skewed_df, lookup_df).count()
        == 29_950
    )


def test_repeated_join_shuffles_only_lookup_side(spark, tight_limits):
    skewed_df = materialize(
        make_df(spark, [(n, n % 3 and n) for n in range(300)], PAIR_SCHEMA)
    )
    lookup_df = materialize(
        make_df(spark, [(0, "a"), (1, "b")], "movie_id bigint, tag string")
    )
    no_broadcasts = configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, repeated_joins(skewed_df, "movie_id") as join_on:
        joined_df = join_on["movie_id"](lookup_df)
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert tuples(joined_df) == tuples(
            skewed_df.join(lookup_df, "movie_id", "left")
        )


def test_random_split_is_stratified_unbiased_and_independent_of_order_and_values(
    spark, larger_dir
):
    ratings = load_ratings(spark, larger_dir)
    split_rows = holdout.random_split(ratings).collect()
    test_pairs = {row[:2] for row in split_rows if row.is_test}
    profiles = brute_force.profiles(row[:3] for row in split_rows)
    assert all(row.n_ratings == len(profiles[row.user_id]) for row in split_rows)
    expected_counts = Counter(
        {user: len(user_ratings) // 5 for user, user_ratings in profiles.items()}
    )
    assert Counter(user for user, _ in test_pairs) == expected_counts
    assert (
        0.45
        < sum(movie < median(profiles[user]) for user, movie in test_pairs)
        / len(test_pairs)
        < 0.55
    )

    perturbed = ratings.withColumn("rating", -col("rating")).repartition(5)
    assert {
        row[:2] for row in holdout.random_split(perturbed).where("is_test").collect()
    } == test_pairs
    reseeded = holdout.random_split(ratings, seed=1).where("is_test")
    assert {row[:2] for row in reseeded.collect()} != test_pairs


def test_holdout_splits_round_trip_through_text_files(
    spark, odd_dir, tmp_path, tight_limits
):
    splits = {
        "sampled_tests": preparation.sample_holdout(
            spark, odd_dir, str(tmp_path)
        ).where("is_test"),
        "latest_tests": preparation.temporal_holdout(spark, odd_dir, str(tmp_path)),
    }
    quarantine = Table(spark, f"{tmp_path}/rejected")
    for name, pairs in splits.items():
        lines = text.read_lines(
            spark, Output(spark, f"{tmp_path}/{name}").current_folder()
        )
        parsed = text.ingest_lines(lines, text.PAIR_FIELDS, quarantine, strict=True)
        assert (
            tuples(parsed.select(RATING_KEY)) == tuples(pairs.select(RATING_KEY)) != []
        )


def test_invalid_ratings_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    current_ratings = ingest.load_current_ratings(spark, odd_dir, str(tmp_path))
    assert tuples(Table(spark, f"{tmp_path}/current_ratings").read()) == tuples(
        current_ratings
    )
    reasons = {
        row.reason
        for row in Table(spark, f"{tmp_path}/unusable_ratings").read().collect()
    }
    assert reasons == {"no_user", "no_movie", "no_rating", "rating_not_finite"}
