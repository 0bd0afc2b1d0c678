"""Test that shuffle files are cleaned up after an intermediate table is materialized."""

from cotaste.operators import holdout, neighborhood
from tests import brute_force
from tests.support import PAIR_SCHEMA, RATING_SCHEMA, make_df, leaves_no_shuffle_files


def test_holdout_split_and_rater_sampling_leave_no_shuffle_files(spark):
    ratings = brute_force.random_ratings(1, 50, 20)
    pairs = make_df(spark, [rating[:2] for rating in ratings[::5]], PAIR_SCHEMA)
    with leaves_no_shuffle_files(spark):
        train, held_out = holdout.split(make_df(spark, ratings, RATING_SCHEMA), pairs)
        sampled_raters = neighborhood.sample_voters(train, held_out, max_raters=5)
    assert (
        0 < sampled_raters.count() <= train.count() == len(ratings) - len(ratings[::5])
    )
