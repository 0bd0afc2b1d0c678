"""Test that entries are compressed when shuffled into the blocks of a sparse product."""

import random

from cotaste.operators import overlap, pearson
from cotaste.workspace import materialize
from tests.support import RATING_SCHEMA, configured, make_df, measure_shuffle_bytes


def test_building_blocks_shuffles_less_than_half_the_input_size(spark):
    rng = random.Random(1)
    rows = [
        (user, movie, rng.randint(1, 10) / 2)
        for user in range(2000)
        for movie in rng.sample(range(2000), 20)
    ]
    ratings_df = materialize(make_df(spark, rng.sample(rows, len(rows)), RATING_SCHEMA))
    with configured(spark, {overlap.BLOCK_VALUES_SETTING: "60000"}):
        edges_df = pearson.user_correlations(ratings_df)
    assert measure_shuffle_bytes(spark, edges_df.toArrow) < 12 * len(rows)
