"""Each task emits only its top-k neighbors per user, and the result matches brute force."""

from unittest.mock import patch

import pytest

from cotaste.operators import overlap, pearson
from tests import brute_force
from tests.support import RATING_SCHEMA, configured, make_df, keyed


@pytest.mark.parametrize("block_values, n_tasks", [("8000000", 1), ("1500", 2)])
def test_ranks_only_top_k_candidates_from_each_task(
    spark, monkeypatch, block_values, n_tasks
):
    monkeypatch.setattr(overlap, "_READS_PER_COPY", 1000)
    ratings = brute_force.random_ratings(4, 200, 30)
    candidates = {}
    for (a, b), (n_shared, weight, *_) in brute_force.correlations(ratings, 2).items():
        for user, neighbor in [(a, b), (b, a)] * int(weight > 1e-12):
            candidates.setdefault(user, []).append(
                (-round(weight, 9), neighbor, n_shared)
            )
    with (
        configured(spark, {overlap.BLOCK_VALUES_SETTING: block_values}),
        patch.object(
            pearson, "top_per_group", wraps=pearson.top_per_group
        ) as top_per_group_spy,
    ):
        actual_df = pearson.top_neighbors(
            make_df(spark, ratings, RATING_SCHEMA), k=3, min_shared=2
        )
    assert keyed(actual_df.drop("weight", "neighbor_mean"), 2) == {
        (user, rank): candidate[1:]
        for user, user_candidates in candidates.items()
        for rank, candidate in enumerate(sorted(user_candidates)[:3], 1)
    }
    assert top_per_group_spy.call_args.args[0].count() <= 3 * n_tasks * len(candidates)
