"""Prediction explanations materialize few neighbor votes but include all in the total weight."""

from collections import defaultdict

import pytest

from cotaste.operators import neighborhood, overlap
from tests.support import (
    PAIR_SCHEMA,
    RATING_SCHEMA,
    assert_close,
    configured,
    make_df,
    keyed,
)


@pytest.mark.parametrize("block_values", ["900", "8000000"], ids=["blocks", "tiles"])
def test_weak_votes_are_pruned_but_count_toward_total_weight(
    spark, monkeypatch, block_values
):
    monkeypatch.setattr(overlap, "_READS_PER_COPY", 1000)
    held_out_pairs = [(user, user % 6) for user in range(12)]
    rows = [
        (u, m, (u * m * m + u * u + m) % 17 / 4) for u in range(120) for m in range(6)
    ]
    train_df = make_df(
        spark, [row for row in rows if row[:2] not in held_out_pairs], RATING_SCHEMA
    )
    pairs_df = make_df(spark, held_out_pairs, PAIR_SCHEMA)
    votes = defaultdict(list)
    expected = {}
    for vote in neighborhood.neighbor_votes(train_df, pairs_df, True).collect():
        votes[vote[:2]].append(
            (vote.neighbor_id, vote.weight, vote.weight * vote.deviation)
        )
    for pair, pair_votes in votes.items():
        total_weight = sum(abs(weight) for _, weight, _ in pair_votes)
        top_votes = sorted(
            pair_votes, key=lambda vote: (-round(abs(vote[2]), 9), vote[0])
        )[:5]
        expected |= {
            (*pair, rank): (*vote, total_weight)
            for rank, vote in enumerate(top_votes, 1)
        }

    original_materialize = neighborhood.materialize
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(neighborhood, "materialize", materialize_spy)
    with configured(spark, {overlap.BLOCK_VALUES_SETTING: block_values}):
        actual_df = neighborhood.strongest_contributions(
            train_df, pairs_df, held_out=True
        )
    assert_close(keyed(actual_df, 3), expected)
    assert materialized_dfs[-1].count() < sum(map(len, votes.values())) / 4
