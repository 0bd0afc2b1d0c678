"""Test that sharing factor messages across partitions reduces writes without changing the model."""

from pathlib import Path

import pytest

from cotaste.operators import factors, rating_blocks
from cotaste.operators.factors import AlsSettings
from cotaste.workspace import new_scratch_path, scratch_scope
from tests.support import RATING_SCHEMA, assert_close, make_df
from tests.test_models import dense_fit, collect_factors

N_USERS = 120

# Every user rates hot movie -1 and twelve of the other 100 movies. Hot user -1 rates every movie.
ROWS = [
    (user, movie, 1 + (user * movie + user) % 9 / 2)
    for user in range(N_USERS)
    for movie in {-1, *((user + n * n + n) % 100 for n in range(12))}
] + [(-1, movie, 1.0 + movie % 5) for movie in range(-1, 100)]


@pytest.fixture
def ratings(spark, tight_limits):
    return make_df(spark, ROWS, RATING_SCHEMA)


def expected_factors(ratings, settings: AlsSettings) -> dict:
    initial_user_factors = ratings.select(
        "user_id", factors.initial_vector("user_id", settings)
    )
    return dense_fit(ROWS, dict(initial_user_factors.collect()), settings)


def test_vector_is_written_at_most_once_per_partition_group(ratings):
    settings = AlsSettings()
    with rating_blocks.rating_blocks(ratings) as blocked_ratings:
        messages = blocked_ratings._post(
            "user", blocked_ratings._starting_users(settings), settings
        ).collect()
    assert len({message.sender for message in messages}) > 6
    assert (
        sum(len(message.vectors) for message in messages)
        <= 2 * (N_USERS + 1) * settings.rank * 8
    )


def test_vector_needed_by_all_partition_groups_is_written_once(ratings):
    settings = AlsSettings()
    with rating_blocks.rating_blocks(ratings) as blocked_ratings:
        assert blocked_ratings.layout.n_districts == 2
        messages = blocked_ratings._post(
            "user", blocked_ratings._starting_users(settings), settings
        ).collect()
    assert (
        sum(len(message.vectors) for message in messages)
        == (N_USERS + 1) * settings.rank * 8
    )


def test_implicit_fit_matches_dense_als_and_cleans_up_message_files(
    spark, ratings, monkeypatch
):
    monkeypatch.setattr(rating_blocks, "_MOST_DISTRICT_ADDRESSES", 3)
    settings = AlsSettings(3, 2, 0.05, confidence=20.0)
    with scratch_scope(spark), rating_blocks.rating_blocks(ratings) as blocked_ratings:
        assert blocked_ratings.layout.n_districts == 3
        assert_close(
            collect_factors(blocked_ratings.fit(settings)),
            expected_factors(ratings, settings),
            1e-8,
        )
        scratch_dir = Path(new_scratch_path(spark)).parent
        assert list(scratch_dir.iterdir()) and not list(
            scratch_dir.glob("*/district=*")
        )
