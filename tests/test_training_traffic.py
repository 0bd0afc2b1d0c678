"""ALS training keeps shuffle volume low and cleans up its shuffle files."""

import time
from pathlib import Path

import pytest

from cotaste.operators.factors import AlsSettings
from cotaste.operators.rating_blocks import rating_blocks
from cotaste.workspace import SHUFFLE_CLEANUP_SETTING
from tests.support import RATING_SCHEMA, make_df


@pytest.fixture
def prepared(spark, tight_limits):
    """Yield rating blocks where 200 users each rate movie -1 (the hot key) and one of 50 others."""
    rows = [
        (user, movie, 1.0 + user % 5)
        for user in range(200)
        for movie in (-1, user % 50)
    ]
    with rating_blocks(make_df(spark, rows, RATING_SCHEMA)) as blocks:
        yield blocks


def test_sends_normal_equations_only_for_hot_movies(prepared):
    settings = AlsSettings()
    messages = prepared._post(
        "user", prepared._starting_users(settings), settings
    ).collect()
    assert {movie for message in messages for movie in message.hot_ids} == {-1}
    assert sum(len(message.vectors) for message in messages) == 200 * settings.rank * 8


def test_fit_leaves_no_shuffle_files(spark, prepared):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    prepared.fit(AlsSettings(iterations=5))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
