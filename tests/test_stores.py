"""Test that stores match a full rebuild after replayed, split and interrupted updates."""

import pytest

from cotaste.operators.audiences import MOVIE_PAIR
from cotaste.operators.factors import MODEL_SCHEMA
from cotaste.plans import refresh_sql
from cotaste.sources.outputs import Table
from cotaste.sources.tables import read_table
from cotaste.stores.similar_pairs import SimilarPairStore
from tests.support import (
    assert_matches_sql,
    stop_before_commit,
    tuples,
)


@pytest.fixture
def feed(spark, odd_dir):
    return read_table(spark, odd_dir, "rating_changes")


def test_incremental_similar_pairs_match_full_rebuild(spark, odd_dir, feed, tmp_path):
    store = SimilarPairStore(spark, str(tmp_path))
    store.build(read_table(spark, odd_dir, "ratings"))
    with stop_before_commit("cells/00000001"):
        store.apply(feed)
    store.apply(feed.where("change_id % 2 = 0"))
    store.apply(feed.where("change_id % 2 != 0"))
    assert (
        store.apply(feed)
        .where("status != 'kept' OR jaccard_before != jaccard_after")
        .isEmpty()
    )
    expected_sql = f"""
        SELECT {", ".join(MOVIE_PAIR)}, jaccard_after AS jaccard
        FROM ({refresh_sql.SIMILAR_MOVIES_REFRESH}) WHERE status <> 'removed'
    """
    assert_matches_sql(store.pairs.read(), expected_sql, odd_dir)
