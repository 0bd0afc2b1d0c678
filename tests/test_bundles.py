"""Test that ratings are shuffled to training blocks in losslessly compressed bundles."""

import random

import pyarrow as pa

from cotaste.kernels import bundles
from cotaste.operators.rating_blocks import rating_blocks
from cotaste.workspace import materialize
from tests.support import RATING_SCHEMA, make_df, measure_shuffle_bytes


def test_bundle_round_trip_preserves_rows_per_target(monkeypatch):
    monkeypatch.setattr(bundles, "HELD_BYTES", 2000)
    rows = [
        {
            "to": n % 3,
            "id": None if n % 11 == 0 else -n % 7,
            "value": None if n % 5 else n % 20 / 3,
        }
        for n in range(500)
    ]
    table = pa.Table.from_pylist(rows)
    packed = pa.Table.from_batches(
        bundles.pack_bundles("to", "id", table.to_batches(40))
    )
    assert 3 < len(packed) < 30
    for target in range(3):
        target_batches = packed.filter(packed["to"].to_numpy() == target).to_batches()
        unpacked = pa.Table.from_batches(
            bundles.unpack_bundles(target_batches)
        ).to_pylist()
        assert sorted(unpacked, key=str) == sorted(rows[target::3], key=str)
    assert not list(bundles.pack_bundles("to", "id", [table.to_batches()[0][:0]]))


def test_building_user_and_movie_blocks_shuffles_less_than_input_size(spark):
    rng = random.Random(1)
    rows = [
        (user, movie, rng.randint(1, 10) / 2)
        for user in range(2000)
        for movie in rng.sample(range(2000), 20)
    ]
    ratings_df = materialize(make_df(spark, rng.sample(rows, len(rows)), RATING_SCHEMA))

    def build_blocks() -> None:
        with rating_blocks(ratings_df) as blocks:
            assert blocks.n_ratings == len(rows)

    assert measure_shuffle_bytes(spark, build_blocks) < 24 * len(rows)
