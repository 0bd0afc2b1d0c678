"""Property-based tests for the array kernels, run on generated ratings without Spark."""

from functools import partial

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.kernels import overlaps, similarity, vectors
from tests import brute_force
from tests.support import assert_close

cells = st.tuples(st.integers(-3, 6), st.integers(0, 7))
rating_tables = st.dictionaries(
    cells, st.integers(-10, 70).map(lambda n: n / 10), min_size=1
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def reduce_all(ratings: dict, reducer, min_keys: int) -> dict:
    """Run ``reducer`` over a single tile that holds every rating on both sides."""
    by_movie = brute_force.profiles(
        (movie, user, x) for (user, movie), x in ratings.items()
    )
    rating_lists = [
        {"id": list(raters), "rating": list(raters.values())}
        for raters in by_movie.values()
    ]
    tile = pa.table(
        {"key": list(by_movie), "left": rating_lists, "right": rating_lists}
    )
    chunks = overlaps.Tile(tile, hubs=[]).chunks(min_keys, overlaps.ASCENDING)
    rows = [row for chunk in chunks for row in zip(*reducer(chunk).values())]
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2:] for row in rows}


@hypothesis_settings
@given(rating_tables, st.integers(1, 4))
def test_edges_match_exact_arithmetic(ratings, min_shared):
    actual = reduce_all(
        ratings, partial(similarity.edges, min_shared=min_shared), min_shared
    )
    expected = brute_force.correlations(
        [(*pair, x) for pair, x in ratings.items()], min_shared
    )
    assert_close(actual, expected)
    assert all(-1 <= edge[1] <= 1 for edge in actual.values())
    assert all(
        (actual[pair][1] == 0) == (edge[1] == 0) for pair, edge in expected.items()
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**63 - 1), min_size=1))
def test_sort_with_indices_handles_small_and_large_codes(values):
    sorted_values, indices = overlaps._sort_with_indices(np.array(values))
    assert list(sorted_values) == [values[index] for index in indices] == sorted(values)


def test_chunks_never_split_a_pair(monkeypatch):
    ratings = brute_force.random_ratings(3, 30, 30, n_hubs=2)
    monkeypatch.setattr(overlaps, "CHUNK_MATCHES", 7)
    ratings_by_pair = {(user, movie): rating for user, movie, rating in ratings}
    actual = reduce_all(ratings_by_pair, partial(similarity.edges, min_shared=2), 2)
    assert_close(actual, brute_force.correlations(ratings))


@hypothesis_settings
@given(st.integers(0, 1000), st.integers(1, 8))
def test_solve_symmetric_recovers_solution(seed, rank):
    rng = np.random.default_rng(seed)
    factor = rng.normal(size=(rank, rank))
    solution = rng.normal(size=rank)
    matrix = factor @ factor.T + np.eye(rank)
    upper = pa.array([matrix[np.triu_indices(rank)]])
    rhs = pa.array([matrix @ solution])
    np.testing.assert_allclose(vectors.solve_symmetric(upper, rhs)[0].as_py(), solution)


def test_top_k_dot_products_skips_exclusions_and_breaks_ties_by_id():
    items = np.array([[1.0], [2.0], [2.0], [3.0]])
    excluded = pa.array([[40], None, [10, 20, 30], [10, 20, 30, 40]])
    hits = vectors.top_k_dot_products(
        np.ones((4, 1)), excluded, np.array([10, 20, 30, 40]), items, 2
    )
    ids = [[hit["id"] for hit in row] for row in hits.to_pylist()]
    assert ids == [[20, 30], [40, 20], [40], []]
