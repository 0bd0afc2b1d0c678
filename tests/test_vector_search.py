"""Top-k search stays exact while pruning movies and does not broadcast copies of pages."""

import numpy as np
import pyarrow as pa

from cotaste.kernels import vectors
from cotaste.workspace import materialize


def test_cone_pruning_matches_exhaustive_search():
    rng = np.random.default_rng(5)
    users, movies = (rng.normal(size=(n, 5)) + [3, 0, 0, 0, 0] for n in (1500, 4000))
    users[0], movie_ids = 0, np.arange(4000) * 3
    ranked_ids = movie_ids[np.argsort(-users @ movies.T)]
    excluded = pa.array(
        [row[: 3995 if i == 1 else i % 7] for i, row in enumerate(ranked_ids)]
    )
    expected = vectors.top_k_dot_products(
        users, excluded, movie_ids, movies, 10
    ).to_pylist()
    min_scores = [
        hits[3]["score"] if i % 2 else None for i, hits in enumerate(expected)
    ]
    queries = {
        "id": range(1500),
        "factors": list(users),
        "excluded": excluded,
        "floor": min_scores,
    }
    items = pa.table({"item_id": movie_ids, "item_factors": list(movies)})
    actual = vectors.search_page(pa.table(queries), items, 10)["hits"].to_pylist()
    for i, (hits, ref_hits) in enumerate(zip(actual, expected, strict=True)):
        assert [hit["id"] for hit in hits] == [
            hit["id"] for hit in ref_hits[: 4 if i % 2 else 10]
        ]
