"""Dense linear algebra on batches of factor vectors."""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa

# Query rows scored per batch, sized so that the score matrix fits in the CPU cache.
_ROWS_AT_A_TIME = 128

# Maximum size of a cone: a group of queries with similar directions that prune items together.
_QUERIES_PER_CONE = 256

# Number of a cone's top items that are scored first, to raise the pruning threshold for the rest.
_SEED_ITEMS = 256

# Items scored against a cone's queries per batch.
_ITEMS_AT_A_TIME = 256

# Linear systems solved per batch, which limits the full matrices held in memory.
_SYSTEMS_AT_A_TIME = 4096


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into a list column of consecutive slices with the given ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def solve_upper(upper: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve ``A x = target`` for each row, given the upper triangle of ``A`` in row-major order."""
    rank = targets.shape[1]
    rows, columns = np.triu_indices(rank)
    packed_idx = np.empty((rank, rank), np.intp)
    packed_idx[rows, columns] = packed_idx[columns, rows] = np.arange(len(rows))
    solutions = np.empty(targets.shape)
    for start in range(0, len(targets), _SYSTEMS_AT_A_TIME):
        batch = slice(start, start + _SYSTEMS_AT_A_TIME)
        solutions[batch] = np.linalg.solve(
            upper[batch, packed_idx], targets[batch, :, None]
        )[..., 0]
    return solutions


def solve_symmetric(upper: pa.Array, target: pa.Array) -> pa.Array:
    """Apply ``solve_upper`` to Arrow list columns."""
    solutions = solve_upper(to_matrix(upper), to_matrix(target))
    return to_lists(solutions.ravel(), np.full(*solutions.shape))


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns and values of each row's top ``k`` scores; ties go to the earlier column.

    Modifies ``scores`` in place. Rows with fewer than ``k`` scores are padded with ``-inf``.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), k), np.int64)
    values = np.empty((len(scores), k))
    for i in range(k):
        columns[:, i] = max_idx = scores.argmax(axis=1)
        values[:, i] = scores[rows, max_idx]
        scores[rows, max_idx] = -np.inf
    return columns, values


def top_k_dot_products(
    queries: np.ndarray,
    excluded: pa.ListArray,
    ids: np.ndarray,
    items: np.ndarray,
    k: int,
) -> pa.ListArray:
    """Return the ``(id, score)`` of each query's top ``k`` items by dot product.

    ``ids`` must be sorted in ascending order. Ids in a query's ``excluded`` list are skipped.
    """
    columns, values = _top_k_columns(queries, excluded, ids, items, k)
    return _to_hit_lists(ids[columns], values)


def _top_k_columns(
    queries: np.ndarray,
    excluded: pa.ListArray,
    ids: np.ndarray,
    items: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    batch_results = []
    for start in range(0, len(queries), _ROWS_AT_A_TIME):
        scores = queries[start : start + _ROWS_AT_A_TIME] @ items.T
        exclusions = excluded.slice(start, _ROWS_AT_A_TIME)
        row = np.repeat(
            np.arange(len(exclusions)),
            exclusions.value_lengths().fill_null(0).to_numpy(),
        )
        excluded_ids = exclusions.flatten().to_numpy()
        column = np.searchsorted(ids[:-1], excluded_ids)
        is_match = ids[column] == excluded_ids
        scores[row[is_match], column[is_match]] = -np.inf
        batch_results.append(_pop_top_k(scores, k))
    return tuple(map(np.concatenate, zip(*batch_results)))


def _to_hit_lists(ids: np.ndarray, scores: np.ndarray) -> pa.ListArray:
    is_hit = scores > -np.inf
    hits = pa.StructArray.from_arrays([ids[is_hit], scores[is_hit]], ["id", "score"])
    return to_lists(hits, is_hit.sum(axis=1))


def _partition_into_cones(directions: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row indices grouped by direction, using median splits on the highest-variance axis."""
    stack = [np.arange(len(directions))]
    while stack:
        rows = stack.pop()
        if len(rows) <= _QUERIES_PER_CONE:
            yield rows
            continue
        points, mid = directions[rows], len(rows) // 2
        order = np.argpartition(points[:, points[::8].var(axis=0).argmax()], mid)
        stack += np.split(rows[order], [mid])


def search_page(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Find the top ``k`` ``hits`` in ``items`` for each query (``id, factors, excluded, floor``).

    Hits below a query's minimum score, ``floor``, are dropped. For a direction ``d`` within ``r``
    of a centroid ``c``, and any point ``p``, ``d.m <= d.p + c.(m - p) + r |m - p|``. A cone of
    queries therefore scores only the items ``m`` whose upper bound reaches one of its thresholds.
    """
    if not len(queries):
        empty_hits = _to_hit_lists(np.empty((0, k), np.int64), np.empty((0, k)))
        return queries.select(["id", "factors"]).append_column("hits", empty_hits)
    vectors = to_matrix(queries["factors"])
    excluded = queries["excluded"].combine_chunks()
    min_scores = queries["floor"].fill_null(-np.inf).to_numpy()
    hits = _to_hit_lists(*_search_cones(vectors, excluded, min_scores, items, k))
    return pa.table({"id": queries["id"], "factors": queries["factors"], "hits": hits})


def _search_cones(
    vectors: np.ndarray,
    excluded: pa.ListArray,
    min_scores: np.ndarray,
    items: pa.Table,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the hit ids and scores for ``search_page``, padding the scores with ``-inf``."""
    items = items.sort_by("item_id")
    ids = items["item_id"].to_numpy()
    points = to_matrix(items["item_factors"])
    points_t = np.ascontiguousarray(points.T)
    item_sq_norms = np.square(points).sum(axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    norms[norms == 0] = 1
    directions = vectors / norms[:, None]
    max_item_norm = np.sqrt(item_sq_norms.max())
    # Tolerance for rounding error, mainly from the square root of a small difference.
    margin = 1e-6 * max_item_norm

    def find_top_k(
        rows: np.ndarray, item_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        top = _top_k_columns(
            vectors[rows], excluded.take(rows), ids[item_idx], points[item_idx], k
        )
        return item_idx[top[0]], top[1]

    def find_candidates(rows: np.ndarray) -> np.ndarray:
        cone = directions[rows]
        n_seeds = min(_SEED_ITEMS + k, len(ids))
        centroid = cone.mean(axis=0)
        centroid_scores = centroid @ points_t
        seeds = np.sort(np.argpartition(centroid_scores, -n_seeds)[-n_seeds:])
        thresholds = (
            np.maximum(min_scores[rows], find_top_k(rows, seeds)[1][:, -1])
            / norms[rows]
        )
        pivot = points[seeds].mean(axis=0)
        radius = np.linalg.norm(cone - centroid, axis=1).max()
        distances = np.sqrt(
            np.abs(item_sq_norms - (2 * pivot) @ points_t + pivot @ pivot)
        )
        cutoff = (thresholds - cone @ pivot).min() + centroid @ pivot - margin
        item_idx = np.flatnonzero(centroid_scores + radius * distances >= cutoff)
        # Augment with one dimension so each dot product is the score minus the query's threshold.
        aug_queries = np.column_stack(
            [cone, margin - np.maximum(thresholds, -max_item_norm)]
        )
        aug_items = np.vstack([points_t.take(item_idx, axis=1), np.ones(len(item_idx))])
        batches = np.split(
            aug_items, range(_ITEMS_AT_A_TIME, len(item_idx), _ITEMS_AT_A_TIME), axis=1
        )
        return item_idx[
            np.concatenate([(aug_queries @ b).max(axis=0) for b in batches]) >= 0
        ]

    columns = np.zeros((len(vectors), k), np.int64)
    scores = np.full((len(vectors), k), -np.inf)
    for rows in _partition_into_cones(directions):
        if len(candidates := find_candidates(rows)):
            columns[rows], scores[rows] = find_top_k(rows, candidates)
    scores[scores < (min_scores - margin * norms)[:, None]] = -np.inf
    return ids[columns], scores


def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
    """Serialize a group to a single row: its ``number`` and its ``rows`` as Arrow IPC bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return pa.table(
        {"number": [key[0].as_py()], "rows": [sink.getvalue().to_pybytes()]}
    )


def search_strips(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``id, hits`` with each query's top ``k`` items across all pages of its block.

    Each input row holds a ``block``, its serialized ``queries`` and a serialized page of ``items``.
    """

    def deserialize(payload: pa.BinaryScalar) -> pa.Table:
        return pa.ipc.open_stream(payload.as_buffer()).read_all()

    rows = chain.from_iterable(
        zip(b["block"], b["queries"], b["items"]) for b in batches
    )
    for _, block_rows in groupby(rows, lambda row: row[0].as_py()):
        _, queries, first_page = next(block_rows)
        pages = chain([first_page], (items for _, _, items in block_rows))
        yield _search_strip(deserialize(queries), map(deserialize, pages), k)


def _search_strip(
    queries: pa.Table, pages: Iterable[pa.Table], k: int
) -> pa.RecordBatch:
    """Search pages one at a time, in any order, raising the score thresholds after each page."""
    vectors = to_matrix(queries["factors"])
    excluded = queries["excluded"].combine_chunks()
    min_scores = queries["floor"].fill_null(-np.inf).to_numpy()
    # Add a margin because rounding error can push a score above the product of the norms.
    norms = np.linalg.norm(vectors, axis=1) * (1 + 1e-9)
    ids = np.zeros((len(vectors), k), np.int64)
    scores = np.full((len(vectors), k), -np.inf)
    for items in pages:
        max_item_norm = np.linalg.norm(to_matrix(items["item_factors"]), axis=1).max()
        rows = np.flatnonzero(norms * max_item_norm >= min_scores)
        if not len(rows):
            continue
        new_ids, new_scores = _search_cones(
            vectors[rows], excluded.take(rows), min_scores[rows], items, k
        )
        has_hits = new_scores[:, 0] > -np.inf
        rows = rows[has_hits]
        all_ids = np.hstack([ids[rows], new_ids[has_hits]])
        all_scores = np.hstack([scores[rows], new_scores[has_hits]])
        top_idx = np.lexsort((all_ids, -all_scores))[:, :k]
        ids[rows] = np.take_along_axis(all_ids, top_idx, axis=1)
        scores[rows] = np.take_along_axis(all_scores, top_idx, axis=1)
        min_scores = np.maximum(min_scores, scores[:, -1])
    return pa.record_batch(
        {"id": queries["id"].combine_chunks(), "hits": _to_hit_lists(ids, scores)}
    )


def z_order_positions(unit_vectors: pa.Array, n_curves: int, seed: int) -> pa.Array:
    """Compute each vector's position on ``n_curves`` randomly rotated and shifted Z-order curves.

    Vectors that are close in space tend to be close on a curve, and a pair separated on one curve
    is likely to be close on another.
    """
    points = to_matrix(unit_vectors)
    rank = points.shape[1]
    n_dims = min(rank, 15)
    n_bits = min(62 // n_dims, 30)
    rng = np.random.default_rng(seed)
    positions = np.zeros((len(points), n_curves), np.int64)
    for curve in range(n_curves):
        rotation = np.linalg.qr(rng.normal(size=(rank, n_dims)))[0]
        unit_cube_points = (points @ rotation + 1 + 2 * rng.random(n_dims)) / 4
        cell = (unit_cube_points * 2**n_bits).astype(np.int64)
        for bit in range(n_bits):
            positions[:, curve] |= (
                ((cell >> bit) & 1) << (bit * n_dims + np.arange(n_dims))
            ).sum(1)
    return to_lists(positions.ravel(), np.full(len(points), n_curves))


def search_within_group(rows: pa.Table, k: int) -> pa.Table:
    """Find the top ``k`` ``hits`` for each of ``rows`` (``id, unit``) among the other rows."""
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    vectors = to_matrix(rows["unit"])
    self_ids = to_lists(ids, np.ones(len(ids)))
    return pa.table(
        {
            "movie_id": ids,
            "hits": top_k_dot_products(vectors, self_ids, ids, vectors, k),
        }
    )
