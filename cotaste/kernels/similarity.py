"""Reducers that compute Pearson correlations and Jaccard similarities from a tile's overlaps."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from cotaste.kernels.overlaps import Columns, Overlaps

# Sums of half-star ratings are exact. For other values, weights below this are rounding noise.
_NOISE = 1e-12


class Correlation(NamedTuple):
    """Per-pair statistics over shared ratings: count, Pearson correlation and each side's mean."""

    n_shared: np.ndarray
    weight: np.ndarray
    left_mean: np.ndarray
    right_mean: np.ndarray


def correlate(pairs: Overlaps, x: np.ndarray, y: np.ndarray) -> Correlation:
    """Compute each pair's Pearson correlation over the slots where neither ``x`` nor ``y`` is NaN.

    Values are shifted by one of the pair's own ratings, so constant ratings have a variance of
    exactly 0.
    """
    shared = np.flatnonzero(~np.isnan(x - y))
    pair, x, y = pairs.pair[shared], x[shared], y[shared]
    x_shift = np.zeros(len(pairs))
    y_shift = np.zeros(len(pairs))
    x_shift[pair], y_shift[pair] = x, y
    x, y = x - x_shift[pair], y - y_shift[pair]
    n = np.bincount(pair, minlength=len(pairs))
    sx, sy, sxx, syy, sxy = (
        np.bincount(pair, v, len(pairs)) for v in (x, y, x * x, y * y, x * y)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        weight = (n * sxy - sx * sy) / np.sqrt(
            (n * sxx - sx * sx) * (n * syy - sy * sy)
        )
        weight = np.where(np.abs(weight) > _NOISE, np.clip(weight, -1, 1), 0.0)
        return Correlation(n, weight, x_shift + sx / n, y_shift + sy / n)


def _select_pair_rows(
    pairs: Overlaps, indices: np.ndarray, **columns: np.ndarray
) -> Columns:
    pair_columns = {"left_id": pairs.left_id, "right_id": pairs.right_id, **columns}
    return {name: values[indices] for name, values in pair_columns.items()}


def edges(pairs: Overlaps, min_shared: int) -> Columns:
    """Return the correlation of each pair with at least ``min_shared`` shared ratings."""
    corr = correlate(pairs, pairs.left("rating"), pairs.right("rating"))
    return _select_pair_rows(
        pairs, np.flatnonzero(corr.n_shared >= min_shared), **corr._asdict()
    )


def _compute_votes(
    pairs: Overlaps, x: np.ndarray, y: np.ndarray, is_queried: np.ndarray
) -> Columns:
    corr = correlate(pairs, x, y)
    slots = np.flatnonzero(is_queried & ~np.isnan(y))
    slots = slots[corr.weight[pairs.pair[slots]] != 0]
    pair = pairs.pair[slots]
    return {
        **_select_pair_rows(pairs, pair, n_shared=corr.n_shared, weight=corr.weight),
        "key": pairs.key()[slots],
        "deviation": y[slots] - corr.right_mean[pair],
    }


def _find_answerable_slots(pairs: Overlaps) -> np.ndarray:
    """Return a mask of the slots where the left id queries a key that the right id has rated."""
    return ~np.isnan(pairs.left("asked") + pairs.right("rating"))


def votes(pairs: Overlaps) -> Columns:
    """Return each correlated neighbor's weight and rating deviation for every queried key.

    The deviation is relative to the neighbor's mean over the pair's shared ratings.
    """
    pairs = pairs.where(pairs.count(_find_answerable_slots(pairs)) > 0)
    return _compute_votes(
        pairs, pairs.left("rating"), pairs.right("rating"), pairs.left("asked") > 0
    )


def drawn_votes(pairs: Overlaps) -> Columns:
    """Like ``votes``, but a right id votes only on the keys it was sampled for (``drawn``)."""
    pairs = pairs.where(pairs.count(pairs.left("asked") * pairs.right("drawn") > 0) > 0)
    is_queried = pairs.left("asked") * pairs.right("drawn") > 0
    return _compute_votes(
        pairs, pairs.left("rating"), pairs.right("rating"), is_queried
    )


def strongest_votes(
    pairs: Overlaps, voting: Callable[[Overlaps], Columns], k: int, decimals: int
) -> Columns:
    """Compute votes with ``voting`` and prune them with ``drop_weak_votes``."""
    all_votes = voting(pairs)
    return drop_weak_votes(
        {**all_votes, "total_weight": np.abs(all_votes["weight"])}, k, decimals
    )


def drop_weak_votes(rows: Columns, k: int, decimals: int) -> Columns:
    """Keep the votes that could rank in the top ``k`` by magnitude when rounded to ``decimals``.

    Votes are grouped by left id and key. Each group's summed ``total_weight`` is assigned to its
    top vote, so pruning preserves the sum.
    """
    magnitude = np.abs(rows["weight"] * rows["deviation"])
    magnitude[np.isnan(magnitude)] = np.inf
    order = np.lexsort((-magnitude, rows["key"], rows["left_id"]))
    ids = rows["left_id"][order]
    keys = rows["key"][order]
    magnitude = magnitude[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])
    starts = np.flatnonzero(is_first)
    group = np.cumsum(is_first) - 1
    cutoffs = magnitude[starts + np.minimum(np.diff(starts, append=len(order)), k) - 1]
    totals = np.zeros(len(order))
    totals[order[starts]] = np.bincount(group, rows["total_weight"][order])
    keep_idx = order[magnitude >= cutoffs[group] - 2 * 10.0**-decimals]
    return {
        name: values[keep_idx]
        for name, values in {**rows, "total_weight": totals}.items()
    }


def fold_votes(pairs: Overlaps, n_folds: int) -> Columns:
    """Compute ``votes`` for each rating of the left id, using only out-of-fold ratings."""
    x, y = pairs.left("rating"), pairs.right("rating")
    left_fold = pairs.left("fold")
    right_fold = pairs.right("fold")
    by_fold = [
        _compute_votes(
            pairs,
            np.where(left_fold == fold, np.nan, x),
            np.where(right_fold == fold, np.nan, y),
            left_fold == fold,
        )
        for fold in range(n_folds)
    ]
    return {
        name: np.concatenate([part[name] for part in by_fold]) for name in by_fold[0]
    }


def changed_edges(pairs: Overlaps, min_shared: int) -> Columns:
    """Return the pairs whose shared ratings differ between ``before`` and ``after``.

    The left side holds only changed ids. If both ids changed, the pair is emitted once, with the
    lower id on the left.
    """
    both_changed = pairs.count(pairs.right("changed") > 0) > 0
    pairs = pairs.where(~both_changed | (pairs.left_id < pairs.right_id))
    x0 = pairs.left("before")
    y0 = pairs.right("before")
    x1, y1 = pairs.left("after"), pairs.right("after")
    ever_shared = ~(np.isnan(x0 - y0) & np.isnan(x1 - y1))
    pairs = pairs.where(pairs.count(ever_shared & ((x0 != x1) | (y0 != y1))) > 0)
    before = correlate(pairs, pairs.left("before"), pairs.right("before"))
    after = correlate(pairs, pairs.left("after"), pairs.right("after"))
    return _select_pair_rows(
        pairs,
        np.flatnonzero(np.maximum(before.n_shared, after.n_shared) >= min_shared),
        n_before=before.n_shared,
        weight_before=before.weight,
        **after._asdict(),
    )


def _jaccard(pairs: Overlaps) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's shared key count and Jaccard similarity. ``size`` is an id's key count."""
    sizes = pairs.left("size") + pairs.right("size")
    shared = np.flatnonzero(~np.isnan(sizes))
    n_shared = pairs.count(shared)
    size_sums = np.ones(len(pairs))
    size_sums[pairs.pair[shared]] = sizes[shared]
    return n_shared, n_shared / (size_sums - n_shared)


def jaccard_votes(pairs: Overlaps) -> Columns:
    """Return each overlapping neighbor's rating and Jaccard similarity for every queried key."""
    pairs = pairs.where(pairs.count(_find_answerable_slots(pairs)) > 0)
    n_shared, jaccard = _jaccard(pairs)
    slots = np.flatnonzero(_find_answerable_slots(pairs) & (n_shared[pairs.pair] > 0))
    return {
        **_select_pair_rows(pairs, pairs.pair[slots], jaccard=jaccard),
        "key": pairs.key()[slots],
        "rating": pairs.right("rating")[slots],
    }


def _top_k_per_left_id(pairs: Overlaps, merit: np.ndarray, k: int) -> np.ndarray:
    """Return each left id's top ``k`` pair indices by ``merit``; ties go to the lower right id."""
    # Pairs are already sorted by left id, then right id, so a stable sort breaks ties correctly.
    bounds = np.flatnonzero(pairs.left_id[1:] != pairs.left_id[:-1]) + 1
    top_idx = []
    for start, scores in zip([0, *bounds], np.split(merit, bounds)):
        cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        candidates = np.flatnonzero((scores >= cutoff) & (scores > -np.inf))
        top_idx.append(
            start + candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        )
    return np.concatenate(top_idx)


def best_rows(
    rows: Columns, merit: str, k: int, decimals: int | None = None
) -> Columns:
    """Return each left id's top ``k`` reduced rows by ``merit``; ties go to the lower right id."""
    scores = rows[merit] if decimals is None else rows[merit].round(decimals)
    order = np.lexsort((rows["right_id"], -scores, rows["left_id"]))
    left_ids = rows["left_id"][order]
    top_idx = order[np.arange(len(order)) - np.searchsorted(left_ids, left_ids) < k]
    return {name: values[top_idx] for name, values in rows.items()}


def best_edges(pairs: Overlaps, min_shared: int, k: int, decimals: int) -> Columns:
    """Return each left id's top ``k`` ``edges`` by weight, keeping only positive weights."""
    all_edges = edges(pairs, min_shared)
    positive_edges = {
        name: values[all_edges["weight"] > 0] for name, values in all_edges.items()
    }
    return best_rows(positive_edges, "weight", k, decimals)


def best_jaccard(pairs: Overlaps, k: int) -> Columns:
    """Return each left id's top ``k`` right ids by Jaccard similarity."""
    n_shared, jaccard = _jaccard(pairs)
    return _select_pair_rows(
        pairs, _top_k_per_left_id(pairs, jaccard, k), n_shared=n_shared, jaccard=jaccard
    )


def best_unrated(pairs: Overlaps, k: int, decimals: int) -> Columns:
    """Return each left id's top ``k`` right ids by the weighted mean of ``rating + offset``.

    A slot with a ``weight`` of 0 excludes its pair.
    """
    weight = pairs.left("weight")
    vote = weight * (pairs.right("rating") + pairs.left("offset"))
    is_excluded = pairs.count((weight == 0) & ~np.isnan(pairs.right("rating"))) > 0
    slots = np.flatnonzero(~np.isnan(vote))
    vote_sum, weight_sum = (
        np.bincount(pairs.pair[slots], v[slots], len(pairs)) for v in (vote, weight)
    )
    score = np.divide(
        vote_sum, weight_sum, out=np.full(len(pairs), -np.inf), where=~is_excluded
    )
    top_idx = _top_k_per_left_id(pairs, score.round(decimals), k)
    return _select_pair_rows(pairs, top_idx, n_votes=pairs.count(slots), score=score)
