"""Per-partition bin packing of document pieces, with lower bounds on the optimal bin count."""

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa

from cotaste.llm.kernels.arrays import lengths_to_bounds

# Maximum k to try for the Fekete-Schepers staircase function.
_MAX_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the tightest-fitting bin."""
    order = np.argsort(-lengths, kind="stable")
    assignments, n_bins = [], 0
    open_bins: list[tuple[int, int]] = []
    for length in lengths[order].tolist():
        index = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, n_bins)
        )
        n_bins = max(n_bins, bin_id + 1)
        assignments.append(bin_id)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual feasible function maps lengths so that any items that fit in a bin still fit, so the
    mapped total gives a bound. The identity and each staircase function are composed with every
    threshold function, which drops items shorter than the threshold and rounds items longer than
    ``capacity - threshold`` up to a full bin.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(sizes[2 * sizes <= capacity], (capacity + 1) // 2)
    starts = np.searchsorted(sizes, thresholds)
    stops = np.searchsorted(sizes, capacity - thresholds, "right")
    n_full_bins = len(lengths) - lengths_to_bounds(counts)[stops]

    def compute_bound(mapped_sizes: np.ndarray, mapped_capacity: int) -> int:
        totals = lengths_to_bounds(mapped_sizes * counts)
        return int(
            (n_full_bins - (totals[starts] - totals[stops]) // mapped_capacity).max()
        )

    def apply_staircase(k: int) -> np.ndarray:
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainder == 0, sizes * k, steps * capacity)

    staircase_bounds = (
        compute_bound(apply_staircase(k), k * capacity)
        for k in range(1, _MAX_STEPS + 1)
    )
    return max(compute_bound(sizes, capacity), *staircase_bounds)


def pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack the ``doc_id, piece, length`` rows of one ``partition`` and compute its lower bound."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _build_packing_table(pieces, bins, pieces["partition"][0].as_py(), capacity)


def repack_partition_pair(pieces: pa.Table, capacity: int) -> pa.Table:
    """Combine and repack the pieces from the underfilled bins of two packed partitions.

    The new packing is used only if it needs fewer bins. The fuller bins then go to one partition,
    which is likely to reach its lower bound, and the rest to the other. Both bounds are recomputed.
    """
    pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    lengths = pieces["length"].to_numpy()
    partitions = pieces["partition"].to_numpy()
    lower_id = int(partitions.min())
    upper_id = int(partitions.max())
    if lower_id == upper_id:
        return pieces
    bins = pieces["bin"].to_numpy() * 2 + (partitions == upper_id)
    repack_mask = np.bincount(bins, lengths)[bins] < capacity
    repacked = best_fit_decreasing(lengths[repack_mask], capacity)
    if len(np.unique(repacked)) < len(np.unique(bins[repack_mask])):
        bins[repack_mask] = bins.max() + 1 + repacked

    bins_by_load = np.argsort(np.bincount(bins, lengths), kind="stable")
    n_pieces_before = lengths_to_bounds(np.bincount(bins)[bins_by_load])[:-1]
    lower_mask = np.isin(bins, bins_by_load[2 * n_pieces_before < len(bins)])
    return pa.concat_tables(
        _build_packing_table(pieces.filter(mask), bins[mask], partition, capacity)
        for partition, mask in ((lower_id, lower_mask), (upper_id, ~lower_mask))
    )


def _build_packing_table(
    pieces: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Return the pieces with ``bin``, ``offset`` and the partition's bin count and lower bound."""
    order = np.argsort(bins, kind="stable")
    _, bin_starts, bins = np.unique(bins[order], return_index=True, return_inverse=True)
    lengths = pieces["length"].to_numpy()[order]
    offsets = lengths_to_bounds(lengths)[:-1]
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(order),
            "piece": pieces["piece"].take(order),
            "length": lengths,
            "partition": np.full(len(order), partition),
            "bin": bins,
            "offset": offsets - offsets[bin_starts][bins],
            "n_bins": np.full(len(order), len(bin_starts)),
            "lower_bound": np.full(len(order), lower_bound(lengths, capacity)),
        }
    )
