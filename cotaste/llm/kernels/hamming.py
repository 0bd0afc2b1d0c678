"""SimHash fingerprints and BK-tree forests for near-duplicate search by Hamming distance."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cotaste.llm.kernels.arrays import (
    lengths_to_bounds,
    from_binary,
    from_lists,
    parent_indices,
    slices_by_size,
    concat_ranges,
    to_lists,
)
from cotaste.llm.kernels.words import split_words

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1

# Each tree edge is stored on the child, encoded as ``parent * _N_DISTANCES + distance``.
_N_DISTANCES = 65

# Probes are batched to cap the worst-case number of tree nodes visited per batch.
_VISITS_PER_BATCH = 1 << 21


def compute_fingerprints(texts: pa.Array, shingle_size: int, seed: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes."""
    words, bounds = split_words(pc.ascii_lower(texts))
    data, offsets = from_binary(pc.binary_join_element_wise(words, "", " "))
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    text_indices = parent_indices(lengths_to_bounds(n_shingles))
    starts = concat_ranges(bounds[:-1], n_shingles)
    byte_stops = (
        offsets[np.minimum(starts + shingle_size, bounds[text_indices + 1])] - 1
    )
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, offsets[starts].tolist(), byte_stops.tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", len(starts)
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = np.hstack(bit_counts) * 2 > n_shingles[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_split_masks(bit_frequencies: pa.Array, n_blocks: int) -> pa.Array:
    """Build disjoint bit masks per bucket from the fraction of its fingerprints with each bit set.

    Bits are assigned round-robin, most balanced first, so the masks have similar selectivity.
    A bucket gets no masks unless splitting is expected to reduce its candidate pairs. Otherwise
    each mask fixes some of the varying bits, so recursive splitting terminates.
    """
    frequencies = from_lists(bit_frequencies)[0].reshape(-1, 64)
    collision_probs = frequencies**2 + (1 - frequencies) ** 2
    bits_by_balance = np.argsort(collision_probs, axis=1, kind="stable")
    blocks = [bits_by_balance[:, block::n_blocks] for block in range(n_blocks)]
    should_split = (
        sum(np.take_along_axis(collision_probs, bits, 1).prod(1) for bits in blocks) < 1
    )
    masks = np.column_stack([np.bitwise_or.reduce(1 << bits, 1) for bits in blocks])
    return to_lists(
        masks[should_split].ravel(), lengths_to_bounds(should_split * n_blocks)
    )


def build_trees(shards: pa.Array) -> pa.Array:
    """Build BK-tree edges for each list of fingerprints. The first entry is the root, marked -1.

    All trees are built together, one level at a time. Among the fingerprints pending at a node,
    the first at each distance becomes a child and the rest descend to that child.
    """
    fingerprints, bounds = from_lists(shards)
    roots = bounds[parent_indices(bounds)]
    edges = np.full(len(fingerprints), -1)
    pending = np.flatnonzero(np.arange(len(fingerprints)) != roots)
    parents = roots[pending]
    while len(pending):
        edge_keys = parents * _N_DISTANCES + hamming_distances(
            fingerprints[pending], fingerprints[parents]
        )
        edges[pending] = edge_keys - roots[pending] * _N_DISTANCES
        _, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        pending, parents = pending[children != pending], children[children != pending]
    return to_lists(edges.astype(np.int32), bounds)


class BKForest:
    """Searchable BK-trees from ``build_trees``, with each node's children sorted by distance."""

    def __init__(self, shards: pa.ListArray, edges: pa.ListArray):
        self._prints, self._bounds = from_lists(shards)
        local_edges = from_lists(edges)[0]
        children = np.flatnonzero(local_edges >= 0)
        keys = (
            local_edges + self._bounds[parent_indices(self._bounds)] * _N_DISTANCES
        )[children]
        order = np.argsort(keys)
        self._edges = keys[order]
        self._children = children[order]

    def within(
        self, radius: int, probes: np.ndarray, tree_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each probe's tree, yielding batches of (probe, node) indices within ``radius``.

        By the triangle inequality, a probe at distance ``d`` from a node only needs to follow the
        edges from ``d - radius`` to ``d + radius``.
        """
        for batch in slices_by_size(
            np.diff(self._bounds)[tree_indices], _VISITS_PER_BATCH
        ):
            probe_indices = np.arange(batch.start, batch.stop)
            nodes = self._bounds[tree_indices[batch]]
            matches = []
            while len(probe_indices):
                distances = hamming_distances(
                    probes[probe_indices], self._prints[nodes]
                )
                matches.append(
                    np.stack(
                        [probe_indices[distances <= radius], nodes[distances <= radius]]
                    )
                )
                min_keys = nodes * _N_DISTANCES + np.maximum(distances - radius, 0)
                max_keys = nodes * _N_DISTANCES + np.minimum(
                    distances + radius, _N_DISTANCES - 1
                )
                starts = np.searchsorted(self._edges, min_keys)
                n_edges = np.searchsorted(self._edges, max_keys, "right") - starts
                probe_indices = np.repeat(probe_indices, n_edges)
                nodes = self._children[concat_ranges(starts, n_edges)]
            yield tuple(np.hstack(matches))


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components joined by new edges. ``roots`` maps each node to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def find_spanning_edges(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Search each row's tree with its probes and connect the documents within ``radius``.

    Returns only a spanning forest of the connected components: at most one edge per document.
    """
    probes, probe_bounds = from_lists(batch["probe_prints"])
    id_arrays = [from_lists(batch[name])[0] for name in ("probe_ids", "ids")]
    doc_ids, doc_indices = np.unique(np.concatenate(id_arrays), return_inverse=True)
    roots = np.arange(len(doc_ids))
    forest = BKForest(batch["prints"], batch["edges"])
    for probe_indices, nodes in forest.within(
        radius, probes, parent_indices(probe_bounds)
    ):
        roots = _merge_components(
            roots, doc_indices[probe_indices], doc_indices[len(probes) + nodes]
        )
    has_parent = roots != np.arange(len(doc_ids))
    return pa.record_batch(
        {"high": doc_ids[has_parent], "low": doc_ids[roots[has_parent]]}
    )
