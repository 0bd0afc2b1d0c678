"""An FM-index over symbol sequences, with vectorized multi-pattern search."""

import numpy as np

from cotaste.llm.kernels.arrays import lengths_to_bounds, parent_indices
from cotaste.llm.kernels.suffixes import suffix_array


class WaveletTree:
    """An integer sequence stored as one bit vector per level, with one bit per value.

    Uses the wavelet matrix layout of Claude, Navarro and Ordóñez (2015): each level moves its zeros
    to the front of the next, so descending a level needs one rank query and no node boundaries.
    """

    def __init__(self, values: np.ndarray, n_values: int):
        self._levels = []
        for bit in reversed(range(n_values.bit_length())):
            is_one = (values & (1 << bit)) != 0
            padded = np.append(is_one, np.zeros(64 - len(values) % 64, bool))
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            cumulative_ones = np.cumsum(np.bitwise_count(blocks), dtype=np.int32)
            self._levels.append(
                (bit, blocks, cumulative_ones, len(values) - int(cumulative_ones[-1]))
            )
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])

    @property
    def n_bytes(self) -> int:
        return sum(
            blocks.nbytes + counts.nbytes for _, blocks, counts, _ in self._levels
        )

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's leaf offset plus its rank at the corresponding position."""
        for bit, blocks, cumulative_ones, n_zeros in self._levels:
            ones = self._rank(blocks, cumulative_ones, positions)
            positions = np.where(values & (1 << bit), n_zeros + ones, positions - ones)
        return positions

    def holds_less(self, values: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Return whether each span, a (start, stop) column, has an element less than its value."""
        found = np.zeros(len(values), bool)
        for bit, blocks, cumulative_ones, n_zeros in self._levels:
            ones = self._rank(blocks, cumulative_ones, spans)
            zeros = spans - ones
            is_one = (values & (1 << bit)) != 0
            found |= is_one & (zeros[0] < zeros[1])
            spans = np.where(is_one, n_zeros + ones, zeros)
        return found

    @staticmethod
    def _rank(
        blocks: np.ndarray, cumulative_ones: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        block_indices = positions >> 6
        remaining_bits = blocks.take(block_indices) >> (positions & 63).view(np.uint64)
        return cumulative_ones.take(block_indices) - np.bitwise_count(remaining_bits)


class FMIndex:
    """An index for backward search over the sequences delimited by ``bounds``.

    Stores two wavelet trees: one for the Burrows-Wheeler transform and one for the sequence ID of
    each sorted suffix. Neither the text nor its suffix array is retained.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, n_symbols: int):
        n_sequences = len(bounds) - 1
        text = np.insert(symbols, bounds[1:], n_symbols + np.arange(n_sequences))
        suffix_order = suffix_array(text)
        sequence_ids = parent_indices(bounds + np.arange(len(bounds))).astype(np.int32)
        self._size = len(text)
        self._transform = WaveletTree(
            np.minimum(text[suffix_order - 1], n_symbols), n_symbols
        )
        self._sequences = WaveletTree(sequence_ids[suffix_order], n_sequences)
        suffix_offsets = lengths_to_bounds(np.bincount(symbols, minlength=n_symbols))[
            :-1
        ]
        leaf_offsets = self._transform.descend(
            np.arange(n_symbols), np.zeros(n_symbols, np.int64)
        )
        self._leaf_to_suffix = (suffix_offsets - leaf_offsets).astype(np.int32)

    @property
    def n_bytes(self) -> int:
        return (
            self._transform.n_bytes
            + self._sequences.n_bytes
            + self._leaf_to_suffix.nbytes
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        sequence_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest matching suffix of each ``symbols[start:stop]``.

        A pattern only matches sequences whose ID is less than its entry in ``sequence_limits``.
        """
        lengths = np.zeros(len(stops), np.int64)
        active = np.flatnonzero(starts < stops)
        spans = np.repeat([[0], [self._size]], len(active), axis=1)
        while len(active):
            symbol = symbols[stops[active] - lengths[active] - 1]
            spans = (
                self._transform.descend(symbol, spans) + self._leaf_to_suffix[symbol]
            )
            has_match = self._sequences.holds_less(sequence_limits[active], spans)
            lengths[active] += has_match
            can_extend = has_match & (lengths[active] < stops[active] - starts[active])
            active = active[can_extend]
            spans = spans.compress(can_extend, axis=1)
        return lengths
