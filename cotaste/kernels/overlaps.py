"""Group the join matches in one tile of a sparse matrix product by id pair."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

# Matches processed per chunk; small enough for the arrays to stay in the CPU cache.
CHUNK_MATCHES = 1 << 15

# Pairing modes: all pairs, left id != right id, or left id < right id.
ANY = "any"
DIFFERENT = "different"
ASCENDING = "ascending"

Columns = dict[str, np.ndarray]


def hub_column_name(value: str, hub_index: int) -> str:
    """Return the name of the column holding each id's ``value`` for a hub (hot key)."""
    return f"{value}_at_{hub_index}"


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _sort_with_indices(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative ``codes`` and return them with their original indices.

    If the indices can be packed into the low bits, use a plain sort, twice as fast as argsort.
    """
    index_bits = len(codes).bit_length()
    if int(codes.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(codes)
        return codes[order], order
    packed = np.sort(codes << index_bits | np.arange(len(codes)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


class TileSide:
    """Flattened entries for one side of a tile. ``number`` is the dense rank of each entry's id."""

    def __init__(self, entries: pa.ChunkedArray):
        entries = entries.combine_chunks()
        self.lengths = entries.field("id").value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.columns = {
            field.name: entries.field(field.name)
            .flatten()
            .to_numpy(zero_copy_only=False)
            for field in entries.type
        }
        self.ids = self.columns.pop("id")
        encoded = pa.array(self.ids).dictionary_encode()
        self.n_ids = len(encoded.dictionary)
        self.number = (
            encoded.dictionary.to_numpy()
            .argsort()
            .argsort()[encoded.indices.to_numpy()]
        )

    @cached_property
    def by_id(self) -> np.ndarray:
        """The indices that sort the entries by id."""
        return np.argsort(self.number)

    def gather(
        self, value: str, entries: np.ndarray, first_entries: np.ndarray, n_hubs: int
    ) -> np.ndarray:
        """Gather ``value`` at ``entries``, then each hub's ``value`` at ``first_entries``."""
        hub_values = [
            self.columns[hub_column_name(value, i)][first_entries]
            for i in range(n_hubs)
        ]
        return np.concatenate([self.columns[value][entries], *hub_values])


class Overlaps:
    """A batch of (left id, right id) pairs, each with every key the two ids may share.

    ``left_id`` and ``right_id`` have one element per pair. ``pair``, ``key()``, ``left(value)``
    and ``right(value)`` have one per slot, a (pair, key) combination. A pair has one slot per
    shared non-hub key and one per hub (hot key). A value is NaN if the id has none for that key.
    """

    def __init__(
        self,
        tile: "Tile",
        left_indices: np.ndarray,
        right_indices: np.ndarray,
        lengths: np.ndarray,
    ):
        self._tile = tile
        self._lefts = left_indices
        self._rights = right_indices
        self._lengths = lengths
        self._starts = np.cumsum(lengths) - lengths
        self._left_leads, self._right_leads = (
            left_indices[self._starts],
            right_indices[self._starts],
        )
        self.left_id = tile.left.ids[self._left_leads]
        self.right_id = tile.right.ids[self._right_leads]
        pair_indices = np.arange(len(lengths))
        self.pair = np.concatenate(
            [np.repeat(pair_indices, lengths), np.tile(pair_indices, len(tile.hubs))]
        )

    def __len__(self) -> int:
        return len(self._lengths)

    def key(self) -> np.ndarray:
        """Return the join key of each slot."""
        return np.concatenate(
            [self._tile.key[self._lefts], np.repeat(self._tile.hubs, len(self))]
        )

    def left(self, value: str) -> np.ndarray:
        """Return the left id's ``value`` for each slot."""
        return self._tile.left.gather(
            value, self._lefts, self._left_leads, len(self._tile.hubs)
        )

    def right(self, value: str) -> np.ndarray:
        """Return the right id's ``value`` for each slot."""
        return self._tile.right.gather(
            value, self._rights, self._right_leads, len(self._tile.hubs)
        )

    def count(self, slots: np.ndarray) -> np.ndarray:
        """Count the selected slots per pair."""
        return np.bincount(self.pair[slots], minlength=len(self))

    def where(self, mask: np.ndarray) -> "Overlaps":
        """Return the pairs for which ``mask`` is true."""
        pair_indices = np.flatnonzero(mask)
        matches = concat_ranges(self._starts[pair_indices], self._lengths[pair_indices])
        left_indices = self._lefts[matches]
        right_indices = self._rights[matches]
        return Overlaps(
            self._tile, left_indices, right_indices, self._lengths[pair_indices]
        )


class Tile:
    """Rows of ``key, left, right`` whose left and right entries are cross-joined within each row.

    Each side is a struct of parallel lists: ``id`` and the value columns.
    """

    def __init__(self, rows: pa.Table, hubs: Sequence[int]):
        self.left = TileSide(rows["left"])
        self.right = TileSide(rows["right"])
        self.hubs = np.array(hubs, dtype=np.int64)
        row_indices = np.repeat(np.arange(len(rows)), self.left.lengths)
        self.key = rows["key"].to_numpy()[row_indices]
        self._first_match, self._n_matches = (
            self.right.starts[row_indices],
            self.right.lengths[row_indices],
        )

    def chunks(self, min_keys: int, pairing: str) -> Iterator[Overlaps]:
        """Yield all pairs with at least ``min_keys`` slots, chunked by left id."""
        entries = self.left.by_id[(self._n_matches > 0)[self.left.by_id]]
        if not len(entries):
            return
        id_starts = np.flatnonzero(np.diff(self.left.number[entries], prepend=-1))
        cumulative_matches = np.cumsum(self._n_matches[entries])[id_starts]
        boundaries = id_starts[
            np.flatnonzero(np.diff(cumulative_matches // CHUNK_MATCHES)) + 1
        ]
        for chunk in np.split(entries, boundaries):
            overlaps = self._group(chunk, min_keys, pairing)
            if len(overlaps):
                yield overlaps

    def _group(self, entries: np.ndarray, min_keys: int, pairing: str) -> Overlaps:
        n_matches = self._n_matches[entries]
        left_indices = np.repeat(entries, n_matches)
        right_indices = concat_ranges(self._first_match[entries], n_matches)
        pair_codes = np.repeat(self.left.number[entries] * self.right.n_ids, n_matches)
        pair_codes += self.right.number[right_indices]
        pair_codes -= pair_codes.min()
        if pairing == ASCENDING:
            ascending = np.flatnonzero(
                self.left.ids[left_indices] < self.right.ids[right_indices]
            )
            left_indices = left_indices[ascending]
            right_indices = right_indices[ascending]
            pair_codes = pair_codes[ascending]
        pair_codes, order = _sort_with_indices(pair_codes)
        starts = np.flatnonzero(np.diff(pair_codes, prepend=-1))
        lengths = np.diff(starts, append=len(pair_codes))
        valid_pairs = np.flatnonzero(lengths >= min_keys - len(self.hubs))
        if pairing == DIFFERENT:
            first_matches = order[starts[valid_pairs]]
            valid_pairs = valid_pairs[
                self.left.ids[left_indices[first_matches]]
                != self.right.ids[right_indices[first_matches]]
            ]
        matches = order[concat_ranges(starts[valid_pairs], lengths[valid_pairs])]
        return Overlaps(
            self, left_indices[matches], right_indices[matches], lengths[valid_pairs]
        )


def _split_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever its ``tile`` column changes."""
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch["tile"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:stop] for start, stop in pairwise(boundaries))


def reduce_tiles(
    reducer: Callable[[Overlaps], Columns],
    names: Sequence[str],
    hubs: Sequence[int],
    min_keys: int,
    pairing: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``reducer`` to each tile's overlaps and select the columns in ``names``.

    Each tile's rows must be contiguous. Only one tile is held in memory at a time.
    """
    for _, tile_batches in groupby(
        _split_by_tile(batches), lambda batch: batch["tile"][0]
    ):
        for overlaps in Tile(pa.Table.from_batches(tile_batches), hubs).chunks(
            min_keys, pairing
        ):
            yield pa.RecordBatch.from_pydict(reducer(overlaps)).select(names)
