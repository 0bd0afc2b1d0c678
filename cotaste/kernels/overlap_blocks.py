"""Sparse matrix products over packed blocks, each holding all entries for a subset of ids."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa

from cotaste.kernels.bundles import unpack_bundles
from cotaste.kernels.overlaps import Columns, Overlaps, TileSide, Tile, hub_column_name
from cotaste.kernels.vectors import to_lists

BLOCK_SCHEMA = "block int, entries binary"


def pack_block(
    hubs: Sequence[int], bundles: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress one block's entries into a single row, pivoting hot keys (``hubs``) into columns."""
    batches = list(unpack_bundles(bundles))
    if not batches:
        return
    block_id = batches[0]["block"][0].as_py()
    rows = pa.Table.from_batches(batches)
    ids, inverse = np.unique(rows["id"].to_numpy(), return_inverse=True)
    keys = rows["key"].to_numpy()
    order = np.argsort(keys)
    order = order[~np.isin(keys, hubs)[order]]
    if not len(order):
        return
    unique_keys, lengths = np.unique(keys[order], return_counts=True)
    id_indices = inverse[order].astype(np.int32)
    arrays = {
        "id": ids,
        "key": unique_keys,
        "_lengths": lengths.astype(np.int32),
        "_number": id_indices,
    }
    for name in rows.drop_columns(["block", "id", "key"]).column_names:
        values = rows[name].to_numpy()
        arrays[name] = values[order]
        for hub_index, hub in enumerate(hubs):
            hub_values = np.full(len(ids), np.nan)
            hub_values[inverse[keys == hub]] = values[keys == hub]
            arrays[hub_column_name(name, hub_index)] = hub_values[id_indices]
    row = pa.record_batch(
        {name: to_lists(array, [len(array)]) for name, array in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write_batch(row)
    packed = [sink.getvalue().to_pybytes()]
    yield pa.record_batch(
        {"block": pa.array([block_id], pa.int32()), "entries": packed}
    )


class Block(TileSide):
    """Deserialized ``pack_block`` output, with entries grouped by ascending ``keys``."""

    def __init__(self, packed: pa.BinaryScalar):
        options = pa.ipc.IpcReadOptions(use_threads=False)
        row = pa.ipc.open_stream(packed.as_buffer(), options=options).read_next_batch()
        self.columns = {
            name: row[name].flatten().to_numpy() for name in row.schema.names
        }
        unique_ids = self.columns.pop("id")
        self.keys = self.columns.pop("key")
        self.lengths = self.columns.pop("_lengths").astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.number = self.columns.pop("_number").astype(np.int64)
        self.ids = unique_ids[self.number]
        self.n_ids = len(unique_ids)

    @cached_property
    def key(self) -> np.ndarray:
        """The join key of each entry."""
        return np.repeat(self.keys, self.lengths)


class BlockTile(Tile):
    """A tile that joins a left and a right block on their keys."""

    def __init__(self, left: Block, right: Block, hubs: Sequence[int]):
        self.left = left
        self.right = right
        self.key = left.key
        self.hubs = np.array(hubs, dtype=np.int64)
        key_indices = np.searchsorted(right.keys[:-1], left.keys)
        n_matches = np.where(
            right.keys[key_indices] == left.keys, right.lengths[key_indices], 0
        )
        self._first_match = np.repeat(right.starts[key_indices], left.lengths)
        self._n_matches = np.repeat(n_matches, left.lengths)


def reduce_blocks(
    reducer: Callable[[Overlaps], Columns],
    names: Sequence[str],
    hubs: Sequence[int],
    min_keys: int,
    pairing: str,
    condense: Callable[[Columns], Columns] | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``reducer`` to the overlaps in ``block, left, right`` rows and select ``names``."""

    def reduce_tile(left: Block, right: pa.BinaryScalar) -> Iterator[Columns]:
        return map(
            reducer, BlockTile(left, Block(right), hubs).chunks(min_keys, pairing)
        )

    def combine(parts: list[Columns]) -> Columns:
        return condense(
            {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
        )

    def count_rows(parts: list[Columns]) -> int:
        return sum(len(part[names[0]]) for part in parts)

    def reduce_left_block(rows: Iterable[tuple]) -> Iterator[Columns]:
        left, combined, pending = None, [], []
        for _, packed_left, right in rows:
            left = left or Block(packed_left)
            if condense is None:
                yield from reduce_tile(left, right)
                continue
            pending += reduce_tile(left, right)
            # Amortize sorting: recombine only once pending rows outnumber the combined ones.
            if count_rows(pending) > count_rows(combined):
                combined = [combine(combined + pending)]
                pending = []
        yield from [combine(combined + pending)] if pending else combined

    rows = (
        row
        for batch in batches
        for row in zip(batch["block"], batch["left"], batch["right"])
    )
    for _, block_rows in groupby(rows, lambda row: row[0].as_py()):
        for columns in reduce_left_block(block_rows):
            yield pa.RecordBatch.from_pydict(columns).select(names)
