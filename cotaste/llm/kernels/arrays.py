"""Utilities for ragged arrays, stored as flat values plus row offsets (``bounds``)."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_rows(
    values: np.ndarray, bounds: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row with ``ufunc`` (sum by default). Empty rows reduce to zero."""
    non_empty = bounds[:-1] < bounds[1:]
    reduced = ufunc.reduceat(values, bounds[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that differ from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all columns."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def sort_and_group(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and equal-row group bounds for non-negative integer columns."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    order = np.argsort(keys)
    return order, run_bounds(keys[order])


def find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_to_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Map hashes to buckets in ``range(n_buckets)``, preserving their order."""
    return (((hashes >> 32) * np.asarray(n_buckets, np.uint64)) >> 32).view(np.int64)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. Oversized rows get their own."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Return a list column's row bounds within its flattened values, treating nulls as empty."""
    return lengths_to_bounds(lists.value_lengths().fill_null(0).to_numpy())


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a list column."""
    return lists.flatten().to_numpy(zero_copy_only=False), list_bounds(lists)


def concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return to_lists(lists.flatten(), list_bounds(lists)[bounds])


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to a binary column holding each row's raw bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(column: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a binary or string column, treating nulls as empty."""
    column = column.cast(pa.binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(column) + 1, column.offset * 4
    ).astype(np.int64)
    values = np.frombuffer(memoryview(data or b"")[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by ``key`` into tables of about ``n_rows``, never splitting a key."""
    buffer = None
    for batch in batches:
        incoming = pa.table(batch)
        buffer = incoming if buffer is None else pa.concat_tables([buffer, incoming])
        while len(buffer) > n_rows:
            split_index = (
                n_rows - 1 + run_bounds(buffer[key].to_numpy()[n_rows - 1 :])[1]
            )
            if split_index == len(buffer):
                break
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if buffer:
        yield buffer
