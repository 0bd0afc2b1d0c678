"""Columnar compression for rows shuffled between tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# A task flushes its buffered batches once they reach this many bytes.
HELD_BYTES = 32 << 20


def pack_bundles(
    target: str, by: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress all input rows into ``target, bundle`` rows, with each bundle sorted by ``by``."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= HELD_BYTES:
            yield _bundle_by_target(pa.Table.from_batches(buffered), target, by)
            buffered, n_bytes = [], 0
    if buffered:
        yield _bundle_by_target(pa.Table.from_batches(buffered), target, by)


def unpack_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of ``pack_bundles`` back into the original rows."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for bundle in batch["bundle"]:
            yield from pa.ipc.open_stream(bundle.as_py(), options=options)


def _bundle_by_target(rows: pa.Table, target: str, by: str) -> pa.RecordBatch:
    rows, targets = rows.combine_chunks(), rows[target].to_numpy()
    order = np.argsort(rows[by].to_numpy())
    order = order[np.argsort(targets[order], kind="stable")]
    starts = np.flatnonzero(np.diff(targets[order], prepend=-1))
    bundles = [
        _serialize_compressed(rows.take(indices))
        for indices in np.split(order, starts[1:])
    ]
    return pa.record_batch({target: targets[order[starts]], "bundle": bundles})


def _serialize_compressed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()
