"""Pack numeric columns into compressed binary messages to reduce shuffle size.

A row of four small numbers takes over forty bytes in a shuffle, but about seven when packed.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from cotaste.llm.kernels.arrays import slices_by_size, run_bounds

SCHEMA = "address bigint, sender bigint, size bigint, payload binary"

_ROWS_PER_CHUNK = 1_000_000


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize and compress columns, which may differ in length.

    Values are split into byte streams, omitting high bytes that are always zero. Float columns
    are dictionary-encoded because their values tend to repeat in this workload.
    """
    metadata, buffers = [], []
    for column in columns:
        dictionary = np.zeros(0)
        if column.dtype.kind == "f":
            encoded = pa.array(column).dictionary_encode()
            column = encoded.indices.to_numpy()
            dictionary = encoded.dictionary.to_numpy()
        values = np.ascontiguousarray(column, "<i8")
        byte_width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        metadata += [len(values), byte_width, len(dictionary)]
        buffers += [
            values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes(),
            dictionary.tobytes(),
        ]
    header = np.array([len(columns), *metadata], "<i4").tobytes()
    return header + pa.compress(b"".join(buffers), "zstd", asbytes=True)


def unpack(payload: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the output of ``pack``. Integer columns are returned as int64."""
    data = payload.as_buffer()
    n_columns = int(np.frombuffer(data, "<i4", 1)[0])
    metadata = np.frombuffer(data, "<i4", 3 * n_columns, 4).reshape(-1, 3).tolist()
    n_bytes = sum(
        length * byte_width + 8 * n_distinct
        for length, byte_width, n_distinct in metadata
    )
    remaining = np.frombuffer(
        pa.decompress(data[4 + 12 * n_columns :], n_bytes, "zstd"), np.uint8
    )
    columns = []
    for length, byte_width, n_distinct in metadata:
        values = np.zeros((length, 8), np.uint8)
        for byte in range(byte_width):
            values[:, byte], remaining = remaining[:length], remaining[length:]
        dictionary = remaining[: 8 * n_distinct].copy().view(float)
        remaining = remaining[8 * n_distinct :]
        values = values.view("<i8").ravel()
        columns.append(dictionary[values] if n_distinct else values)
    return columns


def build_messages(
    sender: int, span: int, addresses: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Pack rows into one message per ``span`` consecutive addresses, preserving order in each."""
    buckets = addresses // span
    relative_buckets = buckets - (buckets.min() if len(buckets) else 0)
    order = np.argsort(
        relative_buckets.astype(np.min_scalar_type(relative_buckets.max(initial=0))),
        kind="stable",
    )
    buckets, columns = buckets[order], [
        column[order] for column in (addresses, *columns)
    ]
    bounds = run_bounds(buckets)
    payloads = [
        pack([column[start:stop] for column in columns])
        for start, stop in zip(bounds, bounds[1:])
    ]
    return pa.record_batch(
        {
            "address": buckets[bounds[:-1]],
            "sender": np.full(len(payloads), sender),
            "size": np.diff(bounds),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def chunk_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split message batches by unpacked row count to limit memory use at any compression ratio."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slices_by_size(batch["size"].to_numpy(), _ROWS_PER_CHUNK)
        )


def unpack_messages(
    messages: pa.Table | pa.RecordBatch, with_addresses: bool = False
) -> list[np.ndarray]:
    """Unpack one or more messages and concatenate their corresponding columns."""
    unpacked = [
        unpack(payload)[0 if with_addresses else 1 :] for payload in messages["payload"]
    ]
    return [np.concatenate(parts) for parts in zip(*unpacked)]
