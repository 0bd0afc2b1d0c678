"""Accumulate and solve the ALS normal equations over blocks of ratings.

Each id's equations are packed into one row: the upper triangle of the matrix, the right-hand side,
the sum of squared ratings and the rating count.

After each step, every partition (``address``) sends a message (``parcel``) to every partition
group (``district``), a range of one or more partitions. The message's ``vectors`` are the factors
needed by that group's ratings, sorted by id. Their ``ids`` are included only if several partitions
share the message and must select from it. The message also holds the sender's partial
``equations`` for the group's ``hot_ids`` and, for implicit feedback, its partial Gram matrix
(``background``). When messages are shared, vectors needed by all groups go in one common message.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cotaste.kernels.vectors import solve_upper, to_lists, to_matrix

_NUMBERS = pa.list_(pa.float64())
_IDS = pa.list_(pa.int64())
_PLACES = pa.list_(pa.int32())

# Sentinel ``district`` for the message read by all partition groups. Only its vectors are used.
EVERY_DISTRICT = -1

BLOCK_SCHEMA = pa.schema(
    {
        "address": pa.int32(),
        "ids": _IDS,
        "counts": _PLACES,
        "other_places": _PLACES,
        "ratings": _NUMBERS,
        "route_places": _PLACES,
        "route_sizes": _PLACES,
        "pooled": _PLACES,
        "pooled_ids": _IDS,
        "pooled_districts": _PLACES,
        "wanted_ids": _IDS,
        "wanted_sizes": _PLACES,
    }
)
PARCEL_SCHEMA = pa.schema(
    {
        "district": pa.int32(),
        "sender": pa.int32(),
        "ids": pa.binary(),
        "vectors": pa.binary(),
        "hot_ids": _IDS,
        "equations": _NUMBERS,
        "background": _NUMBERS,
    }
)
SOLUTION_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_ratings": pa.int64(),
        "factors": _NUMBERS,
        "squared_error": pa.float64(),
        "penalty": pa.float64(),
    }
)


class Block(NamedTuple):
    """Ratings grouped by ascending ``ids``, with the number of ratings per id in ``counts``.

    Attributes:
        other_places: For each rating, the index of the other side's vector among those received.
        route_places: Indices into ``ids`` of the vectors to send, ordered by partition group.
        route_sizes: Number of vectors sent to each partition group.
        pooled: Indices of ratings whose other id is a hot key. These are pre-aggregated locally
            for the ``pooled_ids`` in the partition groups ``pooled_districts``.
        wanted_ids: Ids of the vectors the whole partition needs, ordered by sender.
            Populated only in the partition's first block, and only when messages are shared.
        wanted_sizes: Number of vectors needed from each sender.
    """

    ids: np.ndarray
    counts: np.ndarray
    other_places: np.ndarray
    ratings: np.ndarray
    route_places: np.ndarray
    route_sizes: np.ndarray
    pooled: np.ndarray
    pooled_ids: np.ndarray
    pooled_districts: np.ndarray
    wanted_ids: np.ndarray
    wanted_sizes: np.ndarray

    def places(self) -> np.ndarray:
        """Return each rating's index into ``ids``."""
        return np.repeat(np.arange(len(self.ids)), self.counts)


class AlsHalfStep(NamedTuple):
    """Half of an ALS iteration: solves for one side's factors with the other side held fixed."""

    rank: int
    regularization: float
    confidence: float | None
    n_districts: int

    def equations(
        self,
        id_indices: np.ndarray,
        n_ids: int,
        fixed_vectors: np.ndarray,
        ratings: np.ndarray,
    ) -> np.ndarray:
        """Sum the normal equation terms per id, given each rating's id index and fixed vector."""
        weighted = factors = np.ascontiguousarray(fixed_vectors.T)
        targets = ratings
        if self.confidence is not None:
            weighted, targets = (
                factors * (self.confidence * ratings),
                1 + self.confidence * ratings,
            )
        matrix = (weighted[i] * factors[j] for i, j in zip(*np.triu_indices(self.rank)))
        terms = chain(
            matrix, factors * targets, [ratings * ratings, np.ones(len(id_indices))]
        )
        return np.stack(
            [np.bincount(id_indices, term, n_ids) for term in terms],
            axis=1,
            dtype=float,
        )

    def solve(self, equations: np.ndarray, background: np.ndarray) -> np.ndarray:
        """Solve each row of fully aggregated normal equations for its factor vector."""
        upper, rhs, _, n_ratings = self._parts(equations)
        ridge = self.regularization * n_ratings * self._diagonal()
        return solve_upper(upper + background + ridge, rhs)

    def losses(
        self, equations: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared error and both sides' L2 penalty per solved id, for explicit ALS."""
        upper, rhs, sum_squares, n_ratings = self._parts(equations)
        solved_penalty = self.regularization * (n_ratings * vectors * vectors).sum(
            axis=1
        )
        squared_error = sum_squares[:, 0] - (vectors * rhs).sum(axis=1) - solved_penalty
        fixed_penalty = self.regularization * upper[:, self._diagonal()].sum(axis=1)
        return np.maximum(squared_error, 0), solved_penalty + fixed_penalty

    def _parts(self, equations: np.ndarray) -> list[np.ndarray]:
        return np.split(equations, [-self.rank - 2, -2, -1], axis=1)

    def _diagonal(self) -> np.ndarray:
        return np.equal(*np.triu_indices(self.rank))


def pack_blocks(
    rows: pa.Table, ratings_per_block: int, n_partitions: int, group_size: int
) -> pa.Table:
    """Pack a partition's ``id, other_id, other_address, rating, is_pooled`` into one row per block.

    A row with a null ``other_id`` only routes the id's vector to ``other_address``.
    """
    rows = rows.sort_by([("id", "ascending"), ("other_id", "ascending")])
    ids, other_partitions, ratings, is_pooled = (
        rows[name].to_numpy() for name in ("id", "other_address", "rating", "is_pooled")
    )
    is_rated = rows["other_id"].is_valid().to_numpy()
    other_ids = rows["other_id"].fill_null(0).to_numpy()
    requested_ids, first_indices, inverse = np.unique(
        other_ids[is_rated], return_index=True, return_inverse=True
    )
    senders = other_partitions[is_rated][first_indices]
    sender_order = senders.argsort(kind="stable")
    other_indices = np.zeros(len(rows), np.int32)
    other_indices[is_rated] = sender_order.argsort()[inverse]

    def build_block(row_slice: slice) -> Block:
        unique_ids, id_indices = np.unique(ids[row_slice], return_inverse=True)
        rated_mask = is_rated[row_slice]
        pooled_mask = is_pooled[row_slice]
        dest_groups = other_partitions[row_slice].astype(np.int64) // group_size
        request_slice = slice(None if group_size > 1 and row_slice.start == 0 else 0)
        routes = np.sort((dest_groups * len(unique_ids) + id_indices)[~pooled_mask])
        route_groups, route_indices = np.divmod(
            routes[np.diff(routes, prepend=-1) > 0], len(unique_ids)
        )
        return Block(
            unique_ids,
            np.bincount(id_indices[rated_mask], minlength=len(unique_ids)),
            other_indices[row_slice][rated_mask],
            ratings[row_slice][rated_mask],
            route_indices,
            np.bincount(route_groups, minlength=n_partitions // group_size),
            np.flatnonzero(pooled_mask[rated_mask]),
            other_ids[row_slice][pooled_mask],
            dest_groups[pooled_mask],
            requested_ids[sender_order[request_slice]],
            np.bincount(senders, minlength=n_partitions)[request_slice],
        )

    def to_row(block: Block) -> pa.Table:
        lists = [to_lists(values, [len(values)]) for values in block]
        return pa.table([rows["address"][:1], *lists], BLOCK_SCHEMA.names).cast(
            BLOCK_SCHEMA
        )

    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    boundaries = [
        *starts[np.diff(starts // ratings_per_block, prepend=-1) > 0],
        len(ids),
    ]
    return pa.concat_tables(
        to_row(build_block(slice(*bounds))) for bounds in pairwise(boundaries)
    )


def post_model(blocks: pa.Table, model: pa.Table, step: AlsHalfStep) -> pa.Table:
    """Build a partition's messages from ``id, factors`` rows for exactly the ids in its blocks."""
    vectors = to_matrix(model.sort_by("id")["factors"])
    unpacked = _unpack_blocks(blocks)
    ends = np.cumsum([len(block.ids) for block in unpacked])
    return _build_messages(blocks, zip(unpacked, np.split(vectors, ends)), step)


def post_solved(blocks: pa.Table, parcels: pa.Table, step: AlsHalfStep) -> pa.Table:
    """Solve for a partition's factors from its incoming messages and return its outgoing ones."""
    if not len(blocks):
        return PARCEL_SCHEMA.empty_table()
    solved = ((block, vectors) for block, _, vectors in _solve(blocks, parcels, step))
    return _build_messages(blocks, solved, step)


def solution_rows(blocks: pa.Table, parcels: pa.Table, step: AlsHalfStep) -> pa.Table:
    """Solve for a partition's factors and return them as ``SOLUTION_SCHEMA`` rows."""
    batches = []
    for block, equations, vectors in _solve(blocks, parcels, step):
        factors = to_lists(vectors.ravel(), np.full(*vectors.shape))
        columns = [block.ids, equations[:, -1].astype(np.int64), factors]
        columns += step.losses(equations, vectors)
        batches.append(pa.record_batch(columns, schema=SOLUTION_SCHEMA))
    return pa.Table.from_batches(batches, SOLUTION_SCHEMA)


def read_shared(
    kernel: Callable[[pa.Table, pa.Table, AlsHalfStep], pa.Table],
    step: AlsHalfStep,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run ``kernel`` on one partition's ``block`` rows and its group's shared ``parcel`` rows.

    Messages are filtered to the vectors this partition needs as they stream in, to avoid holding
    them all in memory.
    """
    blocks, pending, requested_ids, vectors_by_sender, partials_by_sender = (
        [],
        [],
        None,
        {},
        {},
    )
    for batch in batches:
        for block in _split_into_rows(batch["block"]):
            blocks.append(block)
            if len(sizes := _flatten_to_numpy(block["wanted_sizes"])):
                requested_ids = np.split(
                    _flatten_to_numpy(block["wanted_ids"]), np.cumsum(sizes)
                )
                vectors_by_sender = {
                    i: np.full((size, step.rank), np.nan)
                    for i, size in enumerate(sizes)
                }
        pending += _split_into_rows(batch["parcel"])
        while requested_ids and pending:
            message = pending.pop()
            sender = message["sender"][0].as_py()
            _fill_requested_vectors(
                message, requested_ids[sender], vectors_by_sender[sender]
            )
            if message["district"][0].as_py() != EVERY_DISTRICT:
                partials_by_sender[sender] = message.drop_columns(
                    ["ids", "vectors"]
                ).take([0])
    if blocks:
        messages = pa.concat_tables(
            partials.append_column(
                "vectors", pa.array([vectors_by_sender.pop(sender).tobytes()])
            )
            for sender, partials in partials_by_sender.items()
        )
        yield from kernel(pa.concat_tables(blocks), messages, step).to_batches()


def _split_into_rows(structs: pa.StructArray) -> list[pa.Table]:
    rows = pa.Table.from_struct_array(structs.drop_null())
    return [rows.slice(i, 1) for i in range(len(rows))]


def _fill_requested_vectors(
    message: pa.Table, requested_ids: np.ndarray, out: np.ndarray
) -> None:
    """Copy matching vectors from ``message`` into ``out``: a row per id, NaN until filled."""
    vectors = np.frombuffer(message["vectors"][0].as_buffer()).reshape(-1, out.shape[1])
    if len(vectors):
        ids = _unpack_ids(message["ids"][0].as_buffer(), len(vectors))
        missing = np.flatnonzero(np.isnan(out[:, 0]))
        indices = np.searchsorted(ids[:-1], requested_ids[missing])
        found = np.flatnonzero(ids[indices] == requested_ids[missing])
        out[missing[found]] = vectors.take(indices[found], axis=0)


def _pack_ids(ids: np.ndarray) -> bytes:
    """Delta-encode and compress ascending ``ids``."""
    return pa.compress(np.diff(ids, prepend=0).tobytes(), "zstd", asbytes=True)


def _unpack_ids(packed: pa.Buffer, n_ids: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 8 * n_ids, "zstd"), np.int64).cumsum()


def _unpack_blocks(blocks: pa.Table) -> list[Block]:
    rows = zip(*(blocks[name] for name in Block._fields))
    unpacked = (Block(*(cell.values.to_numpy() for cell in row)) for row in rows)
    return sorted(unpacked, key=lambda block: block.ids[0])


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _solve(
    blocks: pa.Table, parcels: pa.Table, step: AlsHalfStep
) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """Yield each block with its fully aggregated normal equations and solved factor vectors."""
    parcels = pa.concat_tables(
        parcels.slice(i, 1) for i in parcels["sender"].to_numpy().argsort()
    )
    fixed_vectors = np.concatenate(
        [np.frombuffer(payload.as_buffer()) for payload in parcels["vectors"]]
    )
    fixed_vectors = fixed_vectors.reshape(-1, step.rank)
    gram = to_matrix(parcels["background"]).sum(axis=0)
    hot_ids = _flatten_to_numpy(parcels["hot_ids"])
    partials = _flatten_to_numpy(parcels["equations"])
    for block in _unpack_blocks(blocks):
        other_vectors = fixed_vectors.take(block.other_places, axis=0)
        equations = step.equations(
            block.places(), len(block.ids), other_vectors, block.ratings
        )
        in_block = np.isin(hot_ids, block.ids)
        indices = np.searchsorted(block.ids, hot_ids[in_block])
        np.add.at(
            equations, indices, partials.reshape(-1, equations.shape[1])[in_block]
        )
        yield block, equations, step.solve(equations, gram)


def _route_vectors(block: Block, is_shared: bool) -> dict[int, np.ndarray]:
    """Map each destination partition group to the indices of the block's vectors to send to it."""
    routes = dict(
        enumerate(np.split(block.route_places, np.cumsum(block.route_sizes)[:-1]))
    )
    if not is_shared:
        return routes
    needed_by_all = np.bincount(block.route_places, minlength=len(block.ids)) == len(
        routes
    )
    group_routes = {
        group: indices[~needed_by_all[indices]] for group, indices in routes.items()
    }
    return {**group_routes, EVERY_DISTRICT: np.flatnonzero(needed_by_all)}


def _build_messages(
    blocks: pa.Table, solved: Iterable[tuple[Block, np.ndarray]], step: AlsHalfStep
) -> pa.Table:
    sender = blocks["address"][0]
    is_shared = len(_flatten_to_numpy(blocks["wanted_sizes"])) > 0
    gram, routed, partials = np.zeros((step.rank, step.rank)), [], []
    for block, vectors in solved:
        if step.confidence is not None:
            gram += vectors.T @ vectors
        routes = _route_vectors(block, is_shared)
        routed.append((block, vectors, routes))
        ids, first_indices, id_indices = np.unique(
            block.pooled_ids, return_index=True, return_inverse=True
        )
        fixed_vectors = vectors[block.places()[block.pooled]]
        sums = step.equations(
            id_indices, len(ids), fixed_vectors, block.ratings[block.pooled]
        )
        partials.append((block.pooled_districts[first_indices], ids, sums))
    dest_groups, hot_ids, equations = map(np.concatenate, zip(*partials))

    def build_message(group: int) -> pa.RecordBatch:
        payloads = (
            vectors.take(routes[group], axis=0).tobytes()
            for _, vectors, routes in routed
        )
        payload_ids = [
            block.ids[routes[group]] for block, _, routes in routed if is_shared
        ]
        message = {
            "district": group,
            "sender": sender.as_py(),
            "ids": _pack_ids(np.concatenate(payload_ids)) if is_shared else b"",
            "vectors": b"".join(payloads),
            "hot_ids": hot_ids[dest_groups == group],
            "equations": equations[dest_groups == group].ravel(),
            "background": gram[np.triu_indices(step.rank)],
        }
        return pa.RecordBatch.from_pylist([message], PARCEL_SCHEMA)

    groups = [EVERY_DISTRICT] * is_shared + list(range(step.n_districts))
    return pa.Table.from_batches(map(build_message, groups))
