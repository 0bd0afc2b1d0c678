"""Task kernels for the n-gram model. Each processes one document block or one shard's messages."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotaste.llm.kernels import ngrams
from cotaste.llm.kernels.arrays import (
    lengths_to_bounds,
    hash_to_bucket,
    find,
    parent_indices,
    concat_ranges,
    reduce_rows,
    run_bounds,
    splitmix64,
    sort_and_group,
    to_lists,
)
from cotaste.llm.kernels.ngrams import Discount, Unigrams
from cotaste.llm.kernels.parcels import (
    unpack_messages,
    chunk_messages,
    pack,
    build_messages,
    unpack,
)
from cotaste.llm.kernels.words import Words, hash_strings

# Fixed-point scale: scores are summed as integer multiples of this so the sum is order-independent.
SCORE_UNIT = -(2.0**-32)

_ROWS_PER_AGGREGATION = 1_500_000
_EMPTY_ARRAY = np.zeros(0, np.int64)


class ShardLayout(NamedTuple):
    """Partitioning scheme that assigns n-grams to shards.

    The key is the word before the predicted one, so a whole backoff chain stays in one shard. Hot
    keys, with at least ``tokens_per_slice`` occurrences, are salted by the predicted word.
    """

    order: int
    n_shards: int
    tokens_per_slice: int

    def shard_of(
        self, block: "Block", previous: np.ndarray, predicted: np.ndarray
    ) -> np.ndarray:
        hashes = splitmix64(block.ids)
        n_slices = np.minimum(block.counts // self.tokens_per_slice + 1, self.n_shards)
        salt = hash_to_bucket(splitmix64(hashes)[predicted], n_slices[previous])
        return (hash_to_bucket(hashes, self.n_shards)[previous] + salt) % self.n_shards


class Block(NamedTuple):
    """Documents as ``tokens`` that index a block-local vocabulary of model ``ids`` and ``counts``.

    The last entry is the end-of-sequence (EOS) token. Unknown words have id and count zero.
    """

    tokens: np.ndarray
    lengths: np.ndarray
    learns: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Block":
        return cls(*unpack(row["tokens"]), *unpack(row["words"]))

    def history(self, positions: np.ndarray, n_words: int) -> list[np.ndarray]:
        """Return the tokens before each position, latest first, padding with EOS at the start."""
        doc_offsets = concat_ranges(0, self.lengths)[positions]
        eos = len(self.ids) - 1
        return [
            np.where(
                doc_offsets >= lag, self.tokens.take(positions - lag, mode="clip"), eos
            )
            for lag in range(1, n_words + 1)
        ]


def _single_row_batch(**fields) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in fields.items()})


def _sum_by_key(columns: Sequence[np.ndarray], n_keys: int) -> list[np.ndarray]:
    """Group by the first ``n_keys`` columns and sum the last one. Output is sorted by key."""
    order, bounds = sort_and_group(columns[:n_keys])
    first_rows = order[bounds[:-1]]
    return [
        *(column[first_rows] for column in columns[:-1]),
        reduce_rows(columns[-1][order], bounds),
    ]


def _sum_messages_by_key(
    batches: Iterable[pa.RecordBatch], n_keys: int
) -> list[np.ndarray]:
    """Apply ``_sum_by_key`` incrementally, so keys shared by many senders don't fill memory."""
    buffer, n_pending = [], 0
    for batch in chunk_messages(batches):
        if n_pending > _ROWS_PER_AGGREGATION:
            buffer = [_sum_by_key(list(map(np.concatenate, zip(*buffer))), n_keys)]
            n_pending = 0
        buffer.append(unpack_messages(batch))
        n_pending += len(buffer[-1][0])
    buffer = list(map(np.concatenate, zip(*buffer)))
    return _sum_by_key(buffer, n_keys)


def _count_of_counts(counts: np.ndarray, highest: int) -> list[int]:
    return np.bincount(counts[counts <= highest], minlength=highest + 1)[1:].tolist()


def make_block(chunk: pa.RecordBatch) -> dict:
    """Encode a chunk of texts as one block row with hashed words. EOS is the empty string."""
    words = Words.of(pc.ascii_lower(chunk["text"]))
    hashes = hash_strings(pa.concat_arrays([words.vocabulary, pa.array([""])]))
    tokens = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
    is_training = chunk["learns"].to_numpy(zero_copy_only=False)
    return {
        "doc_ids": to_lists(chunk["doc_id"], np.array([0, len(chunk)])),
        "n_words": [len(hashes)],
        "tokens": [pack([tokens, words.lengths + 1, is_training])],
        "words": [pack([hashes.view(np.int64)])],
    }


def send_word_counts(row: dict, n_parts: int, span: int) -> pa.RecordBatch:
    """Count a block's training words, and send each count to its vocabulary partition."""
    (tokens, lengths, is_training), (hashes,) = unpack(row["tokens"]), unpack(
        row["words"]
    )
    counts = np.bincount(
        tokens[np.repeat(is_training == 1, lengths)], minlength=len(hashes)
    )
    hashes = hashes[counts > 0]
    counts = counts[counts > 0]
    partitions = hash_to_bucket(hashes.view(np.uint64), n_parts)
    return build_messages(row["address"].as_py(), span, partitions, [hashes, counts])


def count_words(
    part: int, batches: Iterable[pa.RecordBatch], n_parts: int, highest: int
) -> pa.RecordBatch:
    """Build one vocabulary partition. Frequent words get low ids, which compress well."""
    hashes, counts = _sum_messages_by_key(batches, 1)
    ids = np.argsort(np.argsort(-counts, kind="stable")) * n_parts + part + 1
    totals = [int(counts.sum()), len(counts), *_count_of_counts(counts, highest)]
    return _single_row_batch(
        address=part, totals=totals, payload=pack([hashes, ids, counts])
    )


def ask_words(row: dict, n_parts: int, span: int) -> pa.RecordBatch:
    """Build a vocabulary lookup request for each distinct word in a block."""
    block, (hashes,) = row["address"].as_py(), unpack(row["words"])
    columns = [np.full(len(hashes), block), np.arange(len(hashes)), hashes]
    return build_messages(
        block, span, hash_to_bucket(hashes.view(np.uint64), n_parts), columns
    )


def answer_word_lookups(requests: pa.Table, part: pa.Table, span: int) -> pa.Table:
    """Send word ids and counts to the requesting blocks, omitting unknown words."""
    if not len(requests) or not len(part):
        return pa.table(build_messages(0, span, _EMPTY_ARRAY, []))
    blocks, positions, query_hashes = unpack_messages(requests)
    hashes, ids, counts = unpack(part["payload"][0])
    matches = find(hashes, query_hashes)
    blocks = blocks[matches >= 0]
    positions = positions[matches >= 0]
    matches = matches[matches >= 0]
    sender = part["address"][0].as_py()
    return pa.table(
        build_messages(sender, span, blocks, [positions, ids[matches], counts[matches]])
    )


def learn_words(answers: pa.Table, block: pa.Table) -> pa.Table:
    """Append a ``words`` column holding the ids and counts from the lookup responses."""
    ids_and_counts = np.zeros((2, block["n_words"][0].as_py()), np.int64)
    if len(answers):
        positions, *values = unpack_messages(answers)
        ids_and_counts[:, positions] = values
    return block.append_column("words", pa.array([pack(ids_and_counts)]))


def send_ngram_counts(row: dict, layout: ShardLayout, span: int) -> pa.RecordBatch:
    """Count a block's training n-grams, and send each to its shard."""
    block = Block.of(row)
    positions = np.flatnonzero(np.repeat(block.learns == 1, block.lengths))
    ngram_cols = [*block.history(positions, layout.order - 1), block.tokens[positions]]
    *ngram_cols, counts = _sum_by_key(
        [*ngram_cols, np.ones(len(positions), np.int32)], layout.order
    )
    is_split = (block.counts >= layout.tokens_per_slice)[ngram_cols[0]]
    shards = layout.shard_of(block, ngram_cols[0], ngram_cols[-1])
    ngram_cols = [
        *(block.ids[col] for col in ngram_cols),
        block.counts[ngram_cols[-1]],
        is_split,
        counts,
    ]
    return build_messages(row["address"].as_py(), span, shards, ngram_cols)


def count_ngrams(
    shard: int, batches: Iterable[pa.RecordBatch], order: int, highest: int
) -> pa.RecordBatch:
    """Build a shard's count trie. ``notes`` holds predicted-word counts and split-context flags."""
    *history, words, word_counts, is_split, counts = _sum_messages_by_key(
        batches, order
    )
    levels, bigram_starts = ngrams.build_trie(history, words, counts)
    is_split_context = np.isin(
        ngrams.context_words(levels)[0], np.unique(history[0][is_split == 1])
    )
    return _single_row_batch(
        address=shard,
        totals=[n for level in levels for n in _count_of_counts(level.counts, highest)],
        payload=pack(ngrams.trie_to_columns(levels)),
        notes=pack([word_counts[bigram_starts], is_split_context]),
    )


def sum_contexts(row: dict, discounts: Sequence[Discount]) -> pa.RecordBatch:
    """Compute the inputs to a shard's backoff weights: context sums, parents and split contexts."""
    levels = ngrams.trie_from_columns(unpack(row["payload"]))
    word_counts, is_split = unpack(row["notes"])
    return _single_row_batch(
        address=row["address"].as_py(),
        sums=pack(ngrams.context_sums(levels, discounts, word_counts)),
        parents=pack([np.diff(level.parents, prepend=0) for level in levels]),
        split=pack(
            [is_split, *ngrams.context_words(levels).compress(is_split, axis=1)]
        ),
    )


def send_partial_sums(row: dict, n_shards: int, span: int) -> pa.RecordBatch:
    """Send the partial sums of a shard's split contexts for merging, partitioned by context."""
    shard, (is_split, *words) = row["address"].as_py(), unpack(row["split"])
    positions = np.flatnonzero(is_split)
    hashes = np.zeros(len(positions), np.uint64)
    for word_ids in words:
        hashes = splitmix64(hashes.view(np.int64) ^ word_ids)
    sums = (col[positions] for col in unpack(row["sums"]))
    columns = [*words, np.full(len(positions), shard), positions, *sums]
    return build_messages(shard, span, hash_to_bucket(hashes, n_shards), columns)


def merge_partial_sums(parcels: pa.Table, span: int) -> pa.Table:
    """Merge the partial sums of contexts that span several shards, and send the totals back."""
    *words, shards, positions, totals, discount_mass, lower_order = unpack_messages(
        parcels
    )
    order = sort_and_group([*words, shards])[0]
    bounds = run_bounds(*(col[order] for col in words))
    context = parent_indices(bounds)
    is_partial = np.diff(bounds)[context] > 1
    sums = (
        reduce_rows(col[order], bounds)[context[is_partial]]
        for col in (totals, discount_mass, lower_order)
    )
    partial_rows = order[is_partial]
    return pa.table(
        build_messages(
            parcels["address"][0].as_py(),
            span,
            shards[partial_rows],
            [positions[partial_rows], *sums],
        )
    )


def compute_shard_weights(
    merged_sums: pa.Table, shard: pa.Table, unigrams: Unigrams
) -> pa.Table:
    """Compute a shard's denominators and backoff weights."""
    sums = np.array(unpack(shard["sums"][0]))
    if len(merged_sums):
        positions, *values = unpack_messages(merged_sums)
        sums[:, positions] = values
    weights = ngrams.compute_backoff_weights(
        list(map(np.cumsum, unpack(shard["parents"][0]))), sums, unigrams
    )
    return pa.table(
        _single_row_batch(address=shard["address"][0].as_py(), weights=pack(weights))
    )


def ask_scores(
    row: dict, layout: ShardLayout, shards: range, span: int
) -> pa.RecordBatch:
    """Build score requests for a block's tokens that map to ``shards``, each with its history."""
    address = row["address"].as_py()
    block = Block.of(row)
    shard = layout.shard_of(block, np.roll(block.tokens, 1), block.tokens)
    positions = np.flatnonzero((shard >= shards.start) & (shard < shards.stop))
    ngram_cols = [*block.history(positions, layout.order - 1), block.tokens[positions]]
    origin = [
        np.full(len(positions), address),
        parent_indices(lengths_to_bounds(block.lengths))[positions],
    ]
    columns = [
        *origin,
        *(block.ids[col] for col in ngram_cols),
        block.counts[ngram_cols[-1]],
    ]
    return build_messages(address, span, shard[positions], columns)


def answer_score_requests(
    requests: pa.Table,
    shard: pa.Table,
    discounts: Sequence[Discount],
    unigrams: Unigrams,
    span: int,
) -> pa.Table:
    """Score the requested tokens against a shard, and return the sum for each document."""
    if not len(requests):
        return pa.table(build_messages(0, span, _EMPTY_ARRAY, []))
    trie, weights = (
        unpack(shard[name].drop_null()[0]) if len(shard) else []
        for name in ("payload", "weights")
    )
    levels = ngrams.trie_from_columns(trie)
    blocks, documents, *ngram_cols = unpack_messages(requests)
    # Sort the requests so that the binary searches access the trie with better memory locality.
    order = sort_and_group(ngram_cols[:2])[0]
    *history, words, counts = (col[order] for col in ngram_cols)
    units = np.empty(len(order), np.int64)
    log_probs = ngrams.log_probabilities(
        levels, weights, discounts, unigrams, history, words, counts
    )
    units[order] = np.rint(log_probs / SCORE_UNIT)
    bounds = run_bounds(blocks, documents)
    columns = [documents[bounds[:-1]], reduce_rows(units, bounds)]
    return pa.table(
        build_messages(
            requests["address"][0].as_py(), span, blocks[bounds[:-1]], columns
        )
    )


def add_scores(parcels: pa.Table) -> pa.Table:
    """Sum the partial scores of each document in a block, returning ``address, place, units``."""
    positions, units = _sum_by_key(unpack_messages(parcels), 1)
    address = pa.repeat(parcels["address"][0], len(positions))
    return pa.table({"address": address, "place": positions, "units": units})


def describe_documents(row: dict, smoothing: float, total: float) -> pa.RecordBatch:
    """Return token counts and an additively smoothed unigram score for each document in a block."""
    block = Block.of(row)
    bounds = lengths_to_bounds(block.lengths)
    log_probs = np.log10((block.counts + smoothing) / total)
    return pa.record_batch(
        {
            "address": pa.repeat(row["address"], len(block.lengths)),
            "place": np.arange(len(block.lengths)),
            "doc_id": row["doc_ids"].values,
            "n_tokens": block.lengths,
            "n_known": reduce_rows(np.sign(block.counts)[block.tokens], bounds),
            "base_score": reduce_rows(log_probs[block.tokens], bounds),
        }
    )
