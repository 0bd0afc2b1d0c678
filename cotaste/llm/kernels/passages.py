"""Split texts into anchored passages, find duplicates within a shard, and remove duplicate spans."""

import numpy as np
import pyarrow as pa

from cotaste.llm.kernels.arrays import (
    lengths_to_bounds,
    from_binary,
    list_bounds,
    parent_indices,
    concat_ranges,
    reduce_rows,
    run_bounds,
    splitmix64,
    to_binary,
    to_lists,
)
from cotaste.llm.kernels.fm_index import FMIndex
from cotaste.llm.kernels.suffixes import merge_spans
from cotaste.llm.kernels.words import Words, hash_strings, join_words, split_words

# Any large odd number works; it makes the n-gram hash depend on word order.
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def find_anchors(chunk: pa.RecordBatch, window_size: int, anchor_size: int) -> dict:
    """Return the passages of each text as ``anchor, doc_id, start, length``.

    A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash of any
    ``anchor_size`` consecutive words in it. Consecutive windows with the same anchor position
    form a passage.
    """
    words = Words.of(chunk["text"])
    word_hashes = np.append(
        hash_strings(words.vocabulary)[words.ids], np.zeros(window_size, np.uint64)
    )
    n_ngrams = len(word_hashes) - anchor_size + 1
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(anchor_size):
        ngram_hashes = (
            ngram_hashes * _ROLLING_HASH_BASE + word_hashes[offset : offset + n_ngrams]
        )
    ngram_hashes = splitmix64(ngram_hashes)

    # Pack the position into the low 32 bits so the minimum also gives the leftmost argmin.
    min_keys = ngram_hashes << 32 | np.arange(n_ngrams, dtype=np.uint64)
    width = 1
    while (step := min(width, window_size - anchor_size + 1 - width)) > 0:
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.lengths - window_size + 1, 0)
    )
    anchor_positions = min_keys[window_starts] & 0xFFFFFFFF
    passage_bounds = run_bounds(anchor_positions)
    starts = window_starts[passage_bounds[:-1]]
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    return {
        "anchor": ngram_hashes[anchor_positions[passage_bounds[:-1]]].view(np.int64),
        "doc_id": chunk["doc_id"].take(text_indices),
        "start": starts - words.bounds[text_indices],
        "length": np.diff(passage_bounds) + window_size - 1,
    }


def cut_passages(chunk: pa.RecordBatch) -> dict:
    """Explode ``passages`` into one row per passage, with its words joined as ``text``."""
    words, bounds = split_words(chunk["text"])
    passages = chunk["passages"].flatten()
    text_indices = parent_indices(list_bounds(chunk["passages"]))
    starts, lengths = (passages.field(name).to_numpy() for name in ("start", "length"))
    return {
        "group": passages.field("group"),
        "is_partial": passages.field("is_partial"),
        "doc_id": chunk["doc_id"].take(text_indices),
        "start": starts,
        "text": join_words(words, bounds[text_indices] + starts, lengths),
    }


def _flag_repeated_windows(
    words: Words, passage_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Return whether each window of each passage also occurs in an earlier passage.

    ``words`` holds the distinct passages in order of first appearance, and ``passage_ids`` maps
    each passage to one of them. All later copies of a passage have the same matches, so they share
    one query.
    """
    index = FMIndex(words.ids, words.bounds, len(words.vocabulary))
    is_later_copy = passage_ids <= np.maximum.accumulate(
        np.append(-1, passage_ids[:-1])
    )
    query_keys, query_indices = np.unique(
        passage_ids * 2 + is_later_copy, return_inverse=True
    )
    query_passages = query_keys // 2
    limits = (query_keys + 1) // 2
    starts = words.bounds[query_passages]
    stops = words.bounds[query_passages + 1]
    n_windows = stops - starts - window_size + 1

    # A matching suffix covers every window inside it; the others need separate queries.
    match_lengths = index.matching_statistics(words.ids, starts, stops, limits)
    offsets = concat_ranges(starts, n_windows)
    is_duplicate = offsets >= np.repeat(stops - match_lengths, n_windows)
    pending = np.flatnonzero(
        ~is_duplicate & (offsets + window_size < np.repeat(stops, n_windows))
    )
    offsets = offsets[pending]
    limits = np.repeat(limits, n_windows)[pending]
    is_duplicate[pending] = (
        index.matching_statistics(words.ids, offsets, offsets + window_size, limits)
        == window_size
    )
    return is_duplicate[
        concat_ranges(
            lengths_to_bounds(n_windows)[query_indices], n_windows[query_indices]
        )
    ]


def search_shard(shard: pa.Table, window_size: int) -> list[pa.RecordBatch]:
    """Search one shard's passages for duplicates and return ``doc_id, start, stop, text`` rows.

    Rows with a null ``text`` are word spans that occur in an earlier passage. The other rows are
    unmatched windows of ``is_partial`` passages, which may still have a match in another shard.
    """
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = shard["text"].combine_chunks().dictionary_encode()
    words = Words.of(texts.dictionary)
    passage_ids = texts.indices.to_numpy()
    is_duplicate = _flag_repeated_windows(words, passage_ids, window_size)

    n_windows = words.lengths[passage_ids] - window_size + 1
    row_indices = parent_indices(lengths_to_bounds(n_windows))
    offsets = concat_ranges(0, n_windows)
    starts = (shard["start"].to_numpy()[row_indices] + offsets).astype(np.int32)

    def build_batch(
        first_windows: np.ndarray, last_windows: np.ndarray, text: pa.Array
    ) -> pa.RecordBatch:
        doc_ids = shard["doc_id"].to_numpy()[row_indices[first_windows]]
        columns = [
            doc_ids,
            starts[first_windows],
            starts[last_windows] + window_size,
            text,
        ]
        return pa.record_batch(columns, ["doc_id", "start", "stop", "text"])

    runs = run_bounds(row_indices, is_duplicate)
    has_match = is_duplicate[runs[:-1]]
    unresolved = np.flatnonzero(
        ~is_duplicate & shard["is_partial"].to_numpy()[row_indices]
    )
    lengths = np.full(len(unresolved), window_size)
    positions = concat_ranges(
        words.bounds[passage_ids[row_indices[unresolved]]] + offsets[unresolved],
        lengths,
    )
    window_words = words.vocabulary.take(words.ids[positions])
    return [
        build_batch(
            runs[:-1][has_match],
            runs[1:][has_match] - 1,
            pa.nulls(has_match.sum(), pa.string()),
        ),
        build_batch(
            unresolved,
            unresolved,
            join_words(window_words, lengths_to_bounds(lengths)[:-1], lengths),
        ),
    ]


def cut_out(chunk: pa.RecordBatch) -> dict:
    """Remove the words in each text's sorted ``spans``, along with their trailing whitespace."""
    data, byte_bounds = from_binary(chunk["text"])
    is_space = (data == 32) | (data - 9 <= 4)
    follows_space = np.append(True, is_space)
    follows_space[byte_bounds] = True
    word_starts = np.append(np.flatnonzero(follows_space[:-1] & ~is_space), len(data))
    word_bounds = np.searchsorted(word_starts, byte_bounds)

    spans, text_indices = chunk["spans"].flatten(), parent_indices(
        list_bounds(chunk["spans"])
    )
    starts, stops = merge_spans(
        *(
            word_bounds[text_indices] + endpoint.to_numpy()
            for endpoint in spans.flatten()
        )
    )
    span_bounds = np.searchsorted(starts, word_bounds)
    text_indices = parent_indices(span_bounds)
    byte_starts = word_starts[starts]
    byte_stops = np.minimum(word_starts[stops], byte_bounds[text_indices + 1])
    segment_bounds = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    output_bounds = (
        byte_bounds - lengths_to_bounds(byte_stops - byte_starts)[span_bounds]
    )
    relative_spans = [
        starts - word_bounds[text_indices],
        stops - word_bounds[text_indices],
    ]
    return {
        "n_words": np.diff(word_bounds),
        "n_removed": reduce_rows(stops - starts, span_bounds),
        "spans": to_lists(
            pa.StructArray.from_arrays(relative_spans, ["start", "stop"]), span_bounds
        ),
        "text": to_binary(data[keep_mask], output_bounds).view(pa.string()),
    }
