"""Suffix and longest common prefix (LCP) arrays for finding repeats in integer sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotaste.llm.kernels.arrays import (
    lengths_to_bounds,
    from_binary,
    parent_indices,
    reduce_rows,
    run_start_mask,
    to_lists,
)
from cotaste.llm.kernels.words import Words, count_lines

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling and re-sorts only the suffixes that are still tied (Larsson and
    Sadakane, 2007), so text without long repeats takes little more than one sort.
    """
    n = len(symbols)
    radix = max(n, int(symbols.max(initial=0)) + 1)
    order = np.arange(n)
    rank = symbols.astype(np.int64)
    tied, depth = np.arange(n), 1
    while len(tied):
        starts = order[tied]
        keys = rank[starts] * radix + rank[np.minimum(starts + depth, n - 1)]
        key_order = np.argsort(keys)
        starts = starts[key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = starts
        rank[starts] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        depth = depth * 2
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length between each suffix in ``order`` and its predecessor.

    Only neighbors that can't be extended to the left are compared. Every other length is one less
    than that of the suffix one symbol longer (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    first = symbols[order]
    preceding = symbols[order - 1]
    irreducible = np.flatnonzero(
        (first[1:] == first[:-1]) & (preceding[1:] != preceding[:-1])
    )
    starts, prev_starts = order[irreducible + 1], order[irreducible]
    ends, width = np.arange(len(symbols)), 1
    while len(starts):
        offsets = np.arange(width, 2 * width)
        current, previous = (
            symbols.take(pos[:, None] + offsets, mode="clip")
            for pos in (starts, prev_starts)
        )
        mismatches = current != previous
        done = mismatches.any(axis=1)
        ends[starts[done]] += width + mismatches[done].argmax(axis=1)
        starts, prev_starts, width = starts[~done], prev_starts[~done], width * 2
    return np.maximum.accumulate(ends)[order] - order


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and stops of repeat occurrences not contained in a longer repeat.

    The deepest LCP interval containing a suffix gives the longest repeat starting at that
    position. It is maximal unless the repeat one symbol earlier ends at the same position.
    """
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(repeat_lengths >= min_length)
    stops = starts + repeat_lengths[starts]
    is_maximal = run_start_mask(stops)
    return starts[is_maximal], stops[is_maximal]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. The input must be sorted by start position."""
    max_stops = np.maximum.accumulate(stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= max_stops[:-1]
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)]


def measure_repetition(texts: pa.Array, min_words: int) -> dict:
    """Compute repetition metrics and the ``spans`` of repeated words for each text."""
    words = Words.of(texts)
    # Give each text a disjoint alphabet so that one suffix array covers the whole chunk.
    n_texts = len(texts)
    alphabet_size = len(words.vocabulary) + 1
    symbols = parent_indices(words.bounds) * alphabet_size + words.ids + 1
    symbols = np.insert(symbols, words.bounds[1:], np.arange(n_texts) * alphabet_size)
    starts, stops = find_maximal_repeats(symbols, min_words)
    n_sentinels_before = symbols[starts] // alphabet_size
    starts = starts - n_sentinels_before
    stops = stops - n_sentinels_before
    longest_repeat = reduce_rows(
        stops - starts, np.searchsorted(starts, words.bounds), np.maximum
    )

    starts, stops = merge_spans(starts, stops)
    span_bounds = np.searchsorted(starts, words.bounds)
    text_start = words.bounds[parent_indices(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - text_start, stops - text_start], ["start", "stop"]
    )
    char_bounds = lengths_to_bounds(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    )
    data, byte_bounds = from_binary(texts)
    return {
        "n_words": words.lengths,
        "word_chars": np.diff(char_bounds[words.bounds]),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), byte_bounds)
        ),
        "n_dup_lines": count_lines(texts)[1],
        "n_repeat_words": reduce_rows(stops - starts, span_bounds),
        "repeat_chars": reduce_rows(
            char_bounds[stops] - char_bounds[starts], span_bounds
        ),
        "longest_repeat": longest_repeat,
        "spans": to_lists(spans, span_bounds),
    }
