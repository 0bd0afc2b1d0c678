"""Word and line utilities for chunks of texts. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cotaste.llm.kernels.arrays import (
    lengths_to_bounds,
    list_bounds,
    parent_indices,
    slices_by_size,
    concat_ranges,
    run_bounds,
    to_lists,
)

# Per-row overhead added to the text size, which limits the row count in chunks of tiny texts.
_BYTES_PER_ROW = 256


def chunk_texts(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``n_bytes`` of ``text``. A single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + np.int64(_BYTES_PER_ROW)
        for row_slice in slices_by_size(sizes, n_bytes):
            yield batch[row_slice]
            # Otherwise Arrow's pool retains the chunk's memory while NumPy allocates more.
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on whitespace and return the flattened words with per-text bounds."""
    trimmed = pc.ascii_trim_whitespace(texts).cast(pa.string())
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), list_bounds(word_lists)


def join_words(
    words: pa.StringArray, starts: np.ndarray, lengths: np.ndarray
) -> pa.StringArray:
    """Join each range of words into a space-separated string."""
    return pc.binary_join(
        to_lists(
            words.take(concat_ranges(starts, lengths)), lengths_to_bounds(lengths)
        ),
        " ",
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class Words(NamedTuple):
    """Dictionary-encoded words of a chunk of texts, so each distinct word is processed once."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.StringArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, bounds = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.indices.to_numpy(), bounds, encoded.dictionary)

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)


def value_counts_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct 32-bit values, their counts and the new row bounds."""
    keys = np.sort(parent_indices(bounds) << 32 | values)
    runs = run_bounds(keys)
    return keys[runs[:-1]] & 0xFFFFFFFF, np.diff(runs), np.searchsorted(runs, bounds)


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    ids = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )[ids]
    bounds = lengths_to_bounds(has_word)[list_bounds(line_lists)]
    n_lines = np.diff(bounds)
    return n_lines, n_lines - np.diff(value_counts_per_row(ids[has_word], bounds)[2])
