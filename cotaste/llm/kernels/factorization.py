"""Sparse text features and a factorization machine classifier (Rendle, 2010)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotaste.llm.kernels.arrays import (
    lengths_to_bounds,
    hash_to_bucket,
    from_binary,
    from_lists,
    parent_indices,
    concat_ranges,
    reduce_rows,
    run_bounds,
    splitmix64,
)
from cotaste.llm.kernels.words import (
    Words,
    count_lines,
    hash_strings,
    value_counts_per_row,
)

# The fraction of words containing each character class is used as a structural feature.
_CHAR_CLASSES = (b"0123456789", b"#*$%&<>{}[]=_~^@\\/", b"|", b"!?", b".", b",;:")
_CHAR_CLASS_BITS = sum(
    np.isin(np.arange(256), list(chars)) << bit
    for bit, chars in enumerate(_CHAR_CLASSES)
)

# Each statistic is also binned at width 1 / _STEPS and one-hot encoded to allow nonlinear effects.
_STEPS = 8

# Indicator value and L2 norm of the word vector, relative to statistics scaled to [0, 2].
_INDICATOR_VALUE = 0.25
_WORDS_NORM = 0.5

_BATCH_ROWS = 32


class Features(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return Features(
            self.columns[indices], self.values[indices], lengths_to_bounds(lengths)
        )

    def beside(self, other: "Features") -> "Features":
        """Append the entries of each row of ``other`` to the corresponding row of this matrix."""
        positions = self.bounds[parent_indices(other.bounds) + 1]
        return Features(
            np.insert(self.columns, positions, other.columns),
            np.insert(self.values, positions, other.values),
            self.bounds + other.bounds,
        )


def _structure_features(
    texts: pa.Array, words: Words, word_counts: Features
) -> np.ndarray:
    """Compute structural statistics in [0, 1], with one row per text."""
    n_words = np.maximum(words.lengths, 1)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return (
            reduce_rows(
                word_values[word_counts.columns] * word_counts.values,
                word_counts.bounds,
            )
            / n_words
        )

    data, byte_bounds = from_binary(words.vocabulary)
    class_bits = reduce_rows(
        _CHAR_CLASS_BITS.astype(np.uint8)[data], byte_bounds, np.bitwise_or
    )
    n_chars = pc.utf8_length(words.vocabulary).to_numpy()
    predicates = (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_title)
    n_lines, n_repeated_lines = count_lines(texts)
    n_bigrams = n_words - 1
    starts = concat_ranges(words.bounds[:-1], n_bigrams)
    radix = len(words.vocabulary)
    bigrams = (
        parent_indices(lengths_to_bounds(n_bigrams)) * radix + words.ids[starts]
    ) * radix + words.ids[starts + 1]
    n_distinct_bigrams = np.diff(
        np.searchsorted(run_bounds(np.sort(bigrams)), lengths_to_bounds(n_bigrams))
    )
    statistics = [
        np.log2(n_words) / 16,
        np.exp(-words.lengths / 20),
        np.log2(n_words / np.maximum(n_lines, 1)) / 10,
        mean_per_text(n_chars) / 16,
        mean_per_text(n_chars <= 3),
        *(
            mean_per_text(predicate(words.vocabulary).to_numpy(zero_copy_only=False))
            for predicate in predicates
        ),
        *(mean_per_text(class_bits >> bit & 1) for bit in range(len(_CHAR_CLASSES))),
        np.diff(word_counts.bounds) / n_words,
        reduce_rows(word_counts.values, word_counts.bounds, np.maximum) / n_words,
        (n_bigrams - n_distinct_bigrams) / n_words,
        n_repeated_lines / np.maximum(n_lines, 1),
    ]
    return np.clip(np.column_stack(statistics), 0, 1)


def extract_features(
    texts: pa.Array, metadata: pa.ListArray, n_features: int
) -> Features:
    """Extract hashed words, structural statistics and indicators for the hashes in ``metadata``."""
    words = Words.of(texts)
    word_counts = Features(*value_counts_per_row(words.ids, words.bounds))
    word_features = Features(
        hash_to_bucket(hash_strings(words.vocabulary), n_features)[word_counts.columns],
        _WORDS_NORM
        * np.sqrt(
            word_counts.values / words.lengths[parent_indices(word_counts.bounds)]
        ),
        word_counts.bounds,
    )

    statistics = _structure_features(texts, words, word_counts)
    feature_ids = np.broadcast_to(
        np.arange(statistics.shape[1]) * (_STEPS + 2) + 1, statistics.shape
    )
    feature_ids = np.hstack(
        [feature_ids, feature_ids + 1 + (statistics * _STEPS).astype(np.int64)]
    )
    structure_features = Features(
        hash_to_bucket(splitmix64(feature_ids.ravel()), n_features),
        np.hstack(
            [statistics * 2, np.full(statistics.shape, _INDICATOR_VALUE)]
        ).ravel(),
        np.arange(len(texts) + 1) * feature_ids.shape[1],
    )

    hashes, bounds = from_lists(metadata)
    columns = hash_to_bucket(hashes.view(np.uint64), n_features)
    metadata_features = Features(
        columns, np.full(len(columns), _INDICATOR_VALUE), bounds
    )
    return word_features.beside(structure_features.beside(metadata_features))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class FactorizationMachine(NamedTuple):
    """A binary classifier. Each row of ``parameters`` holds a feature's weight, then its factors."""

    bias: float
    parameters: np.ndarray

    def probabilities(self, features: Features) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(features)[0]

    def _forward(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, the terms for each sparse entry, and their sums per row.

        The pairwise interactions total half the difference between the squared sum and the sum of
        squares, so the cost is linear rather than quadratic in the number of entries.
        """
        terms = (
            self.parameters.take(features.columns, axis=0) * features.values[:, None]
        )
        sums = reduce_rows(terms, features.bounds)
        sum_squares = reduce_rows(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.bounds
        )
        interactions = (np.square(sums[:, 1:]).sum(axis=1) - sum_squares) / 2
        return _sigmoid(self.bias + sums[:, 0] + interactions), terms, sums

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        weights: np.ndarray,
        n_features: int,
        rank: int,
        n_steps: int,
        learning_rate: float,
        regularization: float,
    ) -> "FactorizationMachine":
        """Minimize the weighted logistic loss with mini-batch stochastic gradient descent.

        The bias is fixed at the log odds of the labels. Features unseen in training have no effect.
        """
        parameters = np.zeros((n_features, 1 + rank), np.float32)
        if not len(labels):
            return cls(0.0, parameters)
        rng = np.random.default_rng(0)
        seen_columns = np.unique(features.columns)
        parameters[seen_columns, 1:] = rng.normal(0, 0.01, (len(seen_columns), rank))
        weights = weights / weights.mean()
        odds = (weights @ labels + 0.1) / (weights @ (1 - labels) + 0.1)
        model = cls(float(np.log(odds)), parameters)
        for step_size in np.linspace(learning_rate, 0, n_steps):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            batch = features.take(batch_indices)
            predictions, terms, sums = model._forward(batch)
            row_indices = parent_indices(batch.bounds)
            partials = sums[row_indices] - terms
            partials[:, 0] = 1
            errors = (predictions - labels[batch_indices]) * weights[batch_indices]
            gradient = (
                partials * errors[row_indices, None] + regularization * terms
            ) * batch.values[:, None]
            flat_indices = batch.columns[:, None] * (1 + rank) + np.arange(1 + rank)
            update = (gradient * (step_size / _BATCH_ROWS)).astype(np.float32)
            np.subtract.at(parameters.reshape(-1), flat_indices.ravel(), update.ravel())
        return model
