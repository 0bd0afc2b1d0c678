"""One shard of a backoff language model: a trie of contexts, with counts and backoff weights."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cotaste.llm.kernels.arrays import find, reduce_rows, run_bounds, run_start_mask

# A trie key packs the parent node into the high bits and a word ID into this many low bits.
_WORD_BITS = 36
_WORD_MASK = (1 << _WORD_BITS) - 1


class Discount(NamedTuple):
    """Discount amounts indexed by count. The last entry, zero, applies to all larger counts."""

    amounts: np.ndarray

    @classmethod
    def good_turing(cls, counts_of_counts: Sequence[int]) -> "Discount":
        """Estimate Katz discounts from the number of n-grams that occur 1, 2, ... k + 1 times.

        A count is not discounted if its discount ratio is outside (0, 1), as in a tiny corpus.
        """
        n = np.array(counts_of_counts, float)
        counts = np.arange(1, len(n))
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = len(n) * n[-1] / n[0]
            ratios = ((counts + 1) * n[1:] / (counts * n[:-1]) - correction) / (
                1 - correction
            )
        ratios = np.where((ratios > 0) & (ratios < 1), ratios, 1.0)
        return cls(np.concatenate([[0], counts * (1 - ratios), [0]]))

    def freed(self, counts: np.ndarray) -> np.ndarray:
        return self.amounts.take(counts, mode="clip")

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts - self.freed(counts)


def compute_denominators(totals: np.ndarray, reserved_mass: np.ndarray) -> np.ndarray:
    """Return context counts, adding one where no mass was reserved to avoid zero probabilities."""
    return totals + (reserved_mass == 0)


class Unigrams(NamedTuple):
    """A unigram model that spreads its reserved mass evenly over an estimated ``n_unseen`` words."""

    discount: Discount
    denominator: int
    spare: float
    n_unseen: int

    @classmethod
    def estimate(cls, n_tokens: int, counts_of_counts: Sequence[int]) -> "Unigrams":
        discount = Discount.good_turing(counts_of_counts)
        reserved_mass = float(discount.amounts[1:] @ counts_of_counts)
        n_singletons, n_doubletons = counts_of_counts[:2]
        # The bias-corrected estimator of Chao (1987).
        n_unseen = max(n_singletons * (n_singletons - 1) // (2 * (n_doubletons + 1)), 1)
        return cls(
            discount,
            compute_denominators(n_tokens, reserved_mass),
            reserved_mass or 1.0,
            n_unseen,
        )

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        mass = np.where(
            counts > 0, self.discount.kept(counts), self.spare / self.n_unseen
        )
        return mass / self.denominator


class TrieLevel(NamedTuple):
    """The contexts of one length and the n-grams that extend them, stored as sorted trie keys.

    A context key packs the parent node (the context without its oldest word) and that oldest word.
    An n-gram key packs the context node and the predicted word.
    """

    contexts: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    @property
    def parents(self) -> np.ndarray:
        """The index of each context's parent node in the previous level."""
        return self.contexts >> _WORD_BITS


def trie_to_columns(levels: Sequence[TrieLevel]) -> list[np.ndarray]:
    """Serialize a trie to columns of small integers by delta-encoding its node and word IDs."""

    def delta_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        node_deltas = np.diff(keys >> _WORD_BITS, prepend=0)
        return node_deltas, np.where(
            node_deltas, keys & _WORD_MASK, np.diff(keys, prepend=0)
        )

    by_level = (
        (*delta_encode(contexts), *delta_encode(ngrams), counts)
        for contexts, ngrams, counts in levels
    )
    return [column for columns in by_level for column in columns]


def trie_from_columns(columns: Sequence[np.ndarray]) -> list[TrieLevel]:
    """Deserialize a trie from the output of ``trie_to_columns``."""

    def delta_decode(node_deltas: np.ndarray, word_deltas: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(word_deltas)
        node_offsets = np.maximum.accumulate(
            np.where(node_deltas, prefix_sums - word_deltas, 0)
        )
        return np.cumsum(node_deltas) << _WORD_BITS | (prefix_sums - node_offsets)

    by_level = (columns[start : start + 5] for start in range(0, len(columns), 5))
    return [
        TrieLevel(delta_decode(*level[:2]), delta_decode(*level[2:4]), level[4])
        for level in by_level
    ]


def build_trie(
    history: Sequence[np.ndarray], words: np.ndarray, counts: np.ndarray
) -> tuple[list[TrieLevel], np.ndarray]:
    """Build a trie from the distinct, sorted n-grams of the highest order.

    ``history`` lists the most recent word first. Returns the trie levels and the index of one
    representative input n-gram for each bigram.
    """
    levels = []
    first_indices = []
    nodes = np.zeros(len(words), np.int64)
    for history_words in history:
        contexts = nodes << _WORD_BITS | history_words
        is_new_context = run_start_mask(contexts)
        nodes = np.cumsum(is_new_context) - 1
        ngrams = nodes << _WORD_BITS | words
        order = np.argsort(ngrams, kind="stable")
        bounds = run_bounds(ngrams[order])
        first_indices.append(order[bounds[:-1]])
        totals = reduce_rows(counts[order], bounds)
        levels.append(
            TrieLevel(contexts[is_new_context], ngrams[first_indices[-1]], totals)
        )
    return levels, first_indices[0]


def predicted_words(level: TrieLevel) -> np.ndarray:
    """Return the last word of each n-gram."""
    return level.grams & _WORD_MASK


def context_words(levels: Sequence[TrieLevel]) -> np.ndarray:
    """Return a zero-padded column of word IDs, most recent first, per context of every level."""
    words_by_level = [np.zeros((len(levels), 1), np.int64)]
    for depth, level in enumerate(levels):
        words_by_level.append(
            words_by_level[-1].take(level.contexts >> _WORD_BITS, axis=1)
        )
        words_by_level[-1][depth] = level.contexts & _WORD_MASK
    return np.hstack(words_by_level[1:])


def context_sums(
    levels: Sequence[TrieLevel], discounts: Sequence[Discount], word_counts: np.ndarray
) -> np.ndarray:
    """Return one column per context of every level, with three sums over the words seen after it.

    The rows are the raw counts, the mass reserved by discounting, and the same words' discounted
    counts one order lower. ``discounts`` starts at unigrams; ``word_counts`` aligns with the bigrams.
    """
    sums = []
    for depth, level in enumerate(levels):
        nodes, lower_counts = level.grams >> _WORD_BITS, word_counts
        if depth:
            lower_keys = (level.contexts[nodes] & ~_WORD_MASK) | predicted_words(level)
            lower_level = levels[depth - 1]
            lower_counts = lower_level.counts[
                np.searchsorted(lower_level.grams, lower_keys)
            ]
        reserved_mass = discounts[depth + 1].freed(level.counts)
        terms = (level.counts, reserved_mass, discounts[depth].kept(lower_counts))
        sums.append([np.bincount(nodes, term) for term in terms])
    return np.hstack(sums)


def compute_backoff_weights(
    parents: Sequence[np.ndarray], sums: np.ndarray, unigrams: Unigrams
) -> list[np.ndarray]:
    """Return two arrays per level: the context denominators, then the log10 backoff weights.

    A backoff weight is the context's reserved mass divided by the mass that the next lower order
    assigns to words unseen in that context. This makes the context's probabilities sum to one.
    """
    weights = []
    parent_denominators = np.array([unigrams.denominator])
    for parent_nodes in parents:
        (totals, reserved_mass, lower_counts), sums = np.hsplit(
            sums, [len(parent_nodes)]
        )
        denominators = compute_denominators(totals.astype(np.int64), reserved_mass)
        unseen_mass = 1 - lower_counts / parent_denominators[parent_nodes]
        weights += [
            denominators,
            np.log10(
                np.where(reserved_mass > 0, reserved_mass, 1)
                / denominators
                / unseen_mass
            ),
        ]
        parent_denominators = denominators
    return weights


def log_probabilities(
    levels: Sequence[TrieLevel],
    weights: Sequence[np.ndarray],
    discounts: Sequence[Discount],
    unigrams: Unigrams,
    history: Sequence[np.ndarray],
    words: np.ndarray,
    word_counts: np.ndarray,
) -> np.ndarray:
    """Return the log10 probability of each word given its history, using Katz backoff."""
    nodes_by_level = [np.zeros(len(words), np.int64)]
    for level, history_words in zip(levels, history):
        nodes_by_level.append(
            find(level.contexts, nodes_by_level[-1] << _WORD_BITS | history_words)
        )

    def score_tokens(depth: int, token_indices: np.ndarray) -> np.ndarray:
        if depth == 0:
            return np.log10(unigrams.probabilities(word_counts[token_indices]))
        level = levels[depth - 1]
        nodes = nodes_by_level[depth][token_indices]
        ngram_indices = find(level.grams, nodes << _WORD_BITS | words[token_indices])
        is_seen, (denominators, backoffs) = (
            ngram_indices >= 0,
            weights[2 * depth - 2 : 2 * depth],
        )
        log_probs = np.where(nodes >= 0, backoffs[nodes], 0.0)
        log_probs[~is_seen] += score_tokens(depth - 1, token_indices[~is_seen])
        discounted_counts = discounts[depth].kept(level.counts[ngram_indices[is_seen]])
        log_probs[is_seen] = np.log10(discounted_counts / denominators[nodes[is_seen]])
        return log_probs

    return score_tokens(len(levels), np.arange(len(words)))
