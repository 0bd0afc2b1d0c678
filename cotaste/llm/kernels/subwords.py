"""A linear softmax classifier over averaged hashed subword embeddings (Joulin et al., 2017)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotaste.llm.kernels.arrays import (
    lengths_to_bounds,
    hash_to_bucket,
    from_binary,
    from_lists,
    concat_ranges,
    reduce_rows,
    splitmix64,
    to_lists,
)
from cotaste.llm.kernels.words import Words, value_counts_per_row

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4

# Any large odd number works; it mixes each character into the high bits of the subword hash.
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Excerpt lengths in words. Excerpts augment the training data with short texts.
_EXCERPT_WORDS = (1, 3, 12)

# Calibration search grid: the logit scale, and the word count at which half of that scale applies.
_SCALES = np.geomspace(0.125, 16, 22)
_HALF_LENGTHS = (0, 1, 3, 10)


def hash_subwords(
    vocabulary: pa.StringArray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character 2- to 4-grams into buckets, including word boundary markers."""
    padded = pc.binary_join_element_wise("", vocabulary, "", " ")
    bounds = lengths_to_bounds(pc.utf8_length(padded).to_numpy())
    text = from_binary(padded)[0].tobytes().decode() + " " * _MAX_SUBWORD_LENGTH
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = code_points[: bounds[-1]] * _ROLLING_HASH_BASE
    buckets = np.empty((bounds[-1], _MAX_SUBWORD_LENGTH - 1), np.int32)
    for shift in range(1, _MAX_SUBWORD_LENGTH):
        hashes = (hashes ^ code_points[shift : shift + bounds[-1]]) * _ROLLING_HASH_BASE
        buckets[:, shift - 1] = hash_to_bucket(hashes, n_buckets)
    n_remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(1, bounds[-1] + 1)
    n_valid = np.minimum(n_remaining, _MAX_SUBWORD_LENGTH - 1)
    is_valid = np.arange(_MAX_SUBWORD_LENGTH - 1) < n_valid[:, None]
    return buckets[is_valid].astype(np.int64), lengths_to_bounds(n_valid)[bounds]


def build_examples(chunk: pa.RecordBatch, n_buckets: int) -> dict:
    """Featurize texts and excerpts as subword ``buckets`` and relative frequencies (``shares``)."""
    words = Words.of(pc.utf8_lower(chunk["text"]))
    word_limits = np.repeat([np.iinfo(np.int64).max, *_EXCERPT_WORDS], len(chunk))
    text_idx = np.arange(len(word_limits)) % len(chunk)
    n_words = np.minimum(words.lengths[text_idx], word_limits)
    hashes = splitmix64(
        splitmix64(chunk["doc_id"].to_numpy())[text_idx] ^ word_limits.view(np.uint64)
    )
    starts = words.bounds[text_idx] + hash_to_bucket(
        hashes, words.lengths[text_idx] - n_words + 1
    )
    ids = words.ids[concat_ranges(starts, n_words)]

    buckets, bounds = hash_subwords(words.vocabulary, n_buckets)
    n_subwords = np.diff(bounds)[ids]
    example_bounds = lengths_to_bounds(n_subwords)[lengths_to_bounds(n_words)]
    buckets, counts, bounds = value_counts_per_row(
        buckets[concat_ranges(bounds[ids], n_subwords)], example_bounds
    )
    frequencies = counts / np.repeat(np.diff(example_bounds), np.diff(bounds))
    return {
        "doc_id": chunk["doc_id"].take(text_idx),
        "lang": chunk["lang"].take(text_idx),
        "n_words": n_words,
        "is_excerpt": np.arange(len(word_limits)) >= len(chunk),
        "buckets": to_lists(buckets, bounds),
        "shares": to_lists(frequencies.astype(np.float32), bounds),
    }


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Calibration(NamedTuple):
    """Length-dependent temperature scaling that converts logits to calibrated probabilities.

    Predictions averaged over few words are overconfident, so the scale increases with text length.
    """

    scale: float = 1.0
    half_length: int = 0
    threshold: float = 0.5

    def probabilities(self, logits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        length_factor = n_words / np.maximum(n_words + self.half_length, 1)
        return _softmax(logits * (self.scale * length_factor)[:, None])

    @classmethod
    def fit(
        cls, logits: np.ndarray, n_words: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Grid-search the scaling parameters to minimize the negative log-likelihood."""

        def loss(candidate: "Calibration") -> float:
            label_probs = candidate.probabilities(logits, n_words)[
                np.arange(len(labels)), labels
            ]
            return -np.log(label_probs + 1e-4).sum()

        return min((cls(float(s), h) for s in _SCALES for h in _HALF_LENGTHS), key=loss)

    def rejecting(
        self,
        logits: np.ndarray,
        n_words: np.ndarray,
        labels: np.ndarray,
        precision: float,
    ) -> "Calibration":
        """Return a copy with the lowest threshold (at least 0.5) that achieves ``precision``."""
        confidence = self.probabilities(logits, n_words).max(axis=1)
        order = np.argsort(-confidence, kind="stable")
        n_correct = np.cumsum(logits.argmax(axis=1)[order] == labels[order])
        meets_target = n_correct >= precision * np.arange(1, len(order) + 1)
        threshold = (
            0.0
            if meets_target[-1]
            else confidence[order][meets_target].min(initial=1.0)
        )
        return self._replace(threshold=max(float(threshold), 0.5))


class LanguageModel(NamedTuple):
    """Subword ``embeddings`` (buckets x width) and output ``weights`` (width x languages)."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        examples: pa.Table,
        n_buckets: int,
        width: int,
        epochs: int,
        learning_rate: float,
        precision: float,
    ) -> "LanguageModel":
        """Train with SGD on the output of ``build_examples``, holding out the calibration set."""
        languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
        buckets, bounds = from_lists(examples["buckets"].combine_chunks())
        frequencies = from_lists(examples["shares"].combine_chunks())[0]
        features = [
            (buckets[a:b], frequencies[a:b]) for a, b in zip(bounds, bounds[1:])
        ]
        # If a language has only calibration examples, use them for training instead.
        is_holdout = examples["calibrates"].to_numpy()
        is_holdout = is_holdout & np.isin(labels, labels[~is_holdout])

        rng = np.random.default_rng(0)
        embeddings = np.zeros((n_buckets, width), np.float32)
        weights = rng.normal(size=(width, len(languages))).astype(np.float32)
        train_indices = np.flatnonzero(~is_holdout)
        steps = np.concatenate([rng.permutation(train_indices) for _ in range(epochs)])
        for example_idx, rate in zip(
            steps, np.linspace(learning_rate, 0, len(steps)).tolist()
        ):
            bucket_ids, freqs = features[example_idx]
            vectors = embeddings[bucket_ids]
            average = freqs @ vectors
            error = _softmax(average @ weights)
            error[labels[example_idx]] -= 1
            embeddings[bucket_ids] = vectors - freqs[:, None] * (weights @ error * rate)
            weights -= average[:, None] * (error * rate)

        calibration = Calibration()
        if is_holdout.any():
            averages = np.array(
                [freqs @ embeddings[bucket_ids] for bucket_ids, freqs in features]
            )
            inputs = (averages @ weights, examples["n_words"].to_numpy(), labels)
            # Tune the threshold on full texts only: an excerpt may quote another language.
            is_full_holdout = is_holdout & ~examples["is_excerpt"].to_numpy()
            calibration = Calibration.fit(*(x[is_holdout] for x in inputs))
            calibration = calibration.rejecting(
                *(x[is_full_holdout] for x in inputs), precision
            )
        return cls(languages.tolist(), embeddings, weights, calibration)

    def predict(self, texts: pa.Array) -> dict:
        """Return each text's most likely language, its probability and a low-confidence flag."""
        predicted = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            words = Words.of(pc.utf8_lower(texts))
            probs = self.calibration.probabilities(self._logits(words), words.lengths)
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            predicted[has_letter] = probs[has_letter].argmax(axis=1)
            score[has_letter] = probs[has_letter].max(axis=1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predicted),
            "score": score,
            "rejected": score < self.calibration.threshold,
        }

    def folded(self) -> "LanguageModel":
        """Fold the output weights into the embeddings if that reduces the embedding width.

        The resulting model is equivalent because averaging is linear.
        """
        width, n_languages = self.weights.shape
        if width <= n_languages:
            return self
        return self._replace(
            embeddings=self.embeddings @ self.weights, weights=np.eye(n_languages)
        )

    def _logits(self, words: Words) -> np.ndarray:
        buckets, bounds = hash_subwords(words.vocabulary, len(self.embeddings))
        n_subwords = reduce_rows(np.diff(bounds)[words.ids], words.bounds)
        word_sums = (
            reduce_rows(column.copy()[buckets], bounds) for column in self.embeddings.T
        )
        text_sums = [
            reduce_rows(sums.astype(float)[words.ids], words.bounds)
            for sums in word_sums
        ]
        return (np.array(text_sums) / np.maximum(n_subwords, 1)).T @ self.weights
