"""Naive reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from functools import cache

import xxhash
from tokenizers import Tokenizer

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def ngrams(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None, path: str) -> list[int]:
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def exact_duplicates(texts: dict) -> dict:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(words(text))].append((-len(text or ""), doc_id))
    return {
        doc_id: (
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(normalized_text),
        )
        for normalized_text, group in groups.items()
        for _, doc_id in group
    }


def fingerprint(text: str | None) -> int:
    tokens = words(text, lower=True)
    shingles = ngrams(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints: dict[int, int], radius: int = 3) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node], node_fp = root, fingerprints[node]
                stack += [
                    n
                    for n, fp in fingerprints.items()
                    if (fp ^ node_fp).bit_count() <= radius
                ]
    return component_ids


def repetition_stats(text: str | None, width: int = 8) -> dict:
    tokens = words(text)
    counts = Counter(windows := ngrams(tokens, width))
    repeated_positions = {
        n + k
        for n, window in enumerate(windows)
        if counts[window] > 1
        for k in range(width)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "repeat_chars": sum(len(tokens[n]) for n in repeated_positions),
    }


def words_after_span_dedup(texts: dict, width: int = 20) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, removed = words(texts[doc_id]), set()
        for start, window in enumerate(ngrams(tokens, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated[doc_id] = [
            token for n, token in enumerate(tokens) if n not in removed
        ]
    return deduplicated


class KatzBackoffModel:
    """Dictionary-based Katz backoff model. The empty string is the end-of-document token."""

    def __init__(self, texts, order: int = 3, k: int = 5):
        self.order, self.k = order, k
        self.after = defaultdict(Counter)
        for text in texts:
            for gram in self.grams(text):
                for start in range(order):
                    self.after[gram[start:-1]][gram[-1]] += 1
        self.n = Counter(
            (len(h), c) for h, counts in self.after.items() for c in counts.values()
        )
        self.n_unseen = max(
            self.n[0, 1] * (self.n[0, 1] - 1) // (2 * self.n[0, 2] + 2), 1
        )
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def grams(self, text: str | None) -> list[tuple]:
        return ngrams(
            [""] * (self.order - 1) + words(text, lower=True) + [""], self.order
        )

    def discounted(self, history_length: int, count: int) -> float:
        n_singletons = self.n[history_length, 1]
        cutoff_mass = (self.k + 1) * self.n[history_length, self.k + 1]
        if count > self.k or n_singletons in (0, cutoff_mass):
            return count
        good_turing_count = (
            (count + 1)
            * self.n[history_length, count + 1]
            / self.n[history_length, count]
        )
        ratio = (good_turing_count / count - cutoff_mass / n_singletons) / (
            1 - cutoff_mass / n_singletons
        )
        return count * ratio if 0 < ratio < 1 else count

    def _seen(self, history: tuple) -> dict:
        counts = self.after.get(history, {})
        discounted_counts = {
            word: self.discounted(len(history), count) for word, count in counts.items()
        }
        total = sum(counts.values()) + (discounted_counts == counts)
        return {word: count / total for word, count in discounted_counts.items()}

    def _weight(self, history: tuple) -> float:
        seen_probs = self.seen(history)
        lower_order_mass = (
            1 - sum(self.probability(history[1:], word) for word in seen_probs)
            if history
            else 1
        )
        return (1 - sum(seen_probs.values())) / lower_order_mass

    def probability(self, history: tuple, word: str) -> float:
        if word in self.seen(history):
            return self.seen(history)[word]
        lower_order_prob = (
            self.probability(history[1:], word) if history else 1 / self.n_unseen
        )
        return self.weight(history) * lower_order_prob

    def describe(self, text: str | None) -> tuple:
        grams, counts = self.grams(text), self.after[()]
        total = counts.total() + 0.1 * (len(counts) + 1)
        return (
            len(grams),
            sum(gram[-1] in counts for gram in grams),
            sum(math.log10((counts[gram[-1]] + 0.1) / total) for gram in grams),
            sum(math.log10(self.probability(gram[:-1], gram[-1])) for gram in grams),
        )
