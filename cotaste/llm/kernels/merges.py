"""Byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its text if and only if every token and every adjacent
pair encodes to itself (Berglund and van der Merwe, 2023). A cheap greedy tokenization can
therefore be verified, and the full merge algorithm only runs on words that fail verification.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotaste.llm.kernels.arrays import (
    lengths_to_bounds,
    find,
    from_binary,
    parent_indices,
    to_lists,
)


class MergeTable:
    """The merge rules of a BPE ``model`` loaded from a tokenizer file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._size = vocab_size = max(vocabulary.values()) + 1

        characters = [token for token in vocabulary if len(token) == 1]
        self._symbols = np.zeros((2, max(map(ord, characters)) + 1), np.int64)
        for character in characters:
            self._symbols[:, ord(character)] = (
                vocabulary[character],
                vocabulary[character + suffix],
            )

        keys = left * vocab_size + right
        self._rank_of_pair = dict(zip(keys.tolist(), range(len(keys))))
        self._merged = merged.tolist()
        self._pair_ranks = np.argsort(keys)
        self._pair_keys = keys[self._pair_ranks]
        # The merge rule that produces each token; base symbols have rank -1.
        self._left, self._right, self._rank = np.full((3, vocab_size), -1)
        self._left[merged], self._right[merged] = left, right
        self._rank[merged] = ranks = np.arange(len(merged))

        # Verification requires one rule per merged token, ranked after the rules for its parts.
        is_ordered = np.maximum(self._rank[left], self._rank[right]) < ranks
        self._can_verify = bool(np.all(is_ordered & (self._rank[merged] == ranks)))
        if self._can_verify:
            can_merge = self._compatible(left, right, ranks)
            self._build_trie([rule for rule, usable in zip(rules, can_merge) if usable])

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token IDs of each word. Words must be non-empty."""
        bounds = lengths_to_bounds(pc.utf8_length(words).to_numpy())
        text = from_binary(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols = self._symbols[0, code_points]
        symbols[bounds[1:] - 1] = self._symbols[1, code_points[bounds[1:] - 1]]

        tokens = symbols
        token_bounds = bounds
        fallback_indices = np.arange(len(words))
        if self._can_verify:
            tokens, token_bounds = self._propose(symbols, bounds)
            fallback_indices = self._refute(tokens, token_bounds)
        spans = zip(
            bounds[fallback_indices].tolist(), bounds[fallback_indices + 1].tolist()
        )
        exact_tokens = [
            self._merge_exactly(symbols[start:stop].tolist()) for start, stop in spans
        ]
        candidates = to_lists(tokens.astype(np.int32), token_bounds)
        result_indices = np.arange(len(words))
        result_indices[fallback_indices] = len(words) + np.arange(len(fallback_indices))
        return pa.concat_arrays(
            [candidates, pa.array(exact_tokens, candidates.type)]
        ).take(result_indices)

    def _build_trie(self, rules: list[tuple[int, int, int]]) -> None:
        """Build a trie of tokens that encode to themselves. Node ``s`` represents symbol ``s``."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._rank < 0).tolist()
        }
        token_nodes = {symbol: symbol for symbol in token_symbols}
        edges: dict[int, int] = {}
        for left, right, merged in rules:
            if left in token_symbols and right in token_symbols:
                node = token_nodes[left]
                for symbol in token_symbols[right]:
                    node = edges.setdefault(
                        node * self._size + symbol, self._size + len(edges)
                    )
                token_symbols[merged], token_nodes[merged] = (
                    token_symbols[left] + token_symbols[right],
                    node,
                )
        self._edges, self._children = (
            np.array(sorted(edges.items())).reshape(-1, 2).T.copy()
        )
        self._token_at = np.full(self._size + len(edges), -1)
        self._token_at[list(token_nodes.values())] = list(token_nodes)

    def _propose(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match and return the tokens and per-word bounds."""
        word_ends = np.repeat(bounds[1:], np.diff(bounds))
        longest_tokens = symbols.copy()
        stops = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(starts):
            in_word = starts + depth < word_ends[starts]
            starts, nodes = starts[in_word], nodes[in_word]
            edges = find(self._edges, nodes * self._size + symbols[starts + depth])
            starts = starts[edges >= 0]
            nodes = self._children[edges[edges >= 0]]
            depth = depth + 1
            tokens = self._token_at[nodes]
            match_starts = starts[tokens >= 0]
            longest_tokens[match_starts], stops[match_starts] = (
                tokens[tokens >= 0],
                match_starts + depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        starts = bounds[:-1]
        while len(starts):
            is_token_start[starts] = True
            starts = stops[starts[stops[starts] < word_ends[starts]]]
        return longest_tokens[is_token_start], lengths_to_bounds(is_token_start)[bounds]

    def _refute(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the indices of words with an adjacent token pair that does not encode to itself."""
        word_indices = parent_indices(bounds)
        starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        rank_limits = np.full(len(starts), len(self._merged))
        return np.unique(
            word_indices[
                starts[
                    ~self._compatible(tokens[starts], tokens[starts + 1], rank_limits)
                ]
            ]
        )

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge below its rank limit crosses the boundary.

        Merges on both sides of the boundary are undone in reverse order. Among merges of equal
        rank, the leftmost is treated as having been applied first.
        """
        is_compatible, active = np.ones(len(left), bool), np.arange(len(left))
        while len(active):
            rule_indices = find(self._pair_keys, left * self._size + right)
            crosses_boundary = (rule_indices >= 0) & (
                self._pair_ranks[rule_indices] < rank_limits
            )
            is_compatible[active[crosses_boundary]] = False
            split_left = self._rank[left] > self._rank[right]
            rank_limits = np.where(split_left, self._rank[left], self._rank[right] + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
            is_active = ~crosses_boundary & (rank_limits > 0)
            active, left, right, rank_limits = (
                array[is_active] for array in (active, left, right, rank_limits)
            )
        return is_compatible

    def _merge_exactly(self, tokens: list[int]) -> list[int]:
        """Apply the merge rules to one word, lowest rank first, breaking ties left to right."""
        get_rank = self._rank_of_pair.get
        vocab_size = self._size
        n_tokens = len(tokens)
        next_pos = list(range(1, n_tokens + 1))
        prev_pos = list(range(-1, n_tokens))
        ranks = [
            get_rank(left * vocab_size + right)
            for left, right in zip(tokens, tokens[1:])
        ] + [None]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = self._merged[rank], None
            ranks[pos] = ranks[right_pos] = None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for start in (prev_pos[pos], pos):
                if start >= 0 and next_pos[start] < n_tokens:
                    ranks[start] = get_rank(
                        tokens[start] * vocab_size + tokens[next_pos[start]]
                    )
                    if ranks[start] is not None:
                        heapq.heappush(heap, (ranks[start], start))
        return [token for token in tokens if token is not None]
