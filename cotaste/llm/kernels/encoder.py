"""Encoding chunks of text with a byte-level BPE tokenizer file, one distinct word at a time."""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cotaste.llm.kernels.arrays import concat_lists, list_bounds, to_lists
from cotaste.llm.kernels.merges import MergeTable
from cotaste.llm.kernels.words import Words

ID_LIST_TYPE = pa.list_(pa.int32())

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_UNICODE = {
    byte: 0x100 + n for n, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Plain words (Latin-1 letters plus optional trailing punctuation) can skip the pre-tokenizer regex.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"

# Prefix that marks a piece as an added token. It never occurs in a byte-level piece.
_ADDED_TOKEN_MARKER = "\x00"


def check_supported(definition: dict) -> None:
    """Raise ``ValueError`` if the tokenizer file uses options that ``Encoder`` doesn't support."""
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(definition["pre_tokenizer"])
        or (definition["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _apply_by_mask(
    values: pa.Array, mask: pa.Array, true_fn: Callable, false_fn: Callable
) -> pa.Array:
    """Apply ``true_fn`` where ``mask`` is true and ``false_fn`` elsewhere, preserving order."""
    parts = [false_fn(values.filter(pc.invert(mask))), true_fn(values.filter(mask))]
    indices = pc.inverse_permutation(pc.sort_indices(mask).cast(pa.int64()))
    return pa.concat_arrays(parts).take(indices)


class Encoder:
    """A tokenizer that produces the same ids as the tokenizers library, without special tokens.

    Args:
        definition: The JSON contents of the tokenizer file.
        speculate: Merge with a ``MergeTable`` instead of the library's model.
        cache_words: Number of encoded words to cache between chunks.
    """

    def __init__(self, definition: str, speculate: bool, cache_words: int = 1_500_000):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._merge = self._merge_in_library
        if speculate:
            self._merge = MergeTable(json.loads(definition)["model"]).encode
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        pattern = "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
        self._added = re.compile(f"({pattern or '(?!)'})")
        ids = range(self._library.get_vocab_size())
        self._tokens = pa.array(map(self._library.id_to_token, ids), pa.string())
        self._cache_words = cache_words
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], ID_LIST_TYPE)
        self._word_wise = self._splits_into_plain_words()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._word_wise:
            return self._encode_pieces(self._split(texts))
        words = Words.of(texts)
        return concat_lists(
            self._encode_words(words.vocabulary).take(words.ids), words.bounds
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        bounds = list_bounds(ids)
        bounds -= np.searchsorted(np.flatnonzero(~is_known), bounds)
        tokens = to_lists(self._tokens.take(flat_ids[is_known]), bounds)
        if self._library.decoder is None:
            return pc.binary_join(tokens, " ")
        byte_level_texts = pc.binary_join(tokens, "").to_pylist()
        raw = (
            text.translate(_UNICODE_TO_BYTE).encode("latin-1")
            for text in byte_level_texts
        )
        return pa.array((text.decode(errors="replace") for text in raw), pa.string())

    def _splits_into_plain_words(self) -> bool:
        """Check if the tokenizer drops whitespace, lowercases and splits like ``_split_plain``."""
        samples = [
            _LETTERS,
            *(f"Word{punct}" for punct in _TRAILING_PUNCTUATION),
            f"a{_TRAILING_PUNCTUATION}",
        ]
        expected = self._split_plain(pa.array(samples)).flatten()
        return (
            self._split(pa.array([" \t\n\x0b\x0c\r".join(samples)]))
            .flatten()
            .equals(expected)
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct words, splitting and merging only the cache misses."""
        if len(self._known_words) > self._cache_words:
            self._known_words, self._known_ids = (
                self._known_words[:0],
                self._known_ids[:0],
            )
        matches = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        is_plain = pc.match_substring_regex(new_words, _PLAIN_WORD_PATTERN)
        new_ids = self._encode_pieces(
            _apply_by_mask(new_words, is_plain, self._split_plain, self._split)
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pieces: added tokens and the pre-tokens of the text between them."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer else str

        def split_text(text: str) -> list[str]:
            pieces = []
            for i, part in enumerate(self._added.split(text)):
                if i % 2:
                    pieces.append(_ADDED_TOKEN_MARKER + part)
                else:
                    pieces += [
                        piece
                        for piece, _ in pre_tokenizer.pre_tokenize_str(normalize(part))
                    ]
            return pieces

        return pa.array(map(split_text, texts.to_pylist()), pa.list_(pa.string()))

    @staticmethod
    def _split_plain(words: pa.StringArray) -> pa.ListArray:
        """Split plain words in a single batch, as a fast path for ``_split``."""
        if not len(words):
            return pa.array([], pa.list_(pa.string()))
        joined = "/".join(words.to_numpy(zero_copy_only=False)).lower()
        byte_level_text = joined.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        delimited = re.sub(
            f"(?=[{_TRAILING_PUNCTUATION}])(?<![{_TRAILING_PUNCTUATION}])",
            " ",
            byte_level_text,
        )
        return pc.split_pattern(
            pc.split_pattern(pa.array([delimited]), "/").flatten(), " "
        )

    def _encode_pieces(self, pieces: pa.ListArray) -> pa.ListArray:
        dict_encoded = pieces.flatten().dictionary_encode()
        is_added = pc.starts_with(dict_encoded.dictionary, _ADDED_TOKEN_MARKER)
        ids = _apply_by_mask(
            dict_encoded.dictionary, is_added, self._look_up_added, self._merge
        )
        return concat_lists(ids.take(dict_encoded.indices), list_bounds(pieces))

    def _look_up_added(self, pieces: pa.StringArray) -> pa.ListArray:
        tokens = (
            piece.removeprefix(_ADDED_TOKEN_MARKER) for piece in pieces.to_pylist()
        )
        return pa.array(
            [[self._library.token_to_id(token)] for token in tokens], ID_LIST_TYPE
        )

    def _merge_in_library(self, pieces: pa.StringArray) -> pa.ListArray:
        merged = map(
            self._library.model.tokenize, pieces.to_numpy(zero_copy_only=False)
        )
        ids, bounds = [], [0]
        for tokens in merged:
            ids += [token.id for token in tokens]
            bounds.append(len(ids))
        return to_lists(np.array(ids, np.int32), np.array(bounds))
