"""Quality rules for repetition within a text, detected with a word-level suffix array.

Longest-common-prefix intervals give the maximal repeated substrings. Their spans are merged, and
the rules limit both the fraction of the text they cover and the length of the longest repeat. Every
occurrence of a repeat counts, including the first and any that overlap.

Each input row produces one output row, with no shuffle. A null or blank text has zero counts and
fails the minimum length rule. For n words, worst-case time is O(n log² n) and memory is O(n).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cotaste.llm.corpus import map_chunks, select_texts
from cotaste.llm.kernels.suffixes import measure_repetition

# Small enough for the sorts to fit in the CPU cache.
_CHUNK_BYTES = 512 << 10

_METRICS_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, repeat_chars bigint, longest_repeat bigint, "
    "spans array<struct<start: bigint, stop: bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy. All limits are inclusive.

    Attributes:
        min_words: Minimum number of words in a text.
        min_repeat_words: Minimum number of words for a substring to count as a repeat.
        max_word_percent: Maximum percentage of words covered by repeats.
        max_char_percent: Maximum percentage of word characters covered by repeats.
        max_repeat_words: Maximum number of words in a single repeat.
    """

    min_words: int = 20
    min_repeat_words: int = 8
    max_word_percent: int = 30
    max_char_percent: int = 30
    max_repeat_words: int = 200


def apply_repetition_rules(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each text and apply the rules.

    Returns:
        The counts ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``) and
        ``n_dup_lines``; repeat coverage as ``n_repeat_words`` and ``repeat_chars``, the
        ``longest_repeat`` and the repeated word ``spans``; ``base_failed`` if the text violates
        ``min_words`` or ``max_word_percent``, and ``kept`` if it passes all rules.
    """
    min_words = rules.min_repeat_words
    metrics = map_chunks(
        select_texts(documents),
        lambda chunk: measure_repetition(chunk["text"], min_words),
        _METRICS_SCHEMA,
        _CHUNK_BYTES,
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        col("n_repeat_words") * 100 > n_words * rules.max_word_percent
    )
    passes_all_rules = (
        ~base_failed
        & (col("repeat_chars") * 100 <= col("word_chars") * rules.max_char_percent)
        & (col("longest_repeat") <= rules.max_repeat_words)
    )
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_all_rules})
