"""Exact substring deduplication of a corpus, using a compressed FM-index per shard.

A word is removed if it lies in a window of consecutive words that also occurs earlier: in a
document with a smaller id, or at a lower offset in the same one. Windows are matched against the
original input, so the first occurrence is always kept. Words are compared exactly; hashes are only
used for partitioning.

Searching every document in every shard would be quadratic, so the corpus is sharded by content:

1. Texts are split into overlapping passages, such that identical windows have the same anchor.
   A passage with a unique anchor can't contain a duplicate, so its words are never shuffled.
2. The remaining passages are partitioned by anchor, and each shard builds an FM-index. Backward
   search over its wavelet trees gives each passage's matching statistics against the earlier
   ones, and matches at least one window long are reported as intervals.
3. A hot anchor is salted across several shards. The first occurrences from each shard are then
   regrouped, using the whole window as the anchor, until no anchor is split across groups.

Null, blank and short texts have no words removed. If every word is removed, an empty text is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cotaste.llm.corpus import (
    deduplicate_by_doc_id,
    map_chunks,
    write_scratch_table,
    materialize_result,
    select_texts,
    sanitized_text,
    find_duplicate_key_rows,
)
from cotaste.llm.kernels.arrays import rebatch_by_key
from cotaste.llm.kernels.passages import (
    cut_out,
    cut_passages,
    find_anchors,
    search_shard,
)
from cotaste.llm.kernels.words import chunk_texts

_ANCHORS_SCHEMA = "anchor bigint, doc_id bigint, start int, length int"
_PASSAGES_SCHEMA = (
    "group bigint, is_partial boolean, doc_id bigint, start int, text string"
)
_SEARCH_RESULT_SCHEMA = "doc_id bigint, start int, stop int, text string"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "spans array<struct<start: int, stop: int>>, text string"
)


@dataclass(frozen=True)
class SubstringSettings:
    """Duplicate matching and sharding settings. Only ``window`` affects results.

    Attributes:
        window: Minimum number of consecutive words that count as a duplicate.
        anchor_words: Number of words per anchor. More give rarer anchors and shorter passages.
        group_size: Number of passages per anchor that are guaranteed to share a shard.
        shard_size: Number of passages per index.
    """

    window: int = 20
    anchor_words: int = 7
    group_size: int = 2048
    shard_size: int = 16_384

    def __post_init__(self):
        if (
            not 1 <= self.anchor_words <= self.window
            or min(self.group_size, self.shard_size) < 2
        ):
            raise ValueError(
                "An anchor must fit a window, and groups and shards hold two passages"
            )


def remove_repeats(
    documents: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed``, the removed word ``spans`` and remaining ``text``."""
    texts = select_texts(deduplicate_by_doc_id(documents))
    return map_chunks(
        texts.join(_find_repeated_spans(texts, settings), "doc_id", "left"),
        cut_out,
        _RESULT_SCHEMA,
    )


def deduplicate_substrings(
    documents: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeats``, preserving all other document columns."""

    @arrow_udf("string")
    def remove_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = chunk_texts([pa.record_batch({"text": text, "spans": spans})], 2 << 20)
        return pa.concat_arrays([cut_out(chunk)["text"] for chunk in chunks])

    documents = deduplicate_by_doc_id(documents)
    repeats = _find_repeated_spans(select_texts(documents), settings)
    is_unchanged = repeats["spans"].isNull()
    # Only texts with spans to remove are sent to the Python worker.
    deduped_text = remove_spans_udf(
        when(is_unchanged, "").otherwise(sanitized_text()), repeats["spans"]
    )
    joined = documents.join(repeats, documents["doc_id"] == repeats["doc_id"], "left")
    deduped = joined.withColumn(
        "text", when(is_unchanged, col("text")).otherwise(deduped_text)
    )
    return deduped.drop(repeats["doc_id"], repeats["spans"])


def _find_repeated_spans(texts: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Return ``doc_id, spans`` for texts with repeats. The spans are sorted and may overlap."""

    def compute_spans() -> DataFrame:
        results = [
            write_scratch_table(
                _search_passages(_find_candidate_passages(texts, settings), settings)
            )
        ]
        while not (pending := results[-1].where("text IS NOT NULL")).isEmpty():
            windows = _assign_groups(
                pending.withColumn("anchor", xxhash64("text")), settings
            )
            results.append(
                write_scratch_table(_search_passages(windows.drop("stop"), settings))
            )
        intervals = reduce(DataFrame.union, results).where("text IS NULL")
        spans = sort_array(collect_list(struct("start", "stop")))
        return intervals.groupBy("doc_id").agg(spans.alias("spans"))

    return materialize_result(texts.sparkSession, compute_spans)


def _find_candidate_passages(
    texts: DataFrame, settings: SubstringSettings
) -> DataFrame:
    """Return the passages whose anchor occurs more than once, including their text."""
    window = settings.window
    anchor_words = settings.anchor_words

    def group_passages_by_doc() -> DataFrame:
        anchors = map_chunks(
            texts,
            lambda chunk: find_anchors(chunk, window, anchor_words),
            _ANCHORS_SCHEMA,
        )
        passage_list = collect_list(struct("group", "is_partial", "start", "length"))
        return (
            _assign_groups(write_scratch_table(anchors), settings)
            .groupBy("doc_id")
            .agg(passage_list.alias("passages"))
        )

    candidates = materialize_result(texts.sparkSession, group_passages_by_doc)
    return map_chunks(texts.join(candidates, "doc_id"), cut_passages, _PASSAGES_SCHEMA)


def _assign_groups(passages: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Replace each shared ``anchor`` with a salted ``group``; ``is_partial`` flags split anchors."""
    n_groups = ceil(col("group_size") / settings.group_size)
    group_key = xxhash64(
        "anchor", pmod(xxhash64("doc_id", "start", n_groups), n_groups)
    )
    candidates = find_duplicate_key_rows(passages, "anchor")
    grouped = candidates.withColumns({"group": group_key, "is_partial": n_groups > 1})
    return grouped.drop("anchor", "group_size")


def _search_passages(passages: DataFrame, settings: SubstringSettings) -> DataFrame:
    window = settings.window
    shard_size = settings.shard_size

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "group", shard_size):
            yield from search_shard(shard, window)

    sorted_passages = passages.repartition("group").sortWithinPartitions("group")
    return sorted_passages.mapInArrow(search_shards, _SEARCH_RESULT_SCHEMA)
