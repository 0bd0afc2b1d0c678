"""Score texts with a Katz backoff language model trained on all n-grams of a corpus.

Low counts are discounted with Good-Turing estimates, and each context's backoff weight normalizes
its probabilities to sum to exactly one. No n-gram or word is pruned. The vocabulary, counts and
weights are stored as tables with one row per bounded-size partition; only totals are collected to
the driver. Each token is routed to the partition that holds its backoff chain and scored there.

Tokens are ASCII-lowercased words, identified by a 64-bit hash, plus an end-of-sequence (EOS) token
that also left-pads the history. Each input row produces one output row. A null or blank text
consists of the EOS token only. A model trained on an empty corpus scores every text as 0.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Tuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from cotaste.llm.corpus import (
    map_chunks,
    write_scratch_table,
    materialize_result,
    select_texts,
)
from cotaste.llm.kernels import blocks
from cotaste.llm.kernels.ngrams import Discount, Unigrams
from cotaste.llm.kernels.parcels import SCHEMA as PARCELS
from cotaste.llm.routing import (
    MessageRouter,
    serve_requests,
    cogroup_messages,
    flat_map_rows,
)
from cotaste.sources import filesystem
from cotaste.sources.outputs import Output
from cotaste.workspace import new_scratch_path, scratch_scope

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Scoring queries the shards in at most this many waves to reduce peak shuffle storage.
_MAX_WAVES = 4

_TABLE_NAMES = ("vocabulary", "ngrams", "weights")
_BLOCK_SCHEMA = "doc_ids array<bigint>, n_words bigint, tokens binary, words binary"
_SUMS_SCHEMA = "address bigint, sums binary, parents binary, split binary"
_COUNTS_SCHEMA = "address bigint, totals array<bigint>, payload binary"
_SCORES_SCHEMA = "address bigint, place bigint, units bigint"
_DOCUMENTS_SCHEMA = (
    "address bigint, place bigint, doc_id bigint, n_tokens bigint, n_known bigint, "
    "base_score double"
)


@dataclass(frozen=True)
class KatzSettings:
    """Model hyperparameters and partition sizes. Partition sizes don't affect results.

    Attributes:
        order: Maximum n-gram length, in words.
        max_discounted: The highest count that is discounted.
        block_bytes: Bytes of text per document block.
        shard_size: Approximate number of tokens, or words, per table partition.
        fan_out: Maximum number of messages a task emits per block or shard.
    """

    order: int = 3
    max_discounted: int = 5
    block_bytes: int = 8 << 20
    shard_size: int = 500_000
    fan_out: int = 512

    def __post_init__(self):
        if (
            min(self.order, self.shard_size, self.fan_out) < 2
            or self.max_discounted < 1
        ):
            raise ValueError(
                "Order, shard size and fan-out start at 2, and discounts at 1"
            )


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized document blocks, keyed by ``address``, and the router that delivers to them."""

    blocks: DataFrame
    route: MessageRouter


@dataclass(frozen=True)
class KatzModel:
    """A trained model's partitioned tables and summary statistics.

    Attributes:
        n_parts: Number of ``vocabulary`` partitions.
        n_tokens: Total number of training tokens.
        n_words: Number of distinct training tokens.
        n_with_count: For each order from 1, how many n-grams occur once, twice and so on.
    """

    vocabulary: DataFrame
    ngrams: DataFrame
    weights: DataFrame
    settings: KatzSettings
    n_parts: int
    n_tokens: int
    n_words: int
    n_with_count: list[list[int]]

    def encode(self, documents: DataFrame) -> EncodedCorpus:
        """Encode documents for ``score``. Only needed for those not passed to ``train``."""
        path = new_scratch_path(documents.sparkSession)
        with scratch_scope(documents.sparkSession):
            hashed, _ = _build_hashed_blocks(documents, lit(False), self.settings)
            return _look_up_words(
                hashed, self.vocabulary, self.n_parts, self.settings, path
            )

    def score(self, corpus: EncodedCorpus) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known`` and two log10 probabilities for each document.

        ``base_score`` uses additively smoothed unigrams, and ``score`` uses the Katz model.
        """
        spark = corpus.blocks.sparkSession
        n_shards = _plan_shard_layout(self.n_tokens, self.settings).n_shards
        wave_size = max(
            math.ceil(n_shards / _MAX_WAVES), 2 * spark.sparkContext.defaultParallelism
        )
        waves = [
            range(start, start + wave_size) for start in range(0, n_shards, wave_size)
        ]
        wave_scores = [
            materialize_result(spark, partial(self._score_wave, corpus, wave))
            for wave in waves
        ]
        score = (F.sum("units") * blocks.SCORE_UNIT + 0.0).alias("score")
        scores = (
            reduce(DataFrame.union, wave_scores).groupBy("address", "place").agg(score)
        )

        total = self.n_tokens + BASE_SMOOTHING * (self.n_words + 1)
        describe = partial(
            blocks.describe_documents, smoothing=BASE_SMOOTHING, total=total
        )
        doc_stats = flat_map_rows(corpus.blocks, describe, _DOCUMENTS_SCHEMA)
        return doc_stats.join(scores, ["address", "place"]).drop("address", "place")

    def save(self, path: str) -> None:
        """Write the model, atomically replacing any existing model at ``path``."""
        spark = self.ngrams.sparkSession
        totals = [self.n_parts, self.n_tokens, self.n_words, self.n_with_count]
        summary = {"settings": asdict(self.settings), "totals": totals}

        def write(folder: str) -> None:
            for name in _TABLE_NAMES:
                write_scratch_table(getattr(self, name), f"{folder}/{name}")
            filesystem.write_json(spark, f"{folder}/summary.json", summary)

        Output(spark, path).commit(write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by ``save``."""
        folder = Output(spark, path).current_folder()
        summary = filesystem.read_json(spark, f"{folder}/summary.json")
        tables = (spark.read.parquet(f"{folder}/{name}") for name in _TABLE_NAMES)
        return cls(*tables, KatzSettings(**summary["settings"]), *summary["totals"])

    def _score_wave(self, corpus: EncodedCorpus, shards: range) -> DataFrame:
        layout = _plan_shard_layout(self.n_tokens, self.settings)
        router = MessageRouter(layout.n_shards, self.settings.fan_out)
        response_span = corpus.route.span
        estimates = _estimate_parameters(self.n_tokens, self.n_with_count)
        build_requests = partial(
            blocks.ask_scores, layout=layout, shards=shards, span=router.span
        )
        tables = self.ngrams.select("address", "payload").unionByName(
            self.weights, True
        )
        responses = serve_requests(
            router.deliver(
                flat_map_rows(corpus.blocks.drop("doc_ids"), build_requests, PARCELS)
            ),
            tables.where(col("address").between(shards[0], shards[-1])),
            lambda requests, shard: blocks.answer_score_requests(
                requests, shard, *estimates, response_span
            ),
            2 * self.settings.shard_size,
        )
        by_block = corpus.route.deliver(responses).groupBy("address")
        return by_block.applyInArrow(blocks.add_scores, _SCORES_SCHEMA)


def train(
    documents: DataFrame,
    is_training: Column | None = None,
    settings: KatzSettings = KatzSettings(),
) -> tuple[KatzModel, EncodedCorpus]:
    """Train a model on the documents where ``is_training`` is true, by default all of them.

    Returns the model and all documents, including held-out ones, encoded for ``score``.
    """
    spark = documents.sparkSession
    is_training = lit(True) if is_training is None else is_training
    vocabulary_path = new_scratch_path(spark)
    corpus_path = new_scratch_path(spark)
    with scratch_scope(spark):
        hashed, n_block_words = _build_hashed_blocks(documents, is_training, settings)
        n_parts = max(math.ceil(n_block_words / settings.shard_size), 1)
        vocabulary = write_scratch_table(
            _count_words(hashed, n_parts, settings), vocabulary_path
        )
        corpus = _look_up_words(hashed, vocabulary, n_parts, settings, corpus_path)
    width = settings.max_discounted + 1
    n_tokens, n_words, *n_unigrams = _sum_totals(vocabulary, 2 + width)

    layout = _plan_shard_layout(n_tokens, settings)
    ngrams = write_scratch_table(_count_ngrams(corpus, layout, settings))
    flat_counts = n_unigrams + _sum_totals(ngrams, (settings.order - 1) * width)
    n_with_count = [
        flat_counts[start : start + width]
        for start in range(0, len(flat_counts), width)
    ]
    router = MessageRouter(layout.n_shards, settings.fan_out)
    estimates = _estimate_parameters(n_tokens, n_with_count)
    weights = materialize_result(
        spark, lambda: _compute_shard_weights(ngrams, router, *estimates)
    )
    totals = (n_parts, n_tokens, n_words, n_with_count)
    return KatzModel(vocabulary, ngrams, weights, settings, *totals), corpus


def _plan_shard_layout(n_tokens: int, settings: KatzSettings) -> blocks.ShardLayout:
    n_shards = max(math.ceil(n_tokens / settings.shard_size), 1)
    return blocks.ShardLayout(settings.order, n_shards, settings.shard_size // 2)


def _estimate_parameters(
    n_tokens: int, n_with_count: list[list[int]]
) -> tuple[list[Discount], Unigrams]:
    discounts = [
        Discount.good_turing(count_of_counts) for count_of_counts in n_with_count
    ]
    return discounts, Unigrams.estimate(n_tokens, n_with_count[0])


def _sum_totals(table: DataFrame, length: int) -> list[int]:
    sums = table.agg(*(F.sum(col("totals")[i]) for i in range(length))).first()
    return [total or 0 for total in sums]


def _build_hashed_blocks(
    documents: DataFrame, is_training: Column, settings: KatzSettings
) -> tuple[EncodedCorpus, int]:
    """Return addressed blocks of hashed words and the sum of their vocabulary sizes."""
    texts = select_texts(documents, is_training.eqNullSafe(True).alias("learns"))
    blocks_df = map_chunks(
        texts, blocks.make_block, _BLOCK_SCHEMA, settings.block_bytes
    )
    blocks_df = write_scratch_table(
        blocks_df.withColumn("slot", monotonically_increasing_id())
    )
    task_id = shiftright("slot", 33)
    row_index = col("slot") % 2**33
    stats = blocks_df.agg(
        F.max(task_id) + 1, F.max(row_index) + 1, F.sum("n_words")
    ).first()
    n_tasks, blocks_per_task, n_block_words = (value or 0 for value in stats)
    addressed_df = blocks_df.select(
        (task_id * blocks_per_task + row_index).alias("address"), "*"
    ).drop("slot")
    return (
        EncodedCorpus(
            addressed_df, MessageRouter(n_tasks * blocks_per_task, settings.fan_out)
        ),
        n_block_words,
    )


def _count_words(
    hashed: EncodedCorpus, n_parts: int, settings: KatzSettings
) -> DataFrame:
    router = MessageRouter(n_parts, settings.fan_out)
    send = partial(blocks.send_word_counts, n_parts=n_parts, span=router.span)
    reducer = partial(
        blocks.count_words, n_parts=n_parts, highest=settings.max_discounted + 1
    )
    return _reduce_messages(
        router.deliver(flat_map_rows(hashed.blocks, send, PARCELS)),
        reducer,
        _COUNTS_SCHEMA,
    )


def _look_up_words(
    hashed: EncodedCorpus,
    vocabulary: DataFrame,
    n_parts: int,
    settings: KatzSettings,
    path: str,
) -> EncodedCorpus:
    """Replace each word hash with its vocabulary id and count, and write the blocks to ``path``."""
    router = MessageRouter(n_parts, settings.fan_out)
    response_span = hashed.route.span
    build_requests = partial(blocks.ask_words, n_parts=n_parts, span=router.span)

    def serve_lookups() -> DataFrame:
        return hashed.route.deliver(
            serve_requests(
                router.deliver(
                    flat_map_rows(
                        hashed.blocks.select("address", "words"),
                        build_requests,
                        PARCELS,
                    )
                ),
                vocabulary,
                lambda requests, part: blocks.answer_word_lookups(
                    requests, part, response_span
                ),
                2 * settings.shard_size,
            )
        )

    responses = materialize_result(vocabulary.sparkSession, serve_lookups)
    schema = f"address bigint, {_BLOCK_SCHEMA}"
    encoded = cogroup_messages(
        responses, hashed.blocks.drop("words"), blocks.learn_words, schema
    )
    return EncodedCorpus(write_scratch_table(encoded, path), hashed.route)


def _count_ngrams(
    corpus: EncodedCorpus, layout: blocks.ShardLayout, settings: KatzSettings
) -> DataFrame:
    router = MessageRouter(layout.n_shards, settings.fan_out)
    send = partial(blocks.send_ngram_counts, layout=layout, span=router.span)
    reducer = partial(
        blocks.count_ngrams, order=layout.order, highest=settings.max_discounted + 1
    )
    messages = router.deliver(flat_map_rows(corpus.blocks, send, PARCELS))
    return _reduce_messages(messages, reducer, f"{_COUNTS_SCHEMA}, notes binary")


def _reduce_messages(messages: DataFrame, reducer: partial, schema: str) -> DataFrame:
    def reduce_group(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield reducer(key[0].as_py(), batches)

    return messages.groupBy("address").applyInArrow(reduce_group, schema)


def _compute_shard_weights(
    ngrams: DataFrame,
    router: MessageRouter,
    discounts: list[Discount],
    unigrams: Unigrams,
) -> DataFrame:
    """Merge the partial sums of contexts split across shards, then compute backoff weights."""
    span = router.span
    sums = write_scratch_table(
        flat_map_rows(
            ngrams, partial(blocks.sum_contexts, discounts=discounts), _SUMS_SCHEMA
        )
    )
    send = partial(blocks.send_partial_sums, n_shards=router.n_addresses, span=span)
    partial_sums = router.deliver(flat_map_rows(sums, send, PARCELS)).groupBy("address")
    merged_sums = partial_sums.applyInArrow(
        lambda messages: blocks.merge_partial_sums(messages, span), PARCELS
    )
    return cogroup_messages(
        router.deliver(merged_sums),
        sums.drop("split"),
        lambda messages, shard: blocks.compute_shard_weights(messages, shard, unigrams),
        "address bigint, weights binary",
    )
