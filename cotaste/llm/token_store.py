"""Storage of token ids as Parquet list columns, optimized for selective reads.

A store is a directory of shards sorted by ``doc_id``, plus a manifest with one row per shard.
Token ids are dictionary-encoded and the ascending columns are delta-encoded. Row groups and pages
are kept small and have page indexes, so reading selected documents or a token range decodes only
a few pages, and metadata queries read no token data.

A null or empty text is stored as just the end id. Each write atomically overwrites the store.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct

from cotaste.llm import bpe
from cotaste.llm.corpus import deduplicate_by_doc_id, select_texts
from cotaste.llm.kernels.arrays import from_lists, to_lists
from cotaste.llm.kernels.words import chunk_texts
from cotaste.operators.ordering import with_prefix_sum
from cotaste.sources.outputs import Output

# A shard's id is its first ``doc_id``; ``position`` is the row's token offset within the shard.
_TOKENS_SCHEMA = (
    "doc_id bigint, shard bigint, position bigint, n_tokens bigint, ids array<int>"
)
_MANIFEST_SCHEMA = (
    "shard bigint, n_documents bigint, longest bigint, n_tokens bigint, start bigint"
)


class TokenStore:
    """A tokenized corpus stored at ``path``, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._output = Output(spark, path)

    def write(
        self,
        documents: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        row_group_bytes: int = 16 << 20,
        page_bytes: int = 256 << 10,
    ) -> None:
        """Write each document's token ids plus ``end_id``, with one shard per shuffle partition."""
        parquet_options = {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": True,
            "parquet.block.size": row_group_bytes,
            "parquet.page.size": page_bytes,
            "parquet.page.size.row.check.min": 1,
        }
        tokens = _encode_in_order(documents, end_id, tokenizer_path)

        def write_files(folder: str) -> None:
            tokens.write.options(**parquet_options).parquet(f"{folder}/tokens")
            _build_manifest(self._tokens(folder)).write.parquet(f"{folder}/manifest")

        self._output.commit(write_files)

    def folder(self) -> str:
        """Return the directory containing the current ``tokens`` and ``manifest``."""
        return self._output.current_folder()

    def manifest(self) -> DataFrame:
        """Return ``shard, n_documents, longest, n_tokens, start`` for each shard."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder()}/manifest"
        )

    def index(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens``, where ``start`` is the global token offset."""
        joined = self._tokens().join(self.manifest().select("shard", "start"), "shard")
        start = col("start") + col("position")
        return joined.select("doc_id", start.alias("start"), "n_tokens")

    def documents(self) -> DataFrame:
        """Return ``doc_id, ids``. Filtering on ``doc_id`` prunes files, row groups and pages."""
        return self._tokens().select("doc_id", "ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id, start, ids`` for each document's slice of tokens ``[start, stop)``."""
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        shards = self.manifest().where(overlaps & lit(start < stop))
        shard_info = struct("shard", "start", "longest")
        first, last = shards.agg(F.min(shard_info), F.max(shard_info)).first()
        tokens = self._tokens()
        if first is not None:
            # Use simple comparisons with literals so they are pushed down to the page indexes.
            shard_id = col("shard")
            position = col("position")
            tokens = tokens.where(
                shard_id.between(first.shard, last.shard)
                & (
                    (shard_id > first.shard)
                    | (position > start - first.start - first.longest)
                )
                & ((shard_id < last.shard) | (position < stop - last.start))
            )
        tokens = tokens.join(shards.select("shard", "start"), "shard")
        tokens = tokens.withColumn("start", col("start") + col("position")).where(
            overlaps
        )
        slice_start = greatest("start", lit(start))
        ids = F.slice(
            "ids", slice_start - col("start") + 1, least("n_tokens", stop - slice_start)
        )
        return tokens.select("doc_id", slice_start.alias("start"), ids.alias("ids"))

    def _tokens(self, folder: str | None = None) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(
            f"{folder or self.folder()}/tokens"
        )


def _encode_in_order(
    documents: DataFrame, end_id: int, tokenizer_path: str | None
) -> DataFrame:
    """Tokenize documents into shard rows. Texts are sorted first to avoid shuffling tokens."""
    get_encoder = bpe.broadcast_encoder(documents.sparkSession, tokenizer_path)
    chunk_bytes = bpe.CHUNK_BYTES

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id, token_offset = None, 0
        for chunk in chunk_texts(batches, chunk_bytes):
            shard_id = chunk["doc_id"][0] if shard_id is None else shard_id
            ids, offsets = from_lists(get_encoder().encode(chunk["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": pa.repeat(shard_id, len(chunk)),
                    "position": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_lists(ids, offsets),
                }
            )
            token_offset += len(ids)

    sorted_texts = select_texts(deduplicate_by_doc_id(documents)).orderBy("doc_id")
    return sorted_texts.mapInArrow(encode_shard, _TOKENS_SCHEMA)


def _build_manifest(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        count("*").alias("n_documents"),
        F.max("n_tokens").alias("longest"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return with_prefix_sum(shards, ["shard"], "n_tokens", "start")
