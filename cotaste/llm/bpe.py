"""BPE encoding and decoding that match the output of the tokenizers library.

``encode`` is speculative: it tokenizes each distinct word by greedy longest match, validates all
adjacent token pairs at once, and falls back to step-by-step merges only for words that fail.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the layout that
trainers memory-map. Each input row produces one output row, with no shuffle. Null or empty text
encodes to an empty id sequence, which decodes to an empty string. Special tokens are recognized in
the text but never added. The tokenizer file's truncation and padding settings are ignored.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cotaste.llm.corpus import map_chunks, select_texts
from cotaste.llm.kernels.arrays import from_binary, from_lists, to_binary, to_lists
from cotaste.llm.kernels.encoder import Encoder, check_supported

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Larger than the default because the word cache is scanned once per chunk.
CHUNK_BYTES = 8 << 20


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None, speculate: bool = False
) -> Callable[[], Encoder]:
    """Return a getter for the worker-local ``Encoder``, whose cache persists across tasks.

    The tokenizer file is read on the driver and broadcast. It defaults to ``DEFAULT_TOKENIZER`` in
    the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    if tokenizer_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    check_supported(json.loads(definition))
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], speculate)
        return state["encoder"]

    return get_encoder


def encode(
    documents: DataFrame, tokenizer_path: str | None = None, decoded: bool = False
) -> DataFrame:
    """Tokenize documents into ``doc_id, n_tokens, ids``, optionally with the ``decoded`` text."""
    get_encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_path, speculate=True
    )

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        ids = get_encoder().encode(chunk["text"])
        columns = {"n_tokens": ids.value_lengths(), "ids": to_binary(*from_lists(ids))}
        return columns | ({"decoded": get_encoder().decode(ids)} if decoded else {})

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded string" if decoded else ""
    )
    return map_chunks(select_texts(documents), encode_chunk, schema, CHUNK_BYTES)


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode rows of ``doc_id, ids`` into ``doc_id, decoded``. Null ids are treated as empty."""
    get_encoder = broadcast_encoder(encoded.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return get_encoder().decode(to_lists(*from_binary(ids, "<u4")))

    return encoded.select("doc_id", decode_ids("ids").alias("decoded"))


def ids_to_binary(token_ids: Column) -> Column:
    """Convert an ``array<int>`` column of token ids to the little-endian binary layout."""

    @arrow_udf("binary")
    def little_endian(ids: pa.Array) -> pa.Array:
        return to_binary(*from_lists(ids))

    return little_endian(token_ids)
