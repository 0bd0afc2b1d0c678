"""Best-fit packing of tokenized documents into sequences, with lower bounds on the bin count.

Only documents longer than a sequence are split. Pieces are hashed into partitions of bounded size,
and each partition is packed with best-fit decreasing. Dual feasible functions give each partition
a lower bound; a partition that meets it is provably optimal and final. The others are paired up to
repack the pieces of their unfilled sequences. This step shuffles only lengths, never tokens.

A null or empty text yields one piece containing only the end id. Ties are broken by ``doc_id``, so
which pieces share a sequence doesn't depend on the input partitioning.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from cotaste.llm import bpe
from cotaste.llm.corpus import (
    deduplicate_by_doc_id,
    map_chunks,
    write_scratch_table,
    select_texts,
)
from cotaste.llm.kernels.arrays import (
    lengths_to_bounds,
    from_lists,
    concat_ranges,
    to_binary,
)
from cotaste.llm.kernels.bins import repack_partition_pair, pack_partition
from cotaste.operators.skew import repartition_for_fanout
from cotaste.workspace import get_materialized_count

SEQUENCE_LENGTH = 2048

# Partitions are paired within groups of this size, so pairing is also distributed across tasks.
_PAIRING_GROUP_SIZE = 4096

_PIECE_KEY = ["doc_id", "piece"]
_PLACEMENT_SCHEMA = (
    "doc_id bigint, piece int, length bigint, partition bigint, bin bigint, offset bigint, "
    "n_bins bigint, lower_bound bigint"
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns:
        The columns ``doc_id, piece, start, length, ids``.
    """
    encoder = bpe.broadcast_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(chunk: pa.RecordBatch) -> dict:
        ids, bounds = from_lists(encoder().encode(chunk["text"]))
        n_ids = np.diff(bounds) + 1
        n_pieces = -(-n_ids // capacity)
        piece = concat_ranges(0, n_pieces)
        length = np.minimum(np.repeat(n_ids, n_pieces) - piece * capacity, capacity)
        return {
            "doc_id": np.repeat(chunk["doc_id"].to_numpy(), n_pieces),
            "piece": piece,
            "start": piece * capacity,
            "length": length,
            "ids": to_binary(
                np.insert(ids, bounds[1:], end_id), lengths_to_bounds(length)
            ),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_chunks(
        select_texts(deduplicate_by_doc_id(documents)),
        tokenize_and_split,
        schema,
        bpe.CHUNK_BYTES,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    partition_size: int = 20_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Pack pieces (``doc_id, piece, length``) into sequences, adding ``sequence_id, offset, gap``.

    ``gap`` is the sequence count of the piece's partition minus its lower bound; 0 proves
    optimality. A full-length piece always needs its own sequence, so it skips bin packing.

    Args:
        partition_size: Approximate number of pieces per partition.
        max_repack_rounds: Maximum rounds of pairwise repacking for partitions with a gap.
    """
    pieces = write_scratch_table(pieces.drop("sequence_id", "offset", "gap"))
    sizes = pieces.select(*_PIECE_KEY, col("length").cast("bigint"))
    is_short = col("length") < capacity
    n_short, max_length = sizes.agg(count_if(is_short), F.max("length")).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens can't fit a sequence of {capacity}"
        )

    n_partitions = max(math.ceil(n_short / partition_size), 1)
    placements = _assign_bins(
        sizes.where(is_short), capacity, n_partitions, max_repack_rounds
    )
    # Sequences of short pieces get even ids; sequences of one full-length piece get odd ids.
    short_pieces = placements.select(
        *_PIECE_KEY,
        ((col("bin") * n_partitions + col("partition")) * 2).alias("sequence_id"),
        "offset",
        (col("n_bins") - col("lower_bound")).alias("gap"),
    )
    full_pieces = write_scratch_table(
        sizes.where(~is_short).withColumn("number", monotonically_increasing_id())
    )
    full_pieces = full_pieces.select(*_PIECE_KEY, col("number") * 2 + 1, lit(0), lit(0))
    return pieces.join(short_pieces.union(full_pieces), _PIECE_KEY)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences: ``sequence_id, ids, doc_ids, offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_bins(
    sizes: DataFrame, capacity: int, n_partitions: int, max_repack_rounds: int
) -> DataFrame:
    """Pack each partition, then repack pairs of partitions that exceed their lower bounds."""
    partitioned = sizes.withColumn(
        "partition", pmod(xxhash64(*_PIECE_KEY), lit(n_partitions))
    )
    groups = repartition_for_fanout(partitioned, "partition").groupBy("partition")
    placements = write_scratch_table(
        groups.applyInArrow(
            lambda rows: pack_partition(rows, capacity), _PLACEMENT_SCHEMA
        )
    )
    has_gap = col("n_bins") > col("lower_bound")
    finalized = []
    for round_idx in range(max_repack_rounds if n_partitions > 1 else 0):
        pairs = write_scratch_table(
            _pair_partitions(
                placements.where(has_gap).select("partition").distinct(), round_idx
            )
        )
        if get_materialized_count(pairs) < 2:
            break
        finalized.append(placements.where(~has_gap))
        pair_groups = repartition_for_fanout(
            placements.join(pairs, "partition"), "pair"
        ).groupBy("pair")
        placements = write_scratch_table(
            pair_groups.applyInArrow(
                lambda rows: repack_partition_pair(rows.drop_columns("pair"), capacity),
                _PLACEMENT_SCHEMA,
            )
        )
    return reduce(DataFrame.union, finalized, placements)


def _pair_partitions(partitions: DataFrame, round_idx: int) -> DataFrame:
    """Assign ``pair`` ids within each pairing group, using a different hash order each round."""
    group_id = floor(col("partition") / _PAIRING_GROUP_SIZE)
    window = Window.partitionBy(group_id).orderBy(xxhash64("partition", lit(round_idx)))
    position = row_number().over(window) - 1
    return partitions.withColumn(
        "pair", floor((group_id * _PAIRING_GROUP_SIZE + position) / 2)
    )
