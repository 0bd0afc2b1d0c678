"""Multi-stage shuffles of many small integer rows, packed into compressed messages.

A task writing directly to a million addresses would put a single row in each message. Instead, a
task writes to at most ``fan_out`` address ranges, and each later shuffle merges the messages of
that many senders and splits them into narrower ranges. Message size is independent of corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from cotaste.llm.corpus import write_scratch_table
from cotaste.llm.kernels.parcels import (
    SCHEMA,
    unpack_messages,
    chunk_messages,
    build_messages,
)
from cotaste.operators.skew import SLICE, HotKeys


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages to addresses in the range ``[0, n_addresses)``."""

    n_addresses: int
    fan_out: int

    @property
    def span(self) -> int:
        """The number of addresses per message that senders pass to ``build_messages``."""
        span = 1
        while span * self.fan_out < self.n_addresses:
            span *= self.fan_out
        return span

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Shuffle and split messages until each targets a single ``address``."""
        span = self.span
        while span > 1:
            span //= self.fan_out
            regrouped = messages.withColumn(
                "sender", floor(col("sender") / self.fan_out)
            )
            messages = regrouped.groupBy("address", "sender").applyInArrow(
                _make_message_splitter(span), SCHEMA
            )
        return messages


def _make_message_splitter(span: int) -> Callable:
    def split_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for messages in chunk_messages(batches):
            addresses, *columns = unpack_messages(messages, with_addresses=True)
            yield build_messages(
                messages["sender"][0].as_py(), span, addresses, columns
            )

    return split_messages


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], pa.RecordBatch], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row (a whole block or shard) as a dict of Arrow scalars."""

    def map_batches(batches):
        for batch in batches:
            for values in zip(*batch.columns):
                yield func(dict(zip(batch.column_names, values)))

    return df.mapInArrow(map_batches, schema)


def cogroup_messages(
    messages: DataFrame,
    receivers: DataFrame,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``handler`` for each ``address`` with its messages and its row of ``receivers``."""
    cogrouped = messages.groupBy("address").cogroup(
        _realias_columns(receivers).groupBy("address")
    )
    return cogrouped.applyInArrow(handler, schema)


def serve_requests(
    requests: DataFrame,
    tables: DataFrame,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    rows_per_task: int,
) -> DataFrame:
    """Run a skew-aware ``cogroup_messages`` on independent requests, returning response messages.

    An address with more than ``rows_per_task`` requests has its table replicated across tasks.
    """
    requests = write_scratch_table(requests)
    request_counts = requests.groupBy("address").agg(F.sum("size").alias("load"))
    hot_keys = HotKeys.from_counts(request_counts, "address", "load", rows_per_task)
    salted_requests = hot_keys.sliced(requests, "address", "payload").groupBy(
        "address", SLICE
    )
    replicas = _realias_columns(hot_keys.copied(tables, "address")).groupBy(
        "address", SLICE
    )
    return salted_requests.cogroup(replicas).applyInArrow(handler, SCHEMA)


def _realias_columns(df: DataFrame) -> DataFrame:
    """Give the columns new expression ids, as required to cogroup tables with shared lineage."""
    return df.toDF(*df.columns)
