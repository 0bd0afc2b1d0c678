"""Base class for streaming jobs, with checkpointing and idempotent micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cotaste.workspace import (
    materialize,
    scratch_scope,
    session_settings,
    short_lived_shuffles,
)

# State never expires because late data is always accepted, so keep it on disk, not on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that merges each micro-batch of a stream into tables under ``output_dir``.

    The checkpoint is stored in the same folder, so a restarted job resumes where the last run
    stopped. Batch ``n`` commits version ``n + 1`` of each table, computed from the preceding
    versions. A batch replayed after a failure therefore overwrites its previous attempt.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir.rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output_dir}/{name}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Merge one micro-batch of the prepared stream into the tables as ``version``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``) or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("progress"))
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with session_settings(self.spark, _ROCKSDB_STATE_CONFIG):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the ``result``."""
        self.start(stream).awaitTermination()
        return self.result()

    def land(self, batch: DataFrame) -> DataFrame:
        """Materialize a micro-batch so that repeated reads don't rerun its state updates."""
        return materialize(batch, self.spark)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark), short_lived_shuffles(self.spark):
            self.process(self.land(batch), batch_id + 1)
