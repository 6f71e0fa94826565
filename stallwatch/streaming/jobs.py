"""Shared infrastructure for streaming jobs: triggers, checkpoints and replayable micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stallwatch.schemas import DISPATCH_SECONDS
from stallwatch.scratch import materialize_and_count, scratch_scope
from stallwatch.session import default_settings

# Events can be arbitrarily late, so state is unbounded. Keep it on disk and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure_trigger(
    writer: DataStreamWriter, checkpoint_dir: str, continuous: bool
) -> DataStreamWriter:
    """Set the checkpoint location and the trigger: ``processingTime`` if ``continuous``, otherwise ``availableNow``."""
    trigger = (
        {"processingTime": f"{DISPATCH_SECONDS} seconds"}
        if continuous
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally update tables under ``path``.

    Spark replays the batch that was running when a job stopped, so every write must either be idempotent or be
    committed once per batch ID. A batch never lists or reads the job's stored data for unaffected days.
    """

    # The job's subdirectory under ``path``, so that several jobs can share an installation.
    name: str

    # Use "update" when :meth:`changes` aggregates, so that each batch contains the groups that changed.
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = f"{path}/{self.name}"

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    def staged(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch of :meth:`changes` before it is materialized for :meth:`apply`."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with a non-empty micro-batch of :meth:`changes`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(self, stream_df: DataFrame, continuous: bool = False) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        with default_settings(self.spark, _STATE_SETTINGS):
            return configure_trigger(
                writer, f"{self.path}/checkpoint", continuous
            ).start()

    def run(self, stream_df: DataFrame, continuous: bool = False) -> DataFrame:
        """Process all available data, or run until stopped if ``continuous``, and return the result."""
        self.start(stream_df, continuous).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch must be consumed exactly once, even on replay, to commit the streaming state.
        # Adaptive query execution (AQE) is disabled in the stream's private session, so move the batch to the job's.
        with scratch_scope(self.spark):
            batch_df, row_count = materialize_and_count(
                self.staged(batch_df), spark=self.spark
            )
            if row_count:
                self.apply(batch_df, batch_id)
