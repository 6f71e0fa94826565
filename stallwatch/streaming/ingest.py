"""Ingest a stream of event files into the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.operators.feed import deduplicate_by_key
from stallwatch.operators.rules import validate_rules
from stallwatch.plans.ingest import decode_capture, classify_records
from stallwatch.scratch import new_scratch_path
from stallwatch.session import run_concurrently
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.quarantine import Quarantine
from stallwatch.streaming.jobs import StreamJob


class StreamingIngest(StreamJob):
    """Appends each captured record once. Deduplicating by record ID instead of a high-water mark keeps late events."""

    name = "streaming_ingest"

    def __init__(
        self, spark: SparkSession, path: str, rules: DataFrame, servers: DataFrame
    ) -> None:
        super().__init__(spark, path)
        validate_rules(rules)
        self._rules = rules
        self._servers = servers
        self.history = HistoryStore(
            spark, f"{path}/history", f"record_id bigint, {schemas.HISTORY_SCHEMA}"
        )
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(decode_capture(stream_df), "record_id")

    def staged(self, batch_df: DataFrame) -> DataFrame:
        return classify_records(
            batch_df, self._rules, F.col("event_time_utc").isNotNull()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def quarantine_rejected_records() -> None:
            if not batch_df.dropna(subset="reason").isEmpty():
                self.quarantine.add(batch_df, batch_id)

        run_concurrently(
            self.spark,
            quarantine_rejected_records,
            lambda: self.history.append_new(batch_df, self._servers, batch_id),
        )

    def read(self) -> DataFrame:
        return self.history.read().drop("event_date")


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Stream the event files into an empty history table, keeping late events, and return its rows."""
    inputs = Inputs(spark, data_dir, output_dir)
    job = StreamingIngest(
        spark,
        output_dir or new_scratch_path(spark, "streaming-ingest"),
        inputs.rules,
        inputs.servers,
    )
    return job.run(inputs.record_stream, continuous)
