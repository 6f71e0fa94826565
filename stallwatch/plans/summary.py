"""A daily per-object summary table that lets long-range reports avoid a full history scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import trimmed
from stallwatch.plans.ingest import import_history, ingest_into
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.tables import PartitionTable

SUMMARY_SCHEMA = """
    server_id bigint, event_date date, object_name string, timeouts bigint, merged_timeouts bigint,
    duration_count bigint, sum_duration bigint, sum_cpu bigint, last_event_time timestamp_ntz
"""

_KEY = ("server_id", "event_date", "object_name")
_SUMS = ("timeouts", "merged_timeouts", "duration_count", "sum_duration", "sum_cpu")


def summarize(events: DataFrame) -> DataFrame:
    """Aggregate events by server, local date and object name, dropping those with a null ``event_time``."""
    return (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(
            "server_id",
            F.col("event_time").cast("date").alias("event_date"),
            trimmed("object_name"),
        )
        .agg(
            F.count("*").alias("timeouts"),
            F.count("duration").alias("duration_count"),
            F.sum("duration").alias("sum_duration"),
            F.sum("cpu_time").alias("sum_cpu"),
            F.max("event_time").alias("last_event_time"),
        )
    )


class DailySummary:
    """The summary table at ``path``, partitioned by date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionTable(spark, path, SUMMARY_SCHEMA, "event_date")

    def build(self, history: DataFrame, batch_name: str | None = None) -> None:
        """Initialize the summary from stored history. Does nothing if it is already initialized."""
        if not self._table.last():
            self._table.write(
                summarize(history).withColumn("merged_timeouts", F.lit(0)), batch_name
            )

    def merge(self, events: DataFrame, batch_name: str) -> None:
        """Upsert a batch of new events, rewriting only the affected date partitions. Idempotent per ``batch_name``."""
        if self._table.named(batch_name):
            return
        updates = materialize(
            summarize(events).withColumn("merged_timeouts", F.col("timeouts"))
        )
        dates = updates.agg(F.collect_set("event_date")).first()[0]
        existing = (
            self._table.read()
            .filter(F.col("event_date").isin(dates))
            .withColumn("merged_timeouts", F.lit(0))
        )
        merged = (
            existing.unionByName(updates)
            .groupBy(*_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in _SUMS),
                F.max("last_event_time").alias("last_event_time"),
            )
        )
        self._table.write(merged, batch_name)

    def follow(self, store: HistoryStore) -> None:
        """Initialize from ``store``, or merge its new appends. The store must be the summary's only source."""
        if not self._table.last():
            self.build(store.read(), f"append_{store.last_append()}")
        last_merged_id = int(
            self._table.name_of(self._table.last()).removeprefix("append_")
        )
        for append_id, events in store.appends(after=last_merged_id):
            self.merge(events, f"append_{append_id}")

    def read(self) -> DataFrame:
        """Read the full summary. ``merged_timeouts`` counts the timeouts added by the latest batch."""
        merged_timeouts = F.when(
            F.col("load") == self._table.last(), F.col("merged_timeouts")
        ).otherwise(0)
        return (
            self._table.read_with_load()
            .withColumn("merged_timeouts", merged_timeouts)
            .drop("load")
        )


def daily_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ingest: bool = True,
) -> DataFrame:
    """Summarize history, upsert the events from the next ingest, and return the summary.

    Disable ``ingest`` if another job writes to the store. The summary then only merges that job's appends.
    """
    inputs = Inputs(spark, data_dir, output_dir)
    folder = output_dir or new_scratch_path(spark, "daily-summary")
    store = import_history(inputs.history, f"{folder}/history")
    summary = DailySummary(spark, f"{folder}/daily_summary")
    summary.follow(store)
    if ingest:
        ingest_into(folder, inputs)
        summary.follow(store)
    return summary.read()
