"""Compute each server's timeout rate over 15-minute sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import floor_to
from stallwatch.functions.clock import MINUTE, from_micros, to_micros
from stallwatch.functions.events import is_timeout
from stallwatch.operators.feed import distinct_requests
from stallwatch.scratch import new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.streaming.days import DayPartitionedTable, to_epoch_day
from stallwatch.streaming.jobs import StreamJob

WINDOW_LENGTH = 15 * MINUTE
WINDOW_SLIDE = 5 * MINUTE

# A window is in breach when both its timeout count and its timeout rate reach these thresholds.
BREACH_THRESHOLD = 3
BREACH_RATE_THRESHOLD = 0.25

WINDOWS_SCHEMA = "server_id bigint, window_start_utc timestamp_ntz, requests bigint, timeouts bigint, timeout_rate double"


class TimeoutRateMonitor(StreamJob):
    """Tracks the windows in breach. Windows are never finalized, so late rows can trigger or clear a breach."""

    name = "rate_windows"
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        day = to_epoch_day(to_micros("window_start_utc"))
        self.windows = DayPartitionedTable(
            spark,
            f"{self.path}/windows",
            WINDOWS_SCHEMA,
            ["server_id", "window_start_utc"],
            day,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        latest_start = floor_to(to_micros("event_time_utc"), WINDOW_SLIDE).alias(
            "latest_start"
        )
        requests = distinct_requests(
            stream_df.dropna(subset="event_time_utc"),
            "server_id",
            "result_code",
            latest_start,
        )
        window_starts = (
            from_micros(F.col("latest_start") - offset)
            for offset in range(0, WINDOW_LENGTH, WINDOW_SLIDE)
        )
        return (
            requests.withColumn("window_start_utc", F.explode(F.array(*window_starts)))
            .groupBy("server_id", "window_start_utc")
            .agg(
                F.count("*").alias("requests"),
                F.count_if(is_timeout()).alias("timeouts"),
            )
            # Timeout counts only increase, so a window below the threshold has no stored row to update.
            .filter(F.col("timeouts") >= BREACH_THRESHOLD)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(
            batch_df.withColumn("timeout_rate", F.col("timeouts") / F.col("requests"))
        )

    def read(self) -> DataFrame:
        return self.windows.read().filter(
            F.col("timeout_rate") >= BREACH_RATE_THRESHOLD
        )


def stream_timeout_rate_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Stream the feed, monitor each server's timeout rate and return the windows in breach."""
    job = TimeoutRateMonitor(
        spark, output_dir or new_scratch_path(spark, "rate-windows")
    )
    return job.run(Inputs(spark, data_dir).completion_stream, continuous)
