"""Match each timeout in the live feed with the client's next attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import floor_to
from stallwatch.functions.events import is_timeout
from stallwatch.operators.retries import (
    ATTEMPT_SCHEMA,
    RETRY_WINDOW,
    attempts,
    with_retry,
)
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.streaming.days import DayPartitionedTable, to_epoch_day
from stallwatch.streaming.jobs import StreamJob

OUTCOMES_SCHEMA = f"{ATTEMPT_SCHEMA}, retry_event_id bigint, retry_result_code int, retry_delay bigint"


class RetryOutcomes(StreamJob):
    """Matches each timeout with its retry, regardless of arrival order or lateness.

    A stream-stream join would emit every pair for a frequently repeated call. Instead, attempts are partitioned by
    start day and timeouts by end day, and each batch reprocesses only the affected time buckets.
    """

    name = "retry_outcomes"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        attempt_key = ["call", "start", "event_id"]
        self.attempts = DayPartitionedTable(
            spark,
            f"{self.path}/attempts",
            ATTEMPT_SCHEMA,
            attempt_key,
            to_epoch_day("start"),
        )
        self.outcomes = DayPartitionedTable(
            spark,
            f"{self.path}/outcomes",
            OUTCOMES_SCHEMA,
            ["call", "end", "event_id"],
            to_epoch_day("end"),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return attempts(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.attempts.upsert(batch_df.dropna(subset="call"))
        start, end = F.col("start"), F.col("end")
        affected_timeouts = _filter_retry_candidates(
            self.outcomes, end, batch_df, start - RETRY_WINDOW
        ).select(*batch_df.columns)
        timeouts = materialize(
            batch_df.filter(is_timeout()).unionByName(affected_timeouts).distinct()
        )
        candidates = _filter_retry_candidates(self.attempts, start, timeouts, end)
        outcomes = with_retry(timeouts, candidates).withColumns(
            {
                "retry_event_id": F.col("retry.event_id"),
                "retry_result_code": F.col("retry.result_code"),
                "retry_delay": F.col("retry.start") - end,
            }
        )
        self.outcomes.upsert(outcomes)

    def read(self) -> DataFrame:
        retry_columns = ["retry_event_id", "retry_result_code", "retry_delay"]
        return self.outcomes.read().select("event_id", "server_id", *retry_columns)


def _filter_retry_candidates(
    table: DayPartitionedTable, time_col: Column, calls: DataFrame, window_start: Column
) -> DataFrame:
    """Return the stored rows for ``calls`` whose ``time_col`` may fall in the retry window starting at ``window_start``."""
    first_bucket = floor_to(window_start, RETRY_WINDOW)
    buckets = calls.dropna(subset="call").select(
        "call",
        F.explode(F.array(first_bucket, first_bucket + RETRY_WINDOW)).alias("slot"),
    )
    candidates = table.read_days_of(buckets, to_epoch_day("slot")).withColumn(
        "slot", floor_to(time_col, RETRY_WINDOW)
    )
    return candidates.join(buckets.distinct(), ["call", "slot"], "left_semi")


def stream_retry_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Stream the feed and match each timeout with its retry, to show in near real time whether retries succeed."""
    job = RetryOutcomes(spark, output_dir or new_scratch_path(spark, "retry-outcomes"))
    return job.run(Inputs(spark, data_dir).completion_stream, continuous)
