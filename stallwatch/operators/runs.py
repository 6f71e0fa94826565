"""Assign captured events to scheduled ingest runs and determine their outcomes.

Each run appends events newer than the watermark and then advances it. The watermark after a run is therefore
the latest unsuppressed event time delivered so far, so a running maximum replaces a loop over runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.functions.clock import to_local_time
from stallwatch.functions.schedule import WORKDAYS, Schedule
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.servers import with_server_settings
from stallwatch.scratch import materialize

RUN_KEYS = ("server_id", "run_at")
OUTCOMES = ("skipped", "suppressed", "appended")


def with_run(
    records: DataFrame, servers: DataFrame, schedule: Schedule = WORKDAYS
) -> DataFrame:
    """Add the server's first run at or after ``written_at``, as ``run_at`` (local time) and ``run_utc``."""
    offset = F.col("utc_offset_minutes")
    return (
        with_server_settings(records, servers, "utc_offset_minutes")
        .withColumn("period", schedule.period(to_local_time("written_at", offset)))
        .withColumn("run_at", schedule.end("period"))
        .withColumn("run_utc", to_local_time("run_at", -offset))
        .drop("period", "utc_offset_minutes")
    )


def with_outcome(events: DataFrame, initial_watermark: Column) -> DataFrame:
    """Add each event's ``outcome`` and its run's watermarks, ``mark_before`` and ``mark_after``.

    ``events`` must have an assigned run and a ``suppressed`` flag. ``initial_watermark`` is the server's watermark
    before the first of these runs. Only one row per run is sorted, so the schedule bounds the sort size per server.
    """
    event_time = F.col("event_time_utc")
    runs = events.groupBy(*RUN_KEYS, initial_watermark.alias("opening")).agg(
        F.max(F.when(~F.col("suppressed"), event_time)).alias("latest")
    )
    preceding_window = (
        Window.partitionBy("server_id")
        .orderBy("run_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = runs.withColumn(
        "mark_before", F.greatest("opening", F.max("latest").over(preceding_window))
    )
    watermarks = materialize(
        runs.select(
            *RUN_KEYS,
            "mark_before",
            F.greatest("mark_before", "latest").alias("mark_after"),
        )
    )
    outcome_if_new = F.when(F.col("suppressed"), "suppressed").otherwise("appended")
    outcome = F.when(event_time > F.col("mark_before"), outcome_if_new).otherwise(
        "skipped"
    )
    return null_safe_join(events, watermarks, RUN_KEYS).withColumn("outcome", outcome)
