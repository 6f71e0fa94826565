"""Queries that run directly on exported event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.operators import reports
from stallwatch.operators.rules import suppress_exceptions
from stallwatch.operators.shred import captured_events, decode, filter_timeouts, shred
from stallwatch.operators.tallies import to_event_aggregates
from stallwatch.schemas import EVENT_FIELDS
from stallwatch.scratch import new_scratch_path
from stallwatch.sources.event_files import CAPTURE_FILES, read_event_files
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.quarantine import Quarantine


def summarize_event_files(
    spark: SparkSession,
    folder: str,
    pattern: str = CAPTURE_FILES,
    file_format: str = "parquet",
) -> DataFrame:
    """Aggregate the matching event files by event name, to reconcile an export with its source."""
    return (
        read_event_files(spark, folder, pattern, file_format)
        .groupBy(F.lit(file_format).alias("format"), "event_name")
        .agg(
            F.count("*").alias("events"),
            F.min("event_time_utc").alias("first_event_utc"),
            F.max("event_time_utc").alias("last_event_utc"),
            F.sum("duration").alias("sum_duration"),
            F.sum(F.length("sql_text")).alias("sql_chars"),
        )
    )


def top_by_database(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each database's ten most frequent captured timeouts across servers, after applying exception rules."""
    timeouts = filter_timeouts(captured_events(records)).filter(
        F.col("event_time_utc").isNotNull()
    )
    events = suppress_exceptions(timeouts, rules).withColumns(
        {
            "database_name": F.rtrim("database_name"),
            "event_time": F.col("event_time_utc"),
        }
    )
    return reports.top_timeouts(to_event_aggregates(events), ["database_name"])


def shred_trace_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid trace record into typed columns."""
    return shred(Inputs(spark, data_dir).records).select(
        "record_id", "server_id", "event_time_utc", *EVENT_FIELDS
    )


def quarantine_broken_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine malformed trace records with their failure reason, and return the quarantine table."""
    quarantine = Quarantine(
        spark,
        f"{output_dir or new_scratch_path(spark, 'broken-events')}/quarantine",
        strict,
    )
    quarantine.add(decode(Inputs(spark, data_dir).records))
    return quarantine.read()


def filter_trace_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeouts from all traces, including traces recorded without the capture filter."""
    timeouts = filter_timeouts(shred(Inputs(spark, data_dir).records))
    return timeouts.select(
        "record_id",
        "server_id",
        "file_name",
        "event_name",
        "event_time_utc",
        "event_data",
    )


def trace_top_timeouts_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's top ten timeouts from the raw event files, without using a history table."""
    inputs = Inputs(spark, data_dir)
    return top_by_database(inputs.records, inputs.rules)
