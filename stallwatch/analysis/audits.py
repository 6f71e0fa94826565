"""Data quality audits for capture and ingestion: missing, duplicate, late and time-shifted events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import digest, integer_divide
from stallwatch.functions.clock import (
    MINUTE,
    SECOND,
    hour_label,
    iana_zone_or_null,
    timestamp_ntz_literal,
    to_micros,
    to_zone_time,
)
from stallwatch.operators.documents import parse_event_xml
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.layout import with_columns_no_inline
from stallwatch.operators.marks import (
    compute_watermarks,
    is_after_watermark,
    with_watermark,
)
from stallwatch.operators.rules import suppress_exceptions
from stallwatch.operators.running import max_before, running
from stallwatch.operators.shred import captured_events, extract_fields
from stallwatch.schemas import DISPATCH_SECONDS, EVENT_FIELDS
from stallwatch.scratch import materialize
from stallwatch.sources.inputs import Inputs


def find_missing_events(
    records: DataFrame, history: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return unsuppressed captured records at or before their server's watermark that are missing from history.

    A record counts as stored if any history row matches its server, event time, duration and exact SQL text.
    """
    join_keys = ["server_id", "event_time_utc", "content"]
    content_hash = digest("duration", "sql_text").alias("content")
    unsuppressed = suppress_exceptions(captured_events(records), rules).select(
        "record_id",
        "server_id",
        "written_at",
        "event_time_utc",
        "object_name",
        content_hash,
    )
    expected = materialize(
        with_watermark(unsuppressed.distinct(), compute_watermarks(history)).filter(
            ~is_after_watermark()
        )
    )
    # Event files cover days while history covers years, so a time filter avoids reading most of the SQL text.
    min_time = expected.agg(F.min("event_time_utc")).first()[0] or datetime.max
    stored = history.filter(
        F.col("event_time_utc") >= timestamp_ntz_literal(min_time)
    ).select("server_id", "event_time_utc", content_hash)
    return null_safe_join(expected, stored.distinct(), join_keys, "left_anti").drop(
        "content"
    )


def find_duplicate_events(history: DataFrame) -> DataFrame:
    """Return rows that duplicate an event with a smaller id, with that ``original_id`` and the number of ``copies``.

    Local time is excluded from the comparison because a clock change between two runs shifts it.
    """
    dedup_keys = ["server_id", "event_time_utc", "content"]
    timestamped = history.filter(F.col("event_time_utc").isNotNull())
    hashed = materialize(
        timestamped.select(
            "id", "server_id", "event_time_utc", digest(*EVENT_FIELDS).alias("content")
        )
    )
    duplicates = (
        hashed.groupBy(*dedup_keys)
        .agg(F.min("id").alias("original_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        null_safe_join(hashed, duplicates, dedup_keys)
        .filter(F.col("id") != F.col("original_id"))
        .drop("content")
    )


def measure_dispatch_latency(
    records: DataFrame, limit_micros: int = DISPATCH_SECONDS * SECOND
) -> DataFrame:
    """Summarize the latency from event time to file write per server and write date, in microseconds.

    A record is ``overtaken`` (out of order) if one with an equal or later event time was written before it. An
    ingestion run between the two writes would advance the watermark, causing the record to be skipped.
    """
    timestamped = captured_events(records).filter(F.col("event_time_utc").isNotNull())
    grouped = timestamped.groupBy("server_id", "written_at", "event_time_utc")
    counts = grouped.agg(F.count_distinct("record_id").alias("records"))
    # Preceding rows with the same ``written_at`` have earlier event times, so they never mark a row as out of order.
    with_latest = running(
        counts,
        ["server_id"],
        ["written_at", "event_time_utc"],
        latest=max_before("event_time_utc"),
    )
    lag = F.col("lag")

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("records")).otherwise(0))

    return (
        with_latest.withColumn(
            "lag", to_micros("written_at") - to_micros("event_time_utc")
        )
        .groupBy("server_id", F.col("written_at").cast("date").alias("written_date"))
        .agg(
            F.sum("records").alias("records"),
            count_records_if(lag > limit_micros).alias("over_limit"),
            count_records_if(lag < 0).alias("ahead_of_clock"),
            F.max(lag).alias("max_lag"),
            count_records_if(F.col("latest") >= F.col("event_time_utc")).alias(
                "overtaken"
            ),
        )
    )


def _node_sizes(tag: str) -> Column:
    """Return the name and value length of each document node with the given tag."""
    return F.transform(
        F.coalesce(F.col("document")[tag], F.array()),
        lambda node: F.struct(
            node["_name"].alias("node_name"),
            F.zeroifnull(F.length(F.get(node["value"], 0)))
            .cast("bigint")
            .alias("chars"),
        ),
    )


def profile_nodes(records: DataFrame) -> DataFrame:
    """Count the distinct valid records that contain, omit or repeat a node, per event name, tag and node name."""
    tags = ["data", "action"]
    node_arrays = (F.sort_array(_node_sizes(tag)).alias(tag) for tag in tags)
    valid_records = extract_fields(parse_event_xml(records)).filter(
        F.col("reason").isNull()
    )
    documents = materialize(
        valid_records.select("record_id", "event_name", *node_arrays).distinct()
    )

    def has_same_name_at(offset: int) -> Column:
        neighbour = F.get("nodes", F.col("index") + offset)
        return neighbour.isNotNull() & neighbour["node_name"].eqNullSafe(
            F.col("node.node_name")
        )

    # The arrays are sorted, so each record is counted once per node name, at its first occurrence.
    is_first = ~has_same_name_at(-1)
    profile = (
        documents.unpivot("event_name", tags, "tag", "nodes")
        .select(
            "event_name", "tag", "nodes", F.posexplode("nodes").alias("index", "node")
        )
        .groupBy("event_name", "tag", "node.node_name")
        .agg(
            F.count_if(is_first).alias("records_with"),
            F.count_if(is_first & has_same_name_at(1)).alias("records_repeating"),
            F.count_if(F.col("node.chars") == 0).alias("empty_values"),
            F.max("node.chars").alias("max_chars"),
        )
    )
    return null_safe_join(
        profile, documents.groupBy("event_name").count(), ["event_name"]
    ).select(
        "event_name",
        "tag",
        "node_name",
        "records_with",
        (F.col("count") - F.col("records_with")).alias("records_without"),
        "records_repeating",
        "empty_values",
        "max_chars",
    )


def with_zone_time(history: DataFrame, servers: DataFrame) -> DataFrame:
    """Add ``zone_time`` in the server's time zone, its ``hour``, and the stored local time's drift in minutes."""
    zones = with_columns_no_inline(servers, zone=iana_zone_or_null("time_zone")).select(
        "server_id", "zone"
    )
    localized = history.join(zones, "server_id", "left").withColumn(
        "zone_time", to_zone_time("event_time_utc", "zone")
    )
    drift = integer_divide(to_micros("event_time") - to_micros("zone_time"), MINUTE)
    return localized.withColumns(
        {"hour": hour_label(F.hour("zone_time")), "drift_minutes": drift}
    ).drop("zone")


def lost_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timeouts in the event files that are at or before the watermark but missing from history."""
    inputs = Inputs(spark, data_dir)
    return find_missing_events(inputs.records, inputs.history, inputs.rules)


def duplicate_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events in history, which inflate every report."""
    return find_duplicate_events(Inputs(spark, data_dir).history)


def dispatch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether captured timeouts are written to file within the dispatch limit, per server and day."""
    return measure_dispatch_latency(Inputs(spark, data_dir).records)


def trace_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nodes in trace documents to detect missing, repeated and new fields."""
    return profile_nodes(Inputs(spark, data_dir).records)


def zone_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored timeout's local time to detect rows with the wrong UTC offset around a clock change."""
    inputs = Inputs(spark, data_dir)
    localized = with_zone_time(inputs.history, inputs.servers)
    return localized.select("id", "server_id", "zone_time", "hour", "drift_minutes")
