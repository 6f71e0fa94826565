"""Ingestion of captured events into the history store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.operators.joins import union_by_name
from stallwatch.operators.marks import (
    is_after_watermark,
    filter_after_watermark,
    coalesce_watermark,
    with_watermark,
)
from stallwatch.operators.ranking import with_partition_row_index
from stallwatch.operators.rules import validate_rules, with_matching_rule
from stallwatch.operators.runs import OUTCOMES
from stallwatch.operators.shred import captured_events, decode, in_capture_file
from stallwatch.schemas import EVENT_FIELDS
from stallwatch.scratch import materialize_and_count, new_scratch_path
from stallwatch.session import run_concurrently
from stallwatch.sources.event_files import EventFolder
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.quarantine import Quarantine

_STAGING_COLUMNS = (
    "record_id",
    "server_id",
    "written_at",
    "event_time_utc",
    *EVENT_FIELDS,
)


@dataclass(frozen=True)
class IngestResult:
    """The rows ``appended`` by an ingest and the ``outcomes`` of all valid records it read.

    Each outcome row contains the ``server_id``, one of ``OUTCOMES`` and, for suppressed records, the ``matched_rule``.
    """

    appended: DataFrame
    outcomes: DataFrame


def decode_capture(records: DataFrame) -> DataFrame:
    """Parse capture records into typed events, retaining the raw XML only for invalid records (non-null ``reason``)."""
    invalid_xml = F.when(F.col("reason").isNotNull(), F.col("event_data")).alias(
        "event_data"
    )
    return decode(records.filter(in_capture_file())).select(
        *_STAGING_COLUMNS, "file_name", "reason", invalid_xml
    )


def classify_records(
    decoded: DataFrame, rules: DataFrame, is_new: Column, case_sensitive: bool = True
) -> DataFrame:
    """Add an ``outcome`` to each valid record.

    Only records to be appended retain ``sql_text`` and ``object_name`` and get a row index for ID assignment.
    """
    new_record_outcome = F.when(F.col("matched_rule").isNull(), "appended").otherwise(
        "suppressed"
    )
    outcome = F.when(
        F.col("reason").isNull(),
        F.when(is_new, new_record_outcome).otherwise("skipped"),
    )
    classified = with_matching_rule(decoded, rules, case_sensitive).withColumn(
        "outcome", outcome
    )
    should_append = F.col("outcome") == "appended"
    text_columns = {
        name: F.when(should_append, F.col(name)) for name in ("sql_text", "object_name")
    }
    return with_partition_row_index(classified.withColumns(text_columns), should_append)


def ingest(
    event_source: EventFolder,
    rules: DataFrame,
    servers: DataFrame,
    store: HistoryStore,
    quarantine: Quarantine,
    case_sensitive: bool = True,
) -> IngestResult:
    """Read new and changed files, and append the events that are after their server's watermark and match no rule.

    Records are parsed once and staged in scratch storage before being written to the store. The append is atomic, and
    files are marked as consumed only after it succeeds, so reruns cause no data loss or duplicates. Late events at or
    before the watermark are dropped; suppressed events do not advance the watermark.
    """
    spark = rules.sparkSession
    records, watermarks, _ = run_concurrently(
        spark, event_source.new_records, store.marks, lambda: validate_rules(rules)
    )
    classified = classify_records(
        with_watermark(decode_capture(records), watermarks),
        rules,
        is_after_watermark(),
        case_sensitive,
    )
    staged, invalid_count = materialize_and_count(
        classified, F.col("reason").isNotNull()
    )
    if invalid_count:
        quarantine.admit(staged)
    quarantine_tasks = [lambda: quarantine.add(staged)] if invalid_count else []
    appended, *_ = run_concurrently(
        spark, lambda: store.append_new(staged, servers), *quarantine_tasks
    )
    event_source.mark_consumed()
    return IngestResult(
        appended,
        staged.dropna(subset="outcome").select("server_id", "outcome", "matched_rule"),
    )


def import_history(history: DataFrame, path: str) -> HistoryStore:
    """Return the store at ``path``. If it is empty, seed it from ``history``, preserving IDs."""
    store = HistoryStore(history.sparkSession, path)
    if not store.last_append():
        store.append(history)
    return store


def ingest_into(
    base_dir: str,
    inputs: Inputs,
    event_folder: str | None = None,
    file_format: str | None = None,
    strict: bool = False,
) -> tuple[HistoryStore, IngestResult]:
    """Ingest an event folder (the trace table by default) into the installation at ``base_dir``."""
    spark = inputs.spark
    store = import_history(inputs.history, f"{base_dir}/history")
    event_source = EventFolder(
        spark,
        event_folder or inputs.path("trace_events"),
        f"{base_dir}/consumed_files",
        file_format,
    )
    return store, ingest(
        event_source,
        inputs.rules,
        inputs.servers,
        store,
        Quarantine(spark, f"{base_dir}/quarantine", strict),
    )


def summarize_ingest(result: IngestResult, watermarks: DataFrame) -> DataFrame:
    """Return outcome counts, checksums of appended rows and the new watermark for each server with valid records."""
    outcome_counts = (
        F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES
    )
    appended = result.appended.select(
        "server_id", "duration", F.length("sql_text").alias("chars")
    )
    by_server = union_by_name(result.outcomes, appended).groupBy("server_id")
    checksums = F.zeroifnull(F.sum("duration")).alias("sum_duration"), F.zeroifnull(
        F.sum("chars")
    ).alias("sql_chars")
    return with_watermark(
        by_server.agg(*outcome_counts, *checksums), watermarks
    ).withColumnRenamed("mark", "mark_after")


def summarize_archive(store: HistoryStore) -> DataFrame:
    """Summarize live and archived rows per server, with the watermark and starting ID for the next ingest."""
    live = store.read_live().select(
        "server_id", F.lit(True).alias("live"), "event_time"
    )
    archived = store.read_archived().select(
        "server_id", F.length("sql_text").alias("chars")
    )
    by_server = union_by_name(live, archived).groupBy("server_id")
    stats = by_server.agg(
        F.count("live").alias("live_rows"),
        F.count_if(F.col("live").isNull()).alias("archived_rows"),
        F.zeroifnull(F.sum("chars")).alias("archived_sql_chars"),
        F.min("event_time").alias("oldest_live"),
    )
    return with_watermark(stats, store.marks()).withColumn(
        "next_id", F.lit(store.last_id() + 1).cast("bigint")
    )


def compute_ingest_progress(
    watermarks: DataFrame, records: DataFrame, servers: DataFrame
) -> DataFrame:
    """Return the watermark and the number of valid captured records after it for every server in any input."""
    pending = (
        filter_after_watermark(captured_events(records), watermarks)
        .groupBy("server_id")
        .agg(
            F.count("*").alias("pending"),
            F.min("event_time_utc").alias("oldest_pending_utc"),
        )
    )
    listed_servers = servers.select("server_id", F.lit(True).alias("listed"))
    combined = union_by_name(
        listed_servers, watermarks, pending, records.select("server_id")
    )
    return combined.groupBy("server_id").agg(
        (F.count("listed") > 0).alias("listed"),
        F.zeroifnull(F.max("stored_rows")).alias("stored_rows"),
        F.max("last_id").alias("last_id"),
        coalesce_watermark(F.max("mark")).alias("mark"),
        F.zeroifnull(F.max("pending")).alias("pending"),
        F.min("oldest_pending_utc").alias("oldest_pending_utc"),
    )


def compute_daily_checksums(history: DataFrame) -> DataFrame:
    """Compute checksums per ``event_date`` for reconciling a store with its source."""
    return history.groupBy("event_date").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("server_id").alias("servers"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.max("event_time_utc").alias("last_event_utc"),
        F.sum("duration").alias("sum_duration"),
        F.sum(F.length("sql_text")).alias("sql_chars"),
    )


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the event files into a store seeded from the history table and return the appended rows."""
    base_dir = output_dir or new_scratch_path(spark, "ingest")
    _, result = ingest_into(
        base_dir, Inputs(spark, data_dir, output_dir), strict=strict
    )
    return result.appended.drop("event_date")


def ingest_event_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    event_folder: str | None = None,
    file_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest an event folder's new files, which may contain malformed documents, and return a per-server summary."""
    base_dir = output_dir or new_scratch_path(spark, "ingest")
    store, result = ingest_into(
        base_dir, Inputs(spark, data_dir, output_dir), event_folder, file_format, strict
    )
    return summarize_ingest(result, store.marks())


def store_history_by_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import history into a store organised by date and return daily checksums of the stored rows."""
    base_dir = output_dir or new_scratch_path(spark, "installation")
    return compute_daily_checksums(
        import_history(Inputs(spark, data_dir).history, f"{base_dir}/history").read()
    )


def archive_old_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 3, 21),
) -> DataFrame:
    """Archive timeouts before ``cutoff`` (local time), compact the live store and return a per-server summary."""
    base_dir = output_dir or new_scratch_path(spark, "installation")
    store = import_history(Inputs(spark, data_dir).history, f"{base_dir}/history")
    store.archive(cutoff)
    return summarize_archive(store)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's watermark and the number of records pending ingestion."""
    inputs = Inputs(spark, data_dir)
    return compute_ingest_progress(inputs.marks, inputs.records, inputs.servers)
