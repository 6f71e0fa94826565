"""Capture timeouts from the live feed into event files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallwatch import schemas
from stallwatch.functions.clock import format_time, from_micros
from stallwatch.functions.events import switch_on_event_kind
from stallwatch.functions.markup import element, escape_xml
from stallwatch.operators.documents import render_event_element
from stallwatch.operators.shred import filter_timeouts
from stallwatch.plans.monitor import Monitor
from stallwatch.scratch import new_scratch_path
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.inputs import Inputs
from stallwatch.streaming.jobs import configure_trigger

LANDED_RECORD_SCHEMA = f"{schemas.TRACE_RECORD_SCHEMA}, event_time_utc timestamp_ntz"

_TEXT_ACTIONS = ("username", "database_name", "client_hostname", "plan_handle")


def _with_escaped(df: DataFrame, *columns: str) -> DataFrame:
    """XML-escape the columns in one transform; escaping each separately generates a method too large for the JVM to compile."""
    escaped = df.withColumn("_escaped", F.transform(F.array(*columns), escape_xml))
    return escaped.withColumns(
        {column: F.col("_escaped")[index] for index, column in enumerate(columns)}
    )


def _render_node(tag: str, name: str, column: str | None = None) -> Column:
    return element(
        tag, element("value", F.col(column or name).cast("string")), name=name
    )


def to_trace_records(completions: DataFrame) -> DataFrame:
    """Convert the feed's timeouts to trace records for ingestion. Null values are omitted from the XML."""
    timestamp = F.concat(
        F.translate(F.col("event_time_utc").cast("string"), " ", "T"), F.lit("Z")
    )
    result_xml = F.lit(
        f"<value>{schemas.TIMEOUT}</value><text>{schemas.TIMEOUT_LABEL}</text>"
    )
    event_xml = render_event_element(
        F.col("event_name"),
        timestamp,
        *(_render_node("data", metric) for metric in schemas.METRICS),
        element("data", result_xml, name="result"),
        switch_on_event_kind(_render_node("data", "object_name"), F.lit(None)),
        switch_on_event_kind(
            _render_node("data", "statement", "sql_text"),
            _render_node("data", "batch_text", "sql_text"),
        ),
        *(
            _render_node("action", name)
            for name in (*_TEXT_ACTIONS, "session_id", "transaction_id", "query_hash")
        ),
    )
    now_utc = from_micros(F.unix_micros(F.current_timestamp()))
    today = format_time(now_utc, date_only=True)
    file_name = F.format_string(
        f"{schemas.CAPTURE_FILE_PREFIX}_%s_%s", "server_id", today
    )
    return _with_escaped(
        filter_timeouts(completions), "object_name", "sql_text", *_TEXT_ACTIONS
    ).select(
        F.col("event_id").alias("record_id"),
        "server_id",
        file_name.alias("file_name"),
        now_utc.alias("written_at"),
        "event_name",
        event_xml.alias("event_data"),
        "event_time_utc",
    )


def capture_stream(
    completions: DataFrame,
    landing_dir: str,
    checkpoint_dir: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Write every timeout in the feed to ``landing_dir``. The query is stateless and needs no shuffle.

    The file sink logs the files of each committed batch, so records are written exactly once across restarts.
    """
    writer = to_trace_records(completions).writeStream.format("parquet")
    return configure_trigger(writer, checkpoint_dir, continuous).start(landing_dir)


def _capture_to_landing(inputs: Inputs, base_dir: str, continuous: bool = False) -> str:
    """Run the capture over all available feed data and return the landing directory."""
    landing_dir = f"{base_dir}/capture/events"
    capture_stream(
        inputs.completion_stream,
        landing_dir,
        f"{base_dir}/capture/checkpoint",
        continuous,
    ).awaitTermination()
    return landing_dir


def capture_timeouts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Capture the feed's aborted RPC calls and SQL batches as XML events and return the landed records."""
    base_dir = output_dir or new_scratch_path(spark, "capture")
    records = spark.read.schema(LANDED_RECORD_SCHEMA).parquet(
        _capture_to_landing(Inputs(spark, data_dir), base_dir, continuous)
    )
    event_id = F.col("record_id").alias("event_id")
    return records.select(
        event_id, "server_id", "event_name", "event_time_utc", "event_data"
    )


def capture_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a fresh installation end to end: capture the feed, ingest the landed files, report and alert.

    Return each server's top ten over all rows stored by this run.
    """
    inputs = Inputs(spark, data_dir, output_dir)
    base_dir = output_dir or new_scratch_path(spark, "installation")
    store = HistoryStore(spark, f"{base_dir}/history")
    return (
        Monitor(spark, base_dir)
        .run(_capture_to_landing(inputs, base_dir), store, inputs.rules, inputs.servers)
        .top
    )
