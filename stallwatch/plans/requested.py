"""On-demand reports over arbitrary time windows of stored history, without ingesting new events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwatch.functions.clock import resolve_window
from stallwatch.operators import render, reports
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.servers import DEFAULT_MAIL_PROFILE, with_server_settings
from stallwatch.operators.tallies import (
    GROUP_KEYS,
    REPORT_GRAIN,
    WINDOW_KEYS,
    merge_aggregates,
)
from stallwatch.operators.windows import aggregate_windows
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.session import run_concurrently
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.outbox import MESSAGE_SCHEMA, Outbox
from stallwatch.sources.tables import KeyedTable

DECISION_SCHEMA = """
    request_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, total bigint, threshold bigint,
    should_alert boolean, should_send boolean
"""


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Fill in request defaults: a window of one day before ``called_at``, threshold 0 and the default mail profile."""
    return requests.withColumns(
        resolve_window("start_time", "end_time", "called_at")
    ).select(
        "request_id",
        *WINDOW_KEYS,
        F.col("called_at").alias("run_at"),
        F.zeroifnull("threshold").cast("bigint").alias("threshold"),
        "recipients",
        F.coalesce("mail_profile", F.lit(DEFAULT_MAIL_PROFILE)).alias("mail_profile"),
    )


def requested_reports(
    history: DataFrame, requests: DataFrame, servers: DataFrame
) -> DataFrame:
    """Return one row per request with its full report and alert decision. Each distinct window is computed once.

    Rules are not applied because history is already filtered. ``servers`` only supplies names for message subjects.
    """
    resolved_requests = resolve_requests(requests)
    # Materialize the aggregates to avoid joining history to the windows again for each report section.
    aggregates = materialize(
        merge_aggregates(
            aggregate_windows(history, resolved_requests, REPORT_GRAIN),
            [*WINDOW_KEYS, *REPORT_GRAIN],
        )
    )
    window_reports = reports.assemble_reports(aggregates, WINDOW_KEYS)
    enriched_requests = with_server_settings(resolved_requests, servers, "server_name")
    return reports.with_alert_decision(
        null_safe_join(enriched_requests, window_reports, WINDOW_KEYS, "left")
    )


class ReportRequestProcessor:
    """Processes report requests and stores their ``decisions``, ``timelines`` and ``outbox`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.decisions = KeyedTable(
            spark, f"{path}/requested/decisions", DECISION_SCHEMA, ["request_id"]
        )
        timeline_schema = f"request_id bigint, {reports.TIMELINE_SCHEMA}"
        self.timelines = KeyedTable(
            spark,
            f"{path}/requested/timelines",
            timeline_schema,
            ["request_id", "hour"],
        )
        self.outbox = Outbox(spark, f"{path}/requested/outbox", "request_id bigint")

    def answer(
        self, history: DataFrame, requests: DataFrame, servers: DataFrame
    ) -> DataFrame:
        """Process all ``requests`` in one batch and return their top-ten rows with the alert decisions.

        Reprocessing a request updates its stored results without queueing a duplicate message.
        """
        request_reports = materialize(requested_reports(history, requests, servers))
        run_concurrently(
            history.sparkSession,
            lambda: self.decisions.write(request_reports),
            lambda: self.timelines.write(
                reports.explode_dense_timeline(request_reports)
            ),
            lambda: self.outbox.queue(render.build_report_messages(request_reports)),
        )
        top_rows = reports.explode_top_rows(request_reports)
        return top_rows.select(
            "request_id", *reports.TOP_COLUMNS, "total", "should_alert", "should_send"
        )


def _load_requests_and_aggregates(
    spark: SparkSession, data_dir: str, *grain: str
) -> tuple[DataFrame, DataFrame]:
    """Return the resolved requests and their window aggregates at ``grain``."""
    inputs = Inputs(spark, data_dir)
    requests = resolve_requests(inputs.report_requests)
    return requests, aggregate_windows(inputs.history, requests, grain)


def report_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all report requests and return the top-ten rows with each request's alert decision."""
    inputs = Inputs(spark, data_dir, output_dir)
    processor = ReportRequestProcessor(
        spark, output_dir or new_scratch_path(spark, "requested-reports")
    )
    return processor.answer(inputs.history, inputs.report_requests, inputs.servers)


def top_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's ten most frequent object names, which form its timeline legend."""
    requests, aggregates = _load_requests_and_aggregates(spark, data_dir, "object_name")
    top_rows = null_safe_join(
        requests, reports.get_top_objects(aggregates, WINDOW_KEYS), WINDOW_KEYS
    )
    return top_rows.select("request_id", "pos", "object_name", "timeout_count")


def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timeout counts for each request's top ten objects, with a row for each of the 24 hours of the day."""
    requests, aggregates = _load_requests_and_aggregates(
        spark, data_dir, "object_name", "hour"
    )
    timelines = null_safe_join(
        requests,
        reports.assemble_reports(aggregates, WINDOW_KEYS, ["timeline"]),
        WINDOW_KEYS,
        "left",
    )
    return reports.explode_dense_timeline(timelines).select(
        "request_id", "hour", *reports.RANK_COLUMNS
    )


def alert_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's resolved window, total timeout count, and alert and send flags."""
    requests, aggregates = _load_requests_and_aggregates(spark, data_dir)
    totals = null_safe_join(
        requests, reports.total_timeouts(aggregates, WINDOW_KEYS), WINDOW_KEYS, "left"
    )
    return reports.with_alert_decision(totals).select(
        "request_id",
        "window_start",
        "window_end",
        "total",
        "threshold",
        "should_alert",
        "should_send",
    )


def render_top_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the top ten for each request that has events as an HTML table captioned with its window."""
    requests, aggregates = _load_requests_and_aggregates(spark, data_dir, *GROUP_KEYS)
    window_reports = reports.assemble_reports(aggregates, WINDOW_KEYS, ["top"])
    return null_safe_join(requests, window_reports, WINDOW_KEYS).select(
        "request_id",
        render.top_caption().alias("caption"),
        F.size("top").cast("bigint").alias("data_rows"),
        render.top_table().alias("html"),
    )


def requested_report_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the full HTML message for each requested report that should be sent, without queueing it."""
    inputs = Inputs(spark, data_dir)
    messages = render.build_report_messages(
        requested_reports(inputs.history, inputs.report_requests, inputs.servers)
    )
    return messages.select("request_id", *StructType.fromDDL(MESSAGE_SCHEMA).names)
