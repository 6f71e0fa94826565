"""Generate reports for all servers and scheduled periods in a single job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.clock import format_time, hour_label, timestamp_ntz_literal
from stallwatch.functions.schedule import WORKDAYS, Schedule
from stallwatch.operators import reports
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.render import build_report_messages
from stallwatch.operators.servers import ALERT_SETTINGS, with_server_settings
from stallwatch.operators.tallies import (
    GROUP_KEYS,
    PERIOD_KEYS,
    REPORT_GRAIN,
    assign_report_period,
    to_period_aggregates,
    merge_aggregates,
    to_event_aggregates,
)
from stallwatch.operators.windows import filter_time_window
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.session import run_concurrently
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.outbox import Outbox
from stallwatch.sources.tables import PartitionTable

REPORT_KEY_SCHEMA = "server_id bigint, period_end timestamp_ntz"


def filter_report_periods(
    history: DataFrame,
    first_run: datetime | None,
    last_run: datetime | None,
    schedule: Schedule = WORKDAYS,
) -> DataFrame:
    """Filter history to the complete periods ending between ``first_run`` and ``last_run`` (local time).

    Use this to regenerate reports for those periods only. Either bound may be None for an open-ended range.
    """
    period = schedule.period("event_time")
    # Periods are at most one week long, which limits the date range to scan.
    events = filter_time_window(
        history, first_run and first_run - timedelta(weeks=1), last_run
    )
    if first_run:
        events = events.filter(
            period >= schedule.period(timestamp_ntz_literal(first_run))
        )
    return (
        events.filter(period < schedule.running_after(timestamp_ntz_literal(last_run)))
        if last_run
        else events
    )


def aggregate_history(
    history: DataFrame,
    schedule: Schedule = WORKDAYS,
    grain: Sequence[str] = REPORT_GRAIN,
) -> DataFrame:
    """Aggregate history by server, period and ``grain``, materializing the result so history is scanned only once."""
    return materialize(
        merge_aggregates(
            to_period_aggregates(history, schedule), [*PERIOD_KEYS, *grain]
        )
    )


def with_period_bounds(periods: DataFrame, schedule: Schedule = WORKDAYS) -> DataFrame:
    """Add ``period_start`` and ``period_end`` in local time, plus the aliases used for message rendering."""
    with_bounds = periods.withColumns(
        {"period_start": schedule.start("period"), "period_end": schedule.end("period")}
    )
    start = F.col("period_start")
    end = F.col("period_end")
    return with_bounds.withColumns(
        {"window_start": start, "window_end": end, "run_at": end}
    )


def get_reports_to_send(
    aggregates: DataFrame, servers: DataFrame, schedule: Schedule = WORKDAYS
) -> DataFrame:
    """Return the timeout total and alert settings for each server and period whose report should be sent."""
    totals = with_server_settings(
        reports.total_timeouts(aggregates, PERIOD_KEYS), servers, *ALERT_SETTINGS
    )
    return with_period_bounds(
        reports.with_alert_decision(totals).filter("should_send"), schedule
    )


def scheduled_outbox(spark: SparkSession, path: str) -> Outbox:
    """Return the outbox shared by all jobs that queue scheduled alerts for the installation at ``path``."""
    return Outbox(spark, f"{path}/scheduled/outbox", REPORT_KEY_SCHEMA)


class ReportArchive:
    """Stores the ``top`` and ``timelines`` tables for scheduled reports under ``path``, partitioned by period."""

    def __init__(
        self, spark: SparkSession, path: str, schedule: Schedule = WORKDAYS
    ) -> None:
        self._schedule = schedule
        period_schema = (
            f"{REPORT_KEY_SCHEMA}, period_start timestamp_ntz, period string"
        )
        top_schema = f"{period_schema}, {reports.TOP_SCHEMA}"
        timeline_schema = f"{period_schema}, {reports.TIMELINE_SCHEMA}"
        self.top = PartitionTable(spark, f"{path}/scheduled/top", top_schema, "period")
        self.timelines = PartitionTable(
            spark, f"{path}/scheduled/timelines", timeline_schema, "period"
        )

    def backfill(self, history: DataFrame) -> None:
        """Write reports for the periods in ``history``, overwriting only those partitions.

        ``history`` must contain all rows for each period, as returned by :func:`filter_report_periods`.
        """
        # Partition directories are named after the period end, e.g. 2024-03-01T06.
        partition_value = F.translate(
            F.substring(format_time("period_end"), 1, 13), " ", "T"
        )
        period_reports = reports.assemble_reports(
            aggregate_history(history, self._schedule), PERIOD_KEYS, ["top", "timeline"]
        )
        labelled_reports = with_period_bounds(
            period_reports, self._schedule
        ).withColumn("period", partition_value)
        # Rebalance by period before exploding, while each report is still a single row.
        labelled_reports = materialize(labelled_reports.hint("rebalance", "period"))
        run_concurrently(
            history.sparkSession,
            lambda: self.timelines.write(
                reports.explode_dense_timeline(labelled_reports), clustered=True
            ),
            lambda: self.top.write(
                reports.explode_top_rows(labelled_reports), clustered=True
            ),
        )


def build_scheduled_messages(
    history: DataFrame,
    servers: DataFrame,
    schedule: Schedule = WORKDAYS,
    outbox: Outbox | None = None,
) -> DataFrame:
    """Build messages for scheduled reports that meet their server's send criteria and are not already in ``outbox``.

    The send decision is based on the totals, so ranking is skipped for all other reports.
    """
    aggregates = aggregate_history(history, schedule)
    reports_to_send = get_reports_to_send(aggregates, servers, schedule)
    reports_to_send = materialize(
        outbox.unqueued(reports_to_send) if outbox else reports_to_send
    )
    filtered_aggregates = null_safe_join(
        aggregates, reports_to_send, PERIOD_KEYS, "left_semi"
    )
    period_reports = reports.assemble_reports(
        filtered_aggregates, PERIOD_KEYS, ["top", "timeline"]
    )
    return build_report_messages(
        period_reports.join(reports_to_send, list(PERIOD_KEYS))
    )


def get_events_for_top_objects(
    history: DataFrame, schedule: Schedule = WORKDAYS
) -> DataFrame:
    """Return the events for each scheduled report's top ten objects, with ``period_end``, ``pos`` and ``hour``."""
    events = assign_report_period(history, schedule)
    top_events = reports.join_top_objects(
        events,
        reports.get_top_objects(to_event_aggregates(events), PERIOD_KEYS),
        PERIOD_KEYS,
    )
    return top_events.withColumns(
        {"period_end": schedule.end("period"), "hour": hour_label(F.hour("event_time"))}
    )


def scheduled_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_period: datetime | None = None,
    last_period: datetime | None = None,
) -> DataFrame:
    """Backfill the report archive for every server and scheduled period, and return the top-ten rows."""
    archive = ReportArchive(
        spark, output_dir or new_scratch_path(spark, "report-archive")
    )
    archive.backfill(
        filter_report_periods(
            Inputs(spark, data_dir, output_dir).history, first_period, last_period
        )
    )
    return archive.top.read().select(
        "server_id",
        "period_end",
        "pos",
        "period_start",
        *GROUP_KEYS,
        *reports.STATISTICS,
    )


def alert_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_period: datetime | None = None,
    last_period: datetime | None = None,
) -> DataFrame:
    """Queue an HTML alert for each scheduled report above its server's threshold and return the outbox contents."""
    inputs = Inputs(spark, data_dir, output_dir)
    outbox = scheduled_outbox(spark, output_dir or new_scratch_path(spark, "alerts"))
    history = filter_report_periods(inputs.history, first_period, last_period)
    outbox.queue(build_scheduled_messages(history, inputs.servers, outbox=outbox))
    return outbox.read()


def top_object_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from each scheduled report to the individual events for its top ten objects."""
    return get_events_for_top_objects(Inputs(spark, data_dir).history).select(
        "id",
        "server_id",
        "period_end",
        "pos",
        "object_name",
        "hour",
        "duration",
        "username",
        "client_hostname",
    )
