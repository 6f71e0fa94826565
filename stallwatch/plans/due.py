"""Scheduler entry point that reports on the periods that have ended since the last run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.clock import timestamp_ntz_literal, to_local_time
from stallwatch.functions.schedule import WORKDAYS, Schedule
from stallwatch.operators import reports
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.render import build_report_messages
from stallwatch.operators.servers import ALERT_SETTINGS, with_server_settings
from stallwatch.operators.tallies import PERIOD_KEYS
from stallwatch.operators.windows import filter_time_window
from stallwatch.plans.scheduled import (
    REPORT_KEY_SCHEMA,
    scheduled_outbox,
    aggregate_history,
    with_period_bounds,
)
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.session import run_concurrently
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.tables import KeyedTable, LoadDirectories

LOG_SCHEMA = f"""
    {REPORT_KEY_SCHEMA}, period_start timestamp_ntz, total bigint, top_object string, top_count bigint,
    should_alert boolean, should_send boolean
"""

# Each completed run is named after its reporting cutoff time.
_RUN_NAME_FORMAT = "%Y%m%dT%H%M%S_%f"


def get_due_periods(
    server_ids: DataFrame,
    servers: DataFrame,
    last_run: datetime,
    now: datetime,
    schedule: Schedule = WORKDAYS,
) -> DataFrame:
    """Return each server's periods that end in ``(last_run, now]``, along with its settings.

    Both bounds are given in UTC and converted to the server's local time.
    """
    all_server_ids = (
        server_ids.select("server_id").union(servers.select("server_id")).distinct()
    )
    local_times = (
        to_local_time(timestamp_ntz_literal(time), "utc_offset_minutes")
        for time in (last_run, now)
    )
    first_period, current_period = map(schedule.running_after, local_times)
    due_servers = with_server_settings(
        all_server_ids, servers, "utc_offset_minutes", *ALERT_SETTINGS
    ).filter(first_period < current_period)
    return with_period_bounds(
        due_servers.withColumn(
            "period", F.explode(F.sequence(first_period, current_period - 1))
        ),
        schedule,
    )


class DueReports:
    """Writes the ``top``, ``timelines`` and ``log`` tables for due reports under ``path`` and queues their alerts.

    The same period ends at different times on different servers, so reports are keyed by server and period. A run is
    committed only after all its writes succeed, and each write is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schedule: Schedule = WORKDAYS
    ) -> None:
        self._schedule = schedule
        self._calls = LoadDirectories(spark, f"{path}/due/calls")
        key_columns = ["server_id", "period_end"]
        timeline_schema = f"{REPORT_KEY_SCHEMA}, {reports.TIMELINE_SCHEMA}"
        self.top = KeyedTable(
            spark,
            f"{path}/due/top",
            f"{REPORT_KEY_SCHEMA}, {reports.TOP_SCHEMA}",
            [*key_columns, "pos"],
        )
        self.timelines = KeyedTable(
            spark, f"{path}/due/timelines", timeline_schema, [*key_columns, "hour"]
        )
        self.log = KeyedTable(spark, f"{path}/due/log", LOG_SCHEMA, key_columns)
        self.outbox = scheduled_outbox(spark, path)

    def reported_until(self) -> datetime | None:
        """Return the reporting cutoff of the last completed run, if any."""
        run_name = self._calls.name_of(self._calls.last())
        return datetime.strptime(run_name, _RUN_NAME_FORMAT) if run_name else None

    def run(
        self, inputs: Inputs, now: datetime, last_run: datetime | None = None
    ) -> DataFrame:
        """Report on the periods due between ``last_run`` and ``now``, and return their log rows.

        ``last_run`` defaults to the cutoff of the last completed run.
        """
        last_run = last_run or self.reported_until()
        if last_run is None:
            raise ValueError(
                "The first call needs to be told the time of the last run."
            )
        due_periods = materialize(
            get_due_periods(inputs.marks, inputs.servers, last_run, now, self._schedule)
        )
        start, end = due_periods.agg(F.min("period_start"), F.max("period_end")).first()
        aggregates = aggregate_history(
            filter_time_window(inputs.history, start or now, end or now), self._schedule
        )
        period_reports = reports.assemble_reports(
            null_safe_join(aggregates, due_periods, PERIOD_KEYS, "left_semi"),
            PERIOD_KEYS,
        )
        due_reports = materialize(
            reports.with_alert_decision(
                due_periods.join(period_reports, list(PERIOD_KEYS), "left")
            )
        )
        log_load, *_ = run_concurrently(
            inputs.spark,
            lambda: self.log.write(
                due_reports.withColumns(reports.top_group_columns())
            ),
            lambda: self.top.write(reports.explode_top_rows(due_reports)),
            lambda: self.timelines.write(reports.explode_dense_timeline(due_reports)),
            lambda: self.outbox.queue(build_report_messages(due_reports)),
        )
        self._calls.commit(
            self._calls.draft(), max(now, last_run).strftime(_RUN_NAME_FORMAT)
        )
        return self.log.read_load(log_load)


def run_due_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_run: datetime | None = datetime(2024, 3, 22, 14),
    now: datetime = datetime(2024, 3, 25, 14),
) -> DataFrame:
    """Report and alert on the periods that ended since the last run (server local time), including empty periods."""
    job = DueReports(spark, output_dir or new_scratch_path(spark, "due-reports"))
    return job.run(Inputs(spark, data_dir, output_dir), now, last_run)
