"""The main job: ingest new events, report on them per server and queue the alerts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.clock import timestamp_ntz_literal, to_local_time
from stallwatch.operators import reports
from stallwatch.operators.marks import filter_after_watermark
from stallwatch.operators.render import build_report_messages
from stallwatch.operators.servers import (
    ALERT_SETTINGS,
    override_alert_settings,
    with_server_settings,
)
from stallwatch.operators.tallies import to_event_aggregates
from stallwatch.plans.ingest import import_history, ingest
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.sources.event_files import EventFolder
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.outbox import Outbox
from stallwatch.sources.quarantine import Quarantine
from stallwatch.sources.tables import LoadDirectories, PartitionTable


@dataclass(frozen=True)
class MonitorRun:
    """The rows appended by a run, plus the top-ten rows and 24 timeline rows for each reported server."""

    appended: DataFrame
    top: DataFrame
    timeline: DataFrame


class Monitor:
    """Runs the main job and stores its ``outbox``, ``timelines`` and ``quarantine`` under ``path``.

    Each run checkpoints the store's position before appending and completes only once its messages are
    queued. After a failure, the next run resumes from the same checkpoint, so events that were stored but
    never reported still trigger alerts.

    If ``file_format`` is set, the event folder contains exported files; see :class:`EventFolder`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        strict: bool = False,
        case_sensitive: bool = True,
        file_format: str | None = None,
    ) -> None:
        self._spark, self._path = spark, path
        self._file_format = file_format
        self._case_sensitive = case_sensitive
        self._runs = LoadDirectories(spark, f"{path}/runs")
        self.quarantine = Quarantine(spark, f"{path}/quarantine", strict)
        self.timelines = PartitionTable(
            spark,
            f"{path}/timelines",
            f"server_id bigint, {reports.TIMELINE_SCHEMA}, run bigint",
            "run",
        )
        self.outbox = Outbox(spark, f"{path}/outbox", "run bigint, server_id bigint")

    def run(
        self,
        event_folder: str,
        store: HistoryStore,
        rules: DataFrame,
        servers: DataFrame,
        now: datetime | None = None,
        **overrides: int | str | None,
    ) -> MonitorRun:
        """Ingest, then report on each server's events after its previous watermark, up to ``now`` (UTC) if given.

        Events dated after ``now`` are stored but not reported; scheduled and requested reports include them.
        ``overrides`` set the ``threshold``, ``recipients`` or ``mail_profile`` for all servers.
        """
        run_id = self.outbox.deliveries() + 1
        if self._runs.last() < run_id:
            self._runs.commit(self._runs.draft(), store.last_append())
        checkpoint = int(self._runs.name_of(run_id))
        event_source = EventFolder(
            self._spark, event_folder, f"{self._path}/consumed_files", self._file_format
        )
        appended = ingest(
            event_source, rules, servers, store, self.quarantine, self._case_sensitive
        ).appended
        # All rows after the watermarks were appended since the checkpoint, so a full history scan is unnecessary.
        events = filter_after_watermark(
            store.read_appended(checkpoint), store.marks(checkpoint)
        )
        server_reports = reports.with_alert_decision(
            override_alert_settings(
                _build_server_reports(events, servers, store, now), **overrides
            )
        )
        run_reports = materialize(server_reports.withColumn("run", F.lit(run_id)))
        timeline_load = self.timelines.write(
            reports.explode_dense_timeline(run_reports), clustered=True
        )
        self.outbox.queue(build_report_messages(run_reports), run_id)
        decision_columns = [
            F.col("mark").alias("window_start"),
            "total",
            "should_alert",
            "should_send",
        ]
        top_rows = reports.explode_top_rows(run_reports).select(
            "server_id", *reports.TOP_COLUMNS, *decision_columns
        )
        return MonitorRun(appended, top_rows, self.timelines.read_load(timeline_load))


def _build_server_reports(
    events: DataFrame, servers: DataFrame, store: HistoryStore, now: datetime | None
) -> DataFrame:
    """Build each server's report with its settings and its window in local time.

    If ``now`` is None, the window ends at the new watermark.
    """
    report_events = (
        events
        if now is None
        else events.filter(F.col("event_time_utc") <= timestamp_ntz_literal(now))
    )
    server_reports = reports.assemble_reports(
        to_event_aggregates(report_events), ["server_id", "mark"]
    )
    if now is None:
        server_reports = server_reports.join(
            store.marks().select("server_id", F.col("mark").alias("new_mark")),
            "server_id",
        )
    offset_column = "utc_offset_minutes"
    local_now = to_local_time(
        "new_mark" if now is None else timestamp_ntz_literal(now), offset_column
    )
    local_times = {
        "window_start": to_local_time("mark", offset_column),
        "window_end": local_now,
        "run_at": local_now,
    }
    return with_server_settings(
        server_reports, servers, offset_column, *ALERT_SETTINGS
    ).withColumns(local_times)


def ingest_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = datetime(2024, 4, 2, 16),
    strict: bool = False,
    case_sensitive: bool = True,
    event_folder: str | None = None,
    file_format: str | None = None,
    threshold: int | None = None,
    recipients: str | None = None,
    mail_profile: str | None = None,
) -> DataFrame:
    """Ingest, report, queue alerts and return each server's top ten from its previous watermark to ``now`` (UTC).

    The first run in a directory seeds the store from the history table. ``threshold``, ``recipients`` and
    ``mail_profile`` override the values in the server table.
    """
    inputs = Inputs(spark, data_dir, output_dir)
    base_dir = output_dir or new_scratch_path(spark, "monitor")
    store = import_history(inputs.history, f"{base_dir}/history")
    monitor = Monitor(spark, base_dir, strict, case_sensitive, file_format)
    overrides = {
        "threshold": threshold,
        "recipients": recipients,
        "mail_profile": mail_profile,
    }
    events_path = event_folder or inputs.path("trace_events")
    return monitor.run(
        events_path, store, inputs.rules, inputs.servers, now, **overrides
    ).top
