"""Backfill scheduled ingest runs in a single job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.functions.clock import timestamp_ntz_literal
from stallwatch.functions.schedule import WORKDAYS, Schedule
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.layout import repeat_rows
from stallwatch.operators.marks import coalesce_watermark
from stallwatch.operators.rules import flag_exceptions, validate_rules
from stallwatch.operators.running import running, get_max_slice_rows, sum_before
from stallwatch.operators.runs import OUTCOMES, RUN_KEYS, with_outcome, with_run
from stallwatch.operators.servers import with_local_time
from stallwatch.operators.shred import in_capture_file
from stallwatch.plans.ingest import decode_capture
from stallwatch.scratch import new_scratch_path
from stallwatch.sources.event_files import EventFolder
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.quarantine import Quarantine
from stallwatch.sources.tables import Table

RUN_LOG_SCHEMA = """
    server_id bigint, run_at timestamp_ntz, mark_before timestamp_ntz,
    skipped bigint, suppressed bigint, appended bigint, mark_after timestamp_ntz
"""

_STAGING_SCHEMA = f"""
    record_id bigint, server_id bigint, written_at timestamp_ntz, event_time_utc timestamp_ntz, {schemas.EVENT_COLUMNS},
    file_name string, reason string, event_data string, suppressed boolean, copies bigint
"""


class RunLog(Table):
    """Ingest log with one row per server and run. A later load can add to a run that was still open."""

    def read(self) -> DataFrame:
        """Return each run with its outcome counts summed across loads."""
        counts = (F.sum(name).alias(name) for name in OUTCOMES)
        runs = super().read().groupBy(*RUN_KEYS, "mark_before")
        return runs.agg(*counts, F.max("mark_after").alias("mark_after"))


class Backfill:
    """Backfills the ``history`` and ``run_log`` of a new installation under ``path``.

    A record belongs to its server's first run at or after its write time. A server's latest logged run stays
    open, so incremental backfills on a growing input give the same result as a single backfill. A late-arriving
    record whose run is already closed is assigned to the open run.

    Each call first decodes the deliveries that no earlier call has counted and writes them to a staging table as one
    load. History and the run log are derived from that load, so a retry after an interruption resumes the same work.
    """

    def __init__(
        self, spark: SparkSession, path: str, schedule: Schedule = WORKDAYS
    ) -> None:
        self._spark = spark
        self._path = path
        self._schedule = schedule
        self._intake = Table(spark, f"{path}/catch_up/intake", _STAGING_SCHEMA)
        self.history = HistoryStore(spark, f"{path}/history")
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        self.run_log = RunLog(spark, f"{path}/catch_up/run_log", RUN_LOG_SCHEMA)

    def run(
        self,
        records: DataFrame,
        rules: DataFrame,
        servers: DataFrame,
        until: datetime | None = None,
    ) -> None:
        """Backfill from ``records``, the full input to date, optionally limited to runs due by ``until`` (UTC)."""
        self._catch_up(
            self._split(records, servers, until)[0], rules, servers, settled=0
        )

    def run_folder(
        self,
        folder: str,
        rules: DataFrame,
        servers: DataFrame,
        until: datetime | None = None,
    ) -> None:
        """Like :meth:`run`, for a folder of trace records. Consumed files are skipped while it remains append-only."""
        source = EventFolder(
            self._spark, folder, f"{self._path}/catch_up/consumed_files"
        )
        checkpointed_loads = (
            source.position() if source.position() and source.has_only_grown() else 0
        )
        due, deferred = self._split(
            source.new_records() if checkpointed_loads else source.all_records(),
            servers,
            until,
        )
        self._catch_up(due, rules, servers, checkpointed_loads)
        if deferred.isEmpty():
            source.mark_consumed(self._intake.last())

    def _split(
        self, records: DataFrame, servers: DataFrame, until: datetime | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split capture records into those whose runs are due by ``until`` and those that are deferred."""
        if until is None:
            return records, records.limit(0)
        scheduled = with_run(records.filter(in_capture_file()), servers, self._schedule)
        is_due = F.col("run_utc") <= timestamp_ntz_literal(until)
        return scheduled.filter(is_due), scheduled.filter(~is_due)

    def _catch_up(
        self, records: DataFrame, rules: DataFrame, servers: DataFrame, settled: int
    ) -> None:
        """Stage and process new deliveries.

        ``records`` excludes the deliveries of the first ``settled`` staging loads and includes those of later loads.
        """
        validate_rules(rules)
        self._finish(servers)
        decoded = flag_exceptions(decode_capture(records), rules)
        # Duplicates are combined map-side before this shuffle and become a single row with a count downstream.
        delivery_counts = decoded.groupBy(*decoded.columns).count()
        staged_counts = (
            self._intake.read_loads(settled)
            .groupBy("record_id")
            .agg(F.sum("copies").alias("counted"))
        )
        new_copies = F.col("count") - F.zeroifnull("counted")
        incoming = delivery_counts.join(staged_counts, "record_id", "left").withColumn(
            "copies", new_copies
        )
        self._intake.write(incoming.filter(F.col("copies") > 0))
        self._finish(servers)

    def _finish(self, servers: DataFrame) -> None:
        """Apply the latest staging load to quarantine, history and the run log, unless it is already applied."""
        load_id = self._intake.last()
        if load_id == self.run_log.last():
            return
        staged = self._intake.read_load(load_id)
        self.quarantine.add(staged)
        classified = self._judge(staged.filter(F.col("reason").isNull()), servers)

        appended = with_local_time(
            classified.filter(F.col("outcome") == "appended"), servers
        )
        appended = appended.select("record_id", "event_time", "copies")
        id_offsets = running(appended, [], ["record_id"], before=sum_before("copies"))
        history_rows = repeat_rows(
            staged.join(id_offsets.drop("copies"), "record_id"),
            "copies",
            "copy",
            get_max_slice_rows(staged),
        )
        row_id = self.history.last_id() + 1 + F.col("before") + F.col("copy")
        self.history.append(history_rows.withColumn("id", row_id), f"runs_{load_id}")

        outcome = F.col("outcome")
        copies = F.col("copies")
        counts = (
            F.sum(F.when(outcome == name, copies).otherwise(0)).alias(name)
            for name in OUTCOMES
        )
        self.run_log.write(
            classified.groupBy(*RUN_KEYS, "mark_before", "mark_after").agg(*counts)
        )

    def _judge(self, events: DataFrame, servers: DataFrame) -> DataFrame:
        """Assign each record its run and outcome. Columns are pruned first to keep the joins on server narrow."""
        events = events.select(
            "record_id",
            "server_id",
            "written_at",
            "event_time_utc",
            "suppressed",
            "copies",
        )
        latest_run = F.max(F.struct("run_at", "mark_after", "mark_before")).alias(
            "open"
        )
        open_runs = self.run_log.read_loads().groupBy("server_id").agg(latest_run)
        events = null_safe_join(
            with_run(events, servers, self._schedule), open_runs, ["server_id"], "left"
        )
        events = events.withColumn("run_at", F.greatest("run_at", "open.run_at"))
        initial_watermark = F.when(
            F.col("run_at") == F.col("open.run_at"), F.col("open.mark_before")
        )
        return with_outcome(
            events,
            coalesce_watermark(initial_watermark.otherwise(F.col("open.mark_after"))),
        )


def scheduled_ingest_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Backfill a new installation's scheduled runs and return each run's appended, suppressed and skipped counts."""
    inputs = Inputs(spark, data_dir, output_dir)
    job = Backfill(spark, output_dir or new_scratch_path(spark, "catch-up"))
    job.run_folder(inputs.path("trace_events"), inputs.rules, inputs.servers, until)
    return job.run_log.read()
