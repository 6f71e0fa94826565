"""Alert as soon as the current period crosses its threshold, ahead of the scheduled report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.clock import format_time, to_local_time, to_micros
from stallwatch.functions.markup import element
from stallwatch.functions.schedule import WORKDAYS, Schedule
from stallwatch.operators.feed import distinct_requests
from stallwatch.operators.render import compose_message
from stallwatch.operators.reports import with_alert_decision
from stallwatch.operators.rules import validate_rules, suppress_exceptions
from stallwatch.operators.servers import ALERT_SETTINGS, with_server_settings
from stallwatch.operators.shred import filter_timeouts
from stallwatch.operators.tallies import assign_report_period
from stallwatch.plans.scheduled import REPORT_KEY_SCHEMA
from stallwatch.scratch import materialize_and_count, new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.outbox import Outbox
from stallwatch.streaming.days import DayPartitionedTable, to_epoch_day
from stallwatch.streaming.jobs import StreamJob

DECISION_SCHEMA = f"""
    {REPORT_KEY_SCHEMA}, total bigint, last_event_utc timestamp_ntz,
    threshold bigint, should_alert boolean, should_send boolean
"""

NOTICE_SUBJECT = "[%s] TIMEOUTS. THRESHOLD PASSED AHEAD OF THE REPORT OF %s"
NOTICE_TEXT = "The full report follows when the period ends at %s."

_REPORT_KEYS = ["server_id", "period_end"]

# Number of salt buckets that spread one server's timeouts across tasks in the join with server settings.
_SALT_BUCKETS = 64


class PeriodAlerts(StreamJob):
    """Maintains an alert decision per server and report period, and queues one notice when ``should_send`` first becomes true."""

    name = "period_alerts"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: DataFrame,
        servers: DataFrame,
        schedule: Schedule = WORKDAYS,
    ) -> None:
        super().__init__(spark, path)
        validate_rules(rules)
        self._rules = rules
        self._servers = servers
        self._schedule = schedule
        self.decisions = DayPartitionedTable(
            spark,
            f"{self.path}/decisions",
            DECISION_SCHEMA,
            _REPORT_KEYS,
            to_epoch_day(to_micros("period_end")),
        )
        self.outbox = Outbox(spark, f"{self.path}/outbox", REPORT_KEY_SCHEMA)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        timeouts = suppress_exceptions(
            filter_timeouts(stream_df).dropna(subset="event_time_utc"), self._rules
        )
        timeouts = distinct_requests(timeouts, "server_id", "event_time_utc")
        # Salt the join key: streaming queries have no adaptive execution to handle skew from a busy server.
        salts = F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1))).alias("salt")
        utc_offsets = self._servers.select(
            "server_id", "utc_offset_minutes", salts
        ).hint("merge")
        salted = timeouts.withColumn(
            "salt", F.pmod(F.hash("event_id"), F.lit(_SALT_BUCKETS))
        )
        local_time = to_local_time("event_time_utc", F.zeroifnull("utc_offset_minutes"))
        localized = salted.join(utc_offsets, ["server_id", "salt"], "left").withColumn(
            "event_time", local_time
        )
        return (
            assign_report_period(localized, self._schedule)
            .groupBy("server_id", "period")
            .agg(
                F.count("*").alias("total"),
                F.max("event_time_utc").alias("last_event_utc"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        period_end = self._schedule.end("period")
        totals = batch_df.withColumns({"period_end": period_end, "run_at": period_end})
        decisions = with_alert_decision(
            with_server_settings(totals, self._servers, *ALERT_SETTINGS)
        )
        # Queue notices before storing decisions, so a stored decision to send always has a matching notice.
        already_notified = self.decisions.read_days_of(totals).filter("should_send")
        new_alerts, alert_count = materialize_and_count(
            decisions.filter("should_send").join(
                already_notified, _REPORT_KEYS, "left_anti"
            )
        )
        if alert_count:
            body = element("p", F.format_string(NOTICE_TEXT, format_time("period_end")))
            self.outbox.queue(
                compose_message(new_alerts, body, subject=NOTICE_SUBJECT), batch_id
            )
        self.decisions.upsert(decisions)

    def read(self) -> DataFrame:
        return self.decisions.read()


def stream_period_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Stream the feed, alert during the current period and return each period's total and alert decision."""
    inputs = Inputs(spark, data_dir, output_dir)
    job = PeriodAlerts(
        spark,
        output_dir or new_scratch_path(spark, "period-alerts"),
        inputs.rules,
        inputs.servers,
    )
    return job.run(inputs.completion_stream, continuous)
