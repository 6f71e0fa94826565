"""Ad hoc reports driven by arguments instead of a requests table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.clock import add_micros, timestamp_ntz_literal
from stallwatch.operators import reports
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.render import build_report_messages
from stallwatch.operators.servers import (
    ALERT_SETTINGS,
    override_alert_settings,
    with_server_settings,
)
from stallwatch.operators.tallies import (
    GROUP_KEYS,
    REPORT_GRAIN,
    merge_aggregates,
    to_event_aggregates,
)
from stallwatch.operators.windows import filter_time_window
from stallwatch.plans.ingest import ingest_into
from stallwatch.plans.rule_upkeep import load_exception_rules
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.outbox import Outbox

# Deduplication key: a report is sent to the same recipients only once. New events in its window make it a new report.
MESSAGE_KEY_SCHEMA = """
    server_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, events bigint, addressed_to string
"""

_DECISION_COLUMNS = ("total", "should_alert", "should_send")


@dataclass(frozen=True)
class ReportParams:
    """Report filters and alert settings. Times are local; the window excludes ``start`` and includes ``end``.

    If ``server`` is None, each server is reported separately. An omitted bound extends the window to the server's
    first or last timeout. Omitted settings default to the server's own.
    """

    server: int | None = None
    start: datetime | None = None
    end: datetime | None = None
    threshold: int | None = None
    recipients: str | None = None

    def tallies(self, history: DataFrame) -> DataFrame:
        """Return partial aggregates for the events that match the window and server filters."""
        events = filter_time_window(history, self.start, self.end)
        return to_event_aggregates(
            events
            if self.server is None
            else events.filter(F.col("server_id") == self.server)
        )

    def answer(
        self, history: DataFrame, servers: DataFrame, outbox: Outbox
    ) -> DataFrame:
        """Queue the messages and return each server's top-ten rows with its alert decision. History is scanned once."""
        time_bounds = F.min("event_time").alias("first"), F.max("event_time").alias(
            "last"
        )
        aggregates = materialize(
            merge_aggregates(
                self.tallies(history), ["server_id", *REPORT_GRAIN], *time_bounds
            )
        )
        start = (
            add_micros(F.min("first"), -1)
            if self.start is None
            else timestamp_ntz_literal(self.start)
        )
        end = F.max("last") if self.end is None else timestamp_ntz_literal(self.end)
        windows = aggregates.groupBy("server_id").agg(
            start.alias("window_start"), end.alias("window_end")
        )
        window_settings = override_alert_settings(
            with_server_settings(windows, servers, *ALERT_SETTINGS),
            self.threshold,
            self.recipients,
        )
        server_reports = window_settings.join(
            reports.assemble_reports(aggregates, ["server_id"]), "server_id"
        )
        evaluated_reports = materialize(reports.with_alert_decision(server_reports))
        message_columns = {
            "run_at": F.col("window_end"),
            "events": F.col("total"),
            "addressed_to": F.col("recipients"),
        }
        outbox.queue(
            build_report_messages(evaluated_reports.withColumns(message_columns))
        )
        return reports.explode_top_rows(evaluated_reports).select(
            "server_id", *reports.TOP_COLUMNS, *_DECISION_COLUMNS
        )


def ad_hoc_outbox(spark: SparkSession, path: str) -> Outbox:
    """Return the ad hoc report outbox for the installation at ``path``."""
    return Outbox(spark, f"{path}/ad_hoc/outbox", MESSAGE_KEY_SCHEMA)


def window_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    server: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    threshold: int | None = None,
    recipients: str | None = None,
) -> DataFrame:
    """Run an ad hoc report on a time window for one or all servers and return the top-ten rows."""
    inputs = Inputs(spark, data_dir, output_dir)
    outbox = ad_hoc_outbox(spark, output_dir or new_scratch_path(spark, "report"))
    return ReportParams(server, start, end, threshold, recipients).answer(
        inputs.history, inputs.servers, outbox
    )


def load_ingest_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    server: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    threshold: int | None = None,
    recipients: str | None = None,
) -> DataFrame:
    """Load rule drafts, ingest with the updated rules, and report on existing and new timeouts, using the same stores.

    ``new_rows`` counts the rows that this call appended per group. ``hidden_by_drafts`` counts the records per server
    that were suppressed only by rules created from drafts.
    """
    base_dir = output_dir or new_scratch_path(spark, "installation")
    params = ReportParams(server, start, end, threshold, recipients)
    inputs = Inputs(spark, data_dir, base_dir)
    rules = load_exception_rules(spark, data_dir, base_dir)
    _, ingest_result = ingest_into(base_dir, inputs)
    top_rows = params.answer(
        inputs.history, inputs.servers, ad_hoc_outbox(spark, base_dir)
    )

    group_keys = ["server_id", *GROUP_KEYS]
    new_counts = (
        params.tallies(ingest_result.appended)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("new_rows"))
    )
    # Drafts get higher ids than existing rules, so a draft is the lowest matching id only if no older rule matches.
    draft_rule_ids = rules.dropna(subset="draft_id").select(
        F.col("id").alias("matched_rule")
    )
    suppressed_counts = (
        ingest_result.outcomes.filter(F.col("outcome") == "suppressed")
        .groupBy("server_id", "matched_rule")
        .count()
    )
    suppressed_counts = (
        suppressed_counts.join(draft_rule_ids, "matched_rule")
        .groupBy("server_id")
        .agg(F.sum("count").alias("hidden_by_drafts"))
    )
    report_rows = null_safe_join(top_rows, new_counts, group_keys, "left").join(
        suppressed_counts, "server_id", "left"
    )
    report_rows = report_rows.fillna(0, ["new_rows", "hidden_by_drafts"])
    return report_rows.select(
        "server_id",
        *reports.TOP_COLUMNS,
        "new_rows",
        "hidden_by_drafts",
        *_DECISION_COLUMNS,
    )
