"""Build one digest per recipient and period, for recipients who monitor many servers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.schedule import WORKDAYS, Schedule
from stallwatch.functions.sql_text import lower_ascii
from stallwatch.operators import reports
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.render import render_digest_body
from stallwatch.operators.tallies import GROUP_KEYS, PERIOD_KEYS
from stallwatch.plans.scheduled import (
    get_reports_to_send,
    aggregate_history,
    filter_report_periods,
    with_period_bounds,
)
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.outbox import Outbox

DIGEST_KEY_SCHEMA = "recipient string, period_end timestamp_ntz"
DIGEST_SCHEMA = "servers bigint, total bigint, worst_server_id bigint, top_object string, top_count bigint, body string"


def _parse_recipients(recipients: str) -> Column:
    """Split a semicolon-delimited list into distinct, non-empty addresses, trimmed and lowercased (ASCII only)."""
    addresses = F.transform(
        F.split(lower_ascii(recipients), ";"), lambda address: F.trim(address)
    )
    return F.array_distinct(F.array_remove(addresses, ""))


def queue_digests(
    history: DataFrame,
    servers: DataFrame,
    outbox: Outbox,
    schedule: Schedule = WORKDAYS,
) -> None:
    """Queue a digest per recipient and period with a combined top ten and their alerting servers, unless already queued.

    History is pre-aggregated per server, so only the aggregates fan out when a server has many recipients.
    """
    digest_keys = ["recipient", "period"]
    aggregates = aggregate_history(history, schedule, GROUP_KEYS)
    alerts = get_reports_to_send(aggregates, servers, schedule).withColumn(
        "recipient", F.explode(_parse_recipients("recipients"))
    )
    alerts = materialize(outbox.unqueued(alerts))
    alert_struct = F.struct(
        -F.col("total"), "server_id", "server_name", "total", "threshold"
    )
    digests = alerts.groupBy(*digest_keys).agg(
        F.count("*").alias("servers"),
        F.sum("total").alias("total"),
        F.sort_array(F.collect_list(alert_struct)).alias("alerts"),
    )
    top_groups = reports.assemble_reports(
        null_safe_join(
            aggregates, alerts.select(*PERIOD_KEYS, "recipient"), PERIOD_KEYS
        ),
        digest_keys,
        ["top"],
    )
    summary_columns = {
        "worst_server_id": F.col("alerts")[0]["server_id"],
        "body": render_digest_body(),
        **reports.top_group_columns(),
    }
    outbox.queue(
        with_period_bounds(digests.join(top_groups, digest_keys), schedule).withColumns(
            summary_columns
        )
    )


def recipient_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_period: datetime | None = None,
    last_period: datetime | None = None,
) -> DataFrame:
    """Queue one digest per recipient and scheduled period instead of one alert per server, and return the outbox rows."""
    inputs = Inputs(spark, data_dir, output_dir)
    base_dir = output_dir or new_scratch_path(spark, "digests")
    outbox = Outbox(
        spark, f"{base_dir}/scheduled/digests", DIGEST_KEY_SCHEMA, DIGEST_SCHEMA
    )
    queue_digests(
        filter_report_periods(inputs.history, first_period, last_period),
        inputs.servers,
        outbox,
    )
    return outbox.read()
