"""Monitoring coverage gaps between scheduled runs."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwatch.functions.basics import integer_divide, exact_product
from stallwatch.functions.clock import DAY, timestamp_ntz_literal, to_micros
from stallwatch.functions.schedule import WORKDAYS, Schedule
from stallwatch.operators.feed import deduplicate_by_key
from stallwatch.operators.joins import union_by_name
from stallwatch.operators.layout import create_literal_df
from stallwatch.operators.marks import INITIAL_WATERMARK
from stallwatch.operators.rules import flag_exceptions
from stallwatch.operators.runs import RUN_KEYS, with_outcome, with_run
from stallwatch.operators.shred import captured_events, in_capture_file
from stallwatch.operators.tallies import PERIOD_KEYS, assign_report_period
from stallwatch.scratch import materialize
from stallwatch.sources.inputs import Inputs

# A server keeps ten event files of 20 MB and then overwrites the oldest.
FILE_SET_BYTES = 10 * 20 * 2**20


def measure_reporting_delays(
    records: DataFrame,
    rules: DataFrame,
    servers: DataFrame,
    schedule: Schedule = WORKDAYS,
) -> DataFrame:
    """Summarize the event-to-report delay of timeouts stored by scheduled runs, per server, in microseconds.

    A run reports events up to its start time, and the next run reports from the watermark. An event timestamped after
    the run that stores it, usually due to clock skew, falls between the two and is counted as ``never_reported``.
    """
    flagged = flag_exceptions(captured_events(records), rules)
    events = flagged.select("server_id", "written_at", "event_time_utc", "suppressed")
    outcomes = with_outcome(
        materialize(with_run(events, servers, schedule)),
        timestamp_ntz_literal(INITIAL_WATERMARK),
    )
    time_to_run = to_micros("run_utc") - to_micros("event_time_utc")
    delay = F.col("delay")
    return (
        outcomes.filter(F.col("outcome") == "appended")
        .withColumn("delay", F.when(time_to_run >= 0, time_to_run))
        .groupBy("server_id")
        .agg(
            F.count("*").alias("stored"),
            F.count_if(delay.isNull()).alias("never_reported"),
            F.count_if(delay > DAY).alias("over_a_day"),
            integer_divide(
                F.sum(delay.cast("decimal(20,0)")), F.nullifzero(F.count(delay))
            ).alias("avg_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def measure_backlog(
    records: DataFrame,
    servers: DataFrame,
    capacity: int = FILE_SET_BYTES,
    schedule: Schedule = WORKDAYS,
) -> DataFrame:
    """Return each server's peak XML backlog for a single scheduled run, in bytes and as a share of ``capacity``.

    At a share of about 1 or more, files roll over before they are read. Malformed records also use space, so
    the XML is not parsed. Ties for the peak are broken by the latest run.
    """
    size = F.zeroifnull(F.octet_length("event_data")).alias("bytes")
    record_sizes = records.filter(in_capture_file()).select(
        "record_id", "server_id", "written_at", size
    )
    peak = F.max(F.struct("bytes", "run_at", "records"))
    return (
        with_run(deduplicate_by_key(record_sizes, "record_id"), servers, schedule)
        .groupBy(*RUN_KEYS)
        .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("records"))
        .groupBy("server_id")
        .agg(
            F.count("*").alias("runs"),
            peak["run_at"].alias("peak_run_at"),
            peak["records"].alias("peak_records"),
            peak["bytes"].alias("peak_bytes"),
            (peak["bytes"] / capacity).alias("capacity_share"),
        )
    )


def find_activity_gaps(
    history: DataFrame,
    servers: DataFrame,
    min_expected: int = 10,
    schedule: Schedule = WORKDAYS,
) -> DataFrame:
    """Find spans of consecutive periods where a server had no timeouts but at least ``min_expected`` were expected.

    Only periods with timeouts on at least one server count. The expected count is based on the server's share of fleet
    timeouts from its first active period to its last. A gap's status is ``resumed``, ``ongoing``, or ``never`` for a
    listed server with no timeouts. Window partitions hold one row per period, so the period count bounds their size.
    """
    counts = materialize(
        assign_report_period(history, schedule).groupBy(*PERIOD_KEYS).count()
    )
    period_totals = sorted(counts.groupBy("period").agg(F.sum("count")).collect())
    periods = [period for period, _ in period_totals]
    fleet_cumsum = list(accumulate((n for _, n in period_totals), initial=0))

    def lookup(values: list[int], index: Column) -> Column:
        return F.get(F.from_json(F.lit(str(values)), "array<bigint>"), index)

    period_indices = create_literal_df(
        history.sparkSession, "place int, period bigint", enumerate(periods)
    )
    window = Window.partitionBy("server_id")
    index = F.col("place")
    end = F.col("end")
    candidate_gaps = counts.join(period_indices, "period").select(
        "server_id",
        (index + 1).alias("start"),
        F.lead(index, 1, len(periods)).over(window.orderBy(index)).alias("end"),
        F.sum("count").over(window).alias("own"),
        (
            lookup(fleet_cumsum, F.max(index).over(window) + 1)
            - lookup(fleet_cumsum, F.min(index).over(window))
        ).alias("fleet"),
    )
    expected_numerator = exact_product(
        "own", lookup(fleet_cumsum, end) - lookup(fleet_cumsum, F.col("start"))
    )
    significant_gaps = candidate_gaps.filter(
        expected_numerator >= min_expected * F.col("fleet")
    ).withColumns(
        {
            "expected": expected_numerator.cast("double") / F.col("fleet"),
            "status": F.when(end == len(periods), "ongoing").otherwise("resumed"),
        }
    )
    never_active = servers.select("server_id").join(counts, "server_id", "left_anti")
    never_active = never_active.withColumns(
        {"start": F.lit(0), "end": F.lit(len(periods)), "status": F.lit("never")}
    )
    gaps = union_by_name(significant_gaps, never_active).filter(F.col("start") < end)
    return gaps.select(
        "server_id",
        schedule.end(lookup(periods, F.col("start"))).alias("first_period_end"),
        schedule.end(lookup(periods, end - 1)).alias("last_period_end"),
        (end - F.col("start")).cast("bigint").alias("periods"),
        "expected",
        "status",
    )


def silent_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers with unexpected gaps in their timeout history, which may indicate a failed capture."""
    inputs = Inputs(spark, data_dir)
    return find_activity_gaps(inputs.history, inputs.servers)


def report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each server's delay from timeout to scheduled report, and count timeouts that are never reported."""
    inputs = Inputs(spark, data_dir)
    return measure_reporting_delays(inputs.records, inputs.rules, inputs.servers)


def rollover_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how close each server's event files come to rolling over between scheduled runs."""
    inputs = Inputs(spark, data_dir)
    return measure_backlog(inputs.records, inputs.servers)
