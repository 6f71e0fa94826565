"""Trends in object rankings and timeout volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwatch.functions.basics import trimmed
from stallwatch.functions.clock import DAY, add_micros, hour_label
from stallwatch.functions.schedule import WORKDAYS, Schedule
from stallwatch.operators import reports
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.running import running, sum_before
from stallwatch.operators.tallies import PERIOD_KEYS, to_period_aggregates
from stallwatch.scratch import materialize
from stallwatch.sources.inputs import Inputs


def compute_rank_changes(
    history: DataFrame, schedule: Schedule = WORKDAYS
) -> DataFrame:
    """Compare each scheduled report's top objects with their previous-period rank, even if outside the top ten."""
    counts = reports.count_by_object(
        to_period_aggregates(history.dropna(subset="object_name"), schedule),
        PERIOD_KEYS,
    )
    ranked = running(
        counts,
        PERIOD_KEYS,
        [-F.col("timeout_count"), "object_name"],
        ahead=sum_before(F.lit(1)),
    )
    ranked = ranked.withColumn("pos", F.col("ahead") + 1)
    previous_ranks = ranked.select(
        "server_id",
        (F.col("period") + 1).alias("period"),
        "object_name",
        F.col("pos").alias("previous_pos"),
        F.col("timeout_count").alias("previous_count"),
    )
    pos = F.col("pos")
    previous_pos = F.col("previous_pos")
    movement = (
        F.when(previous_pos.isNull() | (previous_pos > reports.TOP_SIZE), "entered")
        .when(pos < previous_pos, "up")
        .when(pos > previous_pos, "down")
        .otherwise("same")
    )
    joined = ranked.filter(pos <= reports.TOP_SIZE).join(
        previous_ranks, [*PERIOD_KEYS, "object_name"], "left"
    )
    return joined.select(
        "server_id",
        schedule.end("period").alias("period_end"),
        "pos",
        "object_name",
        "timeout_count",
        "previous_pos",
        F.zeroifnull("previous_count").alias("previous_count"),
        movement.alias("movement"),
    )


def top_ten_streaks(
    history: DataFrame, min_periods: int = 3, schedule: Schedule = WORKDAYS
) -> DataFrame:
    """Find maximal runs of consecutive scheduled periods in which an object is in a server's top ten."""
    top_objects = reports.get_top_objects(
        to_period_aggregates(history.dropna(subset="object_name"), schedule),
        PERIOD_KEYS,
    )
    # Gaps and islands: period minus row number is constant within a streak.
    streak_id = F.col("period") - F.row_number().over(
        Window.partitionBy("server_id", "object_name").orderBy("period")
    )
    return (
        top_objects.withColumn("streak", streak_id)
        .groupBy("server_id", "object_name", "streak")
        .agg(
            schedule.end(F.min("period")).alias("first_period_end"),
            schedule.end(F.max("period")).alias("last_period_end"),
            F.count("*").alias("periods"),
            F.sum("timeout_count").alias("timeouts"),
            F.min("pos").alias("best_pos"),
        )
        .filter(F.col("periods") >= min_periods)
        .drop("streak")
    )


def find_newly_seen_objects(
    history: DataFrame, days: int = 14, min_timeouts: int = 3
) -> DataFrame:
    """Find objects that first timed out in the last ``days`` of history, with their first server and server counts."""
    per_server = materialize(
        history.dropna(subset=["object_name", "event_time_utc"])
        .groupBy(trimmed("object_name"), "server_id")
        .agg(
            F.min(F.struct("event_time_utc", "id", "server_id")).alias("first"),
            F.max("event_time_utc").alias("last"),
            F.count("*").alias("rows"),
        )
    )
    cutoff = add_micros(per_server.agg(F.max("last")).scalar(), -days * DAY)
    new_objects = (
        per_server.groupBy("object_name")
        .agg(
            F.min("first")["event_time_utc"].alias("first_seen_utc"),
            F.max("last").alias("last_seen_utc"),
            F.min("first")["server_id"].alias("first_server_id"),
            F.sum("rows").alias("timeouts"),
        )
        .filter(
            (F.col("timeouts") >= min_timeouts) & (F.col("first_seen_utc") > cutoff)
        )
    )
    on_first_day = F.col("first.event_time_utc") <= add_micros("first_seen_utc", DAY)
    return (
        null_safe_join(per_server, new_objects, ["object_name"])
        .groupBy(*new_objects.columns)
        .agg(
            F.count("*").alias("servers"),
            F.count_if(on_first_day).alias("servers_first_day"),
        )
    )


def daily_counts(history: DataFrame) -> DataFrame:
    """Count ``timeouts`` per server and local ``event_date``. Days without timeouts are omitted."""
    return (
        history.filter(F.col("event_time").isNotNull())
        .groupBy("server_id", F.col("event_time").cast("date").alias("event_date"))
        .agg(F.count("*").alias("timeouts"))
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2


def score_daily_anomalies(
    history: DataFrame, days: int = 14, spike_threshold: float = 5
) -> DataFrame:
    """Score each daily count against the median and median absolute deviation of the server's preceding ``days``."""
    day = F.unix_date("event_date")
    server_window = Window.partitionBy("server_id")
    trailing_counts = F.collect_list("timeouts").over(
        server_window.orderBy(day).rangeBetween(-days, -1)
    )
    zero_padded_counts = F.slice(
        F.concat(trailing_counts, F.array_repeat(F.lit(0).cast("bigint"), days)),
        1,
        days,
    )
    return (
        daily_counts(history)
        .withColumns(
            {"before": zero_padded_counts, "age": day - F.min(day).over(server_window)}
        )
        .filter(F.col("age") >= days)
        .withColumn("baseline", _median(F.col("before"), days))
        .withColumn(
            "spread",
            _median(
                F.transform("before", lambda count: F.abs(count - F.col("baseline"))),
                days,
            ),
        )
        .withColumn(
            "score",
            (F.col("timeouts") - F.col("baseline")) / F.greatest("spread", F.lit(1)),
        )
        .withColumn("is_spike", F.col("score") > spike_threshold)
        .drop("before", "age")
    )


def find_recurring_peak_hours(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Find objects with over half of their timeouts on a server in one local hour, across at least ``min_days`` days."""
    object_keys = ["server_id", "object_name"]
    hourly_counts = (
        history.dropna(subset=["object_name", "event_time"])
        .groupBy(
            "server_id", trimmed("object_name"), F.hour("event_time").alias("hour")
        )
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(F.col("event_time").cast("date")).alias("days"),
        )
    )
    peak = F.col("peak")
    return (
        hourly_counts.groupBy(*object_keys)
        .agg(
            F.max(F.struct("events", "days", "hour")).alias("peak"),
            F.sum("events").alias("timeouts"),
        )
        .filter((peak["events"] * 2 > F.col("timeouts")) & (peak["days"] >= min_days))
        .select(
            *object_keys,
            hour_label(peak["hour"]).alias("hour"),
            peak["days"].alias("days"),
            peak["events"].alias("timeouts_in_hour"),
            "timeouts",
        )
    )


def period_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which objects entered, moved up or moved down in each scheduled report's top ten."""
    return compute_rank_changes(Inputs(spark, data_dir).history)


def chronic_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that stay in a server's top ten for three or more consecutive reports."""
    return top_ten_streaks(Inputs(spark, data_dir).history)


def new_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that began timing out in the last two weeks."""
    return find_newly_seen_objects(Inputs(spark, data_dir).history)


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a server's timeout count far exceeds its recent baseline."""
    return score_daily_anomalies(Inputs(spark, data_dir).history)


def fixed_hour_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that repeatedly time out at the same hour, suggesting a scheduled job or contention with one."""
    return find_recurring_peak_hours(Inputs(spark, data_dir).history)
