"""Timeout impact analysis: wasted resources and affected clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import integer_divide, trimmed
from stallwatch.functions.clock import SECOND
from stallwatch.functions.events import is_wait_dominated
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.ranking import number_rows
from stallwatch.operators.running import running, sum_before
from stallwatch.scratch import new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.tables import PartitionTable

_WASTED_WORK_METRICS = {
    "sum_duration": "duration",
    "sum_cpu": "cpu_time",
    "sum_logical_reads": "logical_reads",
    "sum_writes": "writes",
}

# 2 ** 14 registers: a sketch of at most 16 KB with a standard error of 0.8%.
_SKETCH_BITS = 14


def roll_up_wasted_work(history: DataFrame) -> DataFrame:
    """Roll up wasted work and wait-dominated timeouts by ``user``, ``database``, ``server`` and ``fleet``."""
    keys = ["server_id", "database_name", "username"]
    user_totals = history.groupBy(
        "server_id", trimmed("database_name"), trimmed("username")
    ).agg(
        F.count("*").alias("timeouts"),
        F.count_if(is_wait_dominated()).alias("waiting_timeouts"),
        *(F.sum(metric).alias(name) for name, metric in _WASTED_WORK_METRICS.items()),
    )
    metrics = ["timeouts", "waiting_timeouts", *_WASTED_WORK_METRICS]
    level = F.get(
        F.lit(["user", "database", "server", "fleet"]), F.bit_count(F.grouping_id())
    )
    rolled_up = user_totals.rollup(*keys).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in metrics)
    )
    return rolled_up.select("level", *keys, *metrics)


def rank_by_lost_time(history: DataFrame) -> DataFrame:
    """Rank objects by lost time and by timeout count, and add the cumulative share of lost time."""
    object_totals = (
        history.dropna(subset="object_name")
        .groupBy(trimmed("object_name"))
        .agg(
            F.count("*").alias("timeouts"),
            F.zeroifnull(F.sum("duration")).alias("lost_time"),
        )
    )
    object_totals = number_rows(
        object_totals, [F.desc("timeouts"), "object_name"], "count_pos"
    )
    lost_time = F.col("lost_time").cast("decimal(20,0)")
    ranked = running(
        object_totals,
        [],
        [-lost_time, "object_name"],
        ahead=sum_before(F.lit(1)),
        lost_ahead=sum_before(lost_time),
    )
    total_lost_time = object_totals.agg(F.sum(lost_time).cast("double")).scalar()
    return ranked.select(
        "object_name",
        "timeouts",
        "lost_time",
        (F.col("ahead") + 1).alias("time_pos"),
        "count_pos",
        F.try_divide(
            (F.col("lost_ahead") + lost_time).cast("double"), total_lost_time
        ).alias("cumulative_share"),
    )


def infer_client_timeouts(history: DataFrame, min_timeouts: int = 5) -> DataFrame:
    """Infer each client's command timeout as its most frequent duration, rounded to the nearest second.

    Requests that ended below that limit were cancelled early rather than timed out.
    """
    client_keys = ["username", "client_hostname"]
    duration = F.col("duration")
    rounded_seconds = integer_divide(duration, SECOND) + (
        duration % SECOND >= SECOND // 2
    ).cast("int")
    counts = (
        history.filter(duration >= 0)
        .groupBy(*map(trimmed, client_keys), rounded_seconds.alias("seconds"))
        .agg(F.count("*").alias("rows"))
    )
    limits = counts.groupBy(*client_keys).agg(
        F.max(F.struct("rows", "seconds"))["seconds"].alias("limit_seconds")
    )
    seconds = F.col("seconds")
    limit = F.col("limit_seconds")
    conditions = {
        "at_limit": seconds == limit,
        "below_limit": seconds < limit,
        "above_limit": seconds > limit,
    }
    return (
        null_safe_join(counts, limits, client_keys)
        .groupBy(*client_keys, "limit_seconds")
        .agg(
            F.sum("rows").alias("timeouts"),
            *(
                F.sum(F.when(cond, F.col("rows")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
        )
        .filter(F.col("timeouts") >= min_timeouts)
    )


def _build_hll_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a string column. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(F.rtrim(col_name))), _SKETCH_BITS
    )


class DistinctCountSketches:
    """HyperLogLog sketches of the hosts and statements that timed out, per database and day, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "database_name string, timeouts bigint, hosts binary, statements binary, event_date date"
        self.days = PartitionTable(spark, path, schema, "event_date")

    def update(self, history: DataFrame) -> None:
        """Build sketches for each date in ``history`` and overwrite those date partitions."""
        self.days.write(
            history.filter(F.col("event_time").isNotNull())
            .groupBy(
                trimmed("database_name"),
                F.col("event_time").cast("date").alias("event_date"),
            )
            .agg(
                F.count("*").alias("timeouts"),
                _build_hll_sketch("client_hostname").alias("hosts"),
                _build_hll_sketch("sql_text").alias("statements"),
            )
        )

    def weekly(self) -> DataFrame:
        """Estimate distinct counts per database and week (Monday to Sunday) using only the stored sketches."""
        return (
            self.days.read()
            .groupBy(
                "database_name",
                F.date_sub("event_date", F.weekday("event_date")).alias("week_start"),
            )
            .agg(
                F.sum("timeouts").alias("timeouts"),
                F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("approx_hosts"),
                F.hll_sketch_estimate(F.hll_union_agg("statements")).alias(
                    "approx_statements"
                ),
            )
        )


def wasted_resources_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the work wasted by timeouts per user, database, server and fleet."""
    return roll_up_wasted_work(Inputs(spark, data_dir).history)


def offender_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all objects by time lost to timeouts, showing costly objects that a top ten by count would miss."""
    return rank_by_lost_time(Inputs(spark, data_dir).history)


def client_timeout_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each client's command timeout and distinguish actual timeouts from early cancellations."""
    return infer_client_timeouts(Inputs(spark, data_dir).history)


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct clients and statements that timed out per database and week."""
    sketches = DistinctCountSketches(
        spark, output_dir or new_scratch_path(spark, "reach")
    )
    sketches.update(Inputs(spark, data_dir).history)
    return sketches.weekly()
