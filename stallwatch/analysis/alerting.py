"""Alert volume reduction through threshold tuning and fix prioritization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.schedule import WORKDAYS, Schedule
from stallwatch.operators import reports
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.layout import create_literal_df
from stallwatch.operators.servers import with_server_settings
from stallwatch.operators.tallies import (
    PERIOD_KEYS,
    to_period_aggregates,
    merge_aggregates,
)
from stallwatch.scratch import materialize
from stallwatch.sources.inputs import Inputs

CANDIDATE_THRESHOLDS = (0, 1, 2, 5, 10, 25, 50, 100, 1000)

FIX_LIST_SCHEMA = "step bigint, object_name string, alerts_silenced bigint, timeouts_removed bigint, alerts_left bigint"


def sweep_thresholds(
    history: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
    schedule: Schedule = WORKDAYS,
) -> DataFrame:
    """Count the scheduled reports that would have alerted per server and threshold, with their share of timeouts."""
    exceeds_threshold = F.col("total") > F.col("threshold")
    alerted_timeouts = F.sum(F.when(exceeds_threshold, F.col("total")).otherwise(0))
    return (
        reports.total_timeouts(to_period_aggregates(history, schedule), PERIOD_KEYS)
        .withColumn(
            "threshold", F.explode(F.lit(sorted(set(thresholds))).cast("array<bigint>"))
        )
        .groupBy("server_id", "threshold")
        .agg(
            F.count("*").alias("periods"),
            F.count_if(exceeds_threshold).alias("alerts"),
            alerted_timeouts.alias("alerted_timeouts"),
            (alerted_timeouts / F.sum("total")).alias("alerted_share"),
        )
    )


def prioritize_fixes(
    history: DataFrame,
    servers: DataFrame,
    steps: int = 10,
    schedule: Schedule = WORKDAYS,
) -> DataFrame:
    """Greedily select the objects that would eliminate the most scheduled alerts if fixed.

    Ties are broken by most timeouts in alerting periods, then by ascending object name. History is aggregated once
    to counts per period and object. Each step runs one aggregation over those counts and collects only the top row.
    """
    aggregates = merge_aggregates(
        to_period_aggregates(history, schedule), [*PERIOD_KEYS, "object_name"]
    )
    counts = materialize(aggregates.select(*PERIOD_KEYS, "object_name", "events"))
    # A period stops alerting once its ``excess`` timeouts above the threshold are removed.
    alerts = (
        with_server_settings(
            reports.total_timeouts(counts, PERIOD_KEYS), servers, "threshold"
        )
        .select(
            *PERIOD_KEYS,
            (F.col("total") - F.greatest("threshold", F.lit(0))).alias("excess"),
        )
        .filter(F.col("excess") > 0)
    )
    remaining_alerts = alerts.count()
    alerting_counts = materialize(
        null_safe_join(counts.dropna(subset="object_name"), alerts, PERIOD_KEYS)
    )
    fixes, fixed_objects = [], []
    for step in range(1, steps + 1):
        best = (
            _candidates(alerting_counts, fixed_objects)
            .orderBy(F.desc("silenced"), F.desc("removed"), "object_name")
            .first()
        )
        if best is None:
            break
        fixed_objects.append(best.object_name)
        remaining_alerts -= best.silenced
        fixes.append(
            (step, best.object_name, best.silenced, best.removed, remaining_alerts)
        )
    return create_literal_df(history.sparkSession, FIX_LIST_SCHEMA, fixes)


def _candidates(alerting_counts: DataFrame, fixed_objects: list[str]) -> DataFrame:
    """Count the alerts and timeouts that fixing each remaining object would remove from periods that still alert."""
    is_fixed = F.col("object_name").isin(fixed_objects)
    removed_counts = (
        alerting_counts.filter(is_fixed)
        .groupBy(*PERIOD_KEYS)
        .agg(F.sum("events").alias("relief"))
    )
    remaining_excess = F.col("excess") - F.zeroifnull("relief")
    return (
        null_safe_join(
            alerting_counts.filter(~is_fixed), removed_counts, PERIOD_KEYS, "left"
        )
        .filter(remaining_excess > 0)
        .groupBy("object_name")
        .agg(
            F.count_if(F.col("events") >= remaining_excess).alias("silenced"),
            F.sum("events").alias("removed"),
        )
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled reports per server that would have alerted at each candidate threshold."""
    return sweep_thresholds(Inputs(spark, data_dir).history)


def greedy_fix_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten objects that would eliminate the most scheduled alerts if fixed."""
    inputs = Inputs(spark, data_dir)
    return prioritize_fixes(inputs.history, inputs.servers)
