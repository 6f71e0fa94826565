"""Estimate how a longer or shorter client timeout would change the request completion rate.

Timed-out requests are right-censored, so percentiles over completed requests alone are too optimistic. The
Kaplan-Meier (1958) estimator keeps a timed-out request in the risk set for its observed duration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwatch.functions.basics import integer_divide, trimmed
from stallwatch.functions.clock import SECOND
from stallwatch.functions.events import is_timeout
from stallwatch.operators.feed import distinct_requests
from stallwatch.sources.inputs import Inputs

CANDIDATE_LIMITS = (5, 15, 30, 60, 120, 300)


def estimate_completion_rates(
    completions: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Estimate the completion rate (``finishing_share``) per database, user and timeout limit in seconds.

    ``finished`` counts requests observed to complete within the limit. ``seen_running`` counts those observed to run
    past it; if there are none, the estimate is only a lower bound. Durations are rounded up to whole seconds, and
    all above the largest limit share one bucket, so a user's survival curve has a few hundred rows at most.
    """
    user_keys = ["database_name", "username"]
    capped_duration = F.least("duration", F.lit(max(limits) * SECOND + 1))
    duration_seconds = integer_divide(capped_duration + (SECOND - 1), SECOND).alias(
        "second"
    )
    valid_completions = completions.filter(
        F.col("result_code").isNotNull() & (F.col("duration") >= 0)
    )
    life_table = (
        distinct_requests(
            valid_completions, *map(trimmed, user_keys), duration_seconds, "result_code"
        )
        .groupBy(*user_keys, "second")
        .agg(F.count("*").alias("ended"), F.count_if(~is_timeout()).alias("finished"))
        .withColumn(
            "running",
            F.sum("ended").over(
                Window.partitionBy(*user_keys).orderBy(F.desc("second"))
            ),
        )
    )
    within_limit = F.col("second") <= F.col("limit_seconds")
    step_survival = F.when(
        within_limit, 1 - F.col("finished") / F.col("running")
    ).otherwise(1)
    return (
        life_table.withColumn(
            "limit_seconds", F.explode(F.lit(sorted(set(limits))).cast("array<bigint>"))
        )
        .groupBy(*user_keys, "limit_seconds")
        .agg(
            F.sum("ended").alias("requests"),
            F.sum(F.when(within_limit, F.col("finished")).otherwise(0)).alias(
                "finished"
            ),
            F.sum(F.when(within_limit, 0).otherwise(F.col("ended"))).alias(
                "seen_running"
            ),
            (1 - F.product(step_survival)).alias("finishing_share"),
        )
    )


def simulate_client_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's request completion rate under every candidate client timeout."""
    return estimate_completion_rates(Inputs(spark, data_dir).completions)
