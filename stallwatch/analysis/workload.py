"""Timeout rates, plan regressions and duration percentiles across all requests in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import integer_divide, trimmed
from stallwatch.functions.events import is_timeout
from stallwatch.operators.feed import distinct_requests
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.running import max_before, running, sum_before
from stallwatch.schemas import ERROR, SUCCESS
from stallwatch.scratch import materialize
from stallwatch.sources.inputs import Inputs

# Thresholds for classifying a plan change as a regression.
MIN_PLAN_REQUESTS = 10
MIN_PLAN_TIMEOUTS = 3
REGRESSION_FACTOR = 2

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def timeout_rates(completions: DataFrame) -> DataFrame:
    """Compute outcome counts, timeout rate and exact p95 of successful durations per database and known query hash."""
    query_keys = ["database_name", "query_hash"]
    known_queries = completions.filter(F.col("query_hash") != 0)
    ok_duration = F.when(F.col("result_code") == SUCCESS, F.col("duration")).alias(
        "ok_duration"
    )
    requests = materialize(
        distinct_requests(
            known_queries,
            trimmed("database_name"),
            "query_hash",
            "result_code",
            ok_duration,
        )
    )
    totals = requests.groupBy(*query_keys).agg(
        F.count("*").alias("requests"),
        F.count_if(is_timeout()).alias("timeouts"),
        F.count_if(F.col("result_code") == ERROR).alias("errors"),
        F.max("ok_duration").alias("max_ok_duration"),
        # Zero-based index of the nearest-rank p95 among successful requests: ceil(0.95 * n) - 1.
        (integer_divide(F.count("ok_duration") * 95 + 99, 100) - 1).alias("faster"),
    )
    successes = requests.dropna(subset="ok_duration").drop("result_code")
    ranked = running(
        successes, query_keys, ["ok_duration", "event_id"], faster=sum_before(F.lit(1))
    )
    return null_safe_join(totals, ranked, [*query_keys, "faster"], "left").select(
        *query_keys,
        "requests",
        "timeouts",
        "errors",
        (F.col("timeouts") / F.col("requests")).alias("timeout_rate"),
        F.col("ok_duration").alias("p95_ok_duration"),
        "max_ok_duration",
    )


def plan_changes(completions: DataFrame) -> DataFrame:
    """Compare each query plan with its predecessor by first-seen time and flag whether the timeout rate ``regressed``."""
    valid_completions = completions.filter(F.col("query_hash") != 0).dropna(
        subset=["event_time_utc", "plan_handle"]
    )
    return compare_plans(
        distinct_requests(
            valid_completions,
            "query_hash",
            "plan_handle",
            "event_time_utc",
            "result_code",
        )
    )


def compare_plans(requests: DataFrame) -> DataFrame:
    """Compute :func:`plan_changes` for timestamped requests that are already deduplicated."""
    plans = (
        requests.filter((F.col("query_hash") != 0) & F.col("plan_handle").isNotNull())
        .groupBy("query_hash", "plan_handle")
        .agg(
            F.min("event_time_utc").alias("first_seen_utc"),
            F.count("*").alias("requests"),
            F.count_if(is_timeout()).alias("timeouts"),
        )
    )
    # A query with literals can have one plan per execution, so a skewed query hash may be too large for one task.
    order_cols = ["first_seen_utc", "plan_handle"]
    changes = running(
        plans,
        ["query_hash"],
        order_cols,
        previous=max_before(F.struct(*order_cols, "requests", "timeouts")),
    )
    previous = F.col("previous")
    timeout_count = F.col("timeouts").cast("decimal(19,0)")
    request_count = F.col("requests").cast("decimal(19,0)")
    is_regression = (
        (F.least(request_count, previous["requests"]) >= MIN_PLAN_REQUESTS)
        & (timeout_count >= MIN_PLAN_TIMEOUTS)
        & (
            timeout_count * previous["requests"]
            >= request_count * (REGRESSION_FACTOR * previous["timeouts"])
        )
    )
    return changes.filter(previous.isNotNull()).select(
        "query_hash",
        "plan_handle",
        previous["plan_handle"].alias("previous_plan_handle"),
        "first_seen_utc",
        "requests",
        "timeouts",
        previous["requests"].alias("previous_requests"),
        previous["timeouts"].alias("previous_timeouts"),
        is_regression.alias("regressed"),
    )


def duration_percentiles(completions: DataFrame) -> DataFrame:
    """Estimate percentiles of successful request durations per server and user, using mergeable sketches."""
    successes = completions.filter(
        (F.col("result_code") == SUCCESS) & F.col("duration").isNotNull()
    )
    percentiles = F.percentile_approx(
        "duration", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        distinct_requests(successes, "server_id", trimmed("username"), "duration")
        .groupBy("server_id", "username")
        .agg(
            F.count("*").alias("requests"),
            *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("duration").alias("max_duration"),
        )
    )


def timeout_rate_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each query's timeout rate and the p95 and maximum duration of its successful executions."""
    return timeout_rates(Inputs(spark, data_dir).completions)


def plan_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List plan changes, flagging those after which the query's timeout rate at least doubled."""
    return plan_changes(Inputs(spark, data_dir).completions)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate successful request duration percentiles per server and user, to give client timeouts enough headroom."""
    return duration_percentiles(Inputs(spark, data_dir).completions)
