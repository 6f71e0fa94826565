"""Root cause analysis for timeout storms in the live completions feed."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.analysis.statements import extract_first_arguments
from stallwatch.analysis.storms import (
    DATABASE_KEYS,
    STORM_KEYS,
    MIN_STORM_SIZE,
    assign_storms,
)
from stallwatch.analysis.workload import compare_plans
from stallwatch.functions.basics import floor_to, trimmed
from stallwatch.functions.clock import MINUTE
from stallwatch.functions.events import is_timeout, is_wait_dominated
from stallwatch.operators.feed import distinct_requests, with_span
from stallwatch.operators.intervals import (
    find_earliest_enclosing,
    filter_enclosing_candidates,
)
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.layout import spread
from stallwatch.operators.ranking import top_n
from stallwatch.schemas import RPC_EVENT
from stallwatch.scratch import materialize
from stallwatch.session import run_concurrently
from stallwatch.sources.inputs import Inputs

# Ordered from most to least specific. This order also breaks ties in the ranking.
CAUSES = ("blocking_writer", "plan_change", "heavy_argument", "load")

# Thresholds for a heavy argument value: minimum timeouts, and minimum rate relative to the parameter's other values.
HEAVY_TIMEOUTS = 3
HEAVY_FACTOR = 2


def rank_causes(completions: DataFrame, min_size: int = MIN_STORM_SIZE) -> DataFrame:
    """Rank each storm's likely causes by the ``share`` of its timeouts that they explain.

    ``blocking_writer``
        The request mostly waited, and a write request from another session ran for its entire duration.
    ``plan_change``
        The request used a plan with at least twice the timeout rate of the query's previous plan.
    ``heavy_argument``
        The request passed a value with at least twice the timeout rate of the parameter's other values.
    ``load``
        Fallback when no other cause applies.

    A timeout can have several causes. ``evidence`` identifies each cause's most frequent writer, plan or argument.
    ``load_factor`` is the database's requests per active minute during the storm divided by its overall average.
    """
    requests = materialize(_prepare_requests(completions))
    timeouts = materialize(
        assign_storms(requests.filter(is_timeout()), min_size=min_size)
    )
    detectors = (
        partial(detect, requests, timeouts)
        for detect in (
            _find_blocked_timeouts,
            _find_plan_change_timeouts,
            _find_heavy_argument_timeouts,
        )
    )
    detected_causes = reduce(
        DataFrame.union, run_concurrently(completions.sparkSession, *detectors)
    )
    timeout_causes = materialize(
        timeouts.select("event_id", *STORM_KEYS)
        .join(detected_causes, "event_id", "left")
        .fillna({"cause": "load"})
    )

    cause_keys = [*STORM_KEYS, "cause"]
    cause_counts = timeout_causes.groupBy(*cause_keys).agg(
        F.count("*").alias("explained")
    )
    top_evidence = top_n(
        timeout_causes.groupBy(*cause_keys, "evidence").count(),
        cause_keys,
        [F.desc("count"), "evidence"],
        1,
    )
    causes = null_safe_join(
        cause_counts, top_evidence.select(*cause_keys, "evidence"), cause_keys
    )
    cause_order = F.array_position(F.lit(list(CAUSES)), F.col("cause"))
    ranked = top_n(causes, STORM_KEYS, [F.desc("explained"), cause_order], len(CAUSES))
    share = (F.col("explained") / F.col("timeouts")).alias("share")
    return null_safe_join(
        ranked, _compute_load_factors(requests, timeouts), STORM_KEYS
    ).select(*STORM_KEYS, "pos", "cause", "explained", share, "evidence", "load_factor")


def _prepare_requests(completions: DataFrame) -> DataFrame:
    """Deduplicate timestamped requests in a single scan, keeping the columns the detectors need but not the SQL text."""
    is_procedure_call = (F.col("event_name") == RPC_EVENT) & F.col(
        "object_name"
    ).isNotNull()
    return distinct_requests(
        with_span(spread(completions.dropna(subset="event_time_utc"))),
        *(
            "server_id",
            "session_id",
            "event_time_utc",
            "start",
            "end",
            "result_code",
            "writes",
        ),
        *(
            trimmed("database_name"),
            "query_hash",
            "plan_handle",
            is_wait_dominated().alias("waited"),
        ),
        F.when(is_procedure_call, F.rtrim("object_name")).alias("object_name"),
        F.when(is_procedure_call, extract_first_arguments("sql_text")).alias(
            "arguments"
        ),
    )


def _find_blocked_timeouts(requests: DataFrame, timeouts: DataFrame) -> DataFrame:
    def select_intervals(df: DataFrame, *extra_cols: str) -> DataFrame:
        nonempty_intervals = df.filter(F.col("start") < F.col("end"))
        return nonempty_intervals.select(
            "event_id", *DATABASE_KEYS, "session_id", "start", "end", *extra_cols
        )

    waiting_timeouts = select_intervals(timeouts.filter("waited")).dropna()
    writers = filter_enclosing_candidates(
        select_intervals(requests.filter(F.col("writes") > 0), "writes").dropna(),
        waiting_timeouts,
        DATABASE_KEYS,
    )
    evidence = F.format_string(
        "request %s with %s writes", "earliest.event_id", "earliest.writes"
    )
    blocked = find_earliest_enclosing(
        waiting_timeouts, writers, DATABASE_KEYS, "session_id"
    )
    return blocked.select(
        "event_id", F.lit("blocking_writer").alias("cause"), evidence.alias("evidence")
    )


def _find_plan_change_timeouts(requests: DataFrame, timeouts: DataFrame) -> DataFrame:
    plan_keys = ["query_hash", "plan_handle"]
    regressions = (
        compare_plans(requests)
        .filter("regressed")
        .select(*plan_keys, "previous_plan_handle")
    )
    evidence = F.format_string(
        "query %s moved from plan %s to %s",
        "query_hash",
        "previous_plan_handle",
        "plan_handle",
    )
    return null_safe_join(timeouts, regressions, plan_keys).select(
        "event_id", F.lit("plan_change"), evidence
    )


def _find_heavy_argument_timeouts(
    requests: DataFrame, timeouts: DataFrame
) -> DataFrame:
    """Find timeouts with heavy argument values, reporting the value with the highest timeout rate for each."""
    parameter_keys = ["object_name", "parameter"]
    arguments = requests.select("object_name", "result_code", F.inline("arguments"))
    call_count = F.count("*")
    timeout_count = F.count_if(is_timeout())
    value_counts = arguments.groupBy(*parameter_keys, "value").agg(
        call_count.alias("calls"), timeout_count.alias("failed")
    )
    totals = arguments.groupBy(*parameter_keys).agg(
        call_count.alias("all_calls"), timeout_count.alias("all_failed")
    )
    rate = F.col("failed") / F.col("calls")
    other_rate = F.try_divide(
        F.col("all_failed") - F.col("failed"), F.col("all_calls") - F.col("calls")
    )
    candidates = value_counts.filter(F.col("failed") >= HEAVY_TIMEOUTS)
    heavy_values = null_safe_join(candidates, totals, parameter_keys).filter(
        rate >= HEAVY_FACTOR * other_rate
    )
    evidence = F.format_string("%s with @%s=%s", *parameter_keys, "value").alias("text")
    return (
        null_safe_join(
            timeouts.select("event_id", "object_name", F.inline("arguments")),
            heavy_values,
            [*parameter_keys, "value"],
        )
        .groupBy("event_id")
        .agg(F.lit("heavy_argument"), F.max(F.struct(rate, evidence))["text"])
    )


def _compute_load_factors(requests: DataFrame, timeouts: DataFrame) -> DataFrame:
    minute = floor_to("end", MINUTE).alias("minute")
    requests_per_minute = requests.groupBy(*DATABASE_KEYS, minute).count()
    baseline_load = requests_per_minute.groupBy(*DATABASE_KEYS).agg(
        F.avg("count").alias("usual")
    )
    storm_minutes = null_safe_join(
        timeouts.select(*STORM_KEYS, minute).distinct(),
        requests_per_minute,
        [*DATABASE_KEYS, "minute"],
    )
    storm_load = storm_minutes.groupBy(*STORM_KEYS).agg(F.avg("count").alias("during"))
    return null_safe_join(storm_load, baseline_load, DATABASE_KEYS).select(
        *STORM_KEYS, (F.col("during") / F.col("usual")).alias("load_factor")
    )


def storm_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the likely causes of each timeout storm: a blocking writer, a plan change, a heavy argument or load."""
    return rank_causes(Inputs(spark, data_dir).completions)
