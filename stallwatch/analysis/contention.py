"""Contention analysis for timeouts: blocking requests, aborted transaction work and client retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import trimmed
from stallwatch.functions.clock import from_micros
from stallwatch.functions.events import is_timeout, is_wait_dominated
from stallwatch.operators.feed import distinct_requests, with_span
from stallwatch.operators.graphs import find_terminal_nodes
from stallwatch.operators.intervals import (
    count_enclosing,
    find_earliest_enclosing,
    filter_enclosing_candidates,
)
from stallwatch.operators.joins import null_safe_join, salted_join
from stallwatch.operators.retries import attempts, with_retry
from stallwatch.schemas import SUCCESS, TIMEOUT
from stallwatch.scratch import materialize
from stallwatch.sources.inputs import Inputs


def find_blockers(completions: DataFrame) -> DataFrame:
    """Find write requests from other sessions in the same database that span each wait-dominated timeout.

    Returns the number of suspected blockers and the one that started first. Requests can have any duration.
    """
    database_keys = ["server_id", "database_name"]
    role_flags = {
        "waited": is_timeout() & is_wait_dominated(),
        "wrote": F.col("writes") > 0,
    }
    spans = with_span(
        completions.filter(
            F.col("event_time_utc").isNotNull() & (F.col("duration") > 0)
        )
    )
    candidates = spans.withColumns(role_flags).filter(F.col("waited") | F.col("wrote"))
    columns = [
        "server_id",
        trimmed("database_name"),
        "session_id",
        "start",
        "end",
        "writes",
        *role_flags,
    ]
    requests = materialize(distinct_requests(candidates, *columns))

    valid_requests = requests.dropna(subset=["database_name", "session_id"])
    waiters = valid_requests.filter("waited").drop(*role_flags)
    writers = materialize(
        filter_enclosing_candidates(
            valid_requests.filter("wrote").drop(*role_flags), waiters, database_keys
        )
    )

    # Count all enclosing writers (null scope), then subtract those from the waiting request's own session.
    scope = F.explode(F.array(F.lit(None), "session_id"))
    scoped_dfs = [df.withColumn("scope", scope) for df in (waiters, writers)]
    enclosing_counts = count_enclosing(*scoped_dfs, [*database_keys, "scope"])
    signed_count = F.when(F.col("scope").isNull(), F.col("enclosing")).otherwise(
        -F.col("enclosing")
    )
    suspect_counts = enclosing_counts.groupBy("event_id").agg(
        F.sum(signed_count).alias("suspects")
    )
    return (
        requests.filter("waited")
        .join(suspect_counts, "event_id", "left")
        .join(
            find_earliest_enclosing(waiters, writers, database_keys, "session_id"),
            "event_id",
            "left",
        )
        .select(
            "event_id",
            "server_id",
            F.zeroifnull("suspects").alias("suspects"),
            F.col("earliest.event_id").alias("suspect_event_id"),
            F.col("earliest.writes").alias("suspect_writes"),
        )
    )


def work_before_timeout(completions: DataFrame) -> DataFrame:
    """Summarize each timed-out transaction's requests and the work done up to and including its first timeout."""
    transaction_keys = ["server_id", "session_id", "transaction_id"]
    transactional = completions.filter(F.col("transaction_id") != 0).dropna(
        subset=["event_time_utc", "session_id"]
    )
    spans = with_span(transactional.fillna(0, ["duration", "writes", "cpu_time"]))
    sort_key = F.struct("end", "event_id")
    first_timeouts = (
        distinct_requests(spans.filter(is_timeout()), *transaction_keys, "end")
        .groupBy(*transaction_keys)
        .agg(F.min(sort_key).alias("timeout"))
    )
    requests = distinct_requests(
        spans, *transaction_keys, "start", "end", "writes", "cpu_time"
    )
    timeout = F.col("timeout")
    up_to_timeout = {
        name: F.when(sort_key <= timeout, F.col(name))
        for name in ("writes", "cpu_time", "start")
    }
    return (
        null_safe_join(requests, first_timeouts, transaction_keys)
        .groupBy(*transaction_keys)
        .agg(
            F.min(timeout["event_id"]).alias("timeout_event_id"),
            from_micros(F.min(timeout["end"])).alias("timeout_utc"),
            F.count_if(sort_key < timeout).alias("requests_before"),
            F.count_if(sort_key > timeout).alias("requests_after"),
            F.sum(up_to_timeout["writes"]).alias("sum_writes"),
            F.sum(up_to_timeout["cpu_time"]).alias("sum_cpu"),
            (F.min(timeout["end"]) - F.min(up_to_timeout["start"])).alias("open_time"),
        )
    )


def trace_retry_chains(completions: DataFrame) -> DataFrame:
    """Follow each timeout through any number of retries to the client's final attempt."""
    requests = materialize(attempts(completions))
    timeouts = requests.filter(is_timeout())
    edges = (
        with_retry(timeouts, requests)
        .select("event_id", "retry.event_id")
        .toDF("node", "next")
    )
    chains = find_terminal_nodes(edges.dropna()).withColumnRenamed("node", "event_id")
    results = requests.select("event_id", "end", "result_code").toDF(
        "final_event_id", "final_end", "final_code"
    )
    code = F.col("final_code")
    outcome = (
        F.when(code == SUCCESS, "recovered")
        .when(code == TIMEOUT, "abandoned")
        .otherwise("failed")
    )
    resolved = timeouts.join(chains, "event_id", "left").withColumn(
        "final_event_id", F.coalesce("last", "event_id")
    )
    # Salt the join to handle skew: all timeouts in a long chain share the same final attempt.
    return salted_join(
        resolved, results, ["final_event_id"], "event_id", "inner"
    ).select(
        "event_id",
        "final_event_id",
        F.zeroifnull("steps").alias("retries"),
        (F.col("final_end") - F.col("start")).alias("elapsed"),
        outcome.alias("outcome"),
    )


def blocking_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each wait-dominated timeout's suspected blocker: a write request that spans it in the same database."""
    return find_blockers(Inputs(spark, data_dir).completions)


def aborted_transaction_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much work each transaction had done when it first timed out."""
    return work_before_timeout(Inputs(spark, data_dir).completions)


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final outcome, retry count and elapsed time of each timed-out call."""
    return trace_retry_chains(Inputs(spark, data_dir).completions)
