"""Match each timeout to the client's next attempt at the same call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.basics import digest
from stallwatch.functions.clock import SECOND
from stallwatch.operators.feed import distinct_requests, with_span
from stallwatch.operators.running import min_before, running

# Maximum delay between a timeout and the start of a later attempt for it to count as a retry.
RETRY_WINDOW = 60 * SECOND

ATTEMPT_SCHEMA = "event_id bigint, server_id bigint, call binary, result_code int, start bigint, end bigint"


def attempts(completions: DataFrame) -> DataFrame:
    """Return deduplicated requests with a known start and end from a batch or streaming DataFrame.

    ``call`` is a hash of the server, client host, user and exact SQL text. It is null if the host, user or SQL
    text is missing.
    """
    requests = with_span(
        completions.filter(
            F.col("event_time_utc").isNotNull() & (F.col("duration") >= 0)
        )
    )
    has_key = (
        F.col("client_hostname").isNotNull()
        & F.col("username").isNotNull()
        & F.col("sql_text").isNotNull()
    )
    call_key = F.when(
        has_key, digest("server_id", "client_hostname", "username", "sql_text")
    )
    return distinct_requests(
        requests, "server_id", call_key.alias("call"), "result_code", "start", "end"
    )


def with_retry(timeouts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add a ``retry`` struct with the earliest-starting retry of each timeout, or null if there is none.

    Both inputs come from :func:`attempts`; ties are broken by the smallest ``event_id``. This is an as-of join:
    timeouts and candidates are unioned and sorted by descending time, so a single scan finds the next attempt for
    every timeout, regardless of how often a call repeats.
    """
    has_key = F.col("call").isNotNull()
    starts = candidates.filter(has_key).select(
        "call",
        "event_id",
        F.col("start").alias("at"),
        F.struct("start", "event_id", "result_code", "end").alias("attempt"),
    )
    combined = (
        timeouts.filter(has_key)
        .withColumn("at", F.col("end"))
        .unionByName(starts, allowMissingColumns=True)
    )
    is_candidate = F.col("attempt").isNotNull()
    scanned = running(
        combined,
        ["call"],
        [-F.col("at"), is_candidate, "event_id"],
        successor=min_before("attempt"),
    )
    in_window = F.col("successor.start") - F.col("end") <= RETRY_WINDOW
    paired = scanned.filter(~is_candidate).select(
        *timeouts.columns, F.when(in_window, F.col("successor")).alias("retry")
    )
    return paired.unionByName(timeouts.filter(~has_key), allowMissingColumns=True)
