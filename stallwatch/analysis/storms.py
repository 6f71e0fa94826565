"""Timeout storms (bursts of timeouts), peak concurrency and cross-server incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import trimmed
from stallwatch.functions.clock import SECOND, from_micros, to_micros
from stallwatch.operators.feed import with_span
from stallwatch.operators.graphs import connected_components
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.ranking import top_n
from stallwatch.operators.running import max_before, running, sum_before
from stallwatch.operators.sessions import sessionize
from stallwatch.scratch import materialize
from stallwatch.sources.inputs import Inputs

# Maximum gap between consecutive timeouts in a storm, and minimum number of timeouts per storm.
STORM_GAP = 120 * SECOND
MIN_STORM_SIZE = 5

DATABASE_KEYS = ("server_id", "database_name")
STORM_KEYS = (*DATABASE_KEYS, "started_utc", "ended_utc", "timeouts")


def _prepare_timed_events(history: DataFrame) -> DataFrame:
    """Select timestamped history rows, with ``end`` in epoch microseconds and string grouping keys trimmed."""
    text_cols = map(trimmed, ("database_name", "client_hostname", "object_name"))
    timestamped = history.filter(F.col("event_time_utc").isNotNull())
    return timestamped.select(
        "id", "server_id", to_micros("event_time_utc").alias("end"), *text_cols
    )


def assign_storms(
    timeouts: DataFrame, gap: int = STORM_GAP, min_size: int = MIN_STORM_SIZE
) -> DataFrame:
    """Sessionize timeouts per database and keep those in a storm, adding the storm's start, end and size."""
    sessions = sessionize(
        timeouts,
        DATABASE_KEYS,
        "end",
        gap,
        session_end=(F.max, "end"),
        timeouts=(F.sum, F.lit(1)),
    )
    return sessions.filter(F.col("timeouts") >= min_size).withColumns(
        {
            "started_utc": from_micros("session_start"),
            "ended_utc": from_micros("session_end"),
        }
    )


def find_storms(
    history: DataFrame, gap: int = STORM_GAP, min_size: int = MIN_STORM_SIZE
) -> DataFrame:
    """Return one row per storm, with its distinct client host count and most frequent object name."""
    storm_events = materialize(
        assign_storms(_prepare_timed_events(history), gap, min_size).select(
            *STORM_KEYS, "client_hostname", "object_name"
        )
    )
    host_counts = storm_events.groupBy(*STORM_KEYS).agg(
        F.count_distinct("client_hostname").alias("hosts")
    )
    object_counts = (
        storm_events.dropna(subset="object_name")
        .groupBy(*STORM_KEYS, F.col("object_name").alias("top_object"))
        .count()
    )
    top_objects = top_n(
        object_counts, STORM_KEYS, [F.desc("count"), "top_object"], 1
    ).select(*STORM_KEYS, "top_object")
    return null_safe_join(host_counts, top_objects, STORM_KEYS, "left")


def peak_concurrency(history: DataFrame) -> DataFrame:
    """Compute each server's peak concurrency of timed-out requests, its first occurrence and the total time affected."""
    intervals = with_span(
        history.filter(F.col("event_time_utc").isNotNull() & (F.col("duration") > 0))
    )
    deltas = (
        intervals.select(
            "server_id", F.posexplode(F.array("end", "start")).alias("starts", "at")
        )
        .groupBy("server_id", "at")
        .agg(
            F.sum(F.col("starts") * 2 - 1).alias("change"),
            F.sum("starts").alias("starts"),
        )
    )
    change_time = F.col("at")
    concurrency = running(
        deltas,
        ["server_id"],
        [change_time],
        before=sum_before("change"),
        since=max_before(change_time),
    )
    peak = F.max(
        F.struct(
            (F.col("before") + F.col("change")).alias("level"),
            (-change_time).alias("earliness"),
        )
    )
    return concurrency.groupBy("server_id").agg(
        F.sum("starts").alias("timeouts"),
        peak["level"].alias("peak"),
        from_micros(-peak["earliness"]).alias("peak_at_utc"),
        F.sum(F.when(F.col("before") > 0, change_time - F.col("since"))).alias(
            "affected_time"
        ),
    )


def find_incidents(history: DataFrame, gap: int = STORM_GAP) -> DataFrame:
    """Find incidents: groups of two or more timeouts close in time and linked by a shared database or client host.

    To avoid linking rows pairwise, timeouts are sessionized per database and per host. Each row is an edge between its
    two sessions, and incidents are the connected components of this much smaller graph. A session's id is its minimum row id.
    """
    events = _prepare_timed_events(history).withColumn(
        "client_hostname", F.nullif("client_hostname", F.lit(""))
    )

    def assign_session_ids(output_col: str, *keys: str) -> DataFrame:
        return sessionize(
            events.dropna(subset=keys), keys, "end", gap, **{output_col: (F.min, "id")}
        ).select("id", output_col)

    sessionized = materialize(
        events.join(assign_session_ids("a", *DATABASE_KEYS), "id", "left")
        .join(assign_session_ids("b", "client_hostname"), "id", "left")
        .select(
            "server_id",
            "client_hostname",
            "end",
            F.coalesce("a", "b", "id").alias("a"),
            "b",
        )
    )
    components = connected_components(sessionized.select("a", "b")).withColumnRenamed(
        "node", "a"
    )
    return (
        sessionized.join(components, "a", "left")
        .groupBy(F.coalesce("component", "a").alias("incident_id"))
        .agg(
            from_micros(F.min("end")).alias("started_utc"),
            from_micros(F.max("end")).alias("ended_utc"),
            F.count("*").alias("timeouts"),
            F.count_distinct("server_id").alias("servers"),
            F.count_distinct("client_hostname").alias("hosts"),
        )
        .filter(F.col("timeouts") >= 2)
    )


def timeout_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find storms of five or more timeouts per database, with their time range, host count and top object."""
    return find_storms(Inputs(spark, data_dir).history)


def peak_concurrent_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each server's peak concurrency of timed-out requests and the total time at least one was running."""
    return peak_concurrency(Inputs(spark, data_dir).history)


def cross_server_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group timeouts into incidents across servers, so that each outage is reported once."""
    return find_incidents(Inputs(spark, data_dir).history)
