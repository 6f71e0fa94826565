"""Alert throttling: a timeout triggers an alert unless its server is still in cooldown from the previous one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.clock import MINUTE
from stallwatch.operators.graphs import find_reachable_nodes
from stallwatch.operators.running import (
    min_before,
    running,
    get_max_slice_rows,
    sum_before,
)
from stallwatch.operators.sessions import sessionize
from stallwatch.scratch import materialize, materialize_and_count

COOLDOWN = 30 * MINUTE


def apply_cooldown(timeouts: DataFrame, cooldown: int = COOLDOWN) -> DataFrame:
    """Throttle ``(server_id, at, event_id)`` timeouts into ``(server_id, at, event_id, muted)`` alerts.

    An alert mutes its server's timeouts for ``cooldown`` microseconds; muted timeouts do not extend the cooldown.
    Each alert depends on the previous one, but a gap of a full cooldown resets the state, so the sessions between
    such gaps are independent. Short sessions are folded within a single row; long ones use graph reachability.
    """
    event_counts = timeouts.groupBy("server_id", "at").agg(
        F.min("event_id").alias("event_id"), F.count("*").alias("events")
    )
    sessions = sessionize(
        event_counts, ["server_id"], "at", cooldown - 1, instants=(F.sum, F.lit(1))
    )
    is_long = F.col("instants") > get_max_slice_rows(timeouts)
    sessions, long_session_rows = materialize_and_count(sessions, is_long)
    alerts = _apply_cooldown_by_fold(sessions.filter(~is_long), cooldown)
    return (
        alerts.unionByName(
            _apply_cooldown_by_reachability(sessions.filter(is_long), cooldown)
        )
        if long_session_rows
        else alerts
    )


def _apply_cooldown_by_fold(sessions: DataFrame, cooldown: int) -> DataFrame:
    def update_state(state: Column, instant: Column) -> Column:
        latest = state["latest"]
        earlier = state["earlier"]
        updated_alert = latest.withField("events", latest["events"] + instant["events"])
        return F.when(
            instant["at"] - latest["at"] < cooldown, _state(updated_alert, earlier)
        ).otherwise(_state(instant, F.array_append(earlier, latest)))

    instants = F.col("instants")
    initial = _state(instants[0], F.slice(instants, 1, 0))
    rest = F.slice(instants, 2, F.size(instants))
    alerts = F.aggregate(
        rest,
        initial,
        update_state,
        lambda state: F.array_append(state["earlier"], state["latest"]),
    )
    return (
        sessions.groupBy("server_id", "session_start")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "event_id", "events"))).alias(
                "instants"
            )
        )
        .withColumn(
            "instants",
            instants.cast(
                "array<struct<at: bigint, event_id: bigint, events: bigint>>"
            ),
        )
        .select("server_id", F.inline(alerts))
        .select("server_id", "at", "event_id", (F.col("events") - 1).alias("muted"))
    )


def _state(latest: Column, earlier: Column) -> Column:
    return F.struct(latest.alias("latest"), earlier.alias("earlier"))


def _apply_cooldown_by_reachability(sessions: DataFrame, cooldown: int) -> DataFrame:
    """Link each timestamp to the first one outside its cooldown, and keep those reachable from the session start."""
    session_keys = ["server_id", "session_start"]
    is_expiry = F.col("is_expiry")
    endpoints = sessions.withColumn(
        "is_expiry", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    endpoint_time = F.col("at") + F.when(is_expiry, cooldown).otherwise(0)
    scanned = running(
        endpoints,
        session_keys,
        [-endpoint_time, is_expiry],
        successor=min_before(F.when(~is_expiry, F.struct("at", "event_id"))),
        later=sum_before(F.when(~is_expiry, F.col("events"))),
    )
    # Muted count: the other events at this timestamp plus all later events, minus those at or after cooldown expiry.
    muted_count = F.sum(
        F.when(is_expiry, -F.col("later")).otherwise(
            F.col("later") + F.col("events") - 1
        )
    )
    edges = materialize(
        scanned.groupBy(*session_keys, "at", F.col("event_id").alias("node")).agg(
            F.max(F.when(is_expiry, F.col("successor.event_id"))).alias("next"),
            muted_count.alias("muted"),
        )
    )
    alert_nodes = find_reachable_nodes(
        edges.withColumn("reached", F.col("at") == F.col("session_start"))
    )
    return edges.join(alert_nodes, "node").select(
        "server_id", "at", F.col("node").alias("event_id"), "muted"
    )
