"""Alert on a server's first timeout, then suppress alerts for 30 minutes so that a burst of timeouts alerts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.clock import from_micros, to_micros
from stallwatch.operators.cooldown import COOLDOWN, apply_cooldown
from stallwatch.operators.feed import distinct_requests
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.shred import filter_timeouts
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.streaming.days import DayPartitionedTable, to_epoch_day
from stallwatch.streaming.jobs import StreamJob

TIMEOUTS = "event_id bigint, server_id bigint, at bigint"

_NOTICE_KEYS = ["server_id", "at", "event_id"]


class CooldownNotices(StreamJob):
    """Maintains notices as if all timeouts had arrived in event-time order.

    A late timeout can shift every later notice for its server. Each batch therefore recomputes the affected servers,
    starting from the notice active at each server's earliest timeout in the batch, and upserts the differences.
    A retracted notice is stored as a tombstone with null ``muted``.
    """

    name = "cooldown"

    def __init__(
        self, spark: SparkSession, path: str, cooldown: int = COOLDOWN
    ) -> None:
        super().__init__(spark, path)
        self._cooldown = cooldown
        self.timeouts = DayPartitionedTable(
            spark, f"{self.path}/timeouts", TIMEOUTS, _NOTICE_KEYS, to_epoch_day("at")
        )
        self.notices = DayPartitionedTable(
            spark,
            f"{self.path}/notices",
            f"{TIMEOUTS}, muted bigint",
            _NOTICE_KEYS,
            to_epoch_day("at"),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        timeouts = filter_timeouts(stream_df).dropna(subset="event_time_utc")
        return distinct_requests(
            timeouts, "server_id", to_micros("event_time_utc").alias("at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.timeouts.upsert(batch_df)
        lookback_start, first_day = (
            batch_df.select((F.min("at") - self._cooldown).alias("at"))
            .select("at", to_epoch_day("at"))
            .first()
        )
        days = [day for day in self.timeouts.days() if day >= first_day]
        in_lookback = F.col("at") >= lookback_start
        current_notices = (
            self.notices.read_days(days).filter(in_lookback).dropna(subset="muted")
        )
        restart_times = materialize(self._restarts(batch_df, current_notices))

        def filter_since_restart(df: DataFrame) -> DataFrame:
            return null_safe_join(df, restart_times, ["server_id"]).filter(
                F.col("at") >= F.col("restart")
            )

        previous = filter_since_restart(current_notices).select(
            *_NOTICE_KEYS, F.col("muted").alias("muted_before")
        )
        recomputed = apply_cooldown(
            filter_since_restart(self.timeouts.read_days(days).filter(in_lookback)),
            self._cooldown,
        )
        updates = recomputed.join(previous, _NOTICE_KEYS, "full").filter(
            ~F.col("muted").eqNullSafe(F.col("muted_before"))
        )
        self.notices.upsert(updates)

    def read(self) -> DataFrame:
        current_notices = self.notices.read().dropna(subset="muted")
        return current_notices.select(
            "event_id", "server_id", from_micros("at").alias("notice_utc"), "muted"
        )

    def _restarts(self, batch_df: DataFrame, current_notices: DataFrame) -> DataFrame:
        """Return the time to recompute each server from: the latest at which a notice is due and nothing earlier can change."""
        earliest = batch_df.groupBy("server_id").agg(F.min("at").alias("restart"))
        within_cooldown = (F.col("restart") - F.col("at")).between(
            0, self._cooldown - 1
        )
        active_notices = (
            current_notices.join(earliest, "server_id")
            .filter(within_cooldown)
            .select("server_id", "at")
        )
        return (
            earliest.union(active_notices)
            .groupBy("server_id")
            .agg(F.min("restart").alias("restart"))
        )


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Stream the feed with a 30-minute alert cooldown and return each notice with its count of muted timeouts."""
    job = CooldownNotices(spark, output_dir or new_scratch_path(spark, "cooldown"))
    return job.run(Inputs(spark, data_dir).completion_stream, continuous)
