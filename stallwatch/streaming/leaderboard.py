"""Maintain a live hourly top ten of timed-out objects across all servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import floor_to
from stallwatch.functions.clock import HOUR, from_micros, to_micros
from stallwatch.functions.events import derive_object_name
from stallwatch.operators.feed import distinct_requests
from stallwatch.operators.reports import rank_by_count
from stallwatch.operators.shred import filter_timeouts
from stallwatch.scratch import new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.streaming.days import DayPartitionedTable, to_epoch_day
from stallwatch.streaming.jobs import StreamJob

LEADERBOARD_SCHEMA = "hour_start_utc timestamp_ntz, pos bigint, object_name string, timeout_count bigint, sum_duration bigint"


class Leaderboard(StreamJob):
    """Maintains the hourly top ten. Counts only increase, so only previous leaders and updated objects need reranking."""

    name = "leaderboard"
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        day = to_epoch_day(to_micros("hour_start_utc"))
        self.leaders = DayPartitionedTable(
            spark,
            f"{self.path}/leaders",
            LEADERBOARD_SCHEMA,
            ["hour_start_utc", "pos"],
            day,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        group_keys = {
            "hour_start_utc": from_micros(floor_to(to_micros("event_time_utc"), HOUR)),
            "object_name": F.rtrim(derive_object_name("object_name", "sql_text")),
        }
        timeouts = (
            filter_timeouts(stream_df)
            .withColumns(group_keys)
            .dropna(subset=list(group_keys))
        )
        return (
            distinct_requests(timeouts, *group_keys, "duration")
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("timeout_count"),
                F.sum("duration").alias("sum_duration"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        unchanged_leaders = (
            self.leaders.read_days_of(batch_df)
            .join(
                batch_df.select("hour_start_utc").distinct(),
                "hour_start_utc",
                "left_semi",
            )
            .join(batch_df, ["hour_start_utc", "object_name"], "left_anti")
        )
        candidates = batch_df.unionByName(unchanged_leaders.drop("pos"))
        self.leaders.upsert(
            rank_by_count(candidates, ["object_name"], ["hour_start_utc"])
        )

    def read(self) -> DataFrame:
        return self.leaders.read()


def stream_top_objects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Stream the feed, update each hour's top ten (including late rows) and return the leaderboard."""
    job = Leaderboard(spark, output_dir or new_scratch_path(spark, "leaderboard"))
    return job.run(Inputs(spark, data_dir).completion_stream, continuous)
