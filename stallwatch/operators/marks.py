"""High watermarks that track the latest stored event for each server.

Watermarks are in UTC, so daylight saving transitions neither repeat nor skip an hour. They are tracked per
server, so one server's progress cannot cause a lagging server's events to be dropped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName
from stallwatch.functions.clock import timestamp_ntz_literal
from stallwatch.operators.joins import null_safe_join

# Default watermark for a server with no history.
INITIAL_WATERMARK = datetime(2001, 1, 1)

WATERMARK_SCHEMA = (
    "server_id bigint, mark timestamp_ntz, last_id bigint, stored_rows bigint"
)


def coalesce_watermark(watermark: ColumnOrName) -> Column:
    """Return ``watermark``, or ``INITIAL_WATERMARK`` if it is null."""
    return F.coalesce(watermark, timestamp_ntz_literal(INITIAL_WATERMARK))


def compute_watermarks(history: DataFrame) -> DataFrame:
    """Compute the latest stored event time, maximum ID and row count for each server."""
    return history.groupBy("server_id").agg(
        F.max("event_time_utc").alias("mark"),
        F.max("id").alias("last_id"),
        F.count("*").alias("stored_rows"),
    )


def merge_watermarks(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the watermarks of two history segments into one row per server."""
    return (
        earlier.unionByName(later)
        .groupBy("server_id")
        .agg(
            F.max("mark").alias("mark"),
            F.max("last_id").alias("last_id"),
            F.sum("stored_rows").alias("stored_rows"),
        )
    )


def with_watermark(events: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add a ``mark`` column with the watermark of each event's server."""
    joined = null_safe_join(
        events, watermarks.select("server_id", "mark"), ["server_id"], "left"
    )
    return joined.withColumn("mark", coalesce_watermark("mark"))


def is_after_watermark() -> Column:
    """Return a predicate matching events strictly later than their ``mark``. Null event times never match."""
    return F.col("event_time_utc") > F.col("mark")


def filter_after_watermark(events: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep events strictly after their server's watermark, which is added as ``mark``."""
    return with_watermark(events, watermarks).filter(is_after_watermark())
