"""Sessionize each group's events by inactivity gap."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, floor_to
from stallwatch.operators.joins import null_safe_join

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column.
SessionTotal = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def sessionize(
    events: DataFrame,
    partition_by: Sequence[str],
    time_col: str,
    max_gap: int,
    **totals: SessionTotal,
) -> DataFrame:
    """Add each event's ``session_start`` and the ``totals`` of its session.

    ``time_col`` is in microseconds; consecutive events at most ``max_gap`` apart share a session. Events are
    pre-aggregated into time buckets of that width, so a bucket never spans two sessions. Only buckets are sorted,
    and their number per group is bounded by the time range, regardless of the event count.
    """
    events = events.withColumn("_cell", floor_to(time_col, max_gap))
    buckets = events.groupBy(*partition_by, "_cell").agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        *(aggregate(value).alias(name) for name, (aggregate, value) in totals.items()),
    )
    bucket_window = Window.partitionBy(*partition_by).orderBy("_cell")
    is_same_session = F.col("_first") - F.lag("_last").over(bucket_window) <= max_gap
    buckets = buckets.withColumn(
        "session_start",
        F.max(F.when(is_same_session, None).otherwise(F.col("_first"))).over(
            bucket_window
        ),
    )
    session_window = Window.partitionBy(*partition_by, "session_start")
    buckets = buckets.select(
        *partition_by,
        "_cell",
        "session_start",
        *(
            aggregate(name).over(session_window).alias(name)
            for name, (aggregate, _) in totals.items()
        ),
    )
    return null_safe_join(events, buckets, [*partition_by, "_cell"]).drop("_cell")
