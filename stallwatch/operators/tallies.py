"""Partial aggregates: report grouping keys with additive measures.

:func:`to_event_aggregates` creates one per event. Rolling them up to any grain that includes ``REPORT_GRAIN``
leaves reports unchanged, so jobs pre-aggregate their input as early as possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.schedule import WORKDAYS, Schedule

GROUP_KEYS = ("object_name", "query_type", "result")

# The finest grain that any part of a report needs.
REPORT_GRAIN = (*GROUP_KEYS, "hour")

# Keys that identify scheduled reports and requested reports, respectively.
PERIOD_KEYS = ("server_id", "period")
WINDOW_KEYS = ("server_id", "window_start", "window_end")

# The metrics that reports show as sums.
COSTS = ("cpu_time", "physical_reads", "logical_reads", "writes")

_LOW_BITS = 20


def split_for_summing(name: str) -> dict[str, str]:
    """Return SQL for a metric's high bits, low bits and non-null count, to sum beyond 64 bits much faster than decimals."""
    return {
        f"{name}_high": f"shiftright({name}, {_LOW_BITS})",
        f"{name}_low": f"{name} & {2**_LOW_BITS - 1}",
        f"{name}_values": f"bigint({name} is not null)",
    }


def wide_sum(name: str) -> Column:
    """Reconstruct a metric's exact decimal sum from its summed split measures, or null if it had no values."""
    return F.expr(
        f"if({name}_values > 0, cast({name}_high as decimal(20,0)) * {2**_LOW_BITS} + {name}_low, null)"
    )


# Split the two metrics reported as means, because a mean can fit in 64 bits even when its sum overflows.
_DERIVED_MEASURES = {
    "events": "1L",
    **split_for_summing("duration"),
    **split_for_summing("row_count"),
}
MEASURES = (*COSTS, *_DERIVED_MEASURES)


def to_event_aggregates(events: DataFrame) -> DataFrame:
    """Convert each event to a partial aggregate with right-trimmed keys, the local ``hour`` of day and the measures."""
    return events.withColumns(
        {
            **{key: F.rtrim(key) for key in GROUP_KEYS},
            "hour": F.hour("event_time"),
            **{
                name: F.expr(expression)
                for name, expression in _DERIVED_MEASURES.items()
            },
        }
    )


def merge_aggregates(
    aggregates: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys``, summing the measures and computing any ``extra_aggs``."""
    return aggregates.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in MEASURES), *extra_aggs
    )


def assign_report_period(events: DataFrame, schedule: Schedule = WORKDAYS) -> DataFrame:
    """Add the scheduled ``period`` for each event's local time. Events with a null time are dropped."""
    return events.filter(F.col("event_time").isNotNull()).withColumn(
        "period", schedule.period("event_time")
    )


def to_period_aggregates(
    history: DataFrame, schedule: Schedule = WORKDAYS
) -> DataFrame:
    """Convert history to per-event partial aggregates with their scheduled ``period``."""
    return to_event_aggregates(assign_report_period(history, schedule))
