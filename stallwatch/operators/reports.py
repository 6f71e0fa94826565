"""Timeout report metrics: top groups, hourly timeline, total count and alert decision.

The operators read pre-aggregated events. ``by`` lists the key columns that identify a report, so one job can
compute any number of reports. After ranking, each report is small enough to be a single row with these parts:

``total``
    The total event count.
``top``
    The rows of the main table, as an array of at most ten structs.
``timeline``
    An array of 24 counts by hour of day for each of the top object names (at most ten).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.basics import integer_divide
from stallwatch.functions.clock import hour_label
from stallwatch.operators.joins import null_safe_join, union_by_name
from stallwatch.operators.ranking import top_n
from stallwatch.operators.tallies import GROUP_KEYS, merge_aggregates, wide_sum

TOP_SIZE = 10
HOURS = range(24)
PARTS = ("total", "top", "timeline")

STATISTICS = (
    "sum_cpu",
    "avg_duration",
    "sum_physical_reads",
    "sum_logical_reads",
    "sum_writes",
    "avg_row_count",
    "timeout_count",
)
TOP_COLUMNS = ("pos", *GROUP_KEYS, *STATISTICS)
RANK_COLUMNS = tuple(f"pos{rank}" for rank in range(1, TOP_SIZE + 1))

TOP_SCHEMA = ", ".join(
    f"{name} {'string' if name in GROUP_KEYS else 'bigint'}" for name in TOP_COLUMNS
)
TIMELINE_SCHEMA = ", ".join(
    ["hour string", *(f"{name} bigint" for name in RANK_COLUMNS)]
)


def _named_event_count() -> Column:
    """Count only events with an object name. Groups with a null name keep their cost metrics but have a count of 0."""
    return F.expr("if(object_name is null, 0, events) AS timeout_count")


def _mean(metric: str) -> Column:
    """Compute the mean of ``metric`` using exact arithmetic, truncated toward zero."""
    return integer_divide(wide_sum(metric), F.nullifzero(f"{metric}_values"))


def _statistics() -> list[Column]:
    """Build the ``STATISTICS`` columns from merged aggregates."""
    return [
        F.col("cpu_time").alias("sum_cpu"),
        _mean("duration").alias("avg_duration"),
        F.col("physical_reads").alias("sum_physical_reads"),
        F.col("logical_reads").alias("sum_logical_reads"),
        F.col("writes").alias("sum_writes"),
        _mean("row_count").alias("avg_row_count"),
        _named_event_count(),
    ]


def compute_object_stats(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the timeout count and cost metrics per object name, query type and result."""
    return merge_aggregates(aggregates, [*by, *GROUP_KEYS]).select(
        *by, *GROUP_KEYS, *_statistics()
    )


def count_by_object(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``timeout_count`` per object name, combining calls and batches with the same name."""
    return merge_aggregates(aggregates, [*by, "object_name"]).select(
        *by, "object_name", _named_event_count()
    )


def total_timeouts(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``total`` event count, including events with no object name."""
    return aggregates.groupBy(*by).agg(F.zeroifnull(F.sum("events")).alias("total"))


def rank_by_count(
    groups: DataFrame,
    tiebreakers: Sequence[str],
    by: Sequence[str] = (),
    n: int = TOP_SIZE,
) -> DataFrame:
    """Return the top ``n`` groups by count, ranked in ``pos``. Ties sort by ``tiebreakers``, ascending, nulls first."""
    return top_n(groups, by, [F.desc("timeout_count"), *tiebreakers], n)


def top_timeouts(
    aggregates: DataFrame, by: Sequence[str] = (), n: int = TOP_SIZE
) -> DataFrame:
    """Build the report's main table: the top ``n`` groups of :func:`compute_object_stats` by timeout count."""
    groups = merge_aggregates(aggregates, [*by, *GROUP_KEYS]).select(
        "*", _named_event_count()
    )
    return rank_by_count(groups, GROUP_KEYS, by, n).select(
        *by, "pos", *GROUP_KEYS, *_statistics()
    )


def get_top_objects(
    aggregates: DataFrame, by: Sequence[str] = (), n: int = TOP_SIZE
) -> DataFrame:
    """Return the most frequent object names for the timeline legend. Ranks can differ from the main table's."""
    ranked = rank_by_count(count_by_object(aggregates, by), ["object_name"], by, n)
    return ranked.select(*by, "pos", "object_name", "timeout_count")


def join_top_objects(
    events: DataFrame, top_objects: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Keep events whose object name is in ``top_objects`` and add its ``pos``. Null names never match."""
    named_events = events.filter(F.col("object_name").isNotNull()).withColumn(
        "object_name", F.rtrim("object_name")
    )
    return null_safe_join(
        named_events,
        top_objects.select(*by, "object_name", "pos"),
        [*by, "object_name"],
    )


def hourly_counts(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each top object's ``pos`` and ``hours``, an array of 24 counts that is null for hours with no events.

    Counts for the same hour on different days are summed. They are computed before ranking to avoid a join. The
    group with a null name always ranks last and has null ``hours``.
    """
    count_exprs = (f"sum(if(hour = {hour}, events, null))" for hour in HOURS)
    hours = F.expr(
        f"if(object_name is null, null, array({', '.join(count_exprs)})) AS hours"
    )
    counts = aggregates.groupBy(*by, "object_name").agg(
        F.sum("events").alias("events"), hours
    )
    return rank_by_count(
        counts.select("*", _named_event_count()), ["object_name"], by
    ).select(*by, "pos", "hours")


def assemble_reports(
    aggregates: DataFrame, by: Sequence[str] = (), parts: Sequence[str] = PARTS
) -> DataFrame:
    """Build one row per report with the requested ``parts``. Each part reads only the input columns it needs."""
    part_dfs, agg_exprs = [], []
    if "total" in parts:
        part_dfs.append(total_timeouts(aggregates, by))
        agg_exprs.append(F.max("total").alias("total"))
    if "top" in parts:
        part_dfs.append(
            top_timeouts(aggregates, by).select(
                *by, F.struct(*TOP_COLUMNS).alias("group")
            )
        )
        agg_exprs.append(F.sort_array(F.collect_list("group")).alias("top"))
    if "timeline" in parts:
        part_dfs.append(
            hourly_counts(aggregates, by).select(
                *by, F.struct("pos", "hours").alias("leader")
            )
        )
        agg_exprs.append(
            F.array_compact(F.sort_array(F.collect_list("leader"))["hours"]).alias(
                "timeline"
            )
        )
    return union_by_name(*part_dfs).groupBy(*by).agg(*agg_exprs)


def top_group_columns() -> dict[str, Column]:
    """Return ``top_object`` and ``top_count`` from the first entry of a report's ``top``, or nulls if it is empty."""
    top_group = F.get("top", 0)
    return {
        "top_object": top_group["object_name"],
        "top_count": top_group["timeout_count"],
    }


def explode_top_rows(reports: DataFrame) -> DataFrame:
    """Explode each report's ``top`` array into up to ten rows with the ``TOP_COLUMNS``."""
    return reports.select("*", F.inline("top")).drop("top", "timeline")


def explode_dense_timeline(reports: DataFrame) -> DataFrame:
    """Explode each report's ``timeline`` into 24 rows of ``hour`` and ``RANK_COLUMNS``, even if it has no events.

    Empty cells and the columns of unused ranks are null, not 0.
    """
    hourly_rows = reports.withColumn(
        "hour", F.explode(F.sequence(F.lit(HOURS[0]), F.lit(HOURS[-1])))
    )
    counts_by_rank = {
        name: F.expr(f"get(timeline, {index})[hour]")
        for index, name in enumerate(RANK_COLUMNS)
    }
    return hourly_rows.withColumns({"hour": hour_label("hour"), **counts_by_rank}).drop(
        "top", "timeline"
    )


def with_alert_decision(reports: DataFrame) -> DataFrame:
    """Add ``should_alert`` and ``should_send`` based on ``total``, ``threshold`` and ``recipients``.

    A null total indicates an empty report, which never alerts regardless of the threshold. Sending an alert is
    disabled only when ``recipients`` is null.
    """
    total = F.zeroifnull("total")
    should_alert = (total > 0) & (total > F.col("threshold"))
    should_send = should_alert & F.col("recipients").isNotNull()
    return reports.withColumns(
        {"total": total, "should_alert": should_alert, "should_send": should_send}
    )
