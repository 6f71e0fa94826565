"""Fleet-wide and per-server reports over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.operators import render, reports
from stallwatch.operators.tallies import to_event_aggregates
from stallwatch.sources.inputs import Inputs

_SERVER_KEYS = ["server_id"]


def _load_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history as event aggregates, excluding null event times because they belong to no report window."""
    return to_event_aggregates(
        Inputs(spark, data_dir).history.filter(F.col("event_time").isNotNull())
    )


def top_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten statements that time out most often across all servers, with their cost metrics."""
    return reports.top_timeouts(_load_aggregates(spark, data_dir))


def object_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and cost metrics per server for all timeout groups, not just the top ten."""
    return reports.compute_object_stats(_load_aggregates(spark, data_dir), _SERVER_KEYS)


def format_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each server's top-ten rows as table cells for display."""
    return render.format_top_cells(
        reports.top_timeouts(_load_aggregates(spark, data_dir), _SERVER_KEYS),
        _SERVER_KEYS,
    )


def render_timeline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each server's 24-hour timeline as an HTML table."""
    non_null_counts = F.array_compact(F.flatten("timeline"))
    return reports.assemble_reports(
        _load_aggregates(spark, data_dir), _SERVER_KEYS, ["timeline"]
    ).select(
        "server_id",
        F.size(non_null_counts).cast("bigint").alias("filled_cells"),
        F.aggregate(
            non_null_counts, F.lit(0).cast("bigint"), lambda total, count: total + count
        ).alias("shown_timeouts"),
        render.timeline_table().alias("html"),
    )
