"""Render reports as HTML. Each report is a single row, so rendering requires no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.clock import format_time, hour_label
from stallwatch.functions.display import (
    display_value,
    format_count,
    format_grouped,
    to_milliseconds,
    to_seconds,
)
from stallwatch.functions.markup import element, escape
from stallwatch.operators.reports import HOURS, TOP_SIZE
from stallwatch.operators.tallies import GROUP_KEYS

# The columns of the main table: name, heading and alignment.
TOP_LAYOUT = (
    ("pos", "Pos", "right"),
    ("object_name", "Object name", "left"),
    ("query_type", "Query type", "center"),
    ("result", "Result", "center"),
    ("cpu_ms", "SUM CPU", "right"),
    ("avg_duration_s", "AVG Duration (s)", "right"),
    ("sum_physical_reads", "SUM Physical reads", "right"),
    ("sum_logical_reads", "SUM Logical reads", "right"),
    ("sum_writes", "SUM Writes", "right"),
    ("avg_row_count", "AVG Row count", "right"),
    ("timeout_count", "Errors count", "right"),
)
TIMELINE_HEADINGS = ("Hour", *(f"Pos {rank}" for rank in range(1, TOP_SIZE + 1)))
SERVER_HEADINGS = ("Server", "Timeouts", "Notification level")

# Message templates. Recipients and their mail filters depend on this exact wording.
TOP_CAPTION = f"TOP {TOP_SIZE} TIMEOUTS. DATE FROM %s TO %s"
TIMELINE_CAPTION = "24H TIMELINE TIMEOUTS"
TOTAL_LINE = "All the timeouts collected: %s"
THRESHOLD_LINE = "Timeout notification level: %s"
SUBJECT = "[%s] TIMEOUTS. REPORT OF %s"
DIGEST_TITLE = "TIMEOUTS. DIGEST OF %s"
SERVERS_CAPTION = "ALERTING SERVERS"
MISSING_LABEL = "n/a"
NAME_WIDTH = 255

_STYLE = (
    "body{font-family:sans-serif}"
    "table{border-collapse:collapse;margin-bottom:1.5em}"
    "caption{font-weight:bold;text-align:left}"
    "th{background:#e4e9f0}"
    "th,td{border:1px solid #9aa5b1;padding:2px 6px;white-space:nowrap}"
    "td[align=left]{white-space:pre-wrap}"
)


def _format_cells(get_field: Callable[[str], Column]) -> dict[str, Column]:
    """Format the main table's cells, showing missing labels as ``n/a`` and missing numbers as ``0``."""
    count_cols = (
        "sum_physical_reads",
        "sum_logical_reads",
        "sum_writes",
        "avg_row_count",
        "timeout_count",
    )
    numeric_cells = {
        "cpu_ms": format_count(to_milliseconds(get_field("sum_cpu"))),
        "avg_duration_s": format_grouped(to_seconds(get_field("avg_duration")), 2),
        **{name: format_count(get_field(name)) for name in count_cols},
    }
    return {
        "object_name": display_value(
            get_field("object_name"), MISSING_LABEL, NAME_WIDTH
        ),
        "query_type": display_value(get_field("query_type"), MISSING_LABEL),
        "result": display_value(get_field("result"), MISSING_LABEL),
        **{name: display_value(text, "0") for name, text in numeric_cells.items()},
    }


def format_top_cells(top_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format main table rows as display strings, without HTML escaping."""
    return top_rows.select(
        *by, "pos", *(text.alias(name) for name, text in _format_cells(F.col).items())
    )


def _table(caption: Column, headings: Sequence[str], rows: Column) -> Column:
    head = "".join(f"<th>{heading}</th>" for heading in headings)
    body = element("tbody", F.array_join(rows, ""))
    return element(
        "table",
        element("caption", caption),
        F.lit(f"<thead><tr>{head}</tr></thead>"),
        body,
    )


def top_caption() -> Column:
    """Build the main table's caption from the report's ``window_start`` and ``window_end`` in local time."""
    return F.format_string(
        TOP_CAPTION, format_time("window_start"), format_time("window_end")
    )


@cache
def top_table() -> Column:
    """Render a report's ``top`` array as an HTML table."""

    def render_row(group: Column) -> Column:
        cells = {"pos": group["pos"].cast("string"), **_format_cells(group.getField)}
        cells.update({key: escape(cells[key]) for key in GROUP_KEYS})
        return element(
            "tr",
            *(
                element("td", cells[name], align=alignment)
                for name, _, alignment in TOP_LAYOUT
            ),
        )

    return _table(
        top_caption(),
        [heading for _, heading, _ in TOP_LAYOUT],
        F.transform("top", render_row),
    )


@cache
def timeline_table() -> Column:
    """Render a report's ``timeline`` as an HTML table with 24 hourly rows and ten rank columns."""

    def render_cell(text: Column) -> Column:
        return element("td", text, align="right")

    def render_row(hour: Column) -> Column:
        cells = F.transform(
            "timeline",
            lambda counts: render_cell(
                display_value(format_grouped(F.get(counts, hour)), "")
            ),
        )
        padding = F.repeat(render_cell(F.lit("")), TOP_SIZE - F.size("timeline"))
        return element(
            "tr",
            element("td", hour_label(hour), align="center"),
            F.array_join(cells, ""),
            padding,
        )

    hours = F.sequence(F.lit(HOURS[0]), F.lit(HOURS[-1]))
    return _table(
        F.lit(TIMELINE_CAPTION), TIMELINE_HEADINGS, F.transform(hours, render_row)
    )


def _render_html_document(title: Column, *sections: Column) -> Column:
    head = [
        F.lit('<meta charset="utf-8"/>'),
        element("title", escape(title)),
        element("style", F.lit(_STYLE)),
    ]
    return F.concat(
        F.lit("<!DOCTYPE html>"),
        element("html", element("head", *head), element("body", *sections)),
    )


def compose_message(
    alerts: DataFrame, *sections: Column, subject: str = SUBJECT
) -> DataFrame:
    """Add the outbox columns, including an HTML ``body`` with the ``sections``, the total and the threshold.

    ``alerts`` must contain ``server_name``, ``run_at``, ``mail_profile``, ``total`` and ``threshold``.
    """
    title = F.format_string(
        subject, "server_name", format_time("run_at", date_only=True)
    )
    summary_lines = [
        F.format_string(TOTAL_LINE, "total"),
        F.format_string(THRESHOLD_LINE, "threshold"),
    ]
    body = _render_html_document(
        title, *sections, *(element("p", line) for line in summary_lines)
    )
    columns = {
        "profile": F.col("mail_profile"),
        "subject": title,
        "body": body,
        "body_format": F.lit("HTML"),
    }
    return alerts.withColumns(columns)


def render_digest_body() -> Column:
    """Render the HTML digest: the combined ``top`` table, then each server's total and threshold from ``alerts``."""

    def render_row(alert: Column) -> Column:
        numeric_cells = (
            element("td", alert[name].cast("string"), align="right")
            for name in ("total", "threshold")
        )
        return element(
            "tr",
            element("td", escape(alert["server_name"]), align="left"),
            *numeric_cells,
        )

    server_table = _table(
        F.lit(SERVERS_CAPTION), SERVER_HEADINGS, F.transform("alerts", render_row)
    )
    return _render_html_document(
        F.format_string(DIGEST_TITLE, format_time("window_end", date_only=True)),
        top_table(),
        server_table,
    )


def build_report_messages(reports: DataFrame) -> DataFrame:
    """Build a message with the main and timeline tables for each ``should_send`` report. Others are not rendered."""
    return compose_message(reports.filter("should_send"), top_table(), timeline_table())
