"""Tests for report generation, HTML rendering and delivery."""

import random
from xml.etree import ElementTree

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.operators import reports
from stallwatch.operators.crowded_windows import aggregate_overlapping_windows
from stallwatch.operators.tallies import REPORT_GRAIN, WINDOW_KEYS, to_event_aggregates
from stallwatch.plain_sql import load_sql
from stallwatch.plans import overview, requested, scheduled
from stallwatch.scratch import materialize
from stallwatch.sources.inputs import Inputs
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    column,
    make_df,
    run_sql,
    server,
    values,
    write_tables,
)

# Synthetic object name containing markup, used to test HTML escaping.
MARKUP = "</td><b>&Ž\r\n"

# Event time, object name, query type, CPU time, duration and row count. The first and last rows are outside the window.
EVENTS = [
    (at(hours=6), "a", "rpc", 1000, 30_000_000, 1),
    (at(hours=9), "a", "rpc", 1500, 30_000_000, 1),
    (at(hours=33), "a ", "rpc", 1499, 30_250_001, 2),
    (at(hours=10), "a", "batch", None, 31_000_000, None),
    (at(hours=10.5), "a", "batch", None, None, None),
    (at(hours=23.9), MARKUP, "rpc", 0, 30_000_000, 0),
    (at(hours=24), MARKUP, "rpc", 0, 30_000_000, 0),
    (at(hours=40), MARKUP, "rpc", 999, 30_000_000, 0),
    (at(hours=36), None, "rpc", 1_234_567_000, 60_000_000, 5),
    (at(hours=40, microseconds=1), MARKUP, "rpc", 1, 1, 1),
]
TOP_CELLS = [
    ["1", MARKUP, "rpc", "Abort", "", "30.00", "0", "0", "0", "", "3"],
    ["2", "a", "batch", "Abort", "0", "31.00", "0", "0", "0", "0", "2"],
    ["3", "a", "rpc", "Abort", "2", "30.13", "0", "0", "0", "1", "2"],
    ["4", "n/a", "rpc", "Abort", "1 234 567", "60.00", "0", "0", "0", "5", ""],
]
CAPTION = "TOP 10 TIMEOUTS. DATE FROM 2024-04-01 06:00:00 TO 2024-04-02 16:00:00"


@pytest.fixture
def example_dir(spark, tmp_path):
    columns = (
        "event_time",
        "object_name",
        "query_type",
        "cpu_time",
        "duration",
        "row_count",
    )
    history = [
        {"id": i, "server_id": 1, "result": "Abort", **dict(zip(columns, row))}
        for i, row in enumerate(EVENTS)
    ]
    base_request = {
        "server_id": 1,
        "called_at": at(hours=40),
        "start_time": at(hours=6),
        "recipients": "",
    }
    variants = [
        {"threshold": 7},
        {"threshold": 8},
        {"recipients": None},
        {"threshold": -1, "end_time": at(hours=5)},
    ]
    requests = [
        base_request | variant | {"request_id": request_id}
        for request_id, variant in enumerate(variants, 1)
    ]
    servers = [server(1, server_name="DB\\<1>")]
    return write_tables(
        tmp_path / "in",
        timeout_history=history,
        report_requests=requests,
        monitored_servers=servers,
    )


def cells(table):
    return [[cell.text or "" for cell in row] for row in table.iterfind("tbody/tr")]


def get_non_empty_cells(table):
    rows = cells(table)
    assert [row[0] for row in rows] == [f"{hour:02d}" for hour in range(24)] and {
        len(row) for row in rows
    } == {11}
    return {
        (row[0], rank): text
        for row in rows
        for rank, text in enumerate(row)
        if rank and text
    }


def test_request_queues_one_message_with_both_tables(spark, example_dir, tmp_path):
    for _ in range(2):
        requested.report_only(spark, example_dir, f"{tmp_path}/out")
    processor = requested.ReportRequestProcessor(spark, f"{tmp_path}/out")
    decisions = values(
        processor.decisions.read(), "request_id", "total", "should_alert", "should_send"
    )
    assert decisions == [
        (1, 8, True, True),
        (2, 8, False, False),
        (3, 8, True, False),
        (4, 0, False, False),
    ]
    assert processor.timelines.read().count() == 4 * 24

    (message,) = processor.outbox.read().collect()
    assert (message.subject, message.profile) == (
        "[DB\\<1>] TIMEOUTS. REPORT OF 2024-04-02",
        "mail_profile",
    )
    top, timeline, *footer_lines = ElementTree.fromstring(message.body).find("body")
    assert (top.findtext("caption"), cells(top)) == (CAPTION, TOP_CELLS)
    assert get_non_empty_cells(timeline) == {
        ("09", 1): "2",
        ("10", 1): "2",
        ("00", 2): "1",
        ("16", 2): "1",
        ("23", 2): "1",
    }
    assert [line.text for line in footer_lines] == [
        "All the timeouts collected: 8",
        "Timeout notification level: 7",
    ]
    assert requested.requested_report_messages(spark, example_dir).collect() == [
        message
    ]


def test_top_table_has_expected_headings_and_alignment(spark, example_dir):
    rows = sorted(requested.render_top_table(spark, example_dir).collect())
    assert [row[:3] for row in rows] == [
        (request_id, CAPTION, 4) for request_id in (1, 2, 3)
    ]
    table = ElementTree.fromstring(rows[0].html)
    assert cells(table) == TOP_CELLS
    assert ", ".join(heading.text for heading in table.iter("th")) == (
        "Pos, Object name, Query type, Result, SUM CPU, AVG Duration (s), SUM Physical reads, SUM Logical reads, "
        "SUM Writes, AVG Row count, Errors count"
    )
    assert [cell.get("align") for cell in table.find("tbody/tr")] == [
        "right",
        "left",
        *["center"] * 2,
        *["right"] * 7,
    ]


def test_timeline_uses_thousands_separator_and_excludes_null_object_names(
    spark, tmp_path
):
    rows = [(1, "a")] * 1200 + [(1, f"rare{i}") for i in range(12)] + [(2, None)]
    history = [
        {"server_id": server_id, "object_name": name, "event_time": at(hours=5)}
        for server_id, name in rows
    ]
    busy_row, null_name_row = values(
        overview.render_timeline_table(
            spark, write_tables(tmp_path, timeout_history=history)
        )
    )
    assert (busy_row[:3], null_name_row[:3]) == ((1, 10, 1209), (2, 0, 0))
    table = ElementTree.fromstring(busy_row[3])
    assert table.findtext("caption") == "24H TIMELINE TIMEOUTS"
    assert get_non_empty_cells(table) == {("05", 1): "1 200"} | {
        ("05", rank): "1" for rank in range(2, 11)
    }
    assert get_non_empty_cells(ElementTree.fromstring(null_name_row[3])) == {}


def test_persisted_timelines_and_decisions_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    requested.report_only(spark, awkward_dir, str(tmp_path))
    processor = requested.ReportRequestProcessor(spark, str(tmp_path))
    assert_matches_sql(
        processor.timelines.read(), awkward_dir, load_sql("hourly_timeline")
    )
    assert_matches_sql(
        processor.decisions.read(), awkward_dir, load_sql("alert_decisions")
    )
    assert column(processor.outbox.read(), "request_id") == column(
        processor.decisions.read().filter("should_send"), "request_id"
    )


def test_sums_raise_on_overflow_and_averages_are_exact(spark):
    rows = [
        {"object_name": "a", "duration": 2**63 - 1 - offset, "writes": 2**62}
        for offset in (0, 3)
    ]
    stats = reports.compute_object_stats(
        to_event_aggregates(make_df(spark, schemas.HISTORY_SCHEMA, rows))
    )
    assert column(stats, "avg_duration") == [2**63 - 3]
    with pytest.raises(ArithmeticException):
        stats.collect()


def test_builds_single_fleet_report_without_grouping_keys(spark, data_dir):
    timestamped_df = Inputs(spark, data_dir).history.filter(
        F.col("event_time").isNotNull()
    )
    top_df = reports.explode_top_rows(
        reports.assemble_reports(to_event_aggregates(timestamped_df))
    ).select(*reports.TOP_COLUMNS)
    assert_matches_sql(top_df, data_dir, load_sql("top_timeouts"))


@pytest.mark.parametrize("skew", [1, 6])
def test_overlapping_window_aggregation_matches_range_join_with_fewer_rows(spark, skew):
    rng = random.Random(skew)

    def make_event():
        name = rng.choice([f"n{int(rng.random() ** skew * 9000)}"] * 20 + [None])
        fields = {
            "object_name": name,
            "query_type": rng.choice(["rpc", "batch"]),
            "writes": rng.choice([None, 2**50]),
        }
        return {"server_id": 1, "event_time": at(minutes=rng.randrange(9000)), **fields}

    history = make_df(
        spark, schemas.HISTORY_SCHEMA, [make_event() for _ in range(4000)]
    )
    spans = [
        (start, start + int(1.1 ** rng.randrange(100)))
        for start in rng.choices(range(9000), k=300)
    ]
    windows = [
        dict(zip(WINDOW_KEYS, (1, at(minutes=start), at(minutes=end))))
        for start, end in spans
    ]
    windows = make_df(
        spark,
        "server_id bigint, window_start timestamp_ntz, window_end timestamp_ntz",
        windows,
    )
    joined_df = to_event_aggregates(history).join(windows.distinct(), "server_id")
    joined_df = joined_df.filter(
        "event_time > window_start and event_time <= window_end"
    )
    pruned_df = materialize(
        aggregate_overlapping_windows(
            to_event_aggregates(history), windows.distinct(), REPORT_GRAIN
        )
    )
    assert pruned_df.count() < joined_df.count() / 4
    expected = values(reports.assemble_reports(joined_df, WINDOW_KEYS))
    assert values(reports.assemble_reports(pruned_df, WINDOW_KEYS)) == expected


def test_backfill_overwrites_only_covered_periods(spark, example_dir, tmp_path):
    history = Inputs(spark, example_dir).history
    archive = scheduled.ReportArchive(spark, f"{tmp_path}/out")
    archive.backfill(history)
    is_target_period = F.col("period") == "2024-04-02T06"
    other_period_rows = values(archive.top.read().filter(~is_target_period))
    renamed_df = history.withColumn("object_name", F.lit("renamed"))
    archive.backfill(
        scheduled.filter_report_periods(renamed_df, at(hours=17), at(hours=39))
    )
    assert values(archive.top.read().filter(~is_target_period)) == other_period_rows
    assert values(
        archive.top.read().filter(is_target_period), "object_name", "timeout_count"
    ) == [("renamed", 2)]
    timeline = archive.timelines.read().filter(is_target_period)
    assert timeline.count() == 24 and column(timeline.filter("pos1 = 1"), "hour") == [
        "00",
        "23",
    ]


def test_scheduled_alerts_include_report_and_are_queued_once(
    spark, awkward_dir, tmp_path
):
    scheduled.alert_outbox(spark, awkward_dir, str(tmp_path))
    messages = scheduled.alert_outbox(spark, awkward_dir, str(tmp_path)).collect()
    actual = []
    for message in messages:
        top = ElementTree.fromstring(message.body).find("body/table")
        actual += [
            (*message[:2], top.findtext("caption"), int(row[0]), int(row[-1] or 0))
            for row in cells(top)
        ]
    queued_keys = {message[:2] for message in messages}
    expected = [
        (server_id, end, f"TOP 10 TIMEOUTS. DATE FROM {start} TO {end}", pos, count)
        for server_id, end, pos, start, *_, count in run_sql(
            awkward_dir, load_sql("scheduled_report_backfill")
        )[1]
        if (server_id, end) in queued_keys
    ]
    assert expected
    assert_same_rows(actual, expected)
