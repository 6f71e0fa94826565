"""Tests that run each query on a small input and compare it with results computed by hand from its definition."""

from datetime import date

import pytest

from stallwatch import schemas
from stallwatch.catalog import discover_queries
from stallwatch.sources.history import HistoryStore
from tests.helpers import (
    at,
    completion,
    make_event_xml,
    record,
    make_exception_rule,
    server,
    values,
    write_tables,
)

SECOND = 1_000_000
HOUR = 3_600 * SECOND


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, *columns, history=(), **tables):
        rows = [row | {"id": row_id} for row_id, row in enumerate(history, 1)]
        return values(
            discover_queries()[name](
                spark, write_tables(tmp_path, timeout_history=rows, **tables)
            ),
            *columns,
        )

    return run_query


def timeouts(object_names, event_time=at(hours=1), server_id=1, **fields):
    """Build one timeout history row per object name."""
    base_row = {
        "server_id": server_id,
        "event_time": event_time,
        "event_time_utc": event_time,
        **fields,
    }
    return [base_row | {"object_name": name} for name in object_names]


def test_capture_and_report_includes_all_stored_timeouts(spark, tmp_path):
    feed = [
        completion(1, at(hours=1)),
        completion(2, at(days=900)),
        completion(3, at(hours=2), schemas.SUCCESS),
    ]
    source = write_tables(tmp_path / "in", request_completions=feed)
    top_df = discover_queries()["capture_and_report"](spark, source, f"{tmp_path}/out")
    assert values(top_df, "object_name", "total") == [("usp_a", 2)]
    assert HistoryStore(spark, f"{tmp_path}/out/history").read().count() == 2


def test_report_delays(result):
    records = [
        record(1, at(hours=4)),
        record(2, at(hours=7), written_at=at(hours=5)),
        record(3, at(days=5)),
    ]
    assert result("report_delays", trace_events=records) == [
        (1, 3, 1, 1, 28 * HOUR, 54 * HOUR)
    ]


def test_rollover_headroom(result):
    sizes = {1: 10, 7: 20, 8: 30}
    records = [
        record(hour, at(hours=hour)) | {"event_data": "é" * size}
        for hour, size in sizes.items()
    ]
    assert result("rollover_headroom", trace_events=records * 2) == [
        (1, 2, at(hours=16), 2, 100, 100 / (200 * 2**20))
    ]


def test_fixed_hour_offenders(result):
    history = [
        row for day in range(3) for row in timeouts("ab", at(days=day, hours=3))
    ] + timeouts("aabbb")
    assert result("fixed_hour_offenders", history=history) == [(1, "a", "03", 3, 3, 5)]


def test_period_rank_changes_across_weekend(result):
    history = timeouts("aaabbc", at(days=-3, hours=16)) + timeouts(
        "bbbaacd", at(days=-1)
    )
    assert [row[2:] for row in result("period_rank_changes", history=history)[3:]] == [
        (1, "b", 3, 2, 2, "up"),
        (2, "a", 2, 1, 3, "down"),
        (3, "c", 1, 3, 1, "same"),
        (4, "d", 1, None, 0, "entered"),
    ]


def test_chronic_offenders(result):
    names_by_hour = {1: "abb", 7: "abb", 17: "aa", 31: "b", 60: "a"}
    history = [
        row
        for hour, names in names_by_hour.items()
        for row in timeouts(names, at(hours=hour))
    ]
    assert result("chronic_offenders", history=history) == [
        (1, "a", at(hours=6), at(hours=30), 3, 4, 1)
    ]


def test_new_offenders(result):
    history = (
        timeouts("o", at()) + timeouts("no", at(days=1), 2) + timeouts("nr", at(days=2))
    )
    history += timeouts("nor", at(days=14), 3)
    assert result("new_offenders", history=history) == [
        ("n", at(days=1), at(days=14), 2, 3, 3, 2)
    ]


def test_daily_spikes(result):
    history = [
        row
        for day, count in enumerate([4, 0] * 7 + [13])
        for row in timeouts("a" * count, at(days=day))
    ]
    assert result("daily_spikes", history=history) == [
        (1, date(2024, 4, 15), 13, 2, 2, 5.5, True)
    ]


def test_greedy_fix_list(result):
    history = timeouts("aaaaabbb") + timeouts("bc", at(hours=7))
    fixes = result(
        "greedy_fix_list", history=history, monitored_servers=[server(threshold=1)]
    )
    assert fixes == [(1, "b", 1, 4, 1), (2, "a", 1, 5, 0)]


def test_alert_threshold_sweep(result):
    sweep = result(
        "alert_threshold_sweep", history=timeouts("aaa") + timeouts([None], at(hours=7))
    )
    assert sweep[:4] == [
        (1, 0, 2, 2, 4, 1),
        (1, 1, 2, 1, 3, 0.75),
        (1, 2, 2, 1, 3, 0.75),
        (1, 5, 2, 0, 0, 0),
    ]


def test_lost_event_audit(result):
    history = timeouts("a", at(hours=5), duration=30 * SECOND, sql_text="exec usp_a")
    records = [record(hour, at(hours=hour)) for hour in (4, 4, 5, 6)] + [
        record(3, at(hours=3), text="noise")
    ]
    lost_events = result(
        "lost_event_audit",
        history=history,
        trace_events=records,
        exception_rules=[make_exception_rule("noise")],
    )
    assert lost_events == [(4, 1, at(hours=4), at(hours=4), "usp_a", at(hours=5))]


def test_duplicate_history_rows(result):
    history = (
        timeouts(["a", "a ", "a"])
        + timeouts("a", event_time=at(hours=2))
        + timeouts("aa", None)
    )
    assert result(
        "duplicate_history_rows", "id", "original_id", "copies", history=history
    ) == [(3, 1, 3), (4, 1, 3)]


def test_dispatch_lag(result):
    write_times = {10: 15, 8: 16, 30: 20}
    records = [
        record(second, at(seconds=second), written_at=at(seconds=written))
        for second, written in write_times.items()
    ]
    assert result("dispatch_lag", trace_events=records * 2) == [
        (1, date(2024, 4, 1), 3, 1, 1, 8 * SECOND, 1)
    ]


def test_trace_field_profile(result):
    notes = '<data name="note"><value>a&lt;b</value></data><data name="note"/></event>'
    records = [
        record(1, at()),
        record(2, at())
        | {"event_data": make_event_xml(at()).replace("</event>", notes)},
    ]
    profile = {
        row[2]: row[3:]
        for row in result("trace_field_profile", trace_events=records * 2)
    }
    assert (profile["note"], profile["username"]) == ((1, 1, 1, 1, 3), (2, 0, 0, 0, 3))


def test_trace_field_profile_edge_cases(result):
    def make_record(record_id, nodes, event_name="x"):
        xml = None if nodes is None else f'<event name="x">{nodes}</event>'
        return {"record_id": record_id, "event_name": event_name, "event_data": xml}

    note = '<action name="note"><value>{}</value></action>'.format
    records = [
        make_record(1, note("ab")),
        make_record(1, note("cd")),
        make_record(1, note("")),
        make_record(None, note("😀&amp; ")),
        make_record(2, ""),
    ]
    records += [
        make_record(3, '<data name=""><value>1</value></data>', None),
        make_record(4, "<data/><data/>", None),
    ]
    # These synthetic records are deliberately malformed.
    records += [
        make_record(5, None),
        make_record(6, note("a & b")),
        make_record(7, '<data name="writes"><value>n/a</value></data>'),
    ]
    assert result("trace_field_profile", trace_events=records * 2) == [
        (None, "data", None, 1, 1, 1, 2, 0),
        (None, "data", "", 1, 1, 0, 0, 1),
        ("x", "action", "note", 3, 1, 0, 1, 3),
    ]


def test_offender_pareto(result):
    history = (
        timeouts("a", duration=30)
        + timeouts(["b", "b ", None], duration=5)
        + timeouts("b")
    )
    assert result("offender_pareto", history=history) == [
        ("a", 1, 30, 1, 2, 0.75),
        ("b", 3, 10, 2, 1, 1),
    ]


def test_wasted_resources_rollup(result):
    history = timeouts("a", username="app", cpu_time=1, duration=11) + timeouts(
        "a", cpu_time=2, duration=20, writes=7
    )
    assert result("wasted_resources_rollup", history=history) == [
        ("database", 1, None, None, 2, 1, 31, 3, None, 7),
        ("fleet", None, None, None, 2, 1, 31, 3, None, 7),
        ("server", 1, None, None, 2, 1, 31, 3, None, 7),
        ("user", 1, None, None, 1, 0, 20, 2, None, 7),
        ("user", 1, None, "app", 1, 1, 11, 1, None, None),
    ]


def test_client_timeout_settings(result):
    history = [
        row
        for seconds in (5, 5.4, 29.5, 30.4, 31)
        for row in timeouts("a", duration=int(seconds * SECOND))
    ]
    assert result("client_timeout_settings", history=history) == [
        (None, None, 30, 5, 2, 2, 1)
    ]


def test_timeout_rate_by_query(result):
    codes = [schemas.SUCCESS] * 21 + [
        schemas.TIMEOUT,
        schemas.TIMEOUT,
        schemas.ERROR,
        None,
    ]
    feed = [
        completion(i, at(), code, i, query_hash=7) for i, code in enumerate(codes, 1)
    ]
    rates = result("timeout_rate_by_query", request_completions=feed * 2)
    assert rates == [("shop", 7, 25, 2, 1, 0.08, 20 * SECOND, 21 * SECOND)]


def test_peak_concurrent_timeouts(result):
    history = [
        row
        for end in (10, 15, 20, 50)
        for row in timeouts("a", at(seconds=end), duration=10 * SECOND)
    ]
    assert result("peak_concurrent_timeouts", history=history) == [
        (1, 4, 2, at(seconds=5), 30 * SECOND)
    ]


def test_aborted_transaction_work(result):
    txn_fields = {"session_id": 51, "transaction_id": 9, "writes": 4, "cpu_time": 3}
    codes = [schemas.SUCCESS, schemas.TIMEOUT, schemas.TIMEOUT]
    feed = [
        completion(minute, at(minutes=minute), code, **txn_fields)
        for minute, code in enumerate(codes, 1)
    ]
    expected = [(1, 51, 9, 2, at(minutes=2), 1, 1, 8, 6, 90 * SECOND)]
    assert result("aborted_transaction_work", request_completions=feed) == expected


def test_exception_rule_usage(result):
    records = [
        record(1, at(hours=1), text="ab"),
        record(2, at(hours=2), server_id=2, text="a"),
    ]
    rules = [
        make_exception_rule("a", 1),
        make_exception_rule("b", 2),
        make_exception_rule("c", 3),
    ]
    assert result(
        "exception_rule_usage", trace_events=records * 2, exception_rules=rules
    ) == [
        (1, 2, 1, 2, at(hours=2), "needed"),
        (2, 1, 0, 1, at(hours=1), "covered"),
        (3, 0, 0, 0, None, "unused"),
    ]


def test_approx_heavy_statements(result):
    sql_texts = ["hot", "hot ", "hot", "hot", *map(str, range(1_996))]
    history = [row for text in sql_texts for row in timeouts("a", sql_text=text)]
    assert result("approx_heavy_statements", history=history) == [("hot", 4, 2_000)]


def test_overload_levels(result):
    sequential = [
        completion(i, at(seconds=30 * i), schemas.TIMEOUT * (i % 2)) for i in range(4)
    ]
    concurrent = [completion(10 + i, at(hours=1)) for i in range(6)]
    expected = [(1, 0, 4, 2, 0.5, None, False), (1, 4, 6, 6, 1, 0.5, True)]
    assert (
        result("overload_levels", request_completions=sequential + concurrent * 2)
        == expected
    )


def test_risky_segments_not_explained_by_either_dimension_alone(result):
    pairs = [(user, host) for user in "ab" for host in "xy"] * 10
    feed = [
        completion(
            i,
            at(),
            schemas.TIMEOUT * (user + host in ("ax", "by")),
            username=user,
            client_hostname=host,
        )
        for i, (user, host) in enumerate(pairs)
    ]
    expected = [
        (None, None, user, host, None, 10, 10, 1, 0.5) for user, host in ("ax", "by")
    ]
    assert result("risky_segments", request_completions=feed) == expected


def test_silent_monitors(result):
    counts_by_server = {1: [30, 30, 30, 30], 2: [30, 0, 30, 0]}
    history = [
        row
        for server_id, daily_counts in counts_by_server.items()
        for day, count in enumerate(daily_counts)
        for row in timeouts("a" * count, at(days=day), server_id)
    ]
    second_day = at(days=1, hours=6)
    last_day = at(days=3, hours=6)
    assert result(
        "silent_monitors", history=history, monitored_servers=[server(3)]
    ) == [
        (2, second_day, second_day, 1, 12, "resumed"),
        (2, last_day, last_day, 1, 12, "ongoing"),
        (3, at(hours=6), last_day, 4, None, "never"),
    ]
