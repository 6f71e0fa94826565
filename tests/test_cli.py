"""Tests for the CLI and its query documentation."""

from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from stallwatch.catalog import discover_queries
from stallwatch.cli import build_parser, main
from stallwatch.plans.ad_hoc import ad_hoc_outbox
from stallwatch.plans.monitor import Monitor
from tests.helpers import (
    at,
    column,
    make_event_xml,
    record,
    make_exception_rule,
    server,
    values,
    write_tables,
)


def saved_result(spark, tmp_path, source, query, *options):
    path = f"{tmp_path}/result-{len(list(tmp_path.iterdir()))}"
    main([query, source, *options, "--save", path])
    return spark.read.parquet(path)


def test_job_applies_options_and_persists_tables(spark, tmp_path):
    records = [
        record(1, at(hours=1)),
        record(2, at(hours=2), text="NOISE"),
        record(3, at(hours=9)),
    ]
    tables = {
        "trace_events": records,
        "exception_rules": [make_exception_rule("noise")],
        "monitored_servers": [server()],
    }
    path_args = [
        write_tables(tmp_path / "in", **tables),
        "--output-dir",
        f"{tmp_path}/out",
        "--save",
        f"{tmp_path}/top",
    ]
    main(
        [
            "ingest_and_report",
            *path_args,
            "--now",
            "2024-04-01T06:00",
            "--no-case-sensitive",
        ]
    )
    assert column(spark.read.parquet(f"{tmp_path}/top"), "total") == [1]
    assert column(Monitor(spark, f"{tmp_path}/out").outbox.read(), "total") == [1]


def test_rule_loading_ingestion_and_reporting_share_installation_state(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        timeout_history=[
            {
                "id": 1,
                "server_id": 1,
                "event_time": at(hours=1),
                "object_name": "usp_old",
            }
        ],
        trace_events=[
            record(1, at(hours=2), name="usp_new"),
            record(2, at(hours=3), name="usp_noise", text="noise"),
        ],
        rule_drafts=[make_exception_rule("noise") | {"draft_id": 1}],
        report_requests=[{"request_id": 1, "server_id": 1, "called_at": at(hours=9)}],
    )
    run = partial(saved_result, spark, tmp_path, source)
    installation_dir = f"{tmp_path}/out"
    for job in ("load_exception_rules", "ingest_incremental"):
        run(job, "--output-dir", installation_dir)
    assert column(
        run("report_only", "--output-dir", installation_dir), "object_name"
    ) == ["usp_new", "usp_old"]
    assert column(
        run("top_timeouts", "--installation", installation_dir), "object_name"
    ) == ["usp_new", "usp_old"]
    assert column(run("top_timeouts"), "object_name") == ["usp_old"]


def test_reports_accept_time_window_or_period_range(spark, tmp_path):
    history = [
        {
            "id": i,
            "server_id": 1 + i % 2,
            "event_time": at(hours=i),
            "object_name": "usp_a",
        }
        for i in range(40)
    ]
    source = write_tables(
        tmp_path / "in",
        timeout_history=history,
        monitored_servers=[server(threshold=99)],
    )
    run = partial(saved_result, spark, tmp_path, source)
    installation_dir = f"{tmp_path}/out"
    window_args = [
        "--server",
        "1",
        "--start",
        "2024-04-01T02:00",
        "--end",
        "2024-04-01T08:00",
        "--output-dir",
        installation_dir,
    ]
    assert values(
        run("window_report", *window_args), "server_id", "total", "should_alert"
    ) == [(1, 3, False)]
    for _ in range(2):
        run(
            "window_report",
            *window_args,
            "--threshold",
            "2",
            "--recipients",
            "me@example.org",
        )
    assert values(
        ad_hoc_outbox(spark, installation_dir).read(), "recipients", "threshold"
    ) == [("me@example.org", 2)]
    period_args = [
        "--first-period",
        "2024-04-01T16:00",
        "--last-period",
        "2024-04-02T06:00",
    ]
    backfill_df = run("scheduled_report_backfill", *period_args).filter("server_id = 1")
    assert values(backfill_df, "period_end", "timeout_count") == [
        (at(hours=16), 5),
        (at(hours=30), 7),
    ]


def test_main_job_accepts_event_folder_and_alert_settings(spark, tmp_path):
    (tmp_path / "export" / "server_id=4").mkdir(parents=True)
    (tmp_path / "export" / "server_id=4" / "timeouts_queries_0").write_text(
        make_event_xml(at(hours=1))
    )
    options = [
        "--output-dir",
        f"{tmp_path}/out",
        "--event-folder",
        f"{tmp_path}/export",
        "--file-format",
        "lines",
    ]
    options += [
        "--recipients",
        "me@example.org",
        "--mail-profile",
        "night",
        "--threshold",
        "-1",
    ]
    main(["ingest_and_report", write_tables(tmp_path / "in"), *options])
    outbox = Monitor(spark, f"{tmp_path}/out").outbox.read()
    assert values(outbox, "server_id", "recipients", "profile", "threshold") == [
        (4, "me@example.org", "night", -1)
    ]


def test_prints_result_by_default(spark, data_dir, capsys):
    main(["top_timeouts", data_dir])
    assert "timeout_count" in capsys.readouterr().out


def test_now_option_defaults_to_current_time():
    now = build_parser().parse_args(["ingest_and_report", "anywhere"]).now
    assert abs(datetime.now(UTC) - now.replace(tzinfo=UTC)) < timedelta(minutes=1)


@pytest.mark.parametrize("query", ["no_such_query", "timeout_risk_model"])
def test_rejects_unknown_query_or_missing_date(query):
    with pytest.raises(SystemExit):
        main([query, "anywhere"])


def test_help_and_readme_list_every_query():
    help_text = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        name
        for name in discover_queries()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
