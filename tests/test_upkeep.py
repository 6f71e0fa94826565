"""Tests for archiving, repair, due reports and digests, including idempotency and failure recovery."""

from pathlib import Path
from urllib.parse import urlparse
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.plain_sql import load_sql
from stallwatch.plans.ad_hoc import ad_hoc_outbox, load_ingest_report
from stallwatch.plans.digests import recipient_digests
from stallwatch.plans.due import DueReports
from stallwatch.plans.ingest import (
    archive_old_history,
    import_history,
    ingest_incremental,
)
from stallwatch.plans.repair import HistoryRepair, repair_history
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.outbox import Outbox
from stallwatch.sources.tables import LoadDirectories
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    column,
    make_df,
    record,
    make_exception_rule,
    server,
    stopped_at,
    values,
    write_tables,
)


def stored(row_id, time, server_id=1, name="usp_a"):
    return {
        "id": row_id,
        "server_id": server_id,
        "event_time": time,
        "event_time_utc": time,
        "object_name": name,
    }


def corrupt_files(directories):
    """Corrupt the Parquet files under the given directories so that any job that opens one fails."""
    paths = [
        path
        for directory in directories
        for path in Path(urlparse(str(directory)).path).rglob("*.parquet")
    ]
    assert paths
    for path in paths:
        path.write_text("not parquet")


def test_incremental_archiving_with_failure_matches_single_run(
    spark, awkward_dir, tmp_path
):
    history = Inputs(spark, awkward_dir).history
    store = HistoryStore(spark, f"{tmp_path}/history")
    store.append(history.filter(F.col("id") % 3 == 0))
    store.archive(at(days=-20))
    for remainder in (1, 2):
        store.append(history.filter(F.col("id") % 3 == remainder))
    store.marks()
    with stopped_at(LoadDirectories, "commit"):
        archive_old_history(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        summary_df = archive_old_history(spark, awkward_dir, str(tmp_path))
        corrupt_files(store.superseded_folders())
    assert_matches_sql(summary_df, awkward_dir, load_sql("archive_old_history"))
    assert_same_rows(store.read().drop("event_date").collect(), history.collect())
    assert len(list(tmp_path.glob("history/archivings/load=*"))) == 2
    live_date_count = store.read_live().select("event_date").distinct().count()
    assert (
        len(list(tmp_path.glob("history/archivings/load=2/tier=live/*/*.parquet")))
        == live_date_count
    )


def test_ingest_resumes_without_reading_fully_archived_history(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", trace_events=[record(1, at(hours=1)), record(2, at(hours=3))]
    )
    store = import_history(
        make_df(spark, schemas.HISTORY_SCHEMA, [stored(70, at(hours=2))]),
        f"{tmp_path}/out/history",
    )
    store.archive(at(days=1))
    corrupt_files(
        [*store.superseded_folders(), tmp_path / "out" / "history" / "archivings"]
    )
    assert values(
        ingest_incremental(spark, source, f"{tmp_path}/out"), "id", "event_time"
    ) == [(71, at(hours=3))]


def test_repair_logs_changes_and_is_idempotent(spark, tmp_path):
    history = [
        stored(3, at(hours=5)),
        stored(8, at(hours=5)),
        stored(4, at(hours=1), server_id=2),
    ]
    records = [
        record(21, at(hours=2)),
        record(20, at(hours=2)),
        record(22, at(hours=6)),
        record(9, at(), server_id=2),
    ]
    servers = [server(time_zone="Europe/Prague", utc_offset_minutes=60)]
    source = write_tables(
        tmp_path / "in",
        timeout_history=history,
        trace_events=records,
        monitored_servers=servers,
    )
    for _ in range(2):
        repaired_df = repair_history(spark, source, str(tmp_path))
    assert values(repaired_df, "id", "event_time", "record_id", "change") == [
        (3, at(hours=7), None, "retimed"),
        (4, at(hours=1), None, "kept"),
        (9, at(), 9, "restored"),
        (10, at(hours=4), 20, "restored"),
    ]
    log = HistoryRepair(spark, f"{tmp_path}/repaired").log.read()
    assert values(log) == [
        (3, "retimed"),
        (8, "dropped"),
        (9, "restored"),
        (10, "restored"),
    ]
    assert (
        column(repair_history(spark, source, f"{tmp_path}/repaired"), "change")
        == ["kept"] * 4
    )


def test_due_reports_use_server_local_time_across_runs(spark, tmp_path):
    history = [
        stored(1, at(hours=5)),
        stored(2, at(hours=6), 2),
        stored(3, at(hours=6), 2),
        stored(4, at(days=-9), 3),
    ]
    servers = [server(1, utc_offset_minutes=120), server(2, threshold=1)]
    source = write_tables(tmp_path / "in", monitored_servers=servers)
    import_history(
        make_df(spark, schemas.HISTORY_SCHEMA, history), f"{tmp_path}/history"
    ).marks()
    corrupt_files(tmp_path.glob("history/events/*/event_date=2024-03-23"))
    inputs = Inputs(spark, source, str(tmp_path))
    job = DueReports(spark, str(tmp_path))
    with pytest.raises(ValueError, match="first call"):
        job.run(inputs, at(hours=4))

    log_columns = ["server_id", "period_end", "total", "top_object", "should_send"]
    assert values(job.run(inputs, at(hours=4), at()), *log_columns) == [
        (1, at(hours=6), 1, "usp_a", True)
    ]
    with stopped_at(Outbox, "queue"):
        job.run(inputs, at(hours=6))
    expected_on_retry = [
        (2, at(hours=6), 2, "usp_a", True),
        (3, at(hours=6), 0, None, False),
    ]
    assert values(job.run(inputs, at(hours=6)), *log_columns) == expected_on_retry
    assert job.run(inputs, at(hours=7)).isEmpty()
    assert (
        column(job.log.read(), "server_id") == [1, 2, 3]
        and job.timelines.read().count() == 72
    )
    assert (
        column(job.top.read(), "server_id")
        == column(job.outbox.read(), "server_id")
        == [1, 2]
    )


def test_digest_ranks_across_recipient_servers_and_is_queued_once(spark, tmp_path):
    names_by_server = {1: "aab", 2: "bbcc", 3: "zzzzz"}
    history = [
        stored(10 * key + i, at(hours=1), key, name)
        for key, names in names_by_server.items()
        for i, name in enumerate(names)
    ]
    # The email addresses are synthetic test data.
    servers = [
        server(
            1,
            recipients=" Ann@example.org;ann@example.org ;;bo@example.org",
            server_name="<DB1>",
        )
    ]
    servers += [server(2, recipients="ann@example.org", threshold=3)]
    servers += [server(3, recipients="bo@example.org", threshold=5)]
    source = write_tables(
        tmp_path / "in", timeout_history=history, monitored_servers=servers
    )
    for _ in range(2):
        ann_digest, bo_digest = values(recipient_digests(spark, source, str(tmp_path)))
    assert ann_digest[:-1] == ("ann@example.org", at(hours=6), 2, 7, 2, "b", 3)
    assert bo_digest[:-1] == ("bo@example.org", at(hours=6), 1, 3, 1, "a", 2)
    top, alerts = ElementTree.fromstring(ann_digest[-1]).findall("body/table/tbody")
    assert [row[1].text for row in top] == ["b", "a", "c"]
    assert [[cell.text for cell in row] for row in alerts] == [
        ["DB2", "4", "3"],
        ["<DB1>", "3", "0"],
    ]


def test_load_ingest_report_is_idempotent(spark, tmp_path):
    sql_texts = [
        "exec usp_a",
        "exec old_noise",
        "exec new_noise",
        "exec old_noise new_noise",
    ]
    source = write_tables(
        tmp_path / "in",
        timeout_history=[
            stored(1, at(hours=1)) | {"query_type": "rpc", "result": "Abort"}
        ],
        trace_events=[
            record(i, at(hours=2), text=text) for i, text in enumerate(sql_texts)
        ],
        exception_rules=[make_exception_rule("old_noise")],
        rule_drafts=[make_exception_rule("new_noise") | {"draft_id": 1}],
        monitored_servers=[server()],
    )
    for expected in ((2, 1, 1), (2, 0, 0)):
        result = load_ingest_report(spark, source, f"{tmp_path}/out")
        assert values(result, "timeout_count", "new_rows", "hidden_by_drafts") == [
            expected
        ]
    assert ad_hoc_outbox(spark, f"{tmp_path}/out").read().count() == 1
    assert column(Inputs(spark, source, f"{tmp_path}/out").rules, "id") == [1, 2]
