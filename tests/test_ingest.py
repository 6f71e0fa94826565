"""Test the output of batch write jobs, and that reruns and interruptions neither lose nor duplicate data."""

import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.operators.layout import repeat_rows
from stallwatch.operators.rules import InvalidRuleError
from stallwatch.plain_sql import load_sql
from stallwatch.plans.catch_up import Backfill, scheduled_ingest_runs
from stallwatch.plans.ingest import (
    import_history,
    ingest_event_folder,
    ingest_incremental,
)
from stallwatch.plans.monitor import Monitor, ingest_and_report
from stallwatch.plans.rule_upkeep import load_exception_rules
from stallwatch.plans.summary import DailySummary, daily_summary_upsert, summarize
from stallwatch.plans.traces import quarantine_broken_events
from stallwatch.sources import event_files
from stallwatch.sources.event_files import EventFolder, write_event_files
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.outbox import Outbox
from stallwatch.sources.quarantine import MalformedRecordError, Quarantine
from stallwatch.sources.rule_book import RuleStore
from tests.helpers import (
    assert_matches_sql,
    at,
    column,
    make_event_xml,
    make_df,
    record,
    make_exception_rule,
    server,
    stopped_at,
    values,
    write_parquet_file,
    write_tables,
)

WATERMARK = at(hours=10)
TABLES = {
    "timeout_history": [
        {
            "id": 40,
            "server_id": 1,
            "event_time": at(hours=11),
            "event_time_utc": WATERMARK,
        }
    ],
    "exception_rules": [make_exception_rule("noise")],
    "monitored_servers": [server(1, utc_offset_minutes=60)],
    "trace_events": [
        record(1, at(hours=9)),
        record(2, WATERMARK),
        record(3, at(hours=11)),
        record(3, at(hours=11)),
        record(4, at(hours=23.5)),
        record(5, at(hours=30), text="exec noise"),
        record(6, None),
        record(7, at(hours=1), server_id=2),
        record(8, at(hours=12)) | {"file_name": "other_trace.xml"},
        # Intentionally truncated XML.
        record(9, at(hours=12)) | {"event_data": "<event"},
    ],
}


@pytest.fixture
def source(spark, tmp_path):
    return write_tables(tmp_path / "in", **TABLES)


@pytest.fixture
def target(tmp_path):
    return f"{tmp_path}/out"


def corrupt_file_preserving_metadata(path):
    """Corrupt a file but preserve its size and timestamps, so only a job that rereads it detects the change."""
    original_stat = path.stat()
    path.write_bytes(b"<" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_ingest_recovers_from_interruption_and_is_idempotent(spark, source, target):
    with stopped_at(HistoryStore, "append_new"):
        ingest_incremental(spark, source, target)
    appended = ingest_incremental(spark, source, target)
    assert column(appended, "id") == [41, 42, 43, 44]
    expected = [
        (1, at(hours=12)),
        (1, at(hours=12)),
        (1, at(hours=24.5)),
        (2, at(hours=1)),
    ]
    assert values(appended, "server_id", "event_time") == expected
    assert ingest_incremental(spark, source, target).isEmpty()
    store = HistoryStore(spark, f"{target}/history")
    assert column(store.read(), "id") == [40, 41, 42, 43, 44]
    assert values(store.marks(), "server_id", "mark") == [
        (1, at(hours=23.5)),
        (2, at(hours=1)),
    ]
    assert values(
        Quarantine(spark, f"{target}/quarantine").read(), "record_id", "reason"
    ) == [(9, "bad_xml")]


@pytest.mark.parametrize("job", [ingest_incremental, quarantine_broken_events])
def test_strict_mode_reports_malformed_record_and_appends_nothing(
    spark, source, target, job
):
    with pytest.raises(MalformedRecordError, match="Record 9 .* bad_xml"):
        job(spark, source, target, strict=True)
    assert HistoryStore(spark, f"{target}/history").read().filter("id > 40").isEmpty()


def test_ingest_fails_on_rule_with_null_field(spark, tmp_path):
    source = write_tables(
        tmp_path,
        **TABLES | {"exception_rules": [make_exception_rule("x", 5, username=None)]},
    )
    with pytest.raises(InvalidRuleError, match="id 5 has no username"):
        ingest_incremental(spark, source)


def test_interruption_between_append_and_outbox_write_loses_no_messages(
    spark, source, target
):
    now = at(hours=16)
    with stopped_at(Outbox, "queue"):
        ingest_and_report(spark, source, target, now)
    top_timeouts = ingest_and_report(spark, source, target, now)
    assert values(
        top_timeouts, "server_id", "window_start", "total", "should_send"
    ) == [
        (1, WATERMARK, 2, True),
        (2, datetime(2001, 1, 1), 1, False),
    ]
    assert ingest_and_report(spark, source, target, now).isEmpty()

    monitor = Monitor(spark, target)
    (message,) = monitor.outbox.read().collect()
    assert (
        "FROM 2024-04-01 11:00:00 TO 2024-04-01 17:00:00" in message.body
        and "24H TIMELINE" in message.body
    )
    timelines = monitor.timelines.read()
    assert timelines.count() == 48
    assert values(timelines.dropna(subset="pos1"), "server_id", "hour", "pos1") == [
        (1, "12", 2),
        (2, "01", 1),
    ]
    assert HistoryStore(spark, f"{target}/history").read().count() == 5


def test_each_run_reports_only_new_events(spark, source, target, tmp_path):
    inputs = Inputs(spark, source)
    monitor = Monitor(spark, target, case_sensitive=False)
    store = import_history(inputs.history, f"{target}/history")
    store.marks()
    # Intentionally corrupt the existing history: no run should read it once its watermarks are known.
    (history_file,) = tmp_path.glob("out/history/events/*/*/*.parquet")
    history_file.write_text("not parquet")
    for hour in (12, 18):
        rows = [
            record(hour, at(hours=hour), name=f"usp_{hour}"),
            record(-hour, at(hours=hour), text="EXEC NOISE"),
        ]
        write_parquet_file(
            tmp_path / "events" / f"{hour}.parquet", schemas.TRACE_RECORD_SCHEMA, rows
        )
        run = monitor.run(
            f"{tmp_path}/events", store, inputs.rules, inputs.servers, at(hours=hour)
        )
        assert values(run.top, "object_name", "total") == [(f"usp_{hour}", 1)]
    assert column(monitor.outbox.read(), "run") == [1, 2]
    assert column(
        monitor.outbox.read(after=1, through=monitor.outbox.deliveries()), "run"
    ) == [2]


@pytest.mark.parametrize("file_format", ["lines", "xml"])
def test_ingest_infers_server_id_from_partition_directory(
    spark, source, target, tmp_path, file_format
):
    for server_id in (1, 2):
        # The second document is intentionally malformed.
        lines = [
            make_event_xml(at(hours=server_id), text=" a < b "),
            make_event_xml(WATERMARK, name="a & b"),
        ]
        path = tmp_path / "export" / f"server_id={server_id}" / "timeouts_queries_0.xml"
        path.parent.mkdir(parents=True)
        path.write_text(
            "\n".join(
                ["<events>", *lines, "</events>"] if file_format == "xml" else lines
            )
        )
    inputs = Inputs(spark, source)
    monitor = Monitor(spark, target, file_format=file_format)
    run = monitor.run(
        f"{tmp_path}/export",
        HistoryStore(spark, target),
        inputs.rules,
        inputs.servers,
        WATERMARK,
    )
    assert values(run.appended, "server_id", "event_time", "sql_text") == [
        (n, at(hours=2), " a < b ") for n in (1, 2)
    ]
    assert column(monitor.quarantine.read(), "server_id") == [1, 2]


def test_multi_server_export_preserves_server_id_of_each_document(
    spark, tmp_path, monkeypatch
):
    # Synthetic edge cases: a statement that mimics a section header, and a document truncated inside CDATA.
    fake_header_xml = make_event_xml(WATERMARK).replace(
        "exec usp_a", f"<![CDATA[\n<?server {'0' * 32} 99?>\n]]>"
    )
    truncated_xml = fake_header_xml[: fake_header_xml.index("]]>")].strip()
    server_ids = [None, *range(-1, 59)]
    documents = [
        (key, text)
        for key in server_ids
        for text in (
            make_event_xml(WATERMARK, name=f"é{key}"),
            fake_header_xml,
            truncated_xml,
        )
    ]
    records = make_df(
        spark,
        "server_id bigint, event_data string",
        [{"server_id": k, "event_data": t} for k, t in documents],
    )
    monkeypatch.setattr(event_files, "ROLLOVER_DOCUMENTS", 50)
    write_event_files(
        records, f"{tmp_path}/export", "timeouts_queries", "xml", by_server=True
    )
    assert 4 <= len(list(tmp_path.rglob("timeouts_queries*"))) <= 6

    (tmp_path / "export" / "server_id=70").mkdir()
    (tmp_path / "export" / "server_id=70" / "timeouts_queries_0.xml").write_text(
        make_event_xml(WATERMARK)
    )
    loaded_df = EventFolder(
        spark, f"{tmp_path}/export", f"{tmp_path}/ledger", "xml"
    ).new_records()
    actual = Counter(
        (key, text.strip())
        for key, text in values(loaded_df, "server_id", "event_data")
    )
    assert actual == Counter([*documents, (70, make_event_xml(WATERMARK))])


def test_exported_file_without_server_id_is_rejected(spark, tmp_path):
    (tmp_path / "timeouts_queries_0.xml").write_text(make_event_xml(WATERMARK))
    with pytest.raises(
        PySparkException, match="timeouts_queries_0.xml in sections or in a subfolder"
    ):
        EventFolder(
            spark, str(tmp_path), f"{tmp_path}/ledger", "xml"
        ).new_records().collect()


def test_interrupted_incremental_backfill_matches_full_backfill(
    spark, awkward_dir, target
):
    inputs = Inputs(spark, awkward_dir)
    job = Backfill(spark, target)
    arguments = inputs.records, inputs.rules, inputs.servers
    job.run(*arguments, until=at(days=1, hours=8))
    with stopped_at(job.run_log, "write"):
        job.run(*arguments)
    job.run(*arguments)
    assert_matches_sql(
        job.run_log.read(), awkward_dir, load_sql("scheduled_ingest_runs")
    )
    assert column(job.history.read(), "id") == list(
        range(1, sum(column(job.run_log.read(), "appended")) + 1)
    )


def test_incremental_ingest_reads_only_new_and_modified_files(
    spark, source, target, tmp_path
):
    def write_export_file(name, *hours):
        path = tmp_path / "export" / "server_id=1" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(make_event_xml(at(hours=hour)) for hour in hours))
        return path

    def run_ingest():
        result = ingest_event_folder(
            spark, source, target, f"{tmp_path}/export", "xml", strict=True
        )
        return values(result, "skipped", "appended", "mark_after")

    completed_file = write_export_file("timeouts_queries [0] 50%.xml", 9, 11)
    write_export_file("timeouts_queries_1.xml", 12)
    corrupt_file_preserving_metadata(write_export_file("other_trace.xml", 20))
    assert run_ingest() == [(1, 2, at(hours=12))]
    corrupt_file_preserving_metadata(completed_file)
    assert run_ingest() == []
    write_export_file("timeouts_queries_1.xml", 12, 13)
    write_export_file("timeouts_queries_2.xml", 14)
    assert run_ingest() == [(1, 2, at(hours=14))]
    assert column(HistoryStore(spark, f"{target}/history").read(), "id") == [
        40,
        41,
        42,
        43,
        44,
    ]


@pytest.mark.parametrize("growth", ["new files", "one rewritten file"])
def test_backfill_of_growing_input_matches_full_backfill(
    spark, awkward_dir, tmp_path, target, growth
):
    inputs = Inputs(spark, awkward_dir)
    job = Backfill(spark, target)
    rows = sorted(
        pq.read_table(inputs.path("trace_events")).to_pylist(),
        key=lambda row: row["written_at"],
    )
    for start, end in ((0, 100), (100, 250), (250, len(rows))):
        offset = start if growth == "new files" else 0
        write_parquet_file(
            tmp_path / "events" / f"{offset}.parquet",
            schemas.TRACE_RECORD_SCHEMA,
            rows[offset:end],
        )
        job.run_folder(f"{tmp_path}/events", inputs.rules, inputs.servers)
        corrupt_file_preserving_metadata(tmp_path / "events" / f"{offset}.parquet")
    assert_matches_sql(
        job.run_log.read(), awkward_dir, load_sql("scheduled_ingest_runs")
    )
    assert column(job.history.read(), "id") == list(
        range(1, sum(column(job.run_log.read(), "appended")) + 1)
    )


def test_late_arriving_record_is_counted_in_open_run(spark, tmp_path, target):
    records = [
        record(1, at(hours=1)),
        record(2, at(hours=7)),
        record(3, at(hours=2)),
        record(4, at(minutes=5)),
    ]
    for delivered in (records[:2], records):
        run_log = scheduled_ingest_runs(
            spark, write_tables(tmp_path / "in", trace_events=delivered), target
        )
    assert values(run_log, "run_at", "skipped", "appended") == [
        (at(hours=6), 0, 1),
        (at(hours=16), 1, 2),
    ]


def test_repeat_rows_distributes_large_repeat_count_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 16})
    repeated_df = repeat_rows(
        spark.range(3).withColumn("copies", F.expr("if(id = 0, 10001, id)")),
        "copies",
        "copy",
        100,
    )
    actual = values(repeated_df, "id", "copy", F.spark_partition_id())
    assert [row[:2] for row in actual] == [
        *((0, copy) for copy in range(10_001)),
        (1, 0),
        (2, 0),
        (2, 1),
    ]
    assert max(Counter(row[2] for row in actual).values()) < 2_000


def test_daily_summary_persists_between_upserts(spark, tmp_path, target):
    for hours, expected in (([12], (2, 1)), ([12, 13, 14], (4, 2))):
        source = write_tables(
            tmp_path / "in",
            **TABLES | {"trace_events": [record(h, at(hours=h)) for h in hours]},
        )
        for _ in range(2):
            summary = daily_summary_upsert(spark, source, target)
            assert (
                sum(column(summary, "timeouts")),
                sum(column(summary, "merged_timeouts")),
            ) == expected


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, awkward_dir, target
):
    history = Inputs(spark, awkward_dir).history
    summary = DailySummary(spark, target)
    is_new = (F.col("event_time").cast("date") == "2024-04-01") & (F.col("id") % 2 == 0)
    summary.build(history.filter(~is_new))
    files_before = set(summary.read().inputFiles())
    for _ in range(2):
        summary.merge(history.filter(is_new), "monday")
    assert all(
        "event_date=2024-04-01" in path
        for path in files_before ^ set(summary.read().inputFiles())
    )
    assert values(summary.read().drop("merged_timeouts")) == values(summarize(history))
    assert (
        sum(column(summary.read(), "merged_timeouts")) == history.filter(is_new).count()
    )


def test_summary_stays_in_sync_with_history_store(spark, awkward_dir, target):
    history = Inputs(spark, awkward_dir).history
    store = HistoryStore(spark, f"{target}/history")
    summary = DailySummary(spark, f"{target}/summary")
    for batches in ([0], [1, 2], []):
        for batch in batches:
            store.append(history.filter(F.col("id") % 3 == batch))
        summary.follow(store)
    assert values(summary.read().drop("merged_timeouts")) == values(summarize(history))


def test_rule_load_is_idempotent_and_records_null_fields_of_rejected_drafts(
    spark, tmp_path, target
):
    drafts = [
        make_exception_rule(" b\n") | {"draft_id": 9},
        make_exception_rule(None, database=None) | {"draft_id": 5},
        make_exception_rule("") | {"draft_id": 2},
    ]
    source = write_tables(
        tmp_path / "in",
        exception_rules=[make_exception_rule("a", 7)],
        rule_drafts=drafts,
    )
    with pytest.raises(InvalidRuleError, match="draft_id 5"):
        load_exception_rules(spark, source, target, strict=True)
    rule_store = RuleStore(spark, target)
    assert column(rule_store.rules.read(), "id") == [7]
    for _ in range(2):
        loaded = load_exception_rules(spark, source, target)
    assert values(loaded, "id", "sql_text", "draft_id") == [
        (7, "a", None),
        (8, "", 2),
        (9, " b\n", 9),
    ]
    assert values(rule_store.rejected.read(), "draft_id", "null_fields") == [
        (5, ["sql_text", "database_name"])
    ]
