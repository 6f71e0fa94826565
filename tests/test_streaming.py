"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
import re
from pathlib import Path
from unittest import mock
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from stallwatch import schemas
from stallwatch.operators.shred import filter_timeouts, shred
from stallwatch.plain_sql import load_sql
from stallwatch.sources import files
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.inputs import Inputs, read_stream
from stallwatch.streaming.capture import capture_stream, capture_timeouts_stream
from stallwatch.streaming.cooldown import CooldownNotices
from stallwatch.streaming.ingest import StreamingIngest
from stallwatch.streaming.leaderboard import Leaderboard
from stallwatch.streaming.period_alerts import PeriodAlerts
from stallwatch.streaming.rate_windows import TimeoutRateMonitor
from stallwatch.streaming.retry_outcomes import RetryOutcomes
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    column,
    completion,
    record,
    stopped_at,
    values,
    write_parquet_file,
)


class FileSource:
    """A streaming source directory that gets one new Parquet file per ``deliver`` call."""

    def __init__(self, spark, directory, schema=schemas.COMPLETION_SCHEMA):
        directory.mkdir()
        self._folder, self._schema = directory, schema
        self.stream = read_stream(spark, str(directory), schema)

    def deliver(self, rows):
        write_parquet_file(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
            self._schema,
            rows,
        )
        return self.stream


def run_with_restarts(job, source, path, last_write):
    """Stream a table in three shuffled batches, failing once before a batch's last write and once after it."""
    rows = pq.read_table(path).to_pylist()
    random.Random(2).shuffle(rows)
    job.run(source.deliver(rows[0::3]))
    with stopped_at(*last_write):
        job.run(source.deliver(rows[1::3]))
    original_apply = job.apply

    def apply_then_fail(batch_df, load_name):
        original_apply(batch_df, load_name)
        raise OSError("stopped")

    job.apply = apply_then_fail
    with pytest.raises(Exception, match="stopped"):
        job.run(source.stream)
    job.apply = original_apply
    return job.run(source.deliver(rows[2::3]))


@pytest.fixture
def feed(spark, tmp_path):
    return FileSource(spark, tmp_path / "feed")


@pytest.fixture
def target(tmp_path):
    return f"{tmp_path}/out"


@pytest.mark.parametrize(
    ("job_type", "last_table", "statement"),
    [
        (Leaderboard, "leaders", "stream_top_objects"),
        (TimeoutRateMonitor, "windows", "stream_timeout_rate_windows"),
        (RetryOutcomes, "outcomes", "stream_retry_outcomes"),
        (CooldownNotices, "notices", "stream_alert_cooldown"),
    ],
)
def test_feed_jobs_match_sql_after_restarts(
    spark, awkward_dir, feed, target, job_type, last_table, statement
):
    path = Inputs(spark, awkward_dir).path("request_completions")
    job = job_type(spark, target)
    result = run_with_restarts(job, feed, path, (getattr(job, last_table), "upsert"))
    assert_matches_sql(result, awkward_dir, load_sql(statement))


def test_period_alerts_are_queued_once_across_restarts(
    spark, awkward_dir, feed, target
):
    inputs = Inputs(spark, awkward_dir)
    job = PeriodAlerts(spark, target, inputs.rules, inputs.servers)
    result = run_with_restarts(
        job, feed, inputs.path("request_completions"), (job.outbox, "queue")
    )
    assert_matches_sql(result, awkward_dir, load_sql("stream_period_alerts"))
    expected_keys = values(result.filter("should_send"), "server_id", "period_end")
    assert (
        expected_keys
        and values(job.outbox.read(), "server_id", "period_end") == expected_keys
    )


def test_ingest_assigns_unique_ids_across_restarts(
    spark, awkward_dir, tmp_path, target
):
    inputs = Inputs(spark, awkward_dir)
    job = StreamingIngest(spark, target, inputs.rules, inputs.servers)
    source = FileSource(spark, tmp_path / "files", schemas.TRACE_RECORD_SCHEMA)
    result = run_with_restarts(
        job, source, inputs.path("trace_events"), (HistoryStore, "append_new")
    )
    row_count = assert_matches_sql(
        result.drop("id"), awkward_dir, load_sql("streamed_events")
    )
    assert column(result, "id") == list(range(1, row_count + 1))
    rejected = values(job.quarantine.read(), "record_id", "reason")
    assert len(dict(rejected)) == len(rejected) and set(dict(rejected).values()) == {
        "bad_xml",
        "bad_timestamp",
        "bad_number",
    }


@pytest.mark.parametrize(
    "job_type", [Leaderboard, PeriodAlerts, RetryOutcomes, StreamingIngest]
)
def test_file_lookups_per_batch_do_not_grow_with_load_count(
    spark, awkward_dir, tmp_path, job_type
):
    inputs = Inputs(spark, awkward_dir)
    target = tmp_path / "out"
    is_ingest = job_type is StreamingIngest
    job = job_type(
        spark,
        str(target),
        *(
            [inputs.rules, inputs.servers]
            if is_ingest or job_type is PeriodAlerts
            else []
        ),
    )
    source = FileSource(
        spark,
        tmp_path / "in",
        schemas.TRACE_RECORD_SCHEMA if is_ingest else schemas.COMPLETION_SCHEMA,
    )

    def count_batch_lookups(day):
        with mock.patch.object(files, "locate", wraps=files.locate) as locate_spy:
            row = (record if is_ingest else completion)(day, at(days=day, hours=12))
            job.start(source.deliver([row])).awaitTermination()
        assert not any("load=*" in call.args[1] for call in locate_spy.call_args_list)
        return locate_spy.call_count

    _ = count_batch_lookups(0)
    baseline_lookups = count_batch_lookups(1)
    # Deliberately corrupt older data and add thousands of loads with a layout that would break partition discovery.
    for path in target.glob("**/load=1/**/*.parquet"):
        if "marks" not in path.parts:
            path.write_text("not parquet")
    for directory in [*target.glob("**/day=*"), *target.glob("history/events/load=1")]:
        for load_id in range(2, 2_000):
            Path(directory, f"load={load_id}", "conflicting=layout").mkdir(parents=True)
    assert count_batch_lookups(2) <= baseline_lookups


def test_late_timeout_recomputes_subsequent_notices(spark, feed, target):
    job = CooldownNotices(spark, target)
    initial_df = job.run(
        feed.deliver(
            completion(minute, at(minutes=minute)) for minute in (10, 30, 40, 65)
        )
    )
    assert values(initial_df, "event_id", "muted") == [(10, 1), (40, 1)]
    updated_df = job.run(feed.deliver([completion(1, at(minutes=-1))]))
    assert values(updated_df, "event_id", "muted") == [(1, 1), (30, 1), (65, 0)]


def test_late_success_clears_window_threshold_breach(spark, feed, target):
    job = TimeoutRateMonitor(spark, target)
    result_codes = [schemas.TIMEOUT] * 3 + [schemas.SUCCESS] * 9
    initial_df = job.run(
        feed.deliver(
            completion(i, at(minutes=10), code) for i, code in enumerate(result_codes)
        )
    )
    assert values(initial_df, "window_start_utc", "timeout_rate") == [
        (at(minutes=start), 0.25) for start in (0, 5, 10)
    ]
    updated_df = job.run(feed.deliver([completion(99, at(minutes=9), schemas.SUCCESS)]))
    assert column(updated_df, "window_start_utc") == [at(minutes=10)]


def test_bulk_duplicates_are_dropped_before_state_store(spark, feed, target):
    job = Leaderboard(spark, target)
    query = job.start(feed.deliver([completion(1, at(hours=1))] * 30_000))
    query.awaitTermination()
    metrics = [
        operator.customMetrics
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert 0 < sum(metric.get("numDroppedDuplicateRows", 0) for metric in metrics) < 10
    assert column(job.read(), "timeout_count") == [1]


@pytest.mark.parametrize("data_set", ["data_dir", "awkward_dir"])
def test_captured_xml_round_trips_feed_fields(spark, request, data_set):
    input_dir = request.getfixturevalue(data_set)
    fields = [
        "event_id",
        "server_id",
        "event_time_utc",
        "result_code",
        *schemas.METRICS,
        "sql_text",
        "username",
    ]
    fields += ["transaction_id", "session_id", "database_name", "client_hostname"]
    fields += [f"if(event_name = '{schemas.RPC_EVENT}', object_name, null)"]
    timeouts = filter_timeouts(Inputs(spark, input_dir).completions)
    invalid_xml_chars = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
    expected = [
        [
            invalid_xml_chars.sub("\ufffd", value) if isinstance(value, str) else value
            for value in row
        ]
        for row in timeouts.selectExpr(
            *fields, "'Abort'", "string(query_hash)", "plan_handle"
        ).collect()
    ]
    captured_df = shred(
        capture_timeouts_stream(spark, input_dir).drop("event_time_utc")
    )
    actual = []
    for *row, xml in captured_df.selectExpr(*fields, "result", "event_data").collect():
        root = ElementTree.fromstring(xml)
        actual.append(
            row
            + [
                root.findtext(f"action[@name='{name}']/value")
                for name in ("query_hash", "plan_handle")
            ]
        )
    assert_same_rows(actual, expected)


def test_continuous_capture_resumes_from_checkpoint(spark, feed, target):
    for rows in (
        [completion(1, at(hours=1))] * 2,
        [completion(2, None), completion(3, at(hours=1), schemas.ERROR)],
    ):
        query = capture_stream(
            feed.deliver(rows),
            f"{target}/events",
            f"{target}/checkpoint",
            continuous=True,
        )
        query.processAllAvailable()
        assert query.isActive
        query.stop()
    assert column(spark.read.parquet(f"{target}/events"), "record_id") == [1, 1, 2]
