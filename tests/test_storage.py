"""Tests for tables, the history store, event files and scratch storage."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.operators.shred import shred
from stallwatch.scratch import materialize, scratch_scope, get_checkpoint_dir
from stallwatch.sources import files
from stallwatch.sources.event_files import FORMATS, read_event_files, write_event_files
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.tables import KeyedTable, PartitionTable, Table
from stallwatch.streaming.days import DayPartitionedTable
from tests.helpers import (
    MONDAY,
    assert_same_rows,
    at,
    column,
    make_event_xml,
    make_df,
    values,
    write_parquet_file,
)

KEY_VALUE_SCHEMA = "key int, value string"


def make_key_value_df(spark, *rows):
    return make_df(
        spark, KEY_VALUE_SCHEMA, [{"key": key, "value": value} for key, value in rows]
    )


def uri_to_path(uri):
    return Path(urlparse(uri).path)


def test_uncommitted_load_is_invisible_and_retry_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    write_parquet_file(
        f"{table.draft()}/part-0.parquet",
        KEY_VALUE_SCHEMA,
        [{"key": 1, "value": "half"}],
    )
    assert table.read().isEmpty()
    for value in ("whole", "again"):
        table.write(make_key_value_df(spark, (1, value)), "first")
    assert (
        values(table.read())
        == values(spark.read.parquet(str(tmp_path)).drop("load"))
        == [(1, "whole")]
    )


def test_finds_latest_load_with_few_existence_checks(spark, tmp_path):
    for load_id in range(1, 5_001):
        (tmp_path / f"load={load_id}").mkdir()
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with mock.patch.object(files, "exists", wraps=files.exists) as exists_spy:
        assert table.last() == 5_000 and exists_spy.call_count < 50
        exists_spy.reset_mock()
        assert [
            table.write(make_key_value_df(spark, (1, "once")), name=77)
            for _ in range(2)
        ] == [5_001, 5_001]
        assert exists_spy.call_count < 5


def test_rejects_path_traversal_and_glob_patterns(spark, tmp_path):
    with pytest.raises(ValueError, match="load name"):
        Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).write(
            make_key_value_df(spark), "../other"
        )
    with pytest.raises(ValueError, match="pattern"):
        Table(spark, f"{tmp_path}/*", KEY_VALUE_SCHEMA).read()


def test_load_overwrites_only_its_own_partitions(spark, tmp_path):
    table = PartitionTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    table.write(
        make_key_value_df(spark, (1, "old"), (1, "older"), (2, "kept"), (None, "kept"))
    )
    table.write(make_key_value_df(spark, (1, "new")))
    assert values(table.read()) == [(None, "kept"), (1, "new"), (2, "kept")]


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for load_name, row in {
        "a": (1, "old"),
        "b": (2, "kept"),
        "c": (1, "newer"),
        "d": (1, "newest"),
    }.items():
        table.write(make_key_value_df(spark, row), load_name)
    table.write(make_key_value_df(spark, (1, "replayed")), "a")
    assert values(table.read()) == [(1, "newest"), (2, "kept")]


def test_day_partition_is_compacted_after_many_upserts(spark, tmp_path):
    table = DayPartitionedTable(
        spark,
        f"{tmp_path}/table",
        KEY_VALUE_SCHEMA,
        ["key"],
        day=F.floor(F.col("key") / 100),
    )
    table.upsert(make_key_value_df(spark, (100, "other day")))
    for batch in range(1, 10):
        table.upsert(make_key_value_df(spark, (0, f"version {batch}"), (batch, "kept")))
    assert values(table.read()) == [
        (0, "version 9"),
        *((key, "kept") for key in range(1, 10)),
        (100, "other day"),
    ]
    assert sorted(
        uri_to_path(path).parent.name for path in table.read_days([0]).inputFiles()
    ) == ["load=8", "load=9"]


def test_missing_store_reads_as_empty_history(spark, tmp_path):
    store = HistoryStore(spark, f"{tmp_path}/absent")
    assert store.read().dtypes == [
        *make_df(spark, schemas.HISTORY_SCHEMA).dtypes,
        ("event_date", "date"),
    ]
    assert (store.read().count(), store.last_id()) == (0, 0)


def test_history_round_trips_across_multiple_loads(spark, awkward_dir, tmp_path):
    history = Inputs(spark, awkward_dir).history
    store = HistoryStore(spark, str(tmp_path))
    for remainder in (0, 1):
        store.append(history.filter(F.col("id") % 2 == remainder))
        watermarks = store.marks()
    assert_same_rows(store.read().drop("event_date").collect(), history.collect())
    assert values(watermarks) == values(
        history.groupBy("server_id").agg(
            F.max("event_time_utc"), F.max("id"), F.count("*")
        )
    )


def test_read_window_prunes_date_partitions(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    rows = [
        {"id": hours, "server_id": 1, "event_time": at(hours=hours)}
        for hours in (1, 25, 26, 27, 49)
    ]
    store.append(make_df(spark, schemas.HISTORY_SCHEMA, rows))
    # Deliberately corrupt the other date partitions so the read fails if it opens any of their files.
    pruned_files = list(tmp_path.glob("events/*/event_date=2024-04-0[13]/*.parquet"))
    for path in pruned_files:
        path.write_text("not parquet")
    assert len(pruned_files) == 2
    assert column(store.read_window(at(hours=25), at(hours=27)), "id") == [26, 27]


@pytest.mark.parametrize("file_format", FORMATS)
def test_event_files_round_trip_all_fields(spark, data_dir, tmp_path, file_format):
    valid_df = materialize(shred(Inputs(spark, data_dir).records))
    write_event_files(valid_df, str(tmp_path), "timeouts_queries", file_format)
    # These synthetic files are unparseable and must be skipped because they do not match the file name pattern.
    for name in ("Timeouts_queries_1", "old_timeouts_queries"):
        (tmp_path / name).write_text("<event broken")
    fields = ["event_name", "event_time_utc", "result_code", *schemas.EVENT_FIELDS]
    events_df = read_event_files(spark, str(tmp_path), file_format=file_format)
    assert_same_rows(
        events_df.select(fields).collect(), valid_df.select(fields).collect()
    )


@pytest.mark.parametrize("file_format", ["lines", "xml"])
def test_malformed_document_does_not_affect_rest_of_file(spark, tmp_path, file_format):
    # The second document is deliberately malformed (unescaped ampersand).
    documents = [
        make_event_xml(MONDAY, name=name) for name in ("first", "a & b", "third")
    ]
    lines = ["<events>", *documents, "</events>"] if file_format == "xml" else documents
    (tmp_path / "timeouts_queries_0").write_text("\n".join(lines))
    events_df = read_event_files(spark, str(tmp_path), file_format=file_format)
    assert values(events_df, "reason", "object_name") == [
        (None, "first"),
        (None, "third"),
        ("bad_xml", None),
    ]


def test_truncation_at_any_offset_does_not_affect_other_documents(spark, tmp_path):
    # The SQL statements embed synthetic trace XML, and every other document is deliberately truncated.
    def make_document(name, statement):
        indented = make_event_xml(MONDAY, name=name).replace("><data", ">\n <data")
        return indented.replace("exec usp_a", f"<![CDATA[{statement}]]>")

    full_xml = make_document("cut", "a <event> b")
    embedded_xml = f"x\n{make_event_xml(MONDAY, name='quoted')}\n<event>"
    sql_by_name = {
        f"{length:03d}": ("]]", embedded_xml, "plain")[length % 3]
        for length in range(1, len(full_xml))
    }
    documents = [
        text
        for name, sql in sql_by_name.items()
        for text in (full_xml[: int(name)], make_document(name, sql))
    ]
    (tmp_path / "timeouts_queries_0").write_text(
        "\n".join(['<?xml version="1.0"?>', "<events>", *documents, "</events>"])
    )
    events_df = materialize(read_event_files(spark, str(tmp_path), file_format="xml"))
    assert values(
        events_df.filter(F.col("reason").isNull()), "object_name", "sql_text"
    ) == list(sql_by_name.items())
    truncated = sorted(
        text.strip()
        for text in column(events_df.filter(F.col("reason") == "bad_xml"), "event_data")
    )
    assert truncated == sorted(text.strip() for text in documents[::2])


def test_rejects_unknown_file_format(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown event file format"):
        read_event_files(spark, str(tmp_path), file_format="csv")


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = uri_to_path(materialize(spark.range(3)).inputFiles()[0])
        assert scoped_file.exists() and scoped_file.is_relative_to(
            uri_to_path(get_checkpoint_dir(spark))
        )
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert get_checkpoint_dir(session) == "hdfs:///shared"
