"""Helpers for building test data and comparing results."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwatch import schemas
from stallwatch.operators.running import SLICE_ROWS_SETTING

MONDAY = datetime(2024, 4, 1)

# Treats a few dozen rows as an oversized group, so that small inputs exercise the skew-handling code paths.
SMALL_SLICE_CONF = {SLICE_ROWS_SETTING: "20"}

TABLE_SCHEMAS = {
    "request_completions": schemas.COMPLETION_SCHEMA,
    "trace_events": schemas.TRACE_RECORD_SCHEMA,
    "timeout_history": schemas.HISTORY_SCHEMA,
    "exception_rules": schemas.RULE_SCHEMA,
    "rule_drafts": schemas.RULE_DRAFT_SCHEMA,
    "monitored_servers": schemas.SERVER_SCHEMA,
    "report_requests": schemas.REPORT_REQUEST_SCHEMA,
}


def at(**offset):
    """Return the timestamp at the given offset from Monday, 1 April 2024, 00:00."""
    return MONDAY + timedelta(**offset)


def _to_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, schema, rows=()):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_parquet_file(path, schema, rows):
    """Write dicts to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(f"{data_dir}/{name}.parquet", schema, tables.pop(name, ()))
    assert not tables, f"unknown tables: {sorted(tables)}"
    return str(data_dir)


@contextmanager
def stopped_at(target, method):
    """Simulate a job interruption by patching ``method`` of ``target`` to raise, and expect the block to fail."""
    with mock.patch.object(
        target, method, side_effect=OSError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield


def physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def values(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column(df, name):
    """Collect the values of one column as a sorted list."""
    return [value for (value,) in values(df, name)]


def make_event_xml(
    time,
    text="exec usp_a",
    name="usp_a",
    username="app",
    database="shop",
    duration=30_000_000,
):
    """Build the event XML for a timed-out procedure call."""
    timestamp_attr = f' timestamp="{time.isoformat()}Z"' if time else ""
    data = {"duration": duration, "object_name": name, "statement": escape(text)}
    actions = {"username": username, "database_name": database}
    nodes = [
        f'<data name="{key}"><value>{value}</value></data>'
        for key, value in data.items()
    ]
    nodes.append('<data name="result"><value>2</value><text>Abort</text></data>')
    nodes += [
        f'<action name="{key}"><value>{value}</value></action>'
        for key, value in actions.items()
    ]
    return f'<event name="rpc_completed"{timestamp_attr}>{"".join(nodes)}</event>'


def record(record_id, time, server_id=1, written_at=None, **fields):
    """Build a trace record that belongs to a timeout capture file."""
    return {
        "record_id": record_id,
        "server_id": server_id,
        "file_name": "timeouts_queries_0.xml",
        "written_at": written_at or time or MONDAY,
        "event_name": schemas.RPC_EVENT,
        "event_data": make_event_xml(time, **fields),
    }


def server(server_id=1, **overrides):
    """Build a monitored server row. The email address is fictitious."""
    defaults = {
        "time_zone": "UTC",
        "utc_offset_minutes": 0,
        "threshold": 0,
        "recipients": "dba@example.org",
    }
    return {
        "server_id": server_id,
        "server_name": f"DB{server_id}",
        "mail_profile": "relay",
        **defaults,
        **overrides,
    }


def make_exception_rule(pattern, rule_id=1, username="app", database="shop"):
    """Build an exception rule, defaulting to the same user and database as :func:`record`."""
    return {
        "id": rule_id,
        "sql_text": pattern,
        "username": username,
        "database_name": database,
    }


def completion(event_id, ended, result_code=schemas.TIMEOUT, seconds=30, **fields):
    """Build a request completion event for a procedure call."""
    return {
        "event_id": event_id,
        "server_id": 1,
        "logged_at": ended or MONDAY,
        "event_name": schemas.RPC_EVENT,
        "event_time_utc": ended,
        "result_code": result_code,
        "duration": int(seconds * 1_000_000),
        "object_name": "usp_a",
        "sql_text": "exec usp_a",
        "username": "app",
        "database_name": "shop",
        "client_hostname": "web1",
        **fields,
    }


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _to_multiset(rows):
    return Counter(
        tuple(float(f"{v:.11g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to 11 significant digits."""
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}; {len(extra)} unexpected: {extra[:3]}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame's columns and rows match the SQL result, and return the row count."""
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)
    return len(rows)
