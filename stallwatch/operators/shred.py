"""Parse XML trace records into typed event columns."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.events import (
    switch_on_event_kind,
    derive_object_name,
    is_request,
    is_timeout,
)
from stallwatch.operators.layout import spread, with_columns_no_inline
from stallwatch.operators.node_texts import (
    TEXT_FIELDS,
    document_texts,
    extract_node_texts,
)
from stallwatch.schemas import CAPTURE_FILE_PREFIX, METRICS

# Maps each integer column to its source XML node and data type.
_NUMERIC_FIELDS = {
    **{metric: (metric, "bigint") for metric in METRICS},
    "result_code": ("result", "int"),
    "transaction_id": ("transaction_id", "bigint"),
    "session_id": ("session_id", "int"),
}

# These patterns are stricter than Spark's casts, which trim whitespace, for example.
_NON_INTEGER_CHAR = r"[^0-9+-]"
_TIMESTAMP = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,7})?)Z\z"


def _text(name: str) -> Column:
    return F.expr(f"_texts[{TEXT_FIELDS.index(name)}]")


def _with_fields(records: DataFrame, texts: Column) -> DataFrame:
    """Add the typed fields parsed from ``texts``, and an error ``reason`` for malformed records."""
    df = with_columns_no_inline(records, _texts=texts)
    if "event_name" not in records.columns:
        df = df.withColumn("event_name", _text("name"))
    return df.withColumns(_fields()).drop("_texts")


@cache
def _fields() -> dict[str, Column]:
    """Build the field expressions. Cached because this takes about as long as decoding a small batch."""
    event_time = F.regexp_extract(_text("timestamp"), _TIMESTAMP, 1).try_cast(
        "timestamp_ntz"
    )
    raw_numbers = [_text(node) for node, _ in _NUMERIC_FIELDS.values()]
    parsed_numbers = {
        column: _text(node).try_cast(data_type)
        for column, (node, data_type) in _NUMERIC_FIELDS.items()
    }
    cast_failures = F.zip_with(
        F.array(*raw_numbers),
        F.array(*parsed_numbers.values()),
        lambda raw, parsed: raw.isNotNull() & parsed.isNull(),
    )
    reason = (
        F.when(F.col("_texts").isNull(), "bad_xml")
        .when(_text("timestamp").isNotNull() & event_time.isNull(), "bad_timestamp")
        .when(
            F.array_contains(cast_failures, True)
            | F.concat_ws("", *raw_numbers).rlike(_NON_INTEGER_CHAR),
            "bad_number",
        )
    )
    return {
        "event_time_utc": event_time,
        **parsed_numbers,
        "result": _text("result_label"),
        **{
            name: _text(name)
            for name in ("username", "database_name", "client_hostname")
        },
        "query_type": switch_on_event_kind(F.lit("rpc"), F.lit("batch")),
        "sql_text": switch_on_event_kind(_text("statement"), _text("batch_text")),
        "object_name": derive_object_name(_text("object_name"), _text("batch_text")),
        "reason": reason,
    }


@cache
def _record_texts() -> Column:
    return extract_node_texts("event_data")


def decode(records: DataFrame) -> DataFrame:
    """Parse the ``event_data`` of trace records, returning one row per input row with a ``reason`` if it is malformed.

    A missing node yields null and is not an error. The reason is ``bad_xml``, or ``bad_timestamp`` or
    ``bad_number`` when a value is present but invalid for its type. If there is no ``event_name`` column, the name
    is read from the XML document.
    """
    return _with_fields(spread(records), _record_texts())


def extract_fields(parsed: DataFrame) -> DataFrame:
    """Extract the same fields as :func:`decode` from records whose ``document`` is already parsed."""
    return _with_fields(parsed, document_texts("document"))


def shred(records: DataFrame) -> DataFrame:
    """Parse trace records into typed fields, dropping malformed records."""
    return decode(records).filter(F.col("reason").isNull()).drop("reason")


def in_capture_file() -> Column:
    """Return whether a record comes from the timeout capture rather than another trace in the same folder."""
    return F.col("file_name").startswith(CAPTURE_FILE_PREFIX)


def captured_events(records: DataFrame) -> DataFrame:
    """Return the valid, parsed records from timeout capture files. Other files are filtered out before parsing."""
    return shred(records.filter(in_capture_file()))


def filter_timeouts(events: DataFrame) -> DataFrame:
    """Keep aborted procedure calls and batches."""
    return events.filter(is_request() & is_timeout())
