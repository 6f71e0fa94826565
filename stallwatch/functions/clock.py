"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Several of Spark's date functions (``date_trunc``, ``date_format``, ``timestamp_diff``) interpret
these values in the session time zone, which shifts them around daylight-saving transitions. The
functions in this module are independent of the session time zone.
"""

from __future__ import annotations

import zoneinfo
from datetime import datetime
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column, integer_divide

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Sentinel values that callers pass for an unspecified start or end.
UNSET_START = datetime(1900, 1, 1)
UNSET_END = datetime(1901, 1, 1)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    if dt.tzinfo is not None:
        raise ValueError(f"Expected a time without a zone, got {dt}.")
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00."""
    return integer_divide(
        as_column(timestamp) - timestamp_ntz_literal(EPOCH), F.expr(_MICROSECOND)
    )


def add_micros(timestamp: ColumnOrName, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``timestamp``."""
    return as_column(timestamp) + F.expr(_MICROSECOND) * micros


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return add_micros(timestamp_ntz_literal(EPOCH), as_column(micros))


def to_local_time(utc: ColumnOrName, offset_minutes: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time using a fixed offset."""
    return add_micros(utc, as_column(offset_minutes).cast("bigint") * MINUTE)


def to_zone_time(utc: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time using the named time zone's rules at that instant."""
    return F.convert_timezone(F.lit("UTC"), as_column(zone), utc)


@cache
def _iana_names() -> str:
    return " ".join(sorted(zoneinfo.available_timezones()))


def iana_zone_or_null(zone: ColumnOrName) -> Column:
    """Return ``zone`` if it exactly matches an IANA time zone that Spark supports, otherwise null.

    Spark on its own also accepts offsets and ambiguous abbreviations, and fails on unrecognised values.
    """
    zone = as_column(zone)
    is_iana_zone = F.array_contains(F.split(F.lit(_iana_names()), " "), zone)
    dummy_timestamp_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return F.when(
        is_iana_zone & F.try_make_timestamp(*dummy_timestamp_parts, zone).isNotNull(),
        zone,
    )


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour of the day as two digits, 00 to 23."""
    return F.lpad(as_column(hour).cast("string"), 2, "0")


def format_time(timestamp: ColumnOrName, date_only: bool = False) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds, or as a date if ``date_only``."""
    return F.substring(as_column(timestamp).cast("string"), 1, 10 if date_only else 19)


def resolve_window(
    start: ColumnOrName, end: ColumnOrName, now: ColumnOrName
) -> dict[str, Column]:
    """Return ``window_start`` and ``window_end``. If unset, start defaults to a day before ``now`` and end to ``now``."""
    return {
        "window_start": F.coalesce(
            F.nullif(start, timestamp_ntz_literal(UNSET_START)), add_micros(now, -DAY)
        ),
        "window_end": F.coalesce(F.nullif(end, timestamp_ntz_literal(UNSET_END)), now),
    }
