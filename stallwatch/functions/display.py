"""Column formatting helpers for numbers and labels in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column, integer_divide
from stallwatch.functions.clock import SECOND


def to_milliseconds(micros: ColumnOrName) -> Column:
    """Convert microseconds to whole milliseconds, truncating toward zero."""
    return integer_divide(micros, 1000)


def to_seconds(micros: ColumnOrName) -> Column:
    """Convert microseconds to seconds as a decimal with two places, rounding half away from zero."""
    return F.round(as_column(micros).cast("decimal(19,0)") / SECOND, 2)


def format_grouped(number: ColumnOrName, decimals: int = 0) -> Column:
    """Format a number with spaces as thousands separators, e.g. ``1 030.13``."""
    return F.translate(F.format_number(number, decimals), ",", " ")


def format_count(number: ColumnOrName) -> Column:
    """Format an integer with thousands separators. Zero is left blank so that nonzero cells stand out."""
    number = as_column(number)
    return F.when(number == 0, "").otherwise(format_grouped(number))


def display_value(
    text: ColumnOrName, default: str, max_length: int | None = None
) -> Column:
    """Return ``text``, optionally truncated to ``max_length``, or ``default`` if it is null."""
    truncated = (
        as_column(text) if max_length is None else F.substring(text, 1, max_length)
    )
    return F.coalesce(truncated, F.lit(default))
