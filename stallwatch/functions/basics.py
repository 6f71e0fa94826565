"""General-purpose column expressions used throughout the library."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def trimmed(name: str) -> Column:
    """Trim trailing spaces from a string key to match the database's comparison semantics, keeping the column name."""
    return F.rtrim(name).alias(name)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow when cross-multiplying to compare ratios exactly."""
    return as_column(left).cast("decimal(19,0)") * as_column(right).cast(
        "decimal(19,0)"
    )


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def digest(*col_names: str) -> Column:
    """Hash string and integer columns with SHA-256, for use as a compact shuffle key in place of long strings.

    Values are hashed in full, and null hashes differently from the empty string.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*col_names)), 256))
