"""Weekly run schedule that divides local time into report periods."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column
from stallwatch.functions.clock import HOUR, add_micros, timestamp_ntz_literal

_REFERENCE_MONDAY = datetime(1970, 1, 5)
_HOURS_PER_WEEK = 7 * 24


def _lookup_by_index(values: Iterable[int], index: Column) -> Column:
    return F.get(F.expr(f"array({', '.join(map(str, values))})"), index.cast("int"))


@dataclass(frozen=True)
class Schedule:
    """A weekly schedule that runs on the hour at the given ``hours`` and ``weekdays`` (Monday is 0).

    A period spans from one run (exclusive) to the next (inclusive). Periods are numbered
    consecutively, so the period before ``n`` is ``n - 1``, even across a weekend.
    """

    hours: tuple[int, ...] = (6, 16)
    weekdays: tuple[int, ...] = (0, 1, 2, 3, 4)

    def __post_init__(self) -> None:
        if not self.hours or not set(self.hours) <= set(range(24)):
            raise ValueError("A schedule needs at least one hour, each from 0 to 23.")
        if not self.weekdays or not set(self.weekdays) <= set(range(7)):
            raise ValueError("A schedule needs at least one weekday, each from 0 to 6.")

    @property
    def _runs(self) -> list[int]:
        """Sorted weekly run times, in hours since Monday 00:00."""
        return sorted({24 * day + hour for day in self.weekdays for hour in self.hours})

    def period(self, local_time: ColumnOrName) -> Column:
        """Return the number of the period that ends with the first run at or after ``local_time``."""
        runs = self._runs
        prev_instant = add_micros(local_time, -1)
        days = F.datediff(prev_instant.cast("date"), F.lit(_REFERENCE_MONDAY.date()))
        elapsed_runs = [bisect_right(runs, hour) for hour in range(_HOURS_PER_WEEK)]
        return F.floor(days / 7) * len(runs) + _lookup_by_index(
            elapsed_runs, F.pmod(days, 7) * 24 + F.hour(prev_instant)
        )

    def running_after(self, local_time: ColumnOrName) -> Column:
        """Return the number of the first period that ends strictly after ``local_time``."""
        return self.period(add_micros(local_time, 1))

    def end(self, period: ColumnOrName) -> Column:
        """Return the period's inclusive end, the time of its scheduled run."""
        runs, period = self._runs, as_column(period)
        hours = F.floor(period / len(runs)) * _HOURS_PER_WEEK + _lookup_by_index(
            runs, F.pmod(period, len(runs))
        )
        return add_micros(timestamp_ntz_literal(_REFERENCE_MONDAY), hours * HOUR)

    def start(self, period: ColumnOrName) -> Column:
        """Return the period's exclusive start, the time of the previous run."""
        return self.end(as_column(period) - 1)


WORKDAYS = Schedule()
