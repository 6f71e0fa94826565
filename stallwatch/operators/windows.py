"""Filter and aggregate history by time window. A window excludes its start and includes its end."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.clock import timestamp_ntz_literal
from stallwatch.operators.crowded_windows import aggregate_overlapping_windows
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.running import get_max_slice_rows
from stallwatch.operators.tallies import MEASURES, WINDOW_KEYS, to_event_aggregates
from stallwatch.scratch import materialize_and_count

# A direct range join is cheapest for a server with at most this many windows, or whose event-window pairs
# fit in at most this many slices.
_SMALL_WINDOW_COUNT = 64
_SMALL_SLICE_COUNT = 1000

# The join key uses the day number modulo this value, which caps the number of rows a window explodes into.
_DAY_CYCLE = 64


def filter_time_window(
    events: DataFrame,
    start: datetime | None,
    end: datetime | None,
    time_col: str = "event_time",
) -> DataFrame:
    """Keep events with ``start < time_col <= end``, pruning by ``event_date`` if present. None means unbounded."""
    # ``event_date`` is local, so it can differ from a UTC window's dates by one day in either direction.
    padding_days = 0 if time_col == "event_time" else 1
    has_event_date = "event_date" in events.columns
    if start is not None:
        events = events.filter(F.col(time_col) > timestamp_ntz_literal(start))
        events = (
            events.filter(
                F.col("event_date")
                >= timestamp_ntz_literal(start).cast("date") - padding_days
            )
            if has_event_date
            else events
        )
    if end is not None:
        events = events.filter(F.col(time_col) <= timestamp_ntz_literal(end))
        events = (
            events.filter(
                F.col("event_date")
                <= timestamp_ntz_literal(end).cast("date") + padding_days
            )
            if has_event_date
            else events
        )
    return events.filter(F.col(time_col).isNotNull())


def aggregate_windows(
    history: DataFrame, windows: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Return partial aggregates for every distinct ``(server_id, window_start, window_end)`` in ``windows``.

    ``grain`` is either empty (totals only) or ``object_name`` plus any other report grain columns. Only the
    time range spanned by the windows is read from history. Servers with both many windows and many events use
    :func:`aggregate_overlapping_windows`.
    """
    windows = windows.filter(F.col("window_start") < F.col("window_end")).select(
        *WINDOW_KEYS
    )
    window_stats = windows.groupBy("server_id").agg(
        F.count("*").alias("windows"),
        F.min("window_start").alias("start"),
        F.max("window_end").alias("end"),
    )
    max_windows, start, end = window_stats.agg(
        F.zeroifnull(F.max("windows")), F.min("start"), F.max("end")
    ).first()
    aggregates = to_event_aggregates(
        filter_time_window(history, start, end) if max_windows else history.limit(0)
    )
    windows = windows.distinct()
    if max_windows <= _SMALL_WINDOW_COUNT:
        return _join_windows(aggregates, windows, grain)
    skew_candidates = window_stats.filter(F.col("windows") > _SMALL_WINDOW_COUNT).join(
        aggregates.groupBy("server_id").count(), "server_id"
    )
    is_skewed = F.col("count") > _SMALL_SLICE_COUNT * get_max_slice_rows(
        history
    ) / F.col("windows")
    skewed_servers, skewed_count = materialize_and_count(
        skew_candidates.filter(is_skewed).select("server_id")
    )
    joined = _join_windows(
        aggregates,
        null_safe_join(windows, skewed_servers, ["server_id"], "left_anti"),
        grain,
    )
    if not skewed_count:
        return joined
    aggregates, windows = (
        null_safe_join(df, skewed_servers, ["server_id"], "left_semi")
        for df in (aggregates, windows)
    )
    return joined.unionByName(
        aggregate_overlapping_windows(aggregates, windows, grain),
        allowMissingColumns=True,
    )


def _day(time_col: str) -> Column:
    return F.unix_date(F.col(time_col).cast("date"))


def _join_windows(
    aggregates: DataFrame, windows: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Range-join aggregates to windows. Adding the day to the join key reduces server skew and avoids most comparisons."""
    first_day = _day("window_start")
    days = F.sequence(
        first_day, F.least(_day("window_end"), first_day + (_DAY_CYCLE - 1))
    )
    window_days = windows.withColumn("day", F.explode(days)).withColumn(
        "day", F.pmod("day", F.lit(_DAY_CYCLE))
    )
    in_window = (F.col("event_time") > F.col("window_start")) & (
        F.col("event_time") <= F.col("window_end")
    )
    return (
        aggregates.withColumn("day", F.pmod(_day("event_time"), F.lit(_DAY_CYCLE)))
        .join(window_days, ["server_id", "day"])
        .filter(in_window)
        .select(*WINDOW_KEYS, *grain, *MEASURES)
    )
