"""Interval containment queries that avoid enumerating interval pairs.

An interval is a row with a ``start``, a later ``end`` and an ``event_id`` that is unique within its group. An
outer interval encloses an inner one if it starts no later and ends no earlier. With thousands of concurrent
requests nearly all pairs match, so a range join would be quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.running import min_before, running, sum_before
from stallwatch.scratch import materialize


def _union_intervals(inner: DataFrame, outer: DataFrame) -> DataFrame:
    tagged = inner.withColumn("is_inner", F.lit(True))
    return tagged.unionByName(
        outer.withColumn("is_inner", F.lit(False)), allowMissingColumns=True
    )


def _latest_end_first() -> list:
    """Return sort keys that place an outer interval before an inner one if and only if it ends no earlier."""
    return [-F.col("end"), "is_inner", "event_id"]


def filter_enclosing_candidates(
    outer: DataFrame, inner: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Keep outer intervals that are at least as long as the shortest inner interval in their group.

    This prunes most requests, which are much shorter.
    """
    duration = F.col("end") - F.col("start")
    min_durations = inner.groupBy(*by).agg(F.min(duration).alias("shortest"))
    return (
        null_safe_join(outer, min_durations, by)
        .filter(duration >= F.col("shortest"))
        .drop("shortest")
    )


def count_enclosing(inner: DataFrame, outer: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the outer intervals that enclose each inner interval in the same group.

    Returns ``(by, event_id, enclosing)``, omitting inner intervals with a count of zero.

    Inner intervals are ranked by start. Each outer interval covers a range of ranks, which is decomposed into
    aligned power-of-two blocks, as in a segment tree. Within a block only the ends need comparing, which is done
    with a running count. The work per interval is logarithmic in the size of the largest rank range.
    """
    starts = inner.select(*by, "event_id", "end", F.col("start").alias("at"))
    bounds = outer.select(
        *by, "event_id", "end", F.explode(F.array("start", "end")).alias("at")
    )
    inner_count = sum_before(F.col("is_inner").cast("int"))
    ranked = materialize(
        running(
            _union_intervals(starts, bounds),
            by,
            ["at", "is_inner", "event_id"],
            rank=inner_count,
        )
    )

    ranges = (
        ranked.filter(~F.col("is_inner"))
        .groupBy(*by, "event_id", "end")
        .agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
        .filter(F.col("low") < F.col("high"))
        .withColumn("top_level", F.length(F.bin(F.col("high") - F.col("low"))) - 1)
    )
    levels = F.explode(F.sequence(F.lit(0), "top_level"))
    # At each level, select the boundary blocks whose siblings lie outside the range.
    first = F.expr("-shiftright(-low, level)")
    stop = F.expr("shiftright(high, level)")
    edge_blocks = F.array_compact(
        F.array(F.when(first % 2 == 1, first), F.when(stop % 2 == 1, stop - 1))
    )
    outer_blocks = (
        ranges.withColumn("level", levels)
        .filter(first < stop)
        .withColumn("block", F.explode(edge_blocks))
    )

    max_levels = ranges.groupBy(*by).agg(F.max("top_level").alias("top_level"))
    inner_blocks = null_safe_join(ranked.filter("is_inner"), max_levels, by).withColumn(
        "level", levels
    )
    inner_blocks = inner_blocks.withColumn("block", F.expr("shiftright(rank, level)"))

    block_keys = [*by, "level", "block"]
    dfs = inner_blocks.select(*block_keys, "event_id", "end"), outer_blocks.select(
        *block_keys, "event_id", "end"
    )
    counted = running(
        _union_intervals(*dfs),
        block_keys,
        _latest_end_first(),
        enclosing=sum_before((~F.col("is_inner")).cast("int")),
    )
    enclosed = counted.filter(F.col("is_inner") & (F.col("enclosing") > 0))
    return enclosed.groupBy(*by, "event_id").agg(F.sum("enclosing").alias("enclosing"))


def find_earliest_enclosing(
    inner: DataFrame, outer: DataFrame, by: Sequence[str], owner_col: str
) -> DataFrame:
    """For each inner interval, find the earliest-starting enclosing interval with a different ``owner_col`` value.

    Returns ``(event_id, earliest)`` for intervals with a match. ``earliest`` is a struct of the outer row; ties
    are broken by the smallest ``event_id``. Two scans in descending end order track the earliest-starting
    candidate and the earliest one with a different owner. The result is always one of these two.
    """
    payload_cols = [
        name for name in outer.columns if name not in (*by, "start", "event_id")
    ]
    candidates = outer.select(
        *by,
        "event_id",
        "end",
        F.struct("start", "event_id", *payload_cols).alias("own"),
    )
    intervals = _union_intervals(
        inner.select(*by, "event_id", "start", "end", owner_col), candidates
    )
    current, best = F.col("own"), F.col("best")
    intervals = running(intervals, by, _latest_end_first(), best=min_before(current))
    # When the current and best intervals have different owners, the later-starting one is a runner-up
    # candidate. The earliest such candidate is the runner-up.
    runner_up_candidate = F.when(
        current[owner_col] != best[owner_col], F.greatest(current, best)
    )
    intervals = running(
        intervals, by, _latest_end_first(), runner_up=min_before(runner_up_candidate)
    )
    earliest = F.when(best[owner_col] != F.col(owner_col), best).otherwise(
        F.col("runner_up")
    )
    enclosed = intervals.filter(
        F.col("is_inner") & (earliest["start"] <= F.col("start"))
    )
    return enclosed.select("event_id", earliest.alias("earliest"))
