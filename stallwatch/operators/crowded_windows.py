"""Exact report aggregates for many overlapping windows on one server, without a range join of events to windows.

1. Number each server's partial aggregates in time order, which turns each window into a range of row numbers.
2. Group ranges of similar position and length. Counts over the inner range that all members share and the outer
   range that covers them all give lower and upper bounds, which prune names that cannot reach a member's top ten.
3. Compute the measures of the remaining names as differences of prefix sums at the two endpoints of each range.

A row falls in about a dozen outer ranges per power of two in range length, regardless of the number of windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.ranking import top_n
from stallwatch.operators.reports import HOURS, TOP_SIZE
from stallwatch.operators.running import running, sum_before
from stallwatch.operators.tallies import (
    COSTS,
    MEASURES,
    WINDOW_KEYS,
    split_for_summing,
    merge_aggregates,
    wide_sum,
)
from stallwatch.scratch import materialize

# A range group's inner range spans cells ``first`` to ``beyond - 1``, of ``2 ** level`` rows each. Its outer range
# has one more cell at each end.
_RANGE_GROUP_KEYS = ("server_id", "level", "first", "beyond")


def aggregate_overlapping_windows(
    aggregates: DataFrame, windows: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Return aggregates at ``grain`` that give each window's exact total, top ten and timeline.

    Events of pruned names are rolled up into one row with a null name, which contributes only to the total.
    """
    aggregates, ranges = _index_window_ranges(
        merge_aggregates(aggregates, ["server_id", "event_time", *grain]),
        windows,
        grain,
    )
    totals = ranges.select(*WINDOW_KEYS, "events")
    if not grain:
        return totals
    keys = [key for key in grain if key != "hour"]
    groups = aggregates.select("server_id", *keys).distinct()
    candidates = null_safe_join(
        _find_top_candidates(aggregates, ranges.drop("events"), keys),
        groups,
        ["server_id", "object_name"],
    )
    sums = materialize(_sum_ranges(aggregates, candidates, keys, "hour" in grain))
    pruned_totals = (
        totals.union(sums.select(*WINDOW_KEYS, -F.col("events")))
        .groupBy(*WINDOW_KEYS)
        .agg(F.sum("events").alias("events"))
        .filter(F.col("events") > 0)
    )
    return (_split_by_hour(sums) if "hour" in grain else sums).unionByName(
        pruned_totals, allowMissingColumns=True
    )


def _index_window_ranges(
    aggregates: DataFrame, windows: DataFrame, grain: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered aggregates, and each non-empty window as ``low <= number < high`` with its event count."""
    endpoints = windows.withColumn(
        "event_time", F.explode(F.array("window_start", "window_end"))
    )
    is_aggregate = F.col("window_end").isNull()
    numbered = materialize(
        running(
            aggregates.unionByName(endpoints, allowMissingColumns=True),
            ["server_id"],
            ["event_time", "window_end", "window_start", *grain],
            number=sum_before(is_aggregate.cast("int")),
            earlier=sum_before("events"),
        )
    )
    ranges = (
        numbered.filter(~is_aggregate)
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.min("number").alias("low"),
            F.max("number").alias("high"),
            (F.max("earlier") - F.min("earlier")).alias("events"),
        )
    )
    return numbered.filter(is_aggregate).select(
        *aggregates.columns, "number"
    ), ranges.filter(F.col("events") > 0)


def _find_top_candidates(
    aggregates: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair each range with every ``object_name`` that may appear in either of its two top-ten tables.

    The ten highest lower bounds (``certain``, a name's largest group count in the inner range) set a threshold. A
    name whose upper bound (``possible``, its total in the outer range) ranks below that threshold trails those ten
    names in every window of the range group, whether ranked by ``keys`` or by name.
    """
    level = F.greatest(F.length(F.bin(F.col("high") - F.col("low"))) - 2, F.lit(0))
    inner_range = {
        "first": F.expr("-shiftright(-low, level)"),
        "beyond": F.expr("shiftright(high, level)"),
    }
    ranges = materialize(ranges.withColumn("level", level).withColumns(inner_range))
    levels = ranges.groupBy("server_id").agg(F.collect_set("level").alias("levels"))
    cell_counts = (
        null_safe_join(aggregates, levels, ["server_id"])
        .withColumn("level", F.explode("levels"))
        .groupBy(
            "server_id", "level", F.expr("shiftright(number, level) AS cell"), *keys
        )
        .agg(F.sum("events").alias("events"))
    )
    start = F.col("first")
    end = F.col("beyond")
    name = F.col("object_name")
    outer_cells = (
        ranges.select(*_RANGE_GROUP_KEYS)
        .distinct()
        .withColumn("cell", F.explode(F.sequence(start - 1, end)))
    )
    inner_events = F.when(
        F.col("cell").between(start, end - 1), F.col("events")
    ).otherwise(0)
    count_bounds = materialize(
        cell_counts.join(outer_cells, ["server_id", "level", "cell"])
        .groupBy(*_RANGE_GROUP_KEYS, *keys)
        .agg(F.sum(inner_events).alias("certain"), F.sum("events").alias("possible"))
        .groupBy(*_RANGE_GROUP_KEYS, name)
        .agg(F.max("certain").alias("certain"), F.sum("possible").alias("possible"))
    )

    def sort_key(count_col: str) -> Column:
        return F.struct((-F.col(count_col)).alias("rarity"), name)

    top_names = top_n(
        count_bounds.filter(name.isNotNull()),
        _RANGE_GROUP_KEYS,
        [F.desc("certain"), name],
        TOP_SIZE,
    )
    thresholds = top_names.filter(F.col("pos") == TOP_SIZE).select(
        *_RANGE_GROUP_KEYS, sort_key("certain").alias("bar")
    )
    is_candidate = (
        F.col("bar").isNull() | name.isNull() | (sort_key("possible") <= F.col("bar"))
    )
    candidates = null_safe_join(
        count_bounds, thresholds, _RANGE_GROUP_KEYS, "left"
    ).filter(is_candidate)
    return null_safe_join(ranges, candidates, _RANGE_GROUP_KEYS).select(
        *WINDOW_KEYS, "low", "high", name
    )


def _sum_ranges(
    aggregates: DataFrame, candidates: DataFrame, keys: Sequence[str], by_hour: bool
) -> DataFrame:
    """Sum the measures of each candidate group and range that has events; ``by_hour`` adds 24 counts as ``hours``."""
    exprs = {name: name for name in MEASURES if name not in COSTS}
    # A prefix sum can overflow 64 bits even when no window's sum does, and a sum of only nulls must stay null.
    for name in COSTS:
        exprs |= split_for_summing(name)
    if by_hour:
        exprs |= {f"hour_{hour}": f"if(hour = {hour}, events, null)" for hour in HOURS}
    terms = aggregates.selectExpr(
        "server_id",
        *keys,
        "number",
        *(f"{expr} AS {name}" for name, expr in exprs.items()),
    )
    endpoints = candidates.select(
        *WINDOW_KEYS,
        *keys,
        F.posexplode(F.array("low", "high")).alias("is_high", "number"),
    )
    sums = (
        running(
            terms.unionByName(endpoints, allowMissingColumns=True),
            ["server_id", *keys],
            ["number", F.col("is_high").isNull(), "window_start", "window_end"],
            **{f"{name}_before": sum_before(name) for name in exprs},
        )
        .filter(F.col("is_high").isNotNull())
        .groupBy(*WINDOW_KEYS, *keys)
        .agg(
            *(
                F.expr(f"sum(if(is_high = 1, {name}_before, -{name}_before)) AS {name}")
                for name in exprs
            )
        )
        .filter(F.col("events") > 0)
        .withColumns({name: wide_sum(name).cast("bigint") for name in COSTS})
    )
    hours = (
        [F.array(*(f"hour_{hour}" for hour in HOURS)).alias("hours")] if by_hour else []
    )
    return sums.select(*WINDOW_KEYS, *keys, *MEASURES, *hours)


def _split_by_hour(sums: DataFrame) -> DataFrame:
    """Explode into hourly event counts. Reports never split the other measures by hour, so one row holds them."""
    hourly = sums.drop("events").select(
        "*", F.posexplode("hours").alias("hour", "events")
    )
    is_peak_hour = F.col("hour") + 1 == F.array_position("hours", F.array_max("hours"))
    other_measures = {
        name: F.when(is_peak_hour, F.col(name)) for name in MEASURES if name != "events"
    }
    return hourly.filter(F.col("events") > 0).withColumns(other_measures).drop("hours")
