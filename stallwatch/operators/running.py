"""Running aggregates that scale to large or skewed groups.

A window function sorts each group in a single task. To avoid that, large groups are first range-partitioned
into slices. Slices are scanned in parallel, each starting from the combined totals of the preceding
slices. The choice of slice boundaries affects only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.layout import get_shuffle_partitions, with_columns_no_inline
from stallwatch.scratch import materialize_and_count

# Session config key for the minimum number of rows that justifies a separate slice.
SLICE_ROWS_SETTING = "spark.stallwatch.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Slice sizes are random, so use several per shuffle partition to balance the load. The cap bounds both broadcasts.
_CUTS_PER_PARTITION = 8
_MAX_CUTS = 50_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two row ranges can be merged."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: ColumnOrName


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum of ``value`` over the preceding rows, defaulting to 0."""
    return RunningAggregate(
        F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right), value
    )


def min_before(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum of ``value`` over the preceding rows, ignoring nulls."""
    return RunningAggregate(F.min, F.least, value)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum of ``value`` over the preceding rows, ignoring nulls."""
    return RunningAggregate(F.max, F.greatest, value)


def get_max_slice_rows(df: DataFrame) -> int:
    """Return the configured number of rows that one task may process before a group is split."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def running(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add ``columns`` that aggregate the rows strictly before each row in its group.

    ``order_by`` is ascending (negate a numeric key for descending order) and should be unique within a group.
    """
    sort_key = F.struct(
        *(as_column(key).alias(f"key{index}") for index, key in enumerate(order_by))
    )
    # Add a constant key so that the joins below have a join key even when ``partition_by`` is empty.
    group_keys = [*partition_by, "_group"]
    keyed, row_count = materialize_and_count(
        df.withColumns({"_position": sort_key, "_group": F.lit(0)})
    )
    num_boundaries = min(
        row_count // get_max_slice_rows(df),
        _CUTS_PER_PARTITION * get_shuffle_partitions(df),
        _MAX_CUTS,
    )
    if num_boundaries:
        sliced = _with_prior_slice_totals(
            _slice(keyed, group_keys, row_count, num_boundaries), group_keys, columns
        )
        group_keys = [*group_keys, "_slice"]
    else:
        sliced = keyed.withColumns({name: F.lit(None) for name in columns})
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return sliced.select(
        *df.columns,
        *(
            spec.combine(
                F.col(name), spec.aggregate(spec.value).over(preceding_window)
            ).alias(name)
            for name, spec in columns.items()
        ),
    )


def _slice(
    df: DataFrame, group_keys: Sequence[str], row_count: int, num_boundaries: int
) -> DataFrame:
    """Split at up to ``num_boundaries`` hash-sampled rows, so each group gets slices in proportion to its size."""
    keys = [*group_keys, "_position"]
    # Downsample to a few times the target count so that each partition does not contribute ``num_boundaries`` rows.
    sampled = df.select(*keys).filter(
        F.xxhash64(*keys) % max(row_count // (4 * num_boundaries), 1) == 0
    )
    boundaries = sampled.orderBy(F.xxhash64(*keys), *keys).limit(num_boundaries)
    group_boundaries = boundaries.groupBy(*group_keys).agg(
        F.sort_array(F.collect_set("_position")).alias("_cuts")
    )
    sliced = null_safe_join(
        df, F.broadcast(group_boundaries), group_keys, "left"
    ).withColumn("_slice", F.lit(0))
    # Binary search for the number of boundaries at or before each row, using one projection per step.
    for power in reversed(range(num_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + 2**power
        boundary_reached = F.get("_cuts", candidate_slice - 1) <= F.col("_position")
        sliced = sliced.withColumn(
            "_slice",
            F.when(boundary_reached, candidate_slice).otherwise(F.col("_slice")),
        )
    return with_columns_no_inline(
        sliced, _continued=F.col("_slice") < F.array_size("_cuts")
    ).drop("_cuts")


def _with_prior_slice_totals(
    sliced: DataFrame, group_keys: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """Add the aggregates of all earlier slices in each row's group. There is one total per slice boundary."""
    slice_totals = (
        sliced.filter("_continued")
        .groupBy(*group_keys, "_slice")
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
    )
    cumulative_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_totals = slice_totals.withColumns(
        {
            name: spec.aggregate(name).over(cumulative_window)
            for name, spec in columns.items()
        }
    )
    prior_totals = prior_totals.withColumn("_slice", F.col("_slice") + 1)
    return null_safe_join(
        sliced, F.broadcast(prior_totals), [*group_keys, "_slice"], "left"
    )
