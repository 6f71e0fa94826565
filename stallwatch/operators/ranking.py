"""Ranking and row numbering without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName
from stallwatch.scratch import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def top_n(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str = "pos",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    Spark applies the limit within each input partition before the shuffle, so even a very large group
    contributes at most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ranked = df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)
    return ranked.withColumn(output_col, F.col(output_col).cast("bigint"))


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, first: int = 1
) -> DataFrame:
    """Number all rows consecutively in the given order, starting at ``first``.

    Range partitions are numbered in parallel. Rows with equal sort keys are also distributed across partitions.
    """
    sorted_df = df.withColumn("_row", F.spark_partition_id()).orderBy(*order_by, "_row")
    return assign_global_row_numbers(
        materialize(with_partition_row_index(sorted_df)), output_col, first
    )[0]


def partition_row_index() -> Column:
    """Return the zero-based row index within each partition. Only rows for which it is evaluated are counted."""
    return F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def with_partition_row_index(
    df: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Add a ``_row`` column that encodes the partition ID and the row index within that partition.

    If ``condition`` is given, only matching rows are indexed and the rest get null.
    """
    row_id = F.monotonically_increasing_id()
    return df.withColumn(
        "_row", row_id if condition is None else F.when(condition, row_id)
    )


def assign_global_row_numbers(
    indexed: DataFrame, output_col: str, first: int = 1
) -> tuple[DataFrame, int]:
    """Number the rows indexed by :func:`with_partition_row_index` consecutively, starting at ``first``.

    Returns the numbered rows and their count. Each index is offset by the total size of the preceding partitions;
    only the partition sizes are collected to the driver. The input must be materialized after indexing so that a
    task retry cannot renumber the rows.
    """
    indexed = indexed.filter(F.col("_row").isNotNull())
    partition_id = F.shiftright("_row", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=first
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return indexed.withColumn(
        output_col, offset + F.col("_row").bitwiseAND(2**_ROW_BITS - 1)
    ).drop("_row"), sum(sizes.values())
