"""Helpers for controlling partitioning and query plan evaluation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def spread(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan across all cores, unless it already has enough partitions to use most of them.

    A streaming DataFrame has no partition count, so it is returned unchanged unless ``like`` provides a batch
    DataFrame to take the count from.
    """
    reference = df if like is None else like
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if reference.isStreaming or reference.rdd.getNumPartitions() * 2 > cores
        else df.repartition(cores)
    )


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from re-evaluating their expressions.

    Predicate pushdown inlines a projected expression into every predicate that references it. Wrapping the
    expressions in a generator blocks the pushdown.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *other_cols,
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, rows_per_task: int
) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), with a zero-based index in ``index_col``.

    To avoid skew, rows with more than ``rows_per_task`` repeats are split into chunks and repartitioned before
    they are fully exploded.
    """
    last = F.col(count_col) - 1
    is_large = F.col(count_col) > rows_per_task
    chunks = df.where(is_large).withColumn(
        index_col, F.explode(F.sequence(F.lit(0), last, F.lit(rows_per_task)))
    )
    chunks = chunks.repartition(get_shuffle_partitions(df), index_col)
    starts = chunks.unionByName(df.where(~is_large).withColumn(index_col, F.lit(0)))
    return starts.withColumn(
        index_col,
        F.explode(
            F.sequence(index_col, F.least(F.col(index_col) + (rows_per_task - 1), last))
        ),
    )


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame whose rows are embedded in the query plan.

    Unlike a DataFrame created from a Python list, it does not start Python workers.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
