"""Segments (combinations of server, database, user, client and query) with elevated timeout rates."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import exact_product, trimmed
from stallwatch.functions.events import is_timeout
from stallwatch.operators.feed import distinct_requests
from stallwatch.operators.joins import probably_in, salted_join
from stallwatch.operators.layout import get_shuffle_partitions
from stallwatch.scratch import materialize, materialize_and_count
from stallwatch.sources.inputs import Inputs

DIMENSIONS = ("server_id", "database_name", "username", "client_hostname", "query_hash")

# Each cell (requests grouped by all dimensions) explodes into up to 32 segments. Spark sizes tasks by input bytes
# and does not account for this fan-out, so cells are repartitioned by row count.
_CELLS_PER_TASK = 50_000


def _explode_segments(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per segment containing it, with null in the unconstrained dimensions."""
    wildcard = F.lit(None)
    for dim in DIMENSIONS:
        dim_values = F.when(F.col(dim).isNull(), F.array(wildcard)).otherwise(
            F.array(dim, wildcard)
        )
        cells = cells.withColumn(dim, F.explode(dim_values))
    return cells


def _frequent_segments(cells: DataFrame, min_timeouts: int) -> DataFrame:
    """Sum ``requests`` and ``timeouts`` for segments with at least ``min_timeouts``, pruning rare segments early.

    The first pass sums only timeouts by segment hash. Collisions can only raise a sum, so there are no false negatives.
    The second pass groups the remaining candidates by their dimension values, so the final counts are exact.
    """
    cells, cell_count = materialize_and_count(cells)
    num_partitions = max(
        get_shuffle_partitions(cells), math.ceil(cell_count / _CELLS_PER_TASK)
    )
    # Adjacent cells share many segments, so range partitioning reduces per-task aggregation state and shuffle size.
    exploded = _explode_segments(cells.repartitionByRange(num_partitions, *DIMENSIONS))
    request_sum = F.sum("requests").alias("requests")
    timeout_sum = F.sum("timeouts").alias("timeouts")
    segment_hash = F.xxhash64(*DIMENSIONS)
    is_frequent = F.col("timeouts") >= min_timeouts
    first_pass_rows = (
        exploded.filter(F.col("timeouts") > 0) if min_timeouts > 0 else exploded
    )
    candidate_hashes = (
        first_pass_rows.groupBy(segment_hash.alias("code"))
        .agg(timeout_sum)
        .filter(is_frequent)
        .select("code")
    )
    return (
        probably_in(exploded, segment_hash, candidate_hashes)
        .groupBy(*DIMENSIONS)
        .agg(request_sum, timeout_sum)
        .filter(is_frequent)
    )


def find_risky_segments(
    completions: DataFrame, min_timeouts: int = 10, lift: Fraction = Fraction(3, 2)
) -> DataFrame:
    """Find segments with at least ``min_timeouts`` and a timeout rate at least ``lift`` times that of every parent.

    A segment constrains a subset of ``DIMENSIONS`` and is null in the rest; a parent constrains one fewer. Null values
    cannot be constraints. A parent has at least as many timeouts as its child, so rare segments are pruned before joining.
    """
    text_cols = map(trimmed, DIMENSIONS[1:4])
    query_hash = F.nullifzero("query_hash").alias("query_hash")
    requests = distinct_requests(
        completions, "server_id", *text_cols, query_hash, "result_code"
    )
    count_exprs = F.count("*").alias("requests"), F.count_if(is_timeout()).alias(
        "timeouts"
    )
    cells = requests.groupBy(*DIMENSIONS).agg(*count_exprs)
    segments = materialize(_frequent_segments(cells, min_timeouts))

    parent_keys = []
    for dropped_dim in DIMENSIONS:
        parent_cols = (
            F.when(F.lit(dim != dropped_dim), F.col(dim)).alias(dim)
            for dim in DIMENSIONS
        )
        parent_keys.append(
            F.when(F.col(dropped_dim).isNotNull(), F.struct(*parent_cols))
        )
    children = segments.withColumn(
        "parent", F.explode(F.array_compact(F.array(*parent_keys)))
    )
    parents = segments.select(F.struct(*DIMENSIONS), "requests", "timeouts")
    parents = parents.toDF("parent", "all_requests", "all_timeouts")
    parent_rate = F.col("all_timeouts") / F.col("all_requests")
    scaled_timeouts = exact_product(
        F.col("timeouts") * lift.denominator, "all_requests"
    )
    meets_lift = scaled_timeouts >= exact_product(
        F.col("all_timeouts") * lift.numerator, "requests"
    )
    return (
        salted_join(children, parents, ["parent"], F.struct(*DIMENSIONS), "inner")
        .groupBy(
            *DIMENSIONS,
            "requests",
            "timeouts",
            (F.col("timeouts") / F.col("requests")).alias("timeout_rate"),
        )
        .agg(
            F.max(parent_rate).alias("parent_rate"),
            F.bool_and(meets_lift).alias("risky"),
        )
        .filter("risky")
        .drop("risky")
    )


def risky_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find server, database, user, client and query combinations with much higher timeout rates than their parents."""
    return find_risky_segments(Inputs(spark, data_dir).completions)
