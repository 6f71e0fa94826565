"""Common patterns in the SQL text of timed-out statements."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, digest, let, trimmed
from stallwatch.functions.sql_text import (
    fingerprint,
    extract_named_arguments,
    extract_table_names,
)
from stallwatch.operators.joins import probably_in
from stallwatch.operators.layout import spread
from stallwatch.operators.ranking import top_n
from stallwatch.scratch import materialize
from stallwatch.sources.inputs import Inputs

_HASH_BUCKETS = 2**16


def group_by_fingerprint(history: DataFrame) -> DataFrame:
    """Aggregate timeouts by statement fingerprint, including distinct counts of SQL texts and servers."""
    statements = spread(
        history.dropna(subset="sql_text").select(
            "id", "server_id", "duration", "sql_text"
        )
    )
    variants = statements.groupBy(
        fingerprint("sql_text").alias("fingerprint"),
        digest("sql_text").alias("variant"),
        "server_id",
    ).agg(
        F.count("*").alias("timeouts"),
        F.sum("duration").alias("duration"),
        F.min("id").alias("id"),
    )
    return variants.groupBy("fingerprint").agg(
        F.sum("timeouts").alias("timeouts"),
        F.count_distinct("variant").alias("variants"),
        F.count_distinct("server_id").alias("servers"),
        F.sum("duration").alias("sum_duration"),
        F.min("id").alias("example_id"),
    )


def extract_first_arguments(sql_text: ColumnOrName) -> Column:
    """Extract a call's named arguments, keeping the first ``value`` for each ``parameter``."""

    def deduplicate_arguments(arguments: Column) -> Column:
        names = arguments["parameter"]
        return F.filter(
            arguments,
            lambda argument, index: F.array_position(names, argument["parameter"])
            == index + 1,
        )

    return let(extract_named_arguments(sql_text), deduplicate_arguments)


def frequent_arguments(history: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most frequent values per procedure parameter, with their share of that parameter's timeouts."""
    calls = (
        history.filter(F.col("query_type") == "rpc")
        .select(trimmed("object_name"), "sql_text")
        .dropna()
    )
    parameter_keys = ["object_name", "parameter"]
    arguments = spread(calls).select(
        "object_name", F.inline(extract_first_arguments("sql_text"))
    )
    value_counts = materialize(
        arguments.groupBy(*parameter_keys, "value").agg(F.count("*").alias("timeouts"))
    )
    totals = value_counts.groupBy(*parameter_keys).agg(F.sum("timeouts").alias("total"))
    return (
        top_n(value_counts, parameter_keys, [F.desc("timeouts"), "value"], n)
        .join(totals, parameter_keys)
        .select(
            *parameter_keys,
            "pos",
            "value",
            "timeouts",
            (F.col("timeouts") / F.col("total")).alias("share"),
        )
    )


def count_table_references(history: DataFrame) -> DataFrame:
    """Count the timed-out batches that reference each table, per database. Aliases are not resolved."""
    batches = history.filter(F.col("query_type") == "batch").select(
        "server_id", "database_name", "duration", "sql_text"
    )
    return (
        spread(batches)
        .withColumn("table_name", F.explode(extract_table_names("sql_text")))
        .groupBy(trimmed("database_name"), "table_name")
        .agg(
            F.count("*").alias("timeouts"),
            F.count_distinct("server_id").alias("servers"),
            F.sum("duration").alias("sum_duration"),
        )
    )


def find_frequent_statements(
    history: DataFrame, share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Find exact SQL texts that make up at least ``share`` of all statements, without shuffling the long tail.

    The first pass counts texts in a fixed number of hash buckets. A frequent text is always in a frequent bucket, and
    there are at most ``1 / share`` of those. The second pass computes exact counts for only the texts in those buckets.
    """
    texts = history.select(trimmed("sql_text")).dropna()
    bucket = F.pmod(F.xxhash64("sql_text"), F.lit(_HASH_BUCKETS))
    bucket_counts = texts.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("rows")
    )
    is_frequent = (
        F.col("rows") * share.denominator >= F.col("total_rows") * share.numerator
    )
    frequent_buckets = (
        bucket_counts.withColumn(
            "total_rows", bucket_counts.agg(F.sum("rows")).scalar()
        )
        .filter(is_frequent)
        .drop("rows")
    )
    return (
        texts.join(F.broadcast(frequent_buckets), bucket == F.col("bucket"))
        .groupBy("sql_text", "total_rows")
        .agg(F.count("*").alias("rows"))
        .filter(is_frequent)
        .select("sql_text", F.col("rows").alias("approx_timeouts"), "total_rows")
    )


def sample_examples(
    history: DataFrame, size: int = 3, min_population: int = 10, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of full statements for each object with at least ``min_population`` statements.

    Rows are sampled by a seeded hash of their id, so the result is independent of input order and partitioning. Only
    ids are ranked; the SQL text is joined back for the sampled rows.
    """
    statements = history.select(
        trimmed("object_name"), "id", "server_id", "sql_text"
    ).dropna()
    ids = materialize(statements.select("object_name", "id"))
    object_counts = ids.groupBy("object_name").agg(F.count("*").alias("population"))
    sampled_ids = top_n(
        ids, ["object_name"], [F.xxhash64(F.lit(seed), "id"), "id"], size, "sample_no"
    )
    eligible_samples = materialize(
        sampled_ids.join(
            object_counts.filter(F.col("population") >= min_population), "object_name"
        )
    )
    texts = probably_in(
        statements.drop("object_name"), "id", eligible_samples.select("id")
    )
    return eligible_samples.join(texts, "id").select(
        "object_name", "sample_no", "population", "id", "server_id", "sql_text"
    )


def statement_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group timeouts by statement fingerprint to reveal queries split across many names by differing literals."""
    return group_by_fingerprint(Inputs(spark, data_dir).history)


def hot_parameter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the argument values with the most timeouts per procedure, which may indicate a parameter-sensitive plan."""
    return frequent_arguments(Inputs(spark, data_dir).history)


def tables_in_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables referenced by timed-out batches, to guide index and lock tuning."""
    return count_table_references(Inputs(spark, data_dir).history)


def approx_heavy_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the statement texts, literals included, that make up 0.2% or more of all timeouts."""
    return find_frequent_statements(Inputs(spark, data_dir).history)


def sample_example_timeouts(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Sample three full statements per recurring object so developers can reproduce the timeouts."""
    return sample_examples(Inputs(spark, data_dir).history, seed=seed)
