"""Exception rule maintenance: add rules, preview drafts and find unused rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwatch.functions.patterns import contains_pattern
from stallwatch.operators.rules import (
    RULE_FIELDS,
    compile_rules,
    flag_exceptions,
    in_rule_scope,
    rule_matches,
    suppress_exceptions,
)
from stallwatch.operators.shred import captured_events
from stallwatch.scratch import new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.rule_book import RuleStore


def compute_rule_usage(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the distinct records each rule matches, both in total and exclusively.

    A rule is ``unused`` if it has no matches, ``covered`` if other rules match all its records, and ``needed``
    otherwise.
    """
    matches = (
        events.join(compile_rules(rules), rule_matches())
        .select("record_id", "rule_id", "server_id", "event_time_utc")
        .distinct()
        .withColumn("rules", F.count("*").over(Window.partitionBy("record_id")))
    )
    usage = matches.groupBy("rule_id").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("rules") == 1).alias("sole_matches"),
        F.count_distinct("server_id").alias("servers"),
        F.max("event_time_utc").alias("last_match_utc"),
    )
    status = (
        F.when(F.col("matches") == 0, "unused")
        .when(F.col("sole_matches") == 0, "covered")
        .otherwise("needed")
    )
    return (
        rules.select(F.col("id").alias("rule_id"))
        .join(usage, "rule_id", "left")
        .fillna(0, ["matches", "sole_matches", "servers"])
        .withColumn("status", status)
    )


def preview_drafts(
    drafts: DataFrame, rules: DataFrame, history: DataFrame
) -> DataFrame:
    """Count in-scope rows, matches, and matches not covered by ``rules`` for each complete draft independently."""
    drafts = drafts.dropna(subset=RULE_FIELDS)
    is_match = F.col("matched")
    in_scope_events = flag_exceptions(history, rules).join(
        compile_rules(drafts, "draft_id"), in_rule_scope()
    )
    partial_counts = (
        in_scope_events.withColumn(
            "matched", contains_pattern("sql_text", "rule_pattern")
        )
        .groupBy(
            F.col("rule_id").alias("draft_id"),
            "matched",
            F.when(is_match, F.rtrim("object_name")).alias("object_name"),
            F.when(is_match, F.col("server_id")).alias("server_id"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~F.col("suppressed")).alias("visible_rows"),
        )
    )
    draft_counts = partial_counts.groupBy("draft_id").agg(
        F.sum("rows").alias("scope_rows"),
        F.sum(F.when(is_match, F.col("rows"))).alias("matches"),
        F.sum(F.when(is_match, F.col("visible_rows"))).alias("new_matches"),
        F.count_distinct("object_name").alias("objects"),
        F.count_distinct("server_id").alias("servers"),
    )
    return drafts.select("draft_id").join(draft_counts, "draft_id", "left").fillna(0)


def load_exception_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add the valid drafts to a copy of the rule table, and return that table.

    Later jobs with the same ``output_dir`` use these rules.
    """
    inputs = Inputs(spark, data_dir)
    rule_store = RuleStore(spark, output_dir or new_scratch_path(spark, "rules"))
    rule_store.import_rules(inputs.rules)
    rule_store.load(inputs.drafts, strict)
    return rule_store.rules.read()


def suppress_exceptions_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that remain after applying the current rules case-insensitively."""
    inputs = Inputs(spark, data_dir)
    unsuppressed = suppress_exceptions(
        inputs.history, inputs.rules, case_sensitive=False
    )
    return unsuppressed.select(
        "id", "server_id", "event_time", "username", "database_name", "object_name"
    )


def exception_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's matches in the event files and flag unused or redundant rules."""
    inputs = Inputs(spark, data_dir)
    return compute_rule_usage(captured_events(inputs.records), inputs.rules)


def rule_draft_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored timeouts that each draft would suppress and the current rules do not."""
    inputs = Inputs(spark, data_dir)
    return preview_drafts(inputs.drafts, inputs.rules, inputs.history)
