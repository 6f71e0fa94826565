"""Suggest exception rules for recurring timeouts that resemble those already suppressed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import integer_divide, trimmed
from stallwatch.functions.clock import SECOND
from stallwatch.functions.events import is_wait_dominated
from stallwatch.functions.sql_text import as_rule_pattern
from stallwatch.models.classifier import Classifier
from stallwatch.operators.layout import spread
from stallwatch.operators.ranking import number_rows
from stallwatch.operators.rules import RULE_FIELDS, flag_exceptions, suppress_exceptions
from stallwatch.operators.shred import captured_events
from stallwatch.plans.rule_upkeep import preview_drafts
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.sources.inputs import Inputs

# A pattern needs at least this many letters and digits, or it would suppress unrelated statements.
_MIN_PATTERN_LETTERS = 8

# Pseudo-count that smooths scores toward the base rate, so that candidates with few timeouts rank lower.
_PRIOR_TIMEOUTS = 5


def _feature_columns() -> dict[str, Column]:
    """Return the features for classifying a timeout as noise, chosen to generalize across users and databases."""
    return {
        "shape": F.xxhash64("pattern").cast("string"),
        "verb": F.lower(F.regexp_extract("pattern", "[A-Za-z]+", 0)),
        "procedure": F.when(F.col("query_type") == "rpc", F.rtrim("object_name")),
        "user": F.lower(F.rtrim("username")),
        "seconds": integer_divide("duration", SECOND).cast("string"),
        "waited": is_wait_dominated().cast("string"),
        "wrote": (F.col("writes") > 0).cast("string"),
    }


def _with_features(events: DataFrame) -> DataFrame:
    return (
        events.dropna(subset=RULE_FIELDS)
        .withColumn("pattern", as_rule_pattern("sql_text"))
        .withColumns(_feature_columns())
    )


def suggest_rules(
    records: DataFrame,
    history: DataFrame,
    rules: DataFrame,
    min_timeouts: int = 3,
    min_days: int = 2,
) -> DataFrame:
    """Return all candidate rules, ranked best first for manual review.

    History excludes suppressed timeouts, so the model is trained on the event files. It then scores the stored
    timeouts that match no rule. A candidate is a user, database and statement pattern (literals replaced by ``%``)
    that recurs on several days and has a noise score above the suppression rate of captured events
    (``lift`` above 1). ``would_hide`` comes from matching the pattern against the full history, and
    ``writing_share`` flags statements whose timeouts discard writes.
    """
    feature_names = list(_feature_columns())
    labeled = _with_features(flag_exceptions(captured_events(records), rules))
    examples = materialize(
        labeled.select("record_id", "suppressed", *feature_names).distinct()
    )
    model = Classifier(
        records.sparkSession,
        new_scratch_path(records.sparkSession, "noise-model"),
        feature_names,
    )
    model.train(examples, "suppressed")
    base_rate = (
        examples.agg(F.avg(F.col("suppressed").cast("double"))).first()[0] or 0.0
    )
    smoothed_score = (F.sum("noise") + _PRIOR_TIMEOUTS * base_rate) / (
        F.count("*") + _PRIOR_TIMEOUTS
    )

    candidates = (
        model.with_probability(
            _with_features(suppress_exceptions(spread(history), rules)), "noise"
        )
        .groupBy(
            F.col("pattern").alias("sql_text"),
            trimmed("username"),
            trimmed("database_name"),
        )
        .agg(
            F.round(smoothed_score, 6).alias("noise_score"),
            F.count("*").alias("timeouts"),
            F.count_distinct(F.col("event_time").cast("date")).alias("days"),
            (F.count_if(F.col("writes") > 0) / F.count("*")).alias("writing_share"),
            F.min("id").alias("example_id"),
        )
        .withColumn("lift", F.try_divide("noise_score", F.lit(base_rate)))
        .filter(
            (F.col("timeouts") >= min_timeouts)
            & (F.col("days") >= min_days)
            & (F.col("lift") > 1)
        )
        .filter(
            F.regexp_count("sql_text", F.lit(r"[\p{L}\p{N}]")) >= _MIN_PATTERN_LETTERS
        )
    )
    ranked = number_rows(
        candidates, [F.desc("noise_score"), F.desc("timeouts"), "example_id"], "pos"
    )
    previews = preview_drafts(
        ranked.withColumnRenamed("pos", "draft_id"), rules, history
    ).select(
        F.col("draft_id").alias("pos"),
        F.col("new_matches").alias("would_hide"),
        "servers",
    )
    evidence_cols = [
        "noise_score",
        "lift",
        "timeouts",
        "days",
        "would_hide",
        "servers",
        "writing_share",
        "example_id",
    ]
    return ranked.join(previews, "pos").select("pos", *RULE_FIELDS, *evidence_cols)


def suggest_exception_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules (pattern, user and database) for recurring timeouts that resemble already suppressed noise."""
    inputs = Inputs(spark, data_dir)
    return suggest_rules(inputs.records, inputs.history, inputs.rules)
