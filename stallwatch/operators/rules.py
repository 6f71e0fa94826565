"""Match events against exception rules.

A rule matches an event if the user and database are equal, ignoring trailing spaces, and its pattern occurs
in the event's ``sql_text``. An event with a null in any of these fields never matches. The joins have no hint:
Spark broadcasts the rules while they are below its broadcast threshold, so events are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.patterns import compile_pattern, contains_pattern

RULE_FIELDS = ("sql_text", "username", "database_name")


class InvalidRuleError(ValueError):
    """Raised when a rule is missing its pattern, user or database."""


def null_fields() -> Column:
    """Return the names of the required fields that are null in a rule or draft."""
    return F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in RULE_FIELDS))
    )


def validate_rules(rules: DataFrame, key: str = "id") -> None:
    """Raise if a rule has a null required field, since it would otherwise silently match nothing."""
    invalid_rule = (
        rules.select(key, null_fields().alias("fields"))
        .filter(F.size("fields") > 0)
        .first()
    )
    if invalid_rule:
        raise InvalidRuleError(
            f"The rule with {key} {invalid_rule[key]} has no {', '.join(invalid_rule.fields)}."
        )


def _normalize_case(name: str, case_sensitive: bool) -> Column:
    if case_sensitive:
        return F.col(name)
    # Use the root collation so that lowercasing does not depend on the JVM locale.
    return F.collate(F.lower(F.collate(name, "UNICODE")), "UTF8_BINARY")


def compile_rules(
    rules: DataFrame, key: str = "id", case_sensitive: bool = True
) -> DataFrame:
    """Prepare rules for the right side of a join on :func:`rule_matches`."""
    return rules.select(
        F.col(key).alias("rule_id"),
        F.rtrim(_normalize_case("username", case_sensitive)).alias("rule_username"),
        F.rtrim(_normalize_case("database_name", case_sensitive)).alias(
            "rule_database"
        ),
        compile_pattern(_normalize_case("sql_text", case_sensitive)).alias(
            "rule_pattern"
        ),
    )


def in_rule_scope(case_sensitive: bool = True) -> Column:
    """Return whether an event has the same user and database as a compiled rule."""
    same_user = F.rtrim(_normalize_case("username", case_sensitive)) == F.col(
        "rule_username"
    )
    return same_user & (
        F.rtrim(_normalize_case("database_name", case_sensitive))
        == F.col("rule_database")
    )


def rule_matches(case_sensitive: bool = True) -> Column:
    """Return whether a compiled rule matches an event."""
    return in_rule_scope(case_sensitive) & contains_pattern(
        _normalize_case("sql_text", case_sensitive), "rule_pattern"
    )


def suppress_exceptions(
    events: DataFrame, rules: DataFrame, case_sensitive: bool = True
) -> DataFrame:
    """Drop events that match any rule. ``events`` may be a streaming DataFrame."""
    compiled_rules = compile_rules(rules, case_sensitive=case_sensitive)
    return events.join(compiled_rules, rule_matches(case_sensitive), "left_anti")


def with_matching_rule(
    events: DataFrame, rules: DataFrame, case_sensitive: bool = True
) -> DataFrame:
    """Add ``matched_rule``: the lowest matching rule id, or null if no rule matches."""
    rules_by_scope = (
        compile_rules(rules, case_sensitive=case_sensitive)
        .groupBy("rule_username", "rule_database")
        .agg(F.collect_list(F.struct("rule_id", "rule_pattern")).alias("scope_rules"))
    )
    sql_text = _normalize_case("sql_text", case_sensitive)
    matching_rules = F.filter(
        "scope_rules", lambda rule: contains_pattern(sql_text, rule["rule_pattern"])
    )
    joined = events.join(rules_by_scope, in_rule_scope(case_sensitive), "left")
    return joined.withColumn(
        "matched_rule", F.array_min(matching_rules["rule_id"])
    ).drop(*rules_by_scope.columns)


def flag_exceptions(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``suppressed`` flag that is true for events matching any rule."""
    return (
        with_matching_rule(events, rules)
        .withColumn("suppressed", F.isnotnull("matched_rule"))
        .drop("matched_rule")
    )
