"""Wildcard pattern matching for exception rules.

``%`` matches any sequence of characters and ``_`` any single character, including line breaks. ``[a-c]``
matches one character in a class and ``[^a-c]`` one outside it. Everything else, including backslashes, is
literal. Patterns are unanchored. A pattern with an unclosed or empty character class matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column

_WILDCARD = r"[%_]|\[[^\]]*\]?"
_TOKEN = rf"{_WILDCARD}|[^%_\[]+"
_NEVER_MATCH = "(?!)"


def _escape_literal(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _char_class_member_to_regex(member: Column) -> Column:
    """Convert a character or range to a regex range. A reversed range is empty and returns null."""
    low = F.substring(member, 1, 1)
    high = F.substring(member, -1, 1)
    return F.when(
        low <= high, F.concat(_escape_literal(low), F.lit("-"), _escape_literal(high))
    )


def _char_class_to_regex(token: Column) -> Column:
    negated = token.startswith("[^")
    body = F.regexp_extract(token, r"\[\^?+([^\]]+)\]", 1)
    members = F.array_join(
        F.transform(
            F.regexp_extract_all(body, F.lit("(?s).-.|."), 0),
            _char_class_member_to_regex,
        ),
        "",
    )
    return (
        F.when(
            members != "",
            F.concat(F.when(negated, "[^").otherwise("["), members, F.lit("]")),
        )
        .when(negated & (body != ""), ".")
        .otherwise(_NEVER_MATCH)
    )


def _token_to_regex(token: Column) -> Column:
    return (
        F.when(token == "%", ")(?>.*?")
        .when(token == "_", ".")
        .when(token.startswith("["), _char_class_to_regex(token))
        .otherwise(_escape_literal(token))
    )


def compile_pattern(pattern: ColumnOrName) -> Column:
    """Compile a pattern for :func:`contains_pattern`. Intended to run once per rule, not once per event.

    Returns a struct of ``needle``, the longest literal segment, and ``regex``, which is null if the pattern
    has no wildcards. Each segment between two ``%`` becomes an atomic group that matches its first
    occurrence, which prevents catastrophic backtracking on long texts.
    """
    pattern = as_column(pattern)
    literals = F.transform(
        F.split(pattern, _WILDCARD),
        lambda text: F.struct(F.length(text), text.alias("text")),
    )
    tokens = F.transform(
        F.regexp_extract_all(pattern, F.lit(_TOKEN), 0), _token_to_regex
    )
    regex = F.concat(F.lit(r"(?s)\A(?>.*?"), F.array_join(tokens, ""), F.lit(")"))
    return F.struct(
        F.array_max(literals)["text"].alias("needle"),
        F.when(pattern.rlike(_WILDCARD), regex).alias("regex"),
    )


def contains_pattern(text: ColumnOrName, compiled: ColumnOrName) -> Column:
    """Return whether a compiled pattern occurs in ``text``. A cheap substring check skips most regex evaluations."""
    text = as_column(text)
    compiled = as_column(compiled)
    regex = compiled["regex"]
    return F.when(
        text.contains(compiled["needle"]), regex.isNull() | F.rlike(text, regex)
    ).otherwise(False)
