"""Column expressions for fingerprinting SQL statements and extracting their arguments and table names.

Statements are never truncated. An unclosed comment, string or bracket extends to the end of the statement.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName
from stallwatch.functions.regex import ASCII, listed

_COMMENT = r"--[^\n]*+|/\*(?:[^*]+|\*(?!/))*+(?:\*/)?+"
_STRING = r"'(?:[^']+|'')*+'?+"
_BRACKETED = r"\[[^\]]*+\]?+"

# A word is any sequence of non-delimiter characters, so it may contain any non-ASCII character.
_DELIMITERS = ASCII - set(ascii_letters + digits + "_@#")
_WORD = f"(?>[^{listed(_DELIMITERS)}]+)"
_PUNCTUATION = "[" + listed(_DELIMITERS - set("'[")) + "]+"
_NUMBER = rf"(?=\d){_WORD}(?:\.\d+)?"

# Each match starts where the previous one ended (\G). Group 1 is preserved and the rest is replaced.
_UP_TO_COMMENT = (
    rf"\G((?:[^'\[/-]+|{_STRING}|{_BRACKETED}|-(?!-)|/(?!\*))*+)(?:{_COMMENT})"
)
_UP_TO_LITERAL = (
    rf"\G((?:{_PUNCTUATION}|(?!\d|N'){_WORD}|{_BRACKETED})*+)(?:N?{_STRING}|{_NUMBER})"
)

# Matches any whitespace sequence except a single space, which is by far the most common case.
_IRREGULAR_WHITESPACE = r"[ \t\r\n](?:[ \t\r\n]+|(?<! ))"

_ASSIGNMENT = rf"\w++ *+= *+(?:N?{_STRING}|[^,;' \t\r\n]+)"
_STRING_OR_ARGUMENT = f"{_STRING}|@({_ASSIGNMENT})"

_NAME_PART = r"(?:[\w#]++|\[[^\]]++\])"
_TABLE_REFERENCE = rf"(?=[FJUIfjui])(?<![\w#])(?i:from|join|update|into)\s++({_NAME_PART}(?:\.{_NAME_PART})*+)"


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def fingerprint(sql_text: ColumnOrName) -> Column:
    """Strip comments, replace literals and literal lists with ``?``, and normalize case and whitespace."""
    text = F.regexp_replace(sql_text, _UP_TO_COMMENT, "$1 ")
    text = F.regexp_replace(text, _UP_TO_LITERAL, "$1?")
    text = F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "))
    return lower_ascii(F.regexp_replace(text, r"\?(?: ?, ?\?)++", "?"))


def as_rule_pattern(sql_text: ColumnOrName) -> Column:
    """Build a rule pattern that matches the statement regardless of its comments and literal values."""
    text = F.regexp_replace(sql_text, _UP_TO_COMMENT, "$1%")
    text = F.regexp_replace(text, _UP_TO_LITERAL, "$1%")
    text = F.regexp_replace(text, r"%(?:[\s,]*+%)++", "%")
    return F.regexp_replace(F.btrim(text, F.lit("% \t\r\n")), r"[\[_]", "[$0]")


def extract_named_arguments(sql_text: ColumnOrName) -> Column:
    """Extract every ``@parameter = value`` outside string literals, in order, as ``(parameter, value)`` structs.

    Parameter names are lowercased. Values are preserved verbatim, including quotes.
    """

    def parse_assignment(assignment: Column) -> Column:
        parts = F.split(assignment, "=", 2)
        return F.struct(
            lower_ascii(F.rtrim(parts[0])).alias("parameter"),
            F.ltrim(parts[1]).alias("value"),
        )

    assignments = F.array_remove(
        F.regexp_extract_all(sql_text, F.lit(_STRING_OR_ARGUMENT), 1), ""
    )
    return F.transform(assignments, parse_assignment)


def extract_table_names(sql_text: ColumnOrName) -> Column:
    """Extract the distinct names that follow FROM, JOIN, UPDATE or INTO, lowercased and without brackets."""
    stripped_sql = F.regexp_replace(sql_text, f"{_COMMENT}|{_STRING}", " ")
    table_refs = F.regexp_extract_all(stripped_sql, F.lit(_TABLE_REFERENCE), 1)
    return F.array_distinct(
        F.transform(
            table_refs,
            lambda name: lower_ascii(F.regexp_replace(name, r"\[([^\]]++)\]", "$1")),
        )
    )
