"""Column expressions for building XML and HTML text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column
from stallwatch.functions.regex import CONTROLS, listed

# Whitespace is escaped too: parsers normalize raw line endings, and each document should fit on one line.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}

# Characters that are invalid in XML, even as character references.
_NON_CHARACTERS = ("\ufffe", "\uffff")
_FORBIDDEN_IN_XML = "|".join(
    ["[" + listed(CONTROLS - set(_ESCAPES)) + "]", *_NON_CHARACTERS]
)


def has_non_characters(text: ColumnOrName) -> Column:
    """Return whether the text contains U+FFFE or U+FFFF, which XML forbids but Spark's parser accepts."""
    has_fffe, has_ffff = (
        as_column(text).contains(character) for character in _NON_CHARACTERS
    )
    return has_fffe | has_ffff


def escape(text: ColumnOrName) -> Column:
    """Escape text so that it round-trips through a parser and is never interpreted as markup."""
    text = as_column(text)
    for character, entity in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def escape_xml(text: ColumnOrName) -> Column:
    """Replace characters that are invalid in XML with U+FFFD, then apply :func:`escape`."""
    return escape(F.regexp_replace(text, _FORBIDDEN_IN_XML, "\ufffd"))


def element(tag: str, *content: Column, **attributes: str) -> Column:
    """Wrap already escaped content in an element with constant attributes. Return null if any content is null."""
    opening_tag = " ".join(
        [tag, *(f'{name}="{value}"' for name, value in attributes.items())]
    )
    return F.concat(F.lit(f"<{opening_tag}>"), *content, F.lit(f"</{tag}>"))
