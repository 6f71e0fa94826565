"""Regex fast path for parsing event XML in the plain layout that servers export.

A document that matches these patterns and contains no Unicode noncharacters is well-formed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column, let
from stallwatch.functions.markup import has_non_characters
from stallwatch.functions.regex import CONTROLS, listed

# XML entities used in exports. The ampersand comes last to prevent double decoding.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#9;": "\t",
    "&#10;": "\n",
    "&#13;": "\r",
    "&#x0D;": "\r",
    "&amp;": "&",
}

# Control characters that an XML parser rejects or normalizes.
_CONTROLS = listed(CONTROLS - {"\t", "\n"})

_CDATA_START, _CDATA_END = "<![CDATA[", "]]>"
_CDATA = rf"<!\[CDATA\[(?:[^\]{_CONTROLS}]+|\](?!\]>))*+\]\]>"
_ESCAPED = rf"(?:[^<&\]{_CONTROLS}]+|{'|'.join(_ENTITIES)}|\](?!\]>))*+"
_SPACE = r"[ \t\r\n]*"
_PACKAGE = r'(?: package="\w*")?'

ROOT_CLOSING = rf"</event>{_SPACE}\z"

# This character cannot appear in a well-formed document, so it is a safe field delimiter.
SEPARATOR = "\x01"

# Offsets from an element's tag to each of its fields and to the next element.
_NAME, _VALUE, _LABEL, _NEXT = 1, 2, 3, 4


def _capture(group: str | None, pattern: str) -> str:
    """Wrap ``pattern`` in a named capture group if ``group`` is given.

    Captures include their leading delimiter to distinguish an empty value from a missing one.
    """
    return f"(?<{group}>{pattern})" if group else pattern


def root_opening_pattern(
    name_group: str | None = None, timestamp_group: str | None = None
) -> str:
    """Build the regex for a document up to its first node, capturing the root attributes in the given groups."""
    name = _capture(name_group, r'"\w*')
    timestamp = _capture(timestamp_group, r'"[\w:.-]*')
    return rf'\A<event name={name}"{_PACKAGE}(?: timestamp={timestamp}")?>{_SPACE}'


def node_body_pattern(
    tag: str, value_group: str | None, label_group: str | None
) -> str:
    """Build the regex for the rest of a node after its name: an optional type, a value and an optional label."""
    value = _capture(value_group, f">(?:{_CDATA}|{_ESCAPED})")
    label = _capture(label_group, r">\w*")
    return (
        rf'{_PACKAGE}>{_SPACE}(?:<type name="\w*"{_PACKAGE} ?/>{_SPACE})?'
        rf"<value{value}</value>{_SPACE}(?:<text{label}</text>{_SPACE})?</{tag}>{_SPACE}"
    )


def decoded(captured: Column) -> Column:
    """Decode captured text as an XML parser would. Return null if the group did not participate in the match."""
    text = unescaped = F.substr(captured, F.lit(2))
    for entity, character in _ENTITIES.items():
        unescaped = F.replace(unescaped, F.lit(entity), F.lit(character))
    cdata_content = F.substring(
        text, len(_CDATA_START) + 1, F.length(text) - len(_CDATA_START + _CDATA_END)
    )
    return (
        F.when(captured.startswith(f">{_CDATA_START}"), cdata_content)
        .when(captured.contains("&"), unescaped)
        .when(captured != "", text)
    )


def _extract_element_texts(xml: Column) -> Column:
    """Return a flat array with the tag, name, value and label of the root, followed by those of each node.

    The final entry is the root's closing tag for a plain-layout document and an empty string otherwise.
    """
    root = root_opening_pattern("event", "timestamp")
    node = r'<(?<tag>data|action) name="(?<name>\w*)"' + node_body_pattern(
        r"\k<tag>", "value", "label"
    )
    # If no element matches, the last alternative consumes the remaining input, including the closing tag.
    pattern = rf"(?:{root}|(?!\A){node})(?<closing>{ROOT_CLOSING})?|(?s:.++)"
    event, timestamp, tag, name, value, label, closing = (
        f"${group}" for group in range(1, 8)
    )
    template = SEPARATOR.join([tag, event + name, timestamp + value, label, closing])
    return F.split(F.regexp_replace(xml, pattern, template), SEPARATOR)


def _extract_nodes(fields: Column, tag: str) -> Column:
    """Return the nodes with the given tag, or null if there are none. Only ``data`` nodes keep their label."""

    def build_node(offset: Column) -> Column:
        name = fields[offset + _NAME]
        value = fields[offset + _VALUE]
        label = fields[offset + _LABEL]
        labels = (
            [F.when(label != "", F.array(decoded(label))).alias("text")]
            if tag == "data"
            else []
        )
        return F.struct(
            name.alias("_name"), F.array(decoded(value)).alias("value"), *labels
        )

    offsets = F.filter(
        F.sequence(F.lit(0), F.size(fields) - 1, F.lit(_NEXT)),
        lambda offset: fields[offset] == tag,
    )
    return F.transform(
        let(offsets, lambda matches: F.when(F.size(matches) > 0, matches)), build_node
    )


def parse_plain_document(xml: ColumnOrName) -> Column:
    """Parse a plain-layout document into the struct the XML parser produces. Return null for any other input."""
    xml = as_column(xml)

    def build_document(fields: Column) -> Column:
        root_attrs = decoded(fields[_NAME]).alias("_name"), decoded(
            fields[_VALUE]
        ).alias("_timestamp")
        nodes = (_extract_nodes(fields, tag).alias(tag) for tag in ("data", "action"))
        return F.when(
            (F.element_at(fields, -1) != "") & ~has_non_characters(xml),
            F.struct(*root_attrs, *nodes),
        )

    return let(_extract_element_texts(xml), build_document)
