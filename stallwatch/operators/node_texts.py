"""Extract the text fields needed for ingestion from event XML, as an array in ``TEXT_FIELDS`` order.

XML parsing dominates ingestion cost. Nearly all documents use the plain layout that servers export. For
those, a single regex verifies well-formedness and extracts the required nodes in a third of the parser's
time. Documents that do not match fall back to the XML parser, so both paths produce identical results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column, let
from stallwatch.functions.markup import has_non_characters
from stallwatch.operators.documents import parse_document
from stallwatch.operators.plain_layout import (
    ROOT_CLOSING,
    SEPARATOR,
    decoded,
    node_body_pattern,
    root_opening_pattern,
)
from stallwatch.schemas import METRICS

# Names of the nodes to extract, by tag. All other nodes are ignored regardless of their content.
NODES = {
    "data": (*METRICS, "result", "statement", "batch_text", "object_name"),
    "action": (
        "transaction_id",
        "session_id",
        "username",
        "database_name",
        "client_hostname",
    ),
}

# Two root attributes, the result label, and the value of each node.
TEXT_FIELDS = ("name", "timestamp", "result_label", *NODES["data"], *NODES["action"])


def _group(field: str | None) -> str | None:
    return f"text{TEXT_FIELDS.index(field)}" if field else None


def _plain_node_pattern(tag: str, name: str | None = None) -> str:
    """Build the regex for a node, starting at its name. Matches any node if ``name`` is omitted."""
    # An empty group with a negative lookahead on its own backreference can match only once, so only the
    # first node with a given name is captured.
    opening = (
        rf'{name}"(?<seen{TEXT_FIELDS.index(name)}>(?!\k<seen{TEXT_FIELDS.index(name)}>))'
        if name
        else r'\w*"'
    )
    return opening + node_body_pattern(
        tag, _group(name), _group("result_label" if name == "result" else None)
    )


def _plain_document_pattern() -> str:
    node_patterns = (
        f'<{tag} name="(?:'
        + "|".join(_plain_node_pattern(tag, name) for name in (*names, None))
        + ")"
        for tag, names in NODES.items()
    )
    return f"{root_opening_pattern(_group('name'), _group('timestamp'))}(?:{'|'.join(node_patterns)})*+{ROOT_CLOSING}"


def extract_plain_texts(xml: ColumnOrName) -> Column:
    """Extract the text fields from a plain-layout document. Return null for any other input."""
    xml = as_column(xml)
    template = SEPARATOR.join(f"${{text{index}}}" for index in range(len(TEXT_FIELDS)))
    # The second alternative consumes any other input, leaving all captures empty, including the root name.
    captures = F.split(
        F.regexp_replace(xml, rf"{_plain_document_pattern()}|\A(?s:.*+)", template),
        SEPARATOR,
    )
    has_valid_chars = ~has_non_characters(xml)
    return let(
        captures,
        lambda groups: F.when(
            (groups[0] != "") & has_valid_chars, F.transform(groups, decoded)
        ),
    )


def document_texts(document: ColumnOrName) -> Column:
    """Extract the text fields from a parsed document, using the first node for each tag and name."""
    document = as_column(document)

    def find_node(tag: str, name: Column | str) -> Column:
        nodes = document[tag]
        return F.get(nodes, F.array_position(nodes["_name"], name).cast("int") - 1)

    def extract_values(tag: str) -> Column:
        names = F.split(F.lit(" ".join(NODES[tag])), " ")
        return F.transform(names, lambda name: F.get(find_node(tag, name)["value"], 0))

    header_fields = F.array(
        document["_name"],
        document["_timestamp"],
        F.get(find_node("data", "result")["text"], 0),
    )
    return F.when(
        document.isNotNull(), F.concat(header_fields, *map(extract_values, NODES))
    )


def extract_node_texts(xml: ColumnOrName) -> Column:
    """Extract the text fields from any XML document. Return null if it is malformed."""
    return F.coalesce(
        extract_plain_texts(xml), let(parse_document(xml), document_texts)
    )
