"""Parse XML event documents into structs and serialize them back to XML."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column, let
from stallwatch.functions.markup import element, escape_xml, has_non_characters
from stallwatch.operators.layout import spread, with_columns_no_inline
from stallwatch.operators.plain_layout import parse_plain_document
from stallwatch.schemas import EVENT_DOCUMENT_SCHEMA

# Preserve leading and trailing whitespace in statement text, which Spark trims by default.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

_BYTE_ORDER_MARK = "\ufeff"
_OPENS_EVENT = r"""\A<event(?= )(?:[^>"'/]++|"[^"]*+")*+>"""
_PREMATURE_EVENT_CLOSE = r"</event(?!>\z)"
_PROLOG = r"(?s)\A(?:\s++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*+)?>)*+"

_CDATA = r"<!\[CDATA\[(?:[^\]]++|\](?!\]>))*+\]\]>"

# Names that Spark's parser could confuse with schema fields: it ignores namespaces, ignores case unless the session
# is case-sensitive, and prefixes attributes and its internal columns with an underscore.
_NAMES = "(?:data|action|value|text|name|timestamp)"
_CONFLICTING_NAME = rf"(?:(?<=[<\s/])(?!{_NAMES})(?i:{_NAMES}|corrupt_record)|(?<=:)(?i:{_NAMES})|(?<=[</:])_\w++)(?=[\s/>=])"
_ATTRIBUTE_VALUE = r"""=\s*+(?:"[^"<]*+"|'[^'<]*+')"""
_READ_TEXT = rf"<(?:value|text)(?:\s[^<>]*+)?(?<!/)>(?:[^<]++|{_CDATA}|<(?!/value|/text))*+|{_ATTRIBUTE_VALUE}"
_UP_TO_CONFLICTING_NAME = rf"(?s)\G(?:{_READ_TEXT}|{_CDATA}|(?!{_CONFLICTING_NAME})(?:\w++|.))*+{_CONFLICTING_NAME}"

# Patterns for tokenizing a multi-document file. A CDATA section is treated as truncated if it runs past a line that
# starts a document and into another CDATA opening. After a truncation, parsing resumes at the next root tag or,
# inside a section, at the next root tag that starts a line.
_ROOT = r"<event[\s/>]"
_NO_NEW_DOCUMENT = rf"\n(?![ \t]*+{_ROOT})"
_COMPLETE_CDATA = rf"<!\[CDATA\[(?:[^\]\n]++|\](?!\]>)|{_NO_NEW_DOCUMENT})*+(?:[^\]<]++|\](?!\]>)|<(?!!\[CDATA\[))*+\]\]>"
_COMPLETE_COMMENT = rf"<!--(?:[^-\n]++|-(?!->)|{_NO_NEW_DOCUMENT})*+-->"
_EMPTY_EVENT = rf"(?={_ROOT})<[^<>]*+(?<=/)>"
_CONTENT = rf"(?:[^<]++|<(?!/?event[\s/>]|!)|{_COMPLETE_CDATA}|{_COMPLETE_COMMENT}|(?<!\n){_EMPTY_EVENT})*+"
_EVENT = rf"{_EMPTY_EVENT}|{_ROOT}{_CONTENT}(?:</event\s*+>|(?={_ROOT})|(?:[^\n]++|{_NO_NEW_DOCUMENT})*+)"
_WRAPPING = rf"(?:[\s{_BYTE_ORDER_MARK}]++|{_COMPLETE_COMMENT}|(?!{_ROOT})<[^<>]*+>)++"
_FILE_TOKEN = rf"{_WRAPPING}|({_EVENT}|(?:[^<]++|(?!{_ROOT})<)++)"


def split_documents(text: ColumnOrName) -> Column:
    """Split a file's text into documents and any stray text between them. Wrapper tags are dropped."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_FILE_TOKEN), 1), "")


def has_embedded_document_start(xml: ColumnOrName) -> Column:
    """Check whether a line after the first starts with a root tag, which in a file can be mistaken for truncation."""
    return as_column(xml).rlike(rf"\n[ \t]*+{_ROOT}")


def _has_single_root(xml: Column) -> Column:
    """Check that nothing follows the root element, since Spark's parser ignores trailing content.

    The fast path covers text that ends with its only closing ``event`` tag. Anything else is parsed in a wrapper.
    """
    is_single_event = xml.rlike(_OPENS_EVENT) & ~xml.rlike(_PREMATURE_EVENT_CLOSE)
    wrapped = element("whole-record", F.regexp_replace(xml, _PROLOG, ""))
    return is_single_event | let(
        F.from_xml(
            wrapped,
            "xs_any array<string>, _VALUE array<string>, _corrupt_record string",
        ),
        lambda root: (F.size(root["xs_any"]) == 1)
        & root["_VALUE"].isNull()
        & root["_corrupt_record"].isNull(),
    )


def parse_document(xml: ColumnOrName) -> Column:
    """Parse event XML into a struct. Return null unless the text is exactly one well-formed document."""
    xml = F.ltrim(xml, F.lit(_BYTE_ORDER_MARK))
    disambiguated = F.regexp_replace(xml, _UP_TO_CONFLICTING_NAME, "$0.other")
    parsed = F.from_xml(
        disambiguated, f"{EVENT_DOCUMENT_SCHEMA}, _corrupt_record string", XML_OPTIONS
    )
    return let(
        F.when(~has_non_characters(xml) & _has_single_root(xml), parsed),
        lambda document: F.when(
            document["_corrupt_record"].isNull(), document.dropFields("_corrupt_record")
        ),
    )


def parse_event_xml(records: DataFrame) -> DataFrame:
    """Parse ``event_data`` with all its nodes into a ``document`` column. The plain layout skips the XML parser."""
    document = F.coalesce(
        parse_plain_document("event_data"), parse_document("event_data")
    )
    return with_columns_no_inline(spread(records), document=document)


def _render_attribute(name: str, value: Column) -> Column:
    return F.concat(F.lit(f' {name}="'), escape_xml(value), F.lit('"'))


def _render_nodes(nodes: Column, tag: str, children: tuple[str, ...]) -> Column:
    def render_node(node: Column) -> Column:
        content = [
            element(child, escape_xml(F.get(node[child], 0))) for child in children
        ]
        start_tag = [
            F.lit(f"<{tag}"),
            _render_attribute("name", node["_name"]),
            F.lit(">"),
        ]
        return F.concat_ws("", *start_tag, *content, F.lit(f"</{tag}>"))

    return F.transform(nodes, render_node)


def render_event_element(name: Column, timestamp: Column, *nodes: Column) -> Column:
    """Wrap rendered nodes in the root ``event`` element. Null attributes and null nodes are omitted."""
    start_tag = [
        F.lit("<event"),
        _render_attribute("name", name),
        _render_attribute("timestamp", timestamp),
        F.lit(">"),
    ]
    return F.concat_ws("", *start_tag, *nodes, F.lit("</event>"))


def render_document(document: ColumnOrName) -> Column:
    """Serialize a parsed document to single-line XML, preserving all its values."""
    document = as_column(document)
    return render_event_element(
        document["_name"],
        document["_timestamp"],
        _render_nodes(document["data"], "data", ("value", "text")),
        _render_nodes(document["action"], "action", ("value",)),
    )
