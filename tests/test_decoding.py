"""Check that trace record decoding matches a conforming XML parser. The malformed documents are synthetic."""

import random
from datetime import datetime
from unittest import mock
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.operators.documents import parse_document, parse_event_xml
from stallwatch.operators.node_texts import (
    NODES,
    extract_node_texts,
    extract_plain_texts,
)
from stallwatch.operators.shred import decode, filter_timeouts, shred
from stallwatch.sources.inputs import Inputs
from tests.helpers import MONDAY, column, make_event_xml, make_df, values


def document(*nodes, timestamp="2024-04-01T06:00:00Z"):
    return (
        f'<event name="rpc_completed" timestamp="{timestamp}">{"".join(nodes)}</event>'
    )


def node(name, value, tag="data"):
    return f'<{tag} name="{name}"><value>{value}</value></{tag}>'


def records(spark, documents, event_name=schemas.RPC_EVENT):
    rows = [
        {"record_id": index, "event_name": event_name, "event_data": xml}
        for index, xml in enumerate(documents)
    ]
    return make_df(spark, schemas.TRACE_RECORD_SCHEMA, rows)


def decode_column(spark, documents, col_name):
    return [
        value
        for _, value in values(decode(records(spark, documents)), "record_id", col_name)
    ]


def content(element):
    """Return an element's inner content, preserving any unescaped markup as part of the value."""
    parts = [element.text or ""]
    for child in element:
        attributes = "".join(f' {name}="{value}"' for name, value in child.items())
        parts += [
            f"<{child.tag}{attributes}>{content(child)}</{child.tag}>",
            child.tail or "",
        ]
    return "".join(parts)


def expected_node_texts(xml):
    """Compute the expected output of ``extract_node_texts`` using ElementTree."""
    try:
        root = ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return None

    def find_text(tag, name, child="value"):
        element = root.find(f"{tag}[@name='{name}']")
        return (
            None
            if element is None or element.find(child) is None
            else content(element.find(child))
        )

    texts = [find_text(tag, name) for tag, names in NODES.items() for name in names]
    return [
        root.get("name"),
        root.get("timestamp"),
        find_text("data", "result", "text"),
        *texts,
    ]


def assert_matches_reference_parser(df):
    text_rows = df.select("event_data", extract_node_texts("event_data")).collect()
    assert [
        (xml, texts) for xml, texts in text_rows if texts != expected_node_texts(xml)
    ] == []
    document_rows = (
        parse_event_xml(df)
        .select("event_data", "document", parse_document("event_data"))
        .collect()
    )
    assert [
        (xml, actual) for xml, actual, expected in document_rows if actual != expected
    ] == []


def test_sample_records_match_reference_parser_and_rarely_need_fallback(
    spark, data_dir
):
    records_df = Inputs(spark, data_dir).records
    assert_matches_reference_parser(records_df)
    assert (
        records_df.filter(extract_plain_texts("event_data").isNull()).count()
        < 0.03 * records_df.count()
    )


def test_plain_layout_documents_skip_fallback_parser(spark):
    result_template = '<{0} name="result" package="p">\r\n <type name="n"/> <value>2</value> <text>{1}</text> </{0}>\n'
    documents = [
        make_event_xml(MONDAY, text="a < b"),
        '<event name="" package="" timestamp=""> </event>\n',
        document(node("", ""), node("", " "), node("data", "<![CDATA[ ]]>")),
        document(
            node("sql_text", f"<![CDATA[{document(node('duration', 1))}]]>", "action")
        ),
        document(
            result_template.format("action", "OK"),
            result_template.format("data", ""),
            result_template.format("data", "action"),
        ),
    ]
    assert_matches_reference_parser(records(spark, documents))
    with mock.patch(
        "stallwatch.operators.documents.parse_document", return_value=F.lit(None)
    ):
        assert (
            parse_event_xml(records(spark, documents))
            .filter(F.col("document").isNull())
            .isEmpty()
        )


def test_plain_nodes_outside_a_single_event(spark):
    duration = node("duration", 1)
    start_tag = '<event name="x">'
    documents = [
        duration,
        duration + "</event>",
        "</event>",
        start_tag,
        start_tag + duration,
        start_tag + document(duration),
    ]
    documents += [
        duration + document(),
        document() + duration + "</event>",
        document(duration) * 2,
        "",
        None,
    ]
    assert_matches_reference_parser(records(spark, documents))


def test_edge_case_values_match_reference_parser(spark):
    texts = [
        "",
        "  outer spaces\n",
        " ",
        "&amp;lt; &lt;&gt;&quot;&apos; &#9;&#10;&#13;&#x0D; &#x1F600;&#65;",
        "&amp;#13;&amp;amp;",
        '<![CDATA[ &amp; ]] </value></data><data name="duration"><value>7</value></data>]]>',
        "<![CDATA[]]>",
        "a<![CDATA[<b>]]>c<![CDATA[]]]]><![CDATA[>]]>",
        "raw\r\nline\rends",
        "a<!-- remark -->b",
        "😀 $1 \\ ]] > \u2028 \x85",
        "x&lt;]" * 50_000,
    ]
    assert_matches_reference_parser(
        records(spark, [document(node("statement", text)) for text in texts])
    )


def test_edge_case_layouts_match_reference_parser(spark):
    duration = node("duration", 1)
    documents = [
        "<event/>",
        '<?xml version="1.0"?>\n<!-- export -->'
        + document(duration)
        + "\n<!-- end -->\n",
        "\ufeff" + document(duration),
        "<event timestamp='now'\n  name = 'x y'><data package='p' name='writes'><value>3</value></data></event >",
        document(duration, node("duration", 2), node("duration", 3, "action")),
        document('<data name="duration"/>', duration),
        document('<data name="statement"><value/></data><data><value>1</value></data>'),
        document('<data name="result"><text>Abort</text><value>2</value></data>'),
        document(
            node("result", 0),
            '<data name="result"><value>2</value><text>Abort</text></data>',
        ),
        document(
            f"<group>{node('duration', 9)}<event/></group>", "stray text", duration
        ),
        document(
            '<data name="duration"><type name="int"><value>9</value></type><value unit="us">1</value></data>'
        ),
        document('<data name="duration"><value>1</value><value>2</value></data>'),
        document(
            '<Data name="duration"><value>9</value></Data>',
            node("Duration", 8),
            duration,
        ),
        document(
            '<data name="duration"><Value>9</Value></data><data Name="writes"><value>9</value></data>'
        ),
        document(node("d&#117;ration", 5), duration),
        document(
            "<_timestamp>soon</_timestamp><_name/><_corrupt_record>x</_corrupt_record>",
            duration,
        ),
        document(
            '<DATA name="duration"><value>n/a</value></DATA><data><_name>writes</_name><value>1</value></data>'
        ),
        document(
            '<x:data xmlns:x="urn:x" name="duration"><value>9</value></x:data>',
            duration,
        ),
        "<event Timestamp='soon' corrupt_record='x' name='a Data b'><Data/></event>",
        document(
            "<Text/>",
            node("statement", "a Name = <![CDATA[</value><Data> ]]><Value>b</Value>"),
        ),
    ]
    assert_matches_reference_parser(records(spark, documents))


def test_malformed_documents_are_flagged_as_bad_xml(spark):
    valid_xml = document(node("duration", 1))
    texts = [
        "a & b",
        "&nbsp;",
        "&#1;",
        "\x01",
        "\x0c",
        "\uffff",
        "]]>",
        "<",
        "<![CDATA[\x02]]>",
    ]
    documents = [
        None,
        "",
        " ",
        "plain text",
        valid_xml[:-1],
        valid_xml[:40],
        valid_xml + valid_xml,
        valid_xml + "x",
        "x" + valid_xml,
    ]
    documents += [
        valid_xml.replace(" name=", ' name="twice" name=', 1),
        valid_xml.replace("</data>", "</action>"),
        "\x01",
    ]
    documents += [document(node("unread", text)) for text in texts]
    assert decode_column(spark, documents, "reason") == ["bad_xml"] * len(documents)


def test_fuzzed_documents_match_reference_parser(spark):
    rng = random.Random(3)
    original = make_event_xml(MONDAY, text="a < b").replace(
        "usp_a", "<![CDATA[usp_<a>]]>"
    )
    fragments = [
        *'<>&"/ ]\r\n\x0b;=x',
        "",
        "",
        "]]>",
        "&lt;",
        "</event>",
        "<![CDATA[",
        node("duration", 5),
    ]

    def mutate_document():
        offset = rng.randrange(len(original))
        return (
            original[:offset]
            + rng.choice(fragments)
            + original[offset + rng.choice([0, 0, 1, 7]) :]
        )

    assert_matches_reference_parser(
        records(spark, [mutate_document() for _ in range(4000)])
    )


def test_parses_and_validates_timestamps(spark):
    valid = {
        "2024-02-29T23:59:59.9999999Z": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "2024-03-10T02:30:00.5Z": datetime(2024, 3, 10, 2, 30, 0, 500_000),
    }
    invalid = [
        "",
        "2023-02-29T00:00:00Z",
        "2024-04-01T24:00:00Z",
        "2024-04-01T00:00:60Z",
        "2024-04-01 06:00:00Z",
    ]
    invalid += [
        "2024-04-01T06:00:00",
        "2024-04-01T06:00:00+01:00",
        "2024-04-01T06:00:00.12345678Z",
        "2024-4-1T06:00:00Z",
    ]
    assert decode_column(
        spark, [document(timestamp=text) for text in valid], "event_time_utc"
    ) == list(valid.values())
    documents = [document(node("writes", "x"), timestamp=text) for text in invalid]
    assert decode_column(spark, documents, "reason") == ["bad_timestamp"] * len(invalid)


def test_parses_and_validates_numbers(spark):
    valid = {
        "+7": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    assert decode_column(
        spark, [document(node("writes", text)) for text in valid], "writes"
    ) == list(valid.values())
    invalid = [
        node("writes", text)
        for text in ("", "-", "1-", "+-1", " 1", "1\n", "1.0", "1e3", "7L", "٣", 2**63)
    ]
    invalid += [node("result", 2**31), node("session_id", 2**31, "action")]
    assert decode_column(spark, map(document, invalid), "reason") == [
        "bad_number"
    ] * len(invalid)


def test_tolerates_missing_and_ignored_nodes(spark):
    nodes = [
        node("writes", 1),
        node("writes", "x"),
        node("query_hash", 2**64, "action"),
        node("session_id", "x"),
    ]
    decoded_df = decode(records(spark, ['<event name="x"></event>', document(*nodes)]))
    assert values(decoded_df, "reason", "writes", "session_id") == [
        (None, None, None),
        (None, 1, None),
    ]


@pytest.mark.parametrize(
    ("event_name", "expected"),
    [
        (schemas.RPC_EVENT, ("rpc", "exec p", "p")),
        (schemas.BATCH_EVENT, ("batch", "😀" * 130, "😀" * 127)),
        ("attention", (None, None, None)),
    ],
)
def test_event_type_determines_sql_text_and_object_name(spark, event_name, expected):
    xml = document(
        node("statement", "exec p"),
        node("object_name", "p"),
        node("batch_text", "😀" * 130),
    )
    assert values(
        shred(records(spark, [xml], event_name)),
        "query_type",
        "sql_text",
        "object_name",
    ) == [expected]


def test_timeout_filter_uses_only_result_code(spark):
    result_template = '<data name="result"><value>{}</value><text>{}</text></data>'
    documents = [
        document(result_template.format(2, "OK")),
        document(result_template.format(0, "Abort")),
        document(),
    ]
    assert column(filter_timeouts(shred(records(spark, documents))), "record_id") == [0]
