"""Test column expressions against hand-computed results and Python reference implementations."""

import random
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from stallwatch.functions import clock, display, sql_text
from stallwatch.functions.basics import digest
from stallwatch.functions.markup import element, escape_xml
from stallwatch.functions.patterns import compile_pattern, contains_pattern
from stallwatch.functions.schedule import WORKDAYS, Schedule
from tests.helpers import at, make_df


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that ``expression``, evaluated on column ``x``, maps each key of ``cases`` to its value."""
    df = make_df(spark, f"x {data_type}", [{"x": value} for value in cases])
    assert dict(df.select("x", expression).collect()) == cases


def matches(spark, pairs):
    df = make_df(
        spark,
        "pattern string, text string",
        [{"pattern": pattern, "text": text} for pattern, text in pairs],
    )
    rows = df.select(
        "pattern", "text", contains_pattern("text", compile_pattern("pattern"))
    ).collect()
    return {(pattern, text): matched for pattern, text, matched in rows}


def reference_pattern_match(pattern, text):
    """Return whether the LIKE pattern matches anywhere in the text, tracking all candidate positions at once."""
    positions = set(range(len(text) + 1))
    while pattern and positions:
        token, pattern = pattern[0], pattern[1:]
        if token == "%":
            positions = set(range(min(positions), len(text) + 1))
            continue
        allowed = set(text) if token == "_" else {token}
        if token == "[":
            char_class, closing_bracket, pattern = pattern.partition("]")
            members, allowed = char_class.removeprefix("^"), set()
            if not closing_bracket or not members:
                return False
            while members:
                width = 3 if len(members) > 2 and members[1] == "-" else 1
                allowed |= {
                    character
                    for character in text
                    if members[0] <= character <= members[width - 1]
                }
                members = members[width:]
            allowed = set(text) - allowed if char_class.startswith("^") else allowed
        positions = {pos + 1 for pos in positions if text[pos : pos + 1] in allowed}
    return bool(positions)


def test_pattern_matching_edge_cases(spark):
    expected = {
        ("a_c", "xa\ncx"): True,
        ("a_c", "ac"): False,
        ("a_c", "a😀c"): True,
        ("t[^3-5]", "t4 t6"): True,
        ("t[^3-5]", "t4"): False,
        ("[[]x]", "[x]"): True,
        ("a.c", "abc"): False,
        ("c:\\x%", "c:\\x"): True,
        ("[a&&b]", "&"): True,
        ("[x", "[x"): False,
        ("[]", "[]"): False,
        ("", ""): True,
        ("", None): False,
        ("a%" * 30 + "b", "b" + "a" * 50_000): False,
    }
    assert matches(spark, expected) == expected


def test_random_patterns_match_reference_implementation(spark):
    rng = random.Random(1)

    def random_text(tokens, token_limit):
        return "".join(rng.choices(tokens, k=rng.randrange(token_limit)))

    alphabet = [*"aabc-^]\\.\n😀"]
    pairs = {
        (
            random_text([*alphabet, *"%_[[]", "[^", "[a-c]"], 7),
            random_text([*alphabet, "["], 9),
        )
        for _ in range(6000)
    }
    assert matches(spark, pairs) == {
        pair: reference_pattern_match(*pair) for pair in pairs
    }


@pytest.mark.parametrize(
    "schedule", [WORKDAYS, Schedule(hours=(0, 23), weekdays=(0, 6))]
)
def test_period_ends_with_first_run_at_or_after_timestamp(spark, schedule):
    def find_scheduled_run(time, step_hours):
        while (
            time.hour not in schedule.hours or time.weekday() not in schedule.weekdays
        ):
            time += timedelta(hours=step_hours)
        return time

    cases = {}
    for monday in (at(weeks=-4), datetime(1969, 12, 29)):
        for hour in (monday + timedelta(hours=offset) for offset in range(7 * 24 + 1)):
            cases[hour] = (
                find_scheduled_run(hour - timedelta(hours=1), -1),
                find_scheduled_run(hour, 1),
            )
            cases[hour + timedelta(microseconds=1)] = (
                find_scheduled_run(hour, -1),
                find_scheduled_run(hour + timedelta(hours=1), 1),
            )
    period = schedule.period("x")
    assert_expression_results(
        spark,
        "timestamp_ntz",
        F.struct(schedule.start(period), schedule.end(period)),
        cases,
    )


@pytest.mark.parametrize(
    "arguments", [{"hours": ()}, {"hours": (24,)}, {"weekdays": (7,)}]
)
def test_invalid_schedules_are_rejected(arguments):
    with pytest.raises(ValueError):
        Schedule(**arguments)


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    gap_time = datetime(2024, 3, 10, 2, 30, 0, 999_999)
    round_trip = clock.from_micros(clock.to_micros("x"))
    conversions = F.struct(
        clock.format_time("x"), round_trip, clock.to_local_time("x", F.lit(-45))
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        conversions,
        {gap_time: ("2024-03-10 02:30:00", gap_time, gap_time - timedelta(minutes=45))},
    )


def test_only_exact_iana_time_zone_names_are_accepted(spark):
    invalid_zones = dict.fromkeys(
        ["europe/warsaw", "Europe/Warsaw ", "+01:00", "PST", "UTC+1", "", None]
    )
    assert_expression_results(
        spark,
        "string",
        clock.iana_zone_or_null("x"),
        {"Europe/Warsaw": "Europe/Warsaw", "UTC": "UTC", **invalid_zones},
    )


def test_number_display_formatting(spark):
    seconds = {
        0: "0.00",
        5_000: "0.01",
        -5_000: "-0.01",
        -4_999: "0.00",
        1_030_125_000: "1 030.13",
        None: None,
    }
    assert_expression_results(
        spark, "bigint", display.format_grouped(display.to_seconds("x"), 2), seconds
    )
    milliseconds = {
        999: "",
        -999: "",
        -1_234_999: "-1 234",
        2**63 - 1: "9 223 372 036 854 775",
    }
    assert_expression_results(
        spark,
        "bigint",
        display.format_count(display.to_milliseconds("x")),
        milliseconds,
    )


def test_escape_xml_round_trips_text_and_replaces_invalid_characters(spark):
    df = make_df(
        spark, "x string", [{"x": ' <a href="x">&amp;]]>\r\n\t😀\x00\x1f\uffff '}]
    )
    xml = df.select(element("value", escape_xml("x"))).first()[0]
    assert (
        ElementTree.fromstring(xml).text
        == ' <a href="x">&amp;]]>\r\n\t😀\ufffd\ufffd\ufffd '
    )


def test_digest_differs_for_distinct_inputs(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("x" * 9000 + "1", ""),
        ("x" * 9000 + "2", ""),
    ]
    df = make_df(spark, "a string, b string", [{"a": a, "b": b} for a, b in pairs])
    assert df.select(digest("a", "b")).distinct().count() == len(pairs)


def test_fingerprints(spark):
    cases = {
        "SELECT  a1, @p2\n FROM T WHERE x IN (1, 2.50 ,N'it''s') -- 'why": "select a1, @p2 from t where x in (?)",
        "a/* -- */b -- /*\nc": "a b c",
        "[It's 1 -- x] = '[' + 0x1F": "[it's 1 -- x] = ? + ?",
        "IN'x' N/**/'y' n'z'": "in? n ? n?",
        "ŽLUŤ1 1Ž": "ŽluŤ1 ?",
        "x = 'never closed, 1": "x = ?",
        "x /* never closed": "x",
        "in (" + "1, " * 30_000 + "'" + "''" * 30_000 + "') END": "in (?) end",
        " ": "",
    }
    assert_expression_results(spark, "string", sql_text.fingerprint("x"), cases)


def test_extract_named_arguments(spark):
    cases = {
        "exec p @Id=1,@Tag = N'a, @b=''2''' ;@x= a=b;": [
            ("id", "1"),
            ("tag", "N'a, @b=''2'''"),
            ("x", "a=b"),
        ],
        "'@quoted=1' @empty=, @open='to the end ": [("open", "'to the end ")],
        "select 1": [],
    }
    assert_expression_results(
        spark, "string", sql_text.extract_named_arguments("x"), cases
    )


def test_extract_table_names(spark):
    cases = {
        "select * FROM Dbo.[Order Lines] o join\n#Tmp t, x JOIN [dbo].[order lines]": [
            "dbo.order lines",
            "#tmp",
        ],
        "update/* from a */b set c = 'from d' -- from e": ["b"],
        "select valid_from x, #into y from (select 1) z": [],
        "from from join": ["from"],
    }
    assert_expression_results(spark, "string", sql_text.extract_table_names("x"), cases)


def test_generated_rule_pattern_matches_source_statement(spark):
    cases = {
        "exec usp_a @Id=7, 'x' -- note": "exec usp[_]a @Id=",
        "select [a] from t1": "select [[]a] from t1",
    }
    assert_expression_results(spark, "string", sql_text.as_rule_pattern("x"), cases)
    assert all(
        reference_pattern_match(pattern, text) for text, pattern in cases.items()
    )
