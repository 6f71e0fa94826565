"""Test shared operators. Those that split large groups are compared with brute-force results on skewed data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.operators.cooldown import apply_cooldown
from stallwatch.operators.graphs import connected_components, find_terminal_nodes
from stallwatch.operators.intervals import count_enclosing, find_earliest_enclosing
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.ranking import number_rows
from stallwatch.operators.rules import suppress_exceptions
from stallwatch.operators.running import max_before, min_before, running, sum_before
from stallwatch.operators.sessions import sessionize
from tests.helpers import assert_same_rows, column, make_df, make_exception_rule, values

SKEWED_GROUPS = ["hot"] * 8 + ["cold", None]


@pytest.fixture
def rng():
    return random.Random(5)


def test_running_aggregates_span_slice_boundaries(spark, tiny_slices, rng):
    rows = [
        {
            "key": rng.choice(SKEWED_GROUPS),
            "at": ts,
            "x": rng.choice([None, rng.randint(-99, 99)]),
        }
        for ts in range(400)
    ]
    expected = []
    for row in rows:
        preceding = [
            other["x"]
            for other in rows[: row["at"]]
            if other["key"] == row["key"] and other["x"] is not None
        ]
        expected.append(
            (
                *row.values(),
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
    unordered_df = make_df(
        spark, "key string, at int, x int", rng.sample(rows, len(rows))
    )
    result = running(
        unordered_df,
        ["key"],
        ["at"],
        total=sum_before("x"),
        low=min_before("x"),
        high=max_before("x"),
    )
    assert_same_rows(result.collect(), expected)


def test_running_aggregate_distributes_single_group_across_partitions(
    spark, tiny_slices, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    result = running(spark.range(20_000), [], ["id"], before=sum_before(F.lit(1)))
    rows = result.select("id", "before", F.spark_partition_id().alias("task")).collect()
    assert all(row.before == row.id for row in rows)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5


def test_rows_are_numbered_without_gaps_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(300).select((F.col("id") % 7).alias("key"))
    numbered = values(number_rows(df, ["key"], "number", first=2**40), "number", "key")
    assert numbered == list(enumerate(sorted(i % 7 for i in range(300)), 2**40))


def test_null_safe_join_matches_null_keys(spark):
    df = make_df(spark, "key string", [{"key": None}, {"key": "a"}])
    lookup_df = make_df(spark, "key string, fact int", [{"key": None, "fact": 1}])
    assert values(null_safe_join(df, lookup_df, ["key"], "left")) == [
        (None, 1),
        ("a", None),
    ]


def test_case_insensitive_suppression_is_accent_sensitive(spark):
    texts = ["EXEC ŽLUŤ B", "exec žluť b", "exec zlut b", "exec žluť d", None]
    events = make_df(
        spark,
        schemas.HISTORY_SCHEMA,
        [make_exception_rule(text, username="App ", database="SHOP") for text in texts],
    )
    rules = make_df(spark, schemas.RULE_SCHEMA, [make_exception_rule("Žluť [A-C]")])
    assert column(
        suppress_exceptions(events, rules, case_sensitive=False), "sql_text"
    ) == [None, *texts[2:4]]
    assert suppress_exceptions(events, rules).count() == len(texts)


def test_sessions_split_only_when_gap_exceeds_threshold(spark, rng):
    rows = [
        {"key": rng.choice(SKEWED_GROUPS), "at": rng.randint(-400, 400)}
        for _ in range(200)
    ]
    expected = []
    for key in set(SKEWED_GROUPS):
        sessions = []
        for ts in sorted(row["at"] for row in rows if row["key"] == key):
            if not sessions or ts - sessions[-1][-1] > 10:
                sessions.append([])
            sessions[-1].append(ts)
        expected += [
            (key, ts, session[0], len(session))
            for session in sessions
            for ts in session
        ]
    result = sessionize(
        make_df(spark, "key string, at bigint", rows),
        ["key"],
        "at",
        10,
        size=(F.sum, F.lit(1)),
    )
    assert_same_rows(result.collect(), expected)


def test_finds_terminal_nodes_of_long_and_merging_chains(spark):
    edges = [{"node": node, "next": node + 1} for node in range(70)] + [
        {"node": 100, "next": 68}
    ]
    result = find_terminal_nodes(make_df(spark, "node bigint, next bigint", edges))
    assert values(result, "node", "last", "steps") == [
        (node, 70, 70 - node) for node in range(70)
    ] + [(100, 70, 3)]


def test_connected_components_of_shuffled_path_and_star_graphs(spark, rng):
    path = rng.sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 260)),
        (400, 400),
    ]
    result = connected_components(
        make_df(spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges])
    )
    assert dict(result.collect()) == dict.fromkeys(range(1, 120), 0) | dict.fromkeys(
        [*range(201, 260), 300], 200
    )


def test_enclosing_intervals_with_heavy_overlap(spark, tiny_slices, rng):
    rows = []
    for event_id in range(300):
        start = rng.randint(0, 40)
        interval = {"start": start, "end": start + rng.choice([1, 2, 5, 30])}
        rows.append(
            {
                "key": rng.choice(SKEWED_GROUPS),
                "event_id": event_id,
                **interval,
                "owner": rng.choice([1, 1, 1, 2, 3]),
            }
        )
    inner, outer = rows[:200], rows[100:]
    expected_counts, expected_earliest = {}, {}
    for row in inner:
        enclosing = [
            o
            for o in outer
            if o["key"] == row["key"]
            and o["start"] <= row["start"]
            and o["end"] >= row["end"]
        ]
        from_other_owners = [
            (other["start"], other["event_id"])
            for other in enclosing
            if other["owner"] != row["owner"]
        ]
        expected_counts |= {row["event_id"]: len(enclosing)} if enclosing else {}
        expected_earliest |= (
            {row["event_id"]: min(from_other_owners)[1]} if from_other_owners else {}
        )
    schema = "key string, event_id bigint, start bigint, end bigint, owner int"
    dfs = make_df(spark, schema, inner), make_df(spark, schema, outer)
    assert (
        dict(values(count_enclosing(*dfs, ["key"]), "event_id", "enclosing"))
        == expected_counts
    )
    assert (
        dict(
            values(
                find_earliest_enclosing(*dfs, ["key"], "owner"),
                "event_id",
                "earliest.event_id",
            )
        )
        == expected_earliest
    )


def test_cooldown_throttles_notifications_in_short_and_long_bursts(
    spark, tiny_slices, rng
):
    rows = [
        {
            "server_id": rng.choice([1] * 9 + [2]),
            "at": rng.randint(0, 500),
            "event_id": i,
        }
        for i in range(400)
    ]
    expected = []
    for server_id, ts, event_id in sorted(tuple(row.values()) for row in rows):
        if expected and expected[-1][0] == server_id and ts - expected[-1][1] < 12:
            expected[-1][3] += 1
        else:
            expected.append([server_id, ts, event_id, 0])
    timeouts = make_df(spark, "server_id bigint, at bigint, event_id bigint", rows)
    assert_same_rows(apply_cooldown(timeouts, cooldown=12).collect(), expected)
