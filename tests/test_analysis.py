"""Test the analyses on synthetic scenarios that the sample data does not isolate."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, count

import pytest

from stallwatch import schemas
from stallwatch.analysis import statements
from stallwatch.analysis.co_occurrence import frequent_pairs
from stallwatch.analysis.root_causes import rank_causes
from stallwatch.analysis.segments import find_risky_segments, risky_segments
from stallwatch.operators import joins
from stallwatch.plain_sql import load_sql
from tests.helpers import (
    assert_matches_sql,
    at,
    completion,
    make_df,
    values,
    write_tables,
)


def test_injected_root_cause_ranks_first_for_each_storm(spark):
    ids = count(1)

    def make_burst(database, hour, result_code=schemas.TIMEOUT, **fields):
        fields |= {
            "database_name": database,
            "object_name": f"usp_{database}",
            "session_id": 51,
            "cpu_time": 0,
        }
        return [
            completion(
                next(ids), at(hours=hour, seconds=10 * step), result_code, **fields
            )
            for step in range(12)
        ]

    writer = completion(
        0,
        at(hours=9.5),
        schemas.SUCCESS,
        3600,
        database_name="locked",
        session_id=60,
        writes=500,
    )
    rows = [writer, *make_burst("locked", 9), *make_burst("busy", 9)]
    rows += make_burst("replanned", 1, schemas.SUCCESS, query_hash=5, plan_handle="old")
    rows += make_burst("replanned", 9, query_hash=5, plan_handle="new")
    rows += make_burst("skewed", 1, schemas.SUCCESS, sql_text="exec usp_skewed @Id=1")
    rows += make_burst("skewed", 9, sql_text="exec usp_skewed @Id=7")
    causes = rank_causes(make_df(spark, schemas.COMPLETION_SCHEMA, rows + rows[:20]))
    assert values(causes, "database_name", "pos", "cause", "explained", "evidence") == [
        ("busy", 1, "load", 12, None),
        ("locked", 1, "blocking_writer", 12, "request 0 with 500 writes"),
        ("replanned", 1, "plan_change", 12, "query 5 moved from plan old to new"),
        ("skewed", 1, "heavy_argument", 12, "usp_skewed with @id=7"),
    ]


def test_load_factor_compares_storm_minutes_with_all_active_minutes(spark):
    storm_rows = [completion(step, at(hours=9, seconds=step)) for step in range(8)]
    background_rows = [
        completion(10 + hour, at(hours=hour), schemas.SUCCESS) for hour in range(4)
    ]
    causes = rank_causes(
        make_df(spark, schemas.COMPLETION_SCHEMA, storm_rows + background_rows)
    )
    assert values(causes, "cause", "share", "load_factor") == [
        ("load", 1, pytest.approx(8 / (12 / 5)))
    ]


def test_pair_counts_are_exact_when_large_slots_are_tiled_separately(spark):
    rng = random.Random(8)
    names = [f"n{i:02d}" for i in range(40)]
    slots = [
        sorted(rng.sample(names, size))
        for size in [40, 40, 30, *rng.choices(range(1, 12), k=60)]
    ]
    events = [
        (name, at(minutes=5 * index))
        for index, slot in enumerate(slots)
        for name in slot
    ]
    rows = [
        {"id": row_id, "server_id": 1, "object_name": name, "event_time_utc": time}
        for row_id, (name, time) in enumerate(events)
    ]
    pair_counts = Counter(pair for slot in slots for pair in combinations(slot, 2))
    pairs = frequent_pairs(make_df(spark, schemas.HISTORY_SCHEMA, rows), tile_names=4)
    expected = sorted(
        (*pair, support) for pair, support in pair_counts.items() if support >= 5
    )
    assert 0 < len(expected) < len(pair_counts)
    assert values(pairs, "object_a", "object_b", "slots_together") == expected


@pytest.mark.parametrize(
    "name", ["statement_fingerprints", "hot_parameter_values", "tables_in_timeouts"]
)
def test_fuzzed_statements_match_reference_scanner(spark, tmp_path, name):
    # The statements are random token sequences in which quotes, comments and brackets overlap arbitrarily.
    rng = random.Random(6)
    tokens = [
        *"''[]-/*.,;=?@#_ \t\r\nNna17Ž😀",
        "--",
        "/*",
        "*/",
        "N'",
        " from ",
        "JOIN\n",
        "into",
        " @p=",
        "@Q = ",
    ]
    query_type = "rpc" if name == "hot_parameter_values" else "batch"
    texts = ("".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(8000))
    # Give each row a unique object name and database so that aggregation cannot hide a mismatch.
    history = [
        {
            "id": i,
            "server_id": 1,
            "query_type": query_type,
            "object_name": str(i),
            "database_name": str(i),
            "sql_text": text,
        }
        for i, text in enumerate(texts)
    ]
    input_dir = write_tables(tmp_path, timeout_history=history)
    assert (
        assert_matches_sql(
            getattr(statements, name)(spark, input_dir), input_dir, load_sql(name)
        )
        > 100
    )


@pytest.mark.parametrize("bitmap_is_full", [False, True])
def test_segments_handle_nulls_duplicates_and_values_shared_across_dimensions(
    spark, tmp_path, monkeypatch, bitmap_is_full
):
    if bitmap_is_full:
        monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)
    rng = random.Random(5)
    names = [None, "", "a", "a ", "A", "b"]

    def make_request(request_id):
        fields = {
            col_name: rng.choice(names)
            for col_name in ("database_name", "username", "client_hostname")
        }
        fields |= {
            "server_id": rng.choice([None, 1, 2]),
            "query_hash": rng.choice([None, 0, 1, 2]),
        }
        is_timeout = rng.random() < (
            0.8 if fields["username"] == fields["client_hostname"] else 0.05
        )
        return completion(
            request_id,
            at(),
            schemas.TIMEOUT if is_timeout else rng.choice([None, schemas.SUCCESS]),
            **fields,
        )

    completions = [make_request(request_id) for request_id in range(3000)]
    input_dir = write_tables(
        tmp_path, request_completions=completions + completions[:500]
    )
    assert (
        assert_matches_sql(
            risky_segments(spark, input_dir), input_dir, load_sql("risky_segments")
        )
        > 0
    )


@pytest.mark.parametrize(
    ("min_timeouts", "expected"),
    [(0, [("a", 3, 2), ("b", 3, 0)]), (2, [("a", 3, 2)]), (3, [])],
)
def test_segment_min_timeouts_is_inclusive(spark, min_timeouts, expected):
    null_fields = dict.fromkeys(("server_id", "database_name", "client_hostname"))
    completions = [
        completion(
            request_id,
            at(),
            schemas.TIMEOUT * (request_id < 2),
            username=user,
            **null_fields,
        )
        for request_id, user in enumerate("aaabbb")
    ]
    segments_df = find_risky_segments(
        make_df(spark, schemas.COMPLETION_SCHEMA, completions),
        min_timeouts,
        lift=Fraction(0),
    )
    assert values(segments_df, "username", "requests", "timeouts") == expected
