"""Small synthetic input tables covering edge cases: ties, nulls, duplicates, boundary timestamps and unusual strings.

Values are drawn from short lists and timestamps from coarse intervals to force collisions. The data is skewed
towards one server.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from stallwatch import schemas
from tests.helpers import (
    at,
    completion,
    record,
    make_exception_rule,
    server,
    write_tables,
)

NAMES = [
    "usp_a",
    "usp_a ",
    "USP_A",
    "usp_b",
    "",
    " ",
    "<b>&amp;",
    "Žluť\t",
    "😀",
    "\uff5e",
    "x" * 300,
    None,
]
NAMES += [f"usp_{index}" for index in range(8)]
STATEMENTS = [
    "exec usp_a @Id=1, @id = 2, @Tag=N'it''s, @no=1'",
    "exec usp_a @Id=1",
    "exec usp_a @Id=1 ",
    "EXEC usp_b @Id=17,@Tag='open",
    "select 1.5e3, 0x1F, t1.a from [Order Lines].x JOIN dbo.#t -- from hidden\nwhere b in (1, 2 ,N'3')",
    "/* from a */ UPDATE\nŽluť SET x = 'from b'; insert into[c] select * from [unclosed",
    "",
    None,
]
USERS = ["app", "app", "app  ", "APP", "", None]
DATABASES = ["shop", "shop", "shop ", "Shop", None]
HOSTS = ["web1", "web1", "web1 ", "web2", "", None]
SERVER_IDS = [1, 1, 1, 1, 2, 3, 9]
DURATIONS = [
    0,
    1,
    499_999,
    500_000,
    30_000_000,
    30_000_000,
    60_000_000,
    600_000_000,
    -5,
    None,
]
PATTERNS = ["usp_b", "usp_b", "@Id=[0-9]_", "from%where", "[^a-z]luť", "[x", "never\\"]


def _random_time(rng, days):
    """Return a random timestamp in 30-second steps, usually within minutes of a scheduled run or midnight."""
    return at(
        days=rng.choice(days),
        hours=rng.choice([0, 6, 16]),
        seconds=30 * rng.randint(-12, 12),
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.04 else value


def _random_shared_fields(rng):
    return {
        "server_id": rng.choice(SERVER_IDS),
        **{
            metric: rng.choice([0, 0, 3, 1500, 3_000_000, -7, None])
            for metric in schemas.METRICS
        },
        "duration": rng.choice(DURATIONS),
        "object_name": rng.choice(NAMES),
        "sql_text": rng.choice(STATEMENTS),
        "username": rng.choice(USERS),
        "database_name": rng.choice(DATABASES),
        "client_hostname": rng.choice(HOSTS),
        "session_id": rng.choice([51, 52, 53, None]),
        "transaction_id": rng.choice([0, 7, 8, None]),
    }


def _generate_history(rng):
    rows = []
    for _ in range(900):
        event_time = _random_time(rng, [-22, -21, -17, -10, -4, -3, -2, 0, 0, 1])
        fields = {
            "query_type": rng.choice(["rpc", "rpc", "batch", None]),
            "result": _maybe_null(rng, "Abort"),
        }
        fields |= {
            "event_time": _maybe_null(rng, event_time),
            "event_time_utc": _maybe_null(rng, event_time - timedelta(hours=1)),
        }
        rows.append(_random_shared_fields(rng) | fields)
    nightly_times = [at(days=day, hours=3) for day in (-1, 0, 1)]
    rows += [
        rows[0]
        | {
            "object_name": "usp_nightly",
            "event_time": event_time,
            "event_time_utc": event_time,
        }
        for event_time in nightly_times
    ]
    rows += rng.choices(rows[:10], k=30)
    return [
        row | {"id": row_id}
        for row, row_id in zip(rows, rng.sample(range(1, 5000), len(rows)))
    ]


def generate_edge_case_feed(rng):
    """Generate random requests, one long retry chain and duplicate deliveries, in random order."""
    rows = []
    for event_id in range(1, 701):
        fields = _random_shared_fields(rng) | {
            "event_name": rng.choice(
                [schemas.RPC_EVENT] * 4 + [schemas.BATCH_EVENT] * 2 + ["attention"]
            ),
            "query_hash": rng.choice([0, -3, 5, None]),
            "plan_handle": rng.choice(["0a", "0A", "0b", None]),
        }
        rows.append(
            completion(
                event_id,
                _maybe_null(rng, _random_time(rng, [0])),
                rng.choice([0, 0, 1, 2, 2, None]),
                **fields,
            )
        )
    rows += [
        completion(
            1000 + attempt, at(hours=23, minutes=attempt), sql_text="exec usp_stuck"
        )
        for attempt in range(130)
    ]
    rows += rng.choices(rows, k=40) + [rows[-1]] * 100
    return rng.sample(rows, len(rows))


def generate_edge_case_records(rng):
    """Generate late, early, duplicate and malformed trace records, some from an unrelated trace, in random order."""
    rows = []
    for record_id in range(1, 301):
        event_time = _random_time(rng, [0, 1, 4, 5])
        written_at = event_time + timedelta(
            seconds=rng.choice([0, 5, 5, 6, 30, -60, 40_000])
        )
        fields = {
            "text": rng.choice(STATEMENTS[:-1]),
            "name": rng.choice(NAMES[:4]),
            "username": rng.choice(USERS[:4]),
        }
        row = record(
            record_id,
            _maybe_null(rng, event_time),
            rng.choice(SERVER_IDS + [4]),
            written_at,
            **fields,
        )
        xml = row["event_data"]
        malformed_payloads = [
            None,
            "",
            xml[:-3],
            xml.replace("30000000", "3e7"),
            xml.replace("2024-04", "2024-14"),
        ]
        row["event_data"] = (
            rng.choice(malformed_payloads) if rng.random() < 0.1 else xml
        )
        rows.append(
            row
            | ({"file_name": "Timeouts_queries_0.xml"} if rng.random() < 0.1 else {})
        )
    rows += rng.choices(rows, k=30)
    return rng.sample(rows, len(rows))


def _generate_requests(rng):
    def random_time_bound(unset_sentinel):
        return rng.choice(
            [
                None,
                unset_sentinel,
                datetime(1999, 1, 1),
                datetime(2099, 1, 1),
                *[_random_time(rng, [-21, -3, 0, 1])] * 6,
            ]
        )

    return [
        {
            "request_id": request_id,
            "server_id": rng.choice(SERVER_IDS + [4]),
            "called_at": _random_time(rng, [0, 1]),
            "start_time": random_time_bound(datetime(1900, 1, 1)),
            "end_time": random_time_bound(datetime(1901, 1, 1)),
            "threshold": rng.choice([None, -1, 20]),
            "recipients": rng.choice([None, "", "dba@example.org"]),
        }
        for request_id in range(1, 301)
    ]


def write_edge_case_tables(output_dir, seed=7):
    """Write all input tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    draft_rules = [
        make_exception_rule(pattern, username=rng.choice(USERS))
        for pattern in [*PATTERNS, "", "exec", "_", None]
    ]
    return write_tables(
        output_dir,
        timeout_history=_generate_history(rng),
        request_completions=generate_edge_case_feed(rng),
        trace_events=generate_edge_case_records(rng),
        report_requests=_generate_requests(rng),
        exception_rules=[
            make_exception_rule(pattern, 2 * index + 1, "app ")
            for index, pattern in enumerate(PATTERNS)
        ],
        rule_drafts=[
            rule | {"draft_id": 50 - index} for index, rule in enumerate(draft_rules)
        ],
        monitored_servers=[
            server(
                1,
                time_zone="America/New_York",
                utc_offset_minutes=-240,
                threshold=8,
                server_name="A\\<B>",
            ),
            server(
                2, time_zone="EST5", utc_offset_minutes=345, threshold=-1, recipients=""
            ),
            server(3, time_zone="Asia/Kathmandu", recipients=None),
            server(5),
        ],
    )
