"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallwatch.catalog import discover_queries
from stallwatch.plain_sql import load_sql, statement_names
from stallwatch.session import default_settings
from tests.helpers import SMALL_SLICE_CONF, assert_matches_sql, write_tables

QUERIES = discover_queries()

# Queries with a column that SQL cannot express, mapped to (statement for the other columns, excluded column).
PARTIAL_SQL_REFERENCES = {
    "ingest_incremental": ("appended_events", "id"),
    "ingest_stream": ("streamed_events", "id"),
    "alert_outbox": ("alert_envelopes", "body"),
    "recipient_digests": ("digest_envelopes", "body"),
}
QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & statement_names() | PARTIAL_SQL_REFERENCES.keys()
)


def assert_query_matches_sql(spark, input_dir, name):
    statement, *excluded_cols = PARTIAL_SQL_REFERENCES.get(name, (name,))
    return assert_matches_sql(
        QUERIES[name](spark, input_dir).drop(*excluded_cols),
        input_dir,
        load_sql(statement),
    )


def run_checks_concurrently(request, check):
    """Run ``check`` for each selected test using the fixture, concurrently because planning dominates on small data."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


@pytest.fixture(scope="module")
def on_sample_data(request, spark, data_dir):
    return run_checks_concurrently(
        request, lambda name: assert_query_matches_sql(spark, data_dir, name)
    )


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir):
    with default_settings(spark, SMALL_SLICE_CONF):
        return run_checks_concurrently(
            request, lambda name: assert_query_matches_sql(spark, awkward_dir, name)
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_checks_concurrently(
        request, lambda name: QUERIES[name](spark, input_dir).collect()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample_data, name):
    assert on_sample_data[name].result() > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data_with_small_slices(on_awkward_data, name):
    assert on_awkward_data[name].result() > 0


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_no_rows(on_empty_tables, name):
    assert on_empty_tables[name].result() == []
