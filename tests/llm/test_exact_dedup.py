"""Tests for exact deduplication, including which stage resolves each row."""

import re
from unittest import mock

from stallwatch.llm import exact_dedup
from stallwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from stallwatch.llm.plain_sql import EXACT_DUPLICATE_GROUPS_SQL
from stallwatch.llm.queries import exact_duplicate_groups, read_table
from tests.helpers import assert_matches_sql, physical_plan, values
from tests.llm.corpus import (
    assert_columns_untouched,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_resolves_each_row_at_earliest_possible_stage(spark):
    long_text = generate_text(1, 50_000)
    texts = ["unique length", "abc", "xyz", long_text + "1", long_text + "2"]
    texts += ["a \t\nb c", "a b\rc", " a b c", "A b c", "a\xa0b c"]
    assert values(find_exact_duplicates(documents(spark, texts))) == [
        (0, 0, 1, True, "length"),
        (1, 1, 1, True, "prefix"),
        (2, 2, 1, True, "prefix"),
        (3, 3, 1, True, "content"),
        (4, 4, 1, True, "content"),
        (5, 5, 2, True, "content"),
        (6, 5, 2, False, "content"),
        (7, 7, 1, True, "prefix"),
        (8, 8, 1, True, "prefix"),
        (9, 9, 1, True, "prefix"),
    ]


def test_handles_edge_case_rows(spark):
    texts = [None, "", "same", "same", "same", "reused id", "nameless"]
    ids = [2, 1, 3, 3, None, 3, None]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids), "length", "prefix", "keep_id"
    )
    assert values(find_exact_duplicates(docs).drop("settled_by")) == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (3, 3, 3, True),
        (3, 3, 3, True),
    ]
    deduped_rows = drop_exact_duplicates(docs).collect()
    assert_columns_untouched(deduped_rows)
    assert sorted(row.text for row in deduped_rows) == [
        "",
        "nameless",
        "reused id",
        "same",
    ]


def test_distinguishes_texts_with_same_id_length_and_prefix(spark):
    docs = documents(
        spark,
        ["start a", "start b", "start b", "start c", "start c"],
        doc_id=[1, 1, 1, 1, 0],
    )
    deduped_df = drop_exact_duplicates(docs, prefix_chars=5)
    assert values(deduped_df, "doc_id", "text") == [
        (0, "start c"),
        (1, "start a"),
        (1, "start b"),
    ]


def test_first_pass_skips_full_text_hash_and_text_is_never_shuffled(
    spark, data_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    with mock.patch.object(
        exact_dedup, "materialize", wraps=exact_dedup.materialize
    ) as materialize_spy:
        find_exact_duplicates(read_table(spark, data_dir, "documents"))
    plans = [physical_plan(call.args[0]) for call in materialize_spy.call_args_list]
    assert "xxhash64(text#" not in plans[0] and "sha2" not in plans[0]
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark)).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert (
        assert_matches_sql(
            exact_duplicate_groups(spark, data_dir),
            data_dir,
            EXACT_DUPLICATE_GROUPS_SQL,
        )
        > 0
    )
