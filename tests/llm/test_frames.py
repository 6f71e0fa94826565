"""Tests for the shared helpers: row filtering, training data sampling and word hashing."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallwatch.llm.frames import (
    MAX_LABELS,
    build_row_key,
    deduplicate_by_group,
    sample_per_label,
    limit_bytes_per_label,
    anti_join_by_key,
)
from stallwatch.llm.words import TokenizedTexts, chunk_bounds
from stallwatch.operators import joins
from tests.helpers import column, physical_plan, values


def make_texts_with_duplicates(spark):
    """Return documents (IDs 0-299 and null, with 0-9 duplicated) and groups mapping each multiple of 7 to the next ID."""
    docs = spark.range(311).selectExpr(
        "nullif(id % 301, 300) AS doc_id", "string(id % 301) AS text"
    )
    canonical_id = F.when(F.col("doc_id") % 7 == 0, F.col("doc_id") + 1).otherwise(
        F.col("doc_id")
    )
    groups = docs.select(
        build_row_key("doc_id", "text").alias("row"),
        canonical_id.alias("doc_id"),
        "text",
    )
    return docs, groups.select("row", build_row_key("doc_id", "text").alias("keeper"))


@pytest.mark.parametrize("bitmap_words", [1, 4, 2**19])
def test_row_filtering_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", bitmap_words)
    (docs, groups), key = make_texts_with_duplicates(spark), build_row_key(
        "doc_id", "text"
    )
    expected_ids = [doc_id for doc_id in range(300) if doc_id % 7]
    assert column(deduplicate_by_group(docs, key, groups), "doc_id") == [
        None,
        *expected_ids,
    ]
    unmatched_df = anti_join_by_key(docs, key, groups.filter("row != keeper"))
    assert column(unmatched_df, "doc_id") == [
        None,
        *sorted(expected_ids + expected_ids[:8]),
    ]


def test_deduplication_shuffles_rows_at_most_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs, groups = make_texts_with_duplicates(spark)
    plan = physical_plan(
        deduplicate_by_group(docs, build_row_key("doc_id", "text"), groups)
    )
    # One shuffle for the candidate rows and one for the keys they are joined with.
    assert re.findall(r"hashpartitioning\((\S*_key)#", plan) == ["_key", "_key"]


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr(
        "if(id < 7, 'rare', 'common') AS label", "lpad(id, 4, '0') AS text"
    )
    sample = sample_per_label(df, "text", 50)
    assert Counter(column(sample, "label")) == {"rare": 7, "common": 50}
    assert values(sample_per_label(df.repartition(5), "text", 50)) == values(sample)
    assert Counter(column(limit_bytes_per_label(sample, 43), "label")) == {
        "rare": 7,
        "common": 10,
    }
    with pytest.raises(ValueError, match=str(MAX_LABELS)):
        sample_per_label(df.withColumn("label", F.col("text")), "text", 1)


def test_word_hashes_match_iff_words_are_equal_ignoring_case():
    long_word = "abcdefgh" * 3_000
    texts = [
        "Ärger, «ÄRGER» — it’s 4x4!",
        None,
        "",
        f"{long_word}a {long_word}b {long_word}A",
        "12345678 123456789 東京。大阪",
    ]
    words = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    assert list(words.offsets[1:] - words.offsets[:-1]) == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_chunks_cover_every_text_once():
    bounds = list(chunk_bounds(pa.array(["x" * 300_000, None, *["y" * 1_000] * 600])))
    assert len(bounds) > 2 and [
        row for bound in bounds for row in range(*bound)
    ] == list(range(602))
    assert list(chunk_bounds(pa.array([], pa.string()))) == []
