"""End-to-end tests that each corpus pipeline stage passes its output to the next."""

from collections import Counter

import corpus_pipeline
from stallwatch.scratch import materialize
from tests.helpers import write_parquet_file
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_columns_untouched,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_chained_stages_handle_edge_case_rows(spark, tmp_path):
    item = generate_text("item", 40)
    long_text = generate_text("long", 30_000)
    write_parquet_file(
        tmp_path / "benchmark.parquet", BENCHMARK_SCHEMA, [{"item_id": 1, "text": item}]
    )
    clean = [
        (doc_id, generate_text(doc_id, 1_000, lang), lang, "abc"[doc_id % 3])
        for doc_id, lang in enumerate(["en", "fr"] * 45)
    ]
    clean += [
        (90, long_text, None, None),
        (None, generate_text("nameless", 1_000), "en", "c"),
    ]
    invalid = [(100, None, "en", "a"), (101, "", None, "a"), (102, "1 + 1", "fr", "b")]
    duplicates = [
        clean[0],
        (110, *clean[1][1:]),
        (111, f"{long_text} the end", "en", "b"),
    ]
    contaminated_row = (120, f"{generate_text('host', 300)} {item}", "en", "c")
    ids, texts, langs, sources = zip(*clean, *invalid, *duplicates, contaminated_row)
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids, lang=langs, source=sources),
        "score",
        "shard",
    )

    input_dtypes, id_counts_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        rows = docs.collect()
        assert_columns_untouched(rows)
        id_counts_by_stage.append(Counter(row.doc_id for row in rows))

    expected_by_stage = [
        clean + duplicates + [contaminated_row],
        clean + [contaminated_row],
        clean,
    ]
    assert id_counts_by_stage[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert (
        id_counts_by_stage[3] == id_counts_by_stage[4]
        and id_counts_by_stage[3].keys() < id_counts_by_stage[2].keys()
    )
    assert Counter(row.source for row in rows) == {"a": 17, "b": 35, "c": 52, None: 1}
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_parquet_file(tmp_path / "benchmark.parquet", BENCHMARK_SCHEMA, [])
    write_parquet_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
        and result.collect() == []
    )
