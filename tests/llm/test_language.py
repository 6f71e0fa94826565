"""Tests for language identification on held-out texts."""

import pytest

from stallwatch.llm.language import (
    identify_language,
    filter_languages,
    train_language_model,
)
from stallwatch.llm.queries import document_languages, read_table
from tests.helpers import column, physical_plan, values
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_untouched,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_labelled_documents(spark, seeds, num_words):
    langs = [lang for _ in seeds for lang in SYLLABLES]
    return documents(
        spark,
        [generate_text(seed, num_words, lang) for seed in seeds for lang in SYLLABLES],
        lang=langs,
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = documents(
        spark, [None, "", "123", "unlabelled"], lang=["en", "xx", "xx", None]
    )
    training_docs = with_conflicting_columns(
        make_labelled_documents(spark, range(40), 30).union(invalid_docs)
    )
    return train_language_model(training_docs, rows_per_language=30)


def test_distinguishes_similar_languages_within_a_family(spark, model):
    assert model.languages == [["de", "en"], ["es", "fr"], ["ru"]]
    rows = identify_language(
        make_labelled_documents(spark, range(100, 160), 15), model
    ).collect()
    assert sum(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows
    ) >= 0.99 * len(rows)


def test_handles_edge_case_rows(spark, model):
    french_then_german = (
        generate_text(1, 3_000, "fr") + " " + generate_text(1, 60_000, "de")
    )
    texts = [
        None,
        "",
        "12 + 3 …",
        french_then_german,
        generate_text(2, 20, "ru").upper(),
        generate_text(3, 20),
        generate_text(3, 20),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[0, 1, 2, 3, None, 5, 5], lang=["es"] * 7),
        "score",
    )
    rows = identify_language(docs, model).collect()
    assert_columns_untouched(rows)
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "de",
        "ru",
        "en",
        "en",
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[5] == rows[6]

    filtered_df = filter_languages(docs, model, wanted=["de", "en"])
    assert filtered_df.columns == docs.columns and column(filtered_df, "doc_id") == [
        3,
        5,
        5,
    ]
    assert physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_filters_out_text_with_evenly_mixed_languages(spark, model):
    mixed_text = " ".join(
        generate_text(1, 500, lang) for lang in ("de", "en", "es", "fr")
    )
    assert column(
        filter_languages(
            documents(spark, [mixed_text, generate_text(1, 500)]), model, min_score=0.7
        ),
        "doc_id",
    ) == [1]


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark))
    assert values(
        identify_language(documents(spark, ["words"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert column(
        filter_languages(documents(spark, ["words", "42"]), empty_model), "text"
    ) == ["words"]
    assert identify_language(documents(spark), empty_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    rows = document_languages(spark, data_dir).join(docs, "doc_id", "full").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert 0.15 < len(is_correct) / len(rows) < 0.25 and sum(is_correct) >= 0.98 * len(
        is_correct
    )
    assert all(0 <= row.score <= 1 for row in rows)
