"""Tests for the toxicity CNN, its thresholds and held-out accuracy. The insults are synthetic test data."""

import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stallwatch.llm.language import train_language_model
from stallwatch.llm.queries import read_table, toxicity_scores
from stallwatch.llm.text_cnn import TextCNNConfig, TextCNN, word_buckets
from stallwatch.llm.toxicity import (
    find_best_threshold,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import column, make_df
from tests.llm.corpus import (
    assert_columns_untouched,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = {"en": ["blockhead", "nitwit"], "fr": ["andouille", "cornichon"]}


def insert_phrase(text, phrase, seed):
    words = text.split()
    words.insert(random.Random(seed).randrange(len(words) + 1), phrase)
    return " ".join(words)


def make_corpus(spark, ids):
    """Build a corpus in which every fourth document is toxic."""
    langs = [("en", "fr", "en")[doc_id % 3] for doc_id in ids]
    insults = [
        "" if doc_id % 4 else INSULTS[lang][doc_id // 4 % 2]
        for doc_id, lang in zip(ids, langs)
    ]
    texts = [
        insert_phrase(generate_text(doc_id, 60, lang), insult, doc_id)
        for doc_id, lang, insult in zip(ids, langs, insults)
    ]
    return documents(spark, texts, doc_id=ids, lang=langs)


def get_word_buckets(texts):
    return list(word_buckets(pa.array(texts)))


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, range(400)).union(
            documents(spark, [None, "x"], doc_id=[400, None])
        )
    )
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 4 == 0)}
        for doc_id in [*range(400), 0, 1, 9_000]
    ]
    labels += [
        {"doc_id": 400, "toxic": 0},
        {"doc_id": 5, "toxic": None},
        {"doc_id": None, "toxic": 1},
    ]
    return train_toxicity_model(
        docs,
        make_df(spark, LABELS_SCHEMA, labels),
        train_language_model(docs),
        rows_per_label=150,
    )


def test_gradients_match_finite_differences():
    texts = get_word_buckets([generate_text(seed, 30) for seed in range(8)])
    labels = np.arange(8) % 2
    network = TextCNN(texts, labels, TextCNNConfig(steps=5))

    def compute_loss():
        return np.logaddexp(
            0, (1 - 2 * labels) * np.array([network.log_odds(text) for text in texts])
        ).mean()

    params = (
        network.embeddings,
        network.filters,
        network.biases,
        network.output,
        network.offset,
    )
    for param, gradient in zip(
        params, network._gradients(list(map(network._padded, texts)), labels)
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        param[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.1
        )
        param[max_index] -= 1e-3


def test_wider_filters_learn_a_phrase_of_harmless_words():
    labels = np.arange(900) % 2
    phrases = ("lost get", "get lost")
    texts = get_word_buckets(
        [
            insert_phrase(generate_text(seed, 12), phrases[label], seed)
            for seed, label in enumerate(labels)
        ]
    )

    def evaluate_accuracy(widths):
        network = TextCNN(
            texts[:700],
            labels[:700],
            TextCNNConfig(widths=widths, steps=600, learning_rate=0.03),
        )
        return np.mean(
            [
                (network.log_odds(text) > 0) == label
                for text, label in zip(texts[700:], labels[700:])
            ]
        )

    assert evaluate_accuracy((1, 2, 3)) > 0.95 and evaluate_accuracy((1,)) < 0.7


def test_threshold_shifts_only_when_error_reduction_justifies_it():
    def make_histogram(*rows):
        return pd.DataFrame(rows, columns=["label", "bin", "count"])

    assert find_best_threshold(
        make_histogram((0, -50, 900), (1, -20, 100)), 0.0
    ) == pytest.approx(-2.0)
    assert find_best_threshold(
        make_histogram((0, 30, 900), (1, 80, 100)), 0.0
    ) == pytest.approx(3.1)
    assert find_best_threshold(make_histogram((1, -60, 1)), 0.5) == pytest.approx(0.5)


def test_classifies_unseen_documents_with_per_language_thresholds(spark, model):
    assert set(model.thresholds) == {"en", "fr"}
    rows = score_toxicity(make_corpus(spark, range(1_000, 1_300)), model).collect()
    assert sum(row.predicted == (row.doc_id % 4 == 0) for row in rows) >= 297
    for row in rows:
        assert row.language == row.lang
        assert (
            row.predicted
            == (row.score >= 0.5)
            == (row.log_odds >= model.thresholds[row.lang])
        )


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(1, 60) * 700
    texts = [None, "", long_text, long_text + " NITWIT!", "blockhead", "blockhead"]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[0, 1, 2, None, 4, 4]), "score", "predicted"
    )
    rows = score_toxicity(docs, model).collect()
    assert_columns_untouched(rows)
    assert [row.predicted for row in rows] == [0, 0, 0, 1, 1, 1]
    assert 0 <= rows[0].score == rows[1].score and rows[4] == rows[5]
    assert score_toxicity(documents(spark), model).collect() == []


def test_model_trained_without_labels_predicts_non_toxic(spark, model):
    empty_model = train_toxicity_model(
        documents(spark), make_df(spark, LABELS_SCHEMA), model.languages
    )
    assert column(
        score_toxicity(documents(spark, ["nitwit", None]), empty_model), "predicted"
    ) == [0, 0]


def test_toxicity_scores_query_meets_min_f1_on_held_out_documents(spark):
    # The smaller samples hold out too few toxic documents for a meaningful F1 score.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = (
        toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(scored) == read_table(spark, data_dir, "documents").count()
    held_out_rows = [row for row in scored if row.held_out and row.toxic is not None]
    true_positives = sum(row.predicted and row.toxic for row in held_out_rows)
    assert (
        2 * true_positives / sum(row.predicted + row.toxic for row in held_out_rows)
        >= 0.9
    )
