"""Toxicity scoring with a convolutional network and per-language decision thresholds.

The network detects abuse less well in languages with fewer labels, so a single threshold would treat languages
unequally. Each language gets its own threshold, and the language is detected from the text itself.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.llm.frames import (
    broadcast_model,
    sample_per_label,
    text_or_empty,
    with_struct_fields,
    limit_bytes_per_label,
)
from stallwatch.llm.language import LanguageModel
from stallwatch.llm.text_cnn import TextCNNConfig, TextCNN, sigmoid, word_buckets
from stallwatch.operators.joins import probably_in
from stallwatch.scratch import materialize

# Candidate thresholds are the log-odds from -12 to 12, in steps of 0.1.
_BIN_WIDTH, _BINS_EACH_SIDE = 0.1, 120

# L2 penalty: moving a threshold one log-odds unit from its prior costs as much as this many errors.
_THRESHOLD_SHIFT_PENALTY = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """The network, the language identifier, and decision thresholds on the network's log-odds."""

    network: TextCNN
    languages: LanguageModel
    thresholds: Mapping[str, float] = field(default_factory=dict)
    default_threshold: float = 0.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    language_model: LanguageModel,
    rows_per_label: int = 4_000,
    bytes_per_label: int = 16 * 2**20,
    config: TextCNNConfig = TextCNNConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the documents whose id has a label in ``labels``: 0 for non-toxic, any other value for toxic.

    The network is fitted to a sample of at most ``rows_per_label`` full texts and ``bytes_per_label`` bytes per label.
    The thresholds are then tuned on all labelled documents, using a histogram of their scores.

    Null labels, null ids and labels with no matching document are ignored. An id with several labels is toxic if any of
    them is. If either class has no examples, all texts get the same score, which is below 0.5 unless all examples are
    toxic.
    """
    texts_df = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    doc_labels_df = labels.select(
        F.col(id_col).alias("doc_id"),
        F.col(label_col).cast("boolean").cast("int").alias("label"),
    )
    doc_labels_df = (
        doc_labels_df.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts_df, "doc_id", "left_semi")
    )
    doc_labels_df = materialize(doc_labels_df)

    sampled_labels_df = sample_per_label(doc_labels_df, "doc_id", rows_per_label)
    train_df = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .select("text", "label")
        .distinct()
    )
    model = ToxicityModel(
        _fit_network(
            limit_bytes_per_label(train_df, bytes_per_label).toArrow(), config
        ),
        language_model,
    )

    scored_df = score_toxicity(
        probably_in(texts_df, "doc_id", doc_labels_df.select("doc_id")), model
    ).drop("text")
    bins = F.greatest(
        F.lit(-_BINS_EACH_SIDE),
        F.least(F.lit(_BINS_EACH_SIDE), F.floor(F.col("log_odds") / _BIN_WIDTH)),
    )
    counts_df = (
        scored_df.join(doc_labels_df, "doc_id")
        .groupBy("language", "label", bins.alias("bin"))
        .count()
    )
    histogram = counts_df.toArrow().to_pandas()
    global_threshold = find_best_threshold(histogram, 0.0)
    thresholds = {
        language: find_best_threshold(rows, global_threshold)
        for language, rows in histogram.groupby("language")
    }
    return replace(model, thresholds=thresholds, default_threshold=global_threshold)


def _fit_network(sample: pa.Table, config: TextCNNConfig) -> TextCNN:
    """Fit the network on one text per near-duplicate group, so their shared rare words do not appear predictive."""
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    examples = {}
    for text, label in zip(
        word_buckets(sample["text"].combine_chunks()), sample["label"].to_pylist()
    ):
        words = text[:, 0].astype(np.uint32)
        trigram_hashes = (words[:-2] * 0x9E3779B1 ^ words[1:-1]) * 0x85EBCA77 ^ words[
            2:
        ] << 10
        # Near-duplicates almost always share a trigram MinHash. Short texts collide by chance, so match those exactly.
        examples.setdefault(
            (
                label,
                (
                    int(trigram_hashes.min())
                    if len(trigram_hashes) > 32
                    else words.tobytes()
                ),
            ),
            text,
        )
    return TextCNN(
        list(examples.values()),
        np.array([label for label, _ in examples], np.int64),
        config,
    )


def find_best_threshold(histogram: pd.DataFrame, prior: float) -> float:
    """Return the threshold that minimizes errors on ``(label, bin, count)`` rows, regularized toward ``prior``."""
    counts = np.zeros((2, 2 * _BINS_EACH_SIDE + 1))
    np.add.at(
        counts,
        (histogram["label"], histogram["bin"] + _BINS_EACH_SIDE),
        histogram["count"],
    )
    true_negatives, false_negatives = np.cumsum(counts, axis=1) - counts
    candidates = np.arange(-_BINS_EACH_SIDE, _BINS_EACH_SIDE + 1) * _BIN_WIDTH
    errors = false_negatives + counts[0].sum() - true_negatives
    return float(
        candidates[
            np.argmin(errors + _THRESHOLD_SHIFT_PENALTY * np.square(candidates - prior))
        ]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score``, ``predicted``, ``language`` and ``log_odds`` (raw network output) columns.

    The score ranges from 0 to 1 and equals 0.5 at the threshold for the text's ``language``; ``predicted`` is 1 for
    scores of at least 0.5. Only the text column is read, and it is never truncated. Null and empty texts are scored as
    texts with no words. Rows are processed independently, so duplicate rows get the same result and empty input
    produces empty output. The model has a fixed size, and there is no shuffle.
    """
    model_bc = broadcast_model(docs, model)

    @F.arrow_udf("score double, predicted int, language string, log_odds double")
    def score_batch(texts: pa.Array) -> pa.Array:
        model = model_bc.value
        languages = [language for language, _ in model.languages.predict(texts)]
        log_odds = np.array(
            [model.network.log_odds(text) for text in word_buckets(texts)]
        )
        scores = sigmoid(
            log_odds
            - [
                model.thresholds.get(language, model.default_threshold)
                for language in languages
            ]
        )
        fields = [
            scores,
            (scores >= 0.5).astype(np.int32),
            pa.array(languages, pa.string()),
            log_odds,
        ]
        return pa.StructArray.from_arrays(
            fields, ["score", "predicted", "language", "log_odds"]
        )

    return with_struct_fields(
        docs, score_batch.asNondeterministic()(text_or_empty(text_col))
    )
