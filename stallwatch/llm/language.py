"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs), with one SVM per pair of families and one per pair of
languages in a family. An SVM for two similar languages is trained on only those two, so its weights focus on the
features that distinguish them. Features are hashed byte n-grams, which require no word segmentation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName
from stallwatch.llm.frames import (
    broadcast_model,
    sample_per_label,
    text_or_empty,
    with_struct_fields,
    limit_bytes_per_label,
)
from stallwatch.llm.words import CaseFoldedTexts, chunk_bounds
from stallwatch.operators.layout import create_literal_df
from stallwatch.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 15
_FEATURES = 2**_FEATURE_BITS

# Masks that extract n-grams of 1 to 4 bytes from a window, and an odd hash multiplier for each n-gram size.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
_WINDOW_BATCH_SIZE = 2**18

# Up to this many windows, sorting a text's n-grams is cheaper than scanning a dense array of feature counts.
_MAX_WINDOWS_TO_SORT = 2**13

# Sigmoid scale that maps a margin to a confidence: 0.5 at the decision boundary and 0.98 at the target training margin.
_SCORE_SCALE = 4.0

# Limits the model to 128 MB, since it is collected to the driver and broadcast.
_MAX_MACHINES = 1_024

SparseFeatures = tuple[np.ndarray, np.ndarray]


def has_letter(text: ColumnOrName) -> Column:
    """Return whether the text contains a letter in any script, or false if it is null."""
    return text_or_empty(text).rlike(r"\p{L}")


def _hash_ngrams(windows: np.ndarray) -> np.ndarray:
    hashes = windows.copy() & _NGRAM_MASKS
    hashes *= _NGRAM_HASH_MULTIPLIERS
    hashes >>= np.uint32(32 - _FEATURE_BITS)
    return hashes.ravel()


def _count_ngrams(windows: np.ndarray) -> np.ndarray:
    """Return dense feature counts for one text, splitting long texts in half recursively to limit memory use."""
    if len(windows) > _WINDOW_BATCH_SIZE:
        return sum(map(_count_ngrams, np.array_split(windows, 2)))
    return np.bincount(_hash_ngrams(windows), minlength=_FEATURES)


def _count_ngrams_sparse(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a text's nonzero features in ascending order, along with their counts."""
    if len(windows) > _MAX_WINDOWS_TO_SORT:
        counts = _count_ngrams(windows)
        indices = np.flatnonzero(counts > 0)
        return indices, counts[indices]
    hashes = _hash_ngrams(windows)
    hashes.sort()
    is_boundary = np.ones(len(hashes) + 1, bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_boundary[1:-1])
    (bounds,) = is_boundary.nonzero()
    return hashes.take(bounds[:-1]).astype(np.intp), bounds[1:] - bounds[:-1]


def _extract_features(texts: pa.Array) -> Iterator[SparseFeatures]:
    """Yield a sparse unit vector for each full text: n-gram indices and the square roots of their relative frequencies."""
    for chunk_start, chunk_end in chunk_bounds(texts):
        case_folded = CaseFoldedTexts(texts[chunk_start:chunk_end])
        windows = case_folded.windows("<u4")
        for start, end in pairwise(case_folded.offsets.tolist()):
            indices, counts = _count_ngrams_sparse(windows[start : end - 3])
            # Feature 0 is always first and would count punctuation and whitespace. Set it to 1 to act as the intercept.
            counts[0] = 1
            frequencies = counts.astype(np.float32)
            yield indices, np.sqrt(frequencies / frequencies.sum())


def _fit_svm(
    examples: Sequence[SparseFeatures], signs: Sequence[int], cost: float, epochs: int
) -> np.ndarray:
    """Fit the weights of a hinge-loss SVM on unit vectors using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(examples)).tolist():
            indices, values = examples[row]
            dual = min(
                max(
                    duals[row] + 1 - signs[row] * float(weights[indices] @ values), 0.0
                ),
                cost,
            )
            if dual != duals[row]:
                weights[indices] += (dual - duals[row]) * signs[row] * values
                duals[row] = dual
    return weights


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """A classifier over the classes in ``entrants``, with one weight column per pair in ``itertools.combinations`` order."""

    entrants: Sequence
    weights: np.ndarray

    def winner(self, features: SparseFeatures) -> tuple[object, float]:
        """Return the class with the most votes and a confidence based on its minimum margin, which also breaks ties."""
        if len(self.entrants) == 1:
            return self.entrants[0], 1.0
        indices, values = features
        margins = [[] for _ in self.entrants]
        decision_values = (values @ self.weights.take(indices, axis=0)).tolist()
        for (first, second), margin in zip(combinations(margins, 2), decision_values):
            first.append(margin)
            second.append(-margin)
        scores = [
            (sum(margin > 0 for margin in class_margins), min(class_margins))
            for class_margins in margins
        ]
        best_score = max(scores)
        return (
            self.entrants[scores.index(best_score)],
            (1 + math.tanh(_SCORE_SCALE * best_score[1] / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model in which a family classifier selects that family's language classifier."""

    families: _OneVsOneClassifier

    @property
    def languages(self) -> list[list[str]]:
        """The languages the model was trained on, grouped by family."""
        return [list(family.entrants) for family in self.families.entrants]

    def predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Return the most likely known language for each text, scored by the product of both stages' confidences."""
        if not self.families.entrants:
            return [(UNDETERMINED, 0.0)] * len(texts)
        predictions = []
        for features in _extract_features(texts):
            family, family_confidence = self.families.winner(features)
            language, confidence = family.winner(features)
            predictions.append((language, family_confidence * confidence))
        return predictions


def train_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    rows_per_language: int = 1_000,
    bytes_per_language: int = 8 * 2**20,
    cost: float = 4.0,
    epochs: int = 15,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on a sample of distinct, untruncated texts, capped by ``rows_per_language`` and ``bytes_per_language``.

    Each SVM is fitted in its own task for ``epochs`` passes with error penalty ``cost``. A language missing from
    ``families`` is treated as its own family. Rows with a null label or no letters are ignored, and texts are
    deduplicated. If no rows remain, the model has no languages.
    """
    examples = labelled_df.select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("label")
    )
    sample = sample_per_label(
        examples.dropna(subset="label"), "text", rows_per_language
    ).filter(has_letter("text"))
    sample = materialize(limit_bytes_per_label(sample, bytes_per_language))

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for (language,) in sorted(sample.select("label").distinct().collect()):
        languages_by_family[
            language in family_by_language, family_by_language.get(language, language)
        ].append(language)
    groups = list(languages_by_family.values())
    class_sets = [groups, *([[language] for language in group] for group in groups)]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]

    weight_matrix = _fit_pairwise_svms(sample, class_pairs, cost, epochs)
    family_weights, *language_weights = np.split(
        weight_matrix,
        np.cumsum([math.comb(len(classes), 2) for classes in class_sets])[:-1],
        axis=1,
    )
    language_classifiers = [
        _OneVsOneClassifier(group, weights.copy())
        for group, weights in zip(groups, language_weights)
    ]
    return LanguageModel(
        _OneVsOneClassifier(language_classifiers, family_weights.copy())
    )


def _fit_pairwise_svms(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    cost: float,
    epochs: int,
) -> np.ndarray:
    """Fit one column of SVM weights per pair of language sets, using the first set as the positive class."""
    if len(class_pairs) > _MAX_MACHINES:
        raise ValueError(
            f"These languages need {len(class_pairs)} machines; group them into families of more even size."
        )
    label_signs = [
        (pair_id, label, sign)
        for pair_id, pair in enumerate(class_pairs)
        for labels, sign in zip(pair, (1, -1))
        for label in labels
    ]
    label_signs = create_literal_df(
        sample.sparkSession, "duel int, label string, sign int", label_signs
    )

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("text", "ascending"), ("sign", "ascending")])
        texts = examples["text"].combine_chunks()
        features = [
            (indices.astype(np.uint16), values)
            for indices, values in _extract_features(texts)
        ]
        weights = _fit_svm(features, examples["sign"].to_pylist(), cost, epochs)
        return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})

    training_df = sample.join(F.broadcast(label_signs), "label")
    weight_matrix = np.zeros((_FEATURES, len(class_pairs)), np.float32)
    for pair_id, weights in (
        training_df.groupBy("duel")
        .applyInArrow(fit, "duel int, weights binary")
        .collect()
    ):
        weight_matrix[:, pair_id] = np.frombuffer(weights, np.float32)
    return weight_matrix


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` column and its confidence ``score``, which ranges from 0 to 1.

    Predictions use the full text and no other columns. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Exact ties resolve to the language code that sorts first. Rows are
    processed independently with no shuffle, so duplicate rows get identical results and empty input produces empty
    output.
    """
    return with_struct_fields(docs, _predict_language(docs, model, text_col))


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the unmodified rows whose predicted language is in ``wanted`` (default: any) with at least ``min_score``.

    A model with no languages cannot score texts, so with the default ``wanted`` it drops only texts without letters.
    """
    if wanted is None and not model.languages:
        return docs.filter(has_letter(text_col))
    wanted = sum(model.languages, []) if wanted is None else list(wanted)
    predictions = F.array(_predict_language(docs, model, text_col))
    return docs.filter(
        F.exists(
            predictions,
            lambda pred: pred.lang_pred.isin(wanted) & (pred.score >= min_score),
        )
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    model_broadcast = broadcast_model(docs, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array, letter_flags: pa.Array) -> pa.Array:
        results = zip(model_broadcast.value.predict(texts), letter_flags.to_pylist())
        predictions = [
            prediction if contains_letter else (UNDETERMINED, 0.0)
            for prediction, contains_letter in results
        ]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    # Mark the UDF as nondeterministic so that a downstream filter reuses its result instead of evaluating it again.
    return predict.asNondeterministic()(text_or_empty(text_col), has_letter(text_col))
