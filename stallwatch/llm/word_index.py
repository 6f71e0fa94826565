"""Filters that find candidate phrase locations in encoded texts. They allow false positives but no false negatives."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from stallwatch.llm.latent_space import Passages
from stallwatch.llm.words import ranks_within_groups

# Phrases are looked up in batches covering approximately this many word occurrences.
_POSITION_BATCH_SIZE = 2**19

# A candidate span must contain a third of the required matches among the phrase's rarest words, and at least this many.
_MIN_RARE_WORDS = 4

_PREFIX_WORDS = 3


class PositionalIndex:
    """An inverted index from each of ``size`` terms to its word positions in ``texts``."""

    def __init__(self, texts: Passages, size: int) -> None:
        self.offsets = texts.offsets
        self.counts = np.bincount(texts.words, minlength=size)
        self._order, self._firsts = (
            np.argsort(texts.words, kind="stable"),
            np.cumsum(self.counts) - self.counts,
        )

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Return all positions of each term, concatenated in the order of ``terms``."""
        counts = self.counts[terms]
        return self._order[
            np.repeat(self._firsts[terms], counts) + ranks_within_groups(counts)
        ]


class RareWordFilter:
    """Finds spans of ``window_sizes[i]`` words that may contain ``min_matches[i]`` of the words in ``phrases[i]``.

    A span missing at most ``m`` words of a phrase contains ``k`` of any ``m + k``, so only the rarest are looked up.
    """

    def __init__(
        self,
        phrases: Sequence[np.ndarray],
        min_matches: np.ndarray,
        window_sizes: np.ndarray,
        idf: np.ndarray,
    ) -> None:
        self.phrases = phrases
        self.needed = min_matches
        self._reaches = window_sizes
        self._hits = np.minimum(
            min_matches, np.maximum(min_matches // 3, _MIN_RARE_WORDS)
        )
        rare_terms = [
            np.unique(phrase[np.argsort(idf[phrase], kind="stable")[num_skipped:]])
            for phrase, num_skipped in zip(phrases, min_matches - self._hits)
        ]
        self._terms = np.concatenate([np.empty(0, np.int64), *rare_terms])
        self._owners = np.repeat(
            np.arange(len(rare_terms)), [len(terms) for terms in rare_terms]
        )

    def stretches(
        self, index: PositionalIndex, phrase_mask: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield batches of ``(phrase, text, start, end)`` rows covering the candidate spans.

        If ``phrase_mask`` is given, only the phrases it selects are looked up.
        """
        selector = slice(None) if phrase_mask is None else phrase_mask[self._owners]
        terms = self._terms[selector]
        term_phrase_ids = self._owners[selector]
        batch_ids = (
            np.cumsum(np.bincount(term_phrase_ids, index.counts[terms]))
            // _POSITION_BATCH_SIZE
        )[term_phrase_ids]
        split_points = np.flatnonzero(np.diff(batch_ids)) + 1
        for batch in zip(
            np.split(terms, split_points), np.split(term_phrase_ids, split_points)
        ):
            yield self._dense_stretches(index, *batch)

    def _dense_stretches(
        self, index: PositionalIndex, terms: np.ndarray, term_phrase_ids: np.ndarray
    ) -> np.ndarray:
        keys = np.sort(
            np.repeat(term_phrase_ids << 32, index.counts[terms]) | index.places(terms)
        )
        phrase_ids = keys >> 32
        widths = (
            np.append(keys, 2**62).take(
                np.arange(len(keys)) + self._hits[phrase_ids] - 1, mode="clip"
            )
            - keys
        )
        is_dense = widths < self._reaches[phrase_ids]
        phrase_ids, positions = np.divmod(keys[is_dense], 2**32)
        text_ids = np.searchsorted(index.offsets, positions, "right") - 1
        is_within_text = positions + widths[is_dense] < index.offsets[text_ids + 1]
        positions = positions - index.offsets[text_ids]
        window_sizes = self._reaches[phrase_ids]
        spans = np.column_stack(
            [
                phrase_ids,
                text_ids,
                np.maximum(positions - window_sizes, 0),
                positions + window_sizes,
            ]
        )[is_within_text]

        is_new_span = np.ones(len(spans), bool)
        is_new_span[1:] = (spans[1:, :2] != spans[:-1, :2]).any(axis=1) | (
            spans[1:, 2] > spans[:-1, 3]
        )
        return np.column_stack(
            [spans[is_new_span, :3], spans[np.roll(is_new_span, -1), 3]]
        )


class PhrasePrefixIndex:
    """Finds the texts that contain an exact match of each phrase's prefix. Term ids must be less than ``size``."""

    def __init__(self, phrases: Sequence[np.ndarray], size: int) -> None:
        prefixes = [phrase[:_PREFIX_WORDS] for phrase in phrases]
        self._size = size
        self._widths = {len(prefix) for prefix in prefixes} - {0}
        codes = np.array(
            [self._codes(prefix, len(prefix))[0] for prefix in prefixes], np.int64
        )
        self._numbers, self._known = pd.Index(codes).factorize()

    def _codes(self, words: np.ndarray, width: int) -> np.ndarray:
        codes = np.zeros(max(len(words) - width + 1, 0), np.int64)
        for offset in range(width):
            codes = codes * self._size + words[offset : offset + len(codes)]
        return codes

    def sightings(self, texts: Passages) -> np.ndarray:
        """Return the packed ``(prefix, text)`` matches in ``texts``, for use with :meth:`seen` and :meth:`seen_in`."""
        matches = [np.empty(0, np.int64)]
        for width in self._widths:
            prefix_ids = self._known.get_indexer(self._codes(texts.words, width))
            positions = np.flatnonzero(prefix_ids >= 0)
            matches.append(
                prefix_ids[positions] << 32
                | (np.searchsorted(texts.offsets, positions, "right") - 1)
            )
        return np.unique(np.concatenate(matches))

    def seen(self, matches: np.ndarray) -> np.ndarray:
        """Return, for each phrase, whether any text contains its prefix."""
        return np.isin(self._numbers, matches >> 32)

    def seen_in(
        self, matches: np.ndarray, phrase_ids: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Return, for each ``i``, whether text ``text_ids[i]`` contains the prefix of phrase ``phrase_ids[i]``."""
        return np.isin(self._numbers[phrase_ids] << 32 | text_ids, matches)
