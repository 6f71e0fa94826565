"""A small convolutional network for binary text classification, implemented in NumPy (based on Kim, 2014).

Each word is represented by the sum of two hashed embeddings, one for the word and one for its stem. Filters of several
widths are convolved over the full text and max-pooled, and a linear layer maps the pooled features to log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stallwatch.llm.words import TokenizedTexts, chunk_bounds

_BUCKET_BITS = 22
_STEM_BYTES = 6

# Maximum number of hash buckets with an embedding. All other buckets and the padding map to row 0, which stays zero.
_MAX_EMBEDDINGS = 2**13

# Long texts are convolved in chunks of this many words.
_CHUNK_WORDS = 2**13

# Prior for initializing embeddings: one word in a thousand is a marker, meaning it multiplies the label's odds by 50.
_MARKER_SHARE, _MARKER_ODDS = 1e-3, 50.0


@dataclass(frozen=True)
class TextCNNConfig:
    """Architecture and training hyperparameters. There are ``dimensions`` filters of each width."""

    widths: Sequence[int] = (1, 2, 3)
    dimensions: int = 16
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.01


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return (1 + np.tanh(log_odds / 2)) / 2


def word_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a two-column array of word and stem hash buckets for each text, without truncation."""
    for chunk_start, chunk_end in chunk_bounds(texts):
        words = TokenizedTexts(texts[chunk_start:chunk_end])
        hashes = np.stack([words.hashes(), words.stem_hashes(_STEM_BYTES)], axis=1)
        buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)
        yield from (
            buckets[start:end] for start, end in pairwise(words.offsets.tolist())
        )


class TextCNN:
    """A classifier trained on texts encoded by :func:`word_buckets` and their 0/1 labels.

    Max pooling propagates gradients only to the highest-activation windows, so a randomly initialized network rarely
    finds one predictive word among thousands. One dimension of each embedding is therefore initialized with the
    probability that its word is a marker for label 1, and each filter is initialized to respond to a single dimension.
    All layers are then trained with Adam.
    """

    def __init__(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        config: TextCNNConfig = TextCNNConfig(),
    ) -> None:
        rng = np.random.default_rng(0)
        dimensions = config.dimensions
        self._span = max(config.widths)
        buckets, marker_probs = _select_embedding_buckets(texts, labels)
        embedding_ids = np.arange(1, len(buckets) + 1)
        self._rows = np.zeros(2**_BUCKET_BITS, np.uint16)
        self._rows[buckets] = embedding_ids

        self.embeddings = rng.normal(
            0, 0.02, (len(embedding_ids) + 1, dimensions)
        ).astype(np.float32)
        self.embeddings[embedding_ids, embedding_ids % dimensions] += marker_probs
        self.embeddings[0] = 0

        # All filters are stored at the maximum width; ``_taps`` masks the unused positions of narrower filters.
        widths = np.repeat(config.widths, dimensions)
        self._taps = (np.arange(self._span) < widths[:, None])[:, :, None]
        identity_weights = np.tile(np.eye(dimensions), (len(config.widths), 1))[
            :, None, :
        ]
        noise = rng.normal(0, 0.05, (len(widths), self._span, dimensions))
        self.filters = ((identity_weights + noise) * self._taps).astype(np.float32)
        self.biases = np.zeros(len(widths), np.float32)
        self.output = np.full(len(widths), 2 / len(config.widths), np.float32)
        self.offset = np.zeros(1, np.float32)

        if 0 < labels.sum() < len(labels):
            self.offset -= (
                np.median(
                    [self.log_odds(texts[row]) for row in np.flatnonzero(labels == 0)]
                )
                + 3
            )
            self._fit([self._padded(text) for text in texts], labels, config, rng)
        else:
            self.output[:], self.offset[:] = 0, np.log(
                (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
            )

    def log_odds(self, text: np.ndarray) -> float:
        """Return the log-odds that a text has label 1."""
        max_activations, _ = self._pool(self._padded(text))
        return float(
            np.maximum(max_activations + self.biases, 0) @ self.output + self.offset[0]
        )

    def _padded(self, text: np.ndarray) -> np.ndarray:
        """Return a text's embedding ids, padded so that every word appears at every filter position."""
        embedding_ids = np.zeros((len(text) + 2 * self._span - 1, 2), np.uint16)
        embedding_ids[self._span - 1 : -self._span] = self._rows.take(text)
        return embedding_ids

    def _embedded(self, embedding_ids: np.ndarray) -> np.ndarray:
        return self.embeddings.take(
            embedding_ids[..., 0], axis=0
        ) + self.embeddings.take(embedding_ids[..., 1], axis=0)

    def _pool(self, embedding_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation over the full text and the start position of that window."""
        filters = self.filters.reshape(len(self.filters), -1)
        max_activations = np.full(len(filters), -np.inf, np.float32)
        positions = np.zeros(len(filters), np.int64)
        for start in range(0, len(embedding_ids) - self._span + 1, _CHUNK_WORDS):
            vectors = self._embedded(
                embedding_ids[start : start + _CHUNK_WORDS + self._span - 1]
            )
            windows = np.ndarray(
                (len(vectors) - self._span + 1, filters.shape[1]),
                np.float32,
                vectors,
                0,
                vectors.strides,
            )
            activations = filters @ windows.copy().T
            chunk_argmax = activations.argmax(axis=1)
            chunk_max = activations[np.arange(len(filters)), chunk_argmax]
            positions = np.where(
                chunk_max > max_activations, start + chunk_argmax, positions
            )
            max_activations = np.maximum(chunk_max, max_activations)
        return max_activations, positions

    def _gradients(
        self, batch: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute gradients of the mean log loss for the embeddings, filters, biases, output weights and offset."""
        window_offsets = np.arange(self._span)
        embedding_ids = np.stack(
            [text[self._pool(text)[1][:, None] + window_offsets] for text in batch]
        )
        windows = self._embedded(embedding_ids)
        pooled = np.maximum(
            np.einsum("bftd,ftd->bf", windows, self.filters) + self.biases, 0
        )
        grad_log_odds = (
            (sigmoid(pooled @ self.output + self.offset) - labels) / len(batch)
        ).astype(np.float32)
        grad_conv = grad_log_odds[:, None] * self.output * (pooled > 0)
        grad_embeddings = np.zeros_like(self.embeddings)
        flat_idx = embedding_ids[..., None].astype(np.int64) * grad_embeddings.shape[
            1
        ] + np.arange(grad_embeddings.shape[1])
        grad_windows = np.broadcast_to(
            (grad_conv[:, :, None, None] * self.filters)[:, :, :, None, :],
            flat_idx.shape,
        )
        np.add.at(grad_embeddings.reshape(-1), flat_idx.ravel(), grad_windows.ravel())
        grad_embeddings[0] = 0
        grad_filters = np.einsum("bf,bftd->ftd", grad_conv, windows) * self._taps
        return [
            grad_embeddings,
            grad_filters,
            grad_conv.sum(axis=0),
            grad_log_odds @ pooled,
            grad_log_odds.sum(keepdims=True),
        ]

    def _fit(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        config: TextCNNConfig,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam, using one step size per layer so that rare words get small updates and do not overfit."""
        layers = [self.embeddings, self.filters, self.biases, self.output, self.offset]
        first_moments = [np.zeros_like(layer) for layer in layers]
        second_moments = np.zeros(len(layers))
        for step in range(1, config.steps + 1):
            batch = rng.integers(len(texts), size=config.batch_size)
            learning_rate = config.learning_rate * min(
                1.0, 2 * (1 - (step - 1) / config.steps)
            )
            for index, gradient in enumerate(
                self._gradients([texts[row] for row in batch], labels[batch])
            ):
                first_moments[index] += 0.1 * (gradient - first_moments[index])
                second_moments[index] += 0.01 * (
                    np.square(gradient).max() - second_moments[index]
                )
                scale = np.sqrt(second_moments[index] / (1 - 0.99**step)) + 1e-8
                layers[index] -= (
                    np.float32(learning_rate / (1 - 0.9**step) / scale)
                    * first_moments[index]
                )


def _select_embedding_buckets(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets to embed and their marker probabilities, ranking likely markers first, then by frequency."""
    counts = np.zeros((2, 2**_BUCKET_BITS), np.int32)
    for text, label in zip(texts, labels):
        # Fancy-indexed ``+=`` increments a repeated bucket only once, so these are document frequencies.
        counts[label, text.ravel()] += 1
    base_odds = (counts[1].sum() + 1) / (counts[0].sum() + 1)
    buckets = np.flatnonzero(counts[0] + counts[1] > 1)
    negative_counts, positive_counts = counts[:, buckets]
    doc_freqs = negative_counts + positive_counts
    log_likelihood_ratio = positive_counts * np.log(_MARKER_ODDS) - doc_freqs * np.log(
        (1 + _MARKER_ODDS * base_odds) / (1 + base_odds)
    )
    marker_probs = sigmoid(np.log(_MARKER_SHARE) + log_likelihood_ratio)
    top_idx = np.lexsort([-doc_freqs, -marker_probs.round(1)])[:_MAX_EMBEDDINGS]
    return buckets[top_idx], marker_probs[top_idx]
