"""Latent semantic analysis of passages, using a distributed randomised SVD of their TF-IDF matrix.

The matrix has one row per passage of every document and is never materialised. In each of three passes over the encoded
corpus, every task accumulates a small array and Spark sums the partial results (Halko, Martinsson and Tropp, 2011):

1. the number of passages containing each term, for the IDF;
2. the product of the matrix with a sparse random sign matrix, whose columns span its leading right singular vectors;
3. the Gram matrix of the passages projected onto that subspace, whose eigenvectors complete the SVD.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.llm.words import (
    TokenizedTexts,
    chunk_bounds,
    get_bytes_and_offsets,
    ranks_within_groups,
)

# Passages are sliding windows that are two strides long and advance by one stride, so every word is covered.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

# Term ID 0 pads the end of a text. Out-of-vocabulary words are hashed into the shared IDs that follow it.
_SHARED_BITS = 12
_FIRST_EXACT_TERM_ID = 2**_SHARED_BITS + 1

_OVERSAMPLING = 16
_STRIDE_BATCH_SIZE = 32

# Number of chunks each partial sum is split into for the shuffle, and tasks per group in the first aggregation stage.
_PIECES, _TASKS_PER_GROUP = 64, 256


class Vocabulary:
    """Maps words to term IDs. Each word in the reference texts gets a unique ID, so it can be matched exactly."""

    def __init__(self, reference_texts: pa.Array) -> None:
        self._hashes = pd.Index(np.unique(TokenizedTexts(reference_texts).hashes()))
        self.size = _FIRST_EXACT_TERM_ID + len(self._hashes)
        self.dtype = np.min_scalar_type(self.size)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each full text as a binary value of packed term IDs."""
        encoded = [pa.array([], pa.binary())]
        for start, end in chunk_bounds(texts):
            words = TokenizedTexts(texts[start:end])
            hashes = words.hashes()
            vocab_indices = self._hashes.get_indexer(hashes)
            oov_ids = (hashes >> np.uint64(64 - _SHARED_BITS)).view(np.int64) + 1
            term_ids = np.where(
                vocab_indices < 0, oov_ids, vocab_indices + _FIRST_EXACT_TERM_ID
            ).astype(self.dtype)
            offsets = (words.offsets * term_ids.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(term_ids)]
            encoded.append(pa.Array.from_buffers(pa.binary(), end - start, buffers))
        return pa.concat_arrays(encoded)


class Passages:
    """Overlapping passages of encoded texts. Passage ``i`` starts at word ``starts[i]`` of text ``owners[i]``."""

    def __init__(self, encoded: pa.Array, dtype: np.dtype) -> None:
        data, offsets = get_bytes_and_offsets(encoded)
        self.words = data.view(dtype)
        self.offsets = offsets // dtype.itemsize
        self.lengths = np.diff(self.offsets)
        stride_counts = np.where(
            self.lengths > 0, np.maximum(-(-self.lengths // STRIDE), 2), 0
        )
        stride_offsets = np.cumsum(stride_counts) - stride_counts
        self._strides = np.zeros((stride_counts.sum(), STRIDE), np.int32)
        indices = np.repeat(
            STRIDE * stride_offsets - self.offsets[:-1], self.lengths
        ) + np.arange(len(self.words))
        self._strides.reshape(-1)[indices] = self.words
        # Deduplicate terms within each stride so that a repeated word does not dominate its passage.
        self._strides.sort(axis=1)
        self._strides[:, 1:] *= self._strides[:, 1:] != self._strides[:, :-1]
        counts = np.maximum(stride_counts - 1, 0)
        self.owners = np.repeat(np.arange(len(counts)), counts)
        self.starts = STRIDE * ranks_within_groups(counts)
        self._fronts = stride_offsets[self.owners] + self.starts // STRIDE

    def text(self, text_index: int) -> np.ndarray:
        """Return all term IDs of the given text."""
        return self.words[self.offsets[text_index] : self.offsets[text_index + 1]]

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of sorted term IDs per passage, including padding, and a mask of consecutive duplicates."""
        terms = np.concatenate([self._strides[:-1], self._strides[1:]], axis=1).take(
            self._fronts, axis=0
        )
        terms.sort(axis=1)
        is_duplicate = np.zeros(terms.shape, bool)
        np.equal(terms[:, 1:], terms[:, :-1], out=is_duplicate[:, 1:])
        return terms, is_duplicate

    def project(self, term_vectors: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each passage. Adjacent passages reuse the sum of their shared stride."""
        sums = np.empty((len(self._strides), term_vectors.shape[1]), np.float32)
        ones = np.ones(STRIDE, np.float32)
        for start in range(0, len(sums), _STRIDE_BATCH_SIZE):
            batch = slice(start, start + _STRIDE_BATCH_SIZE)
            np.matmul(
                ones, term_vectors.take(self._strides[batch], axis=0), out=sums[batch]
            )
        passage_vectors = sums.take(self._fronts, axis=0)
        passage_vectors += sums.take(self._fronts + 1, axis=0)
        return passage_vectors


def _compute_l2_scales(
    idf: np.ndarray, terms: np.ndarray, is_duplicate: np.ndarray
) -> np.ndarray:
    """Return the inverse L2 norm of each passage's TF-IDF vector. A duplicate quadruples its term's squared weight."""
    squared_idf = np.square(idf).take(terms)
    return np.einsum("pw,pw->p", squared_idf, is_duplicate * np.float32(2) + 1) ** -0.5


@dataclass(frozen=True)
class LatentSpace:
    """The IDF of each term, and the leading singular values and right singular vectors of the TF-IDF matrix.

    ``term_vectors`` holds the contribution of one occurrence of each term to a passage's embedding. The dominant
    components of the corpus capture language or boilerplate and would make any two passages look similar, so
    components stronger than the median are scaled down to it.
    """

    idf: np.ndarray
    singular_values: np.ndarray
    axes: np.ndarray
    term_vectors: np.ndarray


def fit_latent_space(
    corpus: DataFrame, anchors: Passages, vocabulary: Vocabulary, rank: int
) -> LatentSpace:
    """Fit a truncated SVD to ``anchors`` and the passages in the encoded ``terms`` column of ``corpus``.

    The anchors are upweighted to match the total weight of the corpus. Otherwise the space would keep only common terms
    and lose the rare ones that identify an anchor. Every aggregated or broadcast array has at most
    ``vocabulary.size`` by ``rank + 16`` elements, regardless of corpus size.
    """
    vocab_size = vocabulary.size
    sketch_dim = min(rank + _OVERSAMPLING, vocabulary.size)

    def add_frequencies(acc: np.ndarray, passages: Passages) -> None:
        terms, is_duplicate = passages.terms()
        acc[1:] += np.bincount((terms * ~is_duplicate).ravel(), minlength=vocab_size)[
            1:
        ]
        acc[0] += len(passages.owners)

    def aggregate(
        add: Callable[[np.ndarray, Passages], None], shape: tuple, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        add(anchor_total := np.zeros(shape, dtype), anchors)
        return (
            _tree_aggregate_passages(corpus, vocabulary.dtype, add, shape, dtype),
            anchor_total,
        )

    frequencies = sum(aggregate(add_frequencies, (vocab_size,), np.float64))
    idf = (np.log((frequencies[0] + 1) / (frequencies + 1)) + 1).astype(np.float32)
    idf[0] = 0
    anchor_weight = max(frequencies[0] / max(len(anchors.owners), 1) - 1, 1.0)
    term_hashes = np.random.default_rng(0).integers(
        2**25, size=vocab_size, dtype=np.int32
    )

    def add_sketch(acc: np.ndarray, passages: Passages) -> None:
        # Derive each passage's column and sign from its terms, so the sketch is independent of partitioning.
        terms, is_duplicate = passages.terms()
        columns, signs = np.divmod(
            np.einsum("pw->p", term_hashes.take(terms)) % (2 * sketch_dim), 2
        )
        scales = _compute_l2_scales(idf, terms, is_duplicate)
        flat_indices = terms + vocab_size * columns[:, None]
        np.add.at(
            acc.reshape(-1),
            flat_indices.ravel(),
            np.where(signs, scales, -scales).repeat(PASSAGE_WORDS),
        )

    sketch, anchor_sketch = aggregate(add_sketch, (sketch_dim, vocab_size), np.float32)
    basis = np.linalg.qr(
        (idf * (sketch + np.sqrt(anchor_weight) * anchor_sketch)).T
    ).Q.astype(np.float32)
    weighted_basis = np.ascontiguousarray(idf[:, None] * basis)

    def add_gram(acc: np.ndarray, passages: Passages) -> None:
        projected = passages.project(weighted_basis)
        projected *= _compute_l2_scales(idf, *passages.terms())[:, None]
        acc += projected.T @ projected

    gram, anchor_gram = aggregate(add_gram, (sketch_dim, sketch_dim), np.float64)
    eigvals, eigvecs = np.linalg.eigh(gram + anchor_weight * anchor_gram)
    eigvals = eigvals[::-1][:rank]
    eigvecs = eigvecs[:, ::-1][:, :rank]
    term_vectors = weighted_basis @ (
        eigvecs @ _compute_damping_matrix(eigvecs.T @ gram @ eigvecs)
    ).astype(np.float32)
    return LatentSpace(
        idf, np.sqrt(eigvals.clip(0)), basis @ eigvecs.astype(np.float32), term_vectors
    )


def _compute_damping_matrix(gram: np.ndarray) -> np.ndarray:
    """Return a transform that caps the eigenvalues at their median, or at 1 (one passage's weight) if that is larger."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    cap = max(np.median(eigvals), 1.0)
    return eigvecs * np.sqrt(cap / eigvals.clip(cap))


def _tree_aggregate_passages(
    corpus: DataFrame,
    term_dtype: np.dtype,
    add: Callable[[np.ndarray, Passages], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Accumulate each task's passages into a zeroed array with ``add``, then tree-reduce the arrays in two shuffles."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            for start, end in chunk_bounds(batch["terms"]):
                add(acc, Passages(batch["terms"][start:end], term_dtype))
        for chunk_id, values in enumerate(np.array_split(acc.reshape(-1), _PIECES)):
            if values.any():
                yield pa.record_batch(
                    {"piece": [chunk_id], "values": [values.tobytes()]}
                )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        values = sum(
            np.frombuffer(partial.as_buffer(), dtype).astype(np.float64)
            for partial in partials["values"]
        )
        return pa.table(
            {"piece": partials["piece"][:1], "values": [values.astype(dtype).tobytes()]}
        )

    schema = "piece bigint, values binary"
    sums = corpus.select("terms").mapInArrow(aggregate_partition, schema)
    sums = sums.withColumn("tasks", F.floor(F.spark_partition_id() / _TASKS_PER_GROUP))
    for group_cols in (["piece", "tasks"], ["piece"]):
        sums = sums.groupBy(group_cols).applyInArrow(merge_partial_sums, schema)
    total = np.zeros(shape)
    chunks = np.array_split(total.reshape(-1), _PIECES)
    for chunk_id, values in sums.collect():
        chunks[chunk_id][:] = np.frombuffer(values, dtype)
    return total
