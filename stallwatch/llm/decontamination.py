"""Detect benchmark contamination in a corpus, whether verbatim or paraphrased.

Documents and benchmark items are split into overlapping passages and embedded in a shared latent semantic space. Every
document passage is compared with every benchmark passage by cosine similarity. Each similar pair is verified by
aligning the item with the surrounding words using the longest common subsequence (LCS) and checking for its answer.

A fixed-rank space loses detail on a large benchmark, and a paraphrase may have low similarity in it. The same checks
therefore also run on any span containing enough of an item's words, so the set of detected leaks depends on neither
the rank nor the cosine threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.basics import integer_divide
from stallwatch.llm.frames import (
    broadcast_model,
    build_row_key,
    text_or_empty,
    anti_join_by_key,
)
from stallwatch.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    Vocabulary,
    fit_latent_space,
)
from stallwatch.llm.word_index import PositionalIndex, PhrasePrefixIndex, RareWordFilter
from stallwatch.llm.words import chunk_bounds
from stallwatch.operators.running import running, sum_before
from stallwatch.scratch import materialize

# Maximum number of cosine similarities that a task holds in memory at once.
_COSINE_BATCH_SIZE = 2**19

# Maximum number of candidates checked for word overlap at once.
_CANDIDATE_BATCH_SIZE = 2**8

# An item without an answer is treated as a completion task, with this many trailing words as its answer.
_SUFFIX_WORDS = 3

# Shorter common subsequences occur by chance, so items below this length must match exactly.
_MIN_COMMON_WORDS = 8

# A candidate's context must cover this fraction of the item passage's IDF weight, so stop words alone cannot match.
_MIN_WEIGHT_SHARE = 0.25

_FINDING_TYPE = pa.struct(
    [
        ("lcs_share", pa.float64()),
        ("cosine", pa.float64()),
        ("kind", pa.string()),
        ("has_answer", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for detecting and classifying benchmark leaks.

    A passage is a candidate if its cosine similarity reaches ``min_cosine`` in a ``rank``-dimensional space, or if
    enough of the item's words occur nearby. A candidate is classified as a ``copy`` if at least ``copy_share`` of the
    item's words occur in order, a ``paraphrase`` if at least ``paraphrase_share`` do and the answer is present, or an
    ``excerpt`` if at least ``excerpt_share`` of the matched item passage occurs in order.
    """

    rank: int = 128
    min_cosine: float = 0.45
    copy_share: float = 0.7
    paraphrase_share: float = 0.4
    excerpt_share: float = 0.75


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm with one bit per element of ``first`` (Hyyrö, 2004)."""
    term_masks = {}
    for pos, term in enumerate(first):
        term_masks[term] = term_masks.get(term, 0) | 1 << pos
    unmatched = full_mask = (1 << len(first)) - 1
    for term_mask in filter(None, map(term_masks.get, second)):
        matched = unmatched & term_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


def _count_overlap(first: Sequence[int], second: Iterable[int]) -> int:
    """Count the elements of ``first`` that occur in ``second``, a cheap upper bound on :func:`lcs_length`."""
    return sum(map(set(first).intersection(second).__contains__, first))


def _contains_phrase(phrase: list[int], words: list[int]) -> bool:
    return any(
        words[pos : pos + len(phrase)] == phrase
        for pos, word in enumerate(words)
        if word == phrase[0]
    )


def _ceil_with_tolerance(word_counts: np.ndarray) -> np.ndarray:
    """Round word counts up, allowing for floating-point error, with a minimum of 1."""
    return np.ceil(word_counts - 1e-6).astype(np.int64).clip(1)


class _BenchmarkMatcher:
    """Matches document passages against one indexed block of benchmark items."""

    def __init__(
        self,
        items: Passages,
        answers: Passages,
        space: LatentSpace,
        criteria: LeakCriteria,
    ) -> None:
        self._items, self._criteria = items, criteria
        self._idf = space.idf.tolist()
        self._term_vectors = space.term_vectors
        # Lower the threshold for items shorter than a stride: they cover less of a passage and cannot score as high.
        self._floors = criteria.min_cosine * np.sqrt(
            np.minimum(items.lengths[items.owners] / STRIDE, 1)
        )
        self._probes = np.ascontiguousarray(
            (self._directions(items) / self._floors[:, None]).T, np.float32
        )
        terms, is_repeat = items.terms()
        weights = space.idf[terms] * ~is_repeat
        self._terms = terms.astype(items.words.dtype)
        self._shares = weights / weights.sum(axis=1, keepdims=True)

        texts = [items.text(item) for item in range(len(items.lengths))]
        self._answers = [
            answers.text(item) if answers.lengths[item] else text[-_SUFFIX_WORDS:]
            for item, text in enumerate(texts)
        ]
        self._openings = PhrasePrefixIndex(self._answers, len(space.idf))
        self._slacks = np.maximum(PASSAGE_WORDS, items.lengths // 2)
        window_sizes = (
            items.lengths
            + 2 * self._slacks
            + np.fromiter(map(len, self._answers), np.int64)
        )
        min_words = items.lengths.clip(1, _MIN_COMMON_WORDS)
        self._copies, self._paraphrases = (
            RareWordFilter(
                texts,
                np.maximum(_ceil_with_tolerance(share * items.lengths), min_words),
                window_sizes,
                space.idf,
            )
            for share in (criteria.copy_share, criteria.paraphrase_share)
        )
        passages = [
            texts[item][start : start + PASSAGE_WORDS]
            for item, start in zip(items.owners, items.starts)
        ]
        lengths = np.full(len(passages), PASSAGE_WORDS)
        self._excerpts = RareWordFilter(
            passages,
            _ceil_with_tolerance(criteria.excerpt_share * lengths),
            3 * lengths,
            space.idf,
        )

    def _directions(self, passages: Passages) -> np.ndarray:
        vectors = passages.project(self._term_vectors)
        vectors /= np.sqrt(np.einsum("pd,pd->p", vectors, vectors)).clip(1e-20)[:, None]
        return vectors

    def findings(self, docs: Passages) -> dict[tuple[int, int], tuple]:
        """Return the best finding for each matching ``(document, item)`` pair."""
        best_findings = {}
        embeddings = self._directions(docs)

        def evaluate_candidate(passage: int, item_passage: int, cosine: float) -> None:
            pair = doc, item = int(docs.owners[passage]), int(
                self._items.owners[item_passage]
            )
            if best_findings.get(pair, ()) >= (1, cosine):
                return
            result = self._verdict(
                item,
                int(self._items.starts[item_passage]),
                docs.text(doc),
                int(docs.starts[passage]),
            )
            if result:
                share, kind, has_answer = result
                best_findings[pair] = max(
                    best_findings.get(pair, ()),
                    (share, round(cosine, 3), kind, has_answer),
                )

        for candidates in self._candidates(embeddings):
            overlap_mask = self._may_weigh_enough(docs, *candidates[:2])
            for candidate in zip(
                *(values[overlap_mask].tolist() for values in candidates)
            ):
                evaluate_candidate(*candidate)
        for doc, start, end, item_passages, max_share in self._shared_stretches(docs):
            passages = range(*np.searchsorted(docs.owners, [doc, doc + 1]))[
                start // STRIDE : end // STRIDE + 1
            ]
            for item_passage in item_passages:
                if best_findings.get(
                    (doc, int(self._items.owners[item_passage])), ()
                ) >= (max_share,):
                    break
                cosines = (
                    embeddings[passages]
                    @ self._probes[:, item_passage]
                    * self._floors[item_passage]
                )
                for passage, cosine in zip(passages, cosines.tolist()):
                    evaluate_candidate(passage, item_passage, cosine)
        return best_findings

    def _shared_stretches(
        self, docs: Passages
    ) -> Iterator[tuple[int, int, int, Sequence[int], float]]:
        """Yield every span that contains enough of an item's words, in order, to be a potential leak.

        Each tuple holds the document, span start, span end, item passages to check, and an upper bound on their score.
        """

        def filter_by_lcs(
            index: RareWordFilter, spans: np.ndarray
        ) -> Iterator[tuple[int, int, int, int, float]]:
            for phrase, doc, start, end in spans.tolist():
                words = index.phrases[phrase].tolist()
                span_words = docs.text(doc)[start:end].tolist()
                min_words = index.needed[phrase]
                if (
                    _count_overlap(words, span_words) >= min_words
                    and (lcs_len := lcs_length(words, span_words)) >= min_words
                ):
                    yield phrase, doc, start, end, lcs_len / len(words)

        def iter_item_spans(
            index: RareWordFilter, spans: np.ndarray
        ) -> Iterator[tuple]:
            for item, *span, share in filter_by_lcs(index, spans):
                yield *span, range(
                    *np.searchsorted(self._items.owners, [item, item + 1])
                ), share

        positional_index = PositionalIndex(docs, len(self._idf))
        answer_hits = self._openings.sightings(docs)
        for spans in self._copies.stretches(positional_index):
            yield from iter_item_spans(self._copies, spans)
        for spans in self._paraphrases.stretches(
            positional_index, self._openings.seen(answer_hits)
        ):
            yield from iter_item_spans(
                self._paraphrases,
                spans[self._openings.seen_in(answer_hits, spans[:, 0], spans[:, 1])],
            )
        for spans in self._excerpts.stretches(positional_index):
            for item_passage, *span, _ in filter_by_lcs(self._excerpts, spans):
                yield *span, [item_passage], 1.0

    def _candidates(
        self, embeddings: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(document passages, item passages, cosines)`` batches for pairs that meet the cosine threshold."""
        num_item_passages = len(self._floors)
        batch_size = max(_COSINE_BATCH_SIZE // max(num_item_passages, 1), 32)
        for start in range(0, len(embeddings), batch_size):
            scaled_cosines = (
                embeddings[start : start + batch_size] @ self._probes
            ).ravel()
            hits = np.flatnonzero(scaled_cosines >= 1)
            for offset in range(0, len(hits), _CANDIDATE_BATCH_SIZE):
                batch_hits = hits[offset : offset + _CANDIDATE_BATCH_SIZE]
                passages, item_passages = np.divmod(batch_hits, num_item_passages)
                yield start + passages, item_passages, scaled_cosines[
                    batch_hits
                ] * self._floors[item_passages]

    def _may_weigh_enough(
        self, docs: Passages, passages: np.ndarray, item_passages: np.ndarray
    ) -> np.ndarray:
        """Prefilter a batch with the IDF check of :meth:`_verdict`. Most candidates fail; borderline ones pass."""
        doc_indices = docs.owners[passages]
        positions = (
            docs.offsets[doc_indices]
            + docs.starts[passages]
            + np.arange(-PASSAGE_WORDS, 2 * PASSAGE_WORDS)[:, None]
        )
        context = docs.words.take(
            positions.clip(docs.offsets[doc_indices], docs.offsets[doc_indices + 1] - 1)
        )
        in_context = (
            context.repeat(PASSAGE_WORDS, axis=1) == self._terms[item_passages].ravel()
        ).any(axis=0)
        return (
            self._shares[item_passages] * in_context.reshape(-1, PASSAGE_WORDS)
        ).sum(axis=1) > _MIN_WEIGHT_SHARE - 1e-4

    def _verdict(
        self, item: int, item_start: int, doc: np.ndarray, doc_start: int
    ) -> tuple[float, str, bool] | None:
        """Classify a candidate by comparing the full item with the corresponding region of the document."""
        words = self._items.text(item).tolist()
        criteria = self._criteria
        passage = words[item_start : item_start + PASSAGE_WORDS]
        context = doc[
            max(doc_start - PASSAGE_WORDS, 0) : doc_start + 2 * PASSAGE_WORDS
        ].tolist()
        terms = set(passage)
        get_idf = self._idf.__getitem__
        shared_terms = terms.intersection(context)
        if sum(map(get_idf, shared_terms)) < _MIN_WEIGHT_SHARE * sum(
            map(get_idf, terms)
        ):
            return None

        answer = self._answers[item].tolist()
        aligned_start = doc_start - item_start
        margin = int(self._slacks[item])
        region = doc[
            max(aligned_start - margin, 0) : aligned_start
            + len(words)
            + margin
            + len(answer)
        ].tolist()
        has_answer = _contains_phrase(answer, region)
        may_be_excerpt = (
            _count_overlap(passage, shared_terms)
            >= criteria.excerpt_share * PASSAGE_WORDS
        )
        if not (
            has_answer
            or may_be_excerpt
            or _count_overlap(words, region) / len(words) >= criteria.copy_share
        ):
            return None
        lcs_len = lcs_length(words, region)
        share = lcs_len / len(words)
        if lcs_len < _MIN_COMMON_WORDS and not _contains_phrase(words, region):
            return None
        if share >= criteria.copy_share:
            return share, "copy", has_answer
        if share >= criteria.paraphrase_share and has_answer:
            return share, "paraphrase", has_answer
        if (
            may_be_excerpt
            and lcs_length(passage, context) >= criteria.excerpt_share * PASSAGE_WORDS
        ):
            return share, "excerpt", has_answer
        return None


class BenchmarkLeaks:
    """Detects benchmark leaks in a corpus. The search runs eagerly on construction; the methods expose the results.

    ``benchmark`` must have ``item_id`` and ``text`` columns, plus ``answer_col`` if specified. Matching ignores case
    and punctuation, and texts are never truncated. The benchmark is processed in blocks of about ``block_bytes``,
    which limits how much data is collected and broadcast; each additional block repeats the passes over the corpus.
    The search does not shuffle document text.

    Documents and items with null or empty text match nothing. IDs may be null. Duplicate documents get identical
    results, and duplicate items count once per ``item_id``. If the benchmark is empty, every document is clean.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        criteria: LeakCriteria = LeakCriteria(),
        answer_col: str | None = None,
        block_bytes: int = 4 * 2**20,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        if criteria.rank < 1 or criteria.min_cosine <= 0:
            raise ValueError("The rank and the least cosine must be positive.")
        self._docs = docs
        self._key = build_row_key(id_col, text_col)
        texts = docs.select(
            self._key.alias("row"), text_or_empty(text_col).alias("text")
        )

        answer = (
            text_or_empty(F.col(answer_col).cast("string")) if answer_col else F.lit("")
        )
        items = benchmark.select(
            "item_id", text_or_empty("text").alias("text"), answer.alias("answer")
        ).distinct()
        item_bytes = F.octet_length("text") + F.octet_length("answer") + 4 * STRIDE
        items = running(
            items,
            [],
            ["item_id", F.xxhash64("text", "answer")],
            before=sum_before(item_bytes),
        )
        items = items.withColumn("block", integer_divide("before", block_bytes))
        blocks = sorted(
            block for (block,) in items.select("block").distinct().collect()
        ) or [0]

        results = [
            _search_benchmark_block(
                texts, items.filter(F.col("block") == block), criteria
            )
            for block in blocks
        ]
        self._rows = results[0][0].select("row")
        self._findings = materialize(
            reduce(DataFrame.unionByName, (findings for _, findings in results))
        )

    def matches(self) -> DataFrame:
        """Return each leak's ``doc_id``, ``item_id``, ``lcs_share``, ``cosine``, ``kind`` and ``has_answer``."""
        return self._findings.distinct().select("row.doc_id", "item_id", "finding.*")

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match's columns (or nulls) for each input row.

        The best match has the highest ``lcs_share``, with ties broken by the smallest ``item_id``.
        """
        best_match = F.min(
            F.struct(-F.col("finding.lcs_share"), "item_id", "finding")
        ).alias("best")
        per_doc = self._findings.groupBy("row").agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"), best_match
        )
        return self._rows.join(per_doc, "row", "left").select(
            "row.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            "best.finding.*",
        )

    def clean_documents(self) -> DataFrame:
        """Return the uncontaminated rows with all columns unchanged."""
        return anti_join_by_key(self._docs, self._key, self._findings)


def _search_benchmark_block(
    texts: DataFrame, block: DataFrame, criteria: LeakCriteria
) -> tuple[DataFrame, DataFrame]:
    """Search for one benchmark block, returning the encoded corpus and the ``(row, item_id, finding)`` matches."""
    block_table = block.toArrow().sort_by("before")
    item_ids, item_texts, answers = (
        block_table[name].combine_chunks() for name in ("item_id", "text", "answer")
    )
    vocabulary = Vocabulary(pa.concat_arrays([item_texts, answers]))
    term_type = vocabulary.dtype
    items, answers = (
        Passages(vocabulary.encode(text_array), term_type)
        for text_array in (item_texts, answers)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"row": batch["row"], "terms": vocabulary.encode(batch["text"])}
            )

    row_type = texts.schema["row"].dataType.simpleString()
    id_type = block.schema["item_id"].dataType.simpleString()
    corpus = materialize(
        texts.mapInArrow(encode_batches, f"row {row_type}, terms binary")
    )
    space = fit_latent_space(corpus, items, vocabulary, criteria.rank)
    matcher_broadcast = broadcast_model(
        texts, _BenchmarkMatcher(items, answers, space, criteria)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch["terms"]):
                if matches := matcher_broadcast.value.findings(
                    Passages(batch["terms"][start:end], term_type)
                ):
                    doc_indices, item_indices = np.array(list(matches)).T
                    findings = pa.array(matches.values(), _FINDING_TYPE)
                    columns = [
                        batch["row"].take(start + doc_indices),
                        item_ids.take(item_indices),
                        findings,
                    ]
                    yield pa.record_batch(columns, ["row", "item_id", "finding"])

    finding_type = (
        "struct<lcs_share:double,cosine:double,kind:string,has_answer:boolean>"
    )
    return corpus, corpus.mapInArrow(
        search_batches, f"row {row_type}, item_id {id_type}, finding {finding_type}"
    )
