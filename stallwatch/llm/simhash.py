"""Near-duplicate detection with SimHash: group documents whose fingerprints are within a small Hamming distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName
from stallwatch.llm.frames import build_row_key, deduplicate_by_group, text_or_empty
from stallwatch.llm.gray_index import find_spanning_edges
from stallwatch.llm.shingles import SpaceDelimitedWords
from stallwatch.llm.words import chunk_bounds, ranks_within_groups
from stallwatch.operators.graphs import connected_components
from stallwatch.operators.joins import salted_join
from stallwatch.scratch import materialize

_SEED = 42

# Count eight bit positions at once, one per byte of the sum. A byte can count ``_RUN`` hashes without overflowing.
_LOWEST_BITS = np.uint64(0x0101010101010101)
_RUN = 255


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each text's hashes. Text ``i`` has the next ``counts[i]`` hashes."""
    run_counts = -(-counts // _RUN)
    run_starts = np.repeat(
        np.cumsum(counts) - counts, run_counts
    ) + _RUN * ranks_within_groups(run_counts)
    bit_counts = np.zeros((len(run_starts) + 1, 64), np.int64)
    for bit in range(8):
        bit_counts[1:, bit::8] = (
            np.add.reduceat(hashes >> bit & _LOWEST_BITS, run_starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
    bit_counts = np.diff(
        bit_counts.cumsum(axis=0)[np.append(0, np.cumsum(run_counts))], axis=0
    )
    return np.packbits(2 * bit_counts > counts[:, None], bitorder="little").view(
        np.int64
    )


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint of the full text, setting each bit that is set in over half of its shingle hashes.

    Shingles are hashed with XXH64, and every occurrence of a repeated shingle counts. Words are split on ASCII
    whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` is a single shingle; a null text
    or a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        chunks = (
            SpaceDelimitedWords(texts[start:end]) for start, end in chunk_bounds(texts)
        )
        fingerprints = [
            _majority_bits(*words.shingle_hashes(shingle_words, _SEED))
            for words in chunks
        ]
        return pa.chunked_array(fingerprints, pa.int64()).combine_chunks()

    return compute_fingerprints(text_or_empty(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (see :func:`simhash`) and ``component_id`` for every row.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the row's connected component, including its own. All texts with no words share a component.

    Null ids sort last. Duplicate rows each get the same result. Other columns are ignored, and empty input produces
    empty output.
    """
    groups_df = _build_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return groups_df.select(
        "row.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per component, the one with the smallest id, even if it has exact duplicates."""
    return deduplicate_by_group(
        docs,
        build_row_key(id_col, text_col),
        _build_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col),
    )


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Map each ``row`` key to its fingerprint and its component's canonical row (``keeper``).

    Each distinct fingerprint is indexed only once.
    """
    columns = [
        build_row_key(id_col, text_col).alias("row"),
        simhash(text_col, shingle_words).alias("fingerprint"),
    ]
    fingerprints_df = materialize(docs.select(*columns))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )

    components_df = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    labelled_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled_df = labelled_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    canonical_df = labelled_df.groupBy("component").agg(F.min("first").alias("keeper"))
    assignments_df = salted_join(
        labelled_df, canonical_df, ["component"], "fingerprint"
    ).select("fingerprint", "keeper")
    return salted_join(fingerprints_df, assignments_df, ["fingerprint"], "row")
