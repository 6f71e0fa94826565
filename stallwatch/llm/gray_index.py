"""Hamming-distance self-join of 64-bit codes using a hierarchical index in Gray order.

Codes that are adjacent in Gray order share many bits. The sorted codes form the leaves of a tree in which each node
stores the bits common to all its descendants as a mask and a pattern. The tree is self-joined top-down, and a node
pair is pruned as soon as the common bits differ in more positions than the maximum distance allows
(Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

With a single sort order, each node would be compared with hundreds of distant nodes. However, two codes within
distance ``d`` must match in at least one of ``d + 1`` bit blocks. The index therefore stores ``d + 1`` rotations of
each code, one per leading block, and only pairs nodes that share a leading block. This produces no false negatives.

Spark joins the upper levels down to fixed-size pages. Each task then traverses the remaining levels for one page pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.basics import integer_divide, let
from stallwatch.operators.layout import create_literal_df
from stallwatch.operators.ranking import number_rows
from stallwatch.scratch import materialize_and_count

# Children per node above the page level. Below that level, the tree is binary.
_FANOUT = 32

# Maximum number of node pairs that a task expands per batch.
_FRONTIER_BATCH_SIZE = 2**16


class _TreeLevel(NamedTuple):
    """One tree level, storing each node's common bits and the first and last leading block in its subtree."""

    mask: np.ndarray
    pattern: np.ndarray
    first: np.ndarray
    last: np.ndarray


def gray_rank(code: Column) -> Column:
    """Return the index of a code in the reflected Gray sequence, where consecutive codes differ by one bit."""
    shifts = F.lit([1, 2, 4, 8, 16, 32])
    return F.aggregate(
        shifts,
        code,
        lambda acc, shift: acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", acc, shift)
        ),
    )


def find_spanning_edges(
    codes: DataFrame, max_distance: int, page_size: int = 2**15
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the connected components formed by code pairs within ``max_distance``.

    ``codes`` must have one column of distinct, non-null 64-bit integers. Each task reads at most two pages and emits
    fewer edges than it has codes, so a dense cluster causes neither task skew nor an all-pairs output.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must lie between 0 and 63 bits.")
    entries = _build_sorted_entries(codes.toDF("original"), max_distance, page_size)
    pairs = _find_candidate_page_pairs(entries, max_distance).withColumn(
        "page", F.explode(F.array_distinct(F.array("a", "b")))
    )
    candidates = entries.join(pairs, "page").filter(
        (F.col("a") == F.col("b")) | (F.col("block") == F.col("shared_block"))
    )

    def link_pages(page_entries: pa.Table) -> pa.Table:
        return _link_pages(page_entries, max_distance)

    page_entries = candidates.select(
        "a", "b", "page", "position", "block", "code", "original"
    )
    return page_entries.groupBy("a", "b").applyInArrow(link_pages, "a bigint, b bigint")


def _build_sorted_entries(
    codes: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Build one index entry per code rotation, with its leading ``block``, Gray-order ``position`` and ``page``."""
    block_bits = min(64 // (max_distance + 1), 32)

    def build_entry(rotation: int) -> Column:
        shift = rotation * block_bits
        code = F.shiftleft("original", shift).bitwiseOR(
            F.shiftrightunsigned("original", (64 - shift) % 64)
        )

        def to_struct(rank: Column) -> Column:
            block = F.shiftrightunsigned(rank, 64 - block_bits) + (
                rotation << block_bits
            )
            return F.struct(
                code.alias("code"), block.alias("block"), rank.alias("rank")
            )

        return let(gray_rank(code), to_struct)

    entries = codes.select(
        "original", F.inline(F.array(*map(build_entry, range(max_distance + 1))))
    )
    return number_rows(entries, ["block", "rank"], "position", 0).withColumn(
        "page", integer_divide("position", page_size)
    )


def _find_candidate_page_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the upper levels from the root to find page pairs ``a <= b`` that may contain a match."""

    def aggregate_nodes(nodes: DataFrame, parent_id: Column) -> DataFrame:
        return nodes.groupBy(parent_id.alias("node")).agg(
            F.bit_and("ones").alias("ones"),
            F.bit_and("zeros").alias("zeros"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )

    # Encode the mask and pattern as two bitmasks: the bits that are 1 in every code, and those that are 0 in every code.
    leaves = entries.select("page", "code", F.bitwise_not("code"), "block", "block")
    pages, num_pages = materialize_and_count(
        aggregate_nodes(
            leaves.toDF("page", "ones", "zeros", "first", "last"), F.col("page")
        )
    )
    pairs = create_literal_df(
        entries.sparkSession, "a bigint, b bigint, shared_block bigint", [(0, 0, None)]
    )
    pages_per_node = 1
    while pages_per_node < num_pages:
        pages_per_node *= _FANOUT
    while pages_per_node > 1:
        pages_per_node //= _FANOUT
        children = aggregate_nodes(
            pages, integer_divide("node", pages_per_node)
        ).select(integer_divide("node", _FANOUT), F.struct("*"))
        child_pairs = pairs.join(children.toDF("a", "x"), "a").join(
            children.toDF("b", "y"), "b"
        )
        x, y = F.col("x"), F.col("y")
        min_distance = F.bit_count(
            x.ones.bitwiseAND(y.zeros).bitwiseOR(x.zeros.bitwiseAND(y.ones))
        )
        candidates = child_pairs.filter(
            (x.node <= y.node) & (x.last >= y.first) & (min_distance <= max_distance)
        )
        pairs = candidates.select(
            x.node.alias("a"), y.node.alias("b"), y.first.alias("shared_block")
        )
    return pairs


def _link_pages(entries: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the matches within one page or between two pages."""
    entries = entries.sort_by("position")
    page, block, code, original = (
        entries[name].to_numpy() for name in ("page", "block", "code", "original")
    )
    second_page_start = int(np.searchsorted(page, page[-1]))
    roots = np.arange(len(code))
    for left, right in _find_close_leaf_pairs(
        _build_tree_levels(code.view(np.uint64), block), second_page_start, max_distance
    ):
        roots = _merged(roots, left, right)
    is_non_root = roots != np.arange(len(roots))
    return pa.table({"a": original[is_non_root], "b": original[roots[is_non_root]]})


def _build_tree_levels(codes: np.ndarray, blocks: np.ndarray) -> list[_TreeLevel]:
    """Build a binary tree over Gray-ordered codes and return its levels from the leaves to the root."""
    levels = [_TreeLevel(~np.zeros_like(codes), codes, blocks, blocks)]
    while (num_nodes := len(levels[-1].mask)) > 1:
        mask, pattern, first, last = levels[-1]
        left = np.arange(0, num_nodes, 2)
        right = np.minimum(left + 1, num_nodes - 1)
        parent_mask = mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
        levels.append(
            _TreeLevel(
                parent_mask, pattern[left] & parent_mask, first[left], last[right]
            )
        )
    return levels


def _find_close_leaf_pairs(
    levels: list[_TreeLevel], second_page_start: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf pairs within ``max_distance``, limited to cross-page pairs if ``second_page_start > 0``."""
    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, left, right = stack.pop()
        if height == 0:
            yield left, right
            continue
        height -= 1
        mask, pattern, first, last = levels[height]
        left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
        right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
        is_valid = (left <= right) & (right < len(mask))
        if second_page_start:
            is_valid &= (left << height < second_page_start) & (
                right + 1 << height > second_page_start
            )
        left, right = left[is_valid], right[is_valid]
        min_distance = np.bitwise_count(
            (pattern[left] ^ pattern[right]) & mask[left] & mask[right]
        )
        is_candidate = (min_distance <= max_distance) & (last[left] >= first[right])
        left = left[is_candidate]
        right = right[is_candidate]
        for start in range(0, len(left), _FRONTIER_BATCH_SIZE):
            stack.append(
                (
                    height,
                    left[start : start + _FRONTIER_BATCH_SIZE],
                    right[start : start + _FRONTIER_BATCH_SIZE],
                )
            )


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``(left, right)`` pair using union-find and return the root of every leaf."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
