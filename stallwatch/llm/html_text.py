"""Extract the main text of web pages using shallow text features.

Each page is parsed into text blocks. A decision tree classifies each block using the word count and link density of
the block and its two neighbours (Kohlschütter et al., "Boilerplate Detection using Shallow Text Features", 2010), plus
a few structural flags. The tree is compiled to a ``CASE`` expression, so only the HTML parsing runs in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.llm.html_blocks import extract_text_blocks
from stallwatch.operators.layout import unique_column_name

_FLAG_FEATURES = (
    "heading",
    "running_text",
    "in_furniture",
    "in_article",
    "in_fullest",
    "beside_fullest",
)


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are booleans indicating whether the block is main text."""

    feature: str
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def _build_block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Build the feature columns for one block. Features of a missing neighbour default to zero."""
    features = {}
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        for name in ("words", "link_density"):
            features[prefix + name] = F.zeroifnull(F.get(blocks, index + offset)[name])
    features["next_in_fullest"] = F.zeroifnull(
        F.get(blocks, index + 1)["in_fullest"].cast("int")
    )
    return features | {
        name: F.get(blocks, index)[name].cast("int") for name in _FLAG_FEATURES
    }


def train_block_tree(
    labelled_df: DataFrame,
    max_depth: int = 8,
    min_samples_leaf: int = 8,
    max_blocks: int = 200_000,
) -> SplitNode | bool:
    """Train a block classifier on pages with ``html`` and ``main_text`` (one main text block per line).

    At most ``max_blocks`` blocks are sampled by hash and collected to the driver for training. Nulls in either column
    are treated as empty strings. If the input has no blocks, the resulting tree rejects every block.
    """
    pages = labelled_df.select(
        extract_text_blocks("html").alias("blocks"),
        F.split("main_text", "\n").alias("lines"),
    )

    def build_example(block: Column, index: Column) -> Column:
        features = (
            value.alias(name)
            for name, value in _build_block_features(F.col("blocks"), index).items()
        )
        return F.struct(
            *features,
            F.coalesce(F.array_contains("lines", block.text), F.lit(False)).alias(
                "is_main"
            ),
        )

    examples = pages.select(F.inline(F.transform("blocks", build_example)))
    sample = (
        examples.orderBy(F.xxhash64(*examples.columns))
        .limit(max_blocks)
        .toArrow()
        .to_pandas()
    )
    return _grow_tree(
        sample.drop(columns="is_main"),
        sample["is_main"].to_numpy(bool),
        max_depth,
        min_samples_leaf,
    )


def _grow_tree(
    features: pd.DataFrame, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> SplitNode | bool:
    """Split recursively to minimize Gini impurity, breaking ties by feature order and then by lowest threshold."""
    num_samples, positives = len(labels), labels.sum()
    majority_class = bool(2 * positives > num_samples)
    if max_depth == 0 or positives in (0, num_samples):
        return majority_class
    left_sizes = np.arange(1, num_samples)
    splits = []
    for name, column in features.items():
        order = np.argsort(column.to_numpy(), kind="stable")
        values = column.to_numpy()[order]
        left_positives = np.cumsum(labels[order])[:-1]
        impurity = left_positives * (1 - left_positives / left_sizes) + (
            positives - left_positives
        ) * (1 - (positives - left_positives) / (num_samples - left_sizes))
        candidates = np.flatnonzero(
            (values[:-1] < values[1:])
            & (np.minimum(left_sizes, num_samples - left_sizes) >= min_samples_leaf)
        )
        if len(candidates):
            split_index = candidates[impurity[candidates].argmin()]
            splits.append(
                (
                    impurity[split_index],
                    name,
                    float(values[split_index] + values[split_index + 1]) / 2,
                )
            )
    if not splits:
        return majority_class
    _, name, threshold = min(splits, key=lambda split: split[0])
    is_left = (features[name] <= threshold).to_numpy()
    left, right = (
        _grow_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_left, ~is_left)
    )
    return left if left == right else SplitNode(name, threshold, left, right)


def _tree_to_column(tree: SplitNode | bool, features: dict[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return F.when(is_left, _tree_to_column(tree.at_most, features)).otherwise(
        _tree_to_column(tree.above, features)
    )


def extract_main_text(
    pages: DataFrame, tree: SplitNode | bool, html_col: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the blocks classified as main text, one per line in document order.

    Pages are parsed in full, even if long, deeply nested or malformed. Null pages and pages without main text produce
    an empty string. Rows are processed independently with no shuffle, so duplicate rows get identical results and
    empty input produces empty output.
    """
    blocks_col = unique_column_name(pages, "_blocks")
    main_blocks = F.filter(
        blocks_col,
        lambda _, index: _tree_to_column(
            tree, _build_block_features(F.col(blocks_col), index)
        ),
    )
    return (
        pages.withColumn(blocks_col, extract_text_blocks(html_col))
        .withColumn("text", F.array_join(main_blocks["text"], "\n"))
        .drop(blocks_col)
    )
