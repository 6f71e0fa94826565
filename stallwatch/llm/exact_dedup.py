"""Exact deduplication by progressive refinement.

Texts are grouped by length, then groups with more than one row are split by a prefix hash. Only the remaining
duplicate candidates are hashed in full. No text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName
from stallwatch.llm.frames import (
    WHITE_SPACE,
    build_row_key,
    deduplicate_by_group,
    text_or_empty,
)
from stallwatch.operators.joins import probably_in, salted_join
from stallwatch.scratch import materialize

# Matches any whitespace sequence except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<!\x20))"


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text for comparison: treat null as empty and collapse each whitespace sequence to one space."""
    return F.regexp_replace(text_or_empty(text), _IRREGULAR_WHITESPACE, " ")


def find_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``settled_by`` for each input row.

    Rows with equal text after :func:`normalize_text` form a group, whose smallest ID is ``keep_id``. ``settled_by``
    names the step that determined the row's group: ``length``, ``prefix`` or ``content``. ``prefix_chars`` only affects
    which step that is; texts of any length are compared in full.

    Null and empty texts are equal, and null IDs sort last. Identical rows each count toward ``group_size`` and get the
    same result. Other columns are ignored. Empty input produces empty output.
    """
    return _build_duplicate_groups(docs, prefix_chars, id_col, text_col).select(
        "row.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper")).alias("kept"),
        "settled_by",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`find_exact_duplicates` group, even if that row is repeated."""
    return deduplicate_by_group(
        docs,
        build_row_key(id_col, text_col),
        _build_duplicate_groups(docs, prefix_chars, id_col, text_col),
    )


def _build_duplicate_groups(
    docs: DataFrame, prefix_chars: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each ``row`` key with its duplicate group's canonical row key (``keeper``) and size."""
    docs = docs.select(id_col, text_col)
    text = normalize_text(text_col)
    prefix_hash = F.xxhash64(F.substring(text, 1, prefix_chars))
    key_cols = [
        build_row_key(id_col, prefix_hash).alias("row"),
        F.octet_length(text).alias("length"),
        prefix_hash.alias("prefix"),
    ]

    candidates = materialize(docs.select(*key_cols))
    singleton_dfs = []
    for keys in (["length"], ["length", "prefix"]):
        duplicate_keys = candidates.groupBy(*keys).count().filter(F.col("count") > 1)
        with_counts = materialize(salted_join(candidates, duplicate_keys, keys, "row"))
        singleton_dfs.append(
            with_counts.filter(F.col("count").isNull()).select(
                "row", F.lit(keys[-1]).alias("settled_by")
            )
        )
        candidates = with_counts.filter(F.col("count").isNotNull()).drop("count")

    candidate_docs = probably_in(docs, id_col, candidates.select("row.doc_id"))
    full_hash_cols = build_row_key(id_col, text_col).alias("whole_row"), F.unhex(
        F.sha2(text, 256)
    ).alias("content")
    # Avoid a semi join: the optimizer would push it below the hashing and shuffle the texts instead of their hashes.
    hashed = candidate_docs.select(*key_cols, *full_hash_cols).join(
        candidates.distinct(), ["row", "length", "prefix"]
    )
    hashed = materialize(hashed.select(F.col("whole_row").alias("row"), "content"))
    groups = hashed.groupBy("content").agg(
        F.min("row").alias("keeper"), F.count("*").alias("group_size")
    )
    with_groups = salted_join(hashed, groups, ["content"], "row").drop("content")

    singletons = (
        singleton_dfs[0]
        .unionByName(singleton_dfs[1])
        .withColumns({"keeper": F.col("row"), "group_size": F.lit(1)})
    )
    return with_groups.withColumn("settled_by", F.lit("content")).unionByName(
        singletons
    )
