"""Queries that run each corpus operator with its production settings on a full table in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.llm.decontamination import BenchmarkLeaks
from stallwatch.llm.exact_dedup import find_exact_duplicates, normalize_text
from stallwatch.llm.frames import text_or_empty
from stallwatch.llm.html_text import extract_main_text, train_block_tree
from stallwatch.llm.labelled_pages import generate_labelled_pages
from stallwatch.llm.language import identify_language, train_language_model
from stallwatch.llm.mixing import CorpusMix, round_robin_curriculum
from stallwatch.llm.pii import PII_KINDS, TERM, sanitize
from stallwatch.llm.sharding import assign_shards, even_topology, shard_of
from stallwatch.llm.simhash import find_near_duplicates
from stallwatch.llm.token_counts import count_tokens
from stallwatch.llm.toxicity import score_toxicity, train_toxicity_model
from stallwatch.operators.layout import spread

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# 2 regions x 2 racks x 4 shards. The topology is full, so adding a 17th shard moves rows only to the new shard.
SHARDS = 16

# Average source weights are 1, 2 and 3. During training, low-weight sources ramp down and high-weight sources ramp up.
CURRICULUM = round_robin_curriculum([(1.5, 0.5), (2.0, 2.0), (2.5, 3.5)])
MAX_EPOCHS = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Flag the 20% of documents that are held out from training for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    ).alias("held_out")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of PII, and of terms that disclose it, in each document."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != TERM)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        spread(read_table(spark, data_dir, "documents")),
        SHINGLE_WORDS,
        MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's exact token count and the number of characters that fit within the token limit.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(
        spread(read_table(spark, data_dir, "documents")), tokenizer_file, TOKEN_LIMIT
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("bigint")
    return counts.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", "over_limit", "fit_chars"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the ID to keep and a checksum of its normalised text."""
    docs = read_table(spark, data_dir, "documents")
    checksums = docs.select(
        "doc_id", F.sha2(normalize_text("text"), 256).alias("text_sha256")
    ).dropDuplicates(["doc_id"])
    groups = find_exact_duplicates(docs).join(checksums, "doc_id", "left")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "settled_by"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its assignment after scaling out by one shard."""
    content = text_or_empty("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = assign_shards(docs, even_topology(SHARDS))
    return assignments.withColumn(
        "grown_shard", shard_of("doc_id", even_topology(SHARDS + 1))
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its first and last positions in the training mix."""
    plan = CorpusMix(
        read_table(spark, data_dir, "documents"), CURRICULUM, max_epochs=MAX_EPOCHS
    ).plan()
    position_cols = F.array_min("positions").alias("first_position"), F.array_max(
        "positions"
    ).alias("last_position")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", *position_cols
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        spread(docs), train_language_model(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the labelled documents in the training split."""
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.filter(~held_out())
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    model = train_toxicity_model(train_docs, labels, train_language_model(train_docs))
    return score_toxicity(spread(docs), model).select(
        "doc_id", held_out(), "score", "predicted", "language"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    extracted = extract_main_text(
        spread(read_table(spark, data_dir, "pages")),
        train_block_tree(generate_labelled_pages(spark)),
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report its best-matching benchmark item."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return BenchmarkLeaks(docs, read_table(spark, data_dir, "benchmark")).report()
