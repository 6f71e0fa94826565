"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. Every column is nullable, extra columns are passed through regardless of name, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.llm import queries
from stallwatch.llm.decontamination import BenchmarkLeaks
from stallwatch.llm.language import filter_languages, train_language_model
from stallwatch.llm.mixing import CorpusMix
from stallwatch.llm.sharding import assign_shards, even_topology
from stallwatch.llm.simhash import drop_near_duplicates
from stallwatch.operators.layout import spread
from stallwatch.scratch import materialize


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language: the text is null, empty, has no letters or scores below 0.5.

    The language model is trained on documents outside the held-out set. Duplicate rows are all kept or all dropped.
    """
    return filter_languages(
        spread(docs), train_language_model(docs.filter(~queries.held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of exact or near duplicates."""
    return drop_near_duplicates(
        spread(docs), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark in ``data_dir``. Null and empty texts are kept."""
    return BenchmarkLeaks(
        spread(docs), queries.read_table(spark, data_dir, "benchmark")
    ).clean_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, in training order. Texts with no words are dropped."""
    return CorpusMix(
        docs, queries.CURRICULUM, max_epochs=queries.MAX_EPOCHS
    ).training_order()


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``. Slots preserve training order, with one slot per copy of a document."""
    return assign_shards(docs, even_topology(queries.SHARDS), keep_order=True)


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet in shared storage."""
    docs = queries.read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
