"""Join, union and approximate membership helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName
from stallwatch.operators.layout import unique_column_name, get_shuffle_partitions

# Number of 64-bit words in the ``probably_in`` bitmap. This caps the broadcast size.
_BITMAP_WORDS = 2**19


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left`` to ``right`` on grouping keys, treating nulls as equal, as ``groupBy`` does.

    Also use this join when ``left`` may be skewed. A regular join would reuse the partitioning of the
    aggregation that produced ``right``, but adaptive query execution can split a skewed partition only
    if each side has its own shuffle. Null-safe keys force those shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, salting the keys to handle skew.

    The salt is a hash of ``salt_by``. Each lookup row is replicated only for the salt values that occur with its
    key. ``rows`` is read twice.
    """
    salt_col = unique_column_name(rows, "_salt")
    num_partitions = get_shuffle_partitions(rows)
    salted = rows.withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), F.lit(num_partitions))
    )
    salted_lookup = salted.select(*keys, salt_col).distinct().join(table, list(keys))
    return salted.join(salted_lookup, [*keys, salt_col], how).drop(salt_col)


def probably_in(rows: DataFrame, key: ColumnOrName, wanted: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` may be in the single column of ``wanted``, without shuffling ``rows``.

    Keys are hashed into a fixed-size bitmap (a single-hash Bloom filter). A very large key set raises the false
    positive rate, but there are never false negatives.
    """
    return _join_bitmap(rows, key, wanted, "left_semi")


def surely_not_in(rows: DataFrame, key: ColumnOrName, wanted: DataFrame) -> DataFrame:
    """Return the exact complement of :func:`probably_in`, also without shuffling ``rows``."""
    return _join_bitmap(rows, key, wanted, "left_anti")


def _join_bitmap(
    rows: DataFrame, key: ColumnOrName, wanted: DataFrame, how: str
) -> DataFrame:
    def hash_to_bit(value: ColumnOrName) -> tuple[Column, Column]:
        key_hash = F.xxhash64(value)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)), mask

    word_col = unique_column_name(rows, "_word")
    bits_col = unique_column_name(rows, "_bits")
    word_index, mask = hash_to_bit(
        F.col(wanted.columns[0]).cast(rows.select(key).schema[0].dataType)
    )
    bitmap = wanted.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    word_index, mask = hash_to_bit(key)
    is_set = (word_index == F.col(word_col)) & (mask.bitwiseAND(F.col(bits_col)) != 0)
    return rows.join(F.broadcast(bitmap), is_set, how)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
