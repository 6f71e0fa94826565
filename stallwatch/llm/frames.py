"""DataFrame steps that the corpus operators share: naming and dropping rows, sending models and drawing samples."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column
from stallwatch.operators.joins import probably_in, surely_not_in
from stallwatch.operators.layout import unique_column_name, create_literal_df
from stallwatch.operators.ranking import top_n
from stallwatch.scratch import materialize

# The characters that separate words, as the inside of a regular expression's character class.
WHITE_SPACE = r"\x20\x09-\x0D"

# The most classes that a classifier may have.
MAX_LABELS = 1_000


def text_or_empty(text: ColumnOrName) -> Column:
    """The text, with null read as the empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def hash_to_uniform(*values: ColumnOrName) -> Column:
    """A number strictly between 0 and 1 that looks random and depends only on ``values``."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(2**52)


def broadcast_model(rows: DataFrame, model: object) -> Broadcast:
    """Send a model of bounded size to the workers of ``rows`` once, together with the code of its class."""

    class Parcel:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return rows.sparkSession.sparkContext.broadcast(Parcel())


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add each field of a struct as a column, in place of any column of the same name."""
    name = unique_column_name(rows, "_record")
    held = rows.withColumn(name, record)
    return held.withColumns(
        {field: F.col(name)[field] for field in held.schema[name].dataType.names}
    ).drop(name)


def build_row_key(id_col: str, *content: ColumnOrName) -> Column:
    """A join key for a row that also works when ids are null or reused. It sorts by id, nulls last."""
    doc_id = F.col(id_col)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(*content).alias("content"),
    )


def anti_join_by_key(docs: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key``, an :func:`identity`, is not a ``row`` of ``unwanted``.

    Only rows that a bitmap of the unwanted ids cannot clear are joined, so the others are never shuffled.
    """
    name = unique_column_name(docs, "_key")
    ids = unwanted.select("row.doc_id")
    suspects = probably_in(docs, key.doc_id, ids)
    cleared = suspects.join(
        unwanted.select(F.col("row").alias(name)), key == F.col(name), "left_anti"
    )
    return surely_not_in(docs, key.doc_id, ids).union(cleared)


def deduplicate_by_group(docs: DataFrame, key: Column, groups: DataFrame) -> DataFrame:
    """The keeper of each group, once. ``groups`` has a ``row`` and its ``keeper`` for every row of ``docs``.

    ``key`` gives the :func:`identity` under which a copy is listed. A bitmap of the ids that lose a row lets all others
    pass, and a second one finds the few keepers among the rest. Only those are shuffled. Tens of millions of copies
    fill the bitmaps, and even then no row is shuffled twice.
    """
    verdicts = groups.groupBy("row").agg(
        F.bool_or(F.col("row") == F.col("keeper")).alias("kept"), F.count("*")
    )
    verdicts = materialize(verdicts.toDF("row", "kept", "times"))
    losing = verdicts.filter(~F.col("kept") | (F.col("times") > 1)).select("row.doc_id")
    held_back = probably_in(
        verdicts.filter("kept").select("row.doc_id"), "doc_id", losing
    )

    # A key that differs from the stored one only in nullability would be cast by the join, and so shuffled again.
    name = unique_column_name(docs, "_key")
    stored_key = key.cast(verdicts.schema["row"].dataType)
    suspects = (
        probably_in(docs, key.doc_id, held_back)
        .withColumn(name, stored_key)
        .dropDuplicates([name])
    )
    cleared = suspects.join(
        verdicts.filter(~F.col("kept")).select(F.col("row").alias(name)),
        name,
        "left_anti",
    )
    return surely_not_in(docs, key.doc_id, losing).union(cleared.drop(name))


def sample_per_label(rows: DataFrame, drawn_by: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` different rows for each ``label``, chosen by the hash of column ``drawn_by``.

    Each label is first thinned to about twice that number, so only the thinned rows are shuffled.
    """
    counts = rows.groupBy("label").count()
    listed = counts.limit(MAX_LABELS + 1).collect()
    if len(listed) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels.")
    sized = rows.join(
        F.broadcast(create_literal_df(rows.sparkSession, counts.schema, listed)),
        "label",
    )
    thinned = (
        sized.filter(hash_to_uniform(drawn_by) * F.col("count") < 2 * max_rows)
        .drop("count")
        .distinct()
    )
    return top_n(
        thinned, ["label"], [hash_to_uniform(drawn_by), drawn_by], max_rows
    ).drop("pos")


def limit_bytes_per_label(sample: DataFrame, max_bytes: int) -> DataFrame:
    """As many whole texts of each ``label`` of a sample as fit into ``max_bytes``."""
    size = F.octet_length("text")
    so_far = (
        Window.partitionBy("label")
        .orderBy(hash_to_uniform("text"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = sample.filter(size <= max_bytes).withColumn(
        "_bytes", F.sum(size).over(so_far)
    )
    return filled.filter(F.col("_bytes") <= max_bytes).drop("_bytes")
