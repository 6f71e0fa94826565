"""Operators for the feed of completed requests, which may deliver duplicates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName
from stallwatch.functions.clock import to_micros
from stallwatch.functions.events import is_request


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with the same integer ``key`` are identical.

    Duplicates are dropped map-side before the shuffle, so a heavily duplicated row does not cause skew. Streams
    keep every key in state, so duplicates are dropped however late they arrive.
    """
    if not df.isStreaming:
        return df.distinct()

    # Unlike ``distinct``, streaming deduplication has no map-side stage of its own. Only the keys leave the JVM.
    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), bool)
        is_first[np.unique(keys.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    return df.filter(is_first_in_batch.asNondeterministic()(key)).dropDuplicates([key])


def distinct_requests(completions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``event_id`` and ``columns`` for each distinct procedure call and SQL batch.

    Only the selected columns are shuffled.
    """
    return deduplicate_by_key(
        completions.filter(is_request()).select("event_id", *columns), "event_id"
    )


def with_span(requests: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` in microseconds. A request's event time is its end time."""
    with_end = requests.withColumn("end", to_micros("event_time_utc"))
    return with_end.withColumn("start", F.col("end") - F.col("duration"))
