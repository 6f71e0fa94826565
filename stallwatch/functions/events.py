"""Column expressions for classifying and naming completed requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column
from stallwatch.schemas import BATCH_EVENT, RPC_EVENT, TIMEOUT

# Batches have no object name, so reports identify them by a text prefix of this length.
BATCH_NAME_LENGTH = 127


def is_request() -> Column:
    """Return whether the event is a completed procedure call or batch."""
    return F.col("event_name").isin(RPC_EVENT, BATCH_EVENT)


def is_timeout() -> Column:
    """Return whether the client aborted the request, regardless of its duration."""
    return F.col("result_code") == TIMEOUT


def is_wait_dominated() -> Column:
    """Return whether the request's CPU time is less than 10% of its duration."""
    return F.col("cpu_time").cast("decimal(20,0)") * 10 < F.col("duration")


def switch_on_event_kind(rpc_value: Column, batch_value: Column) -> Column:
    """Return ``rpc_value`` for procedure calls, ``batch_value`` for batches, and null for other events."""
    event_name = F.col("event_name")
    return F.when(event_name == RPC_EVENT, rpc_value).when(
        event_name == BATCH_EVENT, batch_value
    )


def derive_object_name(procedure: ColumnOrName, batch_text: ColumnOrName) -> Column:
    """Return the name used to group requests in reports: the procedure name or the batch text prefix."""
    return switch_on_event_kind(
        as_column(procedure), F.substring(batch_text, 1, BATCH_NAME_LENGTH)
    )
