"""The alert queue consumed by a mail relay. The library does not send email itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallwatch.sources.tables import Table

MESSAGE_SCHEMA = """
    total bigint, threshold bigint,
    profile string, recipients string, subject string, body string, body_format string
"""


class Outbox:
    """A queue with at most one message per report. ``key`` is the DDL schema of the columns that identify a report."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        message_schema: str = MESSAGE_SCHEMA,
    ) -> None:
        self._key = StructType.fromDDL(key).names
        self._table = Table(spark, path, f"{key}, {message_schema}")

    def unqueued(self, reports: DataFrame) -> DataFrame:
        """Return the reports that have no queued message yet."""
        return (
            reports.join(self.read().select(*self._key), self._key, "left_anti")
            if self.deliveries()
            else reports
        )

    def queue(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Atomically append messages, skipping reports that already have one.

        Pass ``batch_id`` if all messages are known to be new. The write is then idempotent per batch and does not
        read the outbox.
        """
        self._table.write(
            self.unqueued(messages) if batch_id is None else messages, batch_id
        )

    def deliveries(self) -> int:
        """Return the number of committed appends, including empty ones."""
        return self._table.last()

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read queued messages. To read incrementally, pass the range of :meth:`deliveries` since the last poll."""
        return self._table.read_loads(after, through).drop("load")
