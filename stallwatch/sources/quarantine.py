"""The quarantine table for malformed trace records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.sources.tables import Table

SCHEMA = "record_id bigint, server_id bigint, file_name string, reason string, copies bigint, event_data string"


class MalformedRecordError(ValueError):
    """Raised when a job in strict mode encounters a malformed trace record."""


class Quarantine:
    """A table with one row per malformed record. In ``strict`` mode, a malformed record fails the job instead."""

    def __init__(self, spark: SparkSession, path: str, strict: bool = False) -> None:
        self._table = Table(spark, path, SCHEMA)
        self._strict = strict

    def admit(self, decoded: DataFrame) -> None:
        """In strict mode, raise before anything is written if any decoded record has a failure ``reason``."""
        record = (
            self._strict
            and decoded.dropna(subset="reason")
            .select("record_id", "file_name", "reason")
            .first()
        )
        if record:
            raise MalformedRecordError(
                f"Record {record.record_id} of {record.file_name} is broken: {record.reason}"
            )

    def add(self, decoded: DataFrame, batch_id: int | None = None) -> None:
        """Quarantine the decoded records that have a failure ``reason``, skipping those already quarantined.

        Each row counts as one delivery unless it has a ``copies`` column. Streaming jobs never see a record twice, so
        they pass ``batch_id``; the write is then idempotent per batch and does not read the quarantine.
        """
        self.admit(decoded)
        malformed = decoded.dropna(subset="reason")
        copies = F.sum("copies") if "copies" in decoded.columns else F.count("*")
        grouped = malformed.groupBy(
            "record_id", "server_id", "file_name", "reason", "event_data"
        )
        records = grouped.agg(copies.alias("copies"))
        self._table.write(
            (
                records.join(self.read(), "record_id", "left_anti")
                if batch_id is None
                else records
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Read all quarantined records."""
        return self._table.read()
