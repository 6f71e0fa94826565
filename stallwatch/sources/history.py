"""Append-only storage for timeout history."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.functions.clock import timestamp_ntz_literal
from stallwatch.operators.marks import (
    WATERMARK_SCHEMA,
    compute_watermarks,
    merge_watermarks,
)
from stallwatch.operators.ranking import assign_global_row_numbers
from stallwatch.operators.servers import with_local_time
from stallwatch.operators.windows import filter_time_window
from stallwatch.sources.files import find
from stallwatch.sources.tables import Table


class HistoryStore:
    """Timeout history partitioned by ``event_date``, the event's local date. Stored rows are immutable.

    Rows are *live* until :meth:`archive` moves them. Each archive run commits the archived rows and the compacted live
    rows in one atomic load, so an interrupted run cannot duplicate or lose rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = schemas.HISTORY_SCHEMA
    ) -> None:
        table_schema = f"{schema}, event_date date"
        self._events = Table(spark, f"{path}/events", table_schema, "event_date")
        self._archivings = Table(
            spark,
            f"{path}/archivings",
            f"{table_schema}, tier string",
            "tier",
            "event_date",
        )
        self._marks = Table(spark, f"{path}/marks", WATERMARK_SCHEMA)

    def read(self) -> DataFrame:
        """Read all live and archived rows. The result is empty if the store does not exist."""
        return (
            self.read_live().unionByName(self.read_archived())
            if self._archivings.last()
            else self._events.read()
        )

    def read_live(self) -> DataFrame:
        """Read the rows that have not been archived."""
        compacted = (
            self._archivings.read_load(self._archivings.last())
            .filter(F.col("tier") == "live")
            .drop("tier")
        )
        return compacted.unionByName(self.read_appended(after=self._last_merged()))

    def read_archived(self) -> DataFrame:
        """Read the archived rows."""
        return self._archivings.read().filter(F.col("tier") == "archive").drop("tier")

    def read_appended(self, after: int) -> DataFrame:
        """Read the rows from appends with an id greater than ``after``."""
        return self._events.read_loads(after).drop("load")

    def read_window(
        self, start: datetime, end: datetime, time_col: str = "event_time"
    ) -> DataFrame:
        """Read the rows with ``start < time_col <= end``, skipping files for other dates."""
        return filter_time_window(self.read(), start, end, time_col)

    def last_append(self) -> int:
        """Return the id of the latest append, or 0."""
        return self._events.last()

    def appends(self, after: int = 0) -> Iterator[tuple[int, DataFrame]]:
        """Yield the id and rows of each append with an id greater than ``after``, oldest first."""
        return (
            (load_id, self._events.read_load(load_id))
            for load_id in range(after + 1, self.last_append() + 1)
        )

    def append(self, events: DataFrame, name: str | int | None = None) -> int:
        """Append events that already have ids, and return the append id.

        Rows are not deduplicated, but a repeated append with the same ``name`` is skipped.
        """
        dated_events = events.withColumn("event_date", F.col("event_time").cast("date"))
        return self._events.write(dated_events, name)

    def append_new(
        self,
        indexed_events: DataFrame,
        servers: DataFrame,
        name: str | int | None = None,
    ) -> DataFrame:
        """Add local time and the next sequential ids to materialized events, then append and return them.

        Only events indexed by ``with_partition_row_index`` are stored. If there are none, the append is skipped.
        """
        numbered, row_count = assign_global_row_numbers(
            indexed_events, "id", self.last_id() + 1
        )
        return self._events.read_load(
            self.append(with_local_time(numbered, servers), name) if row_count else 0
        )

    def marks(self, as_of_append: int | None = None) -> DataFrame:
        """Return each server's watermark (``mark``, ``last_id``, ``stored_rows``) as of an append (default: latest).

        Watermarks are persisted alongside the events, so each call scans only the appends since the previous call.
        """
        as_of_append = self.last_append() if as_of_append is None else as_of_append
        load_id = latest_id = self._marks.last()
        while (
            last_covered_append := int(self._marks.name_of(load_id) or 0)
        ) > as_of_append:
            load_id -= 1
        watermarks = self._marks.read_load(load_id)
        if last_covered_append == as_of_append:
            return watermarks
        updates = compute_watermarks(
            self._events.read_loads(last_covered_append, as_of_append)
        )
        watermarks = merge_watermarks(watermarks, updates) if load_id else updates
        return (
            self._marks.read_load(self._marks.write(watermarks, as_of_append))
            if load_id == latest_id
            else watermarks
        )

    def last_id(self) -> int:
        """Return the highest row id ever stored, or 0."""
        return (
            self.marks().agg(F.zeroifnull(F.max("last_id"))).first()[0]
            if self.last_append()
            else 0
        )

    def archive(self, cutoff: datetime) -> None:
        """Archive the live rows with a local time before ``cutoff``, and compact the rest into a few files per date.

        Rows with a null ``event_time`` stay live. Watermarks are persisted first, so ingests need not read the archive.
        """
        self.marks()
        tier = F.when(
            F.col("event_time") < timestamp_ntz_literal(cutoff), "archive"
        ).otherwise("live")
        live = self.read_live().withColumn("tier", tier)
        if (
            self.last_append() > self._last_merged()
            or not live.filter(F.col("tier") == "archive").isEmpty()
        ):
            self._archivings.write(
                live, f"{self._archivings.last() + 1}_through_{self.last_append()}"
            )

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by an archive run. The store never deletes them; a retention job may."""
        spark = self._events.spark
        appended = (
            find(spark, self._events.folder(n + 1), "event_date=*")
            for n in range(self._last_merged())
        )
        compacted = (
            find(spark, self._archivings.folder(n), "tier=live")
            for n in range(1, self._archivings.last())
        )
        return [folder for folders in (*appended, *compacted) for folder in folders]

    def _last_merged(self) -> int:
        """Return the id of the latest append included in an archive run."""
        return int(
            self._archivings.name_of(self._archivings.last()).rpartition("_")[2] or 0
        )
