"""Readers for an installation's input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallwatch import schemas
from stallwatch.operators.layout import spread
from stallwatch.operators.marks import compute_watermarks
from stallwatch.sources.files import is_file
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.rule_book import RuleStore

# Session config key for the installation directory from which all queries read history and rules.
INSTALLATION_SETTING = "spark.stallwatch.installation"

# A backlog is processed in micro-batches of this size, so only one has to be reprocessed after a failure.
BATCH_BYTES = 256 * 2**30


def read_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet data at ``path``, either a single file or a directory that receives new files.

    Each micro-batch reads whole files up to ``batch_bytes``, and always at least one file.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if not is_file(spark, path):
        return reader.parquet(path)
    # The file source only accepts directories and globs, so use a glob that matches just this file.
    return spread(
        reader.parquet(f"{path[:-1]}[{path[-1]}]"),
        like=spark.read.schema(schema).parquet(path),
    )


@dataclass(frozen=True)
class Inputs:
    """A directory of input tables, each stored as ``<name>.parquet`` and read with its declared schema.

    ``installation`` is the directory where the jobs store their tables; it can also be set in the session config. Once
    it contains a history store or a rule store, that store overrides the corresponding input table.
    """

    spark: SparkSession
    folder: str
    installation: str | None = None

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _installation(self) -> str | None:
        return self.installation or self.spark.conf.get(INSTALLATION_SETTING, None)

    def _store(self) -> HistoryStore | None:
        store = (path := self._installation()) and HistoryStore(
            self.spark, f"{path}/history"
        )
        return store if store and store.last_append() else None

    @property
    def completions(self) -> DataFrame:
        """The feed of all completed requests. A request may be delivered more than once."""
        return self._read("request_completions", schemas.COMPLETION_SCHEMA)

    @property
    def completion_stream(self) -> DataFrame:
        """:attr:`completions` as a stream."""
        return read_stream(
            self.spark, self.path("request_completions"), schemas.COMPLETION_SCHEMA
        )

    @property
    def records(self) -> DataFrame:
        """The trace records from the event files, each containing one XML document."""
        return self._read("trace_events", schemas.TRACE_RECORD_SCHEMA)

    @property
    def record_stream(self) -> DataFrame:
        """:attr:`records` as a stream."""
        return read_stream(
            self.spark, self.path("trace_events"), schemas.TRACE_RECORD_SCHEMA
        )

    @property
    def history(self) -> DataFrame:
        """The timeouts stored by earlier runs."""
        return (
            store.read()
            if (store := self._store())
            else self._read("timeout_history", schemas.HISTORY_SCHEMA)
        )

    @property
    def marks(self) -> DataFrame:
        """The per-server watermarks of :attr:`history`. A history store provides them without a full scan."""
        return (
            store.marks()
            if (store := self._store())
            else compute_watermarks(self.history)
        )

    @property
    def rules(self) -> DataFrame:
        """The exception rules that define which timeouts to ignore."""
        if (path := self._installation()) and (
            rules_table := RuleStore(self.spark, path).rules
        ).last():
            return rules_table.read().drop("draft_id")
        return self._read("exception_rules", schemas.RULE_SCHEMA)

    @property
    def drafts(self) -> DataFrame:
        """Draft rules as entered by administrators."""
        return self._read("rule_drafts", schemas.RULE_DRAFT_SCHEMA)

    @property
    def servers(self) -> DataFrame:
        """Each server's time zone and alert settings."""
        return self._read("monitored_servers", schemas.SERVER_SCHEMA)

    @property
    def report_requests(self) -> DataFrame:
        """Requests for a report over a time window of stored history."""
        return self._read("report_requests", schemas.REPORT_REQUEST_SCHEMA)
