"""Build a corrected copy of history from audit findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.analysis.audits import (
    find_duplicate_events,
    find_missing_events,
    with_zone_time,
)
from stallwatch.functions.basics import digest
from stallwatch.operators.joins import probably_in, union_by_name
from stallwatch.operators.ranking import number_rows, top_n
from stallwatch.operators.servers import with_local_time
from stallwatch.operators.shred import captured_events
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.sources.history import HistoryStore
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.tables import Table


def find_restorable_events(
    records: DataFrame, history: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the missing events with all their fields, deduplicated by keeping the lowest ``record_id``."""
    missing_ids = materialize(
        find_missing_events(records, history, rules).select("record_id")
    )
    # Filter first so that only the missing records are parsed again.
    missing_records = (
        probably_in(records, "record_id", missing_ids)
        .distinct()
        .join(missing_ids, "record_id", "left_semi")
    )
    columns = ["record_id", "server_id", "event_time_utc", *schemas.EVENT_FIELDS]
    events = captured_events(materialize(missing_records)).select(columns)
    return top_n(
        events,
        ["server_id", "event_time_utc", digest(*schemas.EVENT_FIELDS)],
        ["record_id"],
        1,
    ).drop("pos")


class HistoryRepair:
    """Writes the corrected ``history`` and a ``log`` of changed IDs under ``path``. Each is written only once.

    ``path`` can then be used as an installation directory. The original history is not modified.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.history = HistoryStore(
            spark,
            f"{path}/history",
            f"{schemas.HISTORY_SCHEMA}, record_id bigint, change string",
        )
        self.log = Table(spark, f"{path}/repair_log", "id bigint, change string")

    def run(
        self,
        history: DataFrame,
        records: DataFrame,
        rules: DataFrame,
        servers: DataFrame,
    ) -> DataFrame:
        """Deduplicate events, restore missing ones with new IDs, fix local times and return the corrected rows."""
        if not self.history.last_append():
            self.history.append(
                _build_corrected_history(history, records, rules, servers)
            )
        _, corrected = next(self.history.appends())
        dropped = history.join(corrected, "id", "left_anti").select(
            "id", F.lit("dropped").alias("change")
        )
        self.log.write(
            dropped.union(
                corrected.filter(F.col("change") != "kept").select("id", "change")
            ),
            "repair",
        )
        return corrected.drop("event_date")


def _build_corrected_history(
    history: DataFrame, records: DataFrame, rules: DataFrame, servers: DataFrame
) -> DataFrame:
    first_id = (history.agg(F.max("id")).first()[0] or 0) + 1
    restored = number_rows(
        find_restorable_events(records, history, rules), ["record_id"], "id", first_id
    )
    events = union_by_name(
        history.join(find_duplicate_events(history), "id", "left_anti"),
        with_local_time(restored, servers),
    )
    corrected_time = F.coalesce("zone_time", "event_time")
    existing_row_change = F.when(
        corrected_time.eqNullSafe(F.col("event_time")), "kept"
    ).otherwise("retimed")
    change_type = F.when(F.col("record_id").isNull(), existing_row_change).otherwise(
        "restored"
    )
    return with_zone_time(events, servers).withColumns(
        {"event_time": corrected_time, "change": change_type}
    )


def repair_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a deduplicated copy of history with missing events restored and local times corrected.

    The copy is written to the ``repaired`` subdirectory, which later jobs can use as their ``output_dir``.
    """
    inputs = Inputs(spark, data_dir, output_dir)
    base_dir = output_dir or new_scratch_path(spark, "repair")
    return HistoryRepair(spark, f"{base_dir}/repaired").run(
        inputs.history, inputs.records, inputs.rules, inputs.servers
    )
