"""Tables maintained by streaming jobs, partitioned by day so that a batch reads and writes only the affected days."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, integer_divide, floor_to
from stallwatch.functions.clock import DAY
from stallwatch.scratch import materialize
from stallwatch.sources import files
from stallwatch.sources.tables import LoadDirectories, Table, newest


def to_epoch_day(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to days since 1970-01-01."""
    return integer_divide(floor_to(micros, DAY), DAY)


def _active_loads(last_load: int) -> set[int]:
    """Return a day's active load numbers. Every second load compacts the previous one, every fourth the previous three, etc."""
    return {last_load >> bit << bit for bit in range(last_load.bit_length())}


class DayPartitionedTable:
    """A keyed table stored under ``<path>/day=<number>/load=<number>``, where ``day`` is derived from the key.

    A batch accesses its day partitions by path without listing the others. Compaction means that a day with 17,280
    batches is read from at most 14 directories. Upserts are idempotent, so a batch that failed after committing only
    some of its days can be replayed safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        day: Column,
    ) -> None:
        self._spark = spark
        self._key = key
        self._day = day
        self._rows = Table(spark, path, f"{schema}, day bigint")

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must contain at most one row per key."""
        df = df.withColumn("day", self._day).to(self._rows.schema)
        staging_path = self._rows.draft()
        if files.exists(self._spark, self._rows.path):
            df = self._with_absorbed(materialize(df))
        df.hint("rebalance", "day").write.parquet(staging_path, partitionBy="day")
        for partition_path in files.find(self._spark, staging_path, "day=*"):
            self._loads(partition_path.rpartition("=")[2]).commit(partition_path)
        file_system, staging_hadoop_path = files.locate(self._spark, staging_path)
        file_system.delete(staging_hadoop_path, True)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.read_days(self.days())

    def read_days(self, days: Iterable[int]) -> DataFrame:
        """Return the latest row for each key in the given day partitions."""
        paths_per_day = [
            [loads.folder(load_number) for load_number in _active_loads(loads.last())]
            for loads in map(self._loads, days)
        ]
        versions = self._rows.scan(sum(paths_per_day, [])).drop("day")
        return (
            newest(versions, self._key)
            if any(len(paths) > 1 for paths in paths_per_day)
            else versions.drop("load")
        )

    def read_days_of(self, df: DataFrame, day: Column | None = None) -> DataFrame:
        """Read the partitions for the days in ``df``, derived from ``day`` or else the table's partition expression."""
        table_exists = files.exists(self._spark, self._rows.path)
        return self.read_days(
            _collect_distinct_days(df, self._day if day is None else day)
            if table_exists
            else []
        )

    def days(self) -> list[int]:
        """List all day partitions that contain rows."""
        return [
            int(partition_path.rpartition("=")[2])
            for partition_path in files.find(self._spark, self._rows.path, "day=*")
        ]

    def _loads(self, day: int | str) -> LoadDirectories:
        return LoadDirectories(self._spark, f"{self._rows.path}/day={day}")

    def _with_absorbed(self, df: DataFrame) -> DataFrame:
        """Merge ``df`` with the earlier loads to be compacted into the next load of each affected day."""
        paths_to_compact = []
        for loads in map(self._loads, _collect_distinct_days(df, F.col("day"))):
            last_load = loads.last()
            paths_to_compact += map(
                loads.folder, _active_loads(last_load) - _active_loads(last_load + 1)
            )
        versions = self._rows.scan(paths_to_compact).unionByName(
            df.withColumn("load", F.lit(2**62))
        )
        return newest(versions, self._key) if paths_to_compact else df


def _collect_distinct_days(df: DataFrame, day: Column) -> list[int]:
    return df.agg(F.collect_set(day)).first()[0]
