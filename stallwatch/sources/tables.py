"""Parquet tables whose writes can be safely retried after a failure.

Every write is a *load*: Spark writes it to a hidden staging directory, which is then renamed to
``<table>/load=<number>``. Loads are therefore atomic, and any Parquet reader can open the table. Files are never
overwritten or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwatch.operators.layout import create_literal_df
from stallwatch.operators.ranking import top_n
from stallwatch.sources import files


class LoadDirectories:
    """Load directories numbered consecutively from 1, so the latest can be found without a directory listing."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if files.GLOB_CHARACTER.search(path):
            raise ValueError(f"Spark would read this folder name as a pattern: {path}")
        self.spark = spark
        self.path = path.rstrip("/")
        self._seen = 0

    def folder(self, load_number: int) -> str:
        """Return the directory path of a load."""
        return f"{self.path}/load={load_number}"

    def last(self) -> int:
        """Return the latest load number, or 0 if there is none, using exponential search from the last known load."""
        step = 1
        while step:
            found = files.exists(self.spark, self.folder(self._seen + step))
            self._seen, step = (
                (self._seen + step, 2 * step) if found else (self._seen, step // 2)
            )
        return self._seen

    def name_of(self, load_number: int) -> str:
        """Return the name a load was committed with, or an empty string if it has none."""
        return "".join(
            marker.rpartition("-")[2]
            for marker in files.find(self.spark, self.folder(load_number), "_name-*")
        )

    def named(self, name: str | int) -> int:
        """Return the load number for ``name``, or 0. An integer (streaming batch ID) can only match the latest load."""
        if not re.fullmatch(r"\w+", str(name), re.ASCII):
            raise ValueError(
                f"A load name holds only letters, digits and underscores: {name!r}"
            )
        load_pattern = self.last() if isinstance(name, int) else "*"
        markers = files.find(self.spark, self.path, f"load={load_pattern}/_name-{name}")
        return _load_number(markers[0]) if markers else 0

    def draft(self) -> str:
        """Return a unique staging path that readers of the table ignore."""
        return f"{self.path}/_draft-{uuid.uuid4().hex}"

    def commit(self, staging_path: str, name: str | int | None = None) -> int:
        """Commit a staging directory as the next load and return its load number."""
        if name is not None:
            files.touch(self.spark, f"{staging_path}/_name-{name}")
        files.publish(self.spark, staging_path, self.folder(self.last() + 1))
        self._seen += 1
        return self._seen


def _load_number(child: str) -> int:
    return int(child.split("/")[-2].removeprefix("load="))


class Table(LoadDirectories):
    """An append-only, optionally partitioned table. A table that does not exist yet reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, *partition_by: str
    ) -> None:
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by

    def write(
        self, df: DataFrame, name: str | int | None = None, clustered: bool = False
    ) -> int:
        """Append ``df`` as one load and return its load number. Writing the same ``name`` again is a no-op.

        Rows are rebalanced by the partition columns for even file sizes, unless they are already ``clustered``.
        """
        if name is not None and (load_number := self.named(name)):
            return load_number
        df = df.to(self.schema)
        staging_path = self.draft()
        if self.partition_by and not clustered:
            df = df.hint("rebalance", *self.partition_by)
        df.write.parquet(staging_path, partitionBy=list(self.partition_by))
        return self.commit(staging_path, name)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.read_loads().drop("load")

    def read_load(self, load_number: int) -> DataFrame:
        """Return the rows of a single load, or an empty DataFrame if ``load_number`` is 0."""
        return self.scan([self.folder(load_number)] if load_number else []).drop("load")

    def read_loads(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Return the rows of a range of loads, including the ``load`` number column."""
        load_numbers = range(
            after + 1, (self.last() if through is None else through) + 1
        )
        return self.scan(
            [self.path]
            if load_numbers and not after and through is None
            else list(map(self.folder, load_numbers))
        )

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories of the table, including the ``load`` number column."""
        schema = StructType(list(self.schema)).add("load", "long")
        if not paths:
            return create_literal_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )


class PartitionTable(Table):
    """A table with one partition column and dynamic overwrite semantics: a load replaces the partitions it contains."""

    def read(self) -> DataFrame:
        """Return the latest version of each partition."""
        return self.read_with_load().drop("load")

    def read_with_load(self) -> DataFrame:
        """Return the same rows as :meth:`read`, including the ``load`` number column."""
        partition_paths = sorted(
            files.find(self.spark, self.path, f"load=*/{self.partition_by[0]}=*"),
            key=_load_number,
        )
        return self.scan(
            list({path.rpartition("/")[2]: path for path in partition_paths}.values())
        )


class KeyedTable(Table):
    """A table whose writes are upserts by key. Each load must contain at most one row per key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key

    def read(self) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the file scan."""
        return (
            newest(self.read_loads(), self.key) if self.last() > 1 else super().read()
        )


def newest(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``load`` number."""
    return top_n(versions, key, [F.desc("load")], 1, "_age").drop("load", "_age")
