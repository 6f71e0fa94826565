"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor's own disk, so a job carries on when executors are lost.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stallwatch.session import is_local
from stallwatch.sources.files import locate

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. In local mode only, fall back to a temporary directory deleted at exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="stallwatch-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_scope.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a directory for the intermediate results of a ``with`` block, and delete it on exit.

    DataFrames materialized inside the block cannot be read after it exits.
    """
    scope_dir = new_scratch_path(spark, "scope")
    fs, hadoop_path = locate(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, optionally reading the result back in another session.

    Writing Parquet instead of checkpointing enables column pruning, and gives the optimizer the actual size rather
    than an estimate that would compound with every loop iteration.
    """
    spark = spark or rows.sparkSession
    scratch_path = new_scratch_path(spark, "rows")
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None, spark: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and, in the same pass, count those that match ``condition`` (default: all)."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        materialize(rows.observe(observation, count_expr.alias("rows")), spark),
        observation.get["rows"],
    )
