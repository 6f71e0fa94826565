"""SparkSession helpers and the configuration that the jobs are tuned for."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # A sum that overflows 64 bits must fail rather than wrap around.
    "spark.sql.ansi.enabled": "true",
    # AQE chooses broadcast joins from runtime size statistics and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single micro-batch can need more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by the launcher."""
    builder = SparkSession.builder.appName("stallwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        # Streaming keeps one state store per shuffle partition; the default of 200 is far too many for one machine.
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results. Errors are raised once all finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
