"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Characters that make Spark interpret a path as a glob pattern.
GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, f"{folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = locate(spark, path)
    fs.createNewFile(hadoop_path)


def publish(spark: SparkSession, finished: str, path: str) -> None:
    """Rename the staging directory ``finished`` to its final ``path``, which must not already exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path.getParent()):
        fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(locate(spark, finished)[1], hadoop_path):
        raise OSError(
            f"Could not publish {path}. Is another job writing to the same table?"
        )
