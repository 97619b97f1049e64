"""Stored tables that are replaced as a whole: every update writes a complete new version.

A version goes to ``<root>/version=<n>`` and is never rewritten, so a reader always finds a
whole table, and no job reads and overwrites the same files. The current table is the highest
version whose write finished (it holds a ``_SUCCESS`` marker). Folders are listed through
Hadoop's file system API, so the root may be on any storage the cluster can reach.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from keytally.sinks.folders import is_complete

_VERSION = re.compile(r"version=(\d+)$")


def _file_system(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> tuple[int, int]:
    """The newest finished version under ``root`` and the newest of any state; 0 for none.

    The folder is listed once, and only versions newer than the finished one are looked into.
    """
    path, fs = _file_system(spark, root)
    if not fs.exists(path):
        return 0, 0
    found = [_VERSION.search(status.getPath().getName()) for status in fs.listStatus(path)]
    numbers = sorted((int(match.group(1)) for match in found if match), reverse=True)
    finished = next((n for n in numbers if is_complete(spark, version_path(root, n))), 0)
    return finished, max(numbers, default=0)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:08d}"


def read_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The current table, or None when nothing has been stored yet."""
    finished, _ = versions(spark, root)
    return spark.read.parquet(version_path(root, finished)) if finished else None


def write_version(table: DataFrame, root: str) -> int:
    """Write ``table`` as the next version, past any failed write, whose folder stays."""
    version = versions(table.sparkSession, root)[1] + 1
    table.write.mode("errorifexists").parquet(version_path(root, version))
    return version
