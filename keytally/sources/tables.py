"""Readers for the stored tables: the topic log, the landing folder listing and commits.

Each reader returns a lazy DataFrame. Column selection and filters written after it reach
the Parquet scan (``ReadSchema`` and ``PushedFilters`` in the plan), so a query that needs
three columns reads three columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.sources.topics import topic_list

TOPIC_RECORDS = "topic_records"
LANDED_FILES = "landed_files"
LANDED_LINES = "landed_lines"
OFFSET_COMMITS = "offset_commits"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic_records(
    spark: SparkSession,
    tables_dir: str,
    topics: str | Iterable[str] | None = None,
) -> DataFrame:
    """A stored topic log in the message-bus record schema.

    ``topics`` restricts the read to a subscription; names match exactly and the filter is
    pushed into the scan.
    """
    records = read_table(spark, tables_dir, TOPIC_RECORDS)
    if topics is not None:
        records = records.where(F.col("topic").isin(topic_list(topics)))
    return records


def read_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of a landing folder: one row per file with its modification time."""
    return read_table(spark, tables_dir, LANDED_FILES)


def read_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the landed files as a text reader yields them."""
    return read_table(spark, tables_dir, LANDED_LINES)


def read_offset_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset-commit history of the consumer groups."""
    return read_table(spark, tables_dir, OFFSET_COMMITS)
