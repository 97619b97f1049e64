"""A stored table with the newest message of every key, kept current by merging new records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.operators.compaction import MESSAGE, newest_per_key
from keytally.sinks.versions import read_version, write_version


def store_newest(spark: SparkSession, root: str, records: DataFrame) -> int:
    """Merge newly read records into the table and return the version written.

    The table keeps a row, with a null value, for every deleted key. So a record that is read
    again, or late, never brings a key back, and records may come in any order and repeat.
    """
    current = read_version(spark, root)
    newest = newest_per_key(records)
    if current is not None:
        newest = newest_per_key(current.select(*MESSAGE).union(newest))
    return write_version(newest, root)


read_newest = read_version
