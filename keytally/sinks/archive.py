"""An archive of the message log: a table divided by day that holds every record once.

The archive is a plain partitioned Parquet table in the log's own schema plus ``day``. Kept as
``topic_records.parquet`` in a folder, it can stand in for the log in every stored-log job,
and :func:`keytally.sources.files.record_file_stream` reads it as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.functions.batches import timestamp_stamp_text
from keytally.operators.records import POSITION
from keytally.schema import RECORD_WITH_HEADERS_SCHEMA
from keytally.sinks.folders import path_exists

ARCHIVE_SCHEMA = T.StructType([T.StructField("day", T.StringType()), *RECORD_WITH_HEADERS_SCHEMA.fields])


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived records with their ``day``, the UTC date of the record timestamp."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(root).select(*ARCHIVE_SCHEMA.names)


def archive_records(records: DataFrame, root: str) -> None:
    """Add the records that the archive under ``root`` lacks, unchanged and once each.

    What is there already is looked up by position in the days of ``records`` only. A run
    that failed halfway may therefore simply run again, and pieces of a log may overlap and
    come in any order. One run at a time may write to an archive.
    """
    spark = records.sparkSession
    day = F.substring(timestamp_stamp_text("timestamp"), 1, len("yyyy-mm-dd"))
    dated = records.select(day.alias("day"), *RECORD_WITH_HEADERS_SCHEMA.names)
    absent = dated.dropDuplicates(POSITION)
    if path_exists(spark, root):
        days = [row.day for row in dated.select("day").distinct().collect()]  # a row per calendar day
        present = read_archive(spark, root).where(F.col("day").isin(days)).select(*POSITION)
        absent = absent.join(present, POSITION, "left_anti")
    # Adaptive execution cuts a day with very many records into several files.
    absent.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(root)
