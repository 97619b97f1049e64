"""File streams: a folder of record files standing in for a topic, and a landing folder.

A file stream picks up new files in order of modification time and remembers what it has
read in the query's checkpoint, so a restart reads only new files. ``maxFilesPerTrigger``
bounds the intake of a batch, the file counterpart of a per-partition rate cap. Files with
the same modification time come in the order in which the folder lists them.

Spark drops files that are older than the newest one by more than ``maxFileAge``, a week by
default, without a word. Here every file is read however late it lands. The price is that
the query remembers the name of every file it has read, some 200 bytes of driver memory for
each; give a ``max_file_age`` where files that old can't come any more.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.schema import RECORD_SCHEMA
from keytally.sources.topics import topic_list

#: A hundred years: no file is ever too old.
ANY_AGE = "36500d"


def record_file_stream(
    spark: SparkSession,
    folder: str,
    topics: str | Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
    path_glob: str | None = None,
    max_file_age: str = ANY_AGE,
    schema: T.StructType = RECORD_SCHEMA,
) -> DataFrame:
    """Records in the message-bus schema from files in ``folder``, or those whose name fits ``path_glob``.

    Give ``schema`` to read more columns, such as the headers.
    """
    reader = spark.readStream.schema(schema).format(file_format).option("maxFileAge", max_file_age)
    if path_glob is not None:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.load(folder)
    if topics is not None:
        records = records.where(F.col("topic").isin(topic_list(topics)))
    return records


def landing_text_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int = 1,
    path_glob: str | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Lines of text files landing in ``folder``: ``path, line``, one file per batch by default.

    Lines are read whole with their line break removed; nothing is trimmed or decoded again.
    Spark's line reader splits large files across tasks, and like every Hadoop line reader it
    drops a UTF-8 byte-order mark at the very start of a file. That mark sits in the first
    field, so names never change, but the first log line of such a file comes without it.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", max_file_age)
    if path_glob is not None:
        reader = reader.option("pathGlobFilter", path_glob)
    lines = reader.text(folder)
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
