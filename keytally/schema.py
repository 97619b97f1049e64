"""Schemas of the data the service reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# A record as the message-bus source delivers it, in the source's own column order.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Optional record headers, present when the source is asked for them.
HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

RECORD_WITH_HEADERS_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("headers", HEADERS_TYPE)])

# One count per batch and name, the record that gets published.
COUNT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("date_time", T.StringType()),
    ]
)

# The stored listing of a landing folder and the lines of its files.
LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("uploader", T.StringType()),
    ]
)

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# One offset commit of a consumer group on a partition.
OFFSET_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)
