"""Counting steps: names per batch, per log, and the bookkeeping around malformed records.

All counts are ``groupBy().agg()`` on small keys after the projection, so Spark plans a
partial aggregate before the shuffle and a final one after it: a name or a batch holding a
large share of all records costs one partial row per map task, not one row per record.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.batches import DEFAULT_INTERVAL, batch_end_micros, epoch_micros, stamp_text
from keytally.functions.text import capture_time, decode_utf8, name_field
from keytally.operators.records import POSITION


def _flag(condition) -> F.Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("long")


def with_batch_end(
    df: DataFrame,
    interval: str | int | _dt.timedelta = DEFAULT_INTERVAL,
    ts_col: str = "timestamp",
) -> DataFrame:
    """Add ``batch_end``: epoch microseconds of the end of the record's batch."""
    return df.withColumn("batch_end", batch_end_micros(ts_col, interval, df.schema[ts_col].dataType))


def count_names(named: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``total`` per name (and per the ``by`` columns) over the well-formed records.

    Names compare exactly: case, blanks and the empty name all count separately. Malformed
    records (null names) are folded into one group per key that counts zero and is then
    left out; filtering them before the aggregate instead would make Spark extract every
    name twice, once for the filter and once for the grouping.
    """
    keys = list(by or []) + ["name"]
    return named.groupBy(*keys).agg(F.count("name").alias("total")).where(F.col("total") > 0)


def batch_counts(
    named: DataFrame,
    interval: str | int | _dt.timedelta = DEFAULT_INTERVAL,
    ts_col: str = "timestamp",
    keep_batch_end: bool = False,
) -> DataFrame:
    """Count records per name in each batch of the record timestamp.

    Returns count records ``name, total, date_time``; ``date_time`` is the batch end in UTC.
    Counts restart in every batch and a batch without names gives no rows. The stamp is
    formatted after the aggregation, once per count rather than once per record.
    """
    end = batch_end_micros(ts_col, interval, named.schema[ts_col].dataType)
    keyed = named.select(end.alias("batch_end"), "name")
    counts = count_names(keyed, by=["batch_end"])
    cols = ["name", "total", stamp_text("batch_end").alias("date_time")]
    if keep_batch_end:
        cols.append("batch_end")
    return counts.select(*cols)


def batch_drop_metrics(
    named: DataFrame,
    interval: str | int | _dt.timedelta = DEFAULT_INTERVAL,
    ts_col: str = "timestamp",
) -> DataFrame:
    """Per batch holding records: how many were read and how many were malformed."""
    keyed = named.select(
        batch_end_micros(ts_col, interval, named.schema[ts_col].dataType).alias("batch_end"),
        _flag(F.col("name").isNull()).alias("malformed"),
    )
    per_batch = keyed.groupBy("batch_end").agg(
        F.count(F.lit(1)).alias("records"), F.sum("malformed").alias("dropped")
    )
    return per_batch.select(stamp_text("batch_end").alias("date_time"), "records", "dropped")


def malformed_by_partition(named: DataFrame, text_col: str = "text") -> DataFrame:
    """Per topic and partition: records stored, records without a name, null values."""
    flags = named.select(
        "topic",
        "partition",
        _flag(F.col("name").isNull()).alias("malformed"),
        _flag(F.col(text_col).isNull()).alias("null_value"),
    )
    return flags.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("malformed").alias("malformed"),
        F.sum("null_value").alias("null_values"),
    )


def drop_redelivered(df: DataFrame, keep: list[str], identity: list[str] | None = None) -> DataFrame:
    """Collapse redelivered copies of a record to one row of ``identity + keep`` columns.

    Copies share ``identity`` (topic, partition and offset by default) and are equal in
    every column, so a keys-only ``distinct`` over the projection removes them. It runs as
    a hash aggregate with a partial step before the shuffle: only the narrow projected
    columns travel, and a record with very many copies costs one row per map task.
    """
    ids = list(identity or POSITION)
    cols = ids + [c for c in keep if c not in ids]
    return df.select(*cols).distinct()


def redelivered_by_partition(records: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """Per topic and partition: rows stored, distinct records, and redelivered copies.

    ``copies`` is the number of rows beyond the first of each record, the amount by which
    counting every delivery overstates counting every record once. Records are first folded
    to one row each with their delivery count (a partial aggregate), then summed per
    partition.
    """
    ids = list(identity or POSITION)
    per_record = records.groupBy(*ids).agg(F.count(F.lit(1)).alias("_deliveries"))
    return per_record.groupBy("topic", "partition").agg(
        F.sum("_deliveries").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("_deliveries") - F.count(F.lit(1))).alias("copies"),
    )


def capture_hour_counts(records: DataFrame) -> DataFrame:
    """``capture_hour, name, total, moved``: sightings per name and hour in which they were captured.

    Every record counts once, however late it came and however often it was delivered;
    ``moved`` are those whose record timestamp lies in another UTC hour, so that batches by
    arrival put them elsewhere. Records without a name or a capture time are left out.
    """
    text = decode_utf8("value")
    to_the_hour = len("yyyy-mm-dd hh")
    hours = records.select(
        *POSITION,
        name_field(text).alias("name"),
        F.substring(capture_time(text).cast("string"), 1, to_the_hour).alias("_hour"),
        F.substring(stamp_text(epoch_micros("timestamp", records.schema["timestamp"].dataType)), 1, to_the_hour).alias("_arrival"),
    ).distinct()
    # Records without a name or hour fold into groups that count zero; a filter would extract both twice.
    known = F.col("_hour").isNotNull() & F.col("name").isNotNull()
    counted = hours.groupBy("_hour", "name").agg(
        F.count_if(known).alias("total"), F.count_if(F.col("_hour") != F.col("_arrival")).alias("moved")
    )
    return counted.where(F.col("total") > 0).select(
        F.concat("_hour", F.lit(":00:00")).alias("capture_hour"), "name", "total", "moved"
    )
