"""Running a caller-supplied step on every batch.

A batch step is a function ``DataFrame -> DataFrame``. It receives the decoded records of one
batch and no others, with two extra columns that are constant in it: ``batch_end`` (the time
the batch ran, in epoch microseconds) and ``date_time`` (the same as UTC text). It returns
whatever it computes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchStep = Callable[[DataFrame], DataFrame]


def batch_summary(batch: DataFrame) -> DataFrame:
    """Example step: one row with the batch's records, null values and first and last timestamp."""
    return batch.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def active_cameras(batch: DataFrame) -> DataFrame:
    """Example step: per batch and topic, the records read and the distinct cameras seen.

    A camera is a non-null message key. Spark plans the distinct count as a partial
    aggregate on (batch, topic, key), so a very busy camera does not gather in one task.
    """
    return batch.groupBy("date_time", "topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("cameras"),
    )
