"""Each row paired with the one before it, without sorting a whole key in one task.

A window over a partition of a log, or over a consumer group's commits, grows with the
history. Here rows are ordered inside buckets of bounded size, and a table with one row per
bucket pairs the last row of each bucket with the first of the next one that has rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def adjacent_rows(rows: DataFrame, keys: list[str], order: list[str], bucket: Column) -> DataFrame:
    """``keys, previous, current`` for every row of a key that has one before it.

    ``previous`` and ``current`` are structs of the ``order`` columns, by which rows are
    compared in turn. ``bucket`` must rise with the first of them and bound how many rows
    share it.
    """
    bucketed = rows.select(*keys, bucket.alias("_bucket"), F.struct(*order).alias("current"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("current")
    within = bucketed.select(*keys, F.lag("current").over(inside).alias("previous"), "current")
    ends = bucketed.groupBy(*keys, "_bucket").agg(F.min("current").alias("current"), F.max("current").alias("_last"))
    between = Window.partitionBy(*keys).orderBy("_bucket")
    across = ends.select(*keys, F.lag("_last").over(between).alias("previous"), "current")
    return within.union(across).where(F.col("previous").isNotNull())
