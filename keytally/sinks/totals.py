"""A stored table of running totals per name, brought up to date batch by batch.

``<root>/counts`` collects the counts per name and 30-second batch that each update brings,
divided by hour. ``<root>/totals`` holds the table itself: every update writes it anew from
the version before and the hours that the update touches, since a late record can still raise
an earlier batch's count. The folder of a version names the update it ends with, so an update
that runs again after a failure adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.batches import interval_micros, stamp_text
from keytally.sinks.folders import finished_attempts, is_written, write_batch

_COLUMNS = ["name", "total", "last", "peak"]


def _totals(spark: SparkSession, root: str) -> tuple[int | None, DataFrame | None]:
    """The last update in the table and the table as stored."""
    finished = finished_attempts(spark, f"{root}/totals")
    if not finished:
        return None, None
    last = max(finished)
    return last, spark.read.parquet(finished[last])


def add_counts(counts: DataFrame, root: str, update: int) -> bool:
    """Add ``counts`` (``name, total, batch_end``) to the totals under ``root`` as one update.

    Updates are numbered upwards, as a stream numbers its micro-batches. One that is in the
    table already is skipped; the result says whether anything was added. The records behind
    the counts may come in any order and split over updates in any way.
    """
    spark = counts.sparkSession
    root = root.rstrip("/")
    if is_written(spark, f"{root}/totals", update):
        return False
    last, totals = _totals(spark, root)
    if last is not None and update < last:
        raise ValueError(f"update {update} comes after update {last}")

    hour = F.floor(F.col("batch_end") / F.lit(interval_micros("1 hour"))).cast("long")
    brought = counts.select(
        F.lit(update).cast("long").alias("update"), "name", "total", "batch_end", hour.alias("hour")
    ).persist()
    try:
        hours = [row.hour for row in brought.select("hour").distinct().collect()]  # a row per hour of the clock
        # An update that failed after this step writes the same rows again; they are folded below.
        brought.hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(f"{root}/counts")
    finally:
        brought.unpersist()

    known = [] if totals is None else [totals.select(*_COLUMNS)]
    if hours:
        paths = [f"{root}/counts/hour={hour}" for hour in hours]
        touched = spark.read.option("basePath", f"{root}/counts").parquet(*paths)
        touched = touched.select("update", "name", "total", "batch_end").distinct()
        added = touched.where(F.col("update") == update).groupBy("name").agg(F.sum("total").alias("total"))
        batches = touched.groupBy("name", "batch_end").agg(F.sum("total").alias("count"))
        # Of equal counts the earliest batch is the peak: the greatest negated time.
        peaks = batches.groupBy("name").agg(
            F.lit(0).cast("long").alias("total"),
            F.max("batch_end").alias("last"),
            F.max(F.struct("count", (-F.col("batch_end")).alias("before"))).alias("peak"),
        )
        known += [peaks.select(*_COLUMNS), added.select("name", "total", F.lit(None).alias("last"), F.lit(None).alias("peak"))]
    if not known:
        known = [_nothing(spark)]
    merged = known[0]
    for part in known[1:]:
        merged = merged.union(part)
    merged = merged.groupBy("name").agg(F.sum("total").alias("total"), F.max("last").alias("last"), F.max("peak").alias("peak"))
    return write_batch(merged, f"{root}/totals", update)


def _nothing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "name string, total long, last long, peak struct<count: long, before: long>")


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """``name, total, last_batch, peak_total, peak_batch`` after the last finished update."""
    _, totals = _totals(spark, root.rstrip("/"))
    return (_nothing(spark) if totals is None else totals).select(
        "name",
        "total",
        stamp_text("last").alias("last_batch"),
        F.col("peak.count").alias("peak_total"),
        stamp_text(-F.col("peak.before")).alias("peak_batch"),
    )
