"""Restarting the count job from a consumer group's committed positions.

A restart reads, on every partition where the group has a position, the records from that
offset on; partitions without a position start at their end and read nothing. All records
read form one batch. Where each partition is read to is fixed and stored first, then the
batch's counts are written, and only then are the new positions committed. A run that is
repeated after a crash reads exactly the same records, however far the log has grown.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators import counts, positions, records
from keytally.sinks import positions as position_table
from keytally.sinks.folders import read_batches, write_batch


def run_restart(
    spark: SparkSession,
    all_records: DataFrame,
    positions_root: str,
    group_id: str,
    output_path: str,
    commit_time: _dt.datetime | None = None,
) -> DataFrame:
    """Count what a restart reads, write the counts, then store the new positions.

    ``positions_root`` is a positions table kept by :mod:`keytally.sinks.positions`.
    ``output_path`` holds one restart: its ranges, then its counts. Give a new path for each
    restart, and the same one again after a crash; what it has finished is kept, and storing
    its positions again changes nothing. Returns the written counts.
    """
    stored = position_table.read_positions(spark, positions_root)
    if stored is None:
        start = spark.createDataFrame([], "topic string, partition int, committed_offset long")
    else:
        start = positions.group_positions(stored, group_id)
    stamp = commit_time or _dt.datetime.now(_dt.timezone.utc)
    ends = positions.end_offsets(all_records).join(start, positions.PARTITION_KEY)
    ranges = ends.where("end_offset > committed_offset").withColumn("commit_time", F.lit(stamp).cast("timestamp"))
    write_batch(ranges.coalesce(1), f"{output_path}/ranges", 0)
    ranges = read_batches(spark, f"{output_path}/ranges").drop("batch_id")

    read = positions.records_in_ranges(all_records, ranges)
    write_batch(counts.count_names(records.with_names(read)), f"{output_path}/counts", 0)

    advanced = ranges.select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        F.col("end_offset").alias("committed_offset"),
        "commit_time",
    )
    position_table.store_commits(spark, positions_root, advanced)
    return read_batches(spark, f"{output_path}/counts").drop("batch_id")
