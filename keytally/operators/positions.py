"""Consumer-group positions: where each group stands on each partition, and how far behind.

A group's position on a partition is the offset of its latest valid commit there: greatest
commit time, ties broken by the larger offset, commits with a negative offset ignored. That
is a maximum over ``(commit_time, committed_offset)``, an associative and idempotent merge,
so positions can be folded from the history in one pass or in increments in any order, and
repeated commit rows change nothing. Spark computes it as a partial aggregate, so a group
that commits very often on one partition still costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.batches import interval_micros
from keytally.operators.adjacent import adjacent_rows
from keytally.operators.joins import join_checked_small
from keytally.operators.offsets import offsets_below

GROUP_PARTITION = ["group_id", "topic", "partition"]
PARTITION_KEY = ["topic", "partition"]


def latest_positions(commits: DataFrame) -> DataFrame:
    """``group_id, topic, partition, committed_offset, commit_time`` of each latest valid commit."""
    valid = commits.where(F.col("committed_offset") >= 0)
    latest = valid.groupBy(*GROUP_PARTITION).agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("_latest")
    )
    return latest.select(
        *GROUP_PARTITION,
        F.col("_latest.committed_offset").alias("committed_offset"),
        F.col("_latest.commit_time").alias("commit_time"),
    )


def merge_positions(positions: DataFrame, new_commits: DataFrame) -> DataFrame:
    """Fold newly arrived commits into a positions table, replacing only older positions."""
    cols = [*GROUP_PARTITION, "committed_offset", "commit_time"]
    return latest_positions(positions.select(*cols).unionByName(new_commits.select(*cols)))


def end_offsets(records: DataFrame) -> DataFrame:
    """``topic, partition, end_offset``: one past the largest stored offset of each partition."""
    return records.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(positions: DataFrame, ends: DataFrame) -> DataFrame:
    """How far each group's position trails the end of its partition.

    ``lag`` is ``end_offset - committed_offset``: 0 at the end, negative beyond it, null
    when the partition has no stored records.
    """
    joined = positions.join(ends, on=PARTITION_KEY, how="left")
    return joined.select(
        *GROUP_PARTITION,
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def group_positions(positions: DataFrame, group_id: str) -> DataFrame:
    """``topic, partition, committed_offset`` of one group."""
    return positions.where(F.col("group_id") == F.lit(group_id)).select(*PARTITION_KEY, "committed_offset")


def records_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """The records a restart reads: those at or after the stored position of their partition.

    Partitions without a position start at their end and yield nothing. ``positions`` has
    one row per partition, so it is broadcast once its size is checked, and a partition
    holding a large share of the log is never gathered into one task.
    """
    # The smallest position alone lets the scan skip what no partition reads.
    least = positions.agg(F.min("committed_offset")).first()[0] or 0
    joined = join_checked_small(records.where(F.col("offset") >= least), positions, on=PARTITION_KEY, how="inner")
    return joined.where(F.col("offset") >= F.col("committed_offset")).drop("committed_offset")


def records_in_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records from ``committed_offset`` up to, not including, ``end_offset`` of their partition."""
    read = records_from_positions(records, ranges.select(*PARTITION_KEY, "committed_offset", "end_offset"))
    return read.where(F.col("offset") < F.col("end_offset")).drop("end_offset")


def rewinds(commits: DataFrame) -> DataFrame:
    """Every time a group's position on a partition moved back.

    Returns ``group_id, topic, partition, commit_time, from_offset, to_offset``: the new
    position and the one at the group's previous commit time there. Of several commits at
    one time the largest offset counts; negative offsets are ignored. Commits are compared
    within days, then across them, so a long history is never sorted in one task.
    """
    held = (
        commits.where(F.col("committed_offset") >= 0)
        .groupBy(*GROUP_PARTITION, "commit_time")
        .agg(F.max("committed_offset").alias("position"))
    )
    day = F.floor(F.unix_micros("commit_time") / F.lit(interval_micros("1 day")))
    moves = adjacent_rows(held, GROUP_PARTITION, ["commit_time", "position"], day)
    return moves.where(F.col("current.position") < F.col("previous.position")).select(
        *GROUP_PARTITION,
        F.col("current.commit_time").alias("commit_time"),
        F.col("current.position").alias("from_offset"),
        F.col("previous.position").alias("to_offset"),
    )


def rewound_reads(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Each rewind with ``records``: how many distinct offsets of the log it makes a group read again."""
    moved = rewinds(commits)
    bounds = moved.select(*PARTITION_KEY, F.explode(F.array("from_offset", "to_offset")).alias("bound"))
    below = offsets_below(records, bounds)

    def up_to(column: str) -> DataFrame:
        return below.select(*PARTITION_KEY, F.col("bound").alias(column), F.col("below").alias(f"_{column}"))

    counted = moved.join(up_to("from_offset"), [*PARTITION_KEY, "from_offset"]).join(
        up_to("to_offset"), [*PARTITION_KEY, "to_offset"]
    )
    return counted.select(
        *GROUP_PARTITION, "commit_time", "from_offset", "to_offset", (F.col("_to_offset") - F.col("_from_offset")).alias("records")
    )
