"""Questions about which offsets a stored log holds: gaps, and how many lie in a range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.operators.adjacent import adjacent_rows
from keytally.operators.backlog import DEFAULT_BUCKET_BITS, PARTITION_KEY

# Offsets per counting bucket, as a power of two: what one end of a range is compared with.
RANGE_BUCKET_BITS = 10


def missing_offsets(records: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """The longest runs of offsets that a partition lacks between its smallest and largest.

    Returns ``topic, partition, first_missing, last_missing, missing``. Copies of a record
    are folded before anything is sorted.
    """
    offsets = records.select(*PARTITION_KEY, "offset").distinct()
    pairs = adjacent_rows(offsets, PARTITION_KEY, ["offset"], F.shiftright("offset", bucket_bits))
    before, after = F.col("previous.offset"), F.col("current.offset")
    return pairs.where(after - before > 1).select(
        *PARTITION_KEY,
        (before + 1).alias("first_missing"),
        (after - 1).alias("last_missing"),
        (after - before - 1).alias("missing"),
    )


def offsets_below(records: DataFrame, bounds: DataFrame, bucket_bits: int = RANGE_BUCKET_BITS) -> DataFrame:
    """``topic, partition, bound, below``: the distinct offsets of a partition below each bound.

    ``bounds`` holds ``topic, partition, bound``. Full buckets below a bound count through a
    running sum over bucket sizes; only the offsets in the bound's own bucket are compared
    with it, so a bound costs the same whatever the length of the log.
    """
    bucket = [*PARTITION_KEY, "_bucket"]
    offsets = records.select(*PARTITION_KEY, F.shiftright("offset", bucket_bits).alias("_bucket"), "offset").distinct()
    wanted = bounds.select(*PARTITION_KEY, F.shiftright("bound", bucket_bits).alias("_bucket"), "bound").distinct()
    # A bound may fall where the log has no offsets; its bucket then has size 0.
    sized = offsets.select(*bucket, F.lit(1).alias("_one")).union(wanted.select(*bucket, F.lit(0)))
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sized.groupBy(*bucket)
        .agg(F.sum("_one").alias("_size"))
        .select(*bucket, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = (
        wanted.join(offsets, bucket)
        .where(F.col("offset") < F.col("bound"))
        .groupBy(*bucket, "bound")
        .agg(F.count(F.lit(1)).alias("_inside"))
    )
    return (
        wanted.join(starts, bucket)
        .join(inside, [*bucket, "bound"], "left")
        .select(*PARTITION_KEY, "bound", (F.col("_start") + F.coalesce("_inside", F.lit(0))).alias("below"))
    )
