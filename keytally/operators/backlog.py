"""Cutting a backlog into batches under a per-partition intake cap.

A job that starts from the earliest offsets with an intake cap of ``rate`` records per
second per partition and a batch interval of ``interval`` seconds reads, from every
partition, the next ``rate * interval`` records in each batch. Batch ``i`` of a partition
therefore holds the records whose rank among the partition's distinct offsets lies in
``[i * cap, (i + 1) * cap)``; redelivered copies share their original's offset and rank.

Ranking a partition with one window over the whole partition would put a hot partition in a
single task. Instead offsets are grouped into fixed-width buckets (at most
``2**bucket_bits`` distinct offsets each, so every window is bounded), ranks are taken within
a bucket, and each bucket's starting rank is a prefix sum over the per-bucket sizes, a table
with one row per non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.defaults import DEFAULT_INTERVAL, DEFAULT_RATE_PER_PARTITION
from keytally.functions.batches import interval_micros

# Records one batch reads from a partition: the rate times the interval in seconds.
DEFAULT_BATCH_CAP = DEFAULT_RATE_PER_PARTITION * interval_micros(DEFAULT_INTERVAL) // 1_000_000

# Offsets per rank bucket, as a power of two: 2**20 offsets bound each ranking window.
DEFAULT_BUCKET_BITS = 20

PARTITION_KEY = ["topic", "partition"]


def offset_ranks(
    positions: DataFrame,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add ``rank``: the number of distinct smaller offsets in the row's topic partition.

    ``positions`` must hold ``topic``, ``partition`` and ``offset``; rows that share all
    three share a rank. Other columns are kept. Bucket sizes are counted from ``offsets``
    (``topic, partition, offset`` of the same records; ``positions`` itself when not given),
    so a caller can size buckets from a narrow scan of three columns instead of computing
    the wide input twice.
    """
    source = positions if offsets is None else offsets
    sizes = (
        source.select(*PARTITION_KEY, F.shiftright(F.col("offset"), bucket_bits).alias("_bucket"), "offset")
        .groupBy(*PARTITION_KEY, "_bucket")
        .agg(F.count_distinct("offset").alias("_size"))
    )
    earlier = (
        Window.partitionBy(*PARTITION_KEY)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = sizes.select(
        *PARTITION_KEY, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")
    )

    bucketed = positions.withColumn("_bucket", F.shiftright(F.col("offset"), bucket_bits))
    in_bucket = Window.partitionBy(*PARTITION_KEY, "_bucket").orderBy("offset")
    ranked = bucketed.withColumn("_local", F.dense_rank().over(in_bucket) - 1)
    joined = ranked.join(starts, on=[*PARTITION_KEY, "_bucket"], how="inner")
    return joined.withColumn("rank", F.col("_start") + F.col("_local")).drop("_bucket", "_local", "_start")


def capped_batch_counts(
    named: DataFrame,
    batch_cap: int = DEFAULT_BATCH_CAP,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Counts per ``batch_index`` and name when the backlog is read under the intake cap.

    ``batch_index`` is the rank of the record's offset in its partition divided by
    ``batch_cap``; totals sum over all topics and partitions, copies counting each time.
    Malformed records take their place in a batch and are dropped afterwards.

    Copies are first folded into one row per record with a ``copies`` weight (a partial
    aggregate, so even a record delivered very many times costs one row per map task), and
    only the folded rows are ranked.
    """
    if batch_cap < 1:
        raise ValueError("the batch cap must be at least 1")
    folded = named.groupBy(*PARTITION_KEY, "offset", "name").agg(F.count(F.lit(1)).alias("copies"))
    ranked = offset_ranks(folded, bucket_bits, offsets=named.select(*PARTITION_KEY, "offset"))
    batched = ranked.where(F.col("name").isNotNull()).select(
        F.floor(F.col("rank") / F.lit(batch_cap)).cast("long").alias("batch_index"), "name", "copies"
    )
    return batched.groupBy("batch_index", "name").agg(F.sum("copies").alias("total"))


def capped_partition_sizes(
    records: DataFrame,
    batch_cap: int = DEFAULT_BATCH_CAP,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Per ``batch_index``, topic and partition: distinct offsets and rows the backlog reads.

    ``offsets`` is at most ``batch_cap`` for every partition and batch; ``records`` counts
    redelivered copies too, so it may be larger.
    """
    if batch_cap < 1:
        raise ValueError("the batch cap must be at least 1")
    folded = records.groupBy(*PARTITION_KEY, "offset").agg(F.count(F.lit(1)).alias("copies"))
    ranked = offset_ranks(folded, bucket_bits, offsets=records.select(*PARTITION_KEY, "offset"))
    batched = ranked.withColumn("batch_index", F.floor(F.col("rank") / F.lit(batch_cap)).cast("long"))
    return batched.groupBy("batch_index", *PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("offsets"), F.sum("copies").alias("records")
    )


def with_batch_index(records: DataFrame, batch_cap: int | None = DEFAULT_BATCH_CAP) -> DataFrame:
    """Add ``batch_index``, the batch in which a backlog read under the intake cap takes each record.

    Copies of a record come in the same batch. Without a cap everything is one batch.
    """
    if batch_cap is None:
        return records.withColumn("batch_index", F.lit(0).cast("long"))
    if batch_cap < 1:
        raise ValueError("the batch cap must be at least 1")
    ranked = offset_ranks(records, offsets=records.select(*PARTITION_KEY, "offset"))
    return ranked.withColumn("batch_index", F.floor(F.col("rank") / F.lit(batch_cap)).cast("long")).drop("rank")
