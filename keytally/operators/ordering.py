"""A global position for every row of a table, computed without a single-task sort.

``row_number()`` over a window with no partition moves the whole table into one task.
Here the table is range-partitioned on the ordering columns instead (Spark samples the keys,
so partitions stay balanced even when many rows share a leading key), sorted within each
partition, and tagged with ``monotonically_increasing_id``, whose upper bits are the
partition number and lower bits the row's place in its partition. The tagged table is
checkpointed so both uses below see the same rows, then each partition's first position is
a prefix sum over the partition sizes: one row per partition, a table whose size is bounded
by the partition count and is therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.session import checkpoint_dir

# monotonically_increasing_id keeps the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_global_index(
    df: DataFrame,
    order_cols: list[str],
    index_col: str = "index",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ascending ``order_cols`` order.

    The ordering columns must identify a row; ties would be numbered in no set order.
    Strings order by code point. The table is cut into as many ranges as its input has
    partitions, a measure of its size that needs no job when ``df`` is a scan, unless
    ``num_partitions`` says otherwise.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or max(1, df.rdd.getNumPartitions())
    ordered = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)

    tagged = tagged.withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))

    local = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    indexed = tagged.join(F.broadcast(starts), on="_part", how="inner")
    return indexed.select(*df.columns, (F.col("_start") + local).cast("long").alias(index_col))
