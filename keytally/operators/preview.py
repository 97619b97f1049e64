"""Preview steps: the largest counts of each batch and of the whole log.

Order is total descending, then name ascending by code point (Spark compares strings as
UTF-8 bytes, which is the same order), so the kept rows are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.defaults import DEFAULT_PREVIEW_SIZE


def _largest_first():
    return [F.col("total").desc(), F.col("name").asc()]


def top_per_batch(counts: DataFrame, batch_cols: list[str], n: int = DEFAULT_PREVIEW_SIZE) -> DataFrame:
    """Keep the ``n`` largest counts of every batch; a batch with fewer names keeps them all.

    ``row_number() <= n`` over a window per batch is planned as a partial
    ``WindowGroupLimit`` before the shuffle, so each map task sends at most ``n`` rows per
    batch and no batch, however many names it has, lands whole in one task.
    """
    if n < 1:
        raise ValueError("the preview size must be at least 1")
    rank = F.row_number().over(Window.partitionBy(*batch_cols).orderBy(*_largest_first()))
    return counts.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def top_names(counts: DataFrame, n: int = DEFAULT_PREVIEW_SIZE) -> DataFrame:
    """The ``n`` largest counts with their rank from 1.

    The ordered limit runs as a per-partition top-``n`` followed by a merge of those few
    rows; ranks are then numbered on at most ``n`` rows.
    """
    if n < 1:
        raise ValueError("the preview size must be at least 1")
    top = counts.orderBy(*_largest_first()).limit(n)
    rank = F.row_number().over(Window.orderBy(*_largest_first())).cast("int")
    return top.select(rank.alias("rank"), "name", "total")


def preview_text(batch_millis: int, rows: list[tuple[str, int]], more: bool) -> str:
    """Console text of one batch preview, laid out as Spark's DStream ``print()`` does.

    A rule, ``Time: <epoch milliseconds> ms``, a rule, one ``(name,total)`` line per count,
    ``...`` when the batch has more counts than shown, and a blank line.
    """
    rule = "-" * 43
    lines = [rule, f"Time: {batch_millis} ms", rule]
    lines += [f"({name},{total})" for name, total in rows]
    if more:
        lines.append("...")
    return "\n".join(lines) + "\n\n"
