"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def join_checked_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it has at most ``max_rows``.

    The count runs one job on the small side, which the join then computes again; every use
    here passes an aggregate over a table of commits, so both passes are cheap. Above the
    bound the join is left to the planner: a shuffle join, which adaptive execution splits
    when a join key is skewed.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)
