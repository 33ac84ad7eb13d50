"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a small side that may be copied to every task.  The small sides
# here are one row per file or per group (a few hundred bytes each), so the
# copy stays within tens of megabytes.
BROADCAST_ROW_LIMIT = 200_000


def join_small(big: DataFrame, small: DataFrame, on: Column | list[str], how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is proven small.

    The small side is counted first.  Within ``max_rows`` it is broadcast, so
    the big side is never shuffled and a hot key on the big side cannot pile
    up in one task.  Beyond that the join is left to the planner: a shuffle
    join, with adaptive execution splitting skewed partitions.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
