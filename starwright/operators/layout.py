"""Data layout: partition spreading and repeatable previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.model import LOAD_COLUMNS, RECORD_COLUMNS


def rebalance(df: DataFrame, n: int | None = None, by: Sequence[str] | None = None) -> DataFrame:
    """The same rows in exactly ``n`` partitions of near-equal size.

    Rows are dealt in turn, for which Spark first sorts them.  With ``by``,
    columns in which few rows are equal, a hash of these places
    each row instead, and nothing is sorted or spilled.

    Without ``n`` there are as many as the session's shuffle partitions, which
    are set to suit the cluster and the input.
    """
    if n is None:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n < 1:
        raise ValueError("partition count must be positive")
    return df.repartition(n, *by) if by else df.repartition(n)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order: ascending, nulls first, NaN above numbers.

    Sorting with a limit plans as a bounded top-n, so each task keeps n rows.
    The default order is the source file, then the record columns, which
    makes the preview repeatable; the output keeps the table's own columns.
    """
    if order_by is None:
        first = [c for c in LOAD_COLUMNS[:1] if c in df.columns]
        order_by = first + [c for c in RECORD_COLUMNS if c in df.columns]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
