"""Helpers for comparing and hashing rows the way the star schema needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalized_floats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rewrite floating columns so equal values have one bit pattern.

    Every NaN becomes the canonical NaN and -0.0 becomes 0.0.  Batch grouping
    does this implicitly; streaming deduplication compares raw bytes, so the
    streaming jobs normalize their keys with this first.
    """
    out = df
    for f in df.schema.fields:
        if f.name in columns and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(f.name)
            out = out.withColumn(f.name, F.when(F.isnan(c), F.lit(float("nan")).cast(f.dataType)).otherwise(c + F.lit(0.0).cast(f.dataType)))
    return out


def uniform_hash(columns: Sequence[str | Column], seed: int) -> Column:
    """A repeatable pseudo-random number in [0, 1) derived from column values.

    Unlike ``rand``, the value depends only on the row, never on partition
    layout or task retry, so a sample drawn with it is the same on every run.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
