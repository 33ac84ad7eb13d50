"""Distinct and repeated rows of wide tables in which most rows occur once.

A plain ``distinct`` or ``groupBy`` over all columns sends every whole row through the shuffle to find the few
that repeat.  Here only a 64-bit hash of each row travels at first.  Hashes that
occur more than once set one bit each in a filter of fixed size; rows whose bit
is not set occur once and stay where they are, and only the others are compared
as a whole.  Different rows may share a bit, which costs their shuffle
and nothing else, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.keys import normalized_floats

#: The filter has up to FILTER_ROWS rows of WORDS 64-bit words (32 MB of bits), whatever the input's size.
FILTER_ROWS, WORDS = 1 << 17, 32


def split_by_repetition(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that surely occur once over ``columns``, and all that may occur more often.

    Every row is in one of the two, and equal rows are in the second together.
    ``df`` is read once for the hashes and once for each part, so a costly one should
    be stored first.
    """
    row_hash = f"xxhash64({', '.join(f'`{c}`' for c in columns)})"
    repeated = df.selectExpr(f"{row_hash} AS _hash").groupBy("_hash").count().where("count > 1")
    # Gathered by filter row before the bits are joined, so that each filter row is built once.
    slots = repeated.selectExpr(f"_hash & {FILTER_ROWS - 1} AS _at", f"shiftrightunsigned(_hash, 17) & {WORDS - 1} AS _word", "shiftleft(1L, CAST(shiftrightunsigned(_hash, 22) & 63 AS INT)) AS _bit")
    words = ", ".join(f"coalesce(bit_or(CASE WHEN _word = {n} THEN _bit END), 0L)" for n in range(WORDS))
    bits = slots.repartition("_at").groupBy("_at").agg(F.expr(f"array({words})").alias("_words"))

    marked = df.withColumn("_hash", F.expr(row_hash)).join(F.broadcast(bits), F.expr(f"_hash & {FILTER_ROWS - 1} = _at"), "left")
    word = f"get(_words, CAST(shiftrightunsigned(_hash, 17) & {WORDS - 1} AS INT))"
    may_repeat = F.expr(f"coalesce(getbit({word}, CAST(shiftrightunsigned(_hash, 22) & 63 AS INT)), 0) = 1")
    return marked.where(~may_repeat).select(*df.columns), marked.where(may_repeat).select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df`` without repetitions (nulls equal, NaN equal to NaN), as ``distinct`` gives them."""
    # Rows that no aggregate sees need the same NaN and zero as the others.
    once, others = split_by_repetition(normalized_floats(df, df.columns), df.columns)
    return once.unionAll(others.distinct())


def new_rows(df: DataFrame, earlier: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` that are not among those of ``earlier``, which has the same columns."""
    columns = df.columns
    both = normalized_floats(earlier.withColumn("_new", F.lit(0)).unionByName(df.withColumn("_new", F.lit(1))), columns)
    once, others = split_by_repetition(both, columns)
    first = others.groupBy(*columns).agg(F.min("_new").alias("_new"))
    return once.unionByName(first).where("_new = 1").select(*columns)
