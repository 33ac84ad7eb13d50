"""Column expressions for the derived record columns.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def change(before: str | Column, after: str | Column) -> Column:
    """``after - before`` widened to 64 bits, so integer inputs never overflow.

    A null operand gives null.
    """
    return _col(after).cast("bigint") - _col(before).cast("bigint")


def percent_change(before: str | Column, after: str | Column) -> Column:
    """Change as a percentage of ``before``, unrounded.

    Divides first and multiplies by 100 afterwards.  ``try_divide`` gives null
    for a zero base instead of failing the job under ANSI mode, and a null
    operand gives null.
    """
    return F.try_divide(change(before, after), _col(before).cast("bigint")) * F.lit(100.0)


def bucket(value: str | Column, bounds: Sequence[float], labels: Sequence[str], default: str) -> Column:
    """Label ``value`` by the first exclusive upper bound it falls under.

    ``labels[i]`` applies when ``value < bounds[i]`` (and not an earlier
    bound).  Anything else, null included, gets ``default``.
    """
    if len(bounds) != len(labels):
        raise ValueError("bounds and labels must have the same length")
    v = _col(value)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(v < F.lit(bound), F.lit(label)) if expr is None else expr.when(v < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def age_group(age: str | Column = "age") -> Column:
    """Young below 30, Mid from 30 to below 50, Senior otherwise (null included)."""
    return bucket(age, [30, 50], ["Young", "Mid"], "Senior")


def experience_level(years: str | Column = "years_experience") -> Column:
    """Junior below 3 years, Mid from 3 to below 10, Senior otherwise (null included)."""
    return bucket(years, [3, 10], ["Junior", "Mid"], "Senior")

