"""Iterative outlier trimming: drop values beyond k standard deviations until stable."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import BROADCAST_ROW_LIMIT
from starwright.sources.workspace import ensure_checkpoint_dir, materialize


def _join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_s_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_s_{c}"]) for c in cols])
    return left.join(r, cond, how).drop(*[f"_s_{c}" for c in cols])


def trimmed_means(df: DataFrame, group_cols: Sequence[str], value: str, k: float = 3.0) -> DataFrame:
    """Per group: kept and removed counts, trimming rounds and the mean of kept values.

    Each round computes the mean and population standard deviation of a
    group's kept values and removes every value farther than ``k`` deviations
    from the mean; a group stops when a round removes nothing (and then never
    changes again, so rounds run until no group changes).

    Values are counted per (group, value) once and stored.  A value is kept
    after round r exactly when it passed the test of every earlier round, so
    each group's (mean, deviation) pairs so far form a small per-group table,
    and a round is one aggregate over the stored counts, filtered by all of
    its group's pairs.  The aggregate gives one row per group (count, sum,
    and sums of deviations from the group's smallest value, for a stable
    variance), stored with the pairs for the next round; only whether any
    group changed reaches the driver.
    """
    ensure_checkpoint_dir(df.sparkSession)
    v = F.col(value)
    all_counts = materialize(df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c")), "trim-values")
    groups = all_counts.select(*group_cols).distinct()
    counted = all_counts.where(v.isNotNull())
    shift = counted.groupBy(*group_cols).agg(F.min(value).alias("_shift"))
    values = materialize(_join(counted, shift, group_cols), "trim")

    d = v - F.col("_shift")
    mean_d = F.col("s1") / F.col("_n")
    bound = F.struct((F.col("shift") + mean_d).alias("m"), F.sqrt(F.greatest(F.col("s2") / F.col("_n") - mean_d * mean_d, F.lit(0.0))).alias("s"))

    def figures(kept: DataFrame) -> DataFrame:
        """Count, sum and bound of each group's kept values."""
        sums = kept.groupBy(*group_cols).agg(
            F.sum("_c").alias("_n"),
            F.sum(v * F.col("_c")).cast("double").alias("_total"),
            F.sum(F.col("_c") * d).alias("s1"),
            F.sum(F.col("_c") * d * d).alias("s2"),
            F.first("_shift").alias("shift"),
        )
        return sums.select(*group_cols, "_n", "_total", bound.alias("_bound"))

    start = figures(values).select(*group_cols, F.col("_n").alias("first_n"), F.col("_n").alias("n"), F.col("_total").alias("total"), F.lit(0).alias("rounds"), F.array("_bound").alias("bounds"), F.lit(True).alias("changed"))
    state = materialize(start, "trim-bounds")
    # One row per group in every round: broadcast only within the limit.
    sized = F.broadcast if state.count() <= BROADCAST_ROW_LIMIT else lambda table: table
    passes = F.forall("bounds", lambda b: F.abs(v - b["m"]) <= F.lit(float(k)) * b["s"])
    while not state.where("changed").isEmpty():
        kept = _join(values, sized(state.select(*group_cols, "bounds")), group_cols).where(passes)
        changed = F.coalesce(F.col("_n") < F.col("n"), F.lit(False))
        after = _join(state, figures(kept), group_cols, "left").select(
            *group_cols,
            "first_n",
            F.coalesce("_n", "n").alias("n"),
            F.coalesce("_total", "total").alias("total"),
            (F.col("rounds") + changed.cast("int")).alias("rounds"),
            F.when(F.col("_bound").isNull(), F.col("bounds")).otherwise(F.array_append("bounds", F.col("_bound"))).alias("bounds"),
            changed.alias("changed"),
        )
        state = materialize(after, "trim-bounds")
    return _join(groups, state, group_cols, "left").select(
        *group_cols,
        F.coalesce("n", F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce(F.col("first_n") - F.col("n"), F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce("rounds", F.lit(0)).cast("int").alias("rounds"),
        (F.col("total") / F.col("n")).alias("mean"),
    )
