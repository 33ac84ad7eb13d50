"""Repeatable stratified sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.keys import uniform_hash
from starwright.model import FILL_DEFAULTS, RECORD_COLUMNS
from starwright.operators import clean

DEFAULT_STATUS_FRACTIONS: dict[str, float] = {"Unchanged": 0.01, "Modified": 0.02, "Replaced": 0.2}


def fraction_for(column: str, fractions: Mapping[str, float]) -> F.Column:
    """The sampling fraction of each row's exact stratum value; 0 for any other value."""
    expr = None
    for value, f in fractions.items():
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(float(f))) if expr is None else expr.when(cond, F.lit(float(f)))
    return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(0.0)


def stratified_sample(
    deduped: DataFrame,
    stratum: str,
    fractions: Mapping[str, float],
    seed: int,
    key_columns: Sequence[str] = RECORD_COLUMNS,
    weight: str = "sample_weight",
) -> DataFrame:
    """Keep each row independently with its stratum's fraction; add weight 1/f.

    The keep decision is a hash of the row's values and the seed, so the
    sample depends only on the data and the seed: the same on every run,
    after any task retry and for any partitioning.  Rows are distinct over
    ``key_columns``, so no two rows share a decision.
    """
    f = fraction_for(stratum, fractions)
    kept = deduped.withColumn("_f", f).where(uniform_hash(list(key_columns), seed) < F.col("_f"))
    return kept.withColumn(weight, F.lit(1.0) / F.col("_f")).drop("_f")


def stratified_status_sample(raw: DataFrame, seed: int = 42, fractions: Mapping[str, float] = DEFAULT_STATUS_FRACTIONS) -> DataFrame:
    """Cleaned records sampled per exact job status, replaced rows oversampled.

    The decision is drawn on the deduplicated rows before the fill, where
    every row is distinct; the fill is applied to the kept rows.
    """
    sampled = stratified_sample(clean.dedup(raw), "job_status", fractions, seed)
    return clean.fill_defaults(sampled, FILL_DEFAULTS).select(*RECORD_COLUMNS, "sample_weight")
