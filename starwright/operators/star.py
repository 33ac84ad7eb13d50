"""Star-schema construction: three dimensions and a fact.

A dimension is the distinct projection of its columns.  Because the fill
never touches dimension columns, the distinct combinations over the cleaned
rows equal those over the raw rows, so each dimension is built straight from
the raw scan: Parquet reads only its three or four columns, and the partial
aggregate shrinks every task's output to the few distinct combinations it saw
before the single shuffle.  The fact needs the full sixteen-column
deduplication and is one projection of the enriched rows, never deduplicated
again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.model import WORKFORCE, Dimension, StarModel
from starwright.operators import clean
from starwright.operators.joins import join_small
from starwright.operators.ordered import running_sum_within_groups
from starwright.sources.workspace import materialize


def dimension(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``; null is an ordinary value."""
    return df.select(*columns).distinct()


def fact(enriched: DataFrame, columns: Sequence[str] = WORKFORCE.fact_columns) -> DataFrame:
    """One row per enriched row, projected to the fact columns."""
    return enriched.select(*columns)


def fact_from_raw(raw: DataFrame, model: StarModel = WORKFORCE) -> DataFrame:
    """Fact rows from raw records: clean, add salary change columns, project."""
    return fact(clean.with_salary_change(clean.clean(raw, model.record_columns, model.fill_defaults)), model.fact_columns)


def dimension_from_raw(raw: DataFrame, dim: Dimension) -> DataFrame:
    return dimension(raw, dim.columns)


def build_star(raw: DataFrame, model: StarModel = WORKFORCE) -> dict[str, DataFrame]:
    """All star tables by name, as lazy DataFrames."""
    tables = {d.name: dimension_from_raw(raw, d) for d in model.dimensions}
    tables[model.fact_name] = fact_from_raw(raw, model)
    return tables


def with_surrogate_key(dim: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Number a dimension's distinct rows 1..n in ascending column order (nulls first).

    The numbering is a running count over range-partitioned slices of the
    whole dimension, so no single task ever holds the full dimension.
    """
    return running_sum_within_groups(dim.select(*columns).distinct(), [], list(columns), out=key).withColumn(key, F.col(key).cast("bigint"))


def keyed_star(raw: DataFrame, model: StarModel = WORKFORCE) -> dict[str, DataFrame]:
    """The star with surrogate keys: each dimension gains ``<name>_key`` and the
    fact carries the three keys instead of the declared (repeating) key columns.

    The fact finds its keys by null-safe equi-joins on all of a dimension's
    columns, which is the dimension's true grain, so every fact row matches
    exactly one dimension row.  A dimension proven small is broadcast;
    otherwise the join shuffles, with adaptive execution splitting skew.
    Small dimensions are joined first and the salary changes derived last,
    so that rows are narrow when they are shuffled.
    """
    fact = clean.clean(raw, model.record_columns, model.fill_defaults)
    tables: dict[str, DataFrame] = {}
    key_cols = []
    for d in model.dimensions:
        key = d.name.replace("dim_", "") + "_key"
        keyed = materialize(with_surrogate_key(raw, d.columns, key), f"{d.name}-keys")
        tables[d.name] = keyed.select(key, *d.columns)
        key_cols.append(key)
    for key, d in sorted(zip(key_cols, model.dimensions), key=lambda x: tables[x[1].name].count()):
        renamed = tables[d.name].select(key, *[F.col(c).alias(f"_k_{c}") for c in d.columns])
        cond = reduce(lambda a, b: a & b, [fact[c].eqNullSafe(renamed[f"_k_{c}"]) for c in d.columns])
        fact = join_small(fact, renamed, cond).drop(*[f"_k_{c}" for c in d.columns])
    measures = [c for c in model.fact_columns if c not in {d.declared_key for d in model.dimensions}]
    tables[model.fact_name] = clean.with_salary_change(fact).select(*key_cols, *measures)
    return tables
