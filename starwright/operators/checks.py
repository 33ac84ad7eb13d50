"""Data checks on raw and stored tables.

Checks that read data run as ordinary distributed aggregates; only their
few result numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.model import WORKFORCE, StarModel


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark SQL type name and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def link_integrity(fact: DataFrame, dim: DataFrame, key: str, link: str) -> DataFrame:
    """Orphans and key grain for one fact-to-dimension link, in one aggregate.

    Both sides are first reduced to one row per key value (the fact side by a
    partial aggregate, so a hot key such as a placeholder id collapses inside
    each task), then full-outer joined with null-safe equality: a null key is
    a value like any other.
    """
    fact_keys = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_fact_rows"))
    dim_keys = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_dim_rows"))
    joined = fact_keys.alias("f").join(dim_keys.alias("d"), F.col(f"f.{key}").eqNullSafe(F.col(f"d.{key}")), "full_outer")
    return joined.agg(
        F.lit(link).alias("link"),
        F.coalesce(F.sum("_fact_rows"), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("_dim_rows").isNull(), F.col("_fact_rows"))), F.lit(0)).alias("orphan_rows"),
        F.count("_dim_rows").alias("key_values"),
        F.coalesce(F.max("_dim_rows"), F.lit(0)).alias("max_rows_per_key"),
    )


def star_integrity(tables: Mapping[str, DataFrame], model: StarModel = WORKFORCE) -> DataFrame:
    """Per link: fact rows, orphan fact rows, dimension key values and rows per key,
    and the sum of the fact's status counts (which must equal its rows)."""
    fact = tables[model.fact_name]
    status_total = fact.groupBy(model.status_column).agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n")).first()[0] or 0
    parts = [link_integrity(fact, tables[dim_name], key, link) for link, (key, dim_name) in model.fact_links.items()]
    return reduce(DataFrame.unionByName, parts).withColumn("status_total", F.lit(int(status_total)).cast("bigint"))


def key_conflicts(dims: Mapping[str, DataFrame], model: StarModel = WORKFORCE) -> DataFrame:
    """Declared dimension keys that map to more than one dimension row."""
    parts = []
    for d in model.dimensions:
        per_key = dims[d.name].groupBy(d.declared_key).agg(F.count(F.lit(1)).alias("dim_rows")).where(F.col("dim_rows") > 1)
        parts.append(per_key.select(F.lit(d.name).alias("dimension"), F.col(d.declared_key).cast("string").alias("key_value"), "dim_rows"))
    return reduce(DataFrame.unionByName, parts)
