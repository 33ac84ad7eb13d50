"""Profiles and quality reports over raw records.

Column profiles are a single aggregate pass over the table (no shuffle
beyond the final one-row merge) followed by an unpivot of the one result row.
Reports that group by an id reduce each group inside every task first, so a
placeholder id holding a large share of rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.functions.text import canonical
from starwright.model import CATEGORY_COLUMNS, NUMERIC_COLUMNS, RECORD_COLUMNS
from starwright.operators.distinct import split_by_repetition


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def _unpivot_struct_row(row_df: DataFrame, structs: list) -> DataFrame:
    return row_df.select(F.inline(F.array(*structs)))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: null rows, NaN rows (0 for non-floating columns) and all rows."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"x_{c}") if _is_float(df, c) else F.lit(0).cast("bigint").alias(f"x_{c}"))
    one = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_rows"), F.col(f"x_{c}").alias("nan_rows"), F.col("_total").alias("total_rows"))
        for c in df.columns
    ]
    return _unpivot_struct_row(one, structs)


def numeric_profile(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: present values, min, max, mean, zeros and negatives.

    A value is present when it is neither null nor NaN.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        present = F.when(~F.isnan(v), v) if _is_float(df, c) else v
        aggs += [
            F.count(present).alias(f"p_{c}"),
            F.min(present).alias(f"lo_{c}"),
            F.max(present).alias(f"hi_{c}"),
            F.avg(present).alias(f"m_{c}"),
            F.count_if(present == F.lit(0.0)).alias(f"z_{c}"),
            F.count_if(present < F.lit(0.0)).alias(f"neg_{c}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"p_{c}").alias("present"),
            F.col(f"lo_{c}").alias("min_value"),
            F.col(f"hi_{c}").alias("max_value"),
            F.col(f"m_{c}").alias("mean_value"),
            F.col(f"z_{c}").alias("zeros"),
            F.col(f"neg_{c}").alias("negatives"),
        )
        for c in columns
    ]
    return _unpivot_struct_row(one, structs)


def category_values(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, rows) for every non-null value of the category columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    long = df.select(pairs.alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def category_variants(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Canonical forms (NFC, trimmed, case-folded) that more than one raw value maps to.

    The canonical form is computed once per distinct raw value, after the
    values have been counted, so the Python step sees only the small set of
    distinct spellings.
    """
    values = category_values(df, columns).withColumn("canonical", canonical("value"))
    return (
        values.groupBy("column_name", "canonical")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))
        .where(F.col("variants") > 1)
    )


def duplicate_rows(df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, file_column: str = "source_file") -> DataFrame:
    """Record groups that occur more than once, with copies and distinct files."""
    _, candidates = split_by_repetition(df.select(*columns, file_column), columns)
    return (
        candidates.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(file_column).alias("files"))
        .where(F.col("copies") > 1)
    )


def employee_repeats(cleaned: DataFrame, attributes: Sequence[str] = ("age", "gender", "education_level")) -> DataFrame:
    """Ids with two or more cleaned rows and the distinct attribute sets among them.

    The attribute set is counted as one struct, so a set holding nulls is
    still a set.
    """
    return (
        cleaned.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("cleaned_rows"), F.countDistinct(F.struct(*attributes)).alias("attribute_sets"))
        .where(F.col("cleaned_rows") > 1)
    )


def id_skew(
    df: DataFrame,
    share: float = 0.01,
    key: str = "employee_id",
    attributes: Sequence[str] = ("age", "gender", "education_level", "job_role", "industry"),
) -> DataFrame:
    """Key values (null included) holding more than ``share`` of all rows.

    The total row count is one scalar; the threshold is then a literal in
    the filter over the per-key aggregate.
    """
    total = df.count()
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*attributes)).alias("attribute_sets"))
    out = per_key.where(F.col("rows") > F.lit(share * total)).withColumn("share", F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double"))
    return out.select(key, "rows", "share", "attribute_sets")
