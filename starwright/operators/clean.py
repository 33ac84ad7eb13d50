"""Cleaning and enrichment of raw record tables.

Order matters: rows are deduplicated over every record column first and only
then filled, so two rows that differ only by null versus 0 both survive.

Deduplication shuffles whole only the rows that may repeat (see
:mod:`starwright.operators.distinct`).  A map-side step collapses repeated
copies before they travel, so a single row repeated for a third of the input
costs one shuffled row per task, and hashing on all sixteen columns spreads a
hot employee id (such as a placeholder id) over every partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starwright.functions import derive
from starwright.model import FILL_DEFAULTS, RECORD_COLUMNS
from starwright.operators.distinct import distinct_rows


def dedup(df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Rows distinct over ``columns`` (nulls equal, NaN equal to NaN), with those columns only."""
    return distinct_rows(df.select(*columns))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = FILL_DEFAULTS) -> DataFrame:
    """Replace null (and, for floating columns, NaN) cells of the named columns.

    Other columns, and other nulls, are left alone.  An unknown column name is
    an error, so a typo in a model cannot silently skip the fill.
    """
    missing = [c for c in defaults if c not in df.columns]
    if missing:
        raise ValueError(f"fill_defaults: unknown columns {missing}")
    return df.fillna(dict(defaults))


def clean(df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, defaults: Mapping[str, object] = FILL_DEFAULTS) -> DataFrame:
    """Deduplicate over the record columns, then fill defaults."""
    return fill_defaults(dedup(df, columns), defaults)


def with_salary_change(df: DataFrame) -> DataFrame:
    """Add Salary_Change (64-bit) and Salary_Change_Percent (null on a zero or null base)."""
    return df.withColumns(
        {
            "Salary_Change": derive.change("salary_before_ai", "salary_after_ai"),
            "Salary_Change_Percent": derive.percent_change("salary_before_ai", "salary_after_ai"),
        }
    )


def with_buckets(df: DataFrame) -> DataFrame:
    """Add Age_Group and Experience_Level."""
    return df.withColumns({"Age_Group": derive.age_group("age"), "Experience_Level": derive.experience_level("years_experience")})


def enrich(df: DataFrame) -> DataFrame:
    """Cleaned records plus the four derived columns, in one projection."""
    return df.withColumns(
        {
            "Salary_Change": derive.change("salary_before_ai", "salary_after_ai"),
            "Salary_Change_Percent": derive.percent_change("salary_before_ai", "salary_after_ai"),
            "Age_Group": derive.age_group("age"),
            "Experience_Level": derive.experience_level("years_experience"),
        }
    )


def cleaned_records(raw: DataFrame) -> DataFrame:
    """The cleaned record table used by every report: dedup, then fill."""
    return clean(raw)


def enriched_records(raw: DataFrame) -> DataFrame:
    """Cleaned records with salary change, change percent, age group and experience level."""
    return enrich(clean(raw))

