"""One common spelling for category values that differ by case, outer white space or accent form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import canonical, tidy
from starwright.model import CATEGORY_COLUMNS
from starwright.operators.joins import join_small
from starwright.operators.profiles import category_values
from starwright.sources.workspace import materialize


def spelling_dictionary(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, standard) for the values to be replaced.

    The standard is the most frequent spelling of those that mean the same, the
    least of them on a tie.  One pass counts the values of all columns; the rest works
    on distinct values.
    """
    values = materialize(category_values(df, columns).withColumns({"spelling": tidy("value"), "meaning": canonical("value")}), "category-values")
    spellings = values.groupBy("column_name", "meaning", "spelling").agg(F.sum("rows").alias("rows"))
    chosen = spellings.groupBy("column_name", "meaning").agg(F.min(F.struct((-F.col("rows")).alias("rank"), "spelling")).alias("best"))
    standard = values.join(chosen, ["column_name", "meaning"]).select("column_name", "value", F.col("best.spelling").alias("standard"))
    return standard.where("value != standard")


def standardize(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """The same rows with each category value in its common spelling.  A second run changes nothing."""
    dictionary = materialize(spelling_dictionary(df, columns), "spellings")
    out = df
    for c in columns:
        mine = dictionary.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("standard").alias("_standard"))
        out = join_small(out, mine, [c], "left").withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return out.select(*df.columns)
