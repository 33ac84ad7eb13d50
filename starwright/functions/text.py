"""Text helpers that Spark SQL has no built-in for.

Unicode normalization and full case folding are not Spark SQL functions, so
the canonical form is a vectorized pandas UDF.  Callers apply it to distinct
values (after an aggregate), never to every record.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical_text(value: str | None) -> str | None:
    """NFC normalization, outer white space removed, then full case folding."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


@F.pandas_udf(T.StringType())
def _canonical_udf(values: pd.Series) -> pd.Series:
    return values.map(canonical_text, na_action="ignore")


def canonical(col: str | Column) -> Column:
    """Column form of :func:`canonical_text`."""
    return _canonical_udf(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(T.StringType())
def _tidy_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v).strip(), na_action="ignore")


def tidy(col: str | Column) -> Column:
    """NFC normalization without outer white space; case stays."""
    return _tidy_udf(F.col(col) if isinstance(col, str) else col)
