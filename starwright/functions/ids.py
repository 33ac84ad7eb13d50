"""Comparing text that people typed: ids and categories with stray case and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stripped(text: str | Column) -> Column:
    """The text without outer white space of any kind."""
    return F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"(?U)^\s+|\s+$", "")


def employee_key(employee_id: str | Column) -> Column:
    """One form for all spellings of an employee id: stripped, in upper case."""
    return F.upper(stripped(employee_id))
