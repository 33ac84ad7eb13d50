"""Input tables and working folders for the named plans.

A plan reads its inputs from a folder holding one Parquet dataset per table,
named ``<table>.parquet``.  Plans that store tables write under a working
folder on shared storage (see :mod:`starwright.sources.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.sources.workspace import shared_root, work_dir

__all__ = ["load", "table_location", "shared_root", "work_dir"]


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The input table ``name`` from ``tables_dir``."""
    return spark.read.parquet(tables_dir.rstrip("/") + f"/{name}.parquet")


def table_location(tables_dir: str, name: str) -> str:
    return tables_dir.rstrip("/") + f"/{name}.parquet"
