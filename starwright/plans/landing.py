"""Named plans over landed extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.model import RECORD_COLUMNS
from starwright.plans import jobs
from starwright.plans.tables import load, work_dir
from starwright.sources import landing


def csv_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed lines into typed records, quarantining bad lines.

    The backlog is taken in two runs (half the files, then the rest), the
    second resuming from the ledger the first one wrote.
    """
    lines = load(spark, tables_dir, "impact_csv_lines")
    out = work_dir(spark, "landing")
    n_files = lines.select("source_file").distinct().count()
    jobs.ingest_landed_files(spark, lines, out, max_files=max(1, n_files // 2))
    return jobs.ingest_landed_files(spark, lines, out)


def csv_star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star built straight from landed CSV lines: its fact, read back after the write."""
    return jobs.refresh_star_from_lines(spark, load(spark, tables_dir, "impact_csv_lines"), work_dir(spark, "csv-star"))


def csv_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's column types, inferred from its text."""
    return landing.infer_file_types(load(spark, tables_dir, "impact_csv_lines"))


def incremental_extract_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load extract files in runs, each taking only files not loaded before.

    The first run takes half the files in load order, the second the rest;
    the result is the ledger: rows loaded per file.
    """
    records = load(spark, tables_dir, "impact_records")
    out = work_dir(spark, "incremental")
    n_files = records.select("source_file").distinct().count()
    jobs.load_new_extracts(spark, records, out, max_files=max(1, n_files // 2))
    ledger = jobs.load_new_extracts(spark, records, out)
    return ledger.select("source_file", "extract_date", "rows_loaded")


INCREMENTAL_EXTRACT_LOAD_SQL = f"""
SELECT source_file, min(extract_date) AS extract_date, count(*) AS rows_loaded
FROM (SELECT DISTINCT source_file, extract_date, {", ".join(RECORD_COLUMNS)} FROM impact_records)
GROUP BY source_file
"""
