"""Named plans for the star schema: its tables, storage round trips and checks.

Plans that store tables write under a fresh working folder in the shared
checkpoint location and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.model import DIM_AI, DIM_EMPLOYEE, DIM_JOB, WORKFORCE
from starwright.operators import checks, star
from starwright.plans import jobs
from starwright.plans.reports import CLEANED_CTE
from starwright.plans.tables import load, table_location, work_dir
from starwright.sources import files

_FACT_SELECT = (
    "SELECT employee_id, job_role, ai_adoption_level, job_status, salary_before_ai, salary_after_ai, "
    "Salary_Change, Salary_Change_Percent, productivity_change_pct, work_hours_per_week FROM enriched"
)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "impact_records")


def dim_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dimension(_raw(spark, tables_dir), DIM_EMPLOYEE.columns)


DIM_EMPLOYEE_SQL = "SELECT DISTINCT employee_id, age, gender, education_level FROM impact_records"


def dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dimension(_raw(spark, tables_dir), DIM_JOB.columns)


DIM_JOB_SQL = "SELECT DISTINCT job_role, industry, years_experience FROM impact_records"


def dim_ai(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dimension(_raw(spark, tables_dir), DIM_AI.columns)


DIM_AI_SQL = "SELECT DISTINCT ai_adoption_level, automation_risk, upskilling_required FROM impact_records"


def fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_from_raw(_raw(spark, tables_dir))


FACT_TABLE_SQL = CLEANED_CTE + _FACT_SELECT

_STAR_COUNTS_SQL = (
    CLEANED_CTE
    + """
SELECT 'dim_ai' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT ai_adoption_level, automation_risk, upskilling_required FROM impact_records)
UNION ALL SELECT 'dim_employee', count(*) FROM (SELECT DISTINCT employee_id, age, gender, education_level FROM impact_records)
UNION ALL SELECT 'dim_job', count(*) FROM (SELECT DISTINCT job_role, industry, years_experience FROM impact_records)
UNION ALL SELECT 'fact_table', count(*) FROM cleaned
"""
)


def star_schema_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the star from the raw records; status counts of the written fact."""
    base = work_dir(spark, "star")
    return jobs.run_star_build(spark, table_location(tables_dir, "impact_records"), base)


STAR_SCHEMA_ETL_SQL = CLEANED_CTE + 'SELECT job_status, count(*) AS "count" FROM cleaned GROUP BY job_status'


def daily_scheduled_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked, retried star build; data files and rows per stored table."""
    base = work_dir(spark, "refresh")
    return jobs.scheduled_refresh(spark, table_location(tables_dir, "impact_records"), base)


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four star tables under one base path; rows read back per table."""
    base = work_dir(spark, "sink")
    files.write_tables(star.build_star(_raw(spark, tables_dir)), base)
    report = files.table_report(spark, base, WORKFORCE.table_names)
    return report.select("table_name", "row_count")


PARQUET_SINK_SQL = _STAR_COUNTS_SQL


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact in as many files as there are writing tasks, then read every data file of its folder."""
    base = work_dir(spark, "scan")
    files.write_table(star.fact_from_raw(_raw(spark, tables_dir)), files.table_path(base, "fact_table"))
    return files.read_table(spark, base, "fact_table")


PARQUET_SCAN_SQL = FACT_TABLE_SQL


def compact_output(spark: SparkSession, tables_dir: str, target_bytes: int = files.TARGET_FILE_BYTES) -> DataFrame:
    """Write each star table as one data file, or several of ``target_bytes`` if it is larger; files and rows read back."""
    parts, base = work_dir(spark, "compact-parts"), work_dir(spark, "compact")
    files.write_tables(star.build_star(_raw(spark, tables_dir)), parts)
    files.compact_tables(spark, parts, base, WORKFORCE.table_names, target_bytes)
    return files.table_report(spark, base, WORKFORCE.table_names)


COMPACT_OUTPUT_SQL = (
    "SELECT table_name, CAST(1 AS BIGINT) AS data_files, row_count FROM (" + _STAR_COUNTS_SQL + ")"
)


def source_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and rows of the raw input; raises if it is missing or empty."""
    return files.check_source(spark, table_location(tables_dir, "impact_records"))


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.describe_schema(spark, _raw(spark, tables_dir))


SCHEMA_REPORT_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(column_type) END AS data_type,
       "null" = 'YES' AS nullable
FROM (DESCRIBE impact_records)
"""


def _stored_star(spark: SparkSession, tables_dir: str, label: str) -> tuple[str, dict[str, DataFrame]]:
    base = work_dir(spark, label)
    jobs.run_star_build(spark, table_location(tables_dir, "impact_records"), base).collect()
    return base, {name: files.read_table(spark, base, name) for name in WORKFORCE.table_names}


def warehouse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parquet data files per stored star table; one error names all missing ones."""
    base, _ = _stored_star(spark, tables_dir, "audit")
    return files.audit_tables(spark, base, WORKFORCE.table_names)


def star_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan fact keys, dimension key grain and status totals of the stored star."""
    _, tables = _stored_star(spark, tables_dir, "integrity")
    return checks.star_integrity(tables)


STAR_INTEGRITY_CHECK_SQL = (
    CLEANED_CTE
    + """,
fact AS (SELECT * FROM enriched),
links AS (
  SELECT 'employee' AS link,
         (SELECT count(*) FROM fact) AS fact_rows,
         (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM impact_records d WHERE d.employee_id IS NOT DISTINCT FROM f.employee_id)) AS orphan_rows,
         (SELECT count(*) FROM (SELECT DISTINCT employee_id FROM impact_records)) AS key_values,
         (SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT employee_id, age, gender, education_level FROM impact_records) GROUP BY employee_id)) AS max_rows_per_key
  UNION ALL
  SELECT 'job', (SELECT count(*) FROM fact),
         (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM impact_records d WHERE d.job_role IS NOT DISTINCT FROM f.job_role)),
         (SELECT count(*) FROM (SELECT DISTINCT job_role FROM impact_records)),
         (SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT job_role, industry, years_experience FROM impact_records) GROUP BY job_role))
  UNION ALL
  SELECT 'ai', (SELECT count(*) FROM fact),
         (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM impact_records d WHERE d.ai_adoption_level IS NOT DISTINCT FROM f.ai_adoption_level)),
         (SELECT count(*) FROM (SELECT DISTINCT ai_adoption_level FROM impact_records)),
         (SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT ai_adoption_level, automation_risk, upskilling_required FROM impact_records) GROUP BY ai_adoption_level))
)
SELECT link, fact_rows, orphan_rows, key_values, max_rows_per_key, (SELECT count(*) FROM fact) AS status_total FROM links
"""
)


def dimension_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared dimension keys held by more than one dimension row."""
    raw = _raw(spark, tables_dir)
    dims = {d.name: star.dimension(raw, d.columns) for d in WORKFORCE.dimensions}
    return checks.key_conflicts(dims)


DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'dim_employee' AS dimension, employee_id AS key_value, count(*) AS dim_rows
FROM (SELECT DISTINCT employee_id, age, gender, education_level FROM impact_records) GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_job', job_role, count(*) FROM (SELECT DISTINCT job_role, industry, years_experience FROM impact_records)
GROUP BY job_role HAVING count(*) > 1
UNION ALL
SELECT 'dim_ai', ai_adoption_level, count(*) FROM (SELECT DISTINCT ai_adoption_level, automation_risk, upskilling_required FROM impact_records)
GROUP BY ai_adoption_level HAVING count(*) > 1
"""



def star_with_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with surrogate keys into the three dimensions, status and measures."""
    return star.keyed_star(_raw(spark, tables_dir))["fact_table"]


STAR_WITH_SURROGATE_KEYS_SQL = CLEANED_CTE + """,
de AS (SELECT row_number() OVER (ORDER BY employee_id NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, education_level NULLS FIRST) AS employee_key, *
       FROM (SELECT DISTINCT employee_id, age, gender, education_level FROM impact_records)),
dj AS (SELECT row_number() OVER (ORDER BY job_role NULLS FIRST, industry NULLS FIRST, years_experience NULLS FIRST) AS job_key, *
       FROM (SELECT DISTINCT job_role, industry, years_experience FROM impact_records)),
da AS (SELECT row_number() OVER (ORDER BY ai_adoption_level NULLS FIRST, automation_risk NULLS FIRST, upskilling_required NULLS FIRST) AS ai_key, *
       FROM (SELECT DISTINCT ai_adoption_level, automation_risk, upskilling_required FROM impact_records))
SELECT de.employee_key, dj.job_key, da.ai_key, e.job_status, e.salary_before_ai, e.salary_after_ai, e.Salary_Change,
       e.Salary_Change_Percent, e.productivity_change_pct, e.work_hours_per_week
FROM enriched e
JOIN de ON e.employee_id IS NOT DISTINCT FROM de.employee_id AND e.age IS NOT DISTINCT FROM de.age
       AND e.gender IS NOT DISTINCT FROM de.gender AND e.education_level IS NOT DISTINCT FROM de.education_level
JOIN dj ON e.job_role IS NOT DISTINCT FROM dj.job_role AND e.industry IS NOT DISTINCT FROM dj.industry
       AND e.years_experience IS NOT DISTINCT FROM dj.years_experience
JOIN da ON e.ai_adoption_level IS NOT DISTINCT FROM da.ai_adoption_level AND e.automation_risk IS NOT DISTINCT FROM da.automation_risk
       AND e.upskilling_required IS NOT DISTINCT FROM da.upskilling_required
"""
