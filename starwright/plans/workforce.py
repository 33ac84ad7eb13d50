"""Named plans about employees and groups of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.model import RECORD_COLUMNS
from starwright.operators import clean, employees, spelling
from starwright.plans.reports import CLEANED_CTE
from starwright.plans.tables import load, work_dir

_SPACE = r"'^\s+|\s+$', '', 'g'"


def standardized_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records whose category values have one common spelling each."""
    records = load(spark, tables_dir, "impact_records").select(*RECORD_COLUMNS)
    return clean.cleaned_records(spelling.standardize(records))


def employee_golden_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trusted row per employee, each attribute from its newest known value."""
    return employees.golden_records(load(spark, tables_dir, "impact_records"))


_NEWEST = ", ".join(
    f"first({a} ORDER BY extract_date DESC NULLS LAST, loaded_at DESC NULLS LAST, {a}) FILTER (WHERE {a} IS NOT NULL) AS {a}" for a in ("age", "gender", "education_level")
)
EMPLOYEE_GOLDEN_RECORDS_SQL = f"""
WITH keyed AS (SELECT upper(regexp_replace(employee_id, {_SPACE})) AS id, * FROM impact_records)
SELECT id AS employee_id, {_NEWEST}, count(DISTINCT employee_id) AS raw_ids, count(*) AS records, max(extract_date) AS last_seen
FROM keyed WHERE id <> '' AND id <> 'E000000000' GROUP BY id
"""


def monthly_workforce_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee's job, status and salary as known at each month's end, from the stored snapshot."""
    path = work_dir(spark, "monthly-snapshot")
    employees.write_monthly_snapshot(load(spark, tables_dir, "impact_records"), path)
    return spark.read.parquet(path).select("month_end", "employee_id", *employees.SNAPSHOT_COLUMNS, "as_of")


_ROW_ORDER = ", ".join(f"{c} NULLS FIRST" for c in RECORD_COLUMNS)
MONTHLY_WORKFORCE_SNAPSHOT_SQL = f"""
WITH known AS (SELECT * FROM impact_records WHERE employee_id IS NOT NULL),
months AS (SELECT DISTINCT last_day(extract_date) AS month_end FROM known),
ranked AS (
  SELECT month_end, k.*, row_number() OVER (PARTITION BY month_end, employee_id ORDER BY extract_date DESC, loaded_at DESC, {_ROW_ORDER}) AS place
  FROM known k JOIN months ON extract_date <= month_end
)
SELECT month_end, employee_id, job_role, industry, ai_adoption_level, job_status, salary_after_ai, extract_date AS as_of FROM ranked WHERE place = 1
"""


def anonymized_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records for outside researchers: no ids, and only groups of at least ten employees."""
    return employees.anonymized_release(load(spark, tables_dir, "impact_records"), k=10)


_SAME_GROUP = " AND ".join(f"e.{c} IS NOT DISTINCT FROM g.{c}" for c in employees.RELEASE_GROUP)
ANONYMIZED_RELEASE_SQL = CLEANED_CTE + f""",
large AS (
  SELECT {", ".join(employees.RELEASE_GROUP)} FROM enriched GROUP BY ALL
  HAVING count(DISTINCT upper(regexp_replace(employee_id, {_SPACE}))) >= 10
)
SELECT {", ".join("e." + c for c in employees.RELEASED)} FROM enriched e JOIN large g ON {_SAME_GROUP}
"""


def adjusted_adoption_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What AI adoption levels differ by within the same kind of job."""
    return employees.adjusted_adoption_effect(load(spark, tables_dir, "impact_records"))


_PLAIN = lambda c: f"lower(regexp_replace({c}, {_SPACE}))"
ADJUSTED_ADOPTION_EFFECT_SQL = CLEANED_CTE + f""",
used AS (
  SELECT {_PLAIN("ai_adoption_level")} AS level, concat_ws('|', coalesce({_PLAIN("job_role")}, '-'), coalesce({_PLAIN("industry")}, '-'), Experience_Level) AS job,
         productivity_change_pct AS p, CASE WHEN {_PLAIN("job_status")} = 'replaced' THEN 1.0 ELSE 0.0 END AS r
  FROM enriched WHERE {_PLAIN("ai_adoption_level")} IN ('low', 'medium', 'high')
),
jobs AS (SELECT job, count(*) AS weight FROM used GROUP BY job HAVING count(DISTINCT level) = 3),
means AS (SELECT level, job, avg(p) AS p, avg(r) AS r FROM used GROUP BY level, job),
effects AS (SELECT level, sum(weight * p) / sum(weight) AS p, sum(weight * r) / sum(weight) AS r FROM means JOIN jobs USING (job) GROUP BY level)
SELECT names.name AS adoption_level,
       (SELECT count(*) FROM used WHERE level = lower(names.name) AND job IN (SELECT job FROM jobs)) AS compared_rows,
       (SELECT count(*) FROM used WHERE level = lower(names.name) AND job NOT IN (SELECT job FROM jobs)) AS other_rows,
       effects.p AS productivity, effects.r AS replaced_share
FROM (VALUES ('Low'), ('Medium'), ('High')) names(name) LEFT JOIN effects ON effects.level = lower(names.name)
"""
