"""Named report plans over the raw HR records.

Each plan takes a session and the folder holding the input tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same result in
plain SQL over tables registered under their own names; the test suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.model import RECORD_COLUMNS
from starwright.operators import clean, layout, summaries
from starwright.plans.tables import load

_RECORDS = ", ".join(RECORD_COLUMNS)

# Cleaned records: distinct over the sixteen record columns, then the fill.
CLEANED_CTE = f"""
WITH distinct_records AS (SELECT DISTINCT {_RECORDS} FROM impact_records),
cleaned AS (
  SELECT employee_id, age, gender, education_level, job_role, industry, years_experience,
         ai_adoption_level, automation_risk, upskilling_required, job_status,
         salary_before_ai, salary_after_ai,
         CASE WHEN productivity_change_pct IS NULL OR isnan(productivity_change_pct) THEN 0.0
              ELSE productivity_change_pct END AS productivity_change_pct,
         work_hours_per_week, coalesce(job_satisfaction, 0) AS job_satisfaction
  FROM distinct_records
),
enriched AS (
  SELECT *,
         CAST(salary_after_ai AS BIGINT) - CAST(salary_before_ai AS BIGINT) AS Salary_Change,
         CAST(CAST(salary_after_ai AS BIGINT) - CAST(salary_before_ai AS BIGINT) AS DOUBLE)
           / NULLIF(CAST(salary_before_ai AS DOUBLE), 0) * 100 AS Salary_Change_Percent,
         CASE WHEN age < 30 THEN 'Young' WHEN age >= 30 AND age < 50 THEN 'Mid' ELSE 'Senior' END AS Age_Group,
         CASE WHEN years_experience < 3 THEN 'Junior' WHEN years_experience < 10 THEN 'Mid' ELSE 'Senior' END AS Experience_Level
  FROM cleaned
)
"""


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cleaned_records(load(spark, tables_dir, "impact_records"))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.enriched_records(load(spark, tables_dir, "impact_records"))


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records made distinct over the sixteen record columns."""
    return clean.dedup(load(spark, tables_dir, "impact_records"))


DEDUP_ROWS_SQL = f"SELECT DISTINCT {_RECORDS} FROM impact_records"


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with missing satisfaction and productivity set to 0."""
    return _cleaned(spark, tables_dir)


FILL_DEFAULTS_SQL = CLEANED_CTE + "SELECT * FROM cleaned"


def salary_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.with_salary_change(_cleaned(spark, tables_dir)).select("employee_id", "salary_before_ai", "salary_after_ai", "Salary_Change")


SALARY_CHANGE_SQL = CLEANED_CTE + "SELECT employee_id, salary_before_ai, salary_after_ai, Salary_Change FROM enriched"


def salary_change_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.with_salary_change(_cleaned(spark, tables_dir)).select(
        "employee_id", "salary_before_ai", "salary_after_ai", "Salary_Change_Percent"
    )


SALARY_CHANGE_PERCENT_SQL = CLEANED_CTE + "SELECT employee_id, salary_before_ai, salary_after_ai, Salary_Change_Percent FROM enriched"


def age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.with_buckets(_cleaned(spark, tables_dir)).select("employee_id", "age", "Age_Group")


AGE_GROUP_SQL = CLEANED_CTE + "SELECT employee_id, age, Age_Group FROM enriched"


def experience_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.with_buckets(_cleaned(spark, tables_dir)).select("employee_id", "years_experience", "Experience_Level")


EXPERIENCE_LEVEL_SQL = CLEANED_CTE + "SELECT employee_id, years_experience, Experience_Level FROM enriched"


def enriched_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enriched(spark, tables_dir)


ENRICHED_RECORDS_SQL = CLEANED_CTE + "SELECT * FROM enriched"


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.row_count(_cleaned(spark, tables_dir))


ROW_COUNT_SQL = CLEANED_CTE + "SELECT count(*) AS rows FROM cleaned"


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.status_counts(_cleaned(spark, tables_dir))


STATUS_COUNTS_SQL = CLEANED_CTE + 'SELECT job_status, count(*) AS "count" FROM cleaned GROUP BY job_status'


def avg_salary_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.avg_salary_by_industry(_cleaned(spark, tables_dir))


AVG_SALARY_BY_INDUSTRY_SQL = CLEANED_CTE + "SELECT industry, avg(salary_after_ai) AS avg_salary_after FROM cleaned GROUP BY industry"


def avg_productivity_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.avg_productivity_by_industry(_cleaned(spark, tables_dir))


AVG_PRODUCTIVITY_BY_INDUSTRY_SQL = (
    CLEANED_CTE + "SELECT industry, avg(productivity_change_pct) AS avg_productivity FROM cleaned GROUP BY industry"
)


def top_industries(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return summaries.top_industries(_cleaned(spark, tables_dir), k)


TOP_INDUSTRIES_SQL = CLEANED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg_productivity DESC NULLS LAST, industry ASC NULLS LAST) AS INTEGER) AS rank,
       industry, avg_productivity
FROM (SELECT industry, avg(productivity_change_pct) AS avg_productivity FROM cleaned GROUP BY industry)
ORDER BY rank LIMIT 20
"""


def status_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.status_by_industry(_cleaned(spark, tables_dir))


STATUS_BY_INDUSTRY_SQL = CLEANED_CTE + """
SELECT industry, job_status, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY industry) AS share
FROM cleaned GROUP BY industry, job_status
"""


def salary_change_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.salary_change_by(_enriched(spark, tables_dir), ["job_role"])


SALARY_CHANGE_BY_ROLE_SQL = CLEANED_CTE + """
SELECT job_role, count(*) AS rows, avg(Salary_Change) AS mean_change, avg(Salary_Change_Percent) AS mean_change_percent
FROM enriched GROUP BY job_role
"""


def salary_change_by_experience_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.salary_change_by(_enriched(spark, tables_dir), ["Experience_Level"])


SALARY_CHANGE_BY_EXPERIENCE_LEVEL_SQL = CLEANED_CTE + """
SELECT Experience_Level, count(*) AS rows, avg(Salary_Change) AS mean_change, avg(Salary_Change_Percent) AS mean_change_percent
FROM enriched GROUP BY Experience_Level
"""


def productivity_by_adoption_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.productivity_by_adoption_risk(_cleaned(spark, tables_dir))


PRODUCTIVITY_BY_ADOPTION_RISK_SQL = CLEANED_CTE + """
SELECT ai_adoption_level, automation_risk, count(*) AS rows, avg(productivity_change_pct) AS mean_productivity
FROM cleaned GROUP BY ai_adoption_level, automation_risk
"""


def status_mix_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.status_mix_by_age_group(_enriched(spark, tables_dir))


STATUS_MIX_BY_AGE_GROUP_SQL = CLEANED_CTE + "SELECT Age_Group, job_status, count(*) AS rows FROM enriched GROUP BY Age_Group, job_status"


def upskilling_rate_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.upskilling_rate_by_industry(_cleaned(spark, tables_dir))


UPSKILLING_RATE_BY_INDUSTRY_SQL = CLEANED_CTE + """
SELECT industry, count(*) AS rows, count(*) FILTER (WHERE upskilling_required = 'Yes') AS upskilling,
       count(*) FILTER (WHERE upskilling_required = 'Yes') / count(*) AS rate
FROM cleaned GROUP BY industry
"""


def replacement_rate_by_role(spark: SparkSession, tables_dir: str, k: int = 10, min_rows: int = 100) -> DataFrame:
    return summaries.replacement_rate_by_role(_cleaned(spark, tables_dir), k, min_rows)


REPLACEMENT_RATE_BY_ROLE_SQL = CLEANED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY share DESC, rows DESC, job_role ASC) AS INTEGER) AS rank, job_role, rows, replaced, share
FROM (
  SELECT job_role, count(*) AS rows, count(*) FILTER (WHERE job_status = 'Replaced') AS replaced,
         count(*) FILTER (WHERE job_status = 'Replaced') / count(*) AS share
  FROM cleaned WHERE job_role IS NOT NULL GROUP BY job_role HAVING count(*) >= 100
)
ORDER BY rank LIMIT 10
"""


def status_pivot_by_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.status_pivot(_cleaned(spark, tables_dir), "ai_adoption_level")


STATUS_PIVOT_BY_ADOPTION_SQL = CLEANED_CTE + """
SELECT ai_adoption_level,
       count(*) FILTER (WHERE job_status = 'Unchanged') AS unchanged,
       count(*) FILTER (WHERE job_status = 'Modified') AS modified,
       count(*) FILTER (WHERE job_status = 'Replaced') AS replaced,
       count(*) FILTER (WHERE job_status IS NULL OR job_status NOT IN ('Unchanged', 'Modified', 'Replaced')) AS other,
       count(*) AS total
FROM cleaned GROUP BY ai_adoption_level
"""


def industry_status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.industry_status_rollup(_cleaned(spark, tables_dir))


INDUSTRY_STATUS_ROLLUP_SQL = CLEANED_CTE + """
SELECT CASE grouping(industry, job_status) WHEN 0 THEN 'industry_status' WHEN 1 THEN 'industry' ELSE 'total' END AS level,
       industry, job_status, count(*) AS rows
FROM cleaned GROUP BY ROLLUP (industry, job_status)
"""


def gender_pay_change_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.gender_pay_change_gap(_enriched(spark, tables_dir))


GENDER_PAY_CHANGE_GAP_SQL = CLEANED_CTE + """
SELECT industry, female_mean, male_mean, female_mean - male_mean AS gap FROM (
  SELECT industry,
         avg(Salary_Change_Percent) FILTER (WHERE gender = 'Female') AS female_mean,
         avg(Salary_Change_Percent) FILTER (WHERE gender = 'Male') AS male_mean
  FROM enriched GROUP BY industry)
"""


def work_hours_histogram_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.work_hours_histogram(_cleaned(spark, tables_dir))


WORK_HOURS_HISTOGRAM_BY_STATUS_SQL = CLEANED_CTE + """
SELECT job_status, CAST(floor(work_hours_per_week / 5) * 5 AS INTEGER) AS band_start, count(*) AS rows
FROM cleaned GROUP BY ALL
"""


def role_rank_within_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.role_rank_within_industry(_enriched(spark, tables_dir))


ROLE_RANK_WITHIN_INDUSTRY_SQL = CLEANED_CTE + """
SELECT industry, job_role, rows, mean_change_percent,
       CASE WHEN mean_change_percent IS NOT NULL THEN CAST(rank() OVER (
         PARTITION BY industry, mean_change_percent IS NULL ORDER BY mean_change_percent DESC) AS INTEGER) END AS rank
FROM (SELECT industry, job_role, count(*) AS rows, avg(Salary_Change_Percent) AS mean_change_percent
      FROM enriched GROUP BY industry, job_role)
"""


def exploration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.exploration_report(_cleaned(spark, tables_dir))


EXPLORATION_REPORT_SQL = CLEANED_CTE + """
SELECT 'status_count' AS report, job_status AS group_value, CAST(count(*) AS DOUBLE) AS value FROM cleaned GROUP BY job_status
UNION ALL
SELECT 'avg_salary_after', industry, avg(salary_after_ai) FROM cleaned GROUP BY industry
UNION ALL
SELECT 'avg_productivity', industry, avg(productivity_change_pct) FROM cleaned GROUP BY industry
"""


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows in a total, repeatable order."""
    return layout.preview(load(spark, tables_dir, "impact_records"), n)


PREVIEW_SQL = f"""
SELECT * FROM impact_records
ORDER BY source_file ASC NULLS FIRST, {", ".join(c + " ASC NULLS FIRST" for c in RECORD_COLUMNS)}
LIMIT 5
"""


def rebalance(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Cleaned records spread evenly over ``n`` partitions, by default the session's shuffle partitions."""
    return layout.rebalance(_cleaned(spark, tables_dir), n, by=RECORD_COLUMNS)


REBALANCE_SQL = FILL_DEFAULTS_SQL



def salary_change_by_status_and_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean salary change percent per job status and AI adoption level."""
    return summaries.salary_change_by(_enriched(spark, tables_dir), ["job_status", "ai_adoption_level"])


SALARY_CHANGE_BY_STATUS_AND_ADOPTION_SQL = CLEANED_CTE + """
SELECT job_status, ai_adoption_level, count(*) AS rows, avg(Salary_Change) AS mean_change,
       avg(Salary_Change_Percent) AS mean_change_percent
FROM enriched GROUP BY job_status, ai_adoption_level
"""
