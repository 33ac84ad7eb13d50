"""Named publishing plans: typed warehouse tables from the published column model.

The warehouse is a Spark catalog namespace.  Each plan works in a fresh
namespace and folder, so runs never see each other's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import star
from starwright.plans import jobs
from starwright.plans.reports import CLEANED_CTE
from starwright.plans.tables import load, table_location, work_dir
from starwright.sources import files, warehouse


def _model(spark: SparkSession, tables_dir: str) -> dict[str, list[warehouse.TargetColumn]]:
    return warehouse.column_model(load(spark, tables_dir, "publish_columns"))


def _namespace(spark: SparkSession, label: str) -> tuple[str, str]:
    base = work_dir(spark, label)
    namespace = warehouse.fresh_namespace(label)
    warehouse.create_namespace(spark, namespace, files.table_path(base, "catalog"))
    return base, namespace


def replace_table(spark: SparkSession, tables_dir: str, target: str = "DIM_JOB") -> DataFrame:
    """Create the namespace, drop and recreate one typed target; its columns as reported."""
    _, namespace = _namespace(spark, "replace")
    return warehouse.replace_table(spark, namespace, target, _model(spark, tables_dir)[target])


REPLACE_TABLE_SQL = """
SELECT position, target_column AS column_name,
       CASE declared_type WHEN 'VARCHAR' THEN 'varchar(' || max_length || ')' WHEN 'INT' THEN 'int' ELSE 'double' END AS data_type
FROM (SELECT DISTINCT * FROM publish_columns) WHERE target_table = 'DIM_JOB'
"""


def bulk_load(spark: SparkSession, tables_dir: str, target: str = "DIM_AI") -> DataFrame:
    """Recreate a typed target and insert every row of its star table, all or nothing."""
    _, namespace = _namespace(spark, "load")
    columns = _model(spark, tables_dir)[target]
    warehouse.replace_table(spark, namespace, target, columns)
    source = star.build_star(load(spark, tables_dir, "impact_records"))[warehouse.STAR_SOURCES[target]]
    name = f"{namespace}.{target}"
    jobs.load_checked(warehouse.conform(source, columns), name, columns)
    return spark.table(name)


BULK_LOAD_SQL = """
SELECT DISTINCT ai_adoption_level AS AI_ADOPTION_LEVEL, automation_risk AS AUTOMATION_RISK,
       upskilling_required AS UPSKILLING_REQUIRED FROM impact_records
"""


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact renamed and retyped to its published names and types, by name."""
    fact = star.fact_from_raw(load(spark, tables_dir, "impact_records"))
    return warehouse.conform(fact, _model(spark, tables_dir)["FACT_TABLE"])


CONFORM_SCHEMA_SQL = CLEANED_CTE + """
SELECT employee_id AS EMPLOYEE_ID, job_role AS JOB_ROLE, ai_adoption_level AS AI_ADOPTION_LEVEL, job_status AS JOB_STATUS,
       CAST(salary_before_ai AS DOUBLE) AS SALARY_BEFORE_AI, CAST(salary_after_ai AS DOUBLE) AS SALARY_AFTER_AI,
       CAST(Salary_Change AS DOUBLE) AS SALARY_CHANGE, Salary_Change_Percent AS SALARY_CHANGE_PERCENT,
       productivity_change_pct AS PRODUCTIVITY_CHANGE, CAST(work_hours_per_week AS DOUBLE) AS WORK_HOURS_PER_WEEK
FROM enriched
"""

# The four star tables, each cell as text in long form with its row id, joined to the column model.
_STAR_LONG_SQL = CLEANED_CTE + """,
dim_employee AS (SELECT DISTINCT employee_id, age, gender, education_level FROM impact_records),
dim_job AS (SELECT DISTINCT job_role, industry, years_experience FROM impact_records),
dim_ai AS (SELECT DISTINCT ai_adoption_level, automation_risk, upskilling_required FROM impact_records),
fact_table AS (SELECT employee_id, job_role, ai_adoption_level, job_status, salary_before_ai, salary_after_ai,
                      Salary_Change, Salary_Change_Percent, productivity_change_pct, work_hours_per_week FROM enriched),
star_rows AS (
  SELECT 'DIM_EMPLOYEE' AS target_table, count(*) AS n FROM dim_employee
  UNION ALL SELECT 'DIM_JOB', count(*) FROM dim_job
  UNION ALL SELECT 'DIM_AI', count(*) FROM dim_ai
  UNION ALL SELECT 'FACT_TABLE', count(*) FROM fact_table),
cells AS (
  SELECT 'DIM_EMPLOYEE' AS target_table, * FROM (UNPIVOT (SELECT row_number() OVER () AS _rid, CAST(COLUMNS(*) AS VARCHAR) FROM dim_employee)
                                                ON COLUMNS(* EXCLUDE _rid) INTO NAME col VALUE val)
  UNION ALL SELECT 'DIM_JOB', * FROM (UNPIVOT (SELECT row_number() OVER () AS _rid, CAST(COLUMNS(*) AS VARCHAR) FROM dim_job)
                                     ON COLUMNS(* EXCLUDE _rid) INTO NAME col VALUE val)
  UNION ALL SELECT 'DIM_AI', * FROM (UNPIVOT (SELECT row_number() OVER () AS _rid, CAST(COLUMNS(*) AS VARCHAR) FROM dim_ai)
                                    ON COLUMNS(* EXCLUDE _rid) INTO NAME col VALUE val)
  UNION ALL SELECT 'FACT_TABLE', * FROM (UNPIVOT (SELECT row_number() OVER () AS _rid, CAST(COLUMNS(*) AS VARCHAR) FROM fact_table)
                                        ON COLUMNS(* EXCLUDE _rid) INTO NAME col VALUE val)),
too_long AS (
  SELECT c.target_table, m.target_column, c._rid, c.val
  FROM cells c JOIN (SELECT DISTINCT * FROM publish_columns) m ON m.target_table = c.target_table AND m.source_column = c.col
  WHERE m.declared_type = 'VARCHAR' AND length(c.val) > m.max_length)
"""


def publish_precheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every star value longer than its published column allows."""
    tables = star.build_star(load(spark, tables_dir, "impact_records"))
    return warehouse.violations(tables, _model(spark, tables_dir))


PUBLISH_PRECHECK_SQL = _STAR_LONG_SQL + """
SELECT target_table, target_column, val AS value, CAST(length(val) AS INTEGER) AS length, count(*) AS rows
FROM too_long GROUP BY ALL
"""


def _published(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, namespace = _namespace(spark, "publish")
    star_base = files.table_path(base, "star")
    jobs.run_star_build(spark, table_location(tables_dir, "impact_records"), star_base).collect()
    return jobs.publish_star(spark, star_base, namespace, load(spark, tables_dir, "publish_columns"), files.table_path(base, "staging"))


def warehouse_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star, publish it to typed targets with rejects, and reconcile counts."""
    return _published(spark, tables_dir)


WAREHOUSE_PUBLISH_SQL = _STAR_LONG_SQL + """
SELECT s.target_table, s.n AS source_rows, coalesce(r.n, 0) AS rejected_rows, s.n - coalesce(r.n, 0) AS loaded_rows,
       s.n - coalesce(r.n, 0) AS target_rows, true AS matched
FROM star_rows s LEFT JOIN (SELECT target_table, count(DISTINCT _rid) AS n FROM too_long GROUP BY 1) r USING (target_table)
"""


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per star table as stored, as loaded and as counted in the warehouse."""
    report = _published(spark, tables_dir)
    name = F.create_map(*[x for t, s in warehouse.STAR_SOURCES.items() for x in (F.lit(t), F.lit(s))])[F.col("target_table")]
    return report.select(
        name.alias("table_name"),
        F.col("source_rows").alias("stored_rows"),
        "loaded_rows",
        "target_rows",
        (F.col("loaded_rows") == F.col("target_rows")).alias("matched"),
    )


LOAD_COUNTS_SQL = (
    "SELECT CASE target_table WHEN 'DIM_EMPLOYEE' THEN 'dim_employee' WHEN 'DIM_JOB' THEN 'dim_job' WHEN 'DIM_AI' THEN 'dim_ai' "
    "ELSE 'fact_table' END AS table_name, source_rows AS stored_rows, loaded_rows, target_rows, matched FROM ("
    + WAREHOUSE_PUBLISH_SQL
    + ")"
)

