"""Named analytical plans: exact quantiles, robust means, role-industry
components, and the employee dimension's history and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import clean, dimensions, graph, ordered, trimming
from starwright.plans import jobs
from starwright.plans.reports import CLEANED_CTE
from starwright.plans.tables import load, work_dir
from starwright.sources import files, warehouse


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "impact_records")


def salary_change_quantiles_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of salary change percent per industry."""
    enriched = clean.with_salary_change(clean.cleaned_records(_raw(spark, tables_dir)))
    return ordered.exact_quantiles(enriched, ["industry"], "Salary_Change_Percent", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


SALARY_CHANGE_QUANTILES_BY_INDUSTRY_SQL = CLEANED_CTE + """
SELECT industry, count(Salary_Change_Percent) AS n,
       quantile_cont(Salary_Change_Percent, 0.25) AS p25,
       quantile_cont(Salary_Change_Percent, 0.5) AS p50,
       quantile_cont(Salary_Change_Percent, 0.75) AS p75
FROM enriched GROUP BY industry
"""


def robust_salary_change_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary change percent per industry after iterative 3-sigma trimming."""
    enriched = clean.with_salary_change(clean.cleaned_records(_raw(spark, tables_dir)))
    return trimming.trimmed_means(enriched, ["industry"], "Salary_Change_Percent", k=3.0)


ROBUST_SALARY_CHANGE_BY_INDUSTRY_SQL = CLEANED_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """,
vals AS (SELECT industry, Salary_Change_Percent AS v FROM enriched WHERE Salary_Change_Percent IS NOT NULL),
rounds(industry, v, r) AS (
  SELECT industry, v, 0 FROM vals
  UNION ALL
  SELECT industry, v, r + 1 FROM (
    SELECT industry, v, r, keep, bool_and(keep) OVER (PARTITION BY industry) AS stable FROM (
      SELECT industry, v, r,
             abs(v - avg(v) OVER (PARTITION BY industry)) <= 3 * stddev_pop(v) OVER (PARTITION BY industry) AS keep
      FROM rounds))
  WHERE keep AND NOT stable
),
last_round AS (SELECT industry, max(r) AS r FROM rounds GROUP BY industry),
final AS (SELECT x.industry, count(*) AS kept, avg(x.v) AS mean, l.r AS rounds
          FROM rounds x JOIN last_round l ON x.industry IS NOT DISTINCT FROM l.industry AND x.r = l.r GROUP BY x.industry, l.r),
start AS (SELECT industry, count(*) AS n FROM vals GROUP BY industry),
groups AS (SELECT DISTINCT industry FROM enriched)
SELECT g.industry, coalesce(f.kept, 0) AS kept, coalesce(s.n, 0) - coalesce(f.kept, 0) AS removed,
       CAST(coalesce(f.rounds, 0) AS INTEGER) AS rounds, f.mean
FROM groups g LEFT JOIN final f ON g.industry IS NOT DISTINCT FROM f.industry
              LEFT JOIN start s ON g.industry IS NOT DISTINCT FROM s.industry
"""


def role_industry_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of roles and industries linked through shared records."""
    raw = _raw(spark, tables_dir)
    role = F.concat(F.lit("role:"), F.col("job_role"))
    industry = F.concat(F.lit("industry:"), F.col("industry"))
    nodes = (
        raw.where(F.col("job_role").isNotNull()).select(role.alias("node"))
        .unionByName(raw.where(F.col("industry").isNotNull()).select(industry.alias("node")))
        .distinct()
    )
    edges = raw.where(F.col("job_role").isNotNull() & F.col("industry").isNotNull()).select(role.alias("src"), industry.alias("dst")).distinct()
    labels = graph.connected_components(nodes, edges)
    kind = F.substring_index(F.col("node"), ":", 1)
    return labels.select(kind.alias("node_kind"), F.expr("substring(node, length(substring_index(node, ':', 1)) + 2)").alias("node_value"), "component")


ROLE_INDUSTRY_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT 'role:' || job_role AS a, 'industry:' || industry AS b FROM impact_records
  WHERE job_role IS NOT NULL AND industry IS NOT NULL),
und AS (SELECT a AS src, b AS dst FROM edges UNION SELECT b, a FROM edges),
nodes AS (SELECT 'role:' || job_role AS node FROM impact_records WHERE job_role IS NOT NULL
          UNION SELECT 'industry:' || industry FROM impact_records WHERE industry IS NOT NULL),
reach(node, label) AS (SELECT node, node FROM nodes UNION SELECT u.dst, r.label FROM reach r JOIN und u ON r.node = u.src)
SELECT split_part(node, ':', 1) AS node_kind, substr(node, strpos(node, ':') + 1) AS node_value, min(label) AS component
FROM reach GROUP BY node
"""


def dim_employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of each employee's demographics, built in two runs.

    The first run covers the extracts loaded by the median load time, the second
    extends the stored history with those loaded after it, late ones included.
    """
    raw = _raw(spark, tables_dir)
    base = work_dir(spark, "history")
    cut = F.lit(raw.select("loaded_at").distinct().agg(F.percentile_approx("loaded_at", 0.5)).first()[0]).cast("timestamp")
    before, after = raw.where(F.col("loaded_at") <= cut), raw.where(F.col("loaded_at") > cut)
    first = jobs.extend_history_table(spark, None, before, files.table_path(base, "history_1"))
    final = jobs.extend_history_table(spark, first, after, files.table_path(base, "history_2"), before)
    return spark.read.parquet(final)


DIM_EMPLOYEE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT employee_id, extract_date, loaded_at, age, gender, education_level
           FROM impact_records WHERE employee_id IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS rn, lag(age) OVER w AS pa, lag(gender) OVER w AS pg, lag(education_level) OVER w AS pe
      FROM r WINDOW w AS (PARTITION BY employee_id ORDER BY extract_date, loaded_at, age ASC NULLS FIRST,
                                                        gender ASC NULLS FIRST, education_level ASC NULLS FIRST)),
f AS (SELECT *, CASE WHEN rn = 1 OR pa IS DISTINCT FROM age OR pg IS DISTINCT FROM gender OR pe IS DISTINCT FROM education_level
                     THEN 1 ELSE 0 END AS start FROM o),
v AS (SELECT *, sum(start) OVER (PARTITION BY employee_id ORDER BY rn) AS version_no FROM f)
SELECT employee_id, CAST(version_no AS INTEGER) AS version_no, age, gender, education_level, extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY employee_id ORDER BY version_no) AS valid_to,
       lead(extract_date) OVER (PARTITION BY employee_id ORDER BY version_no) IS NULL AS is_current
FROM v WHERE start = 1
"""


def dim_employee_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each employee's latest extracted attributes into the published dimension."""
    base = work_dir(spark, "upsert")
    namespace = warehouse.fresh_namespace("upsert")
    warehouse.create_namespace(spark, namespace, files.table_path(base, "catalog"))
    target = f"{namespace}.dim_employee"
    warehouse.create_table_from(spark, target, load(spark, tables_dir, "warehouse_dim_employee"), files.table_path(base, "initial"))
    jobs.upsert_dimension(spark, target, _raw(spark, tables_dir), base)
    return spark.table(target)


DIM_EMPLOYEE_UPSERT_SQL = """
WITH latest AS (
  SELECT employee_id, age, gender, education_level FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY loaded_at DESC, extract_date DESC,
                                 age ASC NULLS FIRST, gender ASC NULLS FIRST, education_level ASC NULLS FIRST) AS rn
    FROM impact_records WHERE employee_id IS NOT NULL) WHERE rn = 1)
SELECT employee_id AS EMPLOYEE_ID, age AS AGE, gender AS GENDER, education_level AS EDUCATION_LEVEL FROM latest
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM warehouse_dim_employee w
               WHERE w.EMPLOYEE_ID IS NULL OR w.EMPLOYEE_ID NOT IN (SELECT employee_id FROM latest))
"""



def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How employees' job status changes between their consecutive records."""
    return dimensions.status_transitions(_raw(spark, tables_dir))


STATUS_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT employee_id, extract_date, loaded_at, job_status, ai_adoption_level
           FROM impact_records WHERE employee_id IS NOT NULL),
o AS (SELECT *, lag(job_status) OVER w AS from_status, row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY employee_id ORDER BY extract_date, loaded_at, job_status ASC NULLS FIRST,
                                                        ai_adoption_level ASC NULLS FIRST))
SELECT from_status, job_status AS to_status, ai_adoption_level, count(*) AS transitions
FROM o WHERE rn > 1 GROUP BY ALL
"""


def attribute_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose age or education falls, or gender switches, between consecutive records."""
    return dimensions.attribute_drift(_raw(spark, tables_dir))


ATTRIBUTE_DRIFT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT employee_id, extract_date, loaded_at, age, gender, education_level
           FROM impact_records WHERE employee_id IS NOT NULL),
e AS (SELECT *, CASE education_level WHEN 'High School' THEN 1 WHEN 'Associate' THEN 2 WHEN 'Bachelor' THEN 3
                     WHEN 'Master' THEN 4 WHEN 'PhD' THEN 5 END AS edu FROM r),
o AS (SELECT *, lag(age) OVER w AS pa, lag(gender) OVER w AS pg, lag(edu) OVER w AS pe, row_number() OVER w AS rn
      FROM e WINDOW w AS (PARTITION BY employee_id ORDER BY extract_date, loaded_at, age ASC NULLS FIRST,
                                                        gender ASC NULLS FIRST, education_level ASC NULLS FIRST)),
k AS (SELECT employee_id, 'age_decreased' AS drift_kind FROM o WHERE rn > 1 AND age < pa
      UNION ALL SELECT employee_id, 'gender_changed' FROM o WHERE rn > 1 AND gender <> pg
      UNION ALL SELECT employee_id, 'education_fell' FROM o WHERE rn > 1 AND edu < pe)
SELECT drift_kind, count(DISTINCT employee_id) AS employees, count(*) AS pairs FROM k GROUP BY drift_kind
"""
