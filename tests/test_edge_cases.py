"""Edge cases of cleaning, derived columns, summaries, storage and checks, on small
rows built here, plus checks on the physical plans of the core queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starwright.model import IMPACT_RECORDS_SCHEMA, RECORD_COLUMNS
from starwright.operators import clean, star, summaries
from starwright.plans import reports
from starwright.plans import star as star_plans
from starwright.sources import files, warehouse


def _records(spark, rows):
    """Records with every column null except the ones given per row."""
    names = [f.name for f in IMPACT_RECORDS_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, IMPACT_RECORDS_SCHEMA)


def test_identical_rows_with_nulls_become_one(spark):
    df = _records(spark, [{"employee_id": "E1", "age": None}, {"employee_id": "E1", "age": None}])
    assert clean.dedup(df).count() == 1


def test_dedup_runs_before_fill(spark):
    df = _records(spark, [{"employee_id": "E1", "job_satisfaction": None}, {"employee_id": "E1", "job_satisfaction": 0}])
    cleaned = clean.cleaned_records(df)
    assert cleaned.count() == 2
    assert star.fact_from_raw(df).count() == 2
    assert star.dimension(df, ["employee_id", "age", "gender", "education_level"]).count() == 1


def test_fill_replaces_null_and_nan_only_where_named(spark):
    df = _records(
        spark,
        [{"employee_id": "a", "productivity_change_pct": float("nan")}, {"employee_id": "b", "productivity_change_pct": None}],
    )
    rows = {r.employee_id: r for r in clean.cleaned_records(df).collect()}
    assert rows["a"].productivity_change_pct == 0.0 and rows["b"].productivity_change_pct == 0.0
    assert rows["a"].salary_after_ai is None and rows["a"].job_satisfaction == 0


@pytest.mark.parametrize(
    "before,after,change,percent",
    [(40000, 50000, 10000, 25.0), (40000, 30000, -10000, -25.0), (0, 100, 100, None), (None, 100, None, None), (-5, 2147483647, 2147483652, None)],
)
def test_salary_change_and_percent(spark, before, after, change, percent):
    df = _records(spark, [{"salary_before_ai": before, "salary_after_ai": after}])
    row = clean.with_salary_change(clean.cleaned_records(df)).first()
    assert row.Salary_Change == change
    if percent is None and before != -5:
        assert row.Salary_Change_Percent is None
    elif percent is not None:
        assert row.Salary_Change_Percent == pytest.approx(percent)


def test_age_and_experience_bounds(spark):
    rows = [{"employee_id": str(i), "age": a, "years_experience": y} for i, (a, y) in enumerate([(29, 2), (30, 3), (49, 9), (50, 10), (None, None)])]
    got = {r.employee_id: (r.Age_Group, r.Experience_Level) for r in clean.enriched_records(_records(spark, rows)).collect()}
    assert [got[str(i)] for i in range(5)] == [("Young", "Junior"), ("Mid", "Mid"), ("Mid", "Mid"), ("Senior", "Senior"), ("Senior", "Senior")]


def test_means_skip_null_salary_but_count_filled_productivity(spark):
    df = _records(
        spark,
        [
            {"employee_id": "a", "industry": "I", "salary_after_ai": 100, "productivity_change_pct": 10.0},
            {"employee_id": "b", "industry": "I", "salary_after_ai": None, "productivity_change_pct": None},
        ],
    )
    cleaned = clean.cleaned_records(df)
    assert summaries.avg_salary_by_industry(cleaned).first().avg_salary_after == 100.0
    assert summaries.avg_productivity_by_industry(cleaned).first().avg_productivity == 5.0


def test_one_role_in_two_industries_gives_two_job_rows(spark):
    df = _records(spark, [{"job_role": "R", "industry": "A"}, {"job_role": "R", "industry": "B"}])
    assert star.dimension(df, ["job_role", "industry", "years_experience"]).count() == 2


def test_top_industries_ties_in_key_order_and_null_last(spark):
    rows = [
        {"employee_id": "1", "industry": "B", "productivity_change_pct": 5.0},
        {"employee_id": "2", "industry": "A", "productivity_change_pct": 5.0},
        {"employee_id": "3", "industry": None, "productivity_change_pct": 5.0},
        {"employee_id": "4", "industry": "C", "productivity_change_pct": 9.0},
    ]
    top = summaries.top_industries(clean.cleaned_records(_records(spark, rows))).collect()
    assert [(r["rank"], r.industry) for r in top] == [(1, "C"), (2, "A"), (3, "B"), (4, None)]


def test_csv_inference_and_short_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w") as fh:
        # Made-up extract: a numeric column holding a placeholder, and a short row.
        fh.write("Employee_ID,Age,Salary_Before_AI\nE1,30,100\nE2,N/A,200\nE3\n")
    df = files.read_csv(spark, path)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types["Age"] == "string" and types["Salary_Before_AI"] == "int"
    short = df.where(F.col("Employee_ID") == "E3").first()
    assert short.Age is None and short.Salary_Before_AI is None


def test_table_written_twice_in_three_files_reads_once(spark, small, scratch_dir):
    raw = spark.read.parquet(os.path.join(small, "impact_records.parquet"))
    fact = star.fact_from_raw(raw)
    path = files.table_path(scratch_dir, "fact_table")
    files.write_table(fact, path, files=3)
    files.write_table(fact, path, files=3)
    back = files.read_table(spark, scratch_dir, "fact_table")
    assert back.count() == fact.count()
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_over_long_gender_fails_before_the_target_changes(spark):
    from starwright.plans import jobs

    cols = [warehouse.TargetColumn(1, "GENDER", "gender", "VARCHAR", 20)]
    namespace = warehouse.fresh_namespace("edge")
    warehouse.replace_table(spark, namespace, "DIM", cols)
    name = f"{namespace}.DIM"
    jobs.load_checked(warehouse.conform(spark.createDataFrame([("Female",)], "gender string"), cols), name, cols)
    with pytest.raises(ValueError):
        jobs.load_checked(warehouse.conform(spark.createDataFrame([("x" * 21,)], "gender string"), cols), name, cols)
    assert [r.GENDER for r in spark.table(name).collect()] == ["Female"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "plan",
    [reports.status_counts, reports.exploration_report, reports.enriched_records, star_plans.fact_table, star_plans.dim_employee],
    ids=lambda p: p.__name__,
)
def test_core_plans_stay_in_the_jvm_without_round_robin(spark, small, plan):
    text = _plan(plan(spark, small))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "RoundRobinPartitioning" not in text


def test_dimension_scan_reads_only_its_columns(spark, small):
    plan = _plan(star_plans.dim_ai(spark, small))
    assert "ReadSchema: struct<ai_adoption_level:string,automation_risk:string,upskilling_required:string>" in plan


def test_record_columns_are_the_first_sixteen():
    assert [f.name for f in IMPACT_RECORDS_SCHEMA.fields][:16] == list(RECORD_COLUMNS)


def test_declared_csv_schema_rejects_a_reordered_header(spark, scratch_dir):
    from pyspark.sql import types as T

    path = os.path.join(scratch_dir, "reordered.csv")
    with open(path, "w") as fh:
        # Made-up extract whose header lists the columns in another order.
        fh.write("Age,Employee_ID\n30,E1\n")
    schema = T.StructType([T.StructField("Employee_ID", T.StringType()), T.StructField("Age", T.IntegerType())])
    with pytest.raises(Exception):
        files.read_csv(spark, path, schema).collect()
    good = os.path.join(scratch_dir, "ordered.csv")
    with open(good, "w") as fh:
        fh.write("Employee_ID,Age\nE1,30\n")
    assert files.read_csv(spark, good, schema).collect()[0].Age == 30
